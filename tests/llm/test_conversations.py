"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfold.llm import edit_matrices as edits
from fleetfold.llm import jobs
from fleetfold.llm.conversations import FAULT_TYPES, repair_conversations
from fleetfold.llm.edit_matrices import EditCosts
from fleetfold.llm.expressions import WHITESPACE
from fleetfold.llm.re_pair import re_pair
from tests.support import assert_rows

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def find_min_cost_repair(turns, costs=EditCosts()):
    """Search edit scripts for (role, text, fault) turns and return the cheapest repair.

    The result is a (cost, audit, repaired turns) tuple.
    """
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (pos, initials[-1:], audit[-1:]) in seen
        ):
            continue
        seen.add((pos, initials[-1:], audit[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        steps = [
            (costs.insert, "I", [(new_role, "")]) for new_role in ("user", "assistant")
        ]
        for role, text, fault in turns[pos : pos + 1]:
            steps.append((costs.delete, "D", []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                steps.append((penalty, "K", [(role, text)]))
                steps += [
                    (penalty + costs.rerole, "R", [(r, text)])
                    for r in ("user", "assistant")
                ]
        for step_cost, op, added in steps:
            heappush(
                queue,
                (cost + step_cost, audit + op, pos + (op != "I"), (*repaired, *added)),
            )


def reference_repairs(records):
    """Return the expected report and repaired turns for (conv_id, turn, role, text) records."""
    conversations = defaultdict(list)
    report = []
    repaired = []
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        seen, turns = set(), []
        for *_, role, text in sorted(rows):
            stripped = text.strip(WHITESPACE)
            flags = [
                not stripped,
                (role, text) in seen,
                not stripped.endswith(tuple(".!?")),
                True,
            ]
            turns.append((role, text, [*FAULT_TYPES, None][flags.index(True)]))
            seen.add((role, text))
        turn_ids = {row[1] for row in rows} - {None}
        gaps = max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0
        fault_counts = [
            sum(turn[2] == fault for turn in turns) for fault in FAULT_TYPES
        ]
        n_illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, output_turns = find_min_cost_repair(turns)
        digest = hashlib.sha256(
            "\n".join(map(":".join, output_turns)).encode()
        ).hexdigest()
        report.append((conv_id, gaps, *fault_counts, n_illegal, cost, audit, digest))
        repaired += [(conv_id, i, *turn) for i, turn in enumerate(output_turns)]
    return report, repaired


def table(spark, records):
    rows = [dict(zip(TURNS_SCHEMA.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, TURNS_SCHEMA))


def test_repair_matches_hand_computed_example(spark):
    records = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hello. \n"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "And what about"),
    ]
    repair = repair_conversations(table(spark, records))
    assert_rows(
        repair.report().drop("repaired_sha256"), (1, 2, 1, 1, 1, 2, 11, "KKDIKDR")
    )
    assert_rows(
        repair.turns(),
        (1, 0, "system", "Be brief.", "keep", 0),
        (1, 1, "user", "Hi!", "keep", 1),
        (1, 2, "assistant", "", "insert", None),
        (1, 3, "user", "Hello. \n", "keep", 2),
        (1, 4, "assistant", "And what about", "rerole", 6),
    )


def edge_case_records():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "admin", "User", "tool", "", None]
    texts = [
        None,
        "",
        " \x0b",
        "Yes.",
        "Yes",
        "Why?\t",
        "No.\xa0",
        *(f"é {n}!" for n in range(30)),
    ]
    records = [
        (
            conv_id,
            rng.choice([None, *range(-2, size)]),
            *map(rng.choice, (roles, texts)),
        )
        for conv_id, size in [(None, 12), (-1, 150), *((n, n % 9) for n in range(60))]
        for _ in range(size)
    ]
    duplicates = [(70, 3, "user", "Again.")] * 40 + [
        (71, n, None, None) for n in range(9)
    ]
    return [
        *records,
        *duplicates,
        (72, 0, "user", "long " * 20_000),
        (72, 1, "assistant", "."),
    ]


@pytest.mark.parametrize("segment_bytes", [2**21, 2_000])
def test_edge_cases_match_reference_regardless_of_segment_size(
    skewed_spark, segment_bytes
):
    df = table(skewed_spark, edge_case_records()).selectExpr(
        "*", "1 AS segment", "2 AS cost"
    )
    repair = repair_conversations(df, segment_bytes=segment_bytes)
    assert (repair.cut is None) == (segment_bytes == 2**21)
    report, turns = reference_repairs(edge_case_records())
    assert_rows(repair.report(), *report)
    assert_rows(repair.turns().drop("edit", "old_turn"), *turns)


def test_sample_data_matches_reference(spark, sample_dir):
    records = zip(
        *pq.read_table(f"{sample_dir}/conversations.parquet").to_pydict().values()
    )
    report, turns = reference_repairs(records)
    assert_rows(jobs.conversation_faults(spark, sample_dir), *report)
    assert_rows(
        jobs.repaired_conversations(spark, sample_dir).drop("edit", "old_turn"), *turns
    )


def test_empty_input_returns_empty_results(spark):
    repair = repair_conversations(table(spark, []))
    assert repair.report().collect() == repair.turns().collect() == []


def test_large_conversation_is_split_into_bounded_segments(spark):
    df = spark.range(120_000).selectExpr(
        "7 AS conv_id",
        "least(id, 80000) AS turn",
        "if(turn % 2 = 0, 'user', 'assistant') AS role",
        "turn || '.' AS text",
    )
    repair = repair_conversations(df)
    assert repair.cut.selectExpr("max(size(outline))").first()[0] <= 4_096
    lines = [f"{('user', 'assistant')[n % 2]}:{n}." for n in range(80_001)] + [
        "assistant:"
    ]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    audit = "K" * 80_001 + "D" * 39_999 + "I"
    assert_rows(
        repair.report(), (7, 0, 0, 39_999, 0, 39_999, 3 * 39_999 + 2, audit, digest)
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1, truncated=2)]
)
def test_rule_matrices_match_reference(costs):
    rng = random.Random(1)
    sequences = [
        "".join(seq)
        for size in range(4)
        for seq in product(edits.TERMINALS, repeat=size)
    ]
    sequences += [
        "".join(rng.choices("uuaaUAsox", k=size % 25)) * 2 for size in range(100)
    ]
    for sequence, factors in edits.factorize_sequences(sequences, costs):
        (best,) = edits.find_best_paths(
            edits.START, [*factors, edits.build_closing_matrix(costs)]
        )
        faults = (
            "blank" if s == "x" else "truncated" if s.isupper() else None
            for s in sequence
        )
        turns = [(symbol, "", fault) for symbol, fault in zip(sequence.lower(), faults)]
        assert (best.cost, edits.flatten_rope(best.audit)) == find_min_cost_repair(
            turns, costs
        )[:2]


@settings(max_examples=300)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6))
def test_grammar_expands_to_input_and_has_no_repeated_pairs(sequences):
    grammar = re_pair(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in grammar.rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        sum((expansions[s] for s in seq), []) for seq in grammar.sequences
    ] == sequences
    pair_counts = Counter(pair for seq in grammar.sequences for pair in pairwise(seq))
    assert set(pair_counts.values()) <= {1}


def test_rules_are_shared_across_sequences():
    grammar = re_pair([[1, 2] * 512, [0, *[1, 2] * 512], [1, 2] * 256], 3)
    assert len(grammar.rules) == 10 and grammar.sequences == [[12], [0, 12], [11]]
