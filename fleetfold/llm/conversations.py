"""Repair the structure of chat transcripts with minimum-cost edits.

Spark classifies each turn's fault and groups the turns into segments of bounded size. The Python
UDFs receive only one symbol per turn and return an edit script, which Spark then applies.

Nearly every conversation fits in a single segment. Larger ones are split into multiple segments,
which are reduced to transition matrices in parallel. Only those matrices are collected into one
task, to resolve the state at each segment boundary.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from fleetfold.functions.sql import literal
from fleetfold.llm.corpus import repeat_rows_distributed
from fleetfold.llm.edit_matrices import (
    END,
    START,
    STATES,
    EditCosts,
    Path,
    build_closing_matrix,
    build_edit_script,
    factorize_sequences,
    find_best_paths,
    flatten_rope,
)
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, require_columns, union_by_name
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.windows import OrderedGroups, running_total
from fleetfold.workspace import materialize

SEGMENT_BYTES = 2**21
# Fixed overhead added to each turn's text size. It also bounds the number of turns per segment.
BYTES_PER_TURN = 512
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULT_TYPES, "illegal", "cost")
SEGMENT_KEY = ("conv_id", "segment")

_TURN_BYTES_EXPR = f"(octet_length(text) + {BYTES_PER_TURN}L)"
_FAULT_EXPR = f"""CASE WHEN NOT text RLIKE {literal(r"[^\x20\x09-\x0D]")} THEN 'blank'
    WHEN is_repeat THEN 'duplicate'
    WHEN NOT text RLIKE {literal(r"[.!?][\x20\x09-\x0D]*+\z")} THEN 'truncated' END"""
_TRANSCRIPT_EXPR = (
    r"array_join(transform(repaired, _turn -> _turn.role || ':' || _turn.text), '\n')"
)


class RepairResult(NamedTuple):
    """Repaired segments of unsplit conversations (``whole``) and any split ones (``cut``)."""

    whole: DataFrame
    cut: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

        ``edit`` is keep, rerole or insert. ``old_turn`` is the original turn number, or null for
        inserted turns.
        """
        segments = union_by_name(*(df for df in self if df is not None))
        turns = segments.selectExpr(
            "conv_id", "first_turn", "posexplode(repaired) AS (at, own)"
        )
        return turns.selectExpr("conv_id", "first_turn + at AS turn", "own.*")

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, edit ``cost``, ``audit`` trail and digest.

        ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid transitions between
        adjacent roles. ``repaired_sha256`` is computed over lines of ``role:text``.
        """
        digest_expr = f"sha2({_TRANSCRIPT_EXPR}, 256) AS repaired_sha256"
        unsplit_report = self.whole.selectExpr("conv_id", *COUNTS, "audit", digest_expr)
        if self.cut is None:
            return unsplit_report
        split_totals = aggregate(
            self.cut,
            ["conv_id"],
            **{column: f"try_sum({column})" for column in COUNTS},
            audit="array_join(sort_array(collect_list(struct(segment, audit))).audit, '')",
        )
        return union_by_name(
            unsplit_report,
            join_key_attributes(
                split_totals, _compute_digests(self.cut), ["conv_id"], null_safe=True
            ),
        )


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = SEGMENT_BYTES,
) -> RepairResult:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a valid role sequence.

    Roles are identified by their first letter. A turn's fault is the first that applies: blank,
    duplicate (same role and text as an earlier turn), or truncated (not ending in one of ``.!?``).
    Blank and duplicate turns are always dropped, and inserted turns have empty text. Cost ties are
    broken by the lexicographically smallest audit string. Segment size does not affect the result.

    Null text is treated as blank, a null role as unknown, and all null ids as one conversation.
    Null turn numbers sort first and ties are ordered by role and text, so a repeated row is a
    duplicate. Texts and conversations of any length are processed in full. Other columns are
    ignored, and empty input produces empty results.
    """
    require_columns(
        conversations, ["conv_id", "turn", "role", "text"], "the conversations"
    )
    turns = conversations.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    sizes = aggregate(turns, ["conv_id"], size=f"sum({_TURN_BYTES_EXPR})")
    large_df = materialize(sizes.where(f"size > {segment_bytes}").select("conv_id"))
    if large_df.isEmpty():
        return RepairResult(_repair_unsplit_conversations(turns, costs), None)
    small_df, large_df = (
        join_key_attributes(turns, large_df, ["conv_id"], how, True)
        for how in ("anti", "semi")
    )
    return RepairResult(
        _repair_unsplit_conversations(small_df, costs),
        _repair_split_conversations(large_df, costs, segment_bytes),
    )


def _repair_unsplit_conversations(turns: DataFrame, costs: EditCosts) -> DataFrame:
    is_repeat_expr = (
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"
    )
    segments = _collect_segment_turns(
        derive_columns(
            turns.repartition("conv_id"), is_repeat=is_repeat_expr, segment="0L"
        )
    )
    repaired = _repair_segments(
        derive_columns(segments, entry=str(START), exit=str(END)), costs
    )
    return _add_segment_counts(
        derive_columns(repaired, first_turn="0L", before="get(outline, -1)")
    )


def _repair_split_conversations(
    turns: DataFrame, costs: EditCosts, segment_bytes: int
) -> DataFrame:
    segments = materialize(
        _collect_segment_turns(_assign_segments(turns, segment_bytes))
    )
    with_states = join_key_attributes(
        segments, _compute_boundary_states(segments, costs), SEGMENT_KEY, "inner", True
    )
    repaired = materialize(_repair_segments(with_states, costs))
    window = "OVER (PARTITION BY conv_id ORDER BY segment)"
    boundaries = repaired.selectExpr(
        *SEGMENT_KEY, "size(repaired) AS n", "element_at(outline, -1) last"
    )
    boundaries = boundaries.selectExpr(
        *SEGMENT_KEY,
        f"sum(n) {window} - n AS first_turn",
        f"lag(last) {window} AS before",
    )
    return _add_segment_counts(
        join_key_attributes(repaired, boundaries, SEGMENT_KEY, null_safe=True)
    )


def _assign_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Add ``segment`` and ``is_repeat`` without collecting a conversation into one task."""
    distinct_turns = materialize(aggregate(turns, turns.columns, copies="count(*)"))
    # Any value is a valid slice boundary, so text prefixes are enough for choosing boundaries.
    ordered_groups = OrderedGroups(
        derive_columns(distinct_turns, text="left(text, 64)"),
        ["conv_id"],
        turns.columns[1:],
    )
    with_offsets = ordered_groups.finish(
        ordered_groups.scan(
            distinct_turns, end=running_total(f"copies * {_TURN_BYTES_EXPR}")
        )
    )
    with_offsets = materialize(
        derive_columns(with_offsets, digest="unhex(sha2(text, 256))")
    )
    dedup_keys = ["conv_id", "role", "digest"]
    with_offsets = join_key_attributes(
        with_offsets,
        aggregate(with_offsets, dedup_keys, first_end="min(end)"),
        dedup_keys,
        null_safe=True,
    )
    return derive_columns(
        repeat_rows_distributed(with_offsets, "copies", ["conv_id", "end"]),
        is_repeat="copy_no > 0 OR end > first_end",
        segment=f"(end - (copies - copy_no) * {_TURN_BYTES_EXPR}) DIV {segment_bytes}",
    )


def _collect_segment_turns(turns: DataFrame) -> DataFrame:
    """Collect each segment's sorted ``turns`` and encode them as ``symbols``."""
    turn_expr = f"struct(turn, role, text, is_repeat, {_FAULT_EXPR} AS fault)"
    initial_expr = (
        "if(left(_turn.role, 1) IN ('s', 'u', 'a'), left(_turn.role, 1), 'o')"
    )
    symbol_expr = f"""CASE WHEN _turn.fault IS NULL THEN {initial_expr}
                      WHEN _turn.fault = 'truncated' THEN upper({initial_expr}) ELSE 'x' END"""
    segments = aggregate(
        turns, SEGMENT_KEY, turns=f"sort_array(collect_list({turn_expr}))"
    )
    return derive_columns(
        segments, symbols=f"array_join(transform(turns, _turn -> {symbol_expr}), '')"
    )


def _compute_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each segment's entry and exit state in the optimal repair of its conversation."""

    @arrow_udf("array<array<struct<end: int, cost: long>>>")
    def compute_transition_matrices(symbols: pa.Array) -> pa.Array:
        matrices = {
            sequence: [
                [path[:2] for path in find_best_paths(state, factors)]
                for state in STATES
            ]
            for sequence, factors in factorize_sequences(symbols.to_pylist(), costs)
        }
        path_type = pa.struct({"end": pa.int32(), "cost": pa.int64()})
        return pa.array(
            [*map(matrices.get, symbols.to_pylist())], pa.list_(pa.list_(path_type))
        )

    def resolve_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        # Here the audit field records each segment's end state instead of its edits.
        matrices = (
            [
                [Path(**path, audit=str(path["end"])) for path in row]
                for row in matrix.as_py()
            ]
            for matrix in summaries["matrix"]
        )
        (best_path,) = find_best_paths(
            START, chain(matrices, [build_closing_matrix(costs)])
        )
        boundary_states = [
            *map(int, flatten_rope(best_path.audit)[: len(summaries) - 1])
        ]
        states = pa.array([START, *boundary_states, END], pa.int32())
        keys = summaries.select(SEGMENT_KEY)
        return keys.append_column("entry", states[:-1]).append_column(
            "exit", states[1:]
        )

    schema = segments.selectExpr(*SEGMENT_KEY, "0 AS entry", "0 AS exit").schema
    summaries = segments.select(
        *SEGMENT_KEY, compute_transition_matrices("symbols").alias("matrix")
    )
    return summaries.groupBy("conv_id").applyInArrow(resolve_states, schema)


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Apply the minimum-cost edits that take each segment from ``entry`` to ``exit`` state."""
    step_type = pa.struct({"position": pa.int32(), "role": pa.string()})
    solution_type = pa.struct(
        {"cost": pa.int64(), "audit": pa.string(), "script": pa.list_(step_type)}
    )

    @arrow_udf(from_arrow_type(solution_type))
    def find_best_edits(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        inputs = [
            *zip(symbols.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist())
        ]
        state_pairs = defaultdict(set)
        solutions = {}
        closing_matrix = build_closing_matrix(costs)
        for sequence, entry_state, exit_state in inputs:
            state_pairs[sequence].add((entry_state, exit_state))
        for sequence, factors in factorize_sequences(state_pairs, costs):
            for entry_state, exit_state in state_pairs[sequence]:
                paths = find_best_paths(
                    entry_state,
                    [*factors, closing_matrix] if exit_state == END else factors,
                )
                (best_path,) = (path for path in paths if path.end == exit_state)
                script = build_edit_script(
                    sequence, entry_state, audit := flatten_rope(best_path.audit)
                )
                solutions[sequence, entry_state, exit_state] = (
                    best_path.cost,
                    audit,
                    script,
                )
        return pa.array([*map(solutions.get, inputs)], solution_type)

    old_turn_expr = "get(turns, _step.position)"
    edit_expr = (
        "if(_step.role IS NULL, 'keep', if(_step.position IS NULL, 'insert', 'rerole'))"
    )
    turn_expr = f"""struct(coalesce(_step.role, {old_turn_expr}.role) AS role, coalesce({old_turn_expr}.text, '') AS text,
                      {edit_expr} AS edit, {old_turn_expr}.turn AS old_turn)"""
    outline_expr = "struct(_turn.turn, left(_turn.role, 1) AS initial, _turn.fault)"
    return segments.withColumn(
        "best", find_best_edits("symbols", "entry", "exit")
    ).selectExpr(
        *SEGMENT_KEY,
        "best.cost",
        "best.audit",
        f"transform(best.script, _step -> {turn_expr}) AS repaired",
        f"transform(turns, _turn -> {outline_expr}) AS outline",
    )


def _add_segment_counts(segments: DataFrame) -> DataFrame:
    """Add issue counts from each segment's ``outline`` and its preceding turn (``before``)."""
    map_adjacent_turns = (
        "zip_with(array_prepend(outline, before), outline, (_a, _b) -> {})".format
    )
    gaps_expr = map_adjacent_turns("greatest(try_subtract(_b.turn, _a.turn) - 1, 0)")
    transitions_expr = map_adjacent_turns("_a.initial || _b.initial")
    count_faults = "bigint(size(filter(outline, _turn -> _turn.fault = '{}')))".format
    return derive_columns(
        segments,
        gaps=f"aggregate({gaps_expr}, 0L, (_sum, _one) -> try_add(_sum, _one))",
        illegal=f"bigint(size(filter({transitions_expr}, _order -> _order NOT IN ('su', 'ua', 'au'))))",
        **{fault: count_faults(fault) for fault in FAULT_TYPES},
    )


def _compute_digests(segments: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of each repaired conversation.

    SHA-256 cannot be parallelized, so segments are streamed through it in order without buffering.
    """

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["conv_id"], batch["lines"])
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for index, lines in enumerate(
                filter(None, (lines.as_py() for _, lines in conv_rows))
            ):
                digest.update(b"\n" + lines if index else lines)
            columns = {
                "conv_id": pa.repeat(conv_id, 1),
                "repaired_sha256": [digest.hexdigest()],
            }
            yield pa.record_batch(columns)

    transcripts = segments.selectExpr(
        *SEGMENT_KEY, f"binary({_TRANSCRIPT_EXPR}) AS lines"
    )
    schema = segments.selectExpr("conv_id", "'' AS repaired_sha256").schema
    sorted_transcripts = transcripts.repartition("conv_id").sortWithinPartitions(
        *SEGMENT_KEY
    )
    return sorted_transcripts.mapInArrow(hash_transcripts, schema)
