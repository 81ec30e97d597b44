import hashlib
from collections import defaultdict
from pathlib import Path

from fleetfold.llm import jobs
from fleetfold.llm.line_dedup import (
    dedup_lines,
    drop_shared_lines,
    hash_lines,
    open_line_runs,
    record_batch,
)
from tests.llm.support import assert_matches_sql, documents, read_documents
from tests.support import assert_rows, get_executed_plan


def test_dedup_requires_min_line_length_and_document_frequency(spark):
    long = "é" * 39 + "x"
    short = "é" * 39
    rare = "r" * 50
    rows = [(n, f"{long}\n{short}\n{rare}\n{rare}") for n in range(4)]
    rows += [
        rows[0],
        (9, f" {long[:-1]}X\r\n{short}\n{long}"),
        (5, long),
        (6, long.upper()),
    ]
    assert_rows(
        dedup_lines(documents(spark, rows)).select(
            "doc_id", "text", "n_lines", "n_dropped"
        ),
        *[(n, f"{short}\n{rare}\n{rare}", 4, 1) for n in (0, 0, 1, 2, 3)],
        (*rows[5], 3, 0),
        (5, "", 1, 1),
        (6, long.upper(), 1, 0),
    )


def test_batches_are_compacted_and_recovered_after_restart(spark, tmp_path):
    batches = [[(n, f"everywhere\nsince {n // 2 * 2}\nonly in {n}")] for n in range(5)]
    lines = [hash_lines(documents(spark, batch), min_chars=1) for batch in batches]
    runs = open_line_runs(spark, str(tmp_path), fanout=2)
    for batch_id in range(3):
        record_batch(runs, lines[batch_id], batch_id)
    assert [run[:3] for run in runs.runs] == [(0, 1, 1), (2, 2, 0)]
    assert len(list(tmp_path.iterdir())) == 2
    previous_run_paths = [Path(run.path) for run in runs.runs]

    # Simulate a restart with a partially written run and a replay of the last batch.
    (tmp_path / "batches3-3_level0_buckets8_run_unfinished").mkdir()
    runs = open_line_runs(spark, str(tmp_path), fanout=2)
    for batch_id in range(2, 5):
        record_batch(runs, lines[batch_id], batch_id)
    runs = open_line_runs(spark, str(tmp_path), fanout=2)
    assert [run[:3] for run in runs.runs] == [(0, 3, 2), (4, 4, 0)]
    assert all(path.exists() for path in previous_run_paths)

    docs = documents(spark, sum(batches, []))
    assert_rows(
        drop_shared_lines(docs, hash_lines(docs, 1), runs, min_docs=2).select(
            "doc_id", "text"
        ),
        (0, "everywhere\nsince 0\nonly in 0"),
        (1, "only in 1"),
        (2, "since 2\nonly in 2"),
        (3, "only in 3"),
        (4, "since 4\nonly in 4"),
    )
    plan = get_executed_plan(runs.anti_join(runs.aligned(lines[0])))
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1


def test_shared_line_report_matches_sql(spark, any_corpus):
    assert_matches_sql(
        jobs.shared_line_report(spark, any_corpus), "shared_lines", any_corpus
    )


def test_shared_line_report_matches_python_reference(spark, any_corpus):
    def normalize(line):
        return line.encode().strip().lower().decode()

    rows = read_documents(any_corpus)
    docs = [(row["doc_id"], (row["text"] or "").split("\n")) for row in rows]
    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, lines in docs:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    shared = (
        line
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    )
    canonical_ids = {line: max(doc_ids_by_line[line] - {None}) for line in shared}
    for doc_id, lines in docs:
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        digest = hashlib.sha256("\n".join(retained).encode()).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(retained), digest))
    assert_rows(jobs.shared_line_report(spark, any_corpus), *expected)
