"""Tests that streaming results match batch results despite out-of-order input, restarts and failures."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetfold import STANDARD_POLICY, workspace
from fleetfold.jobs import changes, streams
from fleetfold.sources.versions import (
    PARTITION_BYTES_SETTING,
    KeyedHistory,
    VersionedTable,
)
from fleetfold.streaming.edits import EditActivity, TargetChanges
from fleetfold.streaming.feeds import Consumer, read_feed
from fleetfold.streaming.workbooks import WorkbookIngestor
from tests.spreadsheets import workbook
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    read_records,
)


@pytest.fixture
def live_dir(odd_dir, tmp_path):
    """Return a copy of `odd_dir` without its server edit and workbook feeds."""
    ignore_feeds = shutil.ignore_patterns("server_edits.*", "workbooks.*")
    return shutil.copytree(odd_dir, tmp_path / "data", ignore=ignore_feeds)


@pytest.fixture
def pieces(odd_dir):
    edits = read_records(odd_dir, "server_edits")
    random.Random(5).shuffle(edits)
    return [edits[:100], edits[100:170], edits[170:] + edits[:10]]


def append_to_feed(data_dir, table_name, records):
    feed_dir = data_dir / f"{table_name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )


def fail_before_commit(monkeypatch, job, *args):
    """Run a job, injecting a failure after its batch is fully written but before Spark commits it."""
    original_follow = Consumer.follow

    def follow_and_fail(consumer, feed, **trigger):
        def apply_and_fail(batch_df, batch_id, original_apply=consumer.apply):
            original_apply(batch_df, batch_id)
            raise OSError("failure made up for the test")

        consumer.apply = apply_and_fail
        return original_follow(consumer, feed, **trigger)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(Consumer, "follow", follow_and_fail)
        job(*args)


def test_running_stream_processes_backlog_in_micro_batches(
    spark, odd_dir, live_dir, pieces, tmp_path
):
    for batch in [pieces[0], [], pieces[1]]:
        append_to_feed(live_dir, "server_edits", batch)
    activity = EditActivity(spark, str(tmp_path))
    feed = read_feed(
        spark, live_dir / "server_edits.parquet", "server_edits", bytes_per_batch=1
    )
    query = activity.follow(feed)
    try:
        query.processAllAvailable()
        append_to_feed(live_dir, "server_edits", pieces[2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert activity.increments.versions() == [0, 1, 2, 3]
    assert_matches_sql(activity.result().toArrow(), "stream_edit_activity", odd_dir)


def test_version_reads_and_scratch_space_stay_bounded_over_twenty_batches(
    spark, odd_dir, live_dir, pieces, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    scratch_dir = Path(workspace.scratch_path(session).removeprefix("file:")).parent
    edits = sum(pieces, [])
    versions_per_read = []
    original_read = VersionedTable.read

    def counting_read(table, versions):
        versions_per_read.append(len(versions))
        return original_read(table, versions)

    monkeypatch.setattr(VersionedTable, "read", counting_read)
    for batch_ids in (range(9), range(9, 20)):
        for batch_id in batch_ids:
            append_to_feed(live_dir, "server_edits", edits[batch_id::20])
        consumer = TargetChanges(session, str(tmp_path), STANDARD_POLICY)
        feed = read_feed(session, live_dir / "server_edits.parquet", "server_edits", 1)
        consumer.follow(feed, availableNow=True).awaitTermination()
    assert consumer.verdicts.versions() == list(range(20))
    assert max(versions_per_read) == 6 and max(versions_per_read[-8:]) == 4
    assert not list(scratch_dir.iterdir())
    assert_matches_sql(consumer.result().toArrow(), "stream_target_changes", odd_dir)


def test_history_lookup_pushes_down_bucket_filter(spark, tmp_path):
    history = KeyedHistory(spark, str(tmp_path), "id bigint", "id")
    for version in range(5):
        history.add(spark.range(version, 100, 5), version)
    matches = history.matching(spark.range(7, 12), before=4)
    assert_rows(matches, [7], [8], [10], [11])
    assert "PushedFilters: [In(_bucket" in get_executed_plan(matches).replace(
        "IsNotNull(_bucket), ", ""
    )


def test_partition_count_grows_with_history_and_lookups_prune_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(PARTITION_BYTES_SETTING, "4000")
    history = KeyedHistory(session, str(tmp_path), "id bigint", "id")
    for version in range(5):
        history.add(
            workspace.materialize(session.range(version, 10_000, 5, 1)), version
        )
    history.add(workspace.materialize(session.range(9, 10, 1, 1)), 5)
    partition_counts = [
        len(list(tmp_path.glob(f"v{version}/_shelf=*"))) for version in (3, 4, 5)
    ]
    assert (
        partition_counts[0] >= 4 * partition_counts[1] > 4 and partition_counts[2] == 0
    )
    assert history.matching(session.range(10_000), before=6).count() == 10_001
    assert_rows(history.matching(session.range(7, 10), before=6), [7], [8], [9], [9])
    assert_rows(history.matching(session.range(0), before=6))

    # Corrupt every file that contains none of the lookup keys, so reading one would fail the test.
    for file in tmp_path.glob("v3/*/*.parquet"):
        if not {7, 8} & set(pq.ParquetFile(file).read()["id"].to_pylist()):
            file.write_bytes(b"not to be opened")
    assert_rows(history.matching(session.range(7, 9), before=4), [7], [8])


def test_missing_feed_raises_file_not_found(spark, live_dir):
    with pytest.raises(FileNotFoundError, match="server_edits"):
        streams.stream_edit_activity(spark, live_dir)


def test_workbook_is_ingested_exactly_once(spark, live_dir, tmp_path, monkeypatch):
    def make_record(file_id, content):
        return {
            "file_id": file_id,
            "file_name": "a.xlsx",
            "book_kind": "vm",
            "file_bytes": content,
        }

    guests = workbook(
        {"Production Servers": [["Hostname", "CPU"], ["a"], ["a"], [None, 4]]}
    )
    hosts = workbook({"Production Hosts": [["Hostname"], ["h"]]})
    append_to_feed(
        live_dir,
        "workbooks",
        [make_record(1, guests), make_record(2, guests), make_record(3, b"")],
    )
    streams.stream_workbook_intake(spark, live_dir, tmp_path)
    append_to_feed(
        live_dir,
        "workbooks",
        [make_record(4, hosts), make_record(5, guests), make_record(6, b"")],
    )
    fail_before_commit(
        monkeypatch, streams.stream_workbook_intake, spark, live_dir, tmp_path
    )

    counts = streams.stream_workbook_intake(spark, live_dir, tmp_path).drop("digest")
    assert_rows(counts, ("vm_servers", 3, 1), ("vm_hosts", 1, 1))
    ingestor = WorkbookIngestor(spark, f"{tmp_path}/workbook_intake")
    assert_rows(ingestor.estate()["vm_hosts"].select("hostname"), ("h",))
    assert_rows(
        ingestor.quarantine.appended().select("file_id", "status"),
        *[(1, "no_sheet"), (3, "unreadable"), (3, "unreadable"), (4, "no_sheet")],
    )


def test_incremental_upserts_recover_from_partial_writes(
    spark, odd_dir, live_dir, pieces, tmp_path
):
    for version, batch in enumerate([*pieces, pieces[0]], start=1):
        # Simulate the partial output left by an interrupted run.
        partial_dir = tmp_path / "server_ledger" / f"v{version}"
        partial_dir.mkdir(parents=True)
        (partial_dir / "part-0.parquet").write_bytes(b"PAR1 cut off")
        pq.write_table(
            make_arrow_table("server_edits", batch), live_dir / "server_edits.parquet"
        )
        stored = changes.upsert_server_list(spark, live_dir, tmp_path)
    assert_matches_sql(stored.toArrow(), "upsert_server_list", odd_dir)
    assert VersionedTable(spark, f"{tmp_path}/server_ledger").versions() == [1, 2, 3, 4]
