"""Tests for the query plan properties required to run at scale."""

import re
from dataclasses import replace

import pytest

from fleetfold import STANDARD_POLICY, Estate, Fleet, workspace
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.joins import join_key_attributes, outer_merge, patch_missing
from fleetfold.plans.consolidation import consolidation_plan, deduplicated_plan
from fleetfold.plans.reports import column_layout, build_reports, targets_first_seen
from fleetfold.sources.schemas import TABLES
from tests.support import assert_rows, estate, get_executed_plan


@pytest.fixture
def large_spark(spark):
    """Return a session that plans queries on small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def generate_table(spark, table_name, rows, **column_exprs):
    null_columns = {
        field.name: f"CAST(NULL AS {field.type})" for field in TABLES[table_name]
    }
    return derive_columns(
        spark.range(rows), **null_columns | {"row_id": "id"} | column_exprs
    ).drop("id")


def test_consolidation_plan_is_jvm_only_with_column_pruning_and_filter_pushdown(
    large_spark, sample_dir
):
    large_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(
        consolidation_plan(Fleet.load(large_spark, sample_dir), STANDARD_POLICY)
    )
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian|Window|SinglePartition", plan
    )
    assert not re.search("remarks|serial_number|cpu_speed", plan)
    assert "EqualTo(hostname__type,text)" in plan
    assert plan.count("FileScan") == 4
    assert plan.count("Exchange hashpartitioning") == 5


def make_skewed_fleet(spark, spelling="'template'"):
    """Build a fleet where a third of the server list and inventory rows share one hostname."""
    hostname_expr = "if(id % 3 = 0, {}, 'host' || id)".format
    num_rows = 300_000
    inventory_exprs = {
        "hostname": hostname_expr(spelling),
        "hostname__type": "'text'",
        "num_cores": "6",
    }
    return Fleet.of(
        Estate.of(
            server_list=generate_table(
                spark,
                "server_list",
                num_rows,
                system_name=hostname_expr("'template'"),
                ram_gb="8",
            ),
            inventory=generate_table(spark, "inventory", num_rows, **inventory_exprs),
            vm_servers=generate_table(spark, "vm_servers", 0),
            vm_hosts=generate_table(spark, "vm_hosts", 0),
        )
    )


@pytest.mark.parametrize(
    "spelling", ["'template'", "'TEMPLATE'", "if(id % 2 = 0, 'Template', 'tempLATE')"]
)
def test_hot_key_in_both_tables_does_not_cause_join_explosion(spark, spelling):
    fleet = make_skewed_fleet(spark, spelling)
    server_count = 100_000**2 + 200_000
    pool = ("", "", "Many", "DL360-10-low")
    plan = consolidation_plan(fleet, STANDARD_POLICY)
    assert_rows(plan, (*pool, 6.0 * server_count, server_count, server_count // 8))
    assert_rows(
        deduplicated_plan(fleet, STANDARD_POLICY), (*pool, 1_200_006.0, 200_001, 25_001)
    )


def test_hot_key_detection_by_join_output_size_is_case_insensitive(spark):
    tables = {
        "server_list": [{"system_name": "goldimage"}] * 3_000,
        "inventory": [{"hostname": "GOLDIMAGE"}, {"hostname": "GoldImage"}] * 1_500,
    }
    fleet = Fleet.of(estate(spark, **tables))
    assert [*fleet.hot_listed, *fleet.hot_inventoried] == ["'goldimage'"]


def test_targets_first_seen_and_column_layout_avoid_join_explosion(spark):
    fleet = make_skewed_fleet(spark).with_list_columns(
        ram_gb="if(row_id = 30, NULL, 8D)", os="if(row_id = 60, NULL, 'own')"
    )
    inventory = derive_columns(
        fleet.inventory,
        installed_ram_gb="if(row_id = 21, 2000.25D, 8D)",
        os="if(row_id = 99, 'from a clone', if(row_id = 1, 'hidden by the list', NULL))",
        remarks="'clone ' || row_id",
    )
    fleet = replace(fleet, inventory=inventory)
    assert_rows(
        targets_first_seen(fleet, STANDARD_POLICY),
        ("DL360-10-low", 0, 0, "Host1", 48.0),
        ("DL580-10-high", 1, 200_000 + 10 * 100_000 + 7, "Template", 96.0),
    )
    widths = {
        row.column_name: row.width
        for row in column_layout(fleet, STANDARD_POLICY).collect()
    }
    assert [widths[name] for name in ("os", "ram_gb", "remarks", "target")] == [
        12,
        7,
        12,
        13,
    ]


def test_build_reports_materializes_servers_once(spark, sample_dir, monkeypatch):
    calls = []
    original_scratch_path = workspace.scratch_path
    monkeypatch.setattr(
        workspace, "scratch_path", lambda s: calls.append(s) or original_scratch_path(s)
    )
    build_reports(Fleet.load(spark, sample_dir), STANDARD_POLICY)
    assert len(calls) == 1


@pytest.mark.parametrize("hot_key", ["'template'", "NULL"])
def test_outer_merge_distributes_hot_key_across_partitions(large_spark, hot_key):
    left = large_spark.range(300_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, string(id)) k"
    )
    right = large_spark.range(1_000).selectExpr(
        "if(id = 0, 'template', string(id)) AS k"
    )
    merged = derive_columns(outer_merge(left, right, "k"), task="spark_partition_id()")
    assert (
        max(row.rows for row in aggregate(merged, ["task"], rows="count(*)").collect())
        < 20_000
    )


@pytest.mark.parametrize(
    "left_key, right_key",
    [
        ("date_from_unix_date(int(n))",) * 2,
        ("timestamp_micros(n)",) * 2,
        ("binary(string(n))",) * 2,
        ("if(n = 0 AND id % 2 = 0, -0D, n / 7D)", "n / 7D"),
        ("if(n = 0, double('NaN'), n)",) * 2,
        ("CAST(n AS DECIMAL(9, 2))", "CAST(n AS DECIMAL(30, 5))"),
        ("int(n)", "n"),
    ],
)
def test_outer_merge_distributes_and_matches_hot_keys_of_any_type(
    large_spark, left_key, right_key
):
    left = large_spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS n")
    left = left.selectExpr("id", "map(1, id) AS tags", f"{left_key} AS k")
    right = large_spark.range(-5, 1_000).toDF("n").selectExpr("n", f"{right_key} AS k")
    merged = derive_columns(outer_merge(left, right, "k"), task="spark_partition_id()")
    tasks = aggregate(
        merged, ["task"], rows="count(*)", pairs="count(id + n)"
    ).collect()
    assert max(task.rows for task in tasks) < 25_000
    assert sum(task.pairs for task in tasks) == 100_000 + 666
    assert sum(task.rows for task in tasks) == 300_000 + 5 + 333


def test_patch_missing_distributes_hot_date_key_in_fallback(large_spark):
    day_expr = "date_from_unix_date(int({})) AS day".format
    primary = large_spark.range(1_000).selectExpr(day_expr("id"), "nullif(id, 0) AS v")
    fallback = large_spark.range(300_000).selectExpr(
        day_expr("if(id % 3 = 0, 0, id)"), "-id AS v"
    )
    patched = derive_columns(
        patch_missing(primary, fallback, "day", "left"), task="spark_partition_id()"
    )
    tasks = aggregate(
        patched, ["task"], rows="count(*)", filled="count_if(v <= 0)"
    ).collect()
    assert max(task.rows for task in tasks) < 20_000
    assert sum(task.filled for task in tasks) == 100_000


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(large_spark):
    df = large_spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, -1, id) AS k", "md5(string(id)) AS v"
    )
    joined = join_key_attributes(df, aggregate(df, ["k"], n="count(*)"), ["k"])
    regrouped = aggregate(joined, ["k"], total="sum(n + length(v))")
    assert "skew=true" in get_executed_plan(regrouped.filter("total < 0"))
