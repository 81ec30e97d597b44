import random
from collections import Counter
from statistics import median_low

from fleetfold.operators import windows
from fleetfold.operators.duplicates import duplicate_rows
from fleetfold.operators.ordering import add_ordinal, add_ordinal_to_stored, sort_rows
from fleetfold.operators.statistics import group_median, stratified_sample
from tests.support import assert_rows, make_df


def test_text_sorts_by_code_point_with_nulls_last(spark):
    names = ["", " b", "B", "a", "é", "\uffee", "🔧", None]
    df = make_df(spark, "`host.name` string", *([name] for name in reversed(names)))
    assert [row[0] for row in sort_rows(df, ["host.name"]).collect()] == names


def test_ordinals_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(3_000)
        .selectExpr("if(id % 3 = 0, NULL, id % 7) AS k", "id")
        .repartition(5)
    )
    ordered = sorted(df.collect(), key=lambda row: (row.k is None, row.k or 0, row.id))
    assert_rows(
        add_ordinal(df, ["k", "id"]),
        *((*row, ordinal) for ordinal, row in enumerate(ordered)),
    )


def test_duplicate_rows_reference_first_occurrence_of_key(spark):
    df = make_df(spark, "id int, k string", (5, "a"), (2, "a"), (9, "a"), (1, "b"))
    assert_rows(duplicate_rows(df, ["k"], "id"), (5, "a", 2, 2), (9, "a", 3, 2))


def test_sliced_scans_match_native_window_functions(skewed_spark):
    df = skewed_spark.range(2_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS k",
        "if(id % 11 = 0, NULL, timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, id % 5 / 1e6))"
        " AS at",
    )
    window = "OVER (PARTITION BY k ORDER BY at, id)"
    # The filter empties many slices, so the second scan must propagate state across them.
    sparse_filter = "before IS NULL OR id % 97 = 0"
    expected = (
        df.selectExpr("*", f"lag(id) {window} AS before", f"first(id) {window} AS head")
        .filter(sparse_filter)
        .selectExpr(
            "*", f"lead(id) {window}", f"sum(id) {window}", f"row_number() {window}"
        )
    )
    groups = windows.OrderedGroups(df, ["k"], ["at", "id"])
    first_scan = groups.scan(df, before=windows.lag("id"), head=windows.first("id"))
    second_scan = groups.scan(
        first_scan.filter(sparse_filter),
        after=windows.lead("id"),
        total=windows.running_total("id"),
        no=windows.row_number(),
    )
    assert_rows(groups.finish(second_scan), *expected.collect())
    assert max(Counter(first_scan.select("k", "_slice").collect()).values()) < 150


def test_medians_are_exact(either_spark):
    rng = random.Random(1)
    values = {
        "hot": [rng.randrange(150) / 4 for _ in range(400)],
        "even": [1.0, 2.0],
        None: [7.0, 7.0, 9.0],
    }
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    df = make_df(either_spark, "k string, v double", *rows, ("unsized", None))
    expected = [(key, median_low(group)) for key, group in values.items()]
    assert_rows(group_median(df, ["k"], "v", "median"), *expected)


def test_stored_rows_get_consecutive_ordinals_across_balanced_partitions(spark):
    name_expr = "CASE WHEN id < 12000 THEN binary('hot') WHEN id < 29000 THEN binary('é' || id) END"
    df = spark.range(30_000).selectExpr("id", f"{name_expr} AS name")
    numbered = add_ordinal_to_stored(df, ["name", "id"]).selectExpr(
        "*", "spark_partition_id() task"
    )
    rows = numbered.collect()
    assert len(rows) == 30_000 and all(row.ordinal == row.id for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 9_000


def test_stratified_sample_is_exact_deterministic_and_uniform(skewed_spark):
    df = skewed_spark.range(20_042).selectExpr(
        "id",
        "CASE WHEN id < 1 THEN NULL WHEN id < 21 THEN 'a' WHEN id < 42 THEN 'b' ELSE 'c' END AS k",
    )
    sample = stratified_sample(df, ["k"], "id", 20).collect()
    assert Counter(row[1:] for row in sample) == {
        (None, 1, 1.0): 1,
        ("a", 20, 20.0): 1,
        ("b", 21, 10.5): 2,
        ("c", 20_000, 20.0): 1_000,
    }
    assert all(
        200 < n < 300 for n in Counter(row.id * 4 // 20_042 for row in sample).values()
    )
    assert_rows(stratified_sample(df.repartition(3), ["k"], "id", 20), *sample)
    reseeded_sample = stratified_sample(df, ["k"], "id", 20, seed=1).collect()
    assert len(set(sample) & set(reseeded_sample)) < 100
