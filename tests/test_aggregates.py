import pytest

from fleetfold.operators import aggregates
from tests.support import assert_rows, make_df


def test_key_named_total_is_distinct_from_grand_total(spark):
    df = make_df(
        spark, "k string, v int", ("Total", 1), (None, None), ("a", None), ("a", 2)
    )
    assert_rows(
        aggregates.count_with_total(df, "k"),
        *[("Total", 1, False), (None, 1, False), ("a", 2, False), ("Total", 4, True)],
    )
    assert_rows(
        aggregates.count_values_with_total(df, "k", "v"),
        *[("Total", 1, False), (None, 0, False), ("a", 1, False), ("Total", 2, True)],
    )


def test_summary_has_no_subtotals(spark):
    df = make_df(spark, "n int, a string, b string", (1, "x", "y"), (1, "x", "z"))
    assert_rows(
        aggregates.summarize_with_total(df, ["n", "a", "b"], {"rows": "count(*)"}),
        *[
            (1, "x", "y", 1, False),
            (1, "x", "z", 1, False),
            (None, "Total", "", 2, True),
        ],
    )


def test_crosstab_infers_columns_and_leaves_empty_cells_null(spark):
    rows = [("web", "x"), ("web", ""), ("db", "x"), (None, "z"), ("db", None)]
    table = aggregates.crosstab(
        make_df(spark, "tier string, to string", *rows), ["tier"], "to"
    )
    assert table.columns == ["tier", "blank", "x", "total", "is_total"]
    assert_rows(
        table,
        ("web", 1, 1, 2, False),
        ("db", None, 1, 1, False),
        ("Total", 1, 2, 3, True),
    )


def test_crosstab_rejects_name_collisions_and_too_many_pivot_values(spark):
    session = spark.newSession()
    df = make_df(session, "k int, v string", (1, "a"), (1, "A"))
    with pytest.raises(ValueError, match="distinct names"):
        aggregates.crosstab(df, ["k"], "v")
    session.conf.set("spark.sql.pivotMaxValues", "1")
    with pytest.raises(ValueError, match="too many"):
        aggregates.crosstab(df, ["k"], "v")


def test_values_are_ordered_by_first_occurrence(spark):
    df = make_df(spark, "no int, v string", (3, "a"), (1, None), (2, "b"), (4, "b"))
    assert aggregates.distinct_values(df, "v", "no").collect() == [
        (None, 1),
        ("b", 2),
        ("a", 3),
    ]
    assert_rows(aggregates.first_value(df, "v", ["no"]), (None,))


def test_all_null_or_empty_group_sums_to_zero(spark):
    df = make_df(spark, "k int, v double, n int", (1, None, 1), (2, 1.5, 4))
    assert_rows(aggregates.group_sum(df, ["k"], "v", weight="n"), (1, 0.0), (2, 6.0))
    assert_rows(aggregates.total_sum(df.limit(0), "v"), (0.0,))


def test_widths_ignore_nulls_and_count_code_points(spark):
    df = make_df(
        spark,
        "os string, n double, size double, at timestamp_ntz",
        ("🔧🔧🔧", None, 16777216.0, "2024-03-09 07:05:00.123"),
    )
    assert_rows(
        aggregates.profile_widths(df), ("os", 3), ("n", 1), ("size", 10), ("at", 19)
    )
