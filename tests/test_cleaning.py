import pytest
from pyspark.errors import SparkRuntimeException

from fleetfold.operators import cleaning, columns
from tests.support import assert_rows, make_df


def test_filter_text_cells_uses_stored_type(spark):
    cells = [
        ("a", "text"),
        (None, None),
        (None, "text"),
        ("7", "number"),
        ("7", "text"),
    ]
    df = make_df(spark, "name string, name__type string", *cells)
    assert_rows(cleaning.filter_text_cells(df, "name"), ("a", "text"), ("7", "text"))
    assert_rows(cleaning.filter_text_cells(df.drop("name__type"), "name"), ("a",))


def test_update_where_applies_cases_sequentially(spark):
    df = make_df(
        spark, "label string, model string", ("", "vm"), ("", None), (None, "vm")
    )
    cases = [("label = '' AND model = 'vm'", "guest"), ("label = ''", "metal")]
    updated = cleaning.update_where(df, "label", cases)
    assert_rows(updated, ("guest", "vm"), ("metal", None), (None, "vm"))


def test_coalesce_applies_fallbacks_in_order_and_preserves_type(spark):
    df = make_df(
        spark, "a double, b int, c double", (0, 4, 8), (None, 4, 8), (None, None, 8)
    )
    filled = cleaning.coalesce_columns(df, {"a": ["b", "c"]}).select("a")
    assert filled.dtypes == [("a", "double")]
    assert_rows(filled, (0,), (4,), (8,))


def test_recode_matches_exactly_and_does_not_chain(spark):
    df = make_df(spark, "x string", ("a",), ("b",), ("A",), (None,))
    assert_rows(
        cleaning.recode(df, "x", {"a": "b", "b": "c"}), ("b",), ("c",), ("A",), (None,)
    )


def test_lenient_cast_truncates_decimals_and_nulls_invalid_values(spark):
    df = make_df(
        spark, "x string", ("2400.9",), ("-1.9",), ("3GHz",), ("9" * 30,), (None,)
    )
    result = cleaning.cast_strict(df, "x", on_error="null")
    assert_rows(result, (2400,), (-1,), (None,), (None,), (None,))


@pytest.mark.parametrize("value", ["3.00GHz", None])
def test_strict_cast_error_includes_invalid_value(spark, value):
    with pytest.raises(
        SparkRuntimeException, match=f"Unusable value in x: {value or 'null'}"
    ):
        cleaning.cast_strict(
            make_df(spark, "x string", ("1",), (value,)), "x"
        ).collect()


def test_text_cleaning_preserves_non_string_columns_and_special_column_names(spark):
    df = make_df(
        spark,
        "`OS.1` string, `Max %` double",
        ("A, B, , ", None),
        (None, 1.0),
        ("a,", 2.0),
    )
    cleaned = cleaning.strip_suffix(
        cleaning.fill_null_text(cleaning.sentence_case(df)), ", "
    )
    assert cleaned.columns == df.columns
    assert_rows(cleaned, ("A, b, ", None), ("", 1.0), ("A,", 2.0))
    replaced = cleaning.replace_in_text(df, r"(\w),", "$1;")
    assert_rows(replaced, ("A; B; , ", None), (None, 1.0), ("a;", 2.0))


def test_nan_becomes_null(spark):
    df = spark.sql(
        "SELECT double('NaN') AS a, float('NaN') AS b, 'NaN' AS c, 1.5D AS d"
    )
    assert_rows(cleaning.nan_to_null(df), (None, None, "NaN", 1.5))


def test_columns_are_renamed_reordered_and_hidden(spark):
    df = make_df(spark, "`# Cores` int, b int, `Max # used` int, key int", (1, 2, 3, 4))
    df = columns.order_columns(
        columns.rewrite_headers(df, "#", "Num"), ["key"], sort_rest=True
    )
    assert df.columns == ["key", "Max Num used", "Num Cores", "b"]
    assert_rows(columns.visible_columns(df, ["b", "KEY", "absent"]), (4, 3, 1))


def test_rename_allows_swaps_and_rejects_duplicate_names(spark):
    df = make_df(spark, "a int, b int", (1, 2))
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    with pytest.raises(ValueError, match="repeat"):
        columns.rename_columns(df, {"a": "B"})


def test_pushdown_barrier_prevents_inlining_into_filter(spark):
    df = columns.add_pushdown_barrier(
        spark.range(9).selectExpr("id", "md5(string(id)) AS digest"), "digest"
    )
    filtered = df.filter("digest < '2' OR digest > 'e'")
    assert filtered._jdf.queryExecution().optimizedPlan().toString().count("md5") == 1
    assert_rows(filtered.select("id"), (3,), (5,), (6,))
