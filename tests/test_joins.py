import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetfold.operators import joins
from fleetfold.operators.duplicates import drop_repeated_keys, keep_last
from fleetfold.operators.skew import HotKeys, collapse_rows, hot_join_keys, salted_join
from tests.support import assert_rows, make_df

KEY_LISTS = st.lists(
    st.sampled_from(["a", "b", "c", "d", None]), min_size=1, max_size=30
)


def test_outer_merge_suffixes_duplicate_columns_and_never_matches_null_keys(
    either_spark,
):
    left = make_df(
        either_spark, "host string, env string", ("a", "prod"), *[(None, "x")] * 20
    )
    right = make_df(
        either_spark,
        "host string, env string",
        ("a", "test"),
        ("b", "dev"),
        (None, "y"),
    )
    merged = joins.outer_merge(left, right, "host")
    assert merged.columns == ["host", "env", "env_dup"]
    null_key_rows = [(None, "x", None)] * 20 + [(None, None, "y")]
    assert_rows(merged, ("a", "prod", "test"), ("b", None, "dev"), *null_key_rows)


def test_patch_missing_preserves_non_null_values(spark):
    primary = make_df(spark, "size int, host string", (None, "a"), (0, "b"))
    fallback = make_df(spark, "host string, size int", ("a", 8), ("b", 9), ("c", 1))
    assert_rows(
        joins.patch_missing(primary, fallback, "host", "left"), (8, "a"), (0, "b")
    )
    assert_rows(
        joins.patch_missing(primary, fallback, "host"), (8, "a"), (0, "b"), (1, "c")
    )


def test_columns_differing_only_in_case_are_not_merged(spark):
    primary = make_df(spark, "host string, `Server model` string", ("a", None))
    fallback = make_df(spark, "host string, `Server Model` string", ("a", "T80"))
    patched = joins.patch_missing(primary, fallback, "host")
    assert patched.columns == ["host", "Server model", "Server Model_dup"]
    assert_rows(patched, ("a", None, "T80"))


def test_semi_and_anti_joins_are_complementary(spark):
    df = make_df(spark, "k int", (1,), (1,), (2,), (None,))
    other = make_df(spark, "k bigint", (1,), (1,), (None,))
    assert_rows(joins.semi_join(df, other, ["k"]), (1,), (1,))
    assert_rows(joins.anti_join(df, other, ["k"]), (2,), (None,))


def test_natural_join_requires_a_common_column(spark):
    left = make_df(spark, "a int, b int, x int", (1, 1, 5), (1, 2, 6))
    right = make_df(spark, "b int, a int, y int", (2, 1, 7))
    assert_rows(joins.natural_join(left, right), (1, 2, 6, 7))
    with pytest.raises(ValueError, match="share no column"):
        joins.natural_join(left.select("x"), right)


def test_lookup_uses_first_catalog_match_even_if_value_is_null(spark):
    entries = [(2, "a", 8), (1, "a", None), (3, "b", 4)]
    catalog = make_df(spark, "no int, name string, size int", *entries)
    df = make_df(spark, "name string", ("a",), ("b",), ("c",))
    result = joins.lookup(df, catalog, "name", ["size"], "no")
    assert_rows(result, ("a", None), ("b", 4), ("c", None))


def test_drop_repeated_keys_removes_all_rows_with_duplicate_keys(spark):
    df = make_df(
        spark, "k string, v int", ("a", None), ("b", 1), ("b", 1), (None, 2), (None, 3)
    )
    assert_rows(drop_repeated_keys(df, ["k"]), ("a", None))
    assert_rows(drop_repeated_keys(df.filter("v = 2"), ["k"]), (None, 2))


def test_keep_last_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "k int, no int, v string",
        (1, None, "x"),
        (1, 2, None),
        (None, None, "y"),
    )
    assert_rows(keep_last(df, ["k"], ["no"]), (1, 2, None), (None, None, "y"))


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@given(left_keys=KEY_LISTS, right_keys=KEY_LISTS)
def test_salted_join_matches_unsalted_join(spark, how, left_keys, right_keys):
    left = make_df(
        spark, "l int, k string", *enumerate([*left_keys, "left only", "both"])
    )
    right = make_df(
        spark, "r int, k string", *enumerate([*right_keys, "right only", "both"])
    )

    def make_hot_keys(keys, row_id, base_salt_count):
        return HotKeys(
            {f"'{key}'": base_salt_count + len(key) for key in keys if key}, [row_id]
        )

    left_hot = make_hot_keys([*left_keys[:2], "left only", "both"], "l", 3)
    right_hot = make_hot_keys([*right_keys[:2], "right only", "both"], "r", 20)
    salted = salted_join(left, right, "k", how, left_hot, right_hot)
    assert_rows(salted, *left.join(right, "k", how).collect())


@pytest.mark.parametrize(
    "hot, other",
    [
        ("array(NULL, 1)", "array(1, NULL)"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
)
def test_outer_merge_handles_keys_whose_hash_and_equality_disagree(
    skewed_spark, hot, other
):
    left = skewed_spark.range(40).selectExpr("id", f"{hot} AS k")
    right = skewed_spark.range(1).selectExpr("id AS partner", f"{other} AS k")
    expected = left.join(right, "k", "full").drop("k").collect()
    assert_rows(joins.outer_merge(left, right, "k").drop("k"), *expected)


def test_hot_keys_are_detected_by_row_count_or_join_output_size(spark):
    def make_keys_df(hot_key):
        return spark.range(300_000).selectExpr(
            f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id < 9000 THEN 'paired' ELSE string(id) END"
        )

    left_hot, right_hot = hot_join_keys(
        make_keys_df("'template'"), make_keys_df("NULL")
    )
    assert "'template'" in left_hot and "NULL" in right_hot
    assert sorted([*left_hot, *right_hot]) == ["'paired'", "'template'", "NULL"]


def test_collapse_rows_preserves_row_counts_as_weights(spark):
    df = make_df(
        spark, "id int, k string, v int", (1, "hot", 5), (2, "hot", 6), (3, None, 7)
    )
    assert_rows(
        collapse_rows(df, "k = 'hot'", ["k"], "id", "n"),
        (1, "hot", None, 2),
        (3, None, 7, 1),
    )
