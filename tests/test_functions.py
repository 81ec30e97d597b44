from datetime import date

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fleetfold.functions import numbers, parsing, text
from fleetfold.functions.sql import literal, is_in, quoted
from fleetfold.operators.aggregates import aggregate
from tests.support import assert_rows, make_df


def evaluate(spark, function, values, data_type="string"):
    input_df = make_df(spark, f"x {data_type}", *([value] for value in values))
    return dict(input_df.selectExpr("x", function("x")).collect())


@given(st.lists(st.text(), max_size=30))
def test_string_literals_round_trip(spark, texts):
    texts += [
        "it's",
        "\\",
        "\\'",
        "${spark.app.name}",
        "$\\{",
        "\\u0041",
        "a\\%",
        "-- /* ",
        "\n\0",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_numeric_boolean_and_null_literals_round_trip(spark):
    values = [0.1, -1e-300, 1e22, float("inf"), 2**62, True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quotes_column_names_with_special_characters(spark):
    names = ["Max CPU %", "OS.1", "a`b", "~EOSL"]
    assert (
        spark.range(1).selectExpr(*(f"1 AS {quoted(name)}" for name in names)).columns
        == names
    )


def test_is_in_never_returns_null(spark):
    actual = evaluate(spark, lambda x: is_in(x, ["'a'"]), ["a", "b", None])
    assert actual == {"a": True, "b": False, None: False}


def test_short_names(spark):
    expected = {
        " ÉVR-1 .corp.example": "évr-1",
        "a": "a",
        " .x": None,
        "": None,
        "\tb": "\tb",
    }
    assert evaluate(spark, text.short_name, expected) == expected


def test_only_the_first_character_is_capitalized(spark):
    expected = {
        "EAST site": "East site",
        "9TH Floor": "9th floor",
        "éVR": "Évr",
        " A": " a",
    }
    expected |= {"🔧Fix": "🔧fix", "": "", None: None}
    assert evaluate(spark, text.capitalized, expected) == expected


def test_parses_cpu_speeds_to_mhz(spark):
    expected = {
        "2.13GHz": 2130,
        " 2399.9 ": 2399,
        "Q3-1130 @ 2.40GHz": 2400,
        "2600  mhz or 3 GHz": 2600,
        "1.0059999999999999999999999999999999999999999 ghz": 1005,
        "1.2.3GHz": None,
        "1234567890": None,
        "1234567890MHz": None,
        "2600\n": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, parsing.speed_mhz, expected) == expected


def test_parses_dates(spark):
    expected = {
        " 2027-03-28 ": date(2027, 3, 28),
        "3/1/2027": date(2027, 3, 1),
        "2027": date(2027, 12, 31),
        **dict.fromkeys(
            ["02/31/2027", "2027-3-28", "2027-03-28 10:00", "TBD", "", None]
        ),
    }
    assert evaluate(spark, parsing.typed_date, expected) == expected


@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False).filter(bool), max_size=200
    )
)
def test_plain_length_matches_shortest_decimal_representation(spark, values):
    values += [
        0.0,
        8.0,
        -3.75,
        1e7,
        12345678.5,
        2e23,
        0.00099,
        -1e-5,
        2.82879384806159e17,
    ]
    expected = {
        value: len(np.format_float_positional(value, trim="0")) for value in values
    }
    assert evaluate(spark, numbers.plain_length, values, "double") == expected


def test_exact_sum_avoids_extra_machine_from_rounding_error(spark):
    pools = {
        0.1: 480,
        0.8: 60,
        48 / 7: 7,
        2 / 3: 72,
        8 / 3: 18,
        48 / 13: 13,
        1e-13: 1,
        1e-300: 1,
    }
    servers_df = make_df(
        spark, "cores double", *([size] for size, n in pools.items() for _ in range(n))
    )
    demand_df = aggregate(servers_df, ["cores"], demand=numbers.exact_sum("cores"))
    assert_rows(
        demand_df.selectExpr(numbers.required_machines("demand", "48")),
        *[[1]] * len(pools),
    )


def test_exact_sum_handles_large_weights_and_values(spark):
    products = {
        ("0.1D", "3000000001"): 300000000.1,
        ("4e15D", "-2"): -8e15,
        ("1e26D", "2"): 2e26,
    }
    sums_df = spark.range(1).selectExpr(
        *(numbers.exact_sum(*factors) for factors in products)
    )
    assert list(sums_df.first()) == list(products.values())


def test_exact_sum_avoids_catastrophic_cancellation(spark):
    sizes_df = make_df(
        spark, "size double", [0.1], [1e26], [0.2], [None], [-1e26], [-4.0]
    )
    assert sizes_df.selectExpr(numbers.exact_sum("size")).first()[0] == -3.7


def test_required_machines_rounds_up_using_decimal_arithmetic(spark):
    cases = [
        (2.1, 0.3, 7),
        (48.00000000000001, 48.0, 2),
        (0.0, 48.0, 0),
        (-50.0, 48.0, -1),
    ]
    cases += [
        (72.0, 48.0, 2),
        (4.8e15, 48.0, 10**14),
        (1e26, 48.0, None),
        (1.0, 0.0, None),
    ]
    pools_df = make_df(
        spark, "demand double, capacity double", *(case[:2] for case in cases)
    )
    assert_rows(
        pools_df.selectExpr("*", numbers.required_machines("demand", "capacity")),
        *cases,
    )
