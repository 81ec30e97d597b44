"""Tests for source data quality checks, using small inputs with hand-computed expected results."""

import math

from fleetfold.jobs import quality, what_if
from fleetfold.policy import STANDARD_IMPORT
from tests.support import assert_rows, write_estate
from tests.test_worked_examples import HIGH, LOW, WIDE, table


def test_import_settings_impact(spark, tmp_path):
    data_dir = write_estate(
        tmp_path,
        server_list=table(
            "system_name cores ram_gb cpu_speed purpose",
            ("refilled", None, 8, "2400"),
            ("faster", 4, 8, "2.60GHz"),
            ("dedicated", 4, 8, None, "DRM keys"),
            ("same", 4, None, "fast", "Customer"),
        ),
        inventory=table("hostname num_cores", ("refilled", 64), ("same", 64)),
        vm_servers=table("hostname cpu", ("refilled", 2)),
    )
    assert_rows(
        what_if.import_settings_impact(spark, data_dir),
        (
            1,
            1,
            1,
            None,
            "Refilled",
            "",
            2,
            64,
            8,
            8,
            2400,
            2400,
            "Many",
            "Many",
            LOW,
            WIDE,
        ),
        (
            2,
            None,
            None,
            None,
            "Faster",
            "",
            4,
            4,
            8,
            8,
            None,
            2600,
            "Many",
            "Many",
            LOW,
            LOW,
        ),
        (
            3,
            None,
            None,
            None,
            "Dedicated",
            "",
            4,
            4,
            8,
            8,
            None,
            None,
            "Many",
            "One",
            LOW,
            HIGH,
        ),
    )
    assert_rows(what_if.import_settings_impact(spark, data_dir, trial=STANDARD_IMPORT))


def test_source_coverage(spark, tmp_path):
    data_dir = write_estate(
        tmp_path,
        server_list=table(
            "system_name", ["a"], [" A.corp"], ["b"], ["c"], [".corp"], [None]
        ),
        inventory=table("hostname hostname__type", ["a"], ("b", "number"), ["d"]),
        vm_servers=table("hostname", ["D "]),
        vm_hosts=table("hostname", ["é"]),
        prod_master=table("hostname", ["É"], [""]),
    )
    assert_rows(
        quality.source_coverage(spark, data_dir),
        (True, True, False, False, False, 1, 3),
        (True, False, False, False, False, 2, 2),
        (False, True, True, False, False, 1, 2),
        (False, False, False, True, True, 1, 2),
    )


def test_duplicate_hosts(spark, tmp_path):
    rows = [
        ("a", "s1"),
        ["A"],
        ("a", "s2"),
        ("a", "s3", "number"),
        [""],
        ["a"],
        [""],
        [],
        [],
    ]
    data_dir = write_estate(
        tmp_path, inventory=table("hostname serial_number hostname__type", *rows)
    )
    expected = (3, "a", 2, 1, "s2"), (6, "a", 3, 1, None), (7, "", 2, 5, None)
    assert_rows(quality.duplicate_hosts(spark, data_dir), *expected)


def test_repeated_vm_names(spark, tmp_path):
    columns = "hostname cpu memory_gb"
    data_dir = write_estate(
        tmp_path,
        vm_servers=table(
            columns, ("a", 2, 8), ("b", 2, 8), ("b", 2, 9), ["c"], ["C"], [None]
        ),
        vm_hosts=table(columns, ("a", math.nan, 8), ("a", 2, None), (None, 1, 1)),
    )
    expected = ("a", 1, 2, False), ("b", 2, 0, True), (None, 1, 1, False)
    assert_rows(quality.repeated_vm_names(spark, data_dir), *expected)


def test_suspect_sizes(spark, tmp_path):
    web_rows = [
        (" Web", 2, 8),
        ("WEB", 1, 4),
        ("web", 1, 64),
        ("web", 1, 65),
        ("web", 8, 1),
    ]
    rows = [*web_rows, ("web", 1, 8), ("web", None, 8), ("web", 0, 8), (None, None, -1)]
    data_dir = write_estate(tmp_path, server_list=table("app_tier cores ram_gb", *rows))
    assert_rows(
        quality.suspect_sizes(spark, data_dir),
        (4, "web", 65, 4, "high"),
        (5, "web", 0.125, 4, "low"),
        (8, "web", None, 4, "not_positive"),
        (9, "", None, None, "not_positive"),
    )


def test_normalize_cpu_speeds(spark, tmp_path):
    cases = {
        (" 2399.9 ", "3 GHz"): (2399, "cpu_speed"),
        ("2 x 2.13ghz, 800 MHz", None): (2130, "cpu_speed"),
        ("unknown", "E5-2690 @ 2.9009 GHz"): (2900, "cpu_model_alt"),
        (None, "1800"): (1800, "cpu_model_alt"),
        ("1.2.3 GHz", "1234567890"): (None, None),
    }
    data_dir = write_estate(
        tmp_path, server_list=table("cpu_speed cpu_model_alt", *cases)
    )
    expected = ((row_id, *speed) for row_id, speed in enumerate(cases.values(), 1))
    assert_rows(quality.normalize_cpu_speeds(spark, data_dir), *expected)
