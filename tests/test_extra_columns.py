"""Test rules on extra columns (those not declared in any schema) and their flat sheet export."""

import csv
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from fleetfold import STANDARD_POLICY, Estate, Rule
from fleetfold.jobs import workbooks
from fleetfold.plans.consolidation import consolidation_plan
from fleetfold.plans.extras import FleetWithExtras
from fleetfold.plans.flat_sheet import write_flat_sheet
from tests.spreadsheets import RawXmlCell, workbook
from tests.support import assert_rows, write_estate
from tests.test_workbooks import make_file_records

YES, NO = (RawXmlCell(f'<c t="b"><v>{bit}</v></c>') for bit in (1, 0))
MARCH_2024 = RawXmlCell('<c s="1"><v>45360</v></c>')
SIZING_HEADERS = ["System name", "Present State Cores", "Present State RAM GB"]


def write_workbook_estate(base_dir, server_rows, inventory_rows=(), vm_rows=()):
    file_records = make_file_records(
        ("server_list", workbook({"List": server_rows})),
        ("inventory", workbook({"Inventory": inventory_rows})),
        ("vm", workbook({"Production Servers": vm_rows})),
    )
    return write_estate(base_dir / "data", workbooks=file_records)


def stored(dataset_dir, *columns):
    return sorted(zip(*pq.read_table(dataset_dir).select(columns).to_pydict().values()))


def read_csv_rows(dataset_dir):
    """Read a CSV dataset with Python's csv module and return its header and sorted rows."""
    headers, rows = set(), []
    for path in dataset_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *body = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), sorted(rows)


def test_team_annotations_override_targets_and_plan(spark, tmp_path, caplog):
    input_dir = write_workbook_estate(
        tmp_path,
        [
            [*SIZING_HEADERS, "Checked?", "Data Center", "Data Center"],
            ["unchecked", 8, 8, NO],
            ["too large", 49, 8, NO],
            ["only text", 8, 8, "False"],
            ["disputed", 8, 8],
            ["overruled", 8, 8, YES],
            ["noted", 8, 8, NO, None, "SEE LEFT"],
            ["comma", 8, 8, None, None, "see left, "],
            ["unsized"],
        ],
        [
            ["Server Name", "Checked?"],
            ["disputed", YES],
            ["overruled", NO],
            ["only text", NO],
        ],
        [["Hostname", "Checked?"], ["disputed", NO]],
    )
    servers_df = workbooks.classify_by_extra_columns(spark, input_dir, tmp_path)
    assert_rows(
        servers_df.select("system_name", "standard_target", "rules", "target"),
        ("Unchecked", "DL360-10-low", "0, 6", "DL360-10-high"),
        ("Too large", "DL580-10-low", "2", "DL580-10-low"),
        ("Only text", "DL360-10-low", "0", "DL360-10-low"),
        ("Disputed", "DL360-10-low", "0, 7", "DL580-10-low"),
        ("Overruled", "DL360-10-low", "0", "DL360-10-low"),
        ("Noted", "DL360-10-low", "0, 6, 8", "DL580-10-high"),
        ("Comma", "DL360-10-low", "0", "DL360-10-low"),
        ("Unsized", "", "", ""),
    )
    assert stored(
        tmp_path / "consolidation_plan", "target", "cores", "consolidated_count"
    ) == [
        ("", 0, None),
        ("DL360-10-high", 8, 1),
        ("DL360-10-low", 24, 1),
        ("DL580-10-high", 8, 1),
        ("DL580-10-low", 57, 1),
    ]
    assert stored(tmp_path / "unknown_headers", "rule_no", "header") == [
        (8, "Server Model.1")
    ]
    assert "Rule 8 tests the column 'Server Model.1'" in caplog.text


def test_custom_numeric_and_date_rules_apply_in_every_job(skewed_spark, tmp_path):
    input_dir = write_workbook_estate(
        tmp_path,
        [
            [*SIZING_HEADERS, "Owner's date"],
            ["a", 1, 1, MARCH_2024],
            *[["b", 1, 1, "2024-03-09"]] * 20,
        ],
        [
            ["Server Name", "# U"],
            ["a", "4"],
            ["b", RawXmlCell("<c><v>4E0</v></c>")],
            ["b", 1],
        ],
    )
    rules = [
        Rule("extra_number['Num U'] > 2", "Oversize"),
        Rule(r"EXTRA_DATE['Owner\'s date'] < DATE '2025-01-01'", "DL580-10-low"),
        Rule(
            """extra_number['num u'] > 2 OR element_at(extra_text, "# U") = '4'""",
            "none",
        ),
    ]
    policy = replace(STANDARD_POLICY, rules=rules)
    servers_df = workbooks.classify_by_extra_columns(
        skewed_spark, input_dir, tmp_path, policy
    )
    expected_counts = [("DL580-10-low", 1), ("Oversize", 20), ("", 20)]
    assert_rows(servers_df.groupBy("target").count(), *expected_counts)
    assert stored(tmp_path / "unknown_headers", "rule_no", "header") == [
        (2, "# U"),
        (2, "num u"),
    ]

    fleet = FleetWithExtras.of(Estate.load(skewed_spark, tmp_path / "imported"), policy)
    assert fleet.hot_hosted == ["'b'"]
    assert_rows(
        consolidation_plan(fleet, policy).select("target", "server_count"),
        *expected_counts,
    )

    plan_df = workbooks.plan_from_workbooks(
        skewed_spark, input_dir, tmp_path, policy, format="csv"
    )
    assert_rows(plan_df.select("target", "server_count"), *expected_counts)
    header, rows = read_csv_rows(tmp_path / "servers")
    assert header[-2:] == ["Num U", "Owner's date"]
    assert rows[0][-2:] == ["4", "2024-03-09 00:00:00"]


def test_wide_export_keeps_all_headers_and_special_characters(spark, tmp_path):
    special_header = ' "A",\nb.`c` '
    extra_headers = ["Owner", "owner", "cores", "cores_dup", special_header, "é🙂"]
    server_rows = [
        [*SIZING_HEADERS, *extra_headers],
        ["a", 0.1, 1, "ADA, ", "bob", 7, 8, ' "X", \\_x000D_\n y ', "\\N"],
        ["b", 0.2, 1, "ada", "BOB ", None, None, " ", "🙂🙂🙂"],
        ["c", None, 1, "Eve"],
    ]
    input_dir = write_workbook_estate(
        tmp_path,
        server_rows,
        [["Server Name", "Rack #"], ["a"], ["a"], ["unlisted", 1]],
    )
    workbooks.export_wide_servers(spark, input_dir, tmp_path)
    assert_rows(
        workbooks.export_wide_servers(spark, input_dir, tmp_path),
        (special_header, 0, 4, 3, 2, 0.4, 12),
        ("Owner", 1, 4, 4, 2, 0.4, 5),
        ("Rack Num", 2, 4, 0, 0, 0.0, 8),
        ("cores", 3, 4, 2, 1, 0.2, 5),
        ("cores_dup", 4, 4, 2, 1, 0.2, 9),
        ("owner", 5, 4, 3, 2, 0.4, 5),
        ("é🙂", 6, 4, 3, 2, 0.4, 3),
    )
    header, rows = read_csv_rows(tmp_path / "wide_servers")
    expected_headers = [
        special_header,
        "Owner",
        "Rack Num",
        "cores_dup_dup",
        "cores_dup",
        "owner",
        "é🙂",
    ]
    assert header[-8:] == ["target", *expected_headers]
    assert [row[-7:] for row in rows] == [
        *[[' "x", \\\r\n y ', "Ada", "", "7", "8", "Bob", "\\n"]] * 2,
        [" ", "Ada", "", "", "", "Bob ", "🙂🙂🙂"],
        ["", "Eve", "", "", "", "", ""],
    ]


@pytest.mark.parametrize("n_servers", [0, 600])
def test_flat_sheet_enforces_max_columns(spark, tmp_path, n_servers):
    header_expr = "'h' || lpad(id, 3, '0')"
    headers_df = spark.range(600).selectExpr(f"{header_expr} AS header")
    servers_df = spark.range(n_servers).selectExpr(
        "2D AS cores",
        f"array({header_expr}) AS extra_headers",
        "array('value') AS extra_values",
    )
    with pytest.raises(ValueError, match="over 600 columns"):
        write_flat_sheet(servers_df, headers_df, tmp_path, "sheet", max_columns=600)
    assert not (tmp_path / "sheet").exists()
    metrics = (600, 1, 1, 2.0, 5) if n_servers else (0, 0, 0, 0.0, 4)
    profile_df = write_flat_sheet(
        servers_df, headers_df, tmp_path, "sheet", max_columns=601
    ).profile()
    assert_rows(profile_df, *((f"h{n:03}", n, *metrics) for n in range(600)))


@pytest.fixture(scope="module")
def sample_servers(spark, sample_dir):
    rows = workbooks.servers_from_workbooks(spark, sample_dir).collect()
    return [(row, dict(zip(row.extra_headers, row.extra_values))) for row in rows]


def test_extra_column_rules_on_sample_data(spark, sample_dir, sample_servers):
    expected = []
    for row, extras in sample_servers:
        checked = extras.get("Checked?")
        checked_dup = extras.get("Checked?_dup")
        notes = extras.get("Data Center.1"), extras.get("Server Model.1")
        is_small = row.cores is not None and row.cores <= 48
        extra_rules = [
            ("6", "DL360-10-high", checked == "false" and is_small),
            ("7", "DL580-10-low", (checked, checked_dup) == ("true", "false")),
            ("8", "DL580-10-high", "See left" in notes),
        ]
        matched = [
            (row.rules, row.target),
            *(rule[:2] for rule in extra_rules if rule[2]),
        ]
        rule_numbers = ", ".join(numbers for numbers, _ in matched if numbers)
        base_values = (row[name] for name in workbooks.RETARGETED_COLUMNS[:-3])
        expected.append((*base_values, row.target, rule_numbers, matched[-1][1]))
    assert any(row[-1] != row[-3] for row in expected)
    assert_rows(workbooks.classify_by_extra_columns(spark, sample_dir), *expected)


def test_wide_export_on_sample_data(spark, sample_dir, sample_servers, tmp_path):
    profile_df = workbooks.export_wide_servers(spark, sample_dir, tmp_path)
    header, rows = read_csv_rows(tmp_path / "wide_servers")
    schema_columns = sample_servers[0][0].__fields__[:-2]
    extra_columns = header[len(schema_columns) :]
    assert header == [*schema_columns, *sorted(extra_columns)]
    assert {name for _, extras in sample_servers for name in extras} <= set(
        extra_columns
    )
    cells = sorted(
        [extras.get(name, "") for name in extra_columns] for _, extras in sample_servers
    )
    assert sorted(row[len(schema_columns) :] for row in rows) == cells

    expected = []
    for ordinal, name in enumerate(extra_columns):
        non_empty = [
            (extras[name], row.cores or 0.0)
            for row, extras in sample_servers
            if extras.get(name)
        ]
        values = {value for value, _ in non_empty}
        metrics = len(non_empty), len(values), sum(cores for _, cores in non_empty)
        expected.append(
            (name, ordinal, len(rows), *metrics, max(map(len, [name, *values])))
        )
    assert_rows(profile_df, *expected)
