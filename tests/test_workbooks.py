import hashlib
import re
from collections import defaultdict
from datetime import datetime
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from fleetfold.jobs import planning, steps, streams, workbooks
from fleetfold.plans import intake
from fleetfold.plans.intake import BOOKS, name_header, sheet_fields
from fleetfold.policy import STANDARD_IMPORT, policy_from_json
from fleetfold.sources.schemas import NAME_COLUMNS, TYPED_NAME_TABLES, Field
from fleetfold.sources.workbooks import scan_workbooks
from tests.spreadsheets import RawXmlCell, read_sample_workbook, workbook
from tests.support import (
    assert_rows,
    estate,
    get_executed_plan,
    read_records,
    write_estate,
)

SERVER_LIST = workbook(
    {
        "any name": [
            [
                "Present State RAM GB",
                "System name",
                "Present State Cores",
                "Data Center",
            ],
            ["64", "a", None, "NORTH"],
            [64, "b", "40", "north"],
        ],
        "ignored": [["System name"], ["c"]],
    }
)
INVENTORY = workbook({"Inventory": [["Server Name", "# Cores"], ["a", 16], [7, 1]]})


def make_file_records(*files):
    return [
        {"file_name": f"{kind}.xlsx", "book_kind": kind, "file_bytes": content}
        for kind, content in files
    ]


def test_parses_all_cell_types(spark, tmp_path):
    strings = "<si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t>N/A</t></si>"
    cells = {
        '<c t="s"><v>0</v></c>': ("text", "rich "),
        '<c t="s"><v>1</v></c>': None,
        '<c t="inlineStr"><is><t>007</t></is></c>': ("text", "007"),
        '<c t="inlineStr"><is><t> N/A</t></is></c>': ("text", " N/A"),
        '<c t="str"><f>A1</f><v>a_x000D_b_xD800_</v></c>': ("text", "a\rb_xD800_"),
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c t="b"><v>0</v></c>': ("boolean", "false"),
        "<c><f>1+1</f><v>2.50E+1</v></c>": ("number", "2.50E+1"),
        "<c><f>1+1</f></c>": None,
        '<c s="1"/>': None,
        '<c s="1"><v>45360.29513888</v></c>': ("date", "2024-03-09 07:05:00"),
        '<c s="2"><v>1</v></c>': ("date", "1899-12-31 00:00:00"),
        '<c s="3"><v>1</v></c>': ("number", "1"),
        '<c s="1"><v>1e20</v></c>': ("number", "1e20"),
        '<c t="d"><v>2024-03-09T07:05:00Z</v></c>': ("date", "2024-03-09 07:05:00"),
    }
    content = workbook({"s": [["h"], *([RawXmlCell(cell)] for cell in cells)]}, strings)
    content_1904 = workbook(
        {"s": [["h"], [RawXmlCell('<c s="1"><v>1</v></c>')]]},
        settings='<workbookPr date1904="1"/>',
    )
    data_dir = write_estate(
        tmp_path, workbooks=make_file_records(("vm", content), ("other", content_1904))
    )
    expected = [
        (1, "s", row, 1, "h", *cell)
        for row, cell in enumerate(cells.values(), 2)
        if cell
    ]
    expected.append((2, "s", 2, 1, "h", "date", "1904-01-02 00:00:00"))
    assert_rows(workbooks.scan_workbook_cells(spark, data_dir), *expected)


def test_renames_blank_and_duplicate_headers(spark, tmp_path):
    rows = [
        ["OS", None, "OS", "NA", "os", "OS", 7],
        [1] * 7 + [RawXmlCell('<c r="AB2"><v>1</v></c>')],
    ]
    data_dir = write_estate(
        tmp_path, workbooks=make_file_records(("vm", workbook({"s": rows})))
    )
    headers = ["OS", "Unnamed: 1", "OS.1", "Unnamed: 3", "os", "OS.2", "7"]
    cells_df = workbooks.scan_workbook_cells(spark, data_dir).select(
        "sheet_column", "header"
    )
    assert_rows(cells_df, *enumerate(headers, 1), (28, "Unnamed: 27"))


def test_casts_cells_to_declared_field_types(spark):
    date_cell = RawXmlCell('<c s="1"><v>45360</v></c>')
    bool_cell = RawXmlCell('<c t="b"><v>1</v></c>')
    values = [
        RawXmlCell("<c><v>1E2</v></c>"),
        "-1.5",
        "1e2",
        "4 ",
        "4\n",
        date_cell,
        bool_cell,
    ]
    content = workbook(
        {"first": [], "second": [["n", "t", "b"], *([v] * 3 for v in values)]}
    )
    fields = [Field("n", "double", "n"), Field("t", "timestamp_ntz", "t")]
    fields += [Field("b", "boolean", "b"), Field("absent", "string", "N")]
    df = scan_workbooks(
        estate(spark, workbooks=make_file_records(("x", content)))["workbooks"],
        fields,
        1,
    )
    assert_rows(
        df.select("n", "t", "b", "absent"),
        (100.0, None, None, None),
        (-1.5, None, None, None),
        *[(None, None, None, None)] * 3,
        (None, datetime(2024, 3, 9), None, None),
        (None, None, True, None),
    )


def test_invalid_workbooks_are_reported_and_quarantined(spark, tmp_path):
    # Synthetic corrupt files.
    malformed_workbook = workbook(
        {"a": [["System name"], ["x"]], "b": [[RawXmlCell("<c>")]]}
    )
    files = make_file_records(
        ("server_list", SERVER_LIST),
        ("server_list", SERVER_LIST),
        ("server_list", SERVER_LIST[:-40]),
        ("server_list", b""),
        ("server_list", malformed_workbook),
        ("inventory", SERVER_LIST),
        (
            "vm",
            workbook(
                {"Production Servers": [["Hostname"], ["NA"]], "Production Hosts": []}
            ),
        ),
        ("photos", SERVER_LIST),
    )
    data_dir = write_estate(tmp_path / "data", workbooks=files)
    assert_rows(
        workbooks.validate_workbooks(spark, data_dir),
        (1, "server_list", "ok", 2, None),
        (2, "server_list", "ok", 2, 1),
        *((file_id, "server_list", "unreadable", None, None) for file_id in (3, 4, 5)),
        (6, "inventory", "no_sheet", None, None),
        (6, "prod_master", "no_sheet", None, None),
        (7, "vm_servers", "empty", 0, None),
        (7, "vm_hosts", "no_key", 0, None),
    )
    assert workbooks.load_server_list_workbooks(spark, data_dir, tmp_path).count() == 4
    quarantine = pq.read_table(tmp_path / "server_list_quarantine")
    assert sorted(quarantine["file_id"].to_pylist()) == [3, 4, 5]
    assert quarantine["error"].null_count == 0


def test_builds_plan_from_workbook_directory(spark, tmp_path):
    files = {
        "team a/Server_list 2025.xlsx": SERVER_LIST,
        "vm/server_list copy.XLSX": SERVER_LIST,
        "inventory/march.xlsx": INVENTORY,
        "inventory/~$march.xlsx": b"a lock file, made up for the test",
        "vmware prices.xlsx": INVENTORY,
        "inventory.txt": b"not a workbook",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    expected_row = ("North", "", "Many", "DL360-10-low", 56.0, 2, 2)
    assert_rows(
        workbooks.plan_from_workbooks(spark, tmp_path / "in", tmp_path / "out"),
        expected_row,
    )
    assert len(list((tmp_path / "out").glob("[a-z]*"))) == 10
    quarantine_statuses = pq.read_table(tmp_path / "out/imported/quarantine")[
        "status"
    ].to_pylist()
    assert sorted(quarantine_statuses) == [
        "no_sheet",
        "unknown_kind",
        "unreadable",
        "unreadable",
    ]
    assert_rows(
        planning.consolidation_plan(spark, tmp_path / "out/imported"), expected_row
    )


@pytest.mark.parametrize("broadcast_files", [0, 1_000])
def test_deduplicates_files_without_sorting_or_aggregating_bytes(
    spark, sample_dir, monkeypatch, broadcast_files
):
    monkeypatch.setattr(
        "fleetfold.sources.workbooks.MOST_BROADCAST_FILES", broadcast_files
    )
    files_df = intake.delivered_files(spark, sample_dir)
    deduplicated_df = intake.distinct_deliveries(
        files_df, intake.delivery_index(files_df)
    )
    plan = get_executed_plan(deduplicated_df)
    assert "Sort" not in plan and not re.search("Aggregate.*file_bytes", plan)
    assert (
        deduplicated_df.count()
        == files_df.select("book_kind", "file_bytes").distinct().count()
    )


def test_reads_custom_sheet_names_and_propagates_extra_columns(spark, tmp_path):
    server_rows = [
        ["System name", "Owner", "Num U", None],
        ["a", "ADA, ", None, 7.5],
        ["b"],
        ["c"],
    ]
    inventory_rows = [
        ["Server Name", "Owner", "# U", "Num U", "Old Server Name", "Rack", "# Cores"]
    ]
    inventory_rows += [
        ["a", "bob", 1, 2, "X", None, 8],
        ["elsewhere", *[None] * 4, "r1"],
        [7, *"xxxxx"],
    ]
    vm_rows = [["Hostname", "Rack", "Pool #", "Owner"], ["b", "R2", "gold"]]
    files = make_file_records(
        ("server_list", workbook({"Notes": [["x"]], "Scope": server_rows})),
        ("inventory", workbook({"Assets": inventory_rows})),
        ("vm", workbook({"Production Servers": vm_rows})),
        ("vm", workbook({"Production Servers": vm_rows})),
    )
    data_dir = write_estate(tmp_path / "data", workbooks=files)
    sheets = '{"server_list": "Scope", "inventory": "Assets"}'
    policy = policy_from_json(f'{{"importing": {{"sheets": {sheets}}}}}')
    servers_df = workbooks.servers_from_workbooks(
        spark, data_dir, tmp_path, policy
    ).orderBy("list_row")
    extras = [
        {"Num U": "1", "Old Hostname": "X", "Owner": "Ada", "Unnamed: 3": "7.5"},
        {"Pool Num": "Gold", "Rack_dup": "R2"},
        {},
    ]
    assert [(*row[:8], row.cores) for row in servers_df.collect()] == [
        (1, 2, 2, 2, None, None, None, "A", 8.0),
        (1, 3, None, None, 3, "Production Servers", 2, "B", None),
        (1, 4, None, None, None, None, None, "C", None),
    ]
    assert [row[-2:] for row in servers_df.collect()] == [
        ([*e], [*e.values()]) for e in extras
    ]

    with pytest.raises(ValueError, match="Unusable CPU speed"):
        workbooks.plan_from_workbooks(spark, data_dir, tmp_path, policy, strict=True)
    assert not (tmp_path / "servers").exists()
    workbooks.plan_from_workbooks(spark, data_dir, tmp_path, policy, extra_columns=True)
    report = pq.read_table(tmp_path / "servers").sort_by("ordinal")
    assert report["extra_values"].to_pylist() == [[*e.values()] for e in extras]


def test_validates_latest_files_independently_per_team(spark, tmp_path):
    def make_server_list(*rows):
        return workbook(
            {"s": [["System name", "CPU Speed", "Present State RAM GB"], *rows]}
        )

    def make_inventory(*rows):
        return workbook(
            {
                "Inventory": [["Server Name", "# Cores"], *rows],
                "Prod Master": [["ServerName"]],
            }
        )

    vm = workbook(
        {"Production Servers": [["Hostname"]], "Production Hosts": [["Hostname"]]}
    )
    contents_by_team = {
        "x/North/": (
            make_server_list(["b", 2400, 8], ["a", 2400, 8]),
            make_inventory(["a", 40], ["b", 9]),
            vm,
        ),
        "x/north/": (
            make_server_list(["a", "2.40GHz", 8]),
            make_inventory(["a", 4]),
            vm,
        ),
        "": (make_server_list(), make_inventory(), vm),
        "slow/": (
            make_server_list(["a", "fast", 8], ["b", 2400]),
            make_inventory(["a", 4], ["a", 5]),
            vm,
        ),
        "unsized/": (make_server_list(["a", 2400, 8]), make_inventory(), vm),
        "broken/": (make_server_list(["a"]), b"cut off", vm),
        "late/": (b"cut off",),
    }
    files = [
        {"file_name": "x/north/old.xlsx", "book_kind": "vm", "file_bytes": b"cut off"}
    ]
    for team, contents in contents_by_team.items():
        files += [
            file | {"file_name": f"{team}f.xlsx"}
            for file in make_file_records(*zip(BOOKS, contents))
        ]
    data_dir = write_estate(tmp_path / "data", workbooks=files)
    assert_rows(
        workbooks.strict_team_runs(spark, data_dir, tmp_path),
        ("x/North", "ok", 0, 2, 49.0, 2),
        ("x/north", "ok", 0, 1, 4.0, 1),
        ("", "ok", 0, 0, 0.0, 0),
        ("slow", "bad_speed", 2, None, None, None),
        ("unsized", "no_target", 1, None, None, None),
        ("broken", "bad_sheet", 2, None, None, None),
        ("late", "missing_file", 2, None, None, None),
    )

    def read_sorted_rows(dataset, *columns):
        return sorted(
            zip(*pq.read_table(tmp_path / dataset).select(columns).to_pydict().values())
        )

    assert len(list(tmp_path.glob("team_*"))) == 10
    expected_servers = [("x/North", 0, "A"), ("x/North", 1, "B"), ("x/north", 0, "A")]
    assert (
        read_sorted_rows("team_servers", "team", "ordinal", "system_name")
        == expected_servers
    )
    totals = [(True, "", 0), (True, "x/North", 2), (True, "x/north", 1)]
    assert (
        read_sorted_rows("team_target_counts", "is_total", "team", "server_count")[2:]
        == totals
    )
    assert len(read_sorted_rows("team_rules", "team")) == 3 * 6


def test_team_partitions_are_written_in_parallel_and_listed_once(
    spark, tmp_path, monkeypatch
):
    contents = (
        workbook(
            {
                "s": [
                    ["System name", "CPU Speed", "Present State RAM GB"],
                    ["a", 2400, 8],
                ]
            }
        ),
        workbook(
            {
                "Inventory": [["Server Name", "# Cores"], ["a", 4]],
                "Prod Master": [["ServerName"]],
            }
        ),
        workbook(
            {"Production Servers": [["Hostname"]], "Production Hosts": [["Hostname"]]}
        ),
    )
    base_files = make_file_records(*zip(BOOKS, contents))
    files = [
        file | {"file_name": f"{team}/f.xlsx"}
        for team in range(20)
        for file in base_files
    ]
    data_dir = write_estate(tmp_path / "data", workbooks=files)
    loaded_datasets = []
    original_load = type(spark.read).load

    def spy_load(reader, path, *args, **kwargs):
        loaded_datasets.append(path.rpartition("/")[2])
        return original_load(reader, path, *args, **kwargs)

    monkeypatch.setattr(type(spark.read), "load", spy_load)
    summary_df = workbooks.strict_team_runs(spark, data_dir, tmp_path)
    assert_rows(summary_df, *((str(team), "ok", 0, 1, 4.0, 1) for team in range(20)))
    output_dirs = set(tmp_path.glob("team_*")) - {tmp_path / "team_faults"}
    assert len(output_dirs) == 9
    for dataset in output_dirs:
        task_ids = [file.name.split("-")[1] for file in dataset.glob("folder=*/part-*")]
        assert len(task_ids) == len(list(dataset.glob("folder=*"))) == 20
        assert len(set(task_ids)) >= min(spark.sparkContext.defaultParallelism, 2)
    assert {dataset.name for dataset in output_dirs} & set(loaded_datasets) == {
        "team_consolidation_plan"
    }


class ExpectedSheet(NamedTuple):
    """A required sheet of a sample workbook, as parsed by the reference reader."""

    file_id: int
    digest: str
    copy_of: int | None
    table: str
    tab: str
    status: str
    rows: dict | None

    def records(self, text_names_only=True):
        for row_number, cells in (self.rows or {}).items():
            name_type = cells.get(name_header(self.table), (0, None))[1]
            if (
                name_type == "text"
                or self.table not in TYPED_NAME_TABLES
                or not text_names_only
            ):
                lineage = {
                    "file_id": self.file_id,
                    "sheet_name": self.tab,
                    "sheet_row": row_number,
                }
                values = {
                    field.name: cast_value(*cells[field.header][1:], field.type)
                    for field in sheet_fields(self.table)
                    if field.header in cells
                }
                yield lineage | values | {"hostname__type": name_type}


def cast_value(cell_type, text, data_type):
    if data_type == "double":
        return (
            float(text)
            if cell_type == "number" or re.fullmatch(r"-?\d+(\.\d+)?", text)
            else None
        )
    if data_type == "timestamp_ntz":
        return datetime.fromisoformat(text) if cell_type == "date" else None
    return text


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    files = sorted(
        read_records(sample_dir, "workbooks"), key=lambda file: file["file_id"]
    )
    return [(file, read_sample_workbook(file["file_bytes"])) for file in files]


@pytest.fixture(scope="module")
def owed(sample_files):
    expected_sheets, first_file_ids = [], {}
    for file, sheets in sample_files:
        digest = hashlib.sha256(file["file_bytes"]).hexdigest()
        copy_of = first_file_ids.get((digest, file["book_kind"]))
        first_file_ids.setdefault((digest, file["book_kind"]), file["file_id"])
        for table in BOOKS[file["book_kind"]]:
            sheet_name = STANDARD_IMPORT.sheets[table] or next(iter(sheets or [None]))
            headers, rows = (sheets or {}).get(sheet_name, ([], None))
            error_conditions = {
                "unreadable": sheets is None,
                "no_sheet": rows is None,
                "no_key": name_header(table) not in headers,
                "empty": not rows,
            }
            status = next(
                (error for error, applies in error_conditions.items() if applies), "ok"
            )
            expected_sheets.append(
                ExpectedSheet(
                    file["file_id"], digest, copy_of, table, sheet_name, status, rows
                )
            )
    return expected_sheets


def assert_records(df, records):
    assert_rows(
        df, *([record.get(column) for column in df.columns] for record in records)
    )


def test_sample_cells_match_reference(spark, sample_dir, sample_files, tmp_path):
    expected = [
        (file["file_id"], sheet_name, row_number, column, header, cell_type, text)
        for file, sheets in sample_files
        for sheet_name, (_, rows) in (sheets or {}).items()
        for row_number, cells in rows.items()
        for header, (column, cell_type, text) in cells.items()
    ]
    assert_rows(workbooks.scan_workbook_cells(spark, sample_dir, tmp_path), *expected)
    unreadable_ids = pq.read_table(tmp_path / "unreadable_files")["file_id"].to_pylist()
    assert sorted(unreadable_ids) == [
        file["file_id"] for file, sheets in sample_files if sheets is None
    ]


def test_sample_validation_matches_reference(spark, sample_dir, owed):
    expected = [
        (
            s.file_id,
            s.table,
            s.status,
            None if s.rows is None else len(s.rows),
            s.copy_of,
        )
        for s in owed
    ]
    assert_rows(workbooks.validate_workbooks(spark, sample_dir), *expected)


@pytest.mark.parametrize("kind", BOOKS)
def test_sample_rows_match_reference(spark, sample_dir, owed, kind):
    loaded_df = getattr(workbooks, f"load_{kind}_workbooks")(spark, sample_dir)
    valid_sheets = [
        sheet for sheet in owed if sheet.status == "ok" and sheet.table in BOOKS[kind]
    ]
    assert_records(
        loaded_df, [record for sheet in valid_sheets for record in sheet.records()]
    )


def test_sample_sheet_scan_matches_reference(spark, sample_dir, owed):
    master_sheets = [sheet for sheet in owed if sheet.table == "prod_master"]
    records = [
        record
        for sheet in master_sheets
        for record in sheet.records(text_names_only=False)
    ]
    assert_records(steps.scan_workbooks(spark, sample_dir), records)


def test_sample_inferred_schemas_match_reference(either_spark, sample_dir, owed):
    tables = defaultdict(lambda: defaultdict(list))
    for sheet in (sheet for sheet in owed if sheet.status == "ok"):
        for cells in sheet.rows.values():
            for header, (_, cell_type, _) in cells.items():
                name = re.sub("Server ?Name", "Hostname", header).replace("#", "Num")
                tables[sheet.table][name].append((sheet.file_id, cell_type))
    expected = []
    for table, columns in tables.items():
        key = "System name" if table == "server_list" else "Hostname"
        for ordinal, name in enumerate(
            sorted(columns, key=lambda name: (name != key, name))
        ):
            file_ids, cell_types = map(set, zip(*columns[name]))
            cell_type = "mixed" if len(cell_types) > 1 else cell_types.pop()
            expected.append(
                (table, name, ordinal, cell_type, len(columns[name]), len(file_ids))
            )
    assert_rows(workbooks.infer_sheet_schemas(either_spark, sample_dir), *expected)


def test_sample_streaming_ingestion_matches_reference(spark, sample_dir, owed):
    expected = []
    for sheet in owed:
        names = [record.get(NAME_COLUMNS[sheet.table]) for record in sheet.records()]
        if sheet.status == "ok" and sheet.copy_of is None and names:
            expected.append(
                (sheet.digest, sheet.table, len(names), len(set(names) - {None}))
            )
    assert_rows(streams.stream_workbook_intake(spark, sample_dir), *expected)
