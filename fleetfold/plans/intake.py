"""Workbook ingestion: validate the required sheets and load them into source tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.sql import case_when, literal, is_in
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.cleaning import filter_text_cells
from fleetfold.operators.columns import derive_columns, select_columns
from fleetfold.operators.joins import join_key_attributes, semi_join
from fleetfold.operators.windows import OrderedGroups, row_number
from fleetfold.policy import STANDARD_IMPORT, ImportSettings
from fleetfold.sources import workbooks
from fleetfold.sources.schemas import (
    HEADER_REWRITES,
    NAME_COLUMNS,
    TABLES,
    TYPED_NAME_TABLES,
    Field,
)
from fleetfold.sources.sinks import write_reports, write_table
from fleetfold.sources.tables import Estate, table_path
from fleetfold.sources.xlsx import decode_workbooks
from fleetfold.workspace import materialize, resolve_output_folder, path_exists

# The tables that each kind of workbook supplies.
BOOKS = {
    "server_list": ("server_list",),
    "inventory": ("inventory", "prod_master"),
    "vm": ("vm_servers", "vm_hosts"),
}
VM_TABLES = BOOKS["vm"]
FILE_COLUMNS = ("file_id", "file_name", "book_kind")
DIGEST = "sha2(file_bytes, 256)"
DELIVERY_KEY = ["digest", "book_kind"]
# A sheet has at most 2^20 rows, so its row numbers fit in this many bits.
SHEET_ROW_BITS = 21


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder's ``workbooks`` table, falling back to a recursive scan for .xlsx files."""
    if path_exists(spark, table_path(data_dir, "workbooks")):
        return Estate.load(spark, data_dir)["workbooks"]
    return workbooks.read_workbook_folder(spark, data_dir, BOOKS)


def name_header(table: str) -> str:
    """Return the sheet header of a table's host name column."""
    return next(
        field.header for field in TABLES[table] if field.name == NAME_COLUMNS[table]
    )


def sheet_fields(table: str) -> list[Field]:
    """Return the fields read from a table's sheet. Either VM sheet may have the other's fields."""
    tables = VM_TABLES if table in VM_TABLES else [table]
    return list(
        {f.name: f for name in tables for f in TABLES[name] if f.header}.values()
    )


def delivery_index(files: DataFrame) -> DataFrame:
    """Return each file's ``digest`` and ``original``, the lowest id with that digest and kind."""
    digests = materialize(
        files.selectExpr("file_id", "book_kind", f"{DIGEST} AS digest")
    )
    return join_key_attributes(
        digests, aggregate(digests, DELIVERY_KEY, original="min(file_id)"), DELIVERY_KEY
    )


def distinct_deliveries(
    files: DataFrame, index: DataFrame, ingested: DataFrame | None = None
) -> DataFrame:
    """Return the files with their ``digest``, excluding duplicates and already ingested files."""
    skipped = index.filter("file_id != original").select("file_id")
    if ingested is not None:
        skipped = skipped.union(
            semi_join(index, ingested, DELIVERY_KEY).select("file_id")
        )
    repartitioned = workbooks.repartition_files(
        select_columns(files, [*FILE_COLUMNS, "file_bytes"])
    )
    return derive_columns(
        workbooks.join_files(repartitioned, skipped, "file_id", "anti"), digest=DIGEST
    )


def required_sheets(
    files: DataFrame, settings: ImportSettings, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the sheet parts and validation ``status`` for each file and required ``table_name``.

    A missing sheet still gets a row for part 0. So does a file of an unknown kind, with a null
    ``table_name``.
    """
    tabs = {**STANDARD_IMPORT.sheets, **settings.sheets}

    def build_sheet_specs(tables: Sequence[str]) -> str:
        structs = (
            f"""struct('{table}' AS table_name, string({literal(tabs[table])}) AS tab,
                       {literal(name_header(table))} AS name_header)"""
            for table in tables
        )
        return f"array({', '.join(structs)})"

    sheet_specs = case_when(
        (f"book_kind = '{kind}'", build_sheet_specs(tables))
        for kind, tables in BOOKS.items()
    )
    decoded = decode_workbooks(
        files, [*FILE_COLUMNS, *keep_columns], {tab or 0 for tab in tabs.values()}
    )
    sheets = decoded.selectExpr("*", f"inline_outer({sheet_specs})")
    position = f"if(table_name IS NULL, NULL, {workbooks.sheet_position('tab')})"
    sheets = workbooks.with_headers(sheets.filter(f"sheet_no <=> {position}"))
    status = """CASE WHEN error IS NOT NULL THEN 'unreadable'
                     WHEN table_name IS NULL THEN 'unknown_kind'
                     WHEN sheet_no IS NULL THEN 'no_sheet'
                     WHEN NOT array_contains(headers, name_header) THEN 'no_key'
                     WHEN data_rows = 0 THEN 'empty'
                     ELSE 'ok' END"""
    return derive_columns(sheets, status=status).drop("tabs", "tab")


def unusable_sheets(sheets: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Return a quarantine record, with the reason, for each required sheet that yields no rows."""
    unusable = sheets.filter("status != 'ok' AND part_no = 0")
    return select_columns(
        unusable, [*FILE_COLUMNS, *keep_columns, "table_name", "status", "error"]
    )


def table_rows(
    sheets: DataFrame,
    tables: Sequence[str],
    keep_columns: Sequence[str] = (),
    include_extras: bool = False,
) -> DataFrame:
    """Extract typed rows from the valid sheets of one table, or of both VM tables."""
    valid_sheets = sheets.filter(
        f"status = 'ok' AND {is_in('table_name', map(literal, tables))}"
    )
    tagged_columns = ["hostname"] if tables[0] in TYPED_NAME_TABLES else []
    df = workbooks.extract_sheet_rows(
        valid_sheets,
        sheet_fields(tables[0]),
        ["file_id", *keep_columns],
        tagged_columns,
        include_extras,
    )
    return filter_text_cells(df, "hostname") if tagged_columns else df


def source_rows(
    sheets: DataFrame,
    table: str,
    keep_columns: Sequence[str] = (),
    origins: bool = False,
) -> DataFrame:
    """Build a source table from its sheets. ``row_id`` packs the file id and sheet row number.

    With ``origins``, add a ``<book_kind>_origin`` column with the row's location and extra cells.
    """
    origin_fields = ["file_id", "sheet_name", "sheet_row", "extras"]
    new_columns = {"row_id": f"shiftleft(file_id, {SHEET_ROW_BITS}) | sheet_row"}
    if origins:
        kind = next(kind for kind, tables in BOOKS.items() if table in tables)
        new_columns[f"{kind}_origin"] = f"struct({', '.join(origin_fields)})"
    return derive_columns(
        table_rows(sheets, [table], keep_columns, origins), **new_columns
    ).drop(*origin_fields)


@contextmanager
def decoded_once(decoded: DataFrame) -> Iterator[DataFrame]:
    """Persist decoded files while several tables are written from them, then unpersist."""
    try:
        yield decoded.persist()
    finally:
        decoded.unpersist()


def load_workbooks(
    files: DataFrame,
    kind: str,
    datasets: Mapping[str, Sequence[str]],
    output_dir: str | None,
    settings: ImportSettings,
) -> dict[str, DataFrame]:
    """Load one kind of workbook, writing each dataset from its tables, plus a quarantine table."""
    folder = resolve_output_folder(files.sparkSession, output_dir)
    matching_files = workbooks.repartition_files(
        files.filter(f"book_kind = {literal(kind)}")
    )
    with decoded_once(required_sheets(matching_files, settings)) as sheets:
        write_table(unusable_sheets(sheets), folder, f"{kind}_quarantine")
        outputs = {
            name: table_rows(sheets, tables) for name, tables in datasets.items()
        }
        return write_reports(outputs, folder)


def import_estate(
    files: DataFrame, folder: str, settings: ImportSettings, origins: bool = False
) -> Estate:
    """Import deduplicated files into a data folder of five source tables and a quarantine table."""
    distinct_files = distinct_deliveries(files, delivery_index(files))
    with decoded_once(required_sheets(distinct_files, settings)) as sheets:
        write_table(unusable_sheets(sheets), folder, "quarantine")
        tables = {
            f"{t}.parquet": source_rows(sheets, t, origins=origins)
            for t in NAME_COLUMNS
        }
        return Estate.of(
            **dict(zip(NAME_COLUMNS, write_reports(tables, folder).values()))
        )


def scan_cells(files: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the non-empty cells of every sheet, plus a table of unreadable files."""
    folder = resolve_output_folder(files.sparkSession, output_dir)
    with decoded_once(
        decode_workbooks(workbooks.repartition_files(files), FILE_COLUMNS)
    ) as decoded:
        unreadable = decoded.filter("error IS NOT NULL").select(*FILE_COLUMNS, "error")
        write_table(unreadable, folder, "unreadable_files")
        cells = workbooks.extract_sheet_cells(
            workbooks.with_headers(decoded), ["file_id"]
        )
        return write_table(cells, folder, "workbook_cells")


def validate_workbooks(files: DataFrame, settings: ImportSettings) -> DataFrame:
    """Report status and row count per file and required table, linking duplicates to originals."""
    known_files = files.filter(is_in("book_kind", map(literal, BOOKS)))
    index = delivery_index(known_files)
    sheets = required_sheets(distinct_deliveries(known_files, index), settings).filter(
        "part_no = 0"
    )
    results = sheets.selectExpr(
        "file_id AS original", "table_name", "status", "data_rows"
    )
    # Duplicate files reuse the original's validation result and are not decoded.
    return join_key_attributes(index, results, ["original"], "inner").selectExpr(
        "file_id",
        "table_name",
        "status",
        "data_rows",
        "nullif(original, file_id) AS copy_of",
    )


def infer_sheet_schemas(files: DataFrame, settings: ImportSettings) -> DataFrame:
    """Infer each table's columns and types from its valid sheets, with cell and sheet counts."""

    def normalize_header(header: str) -> str:
        for old, new in HEADER_REWRITES:
            header = f"replace({header}, {literal(old)}, {literal(new)})"
        return header

    valid_sheets = required_sheets(workbooks.repartition_files(files), settings).filter(
        "status = 'ok'"
    )
    cells = workbooks.extract_sheet_cells(
        valid_sheets, ["file_id", "table_name", "name_header"]
    )
    cell_counts = aggregate(
        cells,
        ["file_id", "table_name", "name_header", "header", "cell_type"],
        cells="count(*)",
    )
    columns = aggregate(
        derive_columns(
            cell_counts,
            column_name=normalize_header("header"),
            name_column=normalize_header("name_header"),
        ),
        ["table_name", "name_column", "column_name"],
        inferred_type="if(min(cell_type) = max(cell_type), min(cell_type), 'mixed')",
        cell_count="sum(cells)",
        sheet_count="count(DISTINCT file_id)",
    )
    columns = materialize(columns)
    table_window = OrderedGroups(
        columns, ["table_name"], ["column_name != name_column", "column_name"]
    )
    return table_window.scan(columns, position=row_number()).selectExpr(
        "table_name",
        "column_name",
        "int(position) - 1 AS ordinal",
        "inferred_type",
        "cell_count",
        "sheet_count",
    )
