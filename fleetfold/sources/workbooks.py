"""Read workbooks as DataFrames. Files are read in parallel, and each sheet in parts of bounded size.

A files DataFrame has a unique ``file_id``, a ``file_name``, a ``book_kind`` and the ``file_bytes``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.parsing import is_full_match
from fleetfold.functions.sql import literal, is_in, quoted
from fleetfold.operators.cleaning import PLAIN_NUMBER
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.ordering import add_ordinal
from fleetfold.sources.schemas import Field
from fleetfold.sources.xlsx import decode_workbooks

MOST_BROADCAST_FILES = 500_000


def read_workbook_folder(
    spark: SparkSession, path: str, kinds: Iterable[str] = ()
) -> DataFrame:
    """Recursively read the .xlsx files in a directory, assigning file IDs in path order.

    ``book_kind`` is inferred from the file name prefix, falling back to the nearest parent
    directory whose name matches a kind.
    """
    files = spark.read.load(
        str(path),
        "binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    kind_pattern = literal(rf".*/({'|'.join(kinds)})(?![a-z])")
    file_ids = add_ordinal(files.select("path"), ["path"], "file_id")
    return join_files(files, file_ids, "path").selectExpr(
        "file_id",
        "path AS file_name",
        f"regexp_extract(lower(path), {kind_pattern}, 1) AS book_kind",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "content AS file_bytes",
    )


def join_files(
    files: DataFrame, metadata: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join files to materialized metadata (one narrow row per file) without sorting file contents.

    If the metadata's row count is low enough, it is broadcast, which also avoids a shuffle.
    """
    can_broadcast = metadata.count() <= MOST_BROADCAST_FILES
    return files.join(
        metadata.hint("broadcast" if can_broadcast else "shuffle_hash"), on, how
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores if the scan has fewer partitions than cores.

    Decoding costs far more than reading. A large scan has enough partitions and is not shuffled.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= cores
        else files.repartition(cores, "file_id")
    )


def sheet_position(name_expr: str) -> str:
    """Return a SQL expression that resolves a sheet name to its ``sheet_no``.

    A null name selects the first sheet. The result is null if the file has no such sheet.
    """
    return f"nullif(array_position(tabs, coalesce({name_expr}, get(tabs, 0))), 0) - 1"


def with_headers(sheets: DataFrame) -> DataFrame:
    """Add ``headers``, the names of the used columns, to each sheet part.

    An untitled column is named 'Unnamed: n' (zero-based). Duplicates are suffixed '.1', '.2', etc.
    """
    labels = "zip_with(titles, columns, (t, c) -> coalesce(t, 'Unnamed: ' || (c - 1)))"
    duplicate_index = "i - size(array_remove(slice(labels, 1, i), label))"
    headers = f"transform(labels, (label, i) -> concat_ws('.', label, nullif({duplicate_index}, 0)))"
    return derive_columns(derive_columns(sheets, labels=labels), headers=headers).drop(
        "labels"
    )


def extract_sheet_cells(sheets: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode sheets into one row per non-empty cell below row 1. Requires ``headers``."""
    rows = sheets.selectExpr(
        *keep_columns, "sheet_name", "columns", "headers", "inline(rows)"
    )
    return rows.selectExpr("*", "explode(cells) AS (sheet_column, cell)").selectExpr(
        *keep_columns,
        "sheet_name",
        "sheet_row",
        "sheet_column",
        "headers[int(array_position(columns, sheet_column)) - 1] AS header",
        "cell.type AS cell_type",
        "cell.text AS cell_text",
    )


def _cast_cell(cell: str, data_type: str) -> str:
    """Return a SQL expression that casts a cell to ``data_type``, yielding null if incompatible."""
    if data_type == "string":
        return f"{cell}.text"
    if data_type.startswith(("timestamp", "date")):
        is_castable = f"{cell}.type = 'date'"
    elif data_type == "boolean":
        is_castable = f"{cell}.type = 'boolean'"
    else:
        is_castable = (
            f"{cell}.type = 'number' OR {is_full_match(f'{cell}.text', PLAIN_NUMBER)}"
        )
    return f"try_cast(if({is_castable}, {cell}.text, NULL) AS {data_type})"


def extract_sheet_rows(
    sheets: DataFrame,
    fields: Sequence[Field],
    keep_columns: Sequence[str],
    tagged: Sequence[str] = (),
    include_extras: bool = False,
) -> DataFrame:
    """Explode sheets into one typed row per data row. Requires ``headers``.

    Fields are mapped to columns by exact header match, regardless of position. For the fields in
    ``tagged``, ``<name>__type`` also holds the source cell type. If ``include_extras`` is set,
    ``extras`` lists the header, type and text of the other non-empty cells, from left to right.
    """
    index_columns = {
        field.name: f"_column{index}" for index, field in enumerate(fields)
    }
    indexed_sheets = derive_columns(
        sheets,
        **{
            index_columns[field.name]: (
                f"get(columns, int(array_position(headers, {literal(field.header)})) - 1)"
            )
            for field in fields
        },
    )
    is_declared = is_in("other.headers", (literal(field.header) for field in fields))
    extra_columns = f"filter(arrays_zip(headers, columns), other -> NOT {is_declared})"
    rows = derive_columns(indexed_sheets, _others=extra_columns).selectExpr(
        *keep_columns, "sheet_name", *index_columns.values(), "_others", "inline(rows)"
    )
    extra_cell = "struct(other.headers AS header, cells[other.columns].type, cells[other.columns].text)"
    non_empty_extras = f"filter(transform(_others, other -> {extra_cell}), cell -> cell.type IS NOT NULL)"
    cells = {
        name: f"cells[{index_column}]" for name, index_column in index_columns.items()
    }
    return rows.selectExpr(
        *keep_columns,
        "sheet_name",
        "sheet_row",
        *(
            f"{_cast_cell(cells[field.name], field.type)} AS {quoted(field.name)}"
            for field in fields
        ),
        *(f"{cells[name]}.type AS {quoted(f'{name}__type')}" for name in tagged),
        *([f"{non_empty_extras} AS extras"] if include_extras else []),
    )


def scan_workbooks(
    files: DataFrame,
    fields: Sequence[Field],
    sheet: str | int = 0,
    tagged: Sequence[str] = (),
) -> DataFrame:
    """Read one sheet, by name or index, from every readable file into a single typed DataFrame."""
    sheet_index = sheet if isinstance(sheet, int) else sheet_position(literal(sheet))
    parts = decode_workbooks(repartition_files(files), ["file_id"], [sheet])
    selected_parts = with_headers(parts.filter(f"sheet_no = {sheet_index}"))
    return extract_sheet_rows(selected_parts, fields, ["file_id"], tagged)
