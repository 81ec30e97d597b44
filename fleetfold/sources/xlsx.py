"""Decode .xlsx files (ECMA-376) on the executors.

Python only unzips each file and extracts its non-empty cells. Column naming, header matching, type
casting and file validation are Spark expressions in ``fleetfold.sources.workbooks``.

Each sheet is parsed as a stream and passed to Spark in parts of bounded size. Corruption anywhere
makes the whole file unreadable, so parts are buffered, compressed, until the file is fully parsed.
Task memory therefore scales with the zipped file size, not with its XML size or cell count.
"""

import io
import math
import posixpath
import re
import zipfile
from array import array
from collections import Counter, deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import chain
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetfold.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Placeholder strings that users enter for missing values.
MISSING_MARKERS = frozenset(
    {"", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan"}
)
# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = frozenset(
    {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
)
PART_BYTES_SETTING = "spark.fleetfold.sheetPartBytes"
DEFAULT_PART_BYTES = 2**21
# Approximate per-cell overhead in a Spark row, excluding the cell's text.
BYTES_PER_CELL = 48
XML_CHUNK_BYTES = 2**16
MIN_COMPRESSED_BYTES = 2**17
ROWS_PER_BIT_MASK = 2**10

_CELL_TYPE = pa.struct([("type", pa.string()), ("text", pa.string())])
_ROW_TYPE = pa.struct(
    [("sheet_row", pa.int32()), ("cells", pa.map_(pa.int32(), _CELL_TYPE))]
)
_ROWS_SCHEMA = pa.schema({"rows": pa.list_(_ROW_TYPE)})
_SHEET_METADATA_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "tabs": pa.list_(pa.string()),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "columns": pa.list_(pa.int32()),
        "titles": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "part_no": pa.int32(),
    }
)
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def decode_workbooks(
    files: DataFrame,
    keep_columns: Sequence[str],
    tabs: Collection[str | int] | None = None,
) -> DataFrame:
    """Decode files into one row per sheet part, with ``keep_columns`` and all sheet names (``tabs``).

    Each part has a zero-based ``part_no`` and a chunk of the non-empty ``rows`` below row 1. It
    also carries sheet-level metadata: ``sheet_no``, ``sheet_name``, ``data_rows``, the numbers of
    the used ``columns`` and their row-1 ``titles``. Even an empty sheet produces one part, but if
    the ``tabs`` argument selects sheets by name or index, the other sheets produce none.

    Each file also has a file-level part 0, which holds the ``error`` if the file is unreadable.
    """
    part_bytes = int(
        files.sparkSession.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES))
    )
    decoded_schema = from_arrow_schema(
        pa.unify_schemas([_SHEET_METADATA_SCHEMA, _ROWS_SCHEMA])
    )
    return files.select(*keep_columns, "file_bytes").mapInArrow(
        partial(_decode_batches, tabs, part_bytes),
        StructType([*files.select(*keep_columns).schema, *decoded_schema]),
    )


class _Part(NamedTuple):
    """A part's metadata (``_SHEET_METADATA_SCHEMA``), Arrow-serialized rows and uncompressed size."""

    outline: dict
    packed: pa.Buffer | None = None
    size: int = 0

    @classmethod
    def of(cls, part_no: int, rows: dict[int, dict[int, tuple]], size: int) -> "_Part":
        records = [
            (row_number, list(cells.items())) for row_number, cells in rows.items()
        ]
        stream = pa.BufferOutputStream()
        codec = "zstd" if size >= MIN_COMPRESSED_BYTES else None
        options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
        with pa.ipc.new_stream(stream, _ROWS_SCHEMA, options=options) as writer:
            writer.write(pa.record_batch([[records]], _ROWS_SCHEMA))
        return cls({"part_no": part_no}, stream.getvalue(), size)

    def rows(self) -> pa.Array:
        if self.packed is None:
            return pa.nulls(1, _ROWS_SCHEMA.types[0])
        options = pa.ipc.IpcReadOptions(use_threads=False)
        return pa.ipc.open_stream(self.packed, options=options).read_next_batch()[
            "rows"
        ]


def _decode_batches(
    tabs: Collection[str | int] | None,
    part_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.drop_columns(["file_bytes"])
        buffered_parts = []
        buffered_bytes = 0
        for file_index, content in enumerate(batch["file_bytes"]):
            for part in _decode_file(content.as_py(), tabs, part_bytes):
                buffered_parts.append((file_index, part))
                buffered_bytes += part.size
                if buffered_bytes >= part_bytes:
                    yield _to_record_batch(file_metadata, buffered_parts)
                    buffered_parts, buffered_bytes = [], 0
        if buffered_parts:
            yield _to_record_batch(file_metadata, buffered_parts)


def _decode_file(
    content: bytes | None, tabs: Collection[str | int] | None, part_bytes: int
) -> list[_Part]:
    try:
        return _Workbook(content).parts(tabs, part_bytes)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, XML or number parsers.
        return [_Part({"error": f"{type(error).__name__}: {error}", "part_no": 0})]


def _to_record_batch(
    files: pa.RecordBatch, indexed_parts: Sequence[tuple[int, _Part]]
) -> pa.RecordBatch:
    file_indices, parts = zip(*indexed_parts)
    metadata = pa.RecordBatch.from_pylist(
        [part.outline for part in parts], _SHEET_METADATA_SCHEMA
    )
    rows = pa.concat_arrays([part.rows() for part in parts])
    return pa.record_batch(
        [*files.take(list(file_indices)).columns, *metadata.columns, rows],
        [*files.column_names, *_SHEET_METADATA_SCHEMA.names, *_ROWS_SCHEMA.names],
    )


def _split_sheet(
    rows: Iterable[tuple[int, dict[int, tuple]]], part_bytes: int
) -> list[_Part]:
    """Split a sheet's numbered rows into parts and attach the sheet-level metadata to each."""
    header_cells, used_columns, seen_masks, previous_row = {}, set(), Counter(), None
    parts, buffered_rows, buffered_bytes = [], {}, 0
    for row_number, cells in rows:
        used_columns.update(cells)
        if row_number == 1:
            header_cells |= cells
            continue
        if row_number != previous_row:
            mask_index, bit = divmod(row_number, ROWS_PER_BIT_MASK)
            if seen_masks[mask_index] >> bit & 1:
                raise ValueError(f"Row {row_number} stands in two places")
            seen_masks[mask_index] |= 1 << bit
            if buffered_bytes >= part_bytes:
                parts.append(_Part.of(len(parts), buffered_rows, buffered_bytes))
                buffered_rows, buffered_bytes = {}, 0
            buffered_rows[row_number], previous_row = {}, row_number
        buffered_rows[row_number] |= cells
        buffered_bytes += sum(
            [BYTES_PER_CELL + len(text) for _, text in cells.values()]
        )
    parts.append(_Part.of(len(parts), buffered_rows, buffered_bytes))
    columns = sorted(used_columns)
    data_rows = sum(mask.bit_count() for mask in seen_masks.values())
    titles = [
        header_cells[column][1] if column in header_cells else None
        for column in columns
    ]
    for part in parts:
        part.outline.update(columns=columns, titles=titles, data_rows=data_rows)
    return parts


class _SharedStrings:
    """A workbook's shared string table, stored in one buffer to avoid millions of Python objects."""

    def __init__(self, cells: Iterable[tuple | None]):
        self.texts = bytearray()
        self.ends = array("Q", [0])
        for cell in cells:
            self.texts += cell[1].encode() if cell else b""
            self.ends.append(len(self.texts))

    def __getitem__(self, number: int) -> tuple | None:
        text = self.texts[self.ends[number] : self.ends[number + 1]]
        return ("text", text.decode()) if text else None


class _ColumnNumberCache(dict):
    """A mapping from column letters to one-based column numbers, computed on first access."""

    def __missing__(self, letters: str) -> int:
        self[letters] = (
            26 * self[letters[:-1]] + ord(letters[-1]) - ord("A") + 1 if letters else 0
        )
        return self[letters]


class _Workbook:
    """A reader for the members of an .xlsx package that determine its cell values."""

    def __init__(self, content: bytes):
        self.package = zipfile.ZipFile(io.BytesIO(content))
        path = self._links("")["officeDocument"]
        self.book, self.links = self._xml(path), self._links(path)
        self.ns = self.book.tag.removesuffix("workbook")
        properties = self.book.find(f"{self.ns}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        self.strings = []
        self.date_styles = set()
        self.column_numbers = _ColumnNumberCache()
        if "sharedStrings" in self.links:
            items = self._stream(self.links["sharedStrings"], ".", "si")
            self.strings = _SharedStrings(map(self._rich_text, items))
        if "styles" in self.links:
            self.date_styles = self._date_styles(self._xml(self.links["styles"]))

    def parts(
        self, selected_sheets: Collection[str | int] | None, part_bytes: int
    ) -> list[_Part]:
        sheets = list(self.book.find(f"{self.ns}sheets"))
        names = [sheet.get("name") for sheet in sheets]
        parts = [_Part({"tabs": names, "part_no": 0})]
        for sheet_index, (sheet, name) in enumerate(zip(sheets, names)):
            rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
            rows = self._stream(self.links[rel_id], f"{self.ns}sheetData", "row")
            if (
                selected_sheets is None
                or sheet_index in selected_sheets
                or name in selected_sheets
            ):
                for part in _split_sheet(self._filled(rows), part_bytes):
                    part.outline.update(
                        tabs=names, sheet_no=sheet_index, sheet_name=name
                    )
                    parts.append(part)
            # Parse unselected sheets too, since corruption in any sheet makes the file unreadable.
            deque(rows, maxlen=0)
        return parts

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.package.read(path))

    def _stream(
        self, path: str, parent: str, tag: str
    ) -> Iterator[ElementTree.Element]:
        """Stream the ``tag`` children of ``parent`` from a zip member, discarding them once read."""
        # Build the document under a wrapper element so it is accessible before parsing finishes.
        builder = ElementTree.TreeBuilder()
        wrapper = builder.start("holder", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.package.open(path) as xml:
            for chunk in chain(iter(partial(xml.read, XML_CHUNK_BYTES), b""), [b""]):
                parser.feed(chunk)
                if not chunk:
                    parser.close()
                if (children := wrapper.find(f"*/{parent}")) is not None:
                    # The last child may continue in the next chunk.
                    complete = slice(-1 if chunk else None)
                    yield from (
                        child
                        for child in children[complete]
                        if child.tag == self.ns + tag
                    )
                    del children[complete]

    def _links(self, path: str) -> dict[str, str]:
        """Return a member's relationship target paths, keyed by both relationship ID and type."""
        directory, name = posixpath.split(path)
        targets = {}
        for rel in self._xml(posixpath.join(directory, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(directory, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _date_styles(self, styles: ElementTree.Element) -> set[str]:
        is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind(f"{self.ns}numFmts/{self.ns}numFmt"):
            code = _FORMAT_DECORATION.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date[int(custom_format.get("numFmtId"))] = any(
                letter in code for letter in "ymdhs"
            )
        formats = enumerate(styles.iterfind(f"{self.ns}cellXfs/{self.ns}xf"))
        return {
            str(style_id)
            for style_id, xf in formats
            if is_date.get(int(xf.get("numFmtId", 0)))
        }

    def _rich_text(self, item: ElementTree.Element) -> tuple | None:
        runs = (item, *item.findall(f"{self.ns}r"))
        return _text("".join([run.findtext(f"{self.ns}t", "") for run in runs]))

    def _filled(
        self, rows: Iterable[ElementTree.Element]
    ) -> Iterator[tuple[int, dict]]:
        """Yield each non-empty row's number and its non-empty cells, keyed by column number."""
        row_number = 0
        for row in rows:
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            for cell in row.findall(f"{self.ns}c"):
                column = (
                    self.column_numbers[cell.get("r", "").rstrip("0123456789")]
                    or column + 1
                )
                if value := self._value(cell):
                    cells[column] = value
            if cells:
                yield row_number, cells

    def _value(self, cell: ElementTree.Element) -> tuple | None:
        """Return a cell's (type, text), or None if it has no value."""
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            item = cell.find(f"{self.ns}is")
            return None if item is None else self._rich_text(item)
        raw_value = cell.findtext(f"{self.ns}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "str":
            return _text(raw_value)
        if cell_type == "b":
            return "boolean", "true" if raw_value in ("1", "true") else "false"
        if cell_type == "d":
            return _parse_serial_date(
                datetime.fromisoformat(raw_value).replace(tzinfo=None), 0
            )
        if cell.get("s", "0") in self.date_styles:
            return _parse_serial_date(self.epoch, float(raw_value)) or (
                "number",
                raw_value,
            )
        return "number", raw_value


def _text(text: str) -> tuple | None:
    if "_x" in text:
        text = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return None if text in MISSING_MARKERS else ("text", text)


def _parse_serial_date(epoch: datetime, days: float) -> tuple | None:
    """Convert days since ``epoch`` to a date cell, to the nearest second, or None if out of range."""
    try:
        timestamp = epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))
    except OverflowError:
        return None
    return "date", timestamp.isoformat(" ", "seconds")
