"""Tests that decoding sheets in parts bounds task memory and that part size does not affect results."""

import tracemalloc

import pyarrow.parquet as pq
import pytest

from fleetfold.jobs import steps, workbooks
from fleetfold.sources import xlsx
from tests.spreadsheets import RawXmlCell, workbook
from tests.support import assert_rows, estate, write_estate
from tests.test_workbooks import make_file_records


@pytest.fixture(scope="module")
def parted_spark(spark):
    """Return a session that splits sheets into parts of only a few rows."""
    session = spark.newSession()
    session.conf.set(xlsx.PART_BYTES_SETTING, "2000")
    return session


def shared(string_index):
    return RawXmlCell(f'<c t="s"><v>{string_index}</v></c>')


def make_large_server_list(num_rows, *trailing_rows):
    """Build a server list workbook that stores system names as shared strings."""
    shared_strings = "".join(
        f"<si><r><t>hôte </t></r><r><t>{n}</t></r></si>" for n in range(num_rows)
    )
    data = ([shared(n), n % 64] for n in range(num_rows))
    return workbook(
        {"s": [["System name", "Present State Cores"], *data, *trailing_rows]},
        shared_strings,
    )


@pytest.mark.parametrize(
    "job",
    [
        steps.scan_workbooks,
        workbooks.scan_workbook_cells,
        workbooks.validate_workbooks,
        workbooks.infer_sheet_schemas,
    ],
)
def test_results_are_independent_of_part_size(spark, parted_spark, sample_dir, job):
    assert_rows(job(parted_spark, sample_dir), *job(spark, sample_dir).collect())


def test_large_sheet_is_split_into_bounded_parts_with_full_headers(spark):
    tables = estate(
        spark,
        workbooks=make_file_records(
            ("x", make_large_server_list(50_000, [None, None, "late"]))
        ),
    )
    parts = xlsx.decode_workbooks(tables["workbooks"], []).filter("sheet_no = 0")
    parts = parts.selectExpr(
        "part_no", "size(rows) AS size", "titles", "data_rows"
    ).collect()
    assert [part.part_no for part in parts] == [0, 1, 2]
    assert max(part.size for part in parts) < xlsx.DEFAULT_PART_BYTES / (
        2 * xlsx.BYTES_PER_CELL
    )
    assert (
        {part.data_rows for part in parts}
        == {sum(part.size for part in parts)}
        == {50_001}
    )
    assert all(
        part.titles == ["System name", "Present State Cores", None] for part in parts
    )


def test_large_sheet_with_corrupt_last_row_or_missing_key_is_quarantined_once(
    parted_spark, tmp_path
):
    # Synthetic corrupt files.
    corrupt_files = [
        make_large_server_list(3_000, [RawXmlCell("<c>")]),
        make_large_server_list(3_000, [shared(3_000)]),
    ]
    missing_key_file = workbook({"s": [["Name"], *([n] for n in range(500))]})
    contents = [make_large_server_list(3_000), *corrupt_files, missing_key_file]
    data_dir = write_estate(
        tmp_path / "data",
        workbooks=make_file_records(*(("server_list", c) for c in contents)),
    )
    loaded = workbooks.load_server_list_workbooks(parted_spark, data_dir, tmp_path)
    assert_rows(
        loaded.select("file_id", "sheet_row", "system_name", "cores"),
        *((1, n + 2, f"hôte {n}", n % 64) for n in range(3_000)),
    )
    quarantine = pq.read_table(tmp_path / "server_list_quarantine").sort_by("file_id")
    assert quarantine["status"].to_pylist() == ["unreadable", "unreadable", "no_key"]


@pytest.mark.parametrize("part_bytes", [1, 10**6])
def test_split_sheet_accepts_unordered_rows_but_rejects_non_adjacent_duplicates(
    part_bytes,
):
    def get_row_numbers(*row_order):
        rows = (
            (row_number, {column: ("text", "x")})
            for column, row_number in enumerate(row_order, 1)
        )
        parts = xlsx._split_sheet(rows, part_bytes)
        return [row["sheet_row"] for part in parts for row in part.rows()[0].as_py()]

    assert get_row_numbers(5_000, 3, 3, 1, 2) == [5_000, 3, 2]
    with pytest.raises(ValueError, match="Row 3 stands in two places"):
        get_row_numbers(3, 4, 3)


def test_decoding_does_not_retain_python_objects_for_processed_rows():
    def measure_peak_memory(num_rows):
        content = make_large_server_list(num_rows)
        tracemalloc.start()
        try:
            assert (
                xlsx._decode_file(content, None, 2**16)[-1].outline["data_rows"]
                == num_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(10)
    bytes_per_extra_row = (
        measure_peak_memory(25_000) - measure_peak_memory(5_000)
    ) / 20_000
    assert bytes_per_extra_row < 40
