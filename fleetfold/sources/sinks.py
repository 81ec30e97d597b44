"""Writers for output datasets.

Each dataset is written to its own subdirectory of the output directory, named by the job. A rerun
overwrites that dataset, including partial output. Directories created by anything else are never
written to.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.parsing import is_full_match
from fleetfold.functions.sql import literal, quoted
from fleetfold.operators.cleaning import fill_null_text
from fleetfold.operators.columns import derive_columns, map_columns
from fleetfold.operators.skew import is_hot_key
from fleetfold.workspace import (
    run_concurrently,
    hadoop_path,
    materialize,
    as_case_sensitive,
    resolve_output_folder,
    path_exists,
    release_tables,
)

# Subdirectory of the output directory that holds an ownership marker for each dataset.
OWNERSHIP_MARKER_DIR = "_fleetfold"
# Multiline CSV files are not splittable, so limit the rows per file.
CSV_ROWS_PER_FILE = 500_000
# Marker for null strings. Values that look like the marker are escaped with an extra backslash.
CSV_NULL_MARKER = r"\N"
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": str(CSV_ROWS_PER_FILE),
    },
}
READ_OPTIONS = {"parquet": {}, "csv": {**_CSV_DIALECT, "multiLine": "true"}}


def _claim_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Reserve and return a dataset's output path. Raise if it exists without an ownership marker."""
    base_dir = resolve_output_folder(spark, output_dir)
    file_system, marker_path = hadoop_path(
        spark, f"{base_dir}/{OWNERSHIP_MARKER_DIR}/{name}"
    )
    if not file_system.exists(marker_path):
        if path_exists(spark, f"{base_dir}/{name}"):
            raise FileExistsError(
                f"{base_dir}/{name} is not an earlier output, so it is left alone"
            )
        file_system.mkdirs(marker_path)
    return f"{base_dir}/{name}"


def _store(
    df: DataFrame,
    path: str,
    format: str,
    partition_col: str | None = None,
    read_back: bool = True,
) -> DataFrame | None:
    if format not in WRITE_OPTIONS:
        raise ValueError(
            f"The format must be one of {', '.join(WRITE_OPTIONS)}, not {format!r}"
        )
    if format == "csv":
        df = map_columns(df, ["string"], _encode_nulls)
    df.write.save(path, format, "overwrite", partition_col, **WRITE_OPTIONS[format])
    if not read_back:
        return None
    written_df = df.sparkSession.read.load(
        path, format, df.schema, **READ_OPTIONS[format]
    )
    return (
        map_columns(written_df, ["string"], _decode_nulls)
        if format == "csv"
        else written_df
    )


def _encode_nulls(text: str) -> str:
    escaped = f"if({_matches_null_marker(text)}, left({text}, 1) || {text}, {text})"
    return f"coalesce({escaped}, {literal(CSV_NULL_MARKER)})"


def _decode_nulls(cell: str) -> str:
    unescaped = f"substr(nullif({cell}, {literal(CSV_NULL_MARKER)}), 2)"
    return f"if({_matches_null_marker(cell)}, {unescaped}, coalesce({cell}, ''))"


def _matches_null_marker(text: str) -> str:
    return f"endswith({text}, {literal(CSV_NULL_MARKER)}) AND {is_full_match(text, r'\\+N')}"


def write_table(
    df: DataFrame, output_dir: str | None, name: str, format: str = "parquet"
) -> DataFrame:
    """Write a dataset to ``<output_dir>/<name>`` and read it back."""
    return _store(df, _claim_output_path(df.sparkSession, output_dir, name), format)


def write_sheet(
    df: DataFrame, headers: Sequence[str], output_dir: str | None, name: str
) -> DataFrame:
    """Write a dataset as human-readable CSV, allowing headers that differ only in case.

    Nulls are written as empty cells. The data is read back with its original column names and with
    null strings replaced by ''.
    """
    path = _claim_output_path(df.sparkSession, output_dir, name)
    materialized_df = materialize(df)
    as_case_sensitive(materialized_df).toDF(*headers).write.save(
        path, "csv", "overwrite", **WRITE_OPTIONS["csv"]
    )
    release_tables(materialized_df)
    reader = df.sparkSession.read.options(
        **READ_OPTIONS["csv"], maxColumns=len(headers) + 1
    )
    return fill_null_text(reader.csv(path, df.schema))


def write_reports(
    tables: Mapping[str, DataFrame], output_dir: str | None, format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write named datasets concurrently under one directory and read them back."""
    spark = next(iter(tables.values())).sparkSession
    base_dir = resolve_output_folder(spark, output_dir)
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], base_dir, name, format), tables
    )
    return dict(zip(tables, written_dfs))


def write_partitioned(
    df: DataFrame,
    col: str,
    output_dir: str | None,
    name: str,
    format: str = "parquet",
    large_values: Collection[str] | None = None,
    read_back: bool = True,
) -> DataFrame | None:
    """Write a dataset partitioned by a string column and optionally read it back.

    Partition directories are named with a slug and a hash of the value. This is safe on any file
    system, even for values that are blank, very long or differ only in case. Skewed partitions are
    written by multiple tasks.

    Spark rebalances by size in bytes, which can assign thousands of small partitions to one task.
    Pass the hot keys as SQL literals in ``large_values`` to distribute partitions across all cores
    regardless of size. Reading back lists every partition directory; ``read_back=False`` skips the
    listing and returns None.
    """
    slug_expr = f"left(regexp_replace(lower({quoted(col)}), '[^a-z0-9]+', '-'), 40)"
    keyed_df = derive_columns(
        df, folder=f"{slug_expr} || '-' || left(sha2({quoted(col)}, 256), 20)"
    )
    if large_values is None:
        repartitioned_df = keyed_df.hint("rebalance", "folder")
    else:
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        salt_expr = f"if({is_hot_key(quoted(col), large_values)}, pmod(xxhash64(*), {num_partitions}), 0)"
        repartitioned_df = (
            derive_columns(keyed_df, _piece=salt_expr)
            .repartition(num_partitions, "folder", "_piece")
            .drop("_piece")
        )
    written_df = _store(
        repartitioned_df,
        _claim_output_path(df.sparkSession, output_dir, name),
        format,
        "folder",
        read_back,
    )
    return written_df.drop("folder") if read_back else None
