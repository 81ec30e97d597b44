"""Helpers for building small test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fleetfold.jobs import sql
from fleetfold.sources.schemas import TABLES
from fleetfold.sources.tables import Estate, create_dimension_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def make_df(spark, schema, *records):
    return create_dimension_table(spark, records, schema)


def make_arrow_table(table, records):
    """Build a source table from dicts, defaulting to 1-based row IDs and text-typed hostnames."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in TABLES[table]]
    )
    rows = [
        {schema.names[0]: row_id, "hostname__type": "text", **record}
        for row_id, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def estate(spark, **tables):
    """Build an in-memory estate. Unspecified tables are empty."""
    return Estate(
        spark,
        lambda name: spark.createDataFrame(
            make_arrow_table(name, tables.get(name, []))
        ),
    )


def write_estate(folder, **tables):
    """Write an estate as Parquet files and return the folder path. Unspecified tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_multiset(records):
    """Return rows as a multiset, rounding doubles so that summation order does not matter."""
    return Counter(
        tuple(
            round(value, 5) if isinstance(value, float) else value for value in record
        )
        for record in records
    )


def assert_rows(df, *expected_rows):
    actual = to_multiset(df.collect())
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def run_reference_sql(job_name, data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(sql.build_statement(job_name)))


def assert_matches_sql(result, job_name, data_dir):
    """Assert that a job's Arrow result has the same schema and rows as its reference SQL query."""
    expected = run_reference_sql(job_name, data_dir)
    assert {f.name: f.type for f in result.schema} == {
        f.name: f.type for f in expected.schema
    }
    actual, expected = (
        to_multiset(zip(*(table[column].to_pylist() for column in result.column_names)))
        for table in (result, expected)
    )
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
