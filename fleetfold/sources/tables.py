"""Source tables for a server estate, validated against their declared schemas."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.sql import Scalar, literal, quoted
from fleetfold.operators.cleaning import nan_to_null
from fleetfold.operators.columns import require_columns
from fleetfold.sources.schemas import TABLES
from fleetfold.workspace import run_concurrently


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate a source's required columns and conform it to its declared schema.

    Declared columns come first, cast to their declared types, with missing optional columns set
    to null. Undeclared columns follow. NaN values are replaced with null.
    """
    fields = TABLES[table]
    require_columns(df, [field.name for field in fields if field.required], table)
    expected_dtypes = [(field.name, field.type) for field in fields]
    if df.dtypes[: len(expected_dtypes)] != expected_dtypes:
        source_columns = df.columns
        df = df.selectExpr(
            *(
                f"CAST({name if name in source_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in expected_dtypes
            ),
            *(
                quoted(name)
                for name in source_columns
                if name not in dict(expected_dtypes)
            ),
        )
    return nan_to_null(df)


class Estate:
    """A server estate's source tables, keyed by name and loaded lazily on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Estate":
        """Create an estate that reads each table from ``<data_dir>/<table>.parquet``."""
        return cls(spark, lambda table: spark.read.parquet(table_path(data_dir, table)))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Estate":
        """Create an estate from existing DataFrames, regardless of their source."""
        return cls(next(iter(tables.values())).sparkSession, tables.__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = conform_to_schema(self._open_table(table), table)
        return self._tables[table]

    def open(self, *tables: str) -> list[DataFrame]:
        """Load several tables, listing their files concurrently."""
        uncached_tables = [table for table in tables if table not in self._tables]
        run_concurrently(self.spark, self.__getitem__, uncached_tables)
        return [self[table] for table in tables]

    def replacing(self, **tables: DataFrame) -> "Estate":
        """Return a copy of this estate with the given tables replaced."""
        estate = Estate(self.spark, self._open_table)
        estate._tables = self._tables | {
            name: conform_to_schema(df, name) for name, df in tables.items()
        }
        return estate


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def create_dimension_table(
    spark: SparkSession,
    rows: Iterable[Sequence[Scalar]],
    schema: str,
    ordinal_column: str | None = None,
) -> DataFrame:
    """Create a DataFrame from literal rows, optionally prepending a zero-based ordinal column.

    The rows are inlined in the query plan, so Spark knows their size and starts no Python worker.
    """
    if ordinal_column:
        schema = f"{quoted(ordinal_column)} int, {schema}"
        rows = [(index, *row) for index, row in enumerate(rows)]
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )
