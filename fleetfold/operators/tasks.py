"""Utilities for running Python functions inside Spark tasks on chunks of bounded size."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHUNK_ROWS_SETTING = "spark.fleetfold.rowsPerChunk"
DEFAULT_CHUNK_ROWS = 500_000


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors don't need the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def chunk_rows(spark: SparkSession) -> int:
    """Return the configured number of rows per chunk."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def map_chunks(
    df: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of bounded size, without a shuffle."""
    chunk_size = chunk_rows(df.sparkSession)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, row_count = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_size):
                buffer.append(batch.slice(offset, chunk_size))
                row_count += buffer[-1].num_rows
                if row_count >= chunk_size:
                    yield pa.Table.from_batches(buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    return df.mapInArrow(lambda batches: map(func, iter_chunks(batches)), schema)
