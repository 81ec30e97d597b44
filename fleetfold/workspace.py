"""Shared storage for job data that must survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
LOCAL_FOLDER_VARIABLE = "FLEETFOLD_LOCAL_DIR"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured on a cluster.

    A local session falls back to ``FLEETFOLD_LOCAL_DIR``, then to its warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not folder:
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/fleetfold-output-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path with any URI scheme."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at a path with any URI scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the distinct source tables of ``df`` without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    tables = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum({table.hashCode(): table.sizeInBytes() for table in tables}.values())


@cache
def _get_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Get or create the session's scratch folder, which is deleted on application exit."""
    folder = f"{parent}/fleetfold-scratch-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared-folder path for files that need not outlive the application."""
    folder = _scope_folder.get() or _get_scratch_folder(spark, get_shared_folder(spark))
    return f"{folder}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created inside the ``with`` block when it exits."""
    folder = scratch_path(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the table if and only if it is small.
    """
    return _store(df, scratch_path(df.sparkSession))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _store(step(), path)


def as_case_sensitive(materialized_df: DataFrame) -> DataFrame:
    """Reload a table returned by ``materialize`` in a new case-sensitive session."""
    session = materialized_df.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session.read.schema(materialized_df.schema).parquet(
        _scratch_tables[materialized_df]
    )


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def release_tables(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        file_system, path = hadoop_path(table.sparkSession, _scratch_tables.pop(table))
        file_system.delete(path, True)


def materialize_counting(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of rows matching ``condition``."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.filter(condition).count()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, in the caller's job group and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
