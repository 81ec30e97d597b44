"""An LSM-style key table, appended in batches and stored as bucketed, sorted Parquet runs.

Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at the
next. A key is therefore rewritten once per level, and a batch joins against only a few runs per
level. All runs share the same bucketing, so Spark can sort-merge join them without shuffling them.
"""

import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.sql import literal
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import union_by_name
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.sources.tables import create_dimension_table
from fleetfold.workspace import hadoop_path

_RUN_NAME = re.compile(r"batches(\d+)-(\d+)_level(\d+)_buckets(\d+)_\w+")


class Run(NamedTuple):
    """Metadata for the table that stores a range of batches."""

    first_batch: int
    last_batch: int
    level: int
    buckets: int
    path: str


class SortedRuns:
    """A directory of sorted runs, keyed by the first column and aggregated per key by ``merge``.

    A run is live once fully written and until a compacted run supersedes it, so an interrupted job
    can resume from the directory alone. Batch numbers must be increasing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Mapping[str, str],
        fanout: int,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._schema = schema
        self._merge = merge
        self._fanout = fanout
        self._empty = create_dimension_table(spark, [], schema).limit(0)
        self._key = self._empty.columns[0]
        self._tables: dict[Run, DataFrame] = {}
        self._written: set[Run] = set()
        self.runs = self._live_runs()
        self._buckets = self.runs[0].buckets if self.runs else shuffle_partitions(spark)

    def holds(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been appended."""
        return bool(self.runs) and batch_no <= self.runs[-1].last_batch

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition by key to match the bucketing of the runs."""
        return df.repartition(self._buckets, self._key)

    def anti_join(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in any run."""
        for run in self.runs:
            df = df.join(self._table(run).hint("merge"), self._key, "left_anti")
        return df

    def merged(self) -> DataFrame:
        """Return one row per key, aggregated over all batches."""
        return self._combine(union_by_name(self._empty, *map(self._table, self.runs)))

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch as a new run, then compact any full levels."""
        self.runs.append(self._write(df, batch_no, batch_no, level=0))
        while (
            len(level_runs := [r for r in self.runs if r.level == self.runs[-1].level])
            >= self._fanout
        ):
            df = union_by_name(*map(self._table, level_runs))
            compacted_run = self._write(
                df, level_runs[0].first_batch, batch_no, level_runs[0].level + 1
            )
            self.runs[-len(level_runs) :] = [compacted_run]
            for obsolete_run in self._written.intersection(level_runs):
                file_system, path = hadoop_path(self._spark, obsolete_run.path)
                file_system.delete(path, True)

    def _combine(self, df: DataFrame) -> DataFrame:
        return aggregate(df, [self._key], **self._merge)

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        name = f"run_{uuid.uuid4().hex}"
        folder = f"batches{first_batch}-{last_batch}_level{level}_buckets{self._buckets}_{name}"
        run = Run(
            first_batch, last_batch, level, self._buckets, f"{self._folder}/{folder}"
        )
        writer = self._combine(self.aligned(df)).write.bucketBy(
            self._buckets, self._key
        )
        writer.sortBy(self._key).saveAsTable(name, "parquet", path=run.path)
        self._spark.sql(f"DROP TABLE {name}")
        self._written.add(run)
        return run

    def _table(self, run: Run) -> DataFrame:
        """Load a run, registering it temporarily as Spark only reads bucketing from a catalog."""
        if run not in self._tables:
            name = f"run_{uuid.uuid4().hex}"
            self._spark.sql(
                f"CREATE TABLE {name} ({self._schema}) USING parquet CLUSTERED BY ({self._key}) "
                f"SORTED BY ({self._key}) INTO {run.buckets} BUCKETS LOCATION {literal(run.path)}"
            )
            self._tables[run] = self._spark.table(name)
            self._spark.sql(f"DROP TABLE {name}")
        return self._tables[run]

    def _live_runs(self) -> list[Run]:
        file_system, pattern = hadoop_path(
            self._spark, f"{self._folder}/batches*/_SUCCESS"
        )
        folders = [
            marker.getPath().getParent()
            for marker in file_system.globStatus(pattern) or []
        ]
        committed_runs = [
            Run(*map(int, name_match.groups()), folder.toString())
            for folder in folders
            if (name_match := _RUN_NAME.fullmatch(folder.getName()))
        ]
        live_runs = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.level)
        ):
            if not live_runs or run.first_batch > live_runs[-1].last_batch:
                live_runs.append(run)
        return live_runs
