"""Versioned Parquet tables in which each numbered version is committed atomically."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract, substring

from fleetfold.functions.sql import is_in
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.joins import semi_join
from fleetfold.sources.tables import create_dimension_table
from fleetfold.workspace import hadoop_path, input_bytes, path_exists

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Number of same-tier runs that are compacted into one.
COMPACTION_FACTOR = 4
BUCKETS = 16_384
# Skip the bucket filter above this count, since the lookup reads nearly every page anyway.
MAX_LISTED_BUCKETS = BUCKETS // 4
PARTITION_BYTES_SETTING = "spark.fleetfold.shelfBytes"
DEFAULT_PARTITION_BYTES = 128 * 2**20
_PARTITION_PATH_PATTERN = r"/_shelf=(\d+)/[^/]*$"


class VersionedTable:
    """A directory of ``v<number>`` Parquet datasets, each a snapshot or an increment of a table.

    A version is committed once Spark writes its ``_SUCCESS`` marker. Rewriting a version overwrites
    it, so a retry after a failure neither loses nor duplicates rows. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._path = path
        self._schema = schema

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below ``before``."""
        file_system, marker_glob = hadoop_path(self._spark, f"{self._path}/v*/_SUCCESS")
        markers = file_system.globStatus(marker_glob) or []
        committed = sorted(
            int(marker.getPath().getParent().getName()[1:]) for marker in markers
        )
        return [version for version in committed if before is None or version < before]

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return path_exists(self._spark, f"{self._path}/v{version}/_SUCCESS")

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the union of the given versions. An empty list requires a declared schema."""
        if not versions:
            return create_dimension_table(self._spark, [], self._schema).limit(0)
        paths = [f"{self._path}/v{version}" for version in versions]
        return self._spark.read.load(
            paths, "parquet", self._schema, recursiveFileLookup=True
        )

    def appended(self, before: int | None = None) -> DataFrame:
        """Read an append-only table, whose versions are increments."""
        return self.read(self.versions(before))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version of a snapshot table."""
        return self.read(self.versions(before)[-1:])

    def write(
        self, df: DataFrame, version: int, partition_by: str | None = None
    ) -> DataFrame:
        """Write a version, optionally partitioned by a column, and read it back."""
        path = f"{self._path}/v{version}"
        df.write.save(
            path, "parquet", "overwrite", partition_by, **_SUCCESS_MARKER_OPTIONS
        )
        return self._spark.read.load(path, "parquet", self._schema or df.schema)


class KeyedHistory:
    """An append-only history of versions 0, 1, 2, ..., optimized for lookups by key.

    Rows are stored in runs with tiered compaction: every fourth version merges in the previous
    three runs, every sixteenth also the three larger runs before those, and so on. The runs that
    cover a history are computed from its length, so finding them needs no directory listing, and
    there are at most three per base-4 digit of that length.

    A large run is partitioned (``_shelf``) by the leading bits of the key hash. Partitions have a
    target size, so their count grows with the history, and a lookup reads only those for its keys.
    Partition IDs follow binary heap numbering: an unsplit run is partition 1, and partition n
    splits into 2n and 2n + 1. Within a partition, rows are sorted by hash bucket, so Parquet can
    skip the pages of other buckets.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._runs = VersionedTable(spark, path, f"{schema}, _bucket int")
        self._key = key
        self._bucket = f"int(pmod(xxhash64({key}), {BUCKETS}))"
        self._shelf_bytes = int(
            spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
        )

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return self._runs.has(version)

    def add(self, df: DataFrame, version: int) -> None:
        """Append rows as a version. Adding the latest version again overwrites it."""
        run = derive_columns(df, _bucket=self._bucket)
        if runs_to_compact := sorted(
            set(_covering_runs(version)) - set(_covering_runs(version + 1))
        ):
            run = union_by_name(run, self._runs.read(runs_to_compact))
        if split_depth := (input_bytes(run) // self._shelf_bytes).bit_length():
            run = derive_columns(run, _shelf=self._shelf(split_depth)).hint(
                "rebalance", "_shelf"
            )
            self._runs.write(
                run.sortWithinPartitions("_shelf", "_bucket"), version, "_shelf"
            )
        else:
            run = run.hint("rebalance", "_bucket") if runs_to_compact else run
            self._runs.write(run.sortWithinPartitions("_bucket"), version)

    def rows(self, before: int) -> DataFrame:
        """Return all rows from versions below ``before``."""
        return self._runs.read(_covering_runs(before)).drop("_bucket")

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows from versions below ``before`` whose key appears in ``keys_df``."""
        if not before:
            return self.rows(before)
        history = self._runs.read(_covering_runs(before))
        split_depth = _max_split_depth(history.inputFiles())
        # Safe to collect: the sets are bounded by the partition and bucket counts, not the key count.
        agg_exprs = (
            f"collect_set({expr})" for expr in (self._shelf(split_depth), self._bucket)
        )
        partition_ids, buckets = keys_df.selectExpr(*agg_exprs).first()
        if split_depth:
            history = history.filter(_partition_filter(partition_ids, split_depth))
        if len(buckets) <= MAX_LISTED_BUCKETS:
            history = history.filter(is_in("_bucket", map(str, buckets)))
        return semi_join(history.drop("_bucket"), keys_df, [self._key])

    def _shelf(self, split_depth: int) -> str:
        """Return a SQL expression for a key's partition ID at the given split depth."""
        return f"int({2**split_depth} + (xxhash64({self._key}) >>> 1 >>> {63 - split_depth}))"


def _max_split_depth(paths: Iterable[str]) -> int:
    """Return the maximum partition split depth found in the given file paths."""
    partition_ids = (
        int(match)
        for path in paths
        for match in re.findall(_PARTITION_PATH_PATTERN, path)
    )
    return max(partition_ids, default=1).bit_length() - 1


def _partition_filter(partition_ids: Iterable[int], split_depth: int) -> Column:
    """Build a predicate that matches files in the given partitions or their ancestors.

    Spark evaluates it against the listed file paths, so pruned files are never opened.
    """
    mask = bytearray(2 ** (split_depth + 1))
    for partition_id in partition_ids:
        for shift in range(split_depth + 1):
            mask[partition_id >> shift] = 1
    file_partition = regexp_extract(
        "_metadata.file_path", _PARTITION_PATH_PATTERN, 1
    ).try_cast("int")
    return substring(lit(mask), coalesce(file_partition, lit(1)) + 1, 1) == lit(b"\x01")


def _covering_runs(num_versions: int) -> list[int]:
    """Return the runs that cover a history of this length, each identified by its last version."""
    runs, run_size = [], 1
    while num_versions:
        while num_versions % (run_size * COMPACTION_FACTOR) == 0:
            run_size *= COMPACTION_FACTOR
        runs.append(num_versions - 1)
        num_versions -= run_size
    return runs
