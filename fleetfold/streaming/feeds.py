"""Read a feed and pass its micro-batches to a consumer with exactly-once semantics.

Lateness is unbounded, so a watermark would drop rows and a state store could never evict state.
Consumers keep their state in versioned tables instead: batch n reads only versions before n and
writes version n, so replaying a batch after a failure is idempotent.
"""

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetfold.operators.joins import anti_join
from fleetfold.sources.schemas import TABLES, to_ddl
from fleetfold.sources.tables import conform_to_schema
from fleetfold.sources.versions import KeyedHistory, VersionedTable
from fleetfold.workspace import materialize, path_exists, scratch_scope

# Limit the input per micro-batch so that a backlog is processed in checkpointed increments.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_feed(
    spark: SparkSession,
    path: str,
    table: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or growing directory as a stream with the table's declared schema."""
    if not path_exists(spark, str(path)):
        raise FileNotFoundError(f"There is no feed at {path}")
    # A glob that matches only this path lets the source accept a single file or a directory.
    parent, _, name = re.sub(
        r"[\\*?\[\]{}]", r"\\\g<0>", str(path).rstrip("/")
    ).rpartition("/")
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    reader = reader.option("maxBytesPerTrigger", bytes_per_batch).option(
        "maxFileAge", "36500d"
    )
    return conform_to_schema(reader.parquet(f"{parent or '.'}/{{{name}}}"), table)


class Consumer(ABC):
    """Base class for consumers that keep the tables under ``folder`` in sync with a feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, writing version ``batch_id`` of each table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def table(self, name: str, schema: str) -> VersionedTable:
        """Return a versioned table owned by this consumer."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)

    def history(self, name: str, schema: str, key: str) -> KeyedHistory:
        """Return a keyed state table for looking up rows from earlier batches."""
        return KeyedHistory(self.spark, f"{self.folder}/{name}", schema, key)

    def follow(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from its last checkpoint, with the given ``DataStreamWriter`` trigger."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch, batch_id)

        writer = feed.writeStream.foreachBatch(process_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.follow(feed, availableNow=True).awaitTermination()
        return self.result()

    def first_deliveries(self, edits: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch's edits and drop those whose ``edit_id`` was in an earlier batch."""
        delivered_ids = self.history("delivered_ids", "edit_id bigint", "edit_id")
        seen_ids = delivered_ids.matching(edits, before=batch_id)
        new_edits = materialize(anti_join(edits.distinct(), seen_ids, ["edit_id"]))
        delivered_ids.add(new_edits.select("edit_id"), batch_id)
        return new_edits
