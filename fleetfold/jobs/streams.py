"""Streaming jobs that process available data and stop. Reuse the output directory to resume."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.policy import STANDARD_POLICY, Policy
from fleetfold.sources.tables import Estate, table_path
from fleetfold.streaming.edits import (
    ClassifiedEdits,
    EditActivity,
    LivePlan,
    TargetChanges,
)
from fleetfold.streaming.feeds import read_feed
from fleetfold.streaming.workbooks import WorkbookIngestor
from fleetfold.workspace import resolve_output_folder


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "server_edits"
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, table), table)


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Append each new workbook to the five source tables once and return ingestion counts."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/workbook_intake"
    return WorkbookIngestor(spark, output_path, policy).catch_up(
        _read_table_stream(spark, data_dir, "workbooks")
    )


def stream_classify_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Patch, classify and write each new or updated server as its edit arrives."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/classified_edits"
    consumer = ClassifiedEdits(Estate.load(spark, data_dir), output_path, policy)
    return consumer.catch_up(_read_table_stream(spark, data_dir))


def stream_consolidation_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Update the stored plan as servers are added, resized, moved and deleted."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_plan"
    return LivePlan(Estate.load(spark, data_dir), output_path, policy).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_target_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write each edit that changes a server's target, so that hardware orders can be corrected."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/target_changes"
    return TargetChanges(spark, output_path, policy).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_edit_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count edits, deletes, records and late events per day and account."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/edit_activity"
    return EditActivity(spark, output_path).catch_up(
        _read_table_stream(spark, data_dir)
    )
