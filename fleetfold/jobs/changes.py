"""Batch jobs that process edits made to the server list since its export."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.plans import changes
from fleetfold.policy import STANDARD_POLICY, Policy
from fleetfold.sources.sinks import write_table
from fleetfold.sources.tables import Estate
from fleetfold.sources.versions import VersionedTable
from fleetfold.workspace import resolve_output_folder


def _load_server_list_and_edits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Estate.load(spark, data_dir).open("server_list", "server_edits")


def upsert_server_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert edits into a stored copy of the server list, in any arrival order."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/server_ledger"
    )
    return changes.upsert_server_list(
        table, *_load_server_list_and_edits(spark, data_dir)
    )


def server_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each server record with its validity interval (SCD Type 2)."""
    history = changes.server_history(*_load_server_list_and_edits(spark, data_dir))
    return write_table(history, output_dir, "server_history")


def plan_drift(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report the pools affected by the edits and the change in required machines."""
    return changes.plan_drift(Estate.load(spark, data_dir), policy)


def monthly_core_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct month-end snapshots of each data center's servers, cores and memory."""
    return changes.monthly_core_demand(*_load_server_list_and_edits(spark, data_dir))


def forecast_core_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each data center's core demand a year ahead so that orders allow for growth."""
    return changes.forecast_core_demand(*_load_server_list_and_edits(spark, data_dir))
