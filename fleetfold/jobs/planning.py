"""Core consolidation jobs, from the raw inventories to the plan and its published reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.operators.cleaning import filter_text_cells
from fleetfold.operators.columns import order_columns
from fleetfold.operators.ordering import add_ordinal
from fleetfold.plans import consolidation, reconcile, reports
from fleetfold.plans.reconcile import Fleet
from fleetfold.policy import STANDARD_POLICY, Policy
from fleetfold.sources.sinks import write_table
from fleetfold.sources.tables import Estate


def consolidation_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Write the number of machines to order per data center, tier and target model.

    If ``strict``, an unparseable CPU speed fails the job before it writes anything.
    """
    fleet = Fleet.load(spark, data_dir, policy).strictly(strict)
    plan = consolidation.consolidation_plan(fleet, policy)
    return write_table(plan, output_dir, "consolidation_plan")


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    format: str = "parquet",
    strict: bool = False,
) -> DataFrame:
    """Write all nine report datasets in one idempotent run and return their control totals.

    If ``strict``, an unparseable CPU speed fails the job before it writes anything.
    """
    fleet = Fleet.load(spark, data_dir, policy).strictly(strict)
    return reports.compute_control_totals(
        reports.publish(fleet, policy, output_dir, format)
    )


def combine_vm_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the guest and host sheets, excluding every name that occurs more than once."""
    return reconcile.combine_vm_sheets(
        *Estate.load(spark, data_dir).open("vm_servers", "vm_hosts")
    )


def merge_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the general inventory and the VM sheets into one table of known hosts."""
    sheets = Estate.load(spark, data_dir).open("inventory", "vm_servers", "vm_hosts")
    return reconcile.merge_inventories(*sheets)


def reconcile_servers(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Fill the server list's missing values from known hosts, clean it and flag dedicated servers.

    An unparseable CPU speed becomes null or, if ``strict``, fails the job.
    """
    return Fleet.load(spark, data_dir, policy).strictly(strict).reconciled()


def classify_servers(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Assign each reconciled server a target model and list all matching rules."""
    return Fleet.load(spark, data_dir, policy).classified(policy.rules)


def clean_prod_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop production master rows without a text hostname and number the rest in hostname order."""
    valid_rows = filter_text_cells(
        Estate.load(spark, data_dir)["prod_master"], "hostname"
    )
    numbered = add_ordinal(valid_rows.drop("hostname__type"), ["hostname", "row_id"])
    return order_columns(numbered, ["row_id", "ordinal"])


def cpu_speed_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Quarantine the listed servers whose CPU speed would fail a strict import."""
    server_list = Estate.load(spark, data_dir)["server_list"]
    rejects = reconcile.cpu_speed_rejects(server_list, policy.importing)
    return write_table(rejects, output_dir, "cpu_speed_rejects")
