"""Individual reports on the classified servers and their current hardware."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.plans import audits, hardware, reports
from fleetfold.plans.consolidation import plan_census
from fleetfold.plans.reconcile import Fleet
from fleetfold.policy import STANDARD_POLICY, Policy
from fleetfold.sources.sinks import write_table


def server_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write all classified servers, numbered in name order, excluding hidden columns."""
    report = reports.server_report(Fleet.load(spark, data_dir, policy), policy)
    return write_table(report, output_dir, "servers")


def export_site_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Export each data center's servers as CSV files that round-trip losslessly."""
    servers = Fleet.load(spark, data_dir, policy).classified(policy.rules)
    return reports.export_by_site(servers, output_dir)


def report_column_widths(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the required width and visibility of each column in the server sheet."""
    return reports.column_layout(Fleet.load(spark, data_dir, policy), policy)


def target_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the number of servers per target model, with a total row."""
    counts = Fleet.load(spark, data_dir, policy).census(["target"], policy.rules)
    return write_table(reports.target_counts(counts), output_dir, "target_counts")


def demand_summary(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Sum servers and cores per data center, tier, mode and target, with a total row."""
    return reports.demand_summary(
        plan_census(Fleet.load(spark, data_dir, policy), policy)
    )


def _write_crosstab(
    name: str, fleet: Fleet, output_dir: str | None, policy: Policy
) -> DataFrame:
    row_keys = reports.CROSSTABS[name]
    counts = fleet.census([*row_keys, "target"], policy.rules)
    return write_table(
        reports.target_crosstab(counts, row_keys, policy), output_dir, name
    )


def crosstab_purpose_size(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write counts of servers with known sizes by purpose, cores and memory, pivoted on target."""
    fleet = Fleet.load(spark, data_dir, policy)
    return _write_crosstab("crosstab_purpose_size", fleet, output_dir, policy)


def crosstab_tier_purpose(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write server counts by tier and purpose, pivoted on target."""
    fleet = Fleet.load(spark, data_dir, policy)
    return _write_crosstab("crosstab_tier_purpose", fleet, output_dir, policy)


def crosstab_tier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write server counts by tier, pivoted on target."""
    fleet = Fleet.load(spark, data_dir, policy)
    return _write_crosstab("crosstab_tier", fleet, output_dir, policy)


def crosstab_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write server counts by the model name in the server list, pivoted on target."""
    fleet = Fleet.load(spark, data_dir, policy)
    return _write_crosstab("crosstab_model", fleet, output_dir, policy)


def targets_first_seen(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List targets in server report order, each with its first server and total cores."""
    return reports.targets_first_seen(Fleet.load(spark, data_dir, policy), policy)


def cores_by_site_tier_target(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Sum current cores per data center, tier and target, across shared and dedicated servers."""
    return hardware.cores_by_site_tier_target(
        Fleet.load(spark, data_dir, policy), policy
    )


def fleet_total_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for cores, servers, and servers without a core count."""
    return hardware.fleet_total_cores(Fleet.load(spark, data_dir))


def core_ratio(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Scale each server's core count by the ratio for its model generation."""
    return hardware.adjusted_cores(
        Fleet.load(spark, data_dir, policy).reconciled(), policy
    )


def specint_by_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the highest measured SPECint score for each server model in scope."""
    scores = hardware.specint_by_model(Fleet.load(spark, data_dir))
    return write_table(scores, output_dir, "specint_by_model")


def hardware_configurations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct (model, CPU speed) pairs for benchmark score lookups."""
    pairs = hardware.hardware_configurations(Fleet.load(spark, data_dir))
    return write_table(pairs, output_dir, "hardware_configurations")


def model_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of servers per current model, with a total row."""
    counts = hardware.model_counts(Fleet.load(spark, data_dir))
    return write_table(counts, output_dir, "model_counts")


def end_of_support_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative servers and cores reaching end of support per data center and quarter."""
    return hardware.end_of_support_outlook(Fleet.load(spark, data_dir))


def target_utilization(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report each server's cores and memory as a share of one target machine's capacity."""
    servers = Fleet.load(spark, data_dir, policy).classified(policy.rules)
    return audits.target_utilization(servers, policy)


def rule_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count how often each rule matches, sets the target, is the only match and is overridden."""
    return audits.rule_coverage(Fleet.load(spark, data_dir, policy), policy)


def placement_exceptions(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List servers that need manual review because they have no target or exceed its capacity."""
    servers = Fleet.load(spark, data_dir, policy).classified(policy.rules)
    return audits.placement_exceptions(servers, policy)
