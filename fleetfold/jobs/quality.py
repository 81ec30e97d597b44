"""Data quality jobs that profile the sources and find mismatches between them."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.operators.duplicates import duplicate_rows
from fleetfold.plans import audits, hardware, matching, profiling
from fleetfold.plans.reconcile import Fleet, named_inventory
from fleetfold.sources.sinks import write_table
from fleetfold.sources.tables import Estate


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, blank, distinct and most frequent values of every source column."""
    return profiling.source_profile(Estate.load(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts present in each combination of the five sheets."""
    return matching.source_coverage(Estate.load(spark, data_dir))


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listed servers with conflicting core or memory values across sheets."""
    return matching.source_conflicts(Estate.load(spark, data_dir))


def duplicate_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hostname's inventory rows after the first; these duplicates cause join fan-out."""
    inventory = named_inventory(Estate.load(spark, data_dir)["inventory"])
    duplicates = duplicate_rows(inventory, ["hostname"], "row_id")
    return duplicates.select(
        "row_id", "hostname", "occurrence", "first_row", "serial_number"
    )


def repeated_vm_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate names in the VM sheets that the merge drops as ambiguous."""
    return matching.repeated_vm_names(
        *Estate.load(spark, data_dir).open("vm_servers", "vm_hosts")
    )


def unlisted_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known hosts missing from the plan, flagging those that run in production."""
    return matching.unlisted_hosts(Estate.load(spark, data_dir))


def unpatched_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listed servers that match no known host, with the reason for each."""
    return matching.unpatched_servers(Estate.load(spark, data_dir))


def near_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched server list names to inventory names that are one edit away."""
    return matching.near_name_matches(Estate.load(spark, data_dir))


def resolve_server_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve rows from all sources into machines by transitively matching names and serials."""
    return matching.resolve_server_identities(Estate.load(spark, data_dir))


def golden_server_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one golden record per listed server, merged from all sources."""
    records = matching.golden_server_records(Estate.load(spark, data_dir))
    return write_table(records, output_dir, "golden_server_records")


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source supplied the plan's core and memory values, per data center."""
    return audits.fill_provenance(Fleet.load(spark, data_dir))


def normalize_cpu_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CPU speeds into MHz, including formats that the import does not support."""
    return hardware.normalize_cpu_speeds(Estate.load(spark, data_dir)["server_list"])


def suspect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag server list sizes that look like data entry errors, such as memory given in MB."""
    return profiling.suspect_sizes(Estate.load(spark, data_dir)["server_list"])


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host counts per sheet and overall in a single pass."""
    return profiling.approx_distinct_hosts(Estate.load(spark, data_dir))


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size and peak utilization percentiles per model to guide rule thresholds."""
    return profiling.approx_size_percentiles(Estate.load(spark, data_dir)["inventory"])


def frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect template names and placeholder serial numbers by their frequency in the inventory."""
    return profiling.frequent_identifiers(Estate.load(spark, data_dir)["inventory"])


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 1-in-20 sample, stratified by data center and tier, for manual review."""
    return profiling.audit_sample(Estate.load(spark, data_dir)["server_list"], seed)
