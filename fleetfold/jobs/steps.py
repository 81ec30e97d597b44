"""Jobs that run a single consolidation step in isolation on the raw sheets.

Use them to inspect a step's effect on the data when tracing a figure in a report. Each job also
serves as a usage example for the corresponding operator.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.numbers import sum_or_zero
from fleetfold.functions.parsing import SPEED_NUMBER_PATTERN
from fleetfold.operators import (
    aggregates,
    capacity,
    cleaning,
    columns,
    duplicates,
    joins,
    ordering,
    rules,
)
from fleetfold.plans import intake, reconcile, reports
from fleetfold.plans.consolidation import DEDICATED
from fleetfold.policy import STANDARD_IMPORT, STANDARD_POLICY
from fleetfold.sources import sinks, workbooks
from fleetfold.sources.tables import Estate


def _load_sheet(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Estate.load(spark, data_dir)[table]


def _load_unpatched_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the server list's sizes and consolidation mode, without backfilling from other sources."""
    servers = reconcile.mark_dedicated(
        reconcile.normalize_text(_load_sheet(spark, data_dir, "server_list"))
    )
    return servers.select("row_id", "data_center", "cores", "ram_gb", "consolidate")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw 'Prod Master' sheet of every workbook, including each hostname's cell type."""
    files = intake.delivered_files(spark, data_dir)
    fields = intake.sheet_fields("prod_master")
    return workbooks.scan_workbooks(files, fields, "Prod Master", tagged=["hostname"])


def dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full target catalog with server counts based on the unpatched server list."""
    counts = aggregates.aggregate(
        classify(spark, data_dir), ["target"], server_count="count(*)"
    )
    catalog = reports.targets_table(spark, STANDARD_POLICY)
    return catalog.join(counts, "target", "left").na.fill({"server_count": 0})


def write_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive a plan's four source sheets unmodified and return their control totals."""
    sheets = Estate.load(spark, data_dir).open(*reconcile.FLEET_TABLES)
    written_tables = sinks.write_reports(
        dict(zip(reconcile.FLEET_TABLES, sheets)), output_dir
    )
    return reports.compute_control_totals(written_tables).drop("servers_counted")


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production master rows that have a hostname."""
    return cleaning.filter_present(
        _load_sheet(spark, data_dir, "prod_master"), "hostname"
    )


def filter_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory rows whose hostname was stored as a text cell."""
    return cleaning.filter_text_cells(
        _load_sheet(spark, data_dir, "inventory"), "hostname"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the server list columns to their original spreadsheet headers."""
    headers = {field.name: field.header for field in intake.sheet_fields("server_list")}
    return columns.rename_columns(_load_sheet(spark, data_dir, "server_list"), headers)


def rewrite_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the inventory's hostname columns to match the server list."""
    return columns.rewrite_headers(
        _load_sheet(spark, data_dir, "inventory"), "hostname", "system_name"
    )


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VM guest sheet with hostname first and the remaining columns sorted."""
    guests = _load_sheet(spark, data_dir, "vm_servers")
    return columns.order_columns(guests, ["hostname"], sort_rest=True)


def add_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the server list defaults that apply before any purpose or rule is evaluated."""
    defaults = {"consolidate": "Many", "rules": "", "target": ""}
    return columns.add_constants(_load_sheet(spark, data_dir, "server_list"), defaults)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's platform, deriving blank values from the server model."""
    inventory = _load_sheet(spark, data_dir, "inventory")
    labelled = cleaning.update_where(
        inventory, "hardware_abstraction", reconcile.PLATFORM_LABELS
    )
    return labelled.select("row_id", "server_model", "hardware_abstraction")


def flag_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the servers whose purpose requires a dedicated machine."""
    servers = reconcile.mark_dedicated(
        reconcile.normalize_text(_load_sheet(spark, data_dir, "server_list"))
    )
    return servers.select("row_id", "purpose", "consolidate")


def visible_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the server list columns that are hidden in the report."""
    server_list = _load_sheet(spark, data_dir, "server_list")
    return columns.visible_columns(server_list, STANDARD_POLICY.hidden_columns)


def outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the inventory and VM rows on the raw hostname."""
    inventory, *vm_sheets = Estate.load(spark, data_dir).open(
        "inventory", "vm_servers", "vm_hosts"
    )
    named_inventory = reconcile.named_inventory(inventory)
    return joins.outer_merge(
        named_inventory, reconcile.combine_vm_sheets(*vm_sheets), "hostname"
    )


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory rows whose hostname has an exact match in the server list."""
    inventory, server_list = Estate.load(spark, data_dir).open(
        "inventory", "server_list"
    )
    listed_hostnames = server_list.selectExpr("system_name AS hostname")
    return joins.semi_join(inventory, listed_hostnames, ["hostname"])


def patch_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing server list values from the VM sheets only."""
    server_list, *vm_sheets = Estate.load(spark, data_dir).open(
        "server_list", "vm_servers", "vm_hosts"
    )
    machines = reconcile.combine_vm_sheets(*vm_sheets).withColumnRenamed(
        "hostname", "system_name"
    )
    return joins.patch_missing(server_list, machines, "system_name", how="left")


def natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two server list aggregates: total cores and maximum memory per data center and tier."""
    server_list = _load_sheet(spark, data_dir, "server_list")
    keys = ["data_center", "app_tier"]
    return joins.natural_join(
        aggregates.group_sum(server_list, keys, "cores"),
        aggregates.group_max(server_list, keys, "ram_gb"),
    )


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each VM guest with the model and cluster from the first matching host row."""
    guests, hosts = Estate.load(spark, data_dir).open("vm_servers", "vm_hosts")
    parent_hosts = hosts.withColumnRenamed("hostname", "parent_host")
    lookup_columns = ["hardware_model", "cluster_name"]
    return joins.lookup(
        guests, parent_hosts, "parent_host", lookup_columns, order_by="row_id"
    )


def count_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count server list rows per raw data center value, with a total row."""
    return aggregates.count_with_total(
        _load_sheet(spark, data_dir, "server_list"), "data_center"
    )


def count_values_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inventory's non-null SPECint scores per model, with a total row."""
    inventory = _load_sheet(spark, data_dir, "inventory")
    return aggregates.count_values_with_total(inventory, "server_model", "specint")


def summarize_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count server list rows and sum cores per raw data center and tier, with a total row."""
    measures = {"server_count": "count(*)", "cores": sum_or_zero("cores")}
    server_list = _load_sheet(spark, data_dir, "server_list")
    return aggregates.summarize_with_total(
        server_list, ["data_center", "app_tier"], measures
    )


def consolidated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the machines required per data center, based on the unpatched server list."""
    keys = ["data_center", "consolidate", "target"]
    return capacity.consolidated_count(
        classify(spark, data_dir),
        keys,
        "cores",
        STANDARD_POLICY.target_cores,
        DEDICATED,
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum VM guest cores per raw parent host value."""
    return aggregates.group_sum(
        _load_sheet(spark, data_dir, "vm_servers"), ["parent_host"], "cpu"
    )


def total_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cores in the raw server list."""
    return aggregates.total_sum(_load_sheet(spark, data_dir, "server_list"), "cores")


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum SPECint score per server and CPU model in the unfiltered inventory."""
    inventory = _load_sheet(spark, data_dir, "inventory")
    return aggregates.group_max(inventory, ["server_model", "cpu_model"], "specint")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw CPU speed values in order of first occurrence."""
    return aggregates.distinct_values(
        _load_sheet(spark, data_dir, "server_list"), "cpu_speed", "row_id"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct server model, CPU model and core combinations in the full inventory."""
    inventory = _load_sheet(spark, data_dir, "inventory")
    return aggregates.distinct_rows(
        inventory, ["server_model", "cpu_model", "num_cores"]
    )


def first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first server name, in row order, for each raw data center value."""
    server_list = _load_sheet(spark, data_dir, "server_list")
    return aggregates.first_value(
        server_list, "system_name", ["row_id"], ["data_center"]
    )


def profile_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum value length for each column of the raw inventory."""
    return aggregates.profile_widths(_load_sheet(spark, data_dir, "inventory"))


def drop_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VM guests whose hostname is unique within the guest sheet."""
    return duplicates.drop_repeated_keys(
        _load_sheet(spark, data_dir, "vm_servers"), ["hostname"]
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server list rows with a duplicate name, excluding the first occurrence."""
    names = _load_sheet(spark, data_dir, "server_list").select("row_id", "system_name")
    return duplicates.duplicate_rows(names, ["system_name"], "row_id")


def add_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the server list, ordered by system name."""
    names = _load_sheet(spark, data_dir, "server_list").select("row_id", "system_name")
    return ordering.add_ordinal(names, ["system_name", "row_id"])


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the server list by system name, nulls last."""
    return ordering.sort_rows(
        _load_sheet(spark, data_dir, "server_list"), ["system_name", "row_id"]
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the VM guest and host sheets without dropping duplicate hostnames."""
    return reconcile.union_vm_sheets(
        *Estate.load(spark, data_dir).open("vm_servers", "vm_hosts")
    )


def lower_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the inventory hostnames to produce the join key for the server list."""
    names = _load_sheet(spark, data_dir, "inventory").select("row_id", "hostname")
    return cleaning.lowercase_column(names, "hostname")


def fill_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's CPU speed string, falling back to the CPU model when it is missing."""
    server_list = _load_sheet(spark, data_dir, "server_list")
    filled = cleaning.coalesce_columns(
        server_list, {"cpu_speed": STANDARD_IMPORT.fallbacks["cpu_mhz"]}
    )
    return filled.select("row_id", "cpu_speed")


def recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map known CPU speed strings to their MHz values."""
    return reconcile.recode_speeds(fill_from(spark, data_dir), "cpu_speed")


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each CPU speed to an integer as the import does, with null for unparseable values."""
    speeds = recode(spark, data_dir)
    return cleaning.cast_strict(
        speeds, "cpu_speed", on_error="null", pattern=SPEED_NUMBER_PATTERN
    )


def blank_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in the server list's string columns with empty strings."""
    return cleaning.fill_null_text(_load_sheet(spark, data_dir, "server_list"))


def sentence_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the server list's string columns to sentence case."""
    return cleaning.sentence_case(_load_sheet(spark, data_dir, "server_list"))


def replace_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip a trailing ', ' from the server list's string values."""
    server_list = _load_sheet(spark, data_dir, "server_list")
    return cleaning.replace_in_text(server_list, rf"{reconcile.TRAILING_COMMA}\z", "")


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a target to each server, based on the unpatched server list."""
    return rules.classify(
        _load_unpatched_servers(spark, data_dir), STANDARD_POLICY.rules, "target"
    )


def matched_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that each server matches, based on the unpatched server list."""
    return rules.matched_rules(
        _load_unpatched_servers(spark, data_dir), STANDARD_POLICY.rules, "rules"
    )
