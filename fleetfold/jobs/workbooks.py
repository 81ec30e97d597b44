"""Jobs that process the workbooks submitted by teams.

The data directory contains either a ``workbooks`` table or the raw .xlsx files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetfold.operators.columns import add_constants, select_columns, union_by_name
from fleetfold.plans import intake, reports, teams
from fleetfold.plans.consolidation import size_plan
from fleetfold.plans.extras import FleetWithExtras, rules_use_extras
from fleetfold.plans.flat_sheet import SHEET_COLUMNS, write_flat_sheet
from fleetfold.plans.intake import delivered_files
from fleetfold.plans.reconcile import Fleet
from fleetfold.policy import ANNOTATED_POLICY, STANDARD_POLICY, Policy
from fleetfold.sources.sinks import write_reports, write_table
from fleetfold.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Output columns for comparing each server's standard and new target.
RETARGETED_COLUMNS = (
    """list_file list_row inventory_file inventory_row vm_file vm_sheet vm_row
    system_name data_center app_tier cores ram_gb consolidate
    standard_target rules target""".split()
)


def plan_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    format: str = "parquet",
    strict: bool = False,
    extra_columns: bool = False,
) -> DataFrame:
    """Ingest the workbooks, write the nine reports and return the consolidation plan.

    Identical files are deduplicated. The imported tables and quarantined input are written under
    ``imported``, which other jobs accept as a data directory.

    If ``strict``, an unparseable CPU speed fails the job before any report is written. If
    ``extra_columns`` is set or a rule references undeclared columns, the server report includes
    those columns: as two arrays in Parquet, or as individual columns in CSV.
    """
    include_extras = extra_columns or rules_use_extras(policy.rules)
    output_path = resolve_output_folder(spark, output_dir)
    files = delivered_files(spark, data_dir)
    estate = intake.import_estate(
        files, f"{output_path}/imported", policy.importing, include_extras
    )
    fleet = (
        (FleetWithExtras if include_extras else Fleet)
        .of(estate, policy)
        .strictly(strict)
    )
    datasets = reports.build_reports(fleet, policy)
    if include_extras and format == "csv":
        write_flat_sheet(
            datasets.pop("servers"), fleet.extra_headers(), output_path, "servers"
        )
    return write_reports(datasets, output_path, format)["consolidation_plan"]


def servers_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write all classified servers from the workbooks, with row lineage and extra columns.

    The policy specifies the sheet names. Columns not declared in any schema are kept as arrays of
    headers and values. The imported tables and quarantined input are written under ``imported``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    servers = _import_fleet(spark, data_dir, output_path, policy).traced(policy.rules)
    return write_table(servers, output_path, "full_servers")


def classify_by_extra_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = ANNOTATED_POLICY,
) -> DataFrame:
    """Write server targets and the plan using rules that can reference undeclared columns.

    Rules reference these columns by type and header: ``extra_text['Owner']``, and likewise
    ``extra_number``, ``extra_boolean`` and ``extra_date``. The result also includes each server's
    target under the standard rules. ``unknown_headers`` lists referenced headers found in no file.
    """
    output_path = resolve_output_folder(spark, output_dir)
    fleet = _import_fleet(spark, data_dir, output_path, policy)
    servers = select_columns(
        fleet.traced(policy.rules, STANDARD_POLICY.rules), RETARGETED_COLUMNS
    )
    datasets = {
        "retargeted": servers,
        "unknown_headers": fleet.unknown_headers(policy.rules),
    }
    servers, unknown_headers = write_reports(datasets, output_path).values()
    for rule_no, header in sorted(unknown_headers.collect()):
        log.warning("Rule %d tests the column %r, which no file has", rule_no, header)
    plan = size_plan(add_constants(servers, {"copies": 1}), policy)
    write_table(plan, output_path, "consolidation_plan")
    return servers


def export_wide_servers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    max_columns: int = SHEET_COLUMNS,
) -> DataFrame:
    """Export all servers as a wide CSV with one column per undeclared header.

    Returns a profile of those columns, computed from the written files.
    """
    output_path = resolve_output_folder(spark, output_dir)
    fleet = _import_fleet(spark, data_dir, output_path, policy)
    servers = fleet.traced(policy.rules)
    headers = fleet.extra_headers()
    return write_flat_sheet(
        servers, headers, output_path, "wide_servers", max_columns
    ).profile()


def _import_fleet(
    spark: SparkSession, data_dir: str, folder: str, policy: Policy
) -> FleetWithExtras:
    files = delivered_files(spark, data_dir)
    estate = intake.import_estate(
        files, f"{folder}/imported", policy.importing, origins=True
    )
    return FleetWithExtras.of(estate, policy)


def strict_team_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    format: str = "parquet",
) -> DataFrame:
    """Publish reports for teams whose latest workbooks are valid, and errors for the rest.

    The team is the directory in a file's path. Each dataset has a subdirectory per passing team.
    """
    files = delivered_files(spark, data_dir)
    return teams.run_teams(
        files, policy, resolve_output_folder(spark, output_dir), format
    )


def scan_workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every non-empty cell with its position, header and type, and list unreadable files."""
    return intake.scan_cells(delivered_files(spark, data_dir), output_dir)


def load_server_list_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Load each server list's first sheet into one typed table, quarantining invalid input."""
    files = delivered_files(spark, data_dir)
    datasets = {"server_list": ["server_list"]}
    written_tables = intake.load_workbooks(
        files, "server_list", datasets, output_dir, policy.importing
    )
    return written_tables["server_list"].drop("sheet_name")


def load_inventory_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write all inventory and production master rows whose hostname is a text cell."""
    datasets = {table: [table] for table in intake.BOOKS["inventory"]}
    files = delivered_files(spark, data_dir)
    written_tables = intake.load_workbooks(
        files, "inventory", datasets, output_dir, policy.importing
    )
    return union_by_name(*written_tables.values()).drop("hostname__type")


def load_vm_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write all VM guest and host sheets, unioned by header, quarantining invalid input."""
    files = delivered_files(spark, data_dir)
    datasets = {"vm": intake.VM_TABLES}
    return intake.load_workbooks(files, "vm", datasets, output_dir, policy.importing)[
        "vm"
    ]


def validate_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Check files for required sheets, name headers and duplicates, and write the findings."""
    findings = intake.validate_workbooks(
        delivered_files(spark, data_dir), policy.importing
    )
    return write_table(findings, output_dir, "workbook_findings")


def infer_sheet_schemas(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Infer the column names and types of the submitted sheets."""
    return intake.infer_sheet_schemas(
        delivered_files(spark, data_dir), policy.importing
    )
