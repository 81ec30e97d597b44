"""Multi-team planning with strict validation, using only each team's own latest workbooks.

All teams are batched into the same few Spark jobs. Host names are prefixed with a hash of the team
while used as join keys, so rows never match across teams.
"""

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import exact_sum
from fleetfold.functions.sql import literal
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.joins import anti_join, join_key_attributes, semi_join
from fleetfold.operators.ordering import sort_key
from fleetfold.operators.skew import hot_join_keys
from fleetfold.operators.windows import OrderedGroups, row_number
from fleetfold.plans import intake, reports
from fleetfold.plans.reconcile import FLEET_TABLES, Fleet
from fleetfold.policy import Policy
from fleetfold.sources import workbooks
from fleetfold.sources.schemas import NAME_COLUMNS
from fleetfold.sources.sinks import write_partitioned, write_table
from fleetfold.sources.tables import Estate
from fleetfold.workspace import run_concurrently, materialize

# Errors that fail a team's run, in the order the pipeline would encounter them.
ERROR_TYPES = ("missing_file", "bad_sheet", "bad_speed", "no_target")
PREFIX, PREFIX_LENGTH = "md5(team)", 32


class _TeamFleet(Fleet):
    """A fleet with prefixed host names. The server list holds the team as binary to bypass cleaning."""

    def patched(self) -> DataFrame:
        return derive_columns(
            super().patched(), system_name=f"substr(system_name, {PREFIX_LENGTH + 1})"
        )


def run_teams(
    files: DataFrame, policy: Policy, output_dir: str, format: str = "parquet"
) -> DataFrame:
    """Write errors for failed teams and reports for the rest, and return a per-team summary."""
    supported_files = files.filter(files.book_kind.isin(*intake.BOOKS))
    team_expr = r"regexp_extract(file_name, '(?s)\\A(.*)/') AS team"
    file_metadata = supported_files.selectExpr(
        team_expr, "book_kind", "received_at", "file_id"
    )
    latest_files = materialize(
        keep_last(file_metadata, ["team", "book_kind"], ["received_at", "file_id"])
    )
    selected_files = workbooks.join_files(
        workbooks.repartition_files(supported_files),
        latest_files.select("file_id", "team"),
        "file_id",
    )
    with intake.decoded_once(
        intake.required_sheets(selected_files, policy.importing, ["team"])
    ) as sheets:
        invalid_sheets = materialize(
            intake.unusable_sheets(sheets, ["team"]).filter("status != 'empty'")
        )
        servers = reports.materialize_servers(
            _TeamFleet.of(_build_prefixed_estate(sheets), policy), policy
        )
    servers = derive_columns(servers, team="string(team)")

    errors = write_table(
        _find_first_errors(latest_files, invalid_sheets, servers),
        output_dir,
        "team_faults",
    )
    valid_teams = materialize(
        anti_join(latest_files.select("team").distinct(), errors, ["team"])
    )
    datasets = _build_team_reports(
        semi_join(servers, valid_teams, ["team"]), valid_teams, policy
    )
    large_teams, _ = hot_join_keys(servers.select("team"))

    def write_report(name: str) -> DataFrame | None:
        df = datasets[name]
        read_back = name == "consolidation_plan"
        return write_partitioned(
            df, "team", output_dir, f"team_{name}", format, large_teams, read_back
        )

    results = run_concurrently(files.sparkSession, write_report, datasets)
    totals = aggregate(
        join_key_attributes(
            valid_teams, dict(zip(datasets, results))["consolidation_plan"], ["team"]
        ),
        ["team"],
        status="'ok'",
        fault_count="0L",
        server_count="coalesce(sum(server_count), 0)",
        cores=exact_sum("cores"),
        machines="coalesce(sum(consolidated_count), 0)",
    )
    return union_by_name(
        totals, aggregate(errors, ["team", "status"], fault_count="count(*)")
    )


def _build_prefixed_estate(sheets: DataFrame) -> Estate:
    def materialize_table(table: str) -> DataFrame:
        name_col = NAME_COLUMNS[table]
        df = intake.source_rows(sheets, table, ["team"])
        df = derive_columns(
            df, **{name_col: f"{PREFIX} || {name_col}"}, team="binary(team)"
        )
        return materialize(df if table == "server_list" else df.drop("team"))

    tables = run_concurrently(sheets.sparkSession, materialize_table, FLEET_TABLES)
    return Estate.of(**dict(zip(FLEET_TABLES, tables)))


def _find_first_errors(
    latest_files: DataFrame, invalid_sheets: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return all errors of each team's earliest error type, with the file and row where known."""
    missing_kinds_expr = (
        f"array_except(array({', '.join(map(literal, intake.BOOKS))}), kinds)"
    )
    file_errors = aggregate(
        latest_files, ["team"], kinds="collect_set(book_kind)"
    ).selectExpr(
        "team", "'missing_file' AS status", f"explode({missing_kinds_expr}) AS detail"
    )
    sheet_errors = invalid_sheets.selectExpr(
        "team",
        "file_id",
        "table_name || ': ' || status AS detail",
        "'bad_sheet' AS status",
    )
    row_errors = servers.filter("cpu_mhz IS NULL OR target = ''").selectExpr(
        "team",
        "if(cpu_mhz IS NULL, 'bad_speed', 'no_target') AS status",
        "system_name AS detail",
        f"shiftright(list_row, {intake.SHEET_ROW_BITS}) AS file_id",
        f"int(pmod(list_row, {2**intake.SHEET_ROW_BITS})) AS sheet_row",
    )
    errors = union_by_name(file_errors, sheet_errors, row_errors)
    rank_expr = f"array_position(array({', '.join(map(literal, ERROR_TYPES))}), status)"
    first_error_types = aggregate(
        errors, ["team"], status=f"min_by(status, {rank_expr})"
    )
    return semi_join(errors, first_error_types, ["team", "status"])


def _build_team_reports(
    servers: DataFrame, teams: DataFrame, policy: Policy
) -> dict[str, DataFrame]:
    """Build the nine published datasets, each containing the rows for all teams."""
    team_window = OrderedGroups(servers, ["team"], [sort_key(reports.REPORT_ORDER)])
    numbered_df = team_window.finish(team_window.scan(servers, ordinal=row_number()))

    def replicate_per_team(dimension_df: DataFrame) -> DataFrame:
        rows_sql = ", ".join(
            f"struct({', '.join(map(literal, row))})" for row in dimension_df.collect()
        )
        row_type = dimension_df.schema.simpleString()
        return teams.selectExpr(
            "team", f"inline(CAST(array({rows_sql}) AS array<{row_type}>))"
        )

    return {
        "servers": reports.select_report_columns(
            derive_columns(numbered_df, ordinal="ordinal - 1"), policy
        ),
        "targets": replicate_per_team(
            reports.targets_table(teams.sparkSession, policy)
        ),
        "rules": replicate_per_team(reports.rules_table(teams.sparkSession, policy)),
        **reports.count_reports(servers, policy, teams),
    }
