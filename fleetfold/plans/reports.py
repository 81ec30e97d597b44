"""Build the consolidation plan reports and publish them as one set."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from fleetfold.functions.numbers import sum_or_zero
from fleetfold.functions.sql import literal, is_in, make_struct
from fleetfold.operators import aggregates
from fleetfold.operators.columns import (
    add_constants,
    derive_columns,
    order_columns,
    select_columns,
    union_by_name,
    visible_columns,
)
from fleetfold.operators.ordering import add_ordinal_to_stored, sort_key
from fleetfold.plans.consolidation import PLAN_KEYS, size_plan
from fleetfold.plans.reconcile import SERVER_ROW_IDS, Fleet
from fleetfold.policy import Policy
from fleetfold.sources.sinks import write_partitioned, write_reports
from fleetfold.sources.tables import create_dimension_table
from fleetfold.workspace import materialize

# Sort columns for the server report.
REPORT_ORDER = ("_typed_name", *SERVER_ROW_IDS)
# Leading columns of the server report. Any other visible columns follow them.
SERVER_REPORT_ORDER = (
    "ordinal",
    "list_row",
    "system_name",
    "app_tier",
    "cpu_mhz",
    "data_center",
    "environment",
    "hardware_model",
    "memory_gb",
    "cores",
    "ram_gb",
    "server_model",
    "purpose",
    "consolidate",
    "rules",
    "target",
)
# Columns included in each data center's export.
SITE_COLUMNS = (
    *SERVER_ROW_IDS,
    "data_center",
    "system_name",
    "app_tier",
    "purpose",
    "cores",
    "ram_gb",
    "consolidate",
    "rules",
    "target",
    "remarks",
)
# Grouping columns for each crosstab. All crosstabs pivot on the target.
CROSSTABS = {
    "crosstab_purpose_size": ("purpose", "cores", "ram_gb"),
    "crosstab_tier_purpose": ("app_tier", "purpose"),
    "crosstab_tier": ("app_tier",),
    "crosstab_model": ("server_model_alt",),
}
# SQL aggregates that count the servers covered by each published dataset.
SERVER_COUNT_EXPRS = {
    "servers": "count(*)",
    "target_counts": sum_or_zero("if(is_total, 0, server_count)"),
    "consolidation_plan": sum_or_zero("server_count"),
    **dict.fromkeys(CROSSTABS, sum_or_zero("if(is_total, 0, total)")),
}


def targets_table(spark: SparkSession, policy: Policy) -> DataFrame:
    """Return the policy's target catalog as a DataFrame."""
    schema = "target string, target_cores double, target_memory_gb double"
    return create_dimension_table(spark, policy.targets, schema)


def rules_table(spark: SparkSession, policy: Policy) -> DataFrame:
    """Return the policy's rules as a DataFrame, numbered as in the audit trail."""
    return create_dimension_table(
        spark, policy.rules, "condition string, target string", "rule_no"
    )


def with_raw_names(fleet: Fleet) -> Fleet:
    """Add the raw system name as binary, which bypasses cleaning and still sorts by code point."""
    return fleet.with_list_columns(_typed_name="binary(system_name)")


def materialize_servers(fleet: Fleet, policy: Policy) -> DataFrame:
    """Materialize the classified servers with the columns needed for reporting and validation."""
    servers = with_raw_names(fleet).classified(policy.rules)
    required_cols = {*REPORT_ORDER, *PLAN_KEYS, "system_name", "cpu_mhz"}.union(
        *CROSSTABS.values()
    )
    return materialize(
        visible_columns(servers, set(policy.hidden_columns) - required_cols)
    )


def select_report_columns(numbered_df: DataFrame, policy: Policy) -> DataFrame:
    """Select and order the server report columns from servers that already have an ordinal."""
    visible_df = visible_columns(numbered_df, [*policy.hidden_columns, "_typed_name"])
    return order_columns(
        visible_df, [name for name in SERVER_REPORT_ORDER if name in visible_df.columns]
    )


def server_report(fleet: Fleet, policy: Policy) -> DataFrame:
    """Return all classified servers, numbered in name order, without the hidden columns."""
    return select_report_columns(
        add_ordinal_to_stored(materialize_servers(fleet, policy), REPORT_ORDER), policy
    )


def column_layout(fleet: Fleet, policy: Policy) -> DataFrame:
    """Return the width and hidden flag of each column in the server sheet."""
    widths = aggregates.profile_widths(
        visible_columns(fleet.specimens(policy.rules), SERVER_ROW_IDS)
    )
    return derive_columns(
        widths, is_hidden=is_in("column_name", map(literal, policy.hidden_columns))
    )


def targets_first_seen(fleet: Fleet, policy: Policy) -> DataFrame:
    """Return each target and its first server, in order of first appearance in the server report.

    Avoids a global sort: one aggregation finds each target's first server, and another counts the
    servers that precede it.
    """
    fleet = with_raw_names(fleet)
    weighted_df = fleet.census(["target", "system_name", *REPORT_ORDER], policy.rules)
    first_server_expr = f"min_by(struct(system_name, {', '.join(REPORT_ORDER)}), {sort_key(REPORT_ORDER)})"
    # Safe to collect: at most one row per policy target.
    first_servers = (
        aggregates.aggregate(weighted_df, ["target"], it=first_server_expr)
        .select("target", "it.*")
        .collect()
    )
    ordinals = _count_preceding_servers(fleet, first_servers) if first_servers else []
    rows = sorted(
        (n, server.target, server.system_name)
        for n, server in zip(ordinals, first_servers)
    )
    schema = "first_ordinal bigint, target string, first_server string"
    first_seen_df = create_dimension_table(
        weighted_df.sparkSession, rows, schema, "seen_order"
    )
    return derive_columns(
        order_columns(first_seen_df, ["target"]), target_cores=policy.target_cores
    )


def _count_preceding_servers(fleet: Fleet, servers: Sequence[Row]) -> Row:
    """Count the server report rows that precede each server in a small list."""

    def build_bucket_key(row_id_col: str) -> str:
        """Bucket row IDs so that hot-key pre-aggregation never crosses a given server's row ID."""
        boundaries = [f"bigint({literal(server[row_id_col])})" for server in servers]
        return make_struct(
            f"row_id {op} {boundary}" for boundary in boundaries for op in "<>"
        )

    def build_sort_key(server: Row) -> str:
        name_literal = (
            "binary(NULL)"
            if server._typed_name is None
            else f"X'{server._typed_name.hex()}'"
        )
        return sort_key(
            [
                name_literal,
                *(f"bigint({literal(server[col])})" for col in SERVER_ROW_IDS),
            ]
        )

    bucketed = replace(
        fleet,
        inventory=derive_columns(
            fleet.inventory, _host_side=build_bucket_key("inventory_row")
        ),
    )
    bucketed = bucketed.with_list_columns(_list_side=build_bucket_key("list_row"))
    weighted_df = bucketed.census(["_list_side", "_host_side", *REPORT_ORDER])
    count_exprs = (
        f"sum(if(_place < {build_sort_key(server)}, copies, 0))" for server in servers
    )
    return (
        derive_columns(weighted_df, _place=sort_key(REPORT_ORDER))
        .selectExpr(*count_exprs)
        .first()
    )


def target_counts(weighted_df: DataFrame, scopes: DataFrame | None = None) -> DataFrame:
    """Count servers per target and add a total row."""
    return aggregates.count_with_total(
        weighted_df, "target", "server_count", "copies", scopes
    )


def demand_summary(weighted_df: DataFrame) -> DataFrame:
    """Aggregate cores and server counts per pool. The total row excludes servers with null cores."""
    measures = {
        "cores": sum_or_zero("cores * copies"),
        "server_count": "sum(copies)",
        "sized_count": "sum(if(cores IS NULL, 0, copies))",
    }
    summary = aggregates.summarize_with_total(weighted_df, PLAN_KEYS, measures)
    summary = derive_columns(
        summary, server_count="if(is_total, sized_count, server_count)"
    )
    return summary.filter("server_count > 0").drop("sized_count")


def target_crosstab(
    weighted_df: DataFrame,
    group_cols: Sequence[str],
    policy: Policy,
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Count servers by ``group_cols``, pivoted on target, with row and column totals."""
    crosstab_df = aggregates.crosstab(
        weighted_df, group_cols, "target", policy.target_columns, "copies", scopes
    )
    # A crosstab by size covers only servers with known sizes. Drop its total row if there are none.
    return crosstab_df.filter("total > 0") if "cores" in group_cols else crosstab_df


def export_by_site(classified_df: DataFrame, output_dir: str | None) -> DataFrame:
    """Write classified servers as CSV partitioned by data center, and read them back."""
    servers = select_columns(classified_df, SITE_COLUMNS)
    return write_partitioned(servers, "data_center", output_dir, "site_reports", "csv")


def count_reports(
    servers: DataFrame, policy: Policy, scopes: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the plan and the five count reports from classified servers, optionally per scope."""
    weighted_df = add_constants(servers, {"copies": 1})
    return {
        "target_counts": target_counts(weighted_df, scopes),
        "consolidation_plan": size_plan(
            weighted_df, policy, () if scopes is None else scopes.columns
        ),
        **{
            name: target_crosstab(weighted_df, cols, policy, scopes)
            for name, cols in CROSSTABS.items()
        },
    }


def build_reports(fleet: Fleet, policy: Policy) -> dict[str, DataFrame]:
    """Build the nine published datasets, materializing the classified servers only once."""
    servers = materialize_servers(fleet, policy)
    return {
        "servers": select_report_columns(
            add_ordinal_to_stored(servers, REPORT_ORDER), policy
        ),
        "targets": targets_table(servers.sparkSession, policy),
        "rules": rules_table(servers.sparkSession, policy),
        **count_reports(servers, policy),
    }


def publish(
    fleet: Fleet, policy: Policy, output_dir: str | None, format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the nine datasets to one directory, overwriting previous output, and read them back."""
    return write_reports(build_reports(fleet, policy), output_dir, format)


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and the number of servers covered for each published dataset."""
    return union_by_name(
        *(
            dataset.selectExpr(
                f"{literal(name)} AS report",
                "count(*) AS row_count",
                f"bigint({SERVER_COUNT_EXPRS.get(name, 'NULL')}) AS servers_counted",
            )
            for name, dataset in datasets.items()
        )
    )
