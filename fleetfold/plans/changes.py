"""Change data capture for the server list, and its effect on history, demand and the plan.

Each record's edits are applied in event-time order, regardless of arrival order.
"""

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import Exact, exact_sum
from fleetfold.functions.sql import literal, quoted, make_struct
from fleetfold.functions.text import normalize_or_blank
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import (
    add_constants,
    derive_columns,
    select_columns,
    union_by_name,
)
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.windows import OrderedGroups, lead, lag, running_total
from fleetfold.plans.consolidation import PLAN_KEYS, plan_census, pool_machines
from fleetfold.plans.reconcile import FLEET_TABLES, Fleet
from fleetfold.policy import Policy
from fleetfold.sources.schemas import EDITED_COLUMNS
from fleetfold.sources.tables import Estate
from fleetfold.sources.versions import VersionedTable

EDIT_ORDER = ("modified_at", "edit_id")
IS_DELETE = "edit_kind = 'delete'"
FORECAST_MONTHS = 12


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each record."""
    columns = ["row_id", *EDIT_ORDER, "edit_kind", *EDITED_COLUMNS]
    return keep_last(select_columns(edits, columns), ["row_id"], EDIT_ORDER)


def initialize_ledger(server_list: DataFrame) -> DataFrame:
    """Create a ledger from an exported server list by adding last-edit and soft-delete columns."""
    return derive_columns(
        server_list,
        last_edit_id="bigint(NULL)",
        last_modified_at="CAST(NULL AS timestamp_ntz)",
        is_deleted="false",
    )


def merge_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into a ledger, ignoring any older than the record's last applied edit.

    Deleted records are kept as tombstones, so a late-arriving edit cannot restore them and a newer
    edit retains their other columns. The merge is therefore idempotent and order-independent.
    """
    latest = get_latest_edits(edits)
    edit_struct = f"struct({', '.join(name for name in latest.columns if name != 'row_id')}) AS edit"
    joined = ledger.join(latest.selectExpr("row_id", edit_struct), "row_id", "full")
    incoming_version = make_struct(f"edit.{name}" for name in EDIT_ORDER)
    current_version = make_struct(["last_modified_at", "last_edit_id"])
    updates = {
        **{name: f"edit.{name}" for name in EDITED_COLUMNS},
        "last_edit_id": "edit.edit_id",
        "last_modified_at": "edit.modified_at",
        "is_deleted": f"edit.{IS_DELETE}",
    }
    merged = derive_columns(
        derive_columns(joined, is_newer=f"{incoming_version} > {current_version}"),
        **{
            name: f"if(is_newer, {expr}, {quoted(name)})"
            for name, expr in updates.items()
        },
    )
    return select_columns(merged, ledger.columns)


def get_active_records(ledger: DataFrame) -> DataFrame:
    """Return the ledger's non-deleted records as a server list, including ``last_edit_id``."""
    return ledger.filter("NOT is_deleted").drop("last_modified_at", "is_deleted")


def upsert_server_list(
    table: VersionedTable, snapshot: DataFrame, edits: DataFrame
) -> DataFrame:
    """Write the next ledger version, seeded from the snapshot if new, and return active records."""
    versions = table.versions()
    ledger = table.read(versions[-1:]) if versions else initialize_ledger(snapshot)
    return get_active_records(
        table.write(merge_edits(ledger, edits), max(versions, default=0) + 1)
    )


def server_history(server_list: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each record version with its source edit and validity period."""

    def build_state_expr(is_present: str) -> str:
        values = (
            f"if({is_present}, {name}, NULL) AS {name}" for name in EDITED_COLUMNS
        )
        return f"struct({is_present} AS present, {', '.join(values)}) AS state"

    distinct_edits = select_columns(
        edits, ["row_id", *EDIT_ORDER, "edit_kind", *EDITED_COLUMNS]
    ).distinct()
    events = union_by_name(
        distinct_edits.selectExpr(
            "row_id", *EDIT_ORDER, build_state_expr(f"NOT {IS_DELETE}")
        ),
        server_list.selectExpr("row_id", build_state_expr("true")),
    )
    record_window = OrderedGroups(edits, ["row_id"], EDIT_ORDER)
    is_change = "if(before IS NULL, state.present, state != before)"
    changes = record_window.scan(
        record_window.scan(events, before=lag("state")).filter(is_change),
        next=lead("struct(modified_at)"),
        version_no=running_total("bigint(state.present)"),
    )
    return changes.filter("state.present").selectExpr(
        "row_id",
        "version_no",
        "edit_id",
        "modified_at AS valid_from",
        "next.modified_at AS valid_to",
        *(f"state.{name}" for name in EDITED_COLUMNS),
    )


def plan_drift(estate: Estate, policy: Policy) -> DataFrame:
    """Compare the plan before and after the edits, for pools whose servers or cores changed."""
    edits, snapshot, *_ = estate.open("server_edits", *FLEET_TABLES)
    edited = get_active_records(merge_edits(initialize_ledger(snapshot), edits))
    # Reconcile both lists in one pass so that the inventories are merged only once.
    combined = union_by_name(
        add_constants(snapshot, {"is_new": False}),
        add_constants(edited, {"is_new": True}),
    )
    fleet = Fleet.of(estate.replacing(server_list=combined), policy)
    census = plan_census(fleet, policy, ["is_new"])
    weights = {"old": "if(is_new, 0, copies)", "new": "if(is_new, copies, 0)"}
    pools = aggregate(
        census,
        PLAN_KEYS,
        **{f"{plan}_servers": f"sum({weight})" for plan, weight in weights.items()},
        **{
            f"{plan}_cores": exact_sum("cores", weight)
            for plan, weight in weights.items()
        },
    )
    changed_pools = derive_columns(
        pools.filter("old_servers != new_servers OR old_cores != new_cores"),
        **{
            f"{plan}_machines": pool_machines(
                policy, f"{plan}_cores", f"{plan}_servers"
            )
            for plan in weights
        },
    )
    return derive_columns(changed_pools, machine_change="new_machines - old_machines")


def _month_number(timestamp: str) -> str:
    return f"year({timestamp}) * 12 + month({timestamp}) - 1"


def _edited_months(edits: DataFrame) -> range:
    month = _month_number("modified_at")
    first, last = edits.selectExpr(f"min({month})", f"max({month})").first()
    return range(0) if first is None else range(first, last + 1)


def _demand_by_month(
    server_list: DataFrame, edits: DataFrame, months: range
) -> DataFrame:
    """Return month-end server count, cores and memory per data center and ``month`` number.

    To avoid exploding records by month, each version emits a positive delta when it starts and a
    negative delta when it ends. Running sums of these deltas give the monthly totals.
    """
    value_exprs = [
        f"{normalize_or_blank('data_center')} AS data_center",
        "cores",
        "ram_gb",
    ]
    month_edits = edits.selectExpr(
        "row_id",
        f"{_month_number('modified_at')} AS month",
        *EDIT_ORDER,
        f"NOT {IS_DELETE} AS present",
        *value_exprs,
    )
    snapshot = server_list.selectExpr(
        "row_id", f"{months.start} AS month", "true AS present", *value_exprs
    )
    versions = union_by_name(
        keep_last(month_edits, ["row_id", "month"], EDIT_ORDER), snapshot
    )
    # Window partitions here and below stay small: they hold one row per month.
    end_template = f"lead(month, 1, {months.stop}) OVER (PARTITION BY {{}})"
    intervals = derive_columns(
        versions, ends=end_template.format("row_id ORDER BY month, edit_id")
    )
    deltas = intervals.filter("present AND month < ends").selectExpr(
        "data_center",
        "cores",
        "ram_gb",
        "stack(2, month, 1, ends, -1) AS (month, sign)",
    )
    monthly_deltas = aggregate(
        deltas.filter(f"month < {months.stop}"),
        ["data_center", "month"],
        server_count="sum(sign)",
        cores=Exact.of("cores", "sign").summed().packed(),
        ram_gb=Exact.of("ram_gb", "sign").summed().packed(),
    )
    running_window = "OVER (PARTITION BY data_center ORDER BY month)"
    totals = derive_columns(
        monthly_deltas,
        server_count=f"sum(server_count) {running_window}",
        cores=Exact.stored("cores").summed(running_window).rounded(),
        ram_gb=Exact.stored("ram_gb").summed(running_window).rounded(),
        ends=end_template.format("data_center ORDER BY month"),
    )
    non_empty = totals.filter("server_count > 0")
    return derive_columns(non_empty, month="explode(sequence(month, ends - 1))").drop(
        "ends"
    )


def monthly_core_demand(server_list: DataFrame, edits: DataFrame) -> DataFrame:
    """Return month-end servers, cores and memory per data center over the edits' date range."""
    return _demand_by_month(server_list, edits, _edited_months(edits)).selectExpr(
        "make_date(int(month DIV 12), month % 12 + 1, 1) AS month_start",
        "data_center",
        "server_count",
        "cores",
        "ram_gb",
    )


def forecast_core_demand(server_list: DataFrame, edits: DataFrame) -> DataFrame:
    """Forecast each data center's cores a year past the last month, using a least-squares trend."""
    months = _edited_months(edits)
    month_count = max(len(months), 1)
    mean_month = (months.start + months.stop - 1) / 2
    # Months are centered on their mean, so an empty month adds nothing to either regression sum.
    sum_of_squares = month_count * (month_count**2 - 1) / 12 or 1.0
    trends = aggregate(
        _demand_by_month(server_list, edits, months),
        ["data_center"],
        last_cores=f"sum(if(month = {months.stop - 1}, cores, 0))",
        mean=f"sum(cores) / {month_count}",
        slope=f"sum(cores * (month - {literal(mean_month)})) / {literal(sum_of_squares)}",
    )
    forecast_offset = literal(months.stop - 1 + FORECAST_MONTHS - mean_month)
    return trends.selectExpr(
        "data_center",
        f"{len(months)} AS month_count",
        "last_cores",
        "round(slope, 6) AS monthly_growth",
        f"round(greatest(mean + slope * {forecast_offset}, 0), 6) AS forecast_cores",
    )
