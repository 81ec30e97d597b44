"""Reports on the current in-scope hardware: models, CPU speeds, cores and support dates."""

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import sum_or_zero
from fleetfold.functions.parsing import speed_mhz, typed_date
from fleetfold.operators import aggregates
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, select_columns, rename_columns
from fleetfold.operators.rules import core_ratio
from fleetfold.plans.reconcile import SERVER_ROW_IDS, Fleet
from fleetfold.policy import Policy

EARLIEST_SUPPORT_YEAR = 1900


def fleet_total_cores(fleet: Fleet) -> DataFrame:
    """Return one row with total cores, total servers and the number of servers with null cores."""
    return aggregate(
        fleet.census(["cores"]),
        [],
        cores=sum_or_zero("cores * copies"),
        server_count=sum_or_zero("copies"),
        unsized_count=sum_or_zero("if(cores IS NULL, copies, 0)"),
    )


def cores_by_site_tier_target(fleet: Fleet, policy: Policy) -> DataFrame:
    """Sum current cores per data center, tier and target, across shared and dedicated servers."""
    keys = ["data_center", "app_tier", "target"]
    census = fleet.census([*keys, "cores"], policy.rules)
    return aggregates.group_sum(census, keys, "cores", "copies")


def adjusted_cores(reconciled: DataFrame, policy: Policy) -> DataFrame:
    """Return each server's generation-based core ratio and its equivalent cores on new hardware."""
    servers = select_columns(
        reconciled, [*SERVER_ROW_IDS, "system_name", "server_model", "cores"]
    )
    with_ratios = core_ratio(servers, "server_model", policy.core_ratios)
    return derive_columns(with_ratios, adjusted_cores="cores * core_ratio")


def specint_by_model(fleet: Fleet) -> DataFrame:
    """Return the maximum SPECint score for each server model."""
    census = fleet.census(["server_model", "specint"])
    max_scores = aggregates.group_max(census, ["server_model"], "specint")
    return rename_columns(max_scores, {"specint": "max_specint"})


def hardware_configurations(fleet: Fleet) -> DataFrame:
    """Return the distinct pairs of server model and CPU speed."""
    columns = ["server_model", "cpu_mhz"]
    return aggregates.distinct_rows(fleet.census(columns), columns)


def model_counts(fleet: Fleet) -> DataFrame:
    """Count servers per current model and add a total row."""
    census = fleet.census(["server_model", "system_name"])
    return aggregates.count_values_with_total(
        census, "server_model", "system_name", "server_count", "copies"
    )


def normalize_cpu_speeds(server_list: DataFrame) -> DataFrame:
    """Parse each server's MHz from its speed, falling back to CPU model, and record the source."""
    speeds = derive_columns(
        server_list, own=speed_mhz("cpu_speed"), named=speed_mhz("cpu_model_alt")
    )
    return speeds.selectExpr(
        "row_id",
        "coalesce(own, named) AS cpu_mhz",
        """CASE WHEN own IS NOT NULL THEN 'cpu_speed'
                WHEN named IS NOT NULL THEN 'cpu_model_alt' END AS origin""",
    )


def end_of_support_outlook(fleet: Fleet) -> DataFrame:
    """Sum servers and cores per data center and end-of-support quarter, with cumulative cores."""
    with_dates = derive_columns(
        fleet.census(["data_center", "eosl", "cores"]), day=typed_date("eosl")
    )
    quarter_expr = (
        f"if(year(day) >= {EARLIEST_SUPPORT_YEAR}, trunc(day, 'quarter'), NULL)"
    )
    quarters = aggregate(
        derive_columns(with_dates, quarter_start=quarter_expr),
        ["data_center", "quarter_start"],
        server_count="sum(copies)",
        cores=sum_or_zero("cores * copies"),
    )
    # Window partitions stay small: each data center has one row per quarter.
    running_sum = (
        "sum(cores) OVER (PARTITION BY data_center ORDER BY quarter_start NULLS LAST)"
    )
    return derive_columns(
        quarters, cumulative_cores=f"if(quarter_start IS NULL, NULL, {running_sum})"
    )
