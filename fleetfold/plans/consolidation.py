"""The consolidation plan, which counts the machines to order, and its what-if variants.

Servers are pooled per data center, tier and target. A pool of 'Many' servers needs its summed cores
divided by the target's cores, rounded up; a 'One' server needs a dedicated machine.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import (
    Exact,
    exact_sum,
    required_machines,
    positive_or_null,
)
from fleetfold.functions.text import normalize_text
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.capacity import consolidated_count, machines_needed
from fleetfold.operators.columns import (
    derive_columns,
    select_columns,
    add_pushdown_barrier,
)
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.rules import classify, core_ratio
from fleetfold.plans.reconcile import SERVER_ROW_IDS, Fleet
from fleetfold.policy import Policy

PLAN_KEYS = ("data_center", "app_tier", "consolidate", "target")
PLAN_COLUMNS = (*PLAN_KEYS, "cores", "server_count", "consolidated_count")
DEDICATED = "consolidate = 'One'"
# The grouping columns for each pooling strategy, in addition to the target.
POOLINGS = {
    "site_tier": ("data_center", "app_tier"),
    "site": ("data_center",),
    "tier": ("app_tier",),
    "fleet": (),
}


def plan_census(
    fleet: Fleet, policy: Policy, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the classified servers by pool and per-server core count."""
    return fleet.census([*PLAN_KEYS, "cores", *extra_columns], policy.rules)


def pool_census(
    fleet: Fleet, policy: Policy, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Count servers by pool with exact core totals, so skewed host names pre-aggregate further."""
    return fleet.census([*PLAN_KEYS, *extra_columns], policy.rules, summed=["cores"])


def size_plan(
    census: DataFrame, policy: Policy, extra_keys: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Aggregate a census into cores, servers, machines and any additional measures per pool."""
    return consolidated_count(
        census,
        [*extra_keys, *PLAN_KEYS],
        "cores",
        policy.target_cores,
        DEDICATED,
        "copies",
        **measures,
    )


def pool_machines(policy: Policy, cores: str, server_count: str) -> str:
    """Build a SQL expression for a pool's machine count from its core and server totals."""
    return machines_needed(cores, server_count, policy.target_cores, DEDICATED)


def consolidation_plan(fleet: Fleet, policy: Policy) -> DataFrame:
    """Compute the machines required per data center, tier and target."""
    return size_plan(pool_census(fleet, policy), policy)


def memory_aware_plan(fleet: Fleet, policy: Policy) -> DataFrame:
    """Compare the plan with the machines required when pools are also sized for memory."""
    census = fleet.census(PLAN_KEYS, policy.rules, summed=["cores", "ram_gb"])
    plan = size_plan(census, policy, ram_gb=Exact.stored("ram_gb").summed().rounded())
    memory_machines = (
        f"if({DEDICATED}, NULL, {required_machines('ram_gb', policy.target_memory_gb)})"
    )
    return derive_columns(
        plan, machines=f"greatest(consolidated_count, {memory_machines})"
    ).selectExpr(
        *PLAN_KEYS,
        "ram_gb",
        "consolidated_count",
        "machines",
        "machines - consolidated_count AS extra_machines",
    )


def ratio_adjusted_plan(fleet: Fleet, policy: Policy) -> DataFrame:
    """Compare the plan with the machines required after scaling cores by hardware generation."""
    census = plan_census(fleet, policy, ["server_model"])
    with_ratios = core_ratio(census, "server_model", policy.core_ratios)
    # Scaling by the common denominator turns the ratios into integers.
    scale = lcm(
        *(Fraction(str(ratio)).denominator for ratio in policy.core_ratios.values())
    )
    scaled_cores = exact_sum("cores", f"copies * rint(core_ratio * {scale}D)")
    return size_plan(
        with_ratios, policy, adjusted=f"{scaled_cores} / {scale}D"
    ).selectExpr(
        *PLAN_KEYS,
        "adjusted AS adjusted_cores",
        "consolidated_count",
        f"{pool_machines(policy, 'adjusted', 'server_count')} AS adjusted_count",
    )


def peak_usage_plan(fleet: Fleet, policy: Policy) -> DataFrame:
    """Build the plan with servers sized and classified by observed peak usage, where available."""
    peak_usage = derive_columns(
        plan_census(fleet, policy, ["ram_gb", "max_cores_used", "max_ram_used_gb"]),
        cores=f"coalesce({positive_or_null('max_cores_used')}, cores)",
        ram_gb=f"coalesce({positive_or_null('max_ram_used_gb')}, ram_gb)",
    )
    return size_plan(classify(peak_usage, policy.rules, "target"), policy)


def deduplicated_plan(fleet: Fleet, policy: Policy) -> DataFrame:
    """Build the plan from the latest row per server name. Unnamed list rows count separately."""
    # Only the latest inventory row per name survives deduplication, so skip joining the others.
    servers = fleet.with_latest_inventory(["cores", *PLAN_KEYS], policy.rules)
    keyed = derive_columns(
        servers.classified(policy.rules), name=normalize_text("system_name")
    )
    keyed = derive_columns(
        keyed, unnamed_row="if(name = '', list_row, NULL)", copies="1L"
    )
    dedup_keys = ["name", "unnamed_row"]
    df = select_columns(
        keyed, [*dedup_keys, *SERVER_ROW_IDS, *PLAN_KEYS, "cores", "copies"]
    )
    return size_plan(keep_last(df, dedup_keys, SERVER_ROW_IDS), policy)


def site_move_plan(fleet: Fleet, policy: Policy) -> DataFrame:
    """Build the plan by destination data center, counting moved servers and distinct origins."""
    moved = derive_columns(
        pool_census(fleet, policy, ["target_data_center"]),
        origin="data_center",
        data_center="if(trim(target_data_center) = '', data_center, target_data_center)",
    )
    return size_plan(
        moved,
        policy,
        moved_count="sum(if(origin = data_center, 0, copies))",
        origin_count="count(DISTINCT if(origin = data_center, NULL, origin))",
    )


def pooling_savings(fleet: Fleet, policy: Policy) -> DataFrame:
    """Compute machines and idle cores for shared servers, per target and pooling strategy."""
    census = add_pushdown_barrier(pool_census(fleet, policy), "consolidate", "target")
    shared = census.filter(f"NOT {DEDICATED} AND target != ''")
    base_keys = POOLINGS["site_tier"]
    total_cores = Exact.stored("cores").summed()
    demand = aggregate(shared, ["target", *base_keys], cores=total_cores.packed())
    map_entries = ", ".join(
        f"'{strategy}', array({', '.join(key if key in keys else 'NULL' for key in base_keys)})"
        for strategy, keys in POOLINGS.items()
    )
    exploded = demand.selectExpr("*", f"explode(map({map_entries})) AS (pooling, pool)")
    pools = aggregate(
        exploded,
        ["pooling", "target", "pool"],
        cores=total_cores.packed(),
        demand=total_cores.rounded(),
    )
    machines = f"sum({required_machines('demand', policy.target_cores)})"
    return aggregate(
        pools,
        ["pooling", "target"],
        pool_count="count(*)",
        machines=machines,
        idle_cores=f"{machines} * {policy.target_cores} - {total_cores.rounded()}",
    )
