"""Bin-pack servers onto target machines without splitting any server across machines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetfold.functions.sql import case_when, literal
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.capacity import Target, target_size
from fleetfold.operators.columns import (
    derive_columns,
    select_columns,
    add_pushdown_barrier,
    union_by_name,
)
from fleetfold.operators.packing import ROWS_PER_SHARD, pack_best_mix, pack_first_fit
from fleetfold.plans.consolidation import DEDICATED
from fleetfold.plans.reconcile import SERVER_ROW_IDS
from fleetfold.policy import Policy
from fleetfold.workspace import materialize

POOL_KEYS = ("data_center", "app_tier", "target")
HAS_VALID_SIZE = "cores > 0 AND ram_gb > 0"


def pack_servers(
    classified: DataFrame, policy: Policy, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Assign each non-dedicated server that fits its target a machine number within its pool."""
    shareable = select_columns(
        add_pushdown_barrier(classified, "consolidate").filter(
            f"NOT {DEDICATED} AND {HAS_VALID_SIZE}"
        ),
        [*SERVER_ROW_IDS, *POOL_KEYS, "cores", "ram_gb"],
    )
    capacity_limits = {
        "target_cores": policy.target_cores,
        "target_memory_gb": policy.target_memory_gb,
    }
    placeable = derive_columns(materialize(shareable), **capacity_limits).filter(
        "cores <= target_cores AND ram_gb <= target_memory_gb"
    )
    return pack_first_fit(placeable, POOL_KEYS, SERVER_ROW_IDS, rows_per_shard).drop(
        *capacity_limits
    )


def optimize_hardware_mix(
    classified: DataFrame,
    models: Sequence[Target],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Assign servers to machines, choosing the mix of hardware models per data center.

    ``placement`` is 'placed', 'unsized' or 'too_big'. Only 'placed' servers have a machine.
    """
    fit_cases = (
        (
            f"cores <= {literal(model.cores)} AND ram_gb <= {literal(model.memory_gb)}",
            "'placed'",
        )
        for model in models
    )
    placement_expr = case_when(
        [(f"({HAS_VALID_SIZE}) IS NOT TRUE", "'unsized'"), *fit_cases], "'too_big'"
    )
    servers = materialize(
        classified.selectExpr(
            *SERVER_ROW_IDS,
            "data_center",
            f"{DEDICATED} AS dedicated",
            "cores",
            "ram_gb",
            f"{placement_expr} AS placement",
        )
    )
    placeable = servers.filter("placement = 'placed'")
    placed = pack_best_mix(
        placeable, ["data_center"], SERVER_ROW_IDS, models, rows_per_shard
    )
    all_servers = union_by_name(placed, servers.filter("placement != 'placed'"))
    model_names = f"array({', '.join(literal(model.name) for model in models)})"
    with_target_name = derive_columns(
        all_servers, target_name=f"string(get({model_names}, int(model_no)))"
    )
    return derive_columns(
        with_target_name.drop("model_no"),
        target_cores=target_size(models, "cores", "target_name"),
        target_memory_gb=target_size(models, "memory_gb", "target_name"),
    )


def hardware_order(placement: DataFrame) -> DataFrame:
    """Summarize the machines to order and their idle capacity by data center and model."""
    group_keys = ["data_center", "target_name"]
    machines = aggregate(
        placement.filter("placement = 'placed'"),
        [*group_keys, "machine_no"],
        servers="count(*)",
        idle_cores="max(target_cores) - sum(cores)",
        idle_memory_gb="max(target_memory_gb) - sum(ram_gb)",
    )
    return aggregate(
        machines,
        group_keys,
        machines="count(*)",
        server_count="sum(servers)",
        idle_cores="sum(idle_cores)",
        idle_memory_gb="sum(idle_memory_gb)",
    )
