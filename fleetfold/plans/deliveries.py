"""The delivery schedule for the planned machines, based on application migration waves."""

from dataclasses import replace

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import Exact
from fleetfold.functions.text import normalize_or_null
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, add_pushdown_barrier
from fleetfold.operators.joins import join_key_attributes
from fleetfold.plans.applications import deployments, migration_waves
from fleetfold.plans.consolidation import PLAN_KEYS, pool_census, pool_machines
from fleetfold.plans.reconcile import Fleet
from fleetfold.policy import Policy
from fleetfold.sources.tables import Estate


def wave_delivery_schedule(estate: Estate, policy: Policy) -> DataFrame:
    """Return migrating servers and cumulative machines required per data center, target and wave.

    A server migrates in its earliest application's wave, or last if it has no applications. Spare
    capacity carries over to the next wave, so the deliveries add up to the plan.
    """
    prod_master = estate["prod_master"]
    fleet = Fleet.of(estate, policy)
    migrations = join_key_attributes(
        deployments(prod_master), migration_waves(prod_master), ["application"], "inner"
    )
    host_waves = aggregate(
        migrations, ["hostname"], _wave="min(wave)"
    ).withColumnRenamed("hostname", "_name")
    servers = join_key_attributes(
        derive_columns(fleet.server_list, _name=normalize_or_null("system_name")),
        host_waves,
        ["_name"],
    )
    census = pool_census(
        replace(fleet, server_list=servers.drop("_name")), policy, ["_wave"]
    )
    wave_demand = aggregate(
        add_pushdown_barrier(census, "target")
        .filter("target != ''")
        .withColumnRenamed("_wave", "wave"),
        [*PLAN_KEYS, "wave"],
        servers="sum(copies)",
        cores=Exact.stored("cores").summed().packed(),
    )

    # These window partitions stay small: they hold one row per wave.
    running_window = "OVER (PARTITION BY {} ORDER BY wave NULLS LAST)".format
    pool_window = running_window(", ".join(PLAN_KEYS))
    cores = Exact.stored("cores")
    pools = derive_columns(
        wave_demand,
        demand=cores.summed(pool_window).rounded(),
        members=f"sum(servers) {pool_window}",
    )
    pools = derive_columns(pools, machines=pool_machines(policy, "demand", "members"))
    waves = aggregate(
        derive_columns(pools, added=f"machines - lag(machines, 1, 0) {pool_window}"),
        ["data_center", "target", "wave"],
        server_count="sum(servers)",
        cores=cores.summed().rounded(),
        added="sum(added)",
    )
    return waves.selectExpr(
        "* EXCEPT (added)",
        f"sum(added) {running_window('data_center, target')} AS machines_needed",
        "added AS machines_to_deliver",
    )
