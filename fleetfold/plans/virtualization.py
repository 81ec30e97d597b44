"""Overcommit and failover capacity metrics for virtualization hosts and clusters."""

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import Exact, exact_sum, positive_or_null
from fleetfold.functions.text import normalize_or_null
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.windows import OrderedGroups, row_number, running_total
from fleetfold.workspace import materialize


def _get_latest_machines(df: DataFrame, parent_col: str) -> DataFrame:
    """Return the latest record per normalized hostname, dropping rows without a hostname."""
    name_exprs = (
        f"{normalize_or_null(name)} AS {name}" for name in ("hostname", parent_col)
    )
    normalized_df = df.selectExpr(*name_exprs, "cpu", "memory_gb", "row_id")
    return keep_last(
        normalized_df.filter("hostname IS NOT NULL"), ["hostname"], ["row_id"]
    )


def host_overcommit(vm_servers: DataFrame, vm_hosts: DataFrame) -> DataFrame:
    """Compare each host's CPU and memory with its guests' allocations, including unlisted hosts."""
    hosts = _get_latest_machines(vm_hosts, "cluster_name").withColumnRenamed(
        "hostname", "host_name"
    )
    guests = _get_latest_machines(vm_servers, "parent_host").filter(
        "parent_host IS NOT NULL"
    )
    allocations = aggregate(
        guests.withColumnRenamed("parent_host", "host_name"),
        ["host_name"],
        guest_count="count(*)",
        guest_cpu=exact_sum("cpu"),
        guest_memory_gb=exact_sum("memory_gb"),
    )
    allocation_cols = allocations.columns[1:]
    return (
        hosts.join(allocations, "host_name", "full")
        .na.fill(0, allocation_cols)
        .selectExpr(
            "host_name",
            "row_id IS NOT NULL AS is_listed",
            "cluster_name",
            "cpu AS host_cpu",
            "memory_gb AS host_memory_gb",
            *allocation_cols,
            f"guest_cpu / {positive_or_null('cpu')} AS cpu_ratio",
            f"guest_memory_gb / {positive_or_null('memory_gb')} AS memory_ratio",
        )
    )


def cluster_failover_headroom(overcommit_df: DataFrame) -> DataFrame:
    """Compute per-cluster memory headroom if the largest host fails, and host failures tolerated."""
    memory_expr = f"coalesce({positive_or_null('host_memory_gb')}, 0)"
    hosts = materialize(
        overcommit_df.filter("cluster_name IS NOT NULL").selectExpr(
            "cluster_name",
            "host_name",
            f"{memory_expr} AS memory",
            "guest_memory_gb",
        )
    )
    clusters = aggregate(
        hosts,
        ["cluster_name"],
        host_count="count(*)",
        capacity_gb=exact_sum("memory"),
        demand_gb=exact_sum("guest_memory_gb"),
    )
    cluster_window = OrderedGroups(hosts, ["cluster_name"], ["memory", "host_name"])
    running_totals = {
        part: running_total(sql) for part, sql in Exact.of("memory")._asdict().items()
    }
    cumulative_df = derive_columns(
        cluster_window.scan(hosts, survivors=row_number(), **running_totals),
        memory_left=Exact(*running_totals).rounded(),
    )
    failover_df = aggregate(
        join_key_attributes(cumulative_df, clusters, ["cluster_name"], "inner"),
        clusters.columns,
        without_largest="max(if(survivors = host_count - 1, memory_left, 0))",
        spare="count_if(survivors < host_count AND memory_left >= demand_gb) + int(demand_gb <= 0)",
    )
    return failover_df.selectExpr(
        *clusters.columns,
        "without_largest - demand_gb AS headroom_gb",
        "if(demand_gb > capacity_gb, NULL, spare) AS spare_hosts",
    )
