"""Host footprints, dependencies, move groups and migration waves for production applications."""

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import sum_or_zero
from fleetfold.functions.text import normalize_or_null
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.cleaning import filter_text_cells
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.components import connected_components
from fleetfold.operators.dependencies import find_cyclic_components, longest_paths
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.reach import reach_counts
from fleetfold.workspace import materialize


def deployments(prod_master: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``application`` and ``hostname``."""
    app_hosts = filter_text_cells(prod_master, "hostname").selectExpr(
        *(
            f"{normalize_or_null(name)} AS {name}"
            for name in ("application", "hostname")
        )
    )
    return app_hosts.dropna().distinct()


def dependency_graph(prod_master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``application`` with its ``node`` ID, and the edges to its dependencies."""
    app_expr = f"{normalize_or_null('application')} AS application"
    applications = prod_master.selectExpr(app_expr).dropna().distinct()
    nodes = materialize(
        derive_columns(applications, node="monotonically_increasing_id()")
    )
    dependencies = prod_master.selectExpr(
        app_expr, "explode(split(app_dependencies, ',')) AS needs"
    )
    edges = derive_columns(dependencies, needs=normalize_or_null("needs")).distinct()
    edges = join_key_attributes(
        edges, nodes.toDF("application", "src"), ["application"], "inner"
    )
    edges = join_key_attributes(edges, nodes.toDF("needs", "dst"), ["needs"], "inner")
    return nodes, materialize(edges.filter("src != dst").select("src", "dst"))


def application_footprint(prod_master: DataFrame, server_list: DataFrame) -> DataFrame:
    """Count each application's hosts, sites and cores, splitting a shared host's cores evenly."""
    app_hosts = deployments(prod_master)
    servers = server_list.selectExpr(
        f"{normalize_or_null('system_name')} AS hostname",
        f"{normalize_or_null('data_center')} AS data_center",
        "cores",
        "row_id",
    )
    hosts = aggregate(app_hosts, ["hostname"], tenants="count(*)").join(
        keep_last(servers, ["hostname"], ["row_id"]), "hostname", "left"
    )
    return aggregate(
        join_key_attributes(app_hosts, hosts, ["hostname"], "inner"),
        ["application"],
        host_count="count(*)",
        listed_count="count(row_id)",
        shared_count="count_if(tenants > 1)",
        site_count="count(DISTINCT data_center)",
        allocated_cores=sum_or_zero("cores / tenants"),
    )


def move_groups(prod_master: DataFrame) -> DataFrame:
    """Group applications that are connected, directly or transitively, by shared hosts."""
    app_hosts = deployments(prod_master)
    # Linking a host's applications to the first one gives the same components as linking all pairs.
    first_apps = aggregate(app_hosts, ["hostname"], first="min(application)")
    with_first_app = join_key_attributes(app_hosts, first_apps, ["hostname"], "inner")
    edges = materialize(
        aggregate(with_first_app, ["application", "first"], hosts="count(*)")
    )
    components = connected_components(
        edges.filter("application != first").drop("hosts")
    )
    host_counts = aggregate(
        edges, ["application"], hosts="sum(if(application = first, hosts, 0))"
    )
    members = host_counts.join(
        components.toDF("application", "component"), "application", "left"
    )
    members = derive_columns(members, component="coalesce(component, application)")
    groups = aggregate(
        members,
        ["component"],
        move_group="min(application)",
        group_applications="count(*)",
        group_hosts="sum(hosts)",
    )
    return join_key_attributes(members, groups, ["component"], "inner").drop(
        "component", "hosts"
    )


def migration_waves(prod_master: DataFrame) -> DataFrame:
    """Group mutually dependent applications into units and assign each unit a migration wave."""
    nodes, edges = dependency_graph(prod_master)
    cyclic_nodes = materialize(find_cyclic_components(edges)).join(nodes, "node")
    units = aggregate(
        cyclic_nodes,
        ["label"],
        unit="min(node)",
        unit_name="min(application)",
        unit_size="count(*)",
    )
    members = materialize(
        join_key_attributes(cyclic_nodes, units, ["label"]).drop("label", "application")
    )
    for endpoint in ("src", "dst"):
        edges = join_key_attributes(
            edges, members.selectExpr(f"node AS {endpoint}", "unit"), [endpoint]
        )
        edges = derive_columns(edges, **{endpoint: f"coalesce(unit, {endpoint})"}).drop(
            "unit"
        )
    waves = longest_paths(materialize(edges.filter("src != dst").distinct()))
    app_units = derive_columns(
        nodes.join(members, "node", "left"), node="coalesce(unit, node)"
    )
    return join_key_attributes(app_units, waves, ["node"]).selectExpr(
        "application",
        "coalesce(unit_name, application) AS unit_name",
        "coalesce(unit_size, 1) AS unit_size",
        "coalesce(int(length), 0) AS wave",
    )


def outage_reach(prod_master: DataFrame) -> DataFrame:
    """Count each application's direct and transitive dependents."""
    nodes, edges = dependency_graph(prod_master)
    in_degrees = aggregate(edges.selectExpr("dst AS node"), ["node"], direct="count(*)")
    dependent_counts = reach_counts(nodes.select("node"), edges).join(
        in_degrees, "node", "left"
    )
    return dependent_counts.join(nodes, "node").selectExpr(
        "application",
        "coalesce(direct, 0) AS direct_dependents",
        "reached_by AS all_dependents",
        "max_hops",
    )
