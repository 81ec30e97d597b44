"""Coverage checks, conflict detection and entity resolution across the source tables."""

from pyspark.sql import DataFrame

from fleetfold.functions.sql import case_when, literal
from fleetfold.functions.text import normalize_text, short_name
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.components import connected_components
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.similarity import one_edit_pairs
from fleetfold.plans.reconcile import (
    FLEET_TABLES,
    combine_vm_sheets,
    merge_inventories,
    named_inventory,
    union_vm_sheets,
)
from fleetfold.plans.records import SHEET_TABLES, identified_records, named_records
from fleetfold.sources.tables import Estate
from fleetfold.workspace import materialize

# Source tables for golden records, highest priority first.
SOURCE_PRIORITY = ("server_list", "vm_hosts", "vm_servers", "inventory")
GOLDEN_TEXT_FIELDS = ("data_center", "app_tier", "environment", "os")
GOLDEN_SIZE_FIELDS = ("cores", "ram_gb")
# Name normalizations from strictest to loosest, keyed by the difference each one ignores.
NAME_NORMALIZATIONS = {
    "case": "lower(name)",
    "spaces": normalize_text("name"),
    "domain": short_name("name"),
}


def _is_in(table: str) -> str:
    return f"bool_or(table_name = '{table}')"


def source_coverage(estate: Estate) -> DataFrame:
    """Count short names and their rows by the combination of sheets they appear in."""
    flags = {f"in_{table}": _is_in(table) for table in SHEET_TABLES}
    names = aggregate(
        named_records(estate, SHEET_TABLES), ["short_name"], **flags, rows="count(*)"
    )
    return aggregate(names, list(flags), name_count="count(*)", row_count="sum(rows)")


def unlisted_hosts(estate: Estate) -> DataFrame:
    """Return known hosts missing from the server list.

    Each host is flagged if its short name appears in the server list or the production master.
    """
    server_list, *inventories = estate.open(*FLEET_TABLES)
    hosts = aggregate(
        merge_inventories(*inventories).filter("hostname IS NOT NULL"),
        ["hostname"],
        row_count="count(*)",
        cores="max(coalesce(cpu, num_cores))",
    )
    listed_names = server_list.selectExpr("system_name AS hostname").distinct()
    unlisted = derive_columns(
        hosts.join(listed_names, "hostname", "anti"), short_name=short_name("hostname")
    )
    source_flags = aggregate(
        named_records(estate, ["server_list", "prod_master"]),
        ["short_name"],
        nearly_listed=_is_in("server_list"),
        in_production=_is_in("prod_master"),
    )
    return (
        join_key_attributes(unlisted, source_flags, ["short_name"])
        .drop("short_name")
        .na.fill(False)
    )


def unpatched_servers(estate: Estate) -> DataFrame:
    """Return listed servers that match no known host.

    ``reason`` is the strictest name normalization that would find a match, 'no_name' or 'absent'.
    """
    server_list, inventory, vm_servers, vm_hosts = estate.open(*FLEET_TABLES)
    # The inventory merge keeps every name from both sides, so a union gives them without the join.
    host_sources = (named_inventory(inventory), combine_vm_sheets(vm_servers, vm_hosts))
    names = union_by_name(*(df.selectExpr("hostname AS name") for df in host_sources))
    stack_args = ", ".join(
        f"'{reason}', {expr}" for reason, expr in NAME_NORMALIZATIONS.items()
    )
    host_variants = aggregate(
        names.selectExpr(
            f"stack({len(NAME_NORMALIZATIONS)}, {stack_args}) AS (reason, spelling)"
        ),
        ["spelling"],
        **{
            f"by_{reason}": f"bool_or(reason = '{reason}')"
            for reason in NAME_NORMALIZATIONS
        },
    )
    servers = server_list.selectExpr(
        "row_id", "system_name AS name", "cores IS NULL OR ram_gb IS NULL AS needs_size"
    )
    variant_exprs = {
        f"as_{reason}": expr for reason, expr in NAME_NORMALIZATIONS.items()
    }
    candidates = derive_columns(servers, **variant_exprs).selectExpr(
        "*",
        f"explode(array_distinct(array(name, {', '.join(variant_exprs)}))) AS spelling",
    )
    reason_conditions = {
        "patched": "spelling = name AND by_case",
        "no_name": "coalesce(trim(name), '') = ''",
        **{
            reason: f"spelling = as_{reason} AND by_{reason}"
            for reason in NAME_NORMALIZATIONS
        },
        "absent": "true",
    }
    rank = case_when(
        (condition, str(index))
        for index, condition in enumerate(reason_conditions.values())
    )
    ranked = aggregate(
        join_key_attributes(candidates, host_variants, ["spelling"]),
        servers.columns,
        rank=f"min({rank})",
    )
    return ranked.filter("rank > 0").selectExpr(
        "row_id",
        "name AS system_name",
        f"array({', '.join(map(literal, reason_conditions))})[rank] AS reason",
        "needs_size",
    )


def repeated_vm_names(vm_servers: DataFrame, vm_hosts: DataFrame) -> DataFrame:
    """Return duplicate hostnames in the VM sheets, which are excluded from the inventory merge."""
    size_mismatch = "min(cpu) < max(cpu) OR min(memory_gb) < max(memory_gb)"
    names = aggregate(
        union_vm_sheets(vm_servers, vm_hosts),
        ["hostname"],
        guest_rows="count(guest_row)",
        host_rows="count(host_row)",
        sizes_differ=f"({size_mismatch}) IS TRUE",
    )
    return names.filter("guest_rows + host_rows > 1")


def source_conflicts(estate: Estate) -> DataFrame:
    """Return listed servers with conflicting core counts or memory sizes in the source sheets."""
    records = named_records(estate, FLEET_TABLES, ["cores", "ram_gb"])
    table_bit = f"shiftleft(1, {_position_of_table(FLEET_TABLES)})"
    unpivoted = derive_columns(
        records, table_bit=table_bit, listed="table_name = 'server_list'"
    ).selectExpr(
        "*", "stack(2, 'cores', cores, 'ram_gb', ram_gb) AS (size_field, value)"
    )
    value_stats = aggregate(
        unpivoted,
        ["short_name", "size_field", "value"],
        readings="count(value)",
        tables="bit_or(if(value IS NULL, 0, table_bit))",
        listed="bool_or(listed)",
    )
    field_stats = aggregate(
        value_stats,
        ["short_name", "size_field"],
        reading_count="sum(readings)",
        value_count="count(value)",
        source_count="bigint(bit_count(bit_or(tables)))",
        low_value="min(value)",
        high_value="max(value)",
        listed="bool_or(listed)",
    )
    return field_stats.filter("listed AND value_count > 1").drop("listed")


def _position_of_table(tables: tuple[str, ...]) -> str:
    return f"int(array_position(array({', '.join(map(literal, tables))}), table_name))"


def golden_server_records(estate: Estate) -> DataFrame:
    """Build one golden record per listed server.

    Each field takes the latest valid value from the highest-priority source that has one.
    """
    fields = (*GOLDEN_TEXT_FIELDS, *GOLDEN_SIZE_FIELDS)
    records = derive_columns(
        named_records(estate, SOURCE_PRIORITY, fields),
        trust=f"struct(-{_position_of_table(SOURCE_PRIORITY)}, row_id)",
    )
    survivorship_exprs = {
        **{
            col: normalize_text(f"max_by({col}, if(trim({col}) != '', trust, NULL))")
            for col in GOLDEN_TEXT_FIELDS
        },
        **{
            col: f"max_by({col}, if({col} > 0, trust, NULL))"
            for col in GOLDEN_SIZE_FIELDS
        },
    }
    golden_records = aggregate(
        records,
        ["short_name"],
        **survivorship_exprs,
        record_count="count(*)",
        listed=_is_in("server_list"),
    )
    return golden_records.filter("listed").drop("listed")


def near_name_matches(estate: Estate) -> DataFrame:
    """Pair names found only in the server list with inventory-only names at edit distance one."""
    names = aggregate(
        named_records(estate, ["server_list", "inventory"]),
        ["short_name"],
        listed=_is_in("server_list"),
        inventoried=_is_in("inventory"),
    )
    unmatched = materialize(names.filter("listed != inventoried"))
    pairs = one_edit_pairs(
        unmatched.filter("listed").selectExpr("short_name AS list_name"),
        unmatched.filter("inventoried").selectExpr("short_name AS inventory_name"),
    )
    # A name has at most two matches per position and character, which bounds the partition size.
    return derive_columns(
        pairs, candidate_count="count(*) OVER (PARTITION BY list_name)"
    )


def resolve_server_identities(estate: Estate) -> DataFrame:
    """Map each source row to the first row of the same machine.

    Rows belong to the same machine if they are transitively linked by name or serial number.
    """
    # Prefix the identifiers so that names and serial numbers cannot collide.
    records = identified_records(estate, FLEET_TABLES).selectExpr(
        "table_name",
        "row_id",
        "'n' || short_name AS name",
        "coalesce('s' || serial_number, concat_ws(' ', 'r', table_name, row_id)) AS serial",
    )
    # Use the minimum name per serial number as each row's anchor. Most serials have only one name,
    # so most anchors already cover a whole machine. Rows per identifier are capped, which keeps
    # these window partitions small.
    records = derive_columns(
        records, anchor="coalesce(min(name) OVER (PARTITION BY serial), serial)"
    )
    with_anchor_stats = derive_columns(
        records.drop("serial"),
        first="min(struct(table_name, row_id)) OVER (PARTITION BY anchor)",
        size="count(*) OVER (PARTITION BY anchor)",
    )
    records = materialize(with_anchor_stats)
    edges = records.filter("name != anchor").select("name", "anchor")
    components = connected_components(edges).toDF("anchor", "component")
    component_stats = aggregate(
        records.join(components, "anchor"),
        ["component"],
        chained="struct(min(first) AS first, count(*) AS size)",
    )
    component_lookup = materialize(
        join_key_attributes(components, component_stats, ["component"])
    )
    return records.join(component_lookup, "anchor", "left").selectExpr(
        "table_name",
        "row_id",
        "coalesce(chained.first, first).table_name AS machine_table",
        "coalesce(chained.first, first).row_id AS machine_row",
        "coalesce(chained.size, size) AS record_count",
    )
