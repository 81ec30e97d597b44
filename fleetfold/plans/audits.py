"""Classification audits: rule coverage, utilization, placement exceptions and size provenance."""

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import sum_or_zero
from fleetfold.operators import capacity
from fleetfold.functions.sql import case_when
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import (
    derive_columns,
    select_columns,
    add_pushdown_barrier,
)
from fleetfold.plans.reconcile import SERVER_ROW_IDS, Fleet
from fleetfold.plans.reports import rules_table
from fleetfold.policy import Policy

SIZE_FIELDS = ("cores", "ram_gb")


def rule_coverage(fleet: Fleet, policy: Policy) -> DataFrame:
    """Count how often each rule matches, wins, is the only match, or loses to another target."""
    census = add_pushdown_barrier(
        fleet.census(["rules", "target"], policy.rules), "rules"
    )
    audit_trails = aggregate(
        census, ["rules", "target"], servers="sum(copies)"
    ).selectExpr(
        "servers",
        "target AS final_target",
        "CAST(split(nullif(rules, ''), ', ') AS array<int>) AS trail",
    )
    matches = audit_trails.selectExpr("*", "explode(trail) AS rule_no")
    conditions = {
        "match_count": "true",
        "win_count": "array_max(trail) = rule_no",
        "sole_count": "size(trail) = 1",
        "overruled_count": "final_target != target",
    }
    return aggregate(
        rules_table(census.sparkSession, policy).join(matches, "rule_no", "left"),
        ["rule_no"],
        **{
            name: sum_or_zero(f"if({condition}, servers, 0)")
            for name, condition in conditions.items()
        },
    )


def target_utilization(classified: DataFrame, policy: Policy) -> DataFrame:
    """Return each server's cores and memory as fractions of one target machine's capacity."""
    utilization = capacity.target_utilization(classified, policy.targets)
    output_cols = ["system_name", "target", "core_fraction", "memory_fraction"]
    return select_columns(utilization, [*SERVER_ROW_IDS, *output_cols])


def placement_exceptions(classified: DataFrame, policy: Policy) -> DataFrame:
    """Return servers that have no target or exceed its capacity, with the reason and the excess."""
    with_excess = derive_columns(
        add_pushdown_barrier(classified, "target"),
        over_cores=f"greatest(cores - {policy.target_cores}, 0)",
        over_ram=f"greatest(ram_gb - {policy.target_memory_gb}, 0)",
    )
    return with_excess.filter(
        "target = '' OR over_cores > 0 OR over_ram > 0"
    ).selectExpr(
        *SERVER_ROW_IDS,
        "system_name",
        "target",
        "cores",
        "ram_gb",
        """CASE WHEN target = '' AND (cores IS NULL OR ram_gb IS NULL) THEN 'missing_size'
                WHEN target = '' THEN 'rule_gap'
                WHEN over_cores > 0 AND over_ram > 0 THEN 'both'
                WHEN over_cores > 0 THEN 'cores'
                ELSE 'memory' END AS reason""",
        "if(target = '', NULL, over_cores) AS excess_cores",
        "if(target = '', NULL, over_ram) AS excess_ram_gb",
    )


def fill_provenance(fleet: Fleet) -> DataFrame:
    """Count the servers in each data center by the source of their core and memory values."""
    listed_flags = {f"listed_{field}": f"{field} IS NOT NULL" for field in SIZE_FIELDS}
    fallback_chains = {
        field: fleet.settings.fallbacks.get(field, ()) for field in SIZE_FIELDS
    }
    fallback_cols = [source for chain in fallback_chains.values() for source in chain]
    census = fleet.with_list_columns(**listed_flags).census(
        ["data_center", *SIZE_FIELDS, *listed_flags, *fallback_cols]
    )

    def build_provenance_struct(field: str) -> str:
        fallback_cases = [
            (
                f"{name} IS NOT NULL",
                "'inventory'" if name in fleet.inventory.columns else "'vm'",
            )
            for name in fallback_chains[field]
        ]
        origin = case_when(
            [(f"listed_{field}", "'list'"), *fallback_cases], "'missing'"
        )
        return f"struct('{field}' AS size_field, {origin} AS origin, {field} AS size)"

    unpivot_expr = (
        f"inline(array({', '.join(map(build_provenance_struct, SIZE_FIELDS))}))"
    )
    return aggregate(
        census.selectExpr("data_center", "copies", unpivot_expr),
        ["data_center", "size_field", "origin"],
        server_count="sum(copies)",
        amount=sum_or_zero("size * copies"),
    )
