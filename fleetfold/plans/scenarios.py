"""What-if analysis for alternative rule sets, hardware and import settings.

The rule and target tables are maintained by hand and do not grow with the estate, so they are
inlined into the query plan.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.numbers import Exact, sum_or_zero
from fleetfold.functions.sql import case_when, literal
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.capacity import Target, machines_needed
from fleetfold.operators.columns import derive_columns, add_pushdown_barrier
from fleetfold.operators.joins import lookup
from fleetfold.operators.rules import Rule, last_match_label
from fleetfold.plans.consolidation import DEDICATED
from fleetfold.plans.reconcile import (
    SERVER_ROW_IDS,
    Fleet,
    classify_servers,
    clean_servers,
)
from fleetfold.policy import ImportSettings, Policy
from fleetfold.sources.tables import Estate, create_dimension_table

log = logging.getLogger(__name__)

IMPORT_IMPACT_COLUMNS = ("cores", "ram_gb", "cpu_mhz", "consolidate", "target")
NUMERIC_PREDICATE_COLUMNS = ("cores", "ram_gb")
STRING_PREDICATE_COLUMNS = ("app_tier", "environment", "consolidate")
_NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_COMPARISON = re.compile(
    rf"({'|'.join(NUMERIC_PREDICATE_COLUMNS)}) *(<=|>=|<|>|=) *({_NUMBER})"
    rf"|({'|'.join(STRING_PREDICATE_COLUMNS)}) *= *'([^']*)'"
)
_PREDICATE = re.compile(
    rf" *(?:{_COMPARISON.pattern})(?: +AND +(?:{_COMPARISON.pattern}))* *"
)


def predicate_to_safe_sql(predicate: str) -> str | None:
    """Convert simple comparisons joined by AND to Spark SQL. Return None for any other predicate.

    Predicates come from input data, so all other syntax is rejected to prevent SQL injection.
    """
    if not _PREDICATE.fullmatch(predicate):
        return None
    return " AND ".join(
        (
            f"{numeric_col} {operator} {literal(float(number))}"
            if numeric_col
            else f"{string_col} = {literal(text)}"
        )
        for numeric_col, operator, number, string_col, text in _COMPARISON.findall(
            predicate
        )
    )


def _get_distinct_targets(scenario_targets: DataFrame) -> list[Target]:
    """Return targets in ``target_id`` order, deduplicated by name with the first row kept."""
    targets_by_name: dict[str, Target] = {}
    for row in scenario_targets.orderBy("target_id").collect():
        name = row.target_name
        targets_by_name.setdefault(
            name, Target(name, row.target_cores, row.target_memory_gb)
        )
    return list(targets_by_name.values())


def get_orderable_models(scenario_targets: DataFrame) -> list[Target]:
    """Return the catalog models with positive cores and memory, sorted by cores and then memory."""
    valid_models = [
        m
        for m in _get_distinct_targets(scenario_targets)
        if (m.cores or 0) > 0 and (m.memory_gb or 0) > 0
    ]
    return sorted(valid_models, key=lambda model: (model.cores, model.memory_gb))


@dataclass(frozen=True)
class Scenarios:
    """The parsed rules for each scenario, the target catalog, and rule validation findings."""

    rules: dict[str, list[Rule]]
    offers: DataFrame
    findings: list[tuple[int, str, str, str]]

    @classmethod
    def of(cls, estate: Estate) -> "Scenarios":
        """Load and validate an estate's scenario tables, logging every invalid rule."""
        rules_df, targets_df = estate.open("scenario_rules", "scenario_targets")
        target_names = {model.name for model in _get_distinct_targets(targets_df)}
        rules, findings = {}, []
        for row in rules_df.orderBy("rule_id").collect():
            rule_set = rules.setdefault(row.scenario, [])
            if condition := predicate_to_safe_sql(row.predicate):
                rule_set.append(Rule(condition, row.target_name))
            else:
                findings.append(
                    (row.rule_id, row.scenario, "malformed_rule", row.predicate)
                )
            if row.target_name not in target_names:
                findings.append(
                    (row.rule_id, row.scenario, "unknown_target", row.target_name)
                )
        for finding in findings:
            log.warning("Rule %s of scenario %r: %s %r", *finding)
        return cls(rules, targets_df, findings)

    def findings_table(self, spark: SparkSession) -> DataFrame:
        """Return the malformed rules, which never match, and the rules with an unknown target."""
        schema = "rule_id bigint, scenario string, problem string, detail string"
        return create_dimension_table(spark, self.findings, schema)

    def assign(self, fleet: Fleet, policy: Policy, keep: str) -> DataFrame:
        """Return one row per server group and ``scenario``, with its assigned ``target_name``.

        Servers are pre-aggregated by ``keep`` and the predicate columns before rules are evaluated.
        """
        group_cols = [keep, *STRING_PREDICATE_COLUMNS, *NUMERIC_PREDICATE_COLUMNS]
        grouped_df = aggregate(
            fleet.census(group_cols, policy.rules), group_cols, copies="sum(copies)"
        )
        assignments_sql = ", ".join(
            f"struct({literal(scenario)}, {last_match_label(rules)})"
            for scenario, rules in self.rules.items()
        )
        array_type = "array<struct<scenario string, target_name string>>"
        return grouped_df.selectExpr(
            "*", f"inline(CAST(array({assignments_sql}) AS {array_type}))"
        )

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Look up target cores and memory by ``target_name``. Unknown targets get nulls."""
        size_cols = ["target_cores", "target_memory_gb"]
        return lookup(df, self.offers, "target_name", size_cols, order_by="target_id")


def scenario_plans(fleet: Fleet, scenarios: Scenarios, policy: Policy) -> DataFrame:
    """Compute the server count, total cores and machines needed per scenario and target model."""
    total_cores = Exact.of("cores", "copies").summed()
    pools = aggregate(
        scenarios.assign(fleet, policy, keep="data_center"),
        ["scenario", "target_name", "data_center", "app_tier", "consolidate"],
        servers="sum(copies)",
        cores=total_cores.packed(),
        demand=total_cores.rounded(),
    )
    machines_expr = machines_needed("demand", "servers", "target_cores", DEDICATED)
    return aggregate(
        scenarios.with_sizes(pools),
        ["scenario", "target_name"],
        server_count="sum(servers)",
        cores=Exact.stored("cores").summed().rounded(),
        machines=f"sum(if(target_name != '' AND target_cores > 0, {machines_expr}, NULL))",
    )


def scenario_target_moves(
    fleet: Fleet, scenarios: Scenarios, policy: Policy
) -> DataFrame:
    """Count servers by scenario, baseline target and new model, and how many exceed its capacity."""
    exceeds_capacity = "cores > target_cores OR ram_gb > target_memory_gb"
    return aggregate(
        scenarios.with_sizes(scenarios.assign(fleet, policy, keep="target")),
        ["scenario", "target", "target_name"],
        server_count="sum(copies)",
        misfit_count=sum_or_zero(f"if({exceeds_capacity}, copies, 0)"),
    )


def smallest_fitting_target(
    reconciled_df: DataFrame, models: list[Target]
) -> DataFrame:
    """Return the first model large enough for each server, with its spare cores and memory."""
    first_fit_expr = case_when(
        (
            f"cores <= {literal(model.cores)} AND ram_gb <= {literal(model.memory_gb)}",
            f"struct({', '.join(map(literal, model))})",
        )
        for model in models
    )
    model_expr = (
        f"CAST({first_fit_expr} AS struct<name string, cores double, memory_gb double>)"
    )
    return derive_columns(reconciled_df, model=model_expr).selectExpr(
        *SERVER_ROW_IDS,
        "model.name AS target_name",
        "model.cores - cores AS spare_cores",
        "model.memory_gb - ram_gb AS spare_ram_gb",
    )


def compute_import_settings_impact(
    fleet: Fleet, trial_settings: ImportSettings, policy: Policy
) -> DataFrame:
    """Return servers whose size, speed, consolidation mode or target differs under trial settings.

    The sources are joined once. Each row carries a copy of its raw values so that it can be
    cleaned under both settings.
    """

    def clean_and_classify(df: DataFrame, settings: ImportSettings) -> DataFrame:
        return classify_servers(clean_servers(df, settings), policy.rules)

    values_expr = f"struct({', '.join(IMPORT_IMPACT_COLUMNS)})"
    names_expr = "struct(system_name, data_center) AS _names"
    old_df = clean_and_classify(
        fleet.patched().selectExpr("*", "struct(*) AS _raw"), fleet.settings
    )
    new_df = clean_and_classify(
        old_df.selectExpr("_raw.*", f"{values_expr} AS _old", names_expr),
        trial_settings,
    )
    comparison_df = add_pushdown_barrier(
        derive_columns(new_df, _new=values_expr), "_old", "_new"
    )
    return comparison_df.filter("_old != _new").selectExpr(
        *SERVER_ROW_IDS,
        "_names.*",
        *(
            f"_{run}.{name} AS {run}_{name}"
            for name in IMPORT_IMPACT_COLUMNS
            for run in ("old", "new")
        ),
    )
