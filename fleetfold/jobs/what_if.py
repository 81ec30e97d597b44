"""What-if jobs that evaluate the plan under alternative assumptions, rules and hardware."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.operators.packing import ROWS_PER_SHARD
from fleetfold.plans import consolidation, placement, scenarios
from fleetfold.plans.reconcile import Fleet
from fleetfold.plans.scenarios import Scenarios, get_orderable_models
from fleetfold.policy import STANDARD_POLICY, TRIAL_IMPORT, ImportSettings, Policy
from fleetfold.sources.sinks import write_table
from fleetfold.sources.tables import Estate
from fleetfold.workspace import resolve_output_folder


def memory_aware_plan(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report where sizing pools by cores alone under-provisions memory."""
    return consolidation.memory_aware_plan(Fleet.load(spark, data_dir, policy), policy)


def ratio_adjusted_plan(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Size the plan with core counts scaled down for older hardware generations."""
    return consolidation.ratio_adjusted_plan(
        Fleet.load(spark, data_dir, policy), policy
    )


def peak_usage_plan(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Assign targets and count machines by observed peak usage instead of installed capacity."""
    return consolidation.peak_usage_plan(Fleet.load(spark, data_dir, policy), policy)


def deduplicated_plan(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Build the plan after deduplicating the servers in the source sheets."""
    return consolidation.deduplicated_plan(Fleet.load(spark, data_dir, policy), policy)


def site_move_plan(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Build the plan using each server's location after planned site migrations."""
    return consolidation.site_move_plan(Fleet.load(spark, data_dir, policy), policy)


def pooling_savings(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compare pooling shared servers per site and tier, per site, per tier and fleet-wide."""
    return consolidation.pooling_savings(Fleet.load(spark, data_dir, policy), policy)


def scenario_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the required machines and the invalid rules for each scenario."""
    estate = Estate.load(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    scenario_set = Scenarios.of(estate)
    write_table(scenario_set.findings_table(spark), output_path, "scenario_findings")
    plans = scenarios.scenario_plans(Fleet.of(estate, policy), scenario_set, policy)
    return write_table(plans, output_path, "scenario_plans")


def scenario_target_moves(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report each scenario's target reassignments, including servers that do not fit."""
    estate = Estate.load(spark, data_dir)
    return scenarios.scenario_target_moves(
        Fleet.of(estate, policy), Scenarios.of(estate), policy
    )


def smallest_fitting_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each server the smallest orderable model with enough capacity, ignoring rules."""
    estate = Estate.load(spark, data_dir)
    models = get_orderable_models(estate["scenario_targets"])
    return scenarios.smallest_fitting_target(Fleet.of(estate).reconciled(), models)


def import_settings_impact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    trial: ImportSettings = TRIAL_IMPORT,
) -> DataFrame:
    """List the servers affected by different fallbacks, CPU speed mappings or purpose keywords."""
    return scenarios.compute_import_settings_impact(
        Fleet.load(spark, data_dir, policy), trial, policy
    )


def pack_servers(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Bin-pack shareable servers onto their pool's machines, subject to core and memory limits."""
    servers = Fleet.load(spark, data_dir, policy).classified(policy.rules)
    return placement.pack_servers(servers, policy, rows_per_shard)


def optimize_hardware_mix(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Place each data center's servers on a mix of orderable models to reduce idle capacity."""
    estate = Estate.load(spark, data_dir)
    models = get_orderable_models(estate["scenario_targets"])
    servers = Fleet.of(estate, policy).classified(policy.rules)
    return placement.optimize_hardware_mix(servers, models, rows_per_shard)


def hardware_order(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Aggregate the optimized mix into an order per data center and model, with idle capacity."""
    return placement.hardware_order(
        optimize_hardware_mix(spark, data_dir, policy, rows_per_shard)
    )
