"""Migration planning jobs: spare capacity on existing hosts and application dependencies."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.plans import applications, deliveries, virtualization
from fleetfold.policy import STANDARD_POLICY, Policy
from fleetfold.sources.tables import Estate


def host_overcommit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each VM host's capacity with its guests' allocations, including unknown hosts."""
    sheets = Estate.load(spark, data_dir).open("vm_servers", "vm_hosts")
    return virtualization.host_overcommit(*sheets)


def cluster_failover_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many of its largest hosts each cluster could lose before memory runs out."""
    return virtualization.cluster_failover_headroom(host_overcommit(spark, data_dir))


def application_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute hosts and cores to the production applications that run on them."""
    sheets = Estate.load(spark, data_dir).open("prod_master", "server_list")
    return applications.application_footprint(*sheets)


def move_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the applications that must migrate together because they share hosts."""
    return applications.move_groups(Estate.load(spark, data_dir)["prod_master"])


def migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign applications to waves in dependency order; applications in a cycle share a wave."""
    return applications.migration_waves(Estate.load(spark, data_dir)["prod_master"])


def wave_delivery_schedule(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the machines to deliver per target and data center before each wave."""
    return deliveries.wave_delivery_schedule(Estate.load(spark, data_dir), policy)


def outage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct and transitive dependents affected by each application's downtime."""
    return applications.outage_reach(Estate.load(spark, data_dir)["prod_master"])
