"""Jobs that train models on complete records to impute missing values."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetfold.models import record_links, size_classes, specint, tiers
from fleetfold.sources.sinks import write_reports
from fleetfold.sources.tables import Estate

log = logging.getLogger(__name__)


def _write_with_evaluation(
    name: str, result: DataFrame, evaluation: DataFrame, output_dir: str | None
) -> DataFrame:
    outputs = write_reports(
        {name: result, f"{name}_evaluation": evaluation}, output_dir
    )
    log.info(
        "%s on held-out rows: %s", name, outputs[f"{name}_evaluation"].first().asDict()
    )
    return outputs[name]


def estimate_specint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an estimated SPECint score for every server, and the error on held-out rows."""
    estimates, error = specint.estimate_specint(
        Estate.load(spark, data_dir)["inventory"]
    )
    return _write_with_evaluation("specint_estimates", estimates, error, output_dir)


def infer_app_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a predicted tier for every listed server, and the accuracy on held-out rows."""
    predictions, accuracy = tiers.infer_app_tier(
        Estate.load(spark, data_dir)["server_list"]
    )
    return _write_with_evaluation("tier_suggestions", predictions, accuracy, output_dir)


def server_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listed servers into five size classes as a basis for a new catalog."""
    return size_classes.server_size_classes(Estate.load(spark, data_dir)["server_list"])


def learn_record_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exhaustive: bool = False,
) -> DataFrame:
    """Write likely inventory matches and their confidence for servers with no name or serial match.

    If ``exhaustive``, also generate and score pairs with too many competing candidates to be likely
    matches.
    """
    max_candidates = None if exhaustive else record_links.MAX_COMPETING_CANDIDATES
    links, metrics = record_links.learn_record_links(
        Estate.load(spark, data_dir), max_candidates
    )
    return _write_with_evaluation("record_links", links, metrics, output_dir)
