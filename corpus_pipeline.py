"""Process a raw corpus into shuffled training shards.

Each stage reads the previous stage's output from a Parquet table in ``spark.checkpoint.dir``, so
losing an executor only requires recomputing part of one stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetfold.llm import jobs
from fleetfold.llm.corpus import read_table
from fleetfold.llm.decontamination import drop_leaks
from fleetfold.llm.mixing import MixTargets, mix_documents
from fleetfold.llm.sharding import shuffle_into_shards, write_shards
from fleetfold.llm.simhash import drop_near_duplicates
from fleetfold.llm.toxicity import drop_toxic
from fleetfold.workspace import materialize_step, release_tables


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, regardless of how much clean text surrounds the toxic content.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Null ids and
    extra columns pass through, and empty input produces empty output.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.THRESHOLD)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Identical rows count as duplicates, as do all null and blank texts. Long texts are fingerprinted
    without truncation. Extra columns pass through, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item, regardless of its position or the text length.

    Null and empty texts are kept. Rows with identical text, including duplicate rows, are kept or
    dropped together. Null ids and extra columns pass through, and empty input produces empty
    output.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages and sources without reintroducing duplicates.

    Null and empty texts count as one token, long texts are counted in full, and null sources are
    grouped as one source. Duplicate rows are sampled independently. Null ids and extra columns pass
    through, and empty input produces empty output.
    """
    return mix_documents(
        docs, jobs.language_classifier(spark, sf_dir), MixTargets(max_rate=1)
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``) pair.

    This includes duplicate rows and rows with null, empty or long text. Existing ``shard`` and
    ``slot`` columns are overwritten, and other extra columns pass through. Empty input produces
    empty output.
    """
    return shuffle_into_shards(docs, jobs.N_SHARDS)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release_tables(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="new folder, in which each shard gets a subfolder"
    )
    folders = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    write_shards(run(session, folders.data_dir), folders.output_dir)
