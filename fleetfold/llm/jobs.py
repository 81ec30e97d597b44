"""Jobs that each run one operator on a corpus directory's ``documents`` and report per-row results.

The directory also contains ``labels`` (doc_id, quality, toxic) for a subset of the documents, and a
``benchmark`` table. Some jobs read its ``embeddings`` or ``conversations`` table instead.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.sql import literal, is_in
from fleetfold.llm.bpe import encode_documents
from fleetfold.llm.conversations import repair_conversations
from fleetfold.llm.corpus import read_table
from fleetfold.llm.decontamination import find_leaks, untestable_items
from fleetfold.llm.domains import DomainClassifier, fit_domains
from fleetfold.llm.lattice import Vocabulary
from fleetfold.llm.license_templates import BASE_PHRASES
from fleetfold.llm.licenses import scan_licenses
from fleetfold.llm.likelihood import score_likelihood
from fleetfold.llm.line_dedup import dedup_lines
from fleetfold.llm.mixing import compute_mixing_rates
from fleetfold.llm.negatives import mine_hard_negatives
from fleetfold.llm.quality import fit_quality, score_quality
from fleetfold.llm.sharding import shuffle_into_shards
from fleetfold.llm.simhash import simhash_groups
from fleetfold.llm.tokenizer_file import Tokenizer
from fleetfold.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.joins import semi_join

THRESHOLD = 0.7
N_SHARDS = 16
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"
ANCHOR_CONDITION = "vec_id % 100 = 0"


def _is_in_fold(number: int, n_folds: int) -> str:
    """Build a predicate for whether ``doc_id`` hashes to fold ``number``; false for null ids."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> {number})"


# Rows held out from each model's training data for evaluation.
QUALITY_HELD_OUT = _is_in_fold(2, 4)
TOXICITY_HELD_OUT = _is_in_fold(1, 3)
LIKELIHOOD_HELD_OUT = _is_in_fold(0, 10)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes.

    ``n_base`` counts mentions of the four main license families; ``first_word`` and ``last_word``
    are the start positions of the first and last mention. ``labels`` also covers all other
    templates, and ``score`` is the highest span score.
    """
    is_base = is_in("span.template", (literal(phrase.name) for phrase in BASE_PHRASES))
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    format_labels = "array_join(sort_array(array_distinct({}.label)), ',')".format
    return derive_columns(scanned, base=f"filter(spans, span -> {is_base})").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start_word) AS first_word",
        "array_max(base.start_word) AS last_word",
        f"{format_labels('base')} AS base_labels",
        f"{format_labels('spans')} AS labels",
        "coalesce(array_max(spans.score), 0) AS score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using rules fit to the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, _load_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    )
    return _select_predictions(score_quality(docs, model), "quality", QUALITY_HELD_OUT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, using a grammar extended from the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return _select_predictions(scored, "toxicity", TOXICITY_HELD_OUT)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by uniform shuffle, with equal row counts per shard."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    return derive_columns(sharded, text="coalesce(text, '')").selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document quotes or paraphrases, and its maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "array_distinct(leaks.item_id) AS item_ids",
        "coalesce(array_max(leaks.overlap), 0) AS overlap",
    )


def common_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short benchmark items that are too common to indicate contamination."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return untestable_items(docs, benchmark)


def likelihood_scores(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability.

    The vocabulary defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``.
    """
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_table(spark, data_dir, "documents")
    scored = score_likelihood(docs, Vocabulary.load(path), f"NOT {LIKELIHOOD_HELD_OUT}")
    return scored.selectExpr(
        "doc_id", f"{LIKELIHOOD_HELD_OUT} AS held_out", "* EXCEPT (doc_id)"
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the widely duplicated lines dropped from each document and hash the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that upweight underrepresented languages and sources."""
    docs = read_table(spark, data_dir, "documents")
    rates = compute_mixing_rates(docs, language_classifier(spark, data_dir))
    return rates.select("doc_id", "source", "n_tokens", "posteriors", "rate", "copies")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    The tokenizer defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.
    """
    tokenizer = Tokenizer.load(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer, ["token_bytes", "decoded"]).selectExpr(
        "doc_id",
        "length(token_bytes) DIV 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets for every hundredth embedding."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), ANCHOR_CONDITION
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation turns after enforcing role alternation and dropping invalid turns."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors and the minimum-cost edits that repair it."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).report()


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus directory's training labels."""
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Fit a domain classifier on the labeled documents, using ``lang`` as the domain."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    languages = docs.selectExpr("doc_id", "lang AS label")
    return fit_domains(docs, semi_join(languages, labels, ["doc_id"]))


def _load_training_labels(
    spark: SparkSession, data_dir: str, label: str, held_out: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{label} AS label"
    )
    return labels.filter(f"NOT {held_out}")


def _select_predictions(scored: DataFrame, score: str, held_out: str) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        f"{score} AS score",
        f"int({score} >= {THRESHOLD}) AS predicted",
    )
