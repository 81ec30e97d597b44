"""Score document likelihood with a subword lattice model and a word unigram baseline."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from fleetfold.functions.sql import literal
from fleetfold.llm.corpus import DOCUMENT_KEY, repeat_rows_distributed, select_texts
from fleetfold.llm.expressions import ascii_lower, split_words
from fleetfold.llm.lattice import Vocabulary
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.workspace import materialize, release_tables

# End-of-text token. Words are never empty, so it cannot collide with one.
END = "''"
SMOOTHING = 0.1
# Absolute discount on each observed word's count; the freed mass goes to the subword model.
DISCOUNT = 0.75
LEARNING_STEPS = 2
MAX_BROADCAST_TOKEN_BYTES = 32


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    train_filter: str = "true",
    max_broadcast_tokens: int = 250_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability of its text under two models.

    Text is ASCII-lowercased, split on whitespace and terminated with an end-of-text token. Training
    counts come from the rows matching ``train_filter``, a SQL predicate on ``doc_id``.

    ``score`` marginalises over all subword segmentations and includes a stop probability before
    each word. The stop and piece probabilities are estimated from the training rows. Each training
    word also acts as an extra piece, weighted by its discounted count.

    ``base_score`` uses a unigram model with add-0.1 smoothing, fitted on ``train_tokens`` tokens.
    ``n_known`` of the row's ``n_tokens`` were seen in training. This model treats all
    out-of-vocabulary words as one token, whereas ``score`` scores each from its subwords.

    Pieces never cross word boundaries, so each lattice is computed once per distinct word. Up to
    ``max_broadcast_tokens`` of the most frequent tokens are broadcast and only the rest are
    shuffled, which avoids join skew from hot keys. Null or blank text yields only the end-of-text
    token. Duplicate rows are counted separately.
    """
    tokens = _tokens(docs)
    counts = aggregate(
        tokens, ["token"], uses="count(*)", count=f"count_if({train_filter})"
    )
    counts = materialize(counts)
    n_tokens, n_distinct, n_end_tokens = counts.selectExpr(
        "coalesce(sum(count), 0)",
        "count_if(count > 0)",
        f"coalesce(sum(count) FILTER (WHERE token = {END}), 0)",
    ).first()
    fitted_vocab = learn_pieces(
        counts.filter(f"count > 0 AND token != {END}"), vocabulary
    )
    n_words = n_tokens - n_end_tokens
    n_distinct_words = n_distinct - (n_end_tokens > 0)
    lexicon = materialize(
        _add_lattice_log_probs(counts, fitted_vocab, n_words, n_distinct_words)
    )
    release_tables(counts)
    stop_prob = (n_end_tokens + 1) / (n_tokens + 2)
    smoothed_total = n_tokens + SMOOTHING * (n_distinct + 1)
    metrics = {
        "n_tokens": "1L",
        "n_known": "bigint(entry.count > 0)",
        "base_score": f"entry.log_count - {literal(math.log10(smoothed_total))}",
        "score": f"entry.lattice + if(token = {END}, "
        f"{literal(math.log10(stop_prob))}, {literal(math.log10(1 - stop_prob))})",
        "rows": f"bigint(token = {END})",
    }
    entry_expr = f"struct(count, log10(count + {literal(SMOOTHING)}) AS log_count, lattice) AS entry"
    frequent_tokens = (
        lexicon.filter(f"octet_length(token) <= {MAX_BROADCAST_TOKEN_BYTES}")
        .filter(
            col("uses") > _estimate_frequency_at_rank(lexicon, max_broadcast_tokens)
        )
        .selectExpr("token", entry_expr)
    )

    # Aggregate each text's frequent tokens under one key. It contains a space, so it cannot
    # collide with a word.
    enriched_tokens = tokens.join(broadcast(frequent_tokens), "token", "left")
    partial_sums = aggregate(
        derive_columns(enriched_tokens, part="if(entry IS NULL, token, common_part)"),
        [*DOCUMENT_KEY, "part"],
        uses="count(*)",
        **{
            name: f"sum({sql}) FILTER (WHERE entry IS NOT NULL)"
            for name, sql in metrics.items()
        },
    )
    joined = partial_sums.withColumnRenamed("part", "token").join(
        lexicon.selectExpr("token", entry_expr), "token", "left"
    )
    sum_exprs = {
        name: f"sum(coalesce({name}, uses * ({sql})))" for name, sql in metrics.items()
    }
    totals = aggregate(joined, DOCUMENT_KEY, **sum_exprs)
    return repeat_rows_distributed(totals, "rows", DOCUMENT_KEY).selectExpr(
        "doc_id",
        "n_tokens DIV rows AS n_tokens",
        "n_known DIV rows AS n_known",
        f"{n_tokens}L AS train_tokens",
        "base_score / rows AS base_score",
        "score / rows AS score",
    )


def learn_pieces(
    words: DataFrame, vocabulary: Vocabulary, n_iterations: int = LEARNING_STEPS
) -> Vocabulary:
    """Fit piece probabilities to the ``token`` column by expectation maximisation.

    Each word counts once regardless of frequency, as pieces matter most for rare and unknown words.
    """
    fitted_vocab = vocabulary
    for _ in range(n_iterations):
        partition_counts = words.select("token").mapInArrow(
            partial(_compute_expected_counts, vocabulary=fitted_vocab),
            "piece long, uses double",
        )
        totals = aggregate(partition_counts, ["piece"], uses="sum(uses)").toArrow()
        counts = vocabulary.expected_uses([])
        counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
        fitted_vocab = vocabulary.reweighted(counts)
    return fitted_vocab


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    counts = vocabulary.expected_uses([])
    for batch in batches:
        counts += vocabulary.expected_uses(batch["token"].to_pylist())
    yield pa.record_batch(
        {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
    )


def _tokens(docs: DataFrame) -> DataFrame:
    texts = derive_columns(
        select_texts(docs), common_part="' ' || hex(hash(doc_id, text_key))"
    )
    tokens_expr = f"array_append({split_words(ascii_lower('text'))}, {END})"
    return texts.selectExpr(
        *DOCUMENT_KEY, "common_part", f"explode({tokens_expr}) AS token"
    )


def _add_lattice_log_probs(
    counts: DataFrame, vocabulary: Vocabulary, n_words: int, n_distinct_words: int
) -> DataFrame:
    """Add each word's log10 probability, combining the whole-word path with all segmentations."""

    @arrow_udf("double")
    def log10_marginal(words: pa.Array, word_counts: pa.Array) -> pa.Array:
        log_subword = vocabulary.log_marginals(words.to_pylist()) + math.log1p(
            DISCOUNT * n_distinct_words
        )
        with np.errstate(divide="ignore"):
            log_word = np.log((word_counts.to_numpy() - DISCOUNT).clip(min=0))
        return pa.array(
            (np.logaddexp(log_word, log_subword) - math.log1p(n_words)) / math.log(10)
        )

    scored = counts.withColumn("lattice", log10_marginal("token", "count"))
    return derive_columns(scored, lattice=f"if(token = {END}, 0, lattice)")


def _estimate_frequency_at_rank(lexicon: DataFrame, rank: int) -> int:
    """Return a frequency exceeded by at most ``rank`` tokens, using a log-binned histogram."""
    histogram = aggregate(
        derive_columns(lexicon, bin="floor(8 * log2(uses))"),
        ["bin"],
        uses="max(uses)",
        tokens="count(*)",
    )
    for _, max_frequency, n_tokens in sorted(histogram.collect(), reverse=True):
        if (rank := rank - n_tokens) < 0:
            return max_frequency
    return 0
