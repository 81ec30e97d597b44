"""A naive Bayes classifier that estimates the probability of each domain for a text."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfold.llm.corpus import get_labelled_texts
from fleetfold.llm.expressions import let, split_words
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.workspace import materialize, release_tables

SMOOTHING = 0.5
# Words are not independent, so a text's log-likelihood is scaled to at most this many words.
EVIDENCE_WORDS = 8


class DomainClassifier(NamedTuple):
    """A fitted model: sorted domain names and a materialized single-cell table of their weights.

    For each domain, that cell holds the unnormalized ``log_prior`` and the ``log_likelihoods`` of
    the ``n_buckets`` word hash buckets.
    """

    domains: Sequence[str]
    weights: DataFrame
    n_buckets: int

    def with_posteriors(self, df: DataFrame) -> DataFrame:
        """Add ``posteriors`` for each row's non-null ``text``. Blank texts get the priors."""
        word_weight_expr = f"least({EVIDENCE_WORDS} / greatest(size(_buckets), 1), 1)"
        log_likelihood_expr = (
            "aggregate(_buckets, 0D, (_sum, _bucket) -> _sum + _likelihoods[_bucket])"
        )
        log_likelihood_expr = let(
            "_likelihoods", "_domain.log_likelihoods", log_likelihood_expr
        )
        scores_expr = f"transform(_weights, _domain -> _domain.log_prior + {word_weight_expr} * {log_likelihood_expr})"
        scores_expr = let("_buckets", _buckets("text", self.n_buckets), scores_expr)
        odds_expr = let(
            "_best",
            "array_max(_scores)",
            "transform(_scores, _one -> exp(_one - _best))",
        )
        total_expr = "aggregate(_odds, 0D, (_sum, _one) -> _sum + _one)"
        normalized_expr = let(
            "_total", total_expr, "transform(_odds, _one -> _one / _total)"
        )
        posteriors_expr = let(
            "_odds", let("_scores", scores_expr, odds_expr), normalized_expr
        )
        with_weights = df.withColumn("_weights", self.weights.scalar())
        return derive_columns(with_weights, posteriors=posteriors_expr).drop("_weights")


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int | None = None,
    n_buckets: int = 4096,
) -> DomainClassifier:
    """Fit a classifier on all documents with a domain ``label``, or at most ``max_rows`` if set.

    The model is sent to every task and has ``n_buckets`` weights per domain, regardless of the
    number of documents. With no labelled rows, it has a single domain, ``''``.
    """
    labelled_texts = materialize(get_labelled_texts(docs, labels, max_rows))
    examples = labelled_texts
    if labelled_texts.isEmpty():
        examples = docs.sparkSession.sql("SELECT '' AS text, '' AS label")
    occurrences = examples.selectExpr(
        "label", f"explode({_buckets('text', n_buckets)})", "1D"
    )
    domain_counts = aggregate(examples, ["label"], texts="count(*)")
    pseudocounts = domain_counts.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1}))", f"{SMOOTHING}D"
    )
    count_entries = union_by_name(
        occurrences.toDF("label", "bucket", "uses"),
        pseudocounts.toDF("label", "texts", "bucket", "uses"),
    )
    smoothed_counts = aggregate(
        aggregate(
            count_entries, ["label", "bucket"], texts="max(texts)", uses="sum(uses)"
        ),
        ["label"],
        log_prior="ln(max(texts))",
        uses="sort_array(collect_list(struct(bucket, uses))).uses",
        total="sum(uses)",
    )
    weights = derive_columns(
        smoothed_counts,
        log_likelihoods="transform(uses, _uses -> float(ln(_uses / total)))",
    )
    sorted_weights_expr = (
        "sort_array(collect_list(struct(label, log_prior, log_likelihoods)))"
    )
    weights = materialize(weights.selectExpr(f"{sorted_weights_expr} AS domains"))
    release_tables(labelled_texts)
    return DomainClassifier(
        weights.select("domains.label").first()[0], weights, n_buckets
    )


def _buckets(text_expr: str, n_buckets: int) -> str:
    return f"transform({split_words(text_expr)}, _word -> int(pmod(xxhash64(_word), {n_buckets})))"
