"""A quality classifier built from a few interpretable rules over text statistics.

Boosted trees generate candidate rules: each path from a root is a conjunction of thresholds. Lasso
regularization selects a sparse subset, which is compiled into one SQL expression (Friedman and
Popescu, "Predictive learning via rule ensembles", 2008).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fleetfold.functions.sql import literal
from fleetfold.llm.corpus import pack_documents, sample_labelled_texts, unpack_documents
from fleetfold.llm.expressions import sigmoid, split_words
from fleetfold.llm.logistic import fit_logistic, expit
from fleetfold.operators.columns import derive_columns


def _character_ratio(char_class: str) -> str:
    n_unmatched = f"length(regexp_replace(text, {literal(char_class + '+')}, ''))"
    return f"(n_chars - {n_unmatched}) / greatest(n_chars, 1)"


def _repetition_score(items: str) -> str:
    """Build SQL for 1 minus Herdan's C, which unlike a plain ratio barely depends on length."""
    return f"1 - ln(size(array_distinct({items})) + 2) / ln(size({items}) + 2)"


STATISTICS = {
    "n_words": "size(words)",
    "chars_per_word": "n_chars / greatest(size(words), 1)",
    "words_per_line": "size(words) / greatest(size(lines), 1)",
    "upper_case_share": _character_ratio(r"\p{Lu}"),
    "digit_share": _character_ratio("[0-9]"),
    "symbol_share": _character_ratio(r"[#$%&*+<=>@\\^_|~]"),
    "punctuation_share": _character_ratio("[!,.:;?]"),
    "word_repetition": _repetition_score("words"),
    "stutter_share": (
        "size(filter(words, (word, at) -> word = get(words, at - 1))) / greatest(size(words), 1)"
    ),
    "line_repetition": _repetition_score("lines"),
    "unfinished_line_share": (
        """size(filter(lines, line -> right(rtrim(line), 1) NOT IN ('.', '!', '?', '"')))"""
        " / greatest(size(lines), 1)"
    ),
}

MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.3


class WeightedRule(NamedTuple):
    """A SQL condition over the statistics and the weight it adds to the log-odds on a match."""

    condition: str
    weight: float


class QualityModel(NamedTuple):
    """A rule ensemble whose intercept is the log-odds of good quality when no rule matches."""

    intercept: float
    rules: Sequence[WeightedRule]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 and the indices of matching rules as ``quality_rules``.

    Null or empty text is scored normally, with all of its statistics equal to 0.
    """
    log_odds = " + ".join(
        [literal(model.intercept)]
        + [
            f"if({condition}, {literal(weight)}, 0)"
            for condition, weight in model.rules
        ]
    )
    matches = ", ".join(
        f"if({rule.condition}, {i}, NULL)" for i, rule in enumerate(model.rules)
    )
    return unpack_documents(
        _add_text_statistics(pack_documents(docs)),
        {
            "quality": sigmoid(log_odds),
            "quality_rules": f"array_compact(CAST(array({matches}) AS array<int>))",
        },
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    n_trees: int = 20,
    depth: int = 3,
    lasso: float = 0.0003,
    seed: int = 0,
) -> QualityModel:
    """Fit a rule ensemble on at most ``max_rows`` documents, labelled 1 if good and 0 otherwise.

    A larger ``lasso`` penalty keeps fewer rules. With only one class or no labels, the model has no
    rules and predicts the smoothed fraction of positive labels for every text.
    """
    sample = _add_text_statistics(sample_labelled_texts(docs, labels, max_rows))
    rows = sorted(sample.select(*STATISTICS, "label").collect())
    matrix = np.array(rows, float).reshape(-1, len(STATISTICS) + 1)
    statistics = dict(zip(STATISTICS, matrix.T))
    targets = matrix[:, -1]
    prior = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    if len(set(targets)) < 2:
        return QualityModel(prior, ())

    paths = _iter_boosted_tree_paths(
        statistics, targets, prior, n_trees, depth, np.random.default_rng(seed)
    )
    # Deduplicate paths that split the rows identically, keeping the shortest.
    unique_paths = {}
    for path, mask in sorted(paths, key=lambda candidate: len(candidate[0])):
        unique_paths.setdefault((mask ^ mask[0]).tobytes(), (path, mask))
    features = np.column_stack(
        [np.ones(len(rows)), *(mask for _, mask in unique_paths.values())]
    )
    penalties = lasso * np.sqrt([0, *(len(path) for path, _ in unique_paths.values())])
    means = np.where(penalties > 0, features.mean(axis=0), 0)
    weights = fit_logistic(features - means, targets, penalties)
    rules = [
        WeightedRule(" AND ".join(path), weight)
        for (path, _), weight in zip(unique_paths.values(), weights[1:].tolist())
        if weight
    ]
    intercept = float(weights[0] - means @ weights)
    return QualityModel(intercept, sorted(rules, key=lambda rule: -abs(rule.weight)))


def _add_text_statistics(df: DataFrame) -> DataFrame:
    array_cols = {"words": split_words("text"), "lines": split_words("text", r"\n")}
    return derive_columns(
        derive_columns(df, n_chars="length(text)", **array_cols), **STATISTICS
    )


def _iter_boosted_tree_paths(
    statistics: dict[str, np.ndarray],
    targets: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[tuple[str, ...], np.ndarray]]:
    """Fit boosted trees and yield the path conditions and row mask of each non-root node."""
    log_odds = np.full(len(targets), prior)
    for _ in range(n_trees):
        predicted = expit(log_odds)
        residuals, hessians = targets - predicted, predicted * (1 - predicted)
        sampled_features = rng.permutation(list(statistics))[
            : 2 * len(statistics) // 3
        ].tolist()
        nodes = [((), np.ones(len(targets), bool))]
        for path, mask in nodes:
            splits = [
                (
                    *_find_best_split(
                        statistics[name][mask], residuals[mask], hessians[mask]
                    ),
                    name,
                )
                for name in (sampled_features if len(path) < max_depth else ())
            ]
            gain, threshold, name = max(splits, default=(0, None, None))
            if gain <= 0:
                newton_step = residuals[mask].sum() / (hessians[mask].sum() + 1)
                log_odds[mask] += LEARNING_RATE * newton_step
                continue
            is_left = statistics[name] <= threshold
            nodes.append(((*path, f"{name} <= {literal(threshold)}"), mask & is_left))
            nodes.append(((*path, f"{name} > {literal(threshold)}"), mask & ~is_left))
        yield from nodes[1:]


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the highest second-order split gain and the threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    residuals = residuals[order].cumsum()
    hessians = hessians[order].cumsum()
    splits = np.flatnonzero(values[:-1] < values[1:])
    splits = splits[
        (splits + 1 >= MIN_LEAF_ROWS) & (splits + MIN_LEAF_ROWS < len(values))
    ]
    if not len(splits):
        return 0.0, 0.0
    left_scores = residuals[splits] ** 2 / (hessians[splits] + 1)
    right_scores = (residuals[-1] - residuals[splits]) ** 2 / (
        hessians[-1] - hessians[splits] + 1
    )
    gains = left_scores + right_scores - residuals[-1] ** 2 / (hessians[-1] + 1)
    best_split = splits[gains.argmax()]
    return float(gains.max()), float(values[best_split : best_split + 2].mean())
