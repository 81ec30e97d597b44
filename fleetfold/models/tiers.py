"""Predicting a server's tier from its purpose and size.

The model backs off from specific to general evidence: the tiers of servers with the same purpose
and size (a case), then of those with the same purpose, then hints, which are the purpose's tokens,
the size and the most frequent tier. Each level is smoothed with the next, so an unseen purpose
still gets a prediction. The model is a table of counts, and prediction is a join against it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import positive_or_null
from fleetfold.functions.sql import literal
from fleetfold.functions.text import normalize_or_blank, normalize_or_null
from fleetfold.models import held_out
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.joins import join_key_attributes
from fleetfold.workspace import materialize

# Smoothing weights, in rows, given to the more general level. Hints weigh less than one row, so
# they break ties but never override a purpose's most frequent tier.
HINT_PRIOR_ROWS = 0.5
PURPOSE_ROWS = 20
FALLBACK_VOTE = 1e-3
WORD = r"[\p{L}\p{N}]+"


def _extract_features(cases: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per case and feature, with its backoff ``level`` and hash (``clue``)."""
    tokens = f"array_distinct(regexp_extract_all(purpose, {literal(WORD)}, 0))"
    features = f"""concat(
        array(struct('case' AS level, case_id AS clue),
              struct('purpose' AS level, xxhash64('purpose', purpose) AS clue),
              struct('hint' AS level, xxhash64('size', size) AS clue)),
        transform({tokens}, word -> struct('hint' AS level, xxhash64('word', word) AS clue)))"""
    return cases.selectExpr(*passthrough_cols, f"inline({features})")


class TierModel(NamedTuple):
    """Labelled row counts (``rows``) and hint weights (``vote``) per feature and tier."""

    counts: DataFrame
    commonest_tier: str | None


def fit(examples: DataFrame) -> TierModel:
    """Fit the model by counting features per tier in the labelled examples."""
    labelled = examples.filter("tier IS NOT NULL")
    tier_counts = aggregate(labelled, ["tier"], rows="sum(rows)")
    features = _extract_features(labelled, "tier", "rows")
    counts = aggregate(features, ["clue", "tier"], rows="sum(rows)")
    # A feature has one row per tier. Its weight increases with its support and class purity.
    total, top = (
        f"{function}(rows) OVER (PARTITION BY clue)" for function in ("sum", "max")
    )
    votes = derive_columns(
        counts, vote=f"rows / ({total} + 1) * pow({top} / {total}, 4)"
    )
    return TierModel(
        votes, tier_counts.selectExpr("max(struct(rows, tier)).tier").first()[0]
    )


def predict(model: TierModel, examples: DataFrame) -> DataFrame:
    """Return the most likely tier and its probability for each distinct case in the examples."""
    cases = examples.select("case_id", "purpose", "size").distinct()
    fallback = cases.selectExpr(
        "case_id",
        "'hint' AS level",
        f"string({literal(model.commonest_tier)}) AS tier",
        f"{literal(FALLBACK_VOTE)} AS vote",
    ).dropna()
    matches = join_key_attributes(
        _extract_features(cases, "case_id"), model.counts, ["clue"], "inner"
    )
    evidence = aggregate(
        union_by_name(matches, fallback),
        ["case_id", "tier"],
        same_case="sum(if(level = 'case', rows, 0))",
        same_purpose="sum(if(level = 'purpose', rows, 0))",
        hints="double(sum(CAST(if(level = 'hint', vote, 0) AS DECIMAL(28, 27))))",
    )

    def sum_per_case(col: str) -> str:
        return f"sum({col}) OVER (PARTITION BY case_id)"

    probability = f"coalesce(try_divide(hints, {sum_per_case('hints')}), 0)"
    for level, weight in (
        ("same_purpose", HINT_PRIOR_ROWS),
        ("same_case", PURPOSE_ROWS),
    ):
        probability = f"({level} + {literal(weight)} * {probability}) / ({sum_per_case(level)} + {literal(weight)})"
    scored = evidence.selectExpr(
        "case_id", "tier AS predicted_tier", f"{probability} AS confidence"
    )
    return keep_last(scored, ["case_id"], ["confidence", "predicted_tier"])


def infer_app_tier(server_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a predicted tier for every listed server, and accuracy on held-out labelled rows."""
    log2_bucket = "coalesce(string(floor(log2({}))), '?')"
    size = " || '/' || ".join(
        log2_bucket.format(positive_or_null(name)) for name in ("cores", "ram_gb")
    )
    servers = server_list.selectExpr(
        "row_id",
        f"{normalize_or_null('app_tier')} AS tier",
        f"{normalize_or_blank('purpose')} AS purpose",
        f"{size} AS size",
        f"{held_out('row_id')} AS held_out",
    )
    servers = derive_columns(servers, case_id="xxhash64('case', size, purpose)")
    examples = materialize(
        aggregate(
            servers, ["case_id", "purpose", "size", "tier", "held_out"], rows="count(*)"
        )
    )
    test_set = examples.filter("held_out AND tier IS NOT NULL")
    test_predictions = predict(fit(examples.filter("NOT held_out")), test_set)
    accuracy = join_key_attributes(test_set, test_predictions, ["case_id"]).selectExpr(
        "coalesce(sum(rows), 0) AS held_out_rows",
        "sum(if(predicted_tier = tier, rows, 0)) / sum(rows) AS accuracy",
    )
    predictions = materialize(predict(fit(examples), examples))
    suggestions = join_key_attributes(servers, predictions, ["case_id"]).selectExpr(
        "row_id", "tier AS known_tier", "predicted_tier", "confidence"
    )
    return suggestions, accuracy
