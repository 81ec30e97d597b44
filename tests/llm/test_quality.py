import math
import unicodedata
from itertools import pairwise

import numpy as np
import pytest

from fleetfold.llm import jobs
from fleetfold.llm.corpus import sample_labelled_texts, read_table
from fleetfold.llm.logistic import fit_logistic, expit
from fleetfold.llm.quality import QualityModel, WeightedRule, fit_quality, score_quality
from tests.llm.support import (
    assert_one_row_per_document,
    documents,
    count_holdout_errors,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan, make_df


def test_holdout_error_rate_is_low(spark, sample_dir):
    n_rows, false_negatives, false_positives = count_holdout_errors(
        jobs.quality_scores(spark, sample_dir), sample_dir, "quality"
    )
    assert n_rows > 50 and false_negatives + false_positives <= 0.03 * n_rows


def test_rules_capture_feature_interactions(spark):
    # Only texts that are both short and uppercase are labelled low quality.
    cases = [(n, n % 2 == 0, n % 4 < 2) for n in range(240)]
    texts = [
        (
            n,
            (str.upper if is_upper else str)(
                generate_text(n, 10 + n % 9 if is_short else 80 + n % 30)
            ),
        )
        for n, is_short, is_upper in cases
    ]
    labels = [(n, int(not (is_short and is_upper))) for n, is_short, is_upper in cases]
    docs = documents(spark, texts)
    model = fit_quality(docs, make_df(spark, "doc_id long, label int", *labels[:160]))
    assert 0 < len(model.rules) <= 10 and " AND " in model.rules[0].condition
    predicted = (
        score_quality(docs, model).selectExpr("doc_id", "int(quality >= 0.7)").collect()
    )
    assert (
        set(labels[:160]) <= set(predicted)
        and len(set(labels[160:]) - set(predicted)) <= 2
    )


def test_rules_compile_to_one_projection(spark, sample_dir):
    rules = [
        WeightedRule("n_words > 2 AND digit_share <= 0", 3),
        WeightedRule("n_words > 0", 1),
    ]
    docs = documents(spark, enumerate(["a b c", "a b 3", None]))
    scored = score_quality(docs, QualityModel(-2.0, rules)).orderBy("doc_id").collect()
    assert [row.quality for row in scored] == pytest.approx(
        expit(np.array([2, -1, -2]))
    )
    assert [row.quality_rules for row in scored] == [[0, 1], [1], []]
    parquet_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(
        score_quality(parquet_df, QualityModel(-2.0, rules)).select("quality")
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 8))
    labels = rng.random(500) < expit(2 * features[:, 0] - features[:, 1])
    weights = fit_logistic(features, labels, lasso=0.05)
    gradient = (expit(features @ weights) - labels) @ features / 500
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.05, 0.05], abs=1e-4)
    assert (np.abs(gradient[2:]) <= 0.05).all()


def test_sample_respects_row_limit_and_excludes_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    rows = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (5, 1)]
    labels = make_df(spark, "doc_id long, label int", *rows)
    assert_rows(sample_labelled_texts(docs, labels, 2), ("a", 1), ("", 0))
    assert sample_labelled_texts(docs, labels, 1).count() == 1


def test_every_edge_case_row_gets_a_score(spark, awkward_corpus):
    rows = jobs.quality_scores(spark, awkward_corpus).collect()
    assert_one_row_per_document(rows, awkward_corpus)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert all(row.held_out is False for row in rows if row.doc_id is None)


def reference_statistics(text):
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line]

    def ratio(counts, items):
        return sum(counts) / max(len(items), 1)

    def repetition_score(items):
        return 1 - math.log(len(set(items)) + 2) / math.log(len(items) + 2)

    unterminated = (not line.rstrip(" ").endswith(tuple('.!?"')) for line in lines)
    return {
        "n_words": len(words),
        "chars_per_word": ratio([len(text)], words),
        "words_per_line": ratio([len(words)], lines),
        "upper_case_share": ratio(
            (unicodedata.category(char) == "Lu" for char in text), text
        ),
        "digit_share": ratio(map(text.count, "0123456789"), text),
        "symbol_share": ratio(map(text.count, "#$%&*+<=>@\\^_|~"), text),
        "punctuation_share": ratio(map(text.count, "!,.:;?"), text),
        "word_repetition": repetition_score(words),
        "stutter_share": ratio((prev == curr for prev, curr in pairwise(words)), words),
        "line_repetition": repetition_score(lines),
        "unfinished_line_share": ratio(unterminated, lines),
    }


def test_fitted_scores_match_python_reference(spark, sample_dir, odd_corpus):
    def evaluate(condition, stats):
        predicates = map(str.split, condition.split(" AND "))
        return all(
            (stats[name] > float(threshold[:-1])) == (op == ">")
            for name, op, threshold in predicates
        )

    docs, edge_case_docs = (
        read_table(spark, path, "documents") for path in (sample_dir, odd_corpus)
    )
    labels = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality(docs, labels)
    assert len(model.rules) > 2
    for row in score_quality(
        docs.union(edge_case_docs.select(docs.columns)), model
    ).collect():
        stats = reference_statistics(row.text or "")
        matched_rules = [
            n for n, rule in enumerate(model.rules) if evaluate(rule.condition, stats)
        ]
        log_odds = model.intercept + sum(model.rules[n].weight for n in matched_rules)
        assert row.quality_rules == matched_rules
        assert row.quality == pytest.approx(1 / (1 + math.exp(-log_odds)))
