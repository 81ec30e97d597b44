import uuid
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetfold.llm import jobs
from fleetfold.llm.domains import fit_domains
from fleetfold.llm.mixing import MixTargets, mix_documents, compute_mixing_rates
from tests.llm.support import (
    SYLLABLES,
    assert_one_row_per_document,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus: four fifths in language "north", two thirds from one source."""
    langs = ["north", "north", "north", "north", "south"] * 120
    rows = [
        (
            n,
            generate_text(n, 30 + n % 40, lang),
            lang,
            "large" if n % 3 else f"small{n % 2}",
        )
        for n, lang in enumerate(langs)
    ]
    bilingual_text = f"{generate_text(0, 50, 'north')} {generate_text(0, 50, 'south')}"
    return documents(
        spark, [*rows, (-1, bilingual_text, None, None), (-2, None, None, None)]
    )


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domains(docs, docs.selectExpr("doc_id", "lang AS label"), max_rows=200)


def expected_tokens(rows):
    totals = Counter()
    for row in rows:
        for name, weight in {**row.posteriors, row.source: 1, "all": 1}.items():
            totals[name] += row.rate * row.n_tokens * weight
    return totals


def test_domain_and_source_targets_are_met_jointly(docs, classifier):
    targets = MixTargets(
        {"north": 1, "south": 1}, {"large": 2, "small0": 1, "small1": 1}, 40_000
    )
    rows = compute_mixing_rates(docs, classifier, targets).collect()
    expected = {
        "north": 20,
        "south": 20,
        "large": 20,
        "small0": 10,
        "small1": 10,
        None: 0,
        "all": 40,
    }
    assert expected_tokens(rows) == pytest.approx(
        {k: 1_000 * n for k, n in expected.items()}, abs=80
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        40_000, rel=0.05
    )

    posteriors = {row.doc_id: row.posteriors for row in rows}
    assert all(row.posteriors[row.lang] > 0.9 for row in rows if row.lang)
    assert 0.01 < posteriors[-1]["south"] < 0.99
    assert posteriors[-2]["south"] == pytest.approx(0.2, abs=0.07)

    mixed = mix_documents(docs.repartition(3), classifier, targets)
    assert mixed.columns == docs.columns
    expected_copies = Counter({row.doc_id: row.copies for row in rows})
    assert Counter(row.doc_id for row in mixed.collect()) == expected_copies


def test_infeasible_target_is_approximated_with_warning(docs, classifier, caplog):
    targets = MixTargets(
        {"north": 1, "south": 1}, tokens=30_000, max_rate=1, exponent=1
    )
    rows = compute_mixing_rates(docs, classifier, targets, max_steps=8).collect()
    assert all(row.rate == 1 for row in rows if row.lang == "south")
    assert expected_tokens(rows)["north"] == pytest.approx(15_000, rel=0.02)
    assert "misses a target" in caplog.text


def test_default_targets_upweight_small_domains_within_max_rate(docs, classifier):
    rows = compute_mixing_rates(
        docs, classifier, MixTargets(max_rate=1, exponent=0.5)
    ).collect()
    available = {
        lang: sum(row.n_tokens * row.posteriors[lang] for row in rows)
        for lang in SYLLABLES
    }
    totals = expected_tokens(rows)
    expected_ratio = (available["south"] / available["north"]) ** 0.5
    assert totals["south"] / totals["north"] == pytest.approx(expected_ratio, rel=0.01)
    assert max(row.copies for row in rows) == 1
    # The token count of the two rows with a null source must not cap the size of the whole mix.
    assert totals["all"] > 0.3 * sum(available.values())


def test_balanced_corpus_retains_all_documents(spark):
    balanced_df = documents(
        spark,
        [(n, generate_text(n // 3, 40), "north", f"site{n % 3}") for n in range(90)],
    )
    model = fit_domains(balanced_df, balanced_df.selectExpr("doc_id", "lang AS label"))
    mixed = mix_documents(balanced_df, model, MixTargets(max_rate=1))
    assert sorted(row.doc_id for row in mixed.collect()) == list(range(90))


@pytest.mark.parametrize("weights", [None, {"north": 2, "south": 1}])
def test_smallest_domain_is_fully_sampled_without_token_budget(
    docs, classifier, weights
):
    rows = compute_mixing_rates(
        docs, classifier, MixTargets(weights, max_rate=1)
    ).collect()
    available = {
        lang: sum(row.n_tokens * row.posteriors[lang] for row in rows)
        for lang in SYLLABLES
    }
    ratio = 2 if weights else (available["north"] / available["south"]) ** 0.7
    totals = expected_tokens(rows)
    assert totals["south"] == pytest.approx(available["south"], rel=0.01)
    assert totals["north"] == pytest.approx(ratio * available["south"], rel=0.01)


def test_long_tail_sources_have_individual_targets(spark):
    sources = ["large"] * 400 + [f"small{n}" for n in range(1_000)] + [None]
    df = documents(
        spark,
        [(n, generate_text(n, 20), "north", name) for n, name in enumerate(sources)],
    )
    model = fit_domains(df, df.selectExpr("doc_id", "lang AS label"), max_rows=10)
    rows = compute_mixing_rates(df, model).collect()
    source_tokens = Counter()
    for row in rows:
        source_tokens[row.source] += row.n_tokens
    scale = source_tokens.total() / sum(
        tokens**0.7 for tokens in source_tokens.values()
    )
    expected_rates = [scale * source_tokens[row.source] ** -0.3 for row in rows]
    assert [row.rate for row in rows] == pytest.approx(expected_rates)
    assert all((row.rate > 1) == (row.source != "large") for row in rows)


@pytest.mark.parametrize("weights", [{"north": -1}, {"east": 1}])
def test_rejects_invalid_weights(docs, classifier, weights):
    with pytest.raises(ValueError):
        compute_mixing_rates(docs, classifier, MixTargets(weights))


def test_every_row_gets_a_sampling_rate(spark, any_corpus):
    rows = jobs.training_mix(spark, any_corpus).collect()
    assert_one_row_per_document(rows, any_corpus)
    for row in rows:
        assert 0 <= row.rate <= 4 and row.n_tokens > 0
        assert sum(row.posteriors.values()) == pytest.approx(1)


def test_posteriors_match_reference_naive_bayes(docs):
    def vectorize(text):
        words = (text or "").encode().lower().split()
        return np.bincount(
            [xxh64_intdigest(word, 42) % 512 for word in words], minlength=512
        )

    model = fit_domains(docs, docs.selectExpr("doc_id", "lang AS label"), n_buckets=512)
    rows = compute_mixing_rates(docs, model).collect()
    examples = [
        [vectorize(row.text) for row in rows if row.lang == lang] for lang in SYLLABLES
    ]
    counts = np.array([sum(vectors) + 0.5 for vectors in examples])
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    for row in rows:
        features = vectorize(row.text)
        odds = np.exp(log_probs @ features * 8 / max(features.sum(), 8)) * [
            *map(len, examples)
        ]
        assert row.posteriors == pytest.approx(
            dict(zip(SYLLABLES, odds / odds.sum())), abs=1e-5
        )


def test_totals_match_bounded_least_squares_by_coordinate_descent(docs, classifier):
    weights = {"north": 16, "south": 12, "large": 14, "small0": 7, "small1": 7, None: 0}
    sources = {name: weights[name] for name in ("large", "small0", "small1")}
    targets = MixTargets({"north": 16, "south": 12}, sources, 28_000, max_rate=1.2)
    rows = compute_mixing_rates(docs, classifier, targets).collect()
    shares = [
        [(row.posteriors | {row.source: 1}).get(name, 0) for name in weights]
        for row in rows
    ]
    tokens = np.array(shares) * [[row.n_tokens] for row in rows]
    rates = np.zeros(len(rows))
    residuals = 1_000.0 * np.array([*weights.values()])
    for i in [*range(len(rows))] * 100:
        doc_tokens = tokens[i]
        step = min(
            max(doc_tokens @ residuals / (doc_tokens @ doc_tokens), -rates[i]),
            1.2 - rates[i],
        )
        rates[i] += step
        residuals -= step * doc_tokens
    assert any(row.rate == 1.2 for row in rows)
    assert [row.rate for row in rows] @ tokens == pytest.approx(rates @ tokens, abs=28)


def test_two_hundred_languages_meet_their_targets(spark):
    rows = [
        (" ".join(f"l{lang}w{(n + pos) % 7}" for pos in range(20)), f"lang{lang}")
        for lang in range(200)
        for n in range(2 + lang % 3)
    ]
    df = documents(spark, [(n, *row, f"site{n % 2}") for n, row in enumerate(rows)])
    model = fit_domains(df, df.selectExpr("doc_id", "lang AS label"))
    targets = MixTargets(dict.fromkeys(model.domains, 1), tokens=20_000)
    totals = expected_tokens(
        compute_mixing_rates(df, model, targets, tolerance=1e-5).collect()
    )
    assert [totals[name] for name in model.domains] == pytest.approx(
        [100] * 200, abs=0.2
    )


def test_duplicate_rows_are_sampled_independently(spark):
    text = generate_text(0, 20)
    rows = [(0, text, "north", "large")] * 9_000 + [
        (n, text, "north", "small") for n in range(900)
    ]
    duplicates_df = documents(spark, rows)
    model = fit_domains(
        duplicates_df, duplicates_df.selectExpr("doc_id", "lang AS label")
    )
    targets = MixTargets(sources={"large": 3, "small": 1}, max_rate=1)
    mixed = mix_documents(duplicates_df, model, targets).select("doc_id", "source")
    source_counts = Counter(row.source for row in mixed.collect())
    assert source_counts == {"large": pytest.approx(2_700, abs=150), "small": 900}


def test_nondeterministic_column_does_not_drop_rows(docs, classifier):
    df = docs.union(docs.filter("doc_id < 9")).selectExpr(
        "*", "current_timestamp() AS seen"
    )
    rates_df = compute_mixing_rates(df, classifier)
    for columns in (["*"], ["rate"], ["seen", "lang", "copies"]):
        assert len(rates_df.select(*columns).collect()) == docs.count() + 11


def test_solver_steps_run_few_jobs_and_reuse_generated_code(spark, docs, classifier):
    sc = spark.sparkContext
    codegen = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )

    def measure_cost(max_steps):
        job_group = uuid.uuid4().hex
        initial_count = codegen.getCount()
        sc.setJobGroup(job_group, "mixing")
        compute_mixing_rates(
            docs, classifier, MixTargets(max_rate=1), tolerance=0, max_steps=max_steps
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return (
            len(sc.statusTracker().getJobIdsForGroup(job_group)),
            codegen.getCount() - initial_count,
        )

    short_run_cost = measure_cost(2)
    long_run_cost = measure_cost(12)
    jobs_started, classes_compiled = np.subtract(long_run_cost, short_run_cost)
    assert 0 < jobs_started <= 10 * 4 and classes_compiled < 10
