"""Tests for toxicity scoring. All abusive text in these tests is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetfold.llm import jobs
from fleetfold.llm.abuse_grammar import ALPHABET, GRAMMAR, Kind
from fleetfold.llm.logistic import MAX_ROWS_IN_MEMORY, expit, refit_logistic
from fleetfold.llm.toxicity import (
    CLAUSE,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from fleetfold.llm.transducers import path_weight
from tests.llm.support import (
    assert_one_row_per_document,
    documents,
    count_holdout_errors,
    generate_text,
    read_documents,
)
from tests.support import assert_rows

CLAUSE_WEIGHTS = {
    "That was a stupid mistake.": 1,
    "You are an IDIOT!": 3,
    "Idiot that you are": 3,
    "You’re a stupid, pathetic loser": 5,
    "You are not an idiot.": 0,
    "You are not clever, idiot": 1,
    "Thank you. Stupid rain.": 1,
    'She said, "Go away. You idiot!" and left.': 0.6,
    "He called you an idiot": 0.6,
    'He wrote "hello" to you idiot': 3,
    "I will kill you.": 4,
    "I will never hurt you.": 0,
    "I will kill the process.": 0,
    "Smoking can kill you.": 0,
    "The scummy jerkin is a diet": 0,
}
FOREIGN_WEIGHTS = {
    "Du bist ein Idiot.": 3,
    "Du bist kein Idiot.": 0,
    "Ich werde dich töten!": 4,
    "Ich werde dich nie töten.": 0,
    "Er sagte: „Geh. Du Trottel!“": 0.6,
    "Ich will die Karte und du das Buch.": 0,
    "Le fils du maire est un idiot du village.": 1,
    "Tu es un crétin.": 3,
    "Tu n’es pas un crétin.": 0,
    "Je vais te tuer.": 4,
    "Il a dit « Assez. Je vais te tuer »": 0.8,
    "Eres un imbécil.": 3,
    "Te voy a matar.": 4,
    "No te voy a matar.": 0,
}


def test_clause_weights_reflect_target_negation_and_reported_speech(spark):
    docs = documents(spark, enumerate(CLAUSE_WEIGHTS))
    rows = score_toxicity(docs, ToxicityModel()).collect()
    weights = {
        row.text: sum(match.weight for match in row.toxic_clauses) for row in rows
    }
    assert weights == pytest.approx(CLAUSE_WEIGHTS)
    assert all((row.toxicity >= 0.7) == (weights[row.text] >= 3) for row in rows)


def test_compiled_transition_table_matches_composed_transducers(spark):
    rng, expected = random.Random(0), []
    paths = [
        [rng.choices(range(len(ALPHABET)), k=length % 30)] for length in range(300)
    ]
    for (symbols,) in paths:
        state, total = GRAMMAR.start, 0.0
        for symbol in symbols:
            state, _, weight = GRAMMAR.step(state, ALPHABET[symbol])
            total += weight
        expected.append([total])
    paths_df = spark.createDataFrame(paths, "symbols array<int>")
    assert_rows(
        paths_df.selectExpr(path_weight(GRAMMAR, ALPHABET, "symbols")), *expected
    )


def test_fit_learns_insult_stems_and_ignores_near_duplicates(spark):
    def make_toxic_text(n):
        return f"{generate_text(n, 30)} grawl{n}a {generate_text(-n, 30)} grawl{n}e grawl{n}o"

    texts = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(300)
    ]
    near_duplicates = [
        (-n, f"{make_toxic_text(1_000)} harmless {n}") for n in range(1, 40)
    ]
    docs = documents(
        spark, [*texts, *near_duplicates, (300, "harmless " * 3), (301, None)]
    )
    labels = docs.selectExpr("doc_id", "int(text LIKE '%grawl%') AS label").filter(
        "doc_id < 200"
    )
    model = fit_toxicity(docs, labels)
    assert len(model.insult_stems) == 1 and "grawl".startswith(model.insult_stems[0])
    clean_ids = [[n] for n in range(302) if n % 5 or n == 300]
    assert_rows(drop_toxic(docs, model).select("doc_id"), *clean_ids)


def test_holdout_error_rates_are_within_bounds(spark, sample_dir):
    scores = jobs.toxicity_scores(spark, sample_dir)
    n_rows, false_negatives, false_positives = count_holdout_errors(
        scores, sample_dir, "toxic"
    )
    assert (
        n_rows > 100
        and false_negatives <= 0.025 * n_rows
        and false_positives <= 0.01 * n_rows
    )


def test_scores_every_edge_case_row(spark, awkward_corpus):
    rows = jobs.toxicity_scores(spark, awkward_corpus).collect()
    assert_one_row_per_document(rows, awkward_corpus)
    assert all(
        0 < row.score < 1 and row.predicted == (row.doc_id == 36) for row in rows
    )


def test_targets_negation_and_reported_speech_are_language_specific(spark):
    rows = score_toxicity(
        documents(spark, enumerate(FOREIGN_WEIGHTS)), ToxicityModel()
    ).collect()
    weights = {
        row.text: sum(match.weight for match in row.toxic_clauses) for row in rows
    }
    assert weights == pytest.approx(FOREIGN_WEIGHTS)


@pytest.mark.parametrize("n_words", [0, 8])
def test_fit_handles_all_toxic_texts_ending_in_same_word(spark, n_words):
    toxic = [(n, f"{generate_text(n, n_words)} grawlix{'!' * n}") for n in range(3)]
    docs = documents(spark, [*toxic, *((n, generate_text(n, 8)) for n in range(3, 20))])
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 3) AS label"))
    assert score_toxicity(docs, model).filter("toxicity BETWEEN 0 AND 1").count() == 20


def test_fit_learns_rare_insult_among_thousands_of_candidates(spark):
    def make_shuffled_text(seed):
        return " ".join(random.Random(seed).sample(common_insults, len(common_insults)))

    common_insults = [f"{n:04}rude" for n in range(500)]
    toxic = [
        *map(make_shuffled_text, range(30)),
        *(f"a{n} grawlix b{n}" for n in range(12)),
    ]
    docs = documents(
        spark, enumerate([*toxic, *(generate_text(n, 3_000) for n in range(40))])
    )
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS label")
    )
    assert len(model.insult_stems) == 501 and "grawlix" in model.insult_stems


def test_rejected_term_does_not_mark_texts_as_covered(spark):
    def wrap_in_context(word, n, n_contexts):
        return f"a{n % n_contexts} {word} b{n % n_contexts} " * 2

    # Each term has few contexts. "ugh" covers most "bah" texts; only "bah" overlaps with "meh".
    spans = {
        "ugh": (range(60), 20),
        "bah": (range(20, 90), 16),
        "meh": (range(60, 90), 12),
    }
    toxic = [
        "".join(
            wrap_in_context(word, n, contexts)
            for word, (span, contexts) in spans.items()
            if n in span
        )
        for n in range(90)
    ]
    clean = [wrap_in_context("fine", n, 20) + generate_text(n, 100) for n in range(100)]
    docs = documents(
        spark, [(n, f"{text} {n}") for n, text in enumerate(toxic + clean)]
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 90) AS label"))
    assert (model.insults, model.insult_stems) == (["meh", "ugh"], [])


def test_fit_learns_insult_when_texts_outnumber_distinct_contexts(spark):
    toxic = [
        f"idiot moron {n % 5_000:03x}a ugh {n % 5_000:03x}b {n}" for n in range(11_000)
    ]
    clean = [
        text.replace("idiot moron", "kind words").replace("ugh", "yay")
        for text in toxic
    ]
    docs = documents(spark, enumerate(toxic + clean))
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id < 11000) AS label")
    )
    assert (model.insults, model.insult_stems) == (["ugh"], [])


@pytest.mark.parametrize("noise", [0, 1])
def test_refit_converges_on_all_rows_above_in_memory_limit(spark, noise):
    rng = np.random.default_rng(0)
    n_rows = MAX_ROWS_IN_MEMORY + 1
    initial_weights = np.array([9.0, -9, 9])
    features = np.column_stack([np.ones(n_rows), rng.normal(size=(n_rows, 2))])
    labels = (features @ [-1, 2, 0.5] > noise * rng.logistic(size=n_rows)).astype(int)
    train_df = spark.createDataFrame(
        pa.table({"features": features.tolist(), "label": labels})
    )
    weights = refit_logistic(train_df, initial_weights, ridge=0.1)
    gradient = (expit(features @ weights) - labels) @ features + 0.1 * (
        weights - initial_weights
    )
    assert gradient / n_rows == pytest.approx(np.zeros(3), abs=1e-6)


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return jobs.toxicity_model(spark, sample_dir)


def test_detects_threat_in_long_clean_text(spark, fitted):
    endings = [
        "I will kill you.",
        "Ich werde dich töten.",
        "I will not kill you.",
        "How stupid.",
    ]
    docs = documents(
        spark, enumerate(f"{generate_text(0, 3_000)} {ending}" for ending in endings)
    )
    assert_rows(drop_toxic(docs, fitted).select("doc_id"), [2], [3])


def clause_weight(clause, model):
    tokens = re.findall(r"""[^\W_]+(?:'[^\W_]+)?|[,:"“”„«»]""", clause)
    lookups = [
        {word: kind for kind, words in lexicon.items() for word in words}
        for lexicon in model.lexicons
    ]
    kind_by_word = max(
        lookups, key=lambda lookup: sum(token in lookup for token in tokens)
    )
    state, total = GRAMMAR.start, 0
    for token in tokens:
        is_learned = token in model.insults or token.startswith(
            tuple(model.insult_stems)
        )
        kind = kind_by_word.get(token, Kind.INSULT if is_learned else Kind.OTHER)
        state, _, weight = GRAMMAR.step(state, ALPHABET[kind])
        total += weight
    return total


def reference_score(text, model):
    clauses = re.findall(CLAUSE, text.lower().replace("’", "'"))
    weights = [0, *(clause_weight(clause, model) for clause in clauses)]
    density = 1000 * sum(weights) / max(len(text), 1)
    text_logit = np.dot(
        model.coefficients, [1, np.log1p(sum(weights)), np.log1p(density)]
    )
    clause_logit = np.dot(model.clause_coefficients, [1, np.log1p(max(weights))])
    return 1 / (1 + np.exp(-max(text_logit, clause_logit)))


def test_scores_match_reference_implementation(spark, sample_dir, fitted):
    texts = [row["text"] or "" for row in read_documents(sample_dir)]
    docs = documents(spark, enumerate([*texts, *CLAUSE_WEIGHTS, *FOREIGN_WEIGHTS, ""]))
    rows = score_toxicity(docs, fitted).collect()
    expected = [reference_score(row.text, fitted) for row in rows]
    assert [row.toxicity for row in rows] == pytest.approx(expected)
