from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fleetfold.llm import jobs
from fleetfold.llm.corpus import read_table
from fleetfold.llm.passages import split_into_passages, hash_words
from fleetfold.workspace import materialize
from tests.llm.support import documents, make_documents_table, write_corpus
from tests.llm.test_decontamination import fitted_spaces
from tests.llm.test_sharding import assert_balanced_and_contiguous


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus):
    """Collect the pipeline's input rows and the output rows of each stage."""
    tables = {"input": (docs := read_table(spark, odd_corpus, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = docs = materialize(stage(spark, docs, odd_corpus))
    return {name: table.collect() for name, table in tables.items()}


def get_dropped_ids(outputs, before, after):
    ids = [row.doc_id for row in outputs[before]]
    for row in outputs[after]:
        ids.remove(row.doc_id)
    return sorted(ids, key=str)


def test_each_filter_drops_only_expected_documents(outputs):
    assert get_dropped_ids(outputs, "input", "toxicity") == [36]
    assert get_dropped_ids(outputs, "toxicity", "near_dedup") == [0, 0, 31, 32, None]
    assert get_dropped_ids(outputs, "near_dedup", "decontamination") == [33]


def test_mixing_downsamples_and_sharding_assigns_remaining_rows(outputs):
    assert (
        0
        < len(get_dropped_ids(outputs, "decontamination", "mixing"))
        < len(outputs["decontamination"])
    )
    assert get_dropped_ids(outputs, "mixing", "sharding") == []
    assert_balanced_and_contiguous(outputs["sharding"], 16)


def test_rows_pass_through_unchanged(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name][0].__fields__ == outputs["input"][0].__fields__
        assert all(row in outputs["input"] for row in outputs[name])
    data_columns = [
        name for name in outputs["input"][0].__fields__ if name not in ("Shard", "slot")
    ]
    assert outputs["sharding"][0].__fields__ == [*data_columns, "shard", "slot"]


@pytest.mark.parametrize(
    "name", ["near_dedup", "decontamination", "mixing", "sharding"]
)
def test_downstream_stages_handle_edge_case_corpus_in_isolation(
    spark, odd_corpus, name
):
    docs = read_table(spark, odd_corpus, "documents")
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = {"input": docs.collect(), name: stage(spark, docs, odd_corpus).collect()}
    dropped_ids = get_dropped_ids(rows, "input", name)
    if name == "sharding":
        assert dropped_ids == []
        assert_balanced_and_contiguous(rows[name], 16)
        return
    assert Counter(map(str, rows[name])) <= Counter(map(str, rows["input"]))
    if name == "mixing":
        assert 0 < len(dropped_ids) < len(rows["input"])
    else:
        assert (
            dropped_ids
            == {"near_dedup": [0, 0, 31, 32, None], "decontamination": [33]}[name]
        )


def test_decontamination_trains_on_every_document(spark, odd_corpus, monkeypatch):
    spaces = fitted_spaces(monkeypatch)
    rare_texts = [f"alone{n} apart{n} aside{n}" for n in range(20)]
    common_texts = [" ".join(f"{n:012b}") for n in range(4_000)]
    docs = documents(spark, enumerate(common_texts + rare_texts))
    assert corpus_pipeline.decontamination(spark, docs, odd_corpus).count() == 4_020
    # A text sharing no words with any other lies in the fitted space only if used in training.
    vectors = spaces[0].project(
        split_into_passages(hash_words(pa.array(rare_texts)), 16)
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(np.ones(20), abs=1e-3)


def test_toxicity_model_trains_on_every_labelled_document(spark, tmp_path):
    # Synthetic toxic words, each in just enough documents for the model to learn it.
    toxic_words = [f"{n:04}rude" for n in range(40)]
    toxic_texts = [
        f"a{n} {word} b{n} {word} c{n}" for word in toxic_words for n in range(3)
    ]
    texts = [
        *toxic_texts,
        *(f"a plain page with the number n{n}" for n in range(15_000)),
    ]
    train_ids = (
        spark.range(30_000)
        .toDF("doc_id")
        .filter(f"NOT {jobs.TOXICITY_HELD_OUT}")
        .collect()
    )
    rows = [(row.doc_id, text) for row, text in zip(train_ids, texts)]
    labels = [(doc_id, 1, int("rude" in text)) for doc_id, text in rows]
    corpus_dir = write_corpus(tmp_path, make_documents_table(rows), labels)
    test_df = documents(
        spark, enumerate(f"You are a {word}." for word in ["page", *toxic_words])
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.toxicity(spark, test_df, corpus_dir).collect()
    ] == [0]


def test_language_classifier_trains_on_every_labelled_document(spark, tmp_path):
    langs = ["north"] * 8_000 + [f"rare{n:02}" for n in range(30)]
    docs = make_documents_table(
        (n, f"{lang} page{n}", lang) for n, lang in enumerate(langs)
    )
    corpus_dir = write_corpus(tmp_path, docs, [(n, 1, 0) for n in range(len(langs))])
    domains = jobs.language_classifier(spark, corpus_dir).weights.first().domains
    assert {
        domain.label: round(np.exp(domain.log_prior)) for domain in domains
    } == Counter(langs)


def test_empty_corpus_yields_empty_shards(spark, empty_corpus):
    shards = corpus_pipeline.run(spark, empty_corpus)
    assert shards.count() == 0 and shards.columns[-2:] == ["shard", "slot"]
