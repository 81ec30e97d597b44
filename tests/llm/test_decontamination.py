import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfold.llm import decontamination, jobs
from fleetfold.llm.corpus import read_table
from fleetfold.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_leaks,
    find_leaks,
    untestable_items,
)
from fleetfold.llm.latent_space import compute_right_singular_vectors
from fleetfold.llm.passages import (
    N_TERMS,
    split_into_passages,
    hash_words,
    compute_tf_idf_norms,
)
from tests.llm.support import (
    assert_one_row_per_document,
    documents,
    generate_text,
    read_documents,
)
from tests.support import make_df

ITEMS = [generate_text(f"item {n}", 15 + 2 * n).split() for n in range(60)]
ANSWER = "forty two lanterns"


def replace_every_nth_word(words, n):
    return [f"other{i}" if i % n == 1 else word for i, word in enumerate(words)]


# Case name -> (expected leaked item id or None, words inserted into the document).
CASES = {
    "shortest item": (0, ITEMS[0]),
    "longest item": (59, ITEMS[59]),
    "half of a long item": (58, ITEMS[58][30:100]),
    "other case and marks": (1, [f"“{word.upper()}”," for word in ITEMS[1]]),
    "every fifth word changed": (10, replace_every_nth_word(ITEMS[10], 5)),
    "words put in": (11, [*ITEMS[11][:15], "so to speak", *ITEMS[11][15:]]),
    "paraphrase with the answer": (12, [*replace_every_nth_word(ITEMS[12], 3), ANSWER]),
    "paraphrase without it": (None, replace_every_nth_word(ITEMS[12], 3)),
    "halves swapped": (13, ITEMS[13][20:] + ITEMS[13][:20]),
    "same words in another order": (
        None,
        random.Random(0).sample(ITEMS[14], len(ITEMS[14])),
    ),
    "a long quotation": (16, ITEMS[16][5:27]),
    "a short quotation": (None, ITEMS[15][:10]),
}


@pytest.fixture(scope="module")
def leaked_items(spark):
    texts = [
        " ".join([generate_text(n, 100 + n), *words, generate_text(-n, 100)])
        for n, (_, words) in enumerate([*CASES.values(), *[(None, [])] * 100])
    ]
    items = [
        (n, " ".join(words), ANSWER if n == 12 else None)
        for n, words in enumerate(ITEMS)
    ]
    benchmark = make_df(spark, "item_id long, text string, answer string", *items)
    config = LeakSearchConfig(rank=48, block_bytes=20_000)
    rows = find_leaks(documents(spark, enumerate(texts)), benchmark, config).collect()
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in rows
        if row.contaminated
    }


@pytest.mark.parametrize("number, case", list(enumerate(CASES)))
def test_injected_cases_report_expected_leaks(leaked_items, number, case):
    assert leaked_items.get(number, [None]) == [CASES[case][0]]


def test_clean_documents_are_not_flagged(leaked_items):
    assert max(leaked_items) < len(CASES)


def test_short_items_are_matched_exactly_with_their_answers(spark):
    # Synthetic questions and answers.
    items = [
        (1, "What lights the harbour of Kirato?", ANSWER),
        (2, "name the seven gates of old Tunari", None),
        (3, "Is Rokuna red or blue?", "blue"),
        (4, "Zorvath", None),
        (5, "What lights the harbour of Kirato?", "one beacon"),
        (6, "?", ANSWER),
    ]
    cases = [
        (
            f"{generate_text(1, 90)} WHAT lights the harbour, of Kirato? A: {ANSWER}. {generate_text(2, 90)}",
            [1],
        ),
        (f"One beacon. {generate_text(3, 300)} What lights the harbour of Kirato", [5]),
        ("What lights the harbour of Kirato? Forty lanterns.", []),
        (f"What lights the old harbour of Kirato? {ANSWER}", []),
        ("Name the seven gates of old Tunari", [2]),
        ("name the seven gates", []),
        ("of old Tunari", []),
        ("Is Rokuna red or blue? Is Rokuna red or blue?", []),
        ("Is Rokuna red or blue? Blue, says Zorvath.", [3, 4]),
        (None, []),
    ]
    benchmark = make_df(spark, "item_id long, text string, answer string", *items)
    docs = documents(spark, enumerate(text for text, _ in cases)).coalesce(1)
    rows = find_leaks(docs, benchmark).orderBy("doc_id").collect()
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        ids for _, ids in cases
    ]
    assert tuple(rows[0].leaks[0]) == (1, 1.0, True, 1.0, 90, 96)
    clean_ids = {row.doc_id for row in drop_leaks(docs, benchmark).collect()}
    assert clean_ids == {doc_id for doc_id, (_, ids) in enumerate(cases) if not ids}


def test_common_word_items_are_reported_and_drop_no_documents(
    spark, sample_dir, caplog
):
    items = [
        (1, "the", None),
        (2, "In the", None),
        (3, "and", "of"),
        (4, "gates of Tunari", ""),
    ]
    benchmark = make_df(spark, "item_id long, text string, answer string", *items)
    docs = read_table(spark, sample_dir, "documents")
    assert drop_leaks(docs, benchmark).count() == docs.count()
    assert "3 items are too common" in caplog.text
    assert sorted(
        row.item_id for row in untestable_items(docs, benchmark).collect()
    ) == [1, 2, 3]
    assert jobs.common_benchmark_items(spark, sample_dir).isEmpty()


def test_detects_leaks_in_languages_without_spaces(spark):
    # Synthetic questions.
    chinese = "老港口的灯塔每天晚上点亮几盏灯笼"
    japanese = "古い港の灯台は毎晩いくつの提灯をともしますか"
    texts = [
        f"老师问{chinese}呢",
        f"问题：{chinese}？",
        f"「{japanese}」と",
        f"{chinese[::-1]}。",
    ]
    docs = documents(
        spark, enumerate([*texts, *(generate_text(n, 50) for n in range(20))])
    )
    benchmark = make_df(spark, "item_id long, text string", (1, chinese), (2, japanese))
    leaks_df = (
        find_leaks(docs, benchmark)
        .filter("contaminated")
        .select("doc_id", "leaks.item_id")
    )
    assert dict(leaks_df.collect()) == {0: [1], 1: [1], 2: [2]}


def test_recall_stays_high_down_to_min_overlap_threshold(spark, sample_dir):
    texts = sorted({row["text"] or "" for row in read_documents(sample_dir)})
    tokenized = (re.findall(r"[^\W_]+", text.lower()) for text in texts)
    base_docs = [words for words in tokenized if len(set(words)) > 100]
    rng, rows = random.Random(0), []
    benchmark = read_table(spark, sample_dir, "benchmark")
    config = LeakSearchConfig()
    for item_id, text in sorted(benchmark.collect()):
        item = re.findall(r"[^\W_]+", text.lower())
        for percent in (25, 40, 50, 55) * 4:
            doc, perturbed = rng.choice(base_docs), list(item)
            for i in rng.sample(range(len(item) - 3), percent * len(item) // 100):
                perturbed[i] = rng.choice(rng.choice(base_docs))
            min_overlap = max(
                config.min_overlap_with_answer * len(item), config.min_words
            )
            if lcs_length(item, perturbed) >= min_overlap:
                rows.append(
                    (item_id, " ".join(doc[:37] + perturbed + doc[37:80]), str(percent))
                )
    results = find_leaks(documents(spark, rows), benchmark).collect()
    injected = Counter(row.lang for row in results)
    detected = Counter(
        row.lang for row in results if row.doc_id in [leak[0] for leak in row.leaks]
    )
    assert min(injected.values()) > 150
    assert all(detected[percent] >= 0.97 * injected[percent] for percent in injected)


def test_leak_search_matches_brute_force(spark, any_corpus):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    items = pq.read_table(f"{any_corpus}/benchmark.parquet").to_pylist()
    items = {
        (item["item_id"], normalize(item["text"])) for item in items if item["text"]
    }
    texts = [
        (row["doc_id"], normalize(row["text"])) for row in read_documents(any_corpus)
    ]
    expected = {
        (doc, item) for doc, text in texts for item, words in items if words in text
    }
    rows = jobs.benchmark_leaks(spark, any_corpus).collect()
    assert_one_row_per_document(rows, any_corpus)
    assert {(row.doc_id, item) for row in rows for item in row.item_ids} == expected
    assert all(
        row.contaminated == bool(row.item_ids) == (row.overlap == 1) for row in rows
    )


def test_detects_paraphrases_when_item_count_far_exceeds_rank(spark, sample_dir):
    texts = sorted({row["text"] or "" for row in read_documents(sample_dir)})
    diverse_docs = [
        words for words in map(str.split, texts) if len(set(words[:120])) > 80
    ]
    base_docs = diverse_docs[::2][:100]
    rng = random.Random(0)
    items = [
        words[i : i + 20 + i // 6]
        for words in diverse_docs[1::2]
        for i in (0, 30, 60, 90)
    ]
    injected_ids = rng.sample(range(len(items)), len(base_docs))
    rows = []
    for doc, item_id in zip(base_docs, injected_ids):
        perturbed = [
            rng.choice(doc) if i % 5 == 1 else w for i, w in enumerate(items[item_id])
        ]
        rows.append((item_id, " ".join([*doc[:50], *perturbed, *doc[50:120]])))
    benchmark = make_df(
        spark, "item_id long, text string", *enumerate(map(" ".join, items))
    )
    results = find_leaks(documents(spark, rows), benchmark).collect()
    assert len(items) > 5 * LeakSearchConfig().rank and len(results) == 100
    assert (
        sum(row.doc_id in [leak.item_id for leak in row.leaks] for row in results) >= 97
    )


def test_randomized_svd_spans_leading_subspace(spark):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 40))
    dense += rng.normal(size=dense.shape) / 20
    rows = [(n, list(range(40)), values.tolist()) for n, values in enumerate(dense)]
    matrix = spark.createDataFrame(
        rows, "row long, columns array<int>, values array<float>"
    )
    actual = compute_right_singular_vectors(matrix, dense.shape, 4)
    expected = np.linalg.svd(dense).Vh[:4]
    assert np.abs(expected @ actual) == pytest.approx(np.eye(4), abs=1e-3)


def fitted_spaces(monkeypatch):
    """Spy on ``fit_latent_space`` and return a list that collects each fitted space."""
    spaces = []
    original_fit = decontamination.fit_latent_space

    def fit_and_record(*args):
        spaces.append(original_fit(*args))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record)
    return spaces


def test_latent_space_is_fitted_on_all_corpus_and_benchmark_passages(
    spark, monkeypatch
):
    rng = random.Random(0)
    spaces = fitted_spaces(monkeypatch)
    words = [f"word{n}" for n in range(12)]
    texts = [
        " ".join(rng.choices(words, range(1, 13), k=n % 150 + 1)) for n in range(3_000)
    ]
    items = [" ".join(rng.choices(words, range(12, 0, -1), k=40)) for _ in range(3)]
    benchmark = make_df(spark, "item_id long, text string", *enumerate(items))
    find_leaks(documents(spark, enumerate(texts)), benchmark, LeakSearchConfig(rank=6))
    (space,), terms, gram = spaces, hash_words(pa.array(words)).terms(), 0
    for dataset in (texts, items):
        passages = split_into_passages(
            hash_words(pa.array(dataset)), LeakSearchConfig().stride
        ).terms()
        tf_idf = (passages[:, :, None] == terms).sum(axis=1) * space.idf[terms]
        tf_idf /= np.linalg.norm(tf_idf, axis=1, keepdims=True)
        gram += tf_idf.T @ tf_idf / len(tf_idf)
    expected = np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :6]
    actual = space.term_vectors[terms] / space.idf[terms, None]
    assert np.abs(expected.T @ actual) == pytest.approx(np.eye(6), abs=1e-3)


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_lcs_length_matches_dynamic_programming(a, b):
    row = [0] * (len(b) + 1)
    for value in a:
        prev_row, row = row, [0]
        for j, other in enumerate(b):
            row.append(
                prev_row[j] + 1 if value == other else max(row[j], prev_row[j + 1])
            )
    assert lcs_length(a, b) == row[-1]


@settings(max_examples=100)
@given(st.lists(st.text("aAbé1 .\n—", max_size=80), max_size=5))
def test_passages_cover_all_words_of_each_text(texts):
    words = hash_words(pa.array(["sliced off", *texts])[1:])
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    assert [len(words.of(n)) for n in range(len(texts))] == list(map(len, tokenized))
    pairs = set(zip(sum(tokenized, []), words.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))

    passages = split_into_passages(words, 2)
    norms = compute_tf_idf_norms(
        passages.terms(), np.sign(np.arange(N_TERMS, dtype=np.float32))
    )
    expected = [
        (
            n,
            start,
            pytest.approx(
                np.linalg.norm([*Counter(text[start : start + 4]).values()]) or 1
            ),
        )
        for n, text in enumerate(tokenized)
        for start in range(0, max(len(text) - 2, 1), 2)
    ]
    assert list(zip(passages.text_no, passages.start_word, norms.tolist())) == expected
