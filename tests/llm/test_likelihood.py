import math
import os
import struct
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfold.llm import jobs, lattice
from fleetfold.llm.lattice import Vocabulary
from fleetfold.llm.likelihood import score_likelihood
from tests.llm.support import assert_matches_sql, documents, generate_text

PIECES = {
    "▁": 0.2,
    "▁a": 0.1,
    "a": 0.2,
    "b": 0.1,
    "ab": 0.1,
    "▁abba": 0.1,
    "bé": 0.05,
    "a▁": 0.05,
}
BYTE_PROBABILITY = 0.0003
TINY_VOCABULARY = Vocabulary.of(
    {piece: math.log(p) for piece, p in PIECES.items()},
    [math.log(BYTE_PROBABILITY)] * 256,
)


def reference_likelihood(text):
    candidates = {text[:1]: BYTE_PROBABILITY ** len(text[:1].encode())} | PIECES
    matches = [(piece, p) for piece, p in candidates.items() if text.startswith(piece)]
    return (
        sum(p * reference_likelihood(text[len(piece) :]) for piece, p in matches)
        if text
        else 1
    )


def enumerate_segmentations(text):
    """Return all segmentations of the text, with byte fallback for out-of-vocabulary characters."""
    candidates = {text[:1]: list(text[:1].encode())} | {
        piece: [piece] for piece in PIECES
    }
    matches = [
        (piece, tokens)
        for piece, tokens in candidates.items()
        if text and text.startswith(piece)
    ]
    return [
        tokens + rest
        for piece, tokens in matches
        for rest in enumerate_segmentations(text[len(piece) :])
    ] or [[]]


def reference_expected_counts(words, probs):
    counts = Counter()
    for word in words:
        paths = [
            (path, math.prod(map(probs.get, path)))
            for path in enumerate_segmentations(f"▁{word}")
        ]
        total = sum(prob for _, prob in paths)
        for path, prob in paths:
            for piece in path:
                counts[piece] += prob / total
    return counts


def fit_reference_unigram(words, steps):
    probs = prior_probs = PIECES | dict.fromkeys(range(256), BYTE_PROBABILITY)
    for _ in range(steps):
        counts = reference_expected_counts(words, probs)
        counts.update({piece: p * len(prior_probs) for piece, p in prior_probs.items()})
        probs = {piece: count / counts.total() for piece, count in counts.items()}
    return probs


@settings(max_examples=100)
@given(st.lists(st.text("abé🙂", max_size=9), max_size=6))
def test_pieces_are_reweighted_by_expected_counts(monkeypatch, words):
    monkeypatch.setattr(lattice, "CHARS_AT_ONCE", 16)
    probs = fit_reference_unigram(words, 1)
    piece_scores = {piece: math.log(probs[piece]) for piece in PIECES}
    expected = Vocabulary.of(
        piece_scores, [math.log(probs[byte]) for byte in range(256)]
    )
    actual = TINY_VOCABULARY.reweighted(TINY_VOCABULARY.expected_uses(words))
    assert actual.node_scores == pytest.approx(expected.node_scores)
    assert actual.byte_scores == pytest.approx(expected.byte_scores)


def test_expected_counts_do_not_truncate_long_words():
    assert TINY_VOCABULARY.expected_uses(["b" * 5_000]).sum() == pytest.approx(5_001)


@settings(max_examples=200)
@given(st.lists(st.text("abé🙂", max_size=9), max_size=6))
def test_forward_algorithm_sums_over_all_segmentations(words):
    expected = [math.log(reference_likelihood(f"▁{word}")) for word in words]
    assert TINY_VOCABULARY.log_marginals(words).tolist() == pytest.approx(expected)


def test_long_words_do_not_underflow(monkeypatch):
    monkeypatch.setattr(lattice, "CHARS_AT_ONCE", 64)
    sizes = [3, 5_000, 0, 40, 40, 1]
    expected = [math.log(0.2) + size * math.log(0.1) for size in sizes]
    assert TINY_VOCABULARY.log_marginals(
        ["b" * size for size in sizes]
    ).tolist() == pytest.approx(expected)


@settings(max_examples=100)
@given(st.text("abé🙂", max_size=14))
def test_windowed_long_word_marginals_match_reference(monkeypatch, word):
    monkeypatch.setattr(lattice, "LONG_WORD", 1)
    monkeypatch.setattr(lattice, "CHARS_AT_ONCE", 3)
    expected = [
        math.log(reference_likelihood(f"▁{text}")) for text in (word, f"abba{word}")
    ]
    assert TINY_VOCABULARY.log_marginals(
        [word, f"abba{word}"]
    ).tolist() == pytest.approx(expected)


def test_long_word_cpu_time_is_comparable_to_short_words():
    def measure_cpu_time(words):
        start = time.process_time()
        vocabulary.log_marginals(words)
        return time.process_time() - start

    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    words = generate_text(0, 80_000).split()
    assert measure_cpu_time(["".join(words)]) < 10 * measure_cpu_time(words)


def test_loaded_model_is_normalized_and_scores_real_words_higher():
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    total = np.exp(vocabulary.node_scores).sum() + np.exp(vocabulary.byte_scores).sum()
    assert total == pytest.approx(1)
    real_score, shuffled_score = vocabulary.log_marginals(
        ["information", "nfiortmaoin"]
    )
    assert real_score > shuffled_score + 10


def test_loading_unigram_model_preserves_probability_ratios(tmp_path):
    def encode_piece(piece, score, piece_type):
        """Serialize one model piece as protobuf. Type 1 is normal and type 2 is unknown."""
        encoded = piece.encode()
        fields = (
            bytes([10, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(fields)]) + fields

    entries = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(piece, math.log(p), 1) for piece, p in PIECES.items()),
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(entries))
    min_prob = min(PIECES.values())
    total = sum(PIECES.values()) + 256 * min_prob
    scores = {piece: math.log(p / total) for piece, p in PIECES.items()}
    expected = Vocabulary.of(scores, [math.log(min_prob / total)] * 256)
    loaded = Vocabulary.load(tmp_path / "unigram.model")
    words = ["abba", "abé", "🙂"]
    assert loaded.log_marginals(words) == pytest.approx(
        expected.log_marginals(words), rel=1e-6
    )


@pytest.mark.parametrize("common_tokens", [0, 2, 100])
def test_scores_are_independent_of_broadcast_token_count(spark, common_tokens):
    rows = [
        (1, "ab AB\tabba"),
        (1, "ab AB\tabba"),
        (2, "ab b"),
        (3, "bé ab"),
        (4, None),
    ]
    scored = score_likelihood(
        documents(spark, rows), TINY_VOCABULARY, "doc_id < 3", common_tokens
    )
    stop_prob = (3 + 1) / (11 + 2)
    known_counts = [4, 4, 3, 2, 1]
    counts = Counter(ab=5, abba=2, b=1)
    probs = fit_reference_unigram(counts, 2)

    def word_probability(word):
        subword_prob = sum(
            math.prod(map(probs.get, path))
            for path in enumerate_segmentations(f"▁{word}")
        )
        return (max(counts[word] - 0.75, 0) + (0.75 * 3 + 1) * subword_prob) / (8 + 1)

    for row, (_, text), n_known in zip(
        sorted(scored.collect()), rows, known_counts, strict=True
    ):
        words = (text or "").lower().split()
        likelihood = stop_prob * math.prod(
            (1 - stop_prob) * word_probability(word) for word in words
        )
        assert row[1:4] == (len(words) + 1, n_known, 11)
        assert row.score == pytest.approx(math.log10(likelihood))


def test_unigram_scores_match_sql(spark, any_corpus):
    scores = jobs.likelihood_scores(spark, any_corpus)
    assert_matches_sql(scores, "unigram_scores", any_corpus)
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_holdout_scores_are_comparable_to_unigram_baseline(spark):
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    docs = documents(spark, [(n, generate_text(n, 200)) for n in range(200)])
    rows = (
        score_likelihood(docs, vocabulary, "doc_id >= 20")
        .filter("doc_id < 20")
        .collect()
    )
    assert len(rows) == 20
    # A fifth of these words are out of vocabulary, and only the lattice scores their subwords.
    assert all(1.25 * row.base_score < row.score < 0 for row in rows)


def test_holdout_documents_do_not_leak_into_training(spark):
    def compute_scores(holdout_text):
        docs = documents(spark, [(1, "ab abba b"), (2, "ba 🙂 ab"), (3, holdout_text)])
        return [
            row.score
            for row in sorted(
                score_likelihood(docs, TINY_VOCABULARY, "doc_id = 1").collect()
            )
        ]

    assert compute_scores("ba ba 🙂🙂 baba")[:2] == pytest.approx(
        compute_scores("")[:2], rel=1e-12
    )
