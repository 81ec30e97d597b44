import random
import re

import pytest

from fleetfold.llm import jobs
from fleetfold.llm.corpus import read_table
from fleetfold.llm.license_templates import (
    BASE_PHRASES,
    MORE_PHRASES,
    NOTICES,
    Template,
)
from fleetfold.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_text,
    read_documents,
)
from tests.support import assert_rows

GRANT = NOTICES[0].text.replace("/", " ").split()
LEAD = generate_text("lead", 10)
CASES = {
    "whole": f"{LEAD} {' '.join(GRANT)} {LEAD}",
    "edited": " ".join(
        [LEAD, *GRANT[:20], "by Example Ltd", *GRANT[20:40], *GRANT[42:]]
    ),
    "twice": " ".join(GRANT * 2),
    "swapped": " ".join(GRANT[i ^ 4] for i in range(len(GRANT) // 8 * 8)),
    "amid stutter": " ".join(["of the software"] * 1_000 + GRANT),
    "fragment": " ".join(GRANT[:25]),
    "phrases": "MIT license, mit LICENSE; CC BY-NC",
    "near misses": "gnu general public x license, general public license, apache x license, mit",
}


@pytest.fixture(scope="module")
def spans(spark):
    rows = scan_licenses(documents(spark, enumerate(CASES.values()))).collect()
    return {
        list(CASES)[row.doc_id]: [tuple(span) for span in row.spans] for row in rows
    }


def test_complete_notice_yields_one_span(spans):
    assert spans["whole"] == [(10, 10 + len(GRANT), "mit-grant", "mit", 1.0)]


def test_edited_notice_is_merged_across_adjacent_diagonals(spans):
    score = (len(GRANT) - 2) / (len(GRANT) + 1)
    assert spans["edited"] == [(10, 11 + len(GRANT), "mit-grant", "mit", score)]


def test_detects_notice_in_band_with_thousands_of_spurious_votes(spans):
    assert spans["amid stutter"] == [
        (3_000, 3_000 + len(GRANT), "mit-grant", "mit", 1.0)
    ]


def test_repeated_notice_yields_one_span_per_occurrence(spans):
    assert [span[0] for span in spans["twice"]] == [0, len(GRANT)]


@pytest.mark.parametrize("case", ["swapped", "fragment", "near misses"])
def test_partial_matches_yield_no_spans(spans, case):
    assert spans[case] == []


def test_detects_adjacent_and_overlapping_phrases(spans):
    actual = [(start, end, label) for start, end, _, label, _ in spans["phrases"]]
    assert actual == [(0, 2, "mit"), (2, 4, "mit"), (4, 6, "cc-by"), (4, 7, "cc-by-nc")]


def test_license_report_matches_sql(spark, any_corpus):
    assert_matches_sql(
        jobs.license_report(spark, any_corpus), "license_phrases", any_corpus
    )


def test_detects_every_phrase_occurrence(spark, any_corpus):
    expected_report, expected_spans = [], []
    for row in read_documents(any_corpus):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (row["text"] or "").encode().lower())
        matches = [
            (pos, phrase)
            for phrase in (*BASE_PHRASES, *MORE_PHRASES)
            for phrase_words in [phrase.text.encode().split()]
            for pos in range(len(words))
            if words[pos : pos + len(phrase_words)] == phrase_words
        ]
        expected_spans += [(row["doc_id"], pos, phrase.name) for pos, phrase in matches]
        base_matches = {
            pos: phrase.label for pos, phrase in matches if phrase in BASE_PHRASES
        }
        bounds = min(base_matches, default=None), max(base_matches, default=None)
        labels = ",".join(sorted(set(base_matches.values())))
        expected_report.append(
            (row["doc_id"], len(words), len(base_matches), *bounds, labels)
        )
    assert_rows(
        jobs.license_report(spark, any_corpus).drop("labels", "score"), *expected_report
    )
    docs = read_table(spark, any_corpus, "documents")
    spans = scan_licenses(docs, BASE_PHRASES + MORE_PHRASES).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows(spans.select("doc_id", "start_word", "template"), *expected_spans)


def test_randomly_edited_notice_spans_match_reference_alignment(spark):
    template = [f"w{n}" for n in range(60)]
    rng = random.Random(0)
    texts = []
    expected = []
    trigrams = set(zip(template, template[1:], template[2:]))
    for doc_id in range(200):
        words = ["lead"] * 5 + template + ["tail"] * 5
        for _ in range(doc_id % 16):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
        texts.append((doc_id, " ".join(words)))
        starts = [
            pos for pos in range(len(words)) if tuple(words[pos : pos + 3]) in trigrams
        ]
        aligned = {start + offset for start in starts for offset in range(3)}
        score = len(aligned) / max(len(template), starts[-1] + 3 - starts[0])
        expected += [(doc_id, starts[0], starts[-1] + 3, score)] * (score >= 0.7)
    assert 100 < len(expected) < 200
    scanned = scan_licenses(
        documents(spark, texts), [Template("own", "own", " ".join(template))]
    )
    assert_rows(
        scanned.selectExpr("doc_id", "inline(spans)").drop("template", "label"),
        *expected,
    )
