import pytest

from fleetfold.llm.corpus import read_table
from fleetfold.llm.fingerprints import BottomK, fingerprint_documents, merge_sketches
from tests.llm.support import assert_one_row_per_document, documents, generate_text
from tests.support import get_executed_plan, make_df

SCHEME = BottomK()


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def estimates(spark, *pairs):
    sketches = make_df(spark, "a string, b string", *pairs).selectExpr(
        f"{SCHEME.of_text('a')} AS a", f"{SCHEME.of_text('b')} AS b"
    )
    similarity_exprs = SCHEME.resemblance("a", "b"), SCHEME.containment("a", "b")
    return sketches.selectExpr(*similarity_exprs, SCHEME.distinct_count("a")).collect()


def exact(a, b):
    a, b = shingles(a), shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_for_short_texts_are_exact(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 60)
    pairs = [
        (first, f"{first} {second}"),
        (first, second),
        (first.upper(), f" {first}\n"),
    ]
    pairs += [("a b", "a  b"), ("a b", "a b c"), ("a " * 9, "")]
    pairs += [(None, " "), ("", first), (first, "")]
    assert estimates(spark, *pairs) == [pytest.approx(exact(*pair)) for pair in pairs]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    shared = generate_text("shared", 3_000)
    pairs = [
        (
            f"{shared} {generate_text(n, 1_000 * n)}",
            f"{generate_text(-n, 2_000)} {shared}",
        )
        for n in range(6)
    ]
    for pair, (resemblance, containment, count) in zip(pairs, estimates(spark, *pairs)):
        assert (resemblance, containment) == pytest.approx(exact(*pair)[:2], abs=0.13)
        assert count == pytest.approx(exact(*pair)[2], rel=0.25)


def test_merged_partial_sketches_match_full_document_sketch(spark):
    words = generate_text("book", 1_000).split()
    chunks = [
        (1, " ".join(words[start : start + 204])) for start in range(0, 1_000, 200)
    ]
    sketches = fingerprint_documents(
        documents(spark, [*chunks, chunks[0], (None, None)])
    )
    merged = {
        row.doc_id: row.sketch for row in merge_sketches(sketches, ["doc_id"]).collect()
    }
    full_doc = documents(spark, [(1, " ".join(words))])
    full_sketch = fingerprint_documents(full_doc).first().sketch
    assert merged == {1: full_sketch, None: []} and len(full_sketch) == SCHEME.size
    assert (
        fingerprint_documents(full_doc, BottomK(part_shingles=7)).first().sketch
        == full_sketch
    )


def test_merge_applies_group_limit_before_shuffle(spark, sample_dir):
    sketches = fingerprint_documents(read_table(spark, sample_dir, "documents"))
    plan = get_executed_plan(merge_sketches(sketches, ["lang"]))
    assert "128, Partial" in plan and "Python" not in plan


def test_every_edge_case_row_gets_a_sketch(spark, awkward_corpus):
    rows = fingerprint_documents(
        read_table(spark, awkward_corpus, "documents")
    ).collect()
    assert_one_row_per_document(rows, awkward_corpus)
    for row in rows:
        assert row.sketch == sorted(set(row.sketch))
        assert (
            (row.sketch == [])
            == (row.n_shingles == 0)
            == (not (row.text or "").strip())
        )
