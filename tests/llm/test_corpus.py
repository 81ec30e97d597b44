import pytest

from fleetfold.llm import corpus
from tests.llm.support import documents
from tests.support import assert_rows, make_df


@pytest.mark.parametrize(
    "id_type, cells", [("long", 2**19), ("long", 1), ("int", 2**19)]
)
def test_returns_all_texts_with_valid_labels(spark, monkeypatch, id_type, cells):
    monkeypatch.setattr(corpus, "SIEVE_CELLS", cells)
    edge_cases = [
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (None, "e"),
        (6, "a"),
    ]
    docs = documents(spark, [*edge_cases, *((-n, f"page {n}") for n in range(900))])
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 1),
        (6, 1),
    ]
    rows += [(-n, n % 2) for n in range(0, 900, 3)]
    actual = corpus.get_labelled_texts(
        docs, make_df(spark, f"doc_id {id_type}, label int", *rows)
    )
    assert_rows(
        actual, ("a", 1), ("", 0), *((f"page {n}", n % 2) for n in range(0, 900, 3))
    )
