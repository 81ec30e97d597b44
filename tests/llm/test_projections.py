"""Test that callers can select a subset of columns from an operator's output."""

import pytest

from fleetfold.llm.bpe import encode_documents
from fleetfold.llm.corpus import (
    pack_documents,
    read_table,
    repeat_rows,
    repeat_rows_distributed,
    unpack_documents,
)
from fleetfold.llm.tokenizer_file import Tokenizer
from fleetfold.llm.toxicity import ToxicityModel, drop_toxic
from fleetfold.operators.columns import derive_columns
from fleetfold.workspace import materialize
from tests.llm.test_bpe import BYTE_FILE, tokenizer_path
from tests.support import assert_rows


def counted(docs):
    return materialize(derive_columns(pack_documents(docs), copies="pmod(text_key, 3)"))


OPERATORS = {
    "repeat": lambda docs: unpack_documents(repeat_rows(counted(docs), "copies")),
    "spread": lambda docs: unpack_documents(
        repeat_rows_distributed(counted(docs), "copies", ["text_key"])
    ),
    "toxicity": lambda docs: drop_toxic(docs, ToxicityModel()),
    "tokens": lambda docs: encode_documents(
        docs, Tokenizer.load(tokenizer_path(BYTE_FILE))
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_projected_columns_match_full_result(spark, odd_corpus, operator):
    result = operator(read_table(spark, odd_corpus, "documents"))
    expected = [(row.doc_id, row.lang, row.source) for row in result.collect()]
    assert_rows(result.select("doc_id", "lang", "source"), *expected)
