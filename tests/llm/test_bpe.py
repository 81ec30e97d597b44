import hashlib
import json
import os
import struct
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfold.llm import bpe, jobs
from fleetfold.llm.bpe import decode_documents, encode_documents
from fleetfold.llm.corpus import read_table
from fleetfold.llm.prefix_trie import Merges, build_trie
from fleetfold.llm.tokenizer_file import Tokenizer
from fleetfold.llm.word_splitting import get_stable_characters
from tests.llm.support import documents, generate_text, read_documents
from tests.support import assert_rows, get_executed_plan

WORD_FILE = jobs.TOKENIZER_FILE
BYTE_FILE = "byte_bpe_50k.json"
TEXTS = [
    "",
    " \t\r\n\x0b\x0c\x1c\x85\xa0\u180e\u200b\u3000 ",
    "It's  2,025.5%!  They'LL've\n\n  gone...\t",
    "ΟΔΟΣ İstanbul ǅ ẞ é Å 각 ﬁ ² ½ e\u0301 \u212b \u1100\u1161\u11a8",
    "a<|endoftext|> <|startoftext|><|endoftext|><|ENDOFTEXT|> </w> x</w>",
    "老港口的灯塔 🙂👩\u200d👩\u200d👧 \x00 \ufffd",
    "\ua7cc \u1c89 \U00011935\U00011930 \U000105c0a \U0010ffff 'S",
    "a" * 20_001,
    "ha" * 5_000 + "!" * 3_000,
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WORD_FILE, BYTE_FILE])
def pair(request):
    """Load the same tokenizer file with fleetfold and the reference ``tokenizers`` library."""
    path = tokenizer_path(request.param)
    return Tokenizer.load(path), tokenizers.Tokenizer.from_file(str(path))


def test_encode_and_decode_match_reference(spark, pair):
    tokenizer, reference = pair
    df = decode_documents(
        encode_documents(documents(spark, enumerate(TEXTS)), tokenizer), tokenizer
    )
    ids = [
        encoding.ids
        for encoding in reference.encode_batch(TEXTS, add_special_tokens=False)
    ]
    expected = zip(ids, reference.decode_batch(ids, skip_special_tokens=False))
    assert [row[-2:] for row in df.orderBy("doc_id").collect()] == list(expected)


def test_word_splitting_matches_reference_for_all_stable_characters(pair):
    splitter = pair[0].splitter
    characters = sorted(get_stable_characters())
    assert splitter.settled
    for start in range(0, len(characters), 500):
        text = "".join(
            f"a{char}\u0323!{char}1 {char} " for char in characters[start : start + 500]
        )
        assert splitter.words(text) == splitter.words_by_library(text)


def test_trie_size_does_not_affect_token_ids(pair, monkeypatch):
    tokenizer, reference = pair
    monkeypatch.setattr(bpe, "TRIE_WORDS", 200)
    batches = [
        [f"{generate_text(n, 100, 'south')}<|endoftext|>", ""] for n in range(20)
    ] + [[""]]
    encoded = [ids.to_pylist() for ids in bpe._encode_batches(tokenizer, iter(batches))]
    assert encoded == [
        [reference.encode(text).ids for text in texts] for texts in batches
    ]


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for pair in merges:
        for i in range(len(word)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
    return tokens


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25),
    st.sets(st.text("abc", max_size=30), max_size=20),
)
def test_trie_encoding_matches_sequential_merges(index_pairs, words):
    tokens, merges = ["a", "b", "c"], []
    for index_pair in index_pairs:
        merges.append(tuple(tokens[index % len(tokens)] for index in index_pair))
        tokens = list(dict.fromkeys([*tokens, "".join(merges[-1])]))
        if len(tokens[-1]) > 12:
            break
    table = Merges({token: token_id for token_id, token in enumerate(tokens)}, merges)
    words |= {left + right for left in tokens for right in tokens[-4:]}
    encoded = {
        word: [tokens[n] for n in ids] for word, ids in table.encode(build_trie(words))
    }
    assert encoded == {word: apply_merges_in_order(word, merges) for word in words}


def test_shared_prefix_is_encoded_once():
    table = Merges({"a": 0, "b": 1, "c": 2}, [])
    calls = []
    table.stay_apart = lambda *tokens: calls.append(tokens) or True
    words = ["ab" * 50 + suffix for suffix in ("", "a", "b", "ca", "cb")]
    assert len(dict(table.encode(build_trie(words)))) == 5
    assert len(calls) == 99 + 5


def test_round_trip_preserves_edge_case_rows_and_columns(spark, awkward_corpus):
    tokenizer = Tokenizer.load(tokenizer_path(BYTE_FILE))
    docs = read_table(spark, awkward_corpus, "documents")
    conflicting_df = docs.selectExpr("*", "1 AS token_ids", "2 AS decoded")
    result_df = decode_documents(encode_documents(conflicting_df, tokenizer), tokenizer)
    assert result_df.columns == [*docs.columns, "decoded", "token_ids"]
    expected = (
        (row["doc_id"], row["text"] or "") for row in read_documents(awkward_corpus)
    )
    assert_rows(result_df.select("doc_id", "decoded"), *expected)


def test_decode_handles_unknown_ids_and_invalid_utf8(spark):
    tokenizer = Tokenizer.load(tokenizer_path(BYTE_FILE))
    id_lists = [None, [], [64, None, -1, 10**6, 65], [127], [127, 102, 50256]]
    df = spark.createDataFrame(
        [[ids] for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in decode_documents(df, tokenizer).collect()]
    assert decoded == ["", "", "ab", "\ufffd", "é<|endoftext|>"]


def test_unsupported_steps_fall_back_to_library_and_unsupported_models_raise(tmp_path):
    def load_with(**overrides):
        spec = json.loads(tokenizer_path(BYTE_FILE).read_text(encoding="utf-8"))
        patched_json = json.dumps(
            spec | {name: spec[name] | overrides[name] for name in overrides}
        )
        (tmp_path / "tokenizer.json").write_text(patched_json)
        return Tokenizer.load(tmp_path / "tokenizer.json")

    assert load_with(pre_tokenizer={"add_prefix_space": True}).words("é b") == [
        " é",
        " b",
    ]
    with pytest.raises(ValueError, match="no plain BPE"):
        load_with(model={"dropout": 0.1})


def test_token_digests_match_reference(spark, any_corpus):
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_path(WORD_FILE)))
    expected = []
    for row in read_documents(any_corpus):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(c).hexdigest() for c in contents),
            )
        )
    digests = jobs.token_digests(spark, any_corpus)
    assert_rows(digests, *expected)
    plan = get_executed_plan(digests)
    assert "Exchange" not in plan and plan.count("encode(") == 1
