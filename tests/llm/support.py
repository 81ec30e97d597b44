"""Helpers for building small synthetic corpora and comparing jobs with their reference SQL."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetfold.llm import sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": "ka ki ko ku ta ti to tu ra ri ro ru na ni no nu".split(),
    "south": "bé bo da del fa fé gal gu la lé ma mo sa sé va vo".split(),
}
# Names that collide with columns the operators create.
CLASHING_NAMES = """block cell clauses contaminated copies copy_no count document draw dropped entry
    features fingerprint group label leaks line lines n_tokens n_words position posteriors quality
    rank rate rows score Shard sketch slot text_key token toxicity weight words""".split()


def generate_text(seed, n_words, lang="north"):
    """Generate sentences of synthetic words. Different seeds share almost no word n-grams."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 2, 3, 3, 4))))
        + ("." if i % 12 == 11 else "")
        for i in range(n_words)
    ]
    return " ".join(words)


def make_documents_table(rows):
    """Build an Arrow documents table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def write_corpus(folder, docs, labels=(), benchmark=()):
    """Write a documents table, label rows and benchmark rows as Parquet and return the folder."""
    pq.write_table(docs, f"{folder}/documents.parquet")
    for name, schema, rows in (
        ("labels", LABELS_SCHEMA, labels),
        ("benchmark", BENCHMARK_SCHEMA, benchmark),
    ):
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def assert_one_row_per_document(result, data_dir):
    expected = Counter(row["doc_id"] for row in read_documents(data_dir))
    assert Counter(row["doc_id"] for row in result) == expected


def assert_matches_sql(result, name, data_dir):
    """Assert that a job's result matches the named SQL query on the columns the query returns."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        reference = pa.table(conn.sql(sql.load_query(name)))
    actual = result.select(*reference.column_names).toArrow()
    assert actual.schema.types == reference.schema.types
    sort_keys = [(column, "ascending") for column in reference.column_names]
    actual, expected = (
        table.sort_by(sort_keys).to_pydict() for table in (actual, reference)
    )
    for name, data_type in zip(reference.column_names, reference.schema.types):
        is_float = pa.types.is_floating(data_type)
        assert actual[name] == (
            pytest.approx(expected[name], 1e-9) if is_float else expected[name]
        )


def count_holdout_errors(scores, data_dir, label):
    """Return (total, false negatives, false positives) for the labelled holdout rows."""
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row[label] for row in labels}
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scores.filter("held_out").collect()
        if row.doc_id in true_labels
    )
    return confusion_matrix.total(), confusion_matrix[1, 0], confusion_matrix[0, 1]
