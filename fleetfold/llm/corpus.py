"""Utilities for reading documents, keying their rows, and joining their texts to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from fleetfold.functions.sql import quoted
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import require_columns
from fleetfold.operators.joins import join_key_attributes, semi_join
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.sources.tables import table_path

# Rows that share this key are the same document, so a result for one applies to all of them.
DOCUMENT_KEY = ("doc_id", "text_key")
# Copies of a row are distributed across tasks in chunks of this size.
COPIES_AT_ONCE = 2**12
# Maximum number of 64-bit cells in the Bloom filter of labelled ids. Overfilling it only raises
# the false positive rate.
SIEVE_CELLS = 2**19


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null), and the hash of the text as ``text_key``."""
    return pack_documents(docs).drop("document")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return the ``select_texts`` columns plus the full row as a struct to avoid name clashes."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    text_expr = "coalesce(string(text), '')"
    return docs.selectExpr(
        "doc_id",
        f"{text_expr} AS text",
        f"xxhash64({text_expr}) AS text_key",
        "struct(*) AS document",
    )


def unpack_documents(
    rows: DataFrame, added: Mapping[str, str] | None = None
) -> DataFrame:
    """Expand the ``document`` struct and append ``added``, replacing columns of the same name."""
    added = added or {}
    field_names = rows.schema["document"].dataType.names
    return rows.selectExpr(
        *(
            f"document.{quoted(name)}"
            for name in field_names
            if name.lower() not in added
        ),
        *(f"{expr} AS {name}" for name, expr in added.items()),
    )


def row_hash(rows: DataFrame) -> str:
    """Build a SQL hash of all columns of a packed document that is stable across task retries."""
    hash_inputs = []
    for field in rows.schema["document"].dataType:
        column = f"document.{quoted(field.name)}"
        data_type = field.dataType.simpleString()
        # Spark cannot hash maps or variants, and skips nulls when hashing.
        is_hashable = "map<" not in data_type and "variant" not in data_type
        hash_inputs += [
            f"{column} IS NULL",
            column if is_hashable else f"string({column})",
        ]
    return f"xxhash64({', '.join(hash_inputs)})"


def join_document_results(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document results to their rows with a null-safe match on the document key."""
    return join_key_attributes(rows, results, DOCUMENT_KEY, how, null_safe=True)


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (a SQL expression), adding a zero-based ``copy_no``."""
    rows_to_repeat = rows.filter(f"{copies} > 0")
    return rows_to_repeat.selectExpr(
        "*", f"explode(sequence(0L, {copies} - 1)) AS copy_no"
    )


def repeat_rows_distributed(
    rows: DataFrame, copies: str, keys: Sequence[str]
) -> DataFrame:
    """Like ``repeat_rows``, for counts too large for one task. ``keys`` uniquely identify a row."""
    chunk_starts_expr = (
        f"explode(sequence(0L, {copies} - 1, {COPIES_AT_ONCE})) AS first_copy"
    )
    chunks = rows.filter(f"{copies} > 0").selectExpr("*", chunk_starts_expr)
    repartitioned = chunks.repartition(
        shuffle_partitions(rows.sparkSession), *keys, "first_copy"
    )
    # Select the bounds first. When Spark prunes a struct below a generator, it loses track of any
    # later column that only the generator reads.
    last_copy_expr = f"least(first_copy + {COPIES_AT_ONCE}, {copies}) - 1 AS last_copy"
    return repartitioned.selectExpr(
        "first_copy", last_copy_expr, "* EXCEPT (first_copy)"
    ).selectExpr(
        "* EXCEPT (first_copy, last_copy)",
        "explode(sequence(first_copy, last_copy)) AS copy_no",
    )


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample: the ``size`` rows with the lowest key hashes."""
    return rows.orderBy(F.expr(f"xxhash64('sample', {key})")).limit(size)


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return all distinct pairs of ``text`` and ``label``, given (doc_id, label) rows.

    Null ids, null labels and ids with conflicting labels are dropped. If an id has multiple texts,
    only one is kept. If ``max_rows`` is set, this delegates to ``sample_labelled_texts``.
    """
    if max_rows is not None:
        return sample_labelled_texts(docs, labels, max_rows)
    return _get_distinct_pairs(
        _prefilter_labelled_texts(select_texts(docs), labels),
        _drop_conflicting_labels(labels),
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` of the ``get_labelled_texts`` pairs."""
    sampled_labels = hash_sample(
        semi_join(_drop_conflicting_labels(labels), docs, ["doc_id"]),
        "doc_id",
        max_rows,
    )
    pairs = _get_distinct_pairs(select_texts(docs), broadcast(sampled_labels))
    # Training costs far more than reading, so repartition even a small sample across all cores.
    return pairs.repartition(docs.sparkSession.sparkContext.defaultParallelism, "text")


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.select("doc_id", "label").dropna()
    label_bounds = aggregate(
        non_null_labels, ["doc_id"], label="min(label)", other="max(label)"
    )
    return label_bounds.filter("label = other").drop("other")


def _prefilter_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop most unlabelled texts with a Bloom filter so the join does not have to shuffle them."""
    # Equal values only have equal hashes if they have the same type.
    if texts.select("doc_id").dtypes != labels.select("doc_id").dtypes:
        return texts
    n_cells = min(labels.count() // 2 + 1, SIEVE_CELLS)
    cell_expr = f"int(pmod(xxhash64(doc_id), {n_cells}))"
    bitmask_expr = "shiftleft(1L, int(shiftrightunsigned(xxhash64(doc_id), 58)))"
    empty_cells = labels.sparkSession.range(n_cells).selectExpr(
        "int(id) AS cell", "0L AS bits"
    )
    cells = aggregate(
        empty_cells.union(labels.selectExpr(cell_expr, bitmask_expr)),
        ["cell"],
        bits="bit_or(bits)",
    )
    bloom_filter = cells.selectExpr(
        "sort_array(collect_list(struct(cell, bits))).bits"
    ).scalar()
    return (
        texts.withColumn("sieve", bloom_filter)
        .filter(f"(sieve[{cell_expr}] & {bitmask_expr}) != 0")
        .drop("sieve")
    )


def _get_distinct_pairs(texts: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_texts = texts.join(labels, "doc_id")
    return (
        aggregate(labelled_texts, ["doc_id", "label"], text="min(text)")
        .select("text", "label")
        .distinct()
    )
