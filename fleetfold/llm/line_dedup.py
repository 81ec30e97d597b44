"""Incrementally deduplicate boilerplate lines, such as menus and footers, across documents.

Line state is stored as sorted runs of line hashes. The first batch containing a line assigns its
owner, the only document allowed to keep it. Later batches only increment its document count.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.sql import literal
from fleetfold.llm.corpus import (
    DOCUMENT_KEY,
    pack_documents,
    select_texts,
    unpack_documents,
    join_document_results,
)
from fleetfold.llm.expressions import WHITESPACE, ascii_lower
from fleetfold.llm.sorted_runs import SortedRuns
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import (
    derive_columns,
    add_pushdown_barrier,
    union_by_name,
)
from fleetfold.operators.joins import join_key_attributes
from fleetfold.workspace import materialize, scratch_path


def open_line_runs(spark: SparkSession, path: str, fanout: int = 4) -> SortedRuns:
    """Open or create the sorted runs at ``path``, storing ``n_docs`` and ``owner`` per ``line``."""
    merge_exprs = {"n_docs": "sum(n_docs)", "owner": "max(owner)"}
    return SortedRuns(
        spark, path, "line binary, n_docs bigint, owner bigint", merge_exprs, fanout
    )


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return the ``line_no`` and 128-bit ``line`` hash of each line at least ``min_chars`` long.

    Lines are trimmed of whitespace before the length check and ASCII-lowercased before hashing.
    """
    lines = select_texts(docs).selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    trimmed = add_pushdown_barrier(
        derive_columns(lines, line=f"btrim(line, {literal(WHITESPACE)})"), "line"
    )
    eligible_lines = trimmed.filter(f"length(line) >= {min_chars}")
    return derive_columns(eligible_lines, line=f"unhex(md5({ascii_lower('line')}))")


def record_batch(runs: SortedRuns, lines: DataFrame, batch_id: int) -> None:
    """Append a batch of ``hash_lines`` output to the runs, skipping batches already recorded.

    The owner of each previously unseen line is the largest ``doc_id`` containing it in the batch.
    """
    if runs.holds(batch_id):
        return
    line_docs = lines.select("line", *DOCUMENT_KEY).distinct()
    line_stats = runs.aligned(
        aggregate(line_docs, ["line"], n_docs="count(*)", owner="max(doc_id)")
    )
    new_line_owners = runs.anti_join(line_stats).drop("n_docs")
    runs.append(union_by_name(line_stats.drop("owner"), new_line_owners), batch_id)


def drop_shared_lines(
    docs: DataFrame, lines: DataFrame, runs: SortedRuns, min_docs: int = 5
) -> DataFrame:
    """Remove lines from ``text`` that occur in at least ``min_docs`` recorded documents.

    ``lines`` is the ``hash_lines`` output for ``docs``. Each line is kept in its owner document.
    Adds ``n_lines`` (the line count before removal) and ``n_dropped``.
    """
    shared_lines = runs.merged().filter(f"n_docs >= {min_docs}")
    duplicates = join_key_attributes(lines, shared_lines, ["line"], "inner").filter(
        "NOT doc_id <=> owner"
    )
    lines_to_drop = aggregate(duplicates, DOCUMENT_KEY, dropped="collect_set(line_no)")
    joined = derive_columns(
        join_document_results(pack_documents(docs), lines_to_drop),
        lines=r"split(text, '\n')",
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), kept -> lines[kept])"
    return unpack_documents(
        joined,
        {
            "text": rf"if(dropped IS NULL, text, array_join({retained_lines}, '\n'))",
            "n_lines": "bigint(size(lines))",
            "n_dropped": "if(dropped IS NULL, 0L, size(dropped))",
        },
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    n_batches: int = 3,
    fanout: int = 2,
) -> DataFrame:
    """Deduplicate long, frequently shared lines across a corpus, keeping each in one document.

    The corpus is processed in roughly equal batches in descending ``doc_id`` order, so the largest
    id containing a line keeps all its occurrences of it. Null ids sort lowest. Rows with the same
    id and text count as one document. Null or empty text counts as one empty line.
    """
    lines = materialize(hash_lines(docs, min_chars))
    runs = open_line_runs(docs.sparkSession, scratch_path(docs.sparkSession), fanout)
    for batch_id, batch_filter in enumerate(
        _build_descending_range_filters(lines, n_batches)
    ):
        record_batch(runs, lines.filter(batch_filter), batch_id)
    return drop_shared_lines(docs, lines, runs, min_docs)


def _build_descending_range_filters(df: DataFrame, n_ranges: int) -> list[str]:
    """Build predicates splitting rows into descending ``doc_id`` ranges, with nulls in the last."""
    fractions = ", ".join(literal(i / n_ranges) for i in range(n_ranges))
    quantiles = (
        df.selectExpr(f"percentile_approx(doc_id, array({fractions}))").first()[0] or []
    )
    predicates = [
        f"(doc_id > {bound}) IS TRUE"
        for bound in sorted(set(quantiles[1:]), reverse=True)
    ]
    return [
        f"NOT {upper} AND {lower}"
        for upper, lower in pairwise(["false", *predicates, "true"])
    ]
