"""Detect license text in documents using k-gram diagonal voting.

A k-gram that starts at word ``i`` of a document and word ``j`` of a template votes for diagonal
``i - j``. All votes from an exact copy of the template fall on one diagonal. Each inserted or
deleted word shifts the subsequent votes to an adjacent diagonal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from fleetfold.functions.sql import literal
from fleetfold.llm.corpus import DOCUMENT_KEY, repeat_rows_distributed, select_texts
from fleetfold.llm.expressions import ascii_lower, split_words
from fleetfold.llm.license_templates import STANDARD_TEMPLATES, Template
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.sources.tables import create_dimension_table

# All ASCII characters except digits and lowercase letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_COLUMNS = (*DOCUMENT_KEY, "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "verbatim", "template_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``spans`` that match a license template.

    Each span has ``start_word`` and ``end_word`` (zero-based, end exclusive), ``template``,
    ``label`` and ``score``. The score is the number of words aligned in order, divided by the span
    length or the template length, whichever is greater. Spans are sorted and may overlap. Matching
    ignores case and punctuation and tolerates up to ``max_drift`` consecutive inserted or deleted
    words. Templates must have at least two words.

    Null or empty text yields no words and no spans. Duplicate rows each get the same result.
    """
    if gram_words < 2:
        raise ValueError("gram_words must be at least 2")
    matches = _match_template_kgrams(
        _extract_kgrams(select_texts(docs), gram_words),
        docs.sparkSession,
        templates,
        gram_words,
    )
    diagonals = aggregate(
        derive_columns(matches, diagonal="position - template_position"),
        [*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal"],
        votes="collect_set(struct(position, template_position))",
        rows="count_if(position < 0)",
    )
    bands = _merge_adjacent_diagonals(diagonals.repartition(*DOCUMENT_KEY), max_drift)
    bands = derive_columns(
        bands, min_score=f"if(verbatim, 1, {literal(float(min_score))})"
    )
    span_expr = "struct(start_word, end_word, template, label, score)"
    doc_spans = aggregate(
        _score_bands(bands, gram_words),
        _DOCUMENT_COLUMNS,
        spans=f"sort_array(collect_list({span_expr}) FILTER (WHERE score >= min_score))",
        rows="sum(rows)",
    )
    return repeat_rows_distributed(doc_spans, "rows", DOCUMENT_KEY).select(
        "doc_id", "n_words", "spans"
    )


def _extract_kgrams(texts: DataFrame, gram_words: int) -> DataFrame:
    """Extract the ``gram`` starting at each ``position``, null-padded at the end of the text.

    A sentinel row at position -1 keeps each text in the result even if it has no matches.
    """
    words_expr = split_words(ascii_lower("text"), SEPARATOR_PATTERN)
    padded = derive_columns(texts, words=f"array_prepend({words_expr}, '')").drop(
        "text"
    )
    slices = ", ".join(
        f"slice(words, {start + 1}, size(words))" for start in range(gram_words)
    )
    kgrams = derive_columns(padded, n_words="size(words) - 1L").selectExpr(
        "* EXCEPT (words)",
        f"posexplode_outer(arrays_zip({slices})) AS (position, gram)",
    )
    return derive_columns(kgrams, position="position - 1L")


def _match_template_kgrams(
    kgrams: DataFrame,
    spark: SparkSession,
    templates: Sequence[Template],
    gram_words: int,
) -> DataFrame:
    """Join each k-gram to the template positions where it occurs.

    The join key is the hash of the first two words, followed by a comparison of all k words. This
    handles templates shorter than k words in the same pass and rules out hash collisions.
    """
    schema = "template string, label string, text string, verbatim boolean"
    template_index = (
        _extract_kgrams(create_dimension_table(spark, templates, schema), gram_words)
        .filter(
            f"n_words > 1 AND position BETWEEN 0 AND greatest(n_words - {gram_words}, 0)"
        )
        .toDF(*_TEMPLATE_COLUMNS, "template_position", "wanted")
    )
    join_conditions = [
        "xxhash64(gram.`0`, gram.`1`) = xxhash64(wanted.`0`, wanted.`1`)"
    ] + [
        f"(wanted.`{i}` IS NULL OR wanted.`{i}` = gram.`{i}`)"
        for i in range(gram_words)
    ]
    # Safe to broadcast: one row per template word, and the templates already fit in driver memory.
    joined = kgrams.join(
        broadcast(template_index), expr(" AND ".join(join_conditions)), "left"
    )
    return joined.filter("position < 0 OR template IS NOT NULL")


def _merge_adjacent_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge consecutive diagonals at most ``max_drift`` apart into bands, combining their votes."""
    window = f"PARTITION BY {', '.join(DOCUMENT_KEY)}, template ORDER BY diagonal"
    is_adjacent = (
        f"diagonal - lag(diagonal) OVER ({window}) <= if(verbatim, 0, {max_drift})"
    )
    with_band_starts = derive_columns(
        diagonals, opens_band=f"({is_adjacent}) IS NOT TRUE"
    )
    return aggregate(
        derive_columns(with_band_starts, band=f"count_if(opens_band) OVER ({window})"),
        [*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band"],
        votes="sort_array(flatten(collect_list(votes)))",
        rows="sum(rows)",
    )


def _score_bands(bands: DataFrame, gram_words: int) -> DataFrame:
    """Score each band by its best chain of votes with increasing document and template positions.

    Counting votes alone would also match reordered template clauses. Chains too long to reach
    ``min_score`` are pruned, so the cost is linear in the number of votes per band.
    """
    width = f"least({gram_words}L, template_words)"
    step = "least(vote.position - chain.position, vote.template_position - chain.template_position)"
    make_chain = "struct({} AS aligned, {} AS start, vote.position, vote.template_position)".format
    can_extend = (
        f"(vote.position + {width} - chain.start) * min_score <= template_words"
    )
    candidates = f"filter(chains, chain -> {can_extend})"
    extended = (
        f"transform(filter({candidates}, chain -> {step} > 0), "
        f"chain -> {make_chain(f'chain.aligned + least({step}, {width})', 'chain.start')})"
    )
    best_ending_here = (
        f"array_max(array_append({extended}, {make_chain(width, 'vote.position')}))"
    )
    chain_type = (
        "struct<aligned long, start long, position long, template_position long>"
    )
    best_chain = (
        f"aggregate(votes, CAST(array() AS array<{chain_type}>), "
        f"(chains, vote) -> concat({candidates}, array(array_max(chains), {best_ending_here})), "
        "chains -> array_max(chains))"
    )
    max_aligned = f"size(array_distinct(votes.template_position)) * {width}"
    with_best_chain = derive_columns(
        bands,
        best=f"if({max_aligned} >= min_score * template_words, {best_chain}, NULL)",
    )
    spans = derive_columns(
        with_best_chain, start_word="best.start", end_word=f"best.position + {width}"
    )
    return derive_columns(
        spans, score="best.aligned / greatest(template_words, end_word - start_word)"
    )
