"""Document toxicity scoring based on the clauses matched by a weighted finite-state grammar.

Labelled documents are used to learn additional insults and to calibrate how much matched weight
makes a document toxic. Scoring is then a single SQL projection.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row

from fleetfold.functions.sql import case_when, literal, is_in
from fleetfold.llm.abuse_grammar import ALPHABET, GRAMMAR, Kind
from fleetfold.llm.abuse_words import LEXICONS, PAUSE_PUNCTUATION, QUOTES, Lexicon
from fleetfold.llm.corpus import pack_documents, get_labelled_texts, unpack_documents
from fleetfold.llm.expressions import let, sigmoid
from fleetfold.llm.logistic import refit_logistic
from fleetfold.llm.transducers import path_weight
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, add_pushdown_barrier
from fleetfold.operators.joins import join_key_attributes
from fleetfold.workspace import materialize, release_tables

LETTER = r"[\p{L}\p{M}\p{N}]"
WORD = rf"{LETTER}++(?:'{LETTER}++)?"
TOKEN = rf"{WORD}|[{''.join(PAUSE_PUNCTUATION + QUOTES)}]"
QUOTATION = r'"[^"\n]*+"|“[^“”\n]*+”|„[^„“\n]*+“|«[^«»\n]*+»'
# A clause ends at a line break, or at terminal punctuation outside a quotation.
CLAUSE = rf'(?:[^.!?;\n"“„«]++|{QUOTATION}|["“„«])++'

STEM_LENGTHS = (4, 5, 6, 7)
# A learned insult must occur in this many toxic texts and be this many times rarer in clean ones.
MIN_TOXIC_TEXTS, MIN_LIFT = 3, 20
# Log-likelihood ratio threshold, rarely reached by chance even among a million terms.
MIN_SURPRISAL = 14
# A toxic text with this many known insults is covered: no more are needed to explain its label.
MIN_INSULTS_TO_COVER = 2
# Distinct contexts grow more slowly than text counts, so a term with this many counts as
# widespread regardless of corpus size.
WIDESPREAD_MIN_CONTEXTS = 5_000


@dataclass(frozen=True)
class ToxicityModel:
    """Per-language lexicons, additional insults and stems, and scoring coefficients.

    The score uses the higher of two log-odds. ``coefficients`` apply to an intercept, the log of
    the matched weight, and the log of the matched weight per thousand characters.
    ``clause_coefficients`` apply to an intercept and the log of the maximum clause weight, so
    surrounding clean text cannot dilute a threat. With the defaults, a single untargeted insult in
    a paragraph passes, while a targeted insult or multiple insults are flagged.
    """

    lexicons: Sequence[Lexicon] = LEXICONS
    insults: Sequence[str] = ()
    insult_stems: Sequence[str] = ()
    coefficients: Sequence[float] = (-4.5, 4.5, 0.3)
    clause_coefficients: Sequence[float] = (-7.0, 6.0)

    def words(self, kind: Kind) -> list[str]:
        """Return the sorted, distinct words of the given kind across all lexicons."""
        return sorted(
            {word for lexicon in self.lexicons for word in lexicon.get(kind, ())}
        )

    def matched_clauses(self, text: str) -> str:
        """Build SQL for the array of (lowercased clause, weight) structs with positive weight."""
        tokens = f"regexp_extract_all(_clause, {literal(TOKEN)}, 0)"
        weight = path_weight(
            GRAMMAR, ALPHABET, let("_tokens", tokens, self._kinds("_tokens"))
        )
        weighted_clause = f"struct(trim(_clause) AS clause, {weight} AS weight)"
        # Clauses never span lines, so only candidate lines need to be split into clauses.
        lines = self._suspects(rf"split({_normalize_text(text)}, '\n')")
        clauses = (
            rf"regexp_extract_all(array_join({lines}, '\n'), {literal(CLAUSE)}, 0)"
        )
        matches = f"transform({self._suspects(clauses)}, _clause -> {weighted_clause})"
        return f"filter({matches}, _match -> _match.weight > 0)"

    def _suspects(self, texts: str) -> str:
        """Build SQL to keep texts with an insult, or a harm verb and a target.

        All other texts have zero weight.
        """
        stems = (f"{stem}*" for stem in self.insult_stems)
        insults = [*self.words(Kind.INSULT), *self.insults, *stems]
        has_abuse, has_insult, has_target = (
            f"_text RLIKE {literal(_build_trie_pattern(terms))}"
            for terms in (
                [*insults, *self.words(Kind.HARM)],
                insults,
                self.words(Kind.TARGET),
            )
        )
        return (
            f"filter({texts}, _text -> {has_abuse} AND ({has_target} OR {has_insult}))"
        )

    def _kinds(self, tokens: str) -> str:
        """Build SQL to classify tokens using the lexicon with the most matches (first on ties)."""
        learned_conditions = [is_in("_token", map(literal, self.insults))]
        for length, stems in groupby(sorted(self.insult_stems, key=len), len):
            learned_conditions.append(
                is_in(f"substr(_token, 1, {length})", map(literal, stems))
            )

        def classify_tokens(lexicon: Lexicon) -> str:
            cases = [
                (is_in("_token", map(literal, lexicon[kind])), int(kind))
                for kind in lexicon
            ]
            return f"transform({tokens}, _token -> {case_when(cases)})"

        kinds_by_lexicon = f"array({', '.join(map(classify_tokens, self.lexicons))})"
        rank_expr = "struct(size(array_compact(_kinds)) AS known, -_number AS rank, _kinds AS kinds)"
        best_kinds = f"array_max(transform({kinds_by_lexicon}, (_kinds, _number) -> {rank_expr})).kinds"
        fallback = f"if({' OR '.join(learned_conditions)}, {Kind.INSULT.value}, {Kind.OTHER.value})"
        return f"zip_with({tokens}, {best_kinds}, (_token, _kind) -> coalesce(_kind, {fallback}))"


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the ``toxic_clauses`` that contributed to it.

    Null or empty texts have no clauses and score the same as clean texts.
    """
    scored_df = _add_scores(pack_documents(docs), model)
    return unpack_documents(
        scored_df, {"toxicity": "toxicity", "toxic_clauses": "clauses"}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows with toxicity below the threshold, including null and empty texts."""
    return unpack_documents(
        add_pushdown_barrier(
            _add_scores(pack_documents(docs), model), "toxicity"
        ).filter(f"toxicity < {threshold}")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base: ToxicityModel = ToxicityModel(),
    max_rows: int | None = None,
) -> ToxicityModel:
    """Extend a model using documents labelled 1 (toxic) or 0, limited to ``max_rows`` if given.

    Every word or stem that is rare in clean texts is a candidate insult. The base model is returned
    unchanged unless both classes are present.
    """
    texts_df = materialize(get_labelled_texts(docs, labels, max_rows))
    chars_by_label = dict(
        aggregate(texts_df, ["label"], size="sum(length(text))").collect()
    )
    if len(chars_by_label) < 2:
        release_tables(texts_df)
        return base
    terms = _learn_insults(
        texts_df,
        base,
        odds=(chars_by_label.get(1, 0) + 1) / (chars_by_label.get(0, 0) + 1),
    )
    insults = [*base.insults, *(term for term in terms if term[-1] != "*")]
    stems = [*base.insult_stems, *(term[:-1] for term in terms if term[-1] == "*")]
    model = replace(base, insults=insults, insult_stems=stems)

    coefficients = refit_logistic(
        _add_scores(texts_df, model), np.array(base.coefficients), ridge=0.1
    )
    release_tables(texts_df)
    return replace(model, coefficients=coefficients.tolist())


def _normalize_text(text: str) -> str:
    return f"""replace(lower({text}), '’', "'")"""


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a trie-structured regex matching any of the given words and stems (ending in ``*``)."""

    def build_subpattern(suffixes: Sequence[str]) -> str:
        terminals = {"": "(?![a-z])", "*": ""}
        branches = []
        for char, group in groupby(suffixes, lambda suffix: suffix[:1]):
            tails = [suffix[1:] for suffix in group]
            branches.append(
                terminals[char]
                if char in terminals
                else re.escape(char) + build_subpattern(tails)
            )
        return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"

    return f"(?:^|[^a-z]){build_subpattern(sorted(terms))}" if terms else "(?!)"


def _add_scores(df: DataFrame, model: ToxicityModel) -> DataFrame:
    matched_df = derive_columns(df, clauses=model.matched_clauses("text"))
    weighted_df = derive_columns(
        matched_df, weight="aggregate(clauses.weight, 0D, (total, one) -> total + one)"
    )
    features = (
        "array(1D, log1p(weight), log1p(1000 * weight / greatest(length(text), 1)))"
    )
    clause_features = "array(1D, log1p(coalesce(array_max(clauses.weight), 0)))"
    log_odds = (
        f"greatest({_linear_combination(model.coefficients, 'features')}, "
        f"{_linear_combination(model.clause_coefficients, clause_features)})"
    )
    return derive_columns(
        derive_columns(weighted_df, features=features), toxicity=sigmoid(log_odds)
    )


def _linear_combination(coefficients: Sequence[float], features: str) -> str:
    return " + ".join(
        f"{literal(float(coefficient))} * {features}[{position}]"
        for position, coefficient in enumerate(coefficients)
    )


def _learn_insults(texts_df: DataFrame, base: ToxicityModel, odds: float) -> list[str]:
    """Select candidates that are widespread or cover toxic texts that no earlier term covers.

    By frequency alone, rare words in a toxic text with many near-duplicates also look like insults.
    They are rejected because the real insults cover that text first, and a duplicated word has few
    distinct contexts. ``odds`` is the ratio of total toxic to total clean text length.
    """
    known_insults = {*base.words(Kind.INSULT), *base.insults}
    terms_df = materialize(_prefilter_terms(texts_df, known_insults, odds))
    occurrences_df = materialize(
        join_key_attributes(
            _toxic_occurrences(texts_df, known_insults), terms_df, ["term"], "left_semi"
        )
    )
    candidates_df = materialize(_find_candidate_terms(terms_df, occurrences_df, odds))
    term_counts_df = aggregate(occurrences_df, ["term", "text"], uses="count(*)")
    ranked_df = materialize(
        join_key_attributes(
            term_counts_df, candidates_df.select("term", "rank"), ["term"], "inner"
        )
    )
    candidates = sorted(candidates_df.collect(), key=lambda candidate: candidate.rank)
    # This converges: a decision depends only on earlier ones, so each pass finalizes at least one.
    previous = None
    selected = _select_terms(candidates, {})
    while selected != previous:
        previous = selected
        selected = _select_terms(
            candidates, _count_uncovered_texts(ranked_df, known_insults | selected)
        )
    release_tables(terms_df, occurrences_df, candidates_df, ranked_df)
    return sorted(selected)


def _select_terms(
    candidates: Sequence[Row], uncovered_counts: Mapping[str, int]
) -> set[str]:
    """Select new terms with enough support, skipping any that overlap an earlier selection."""
    selected, selected_prefixes = set(), set()
    for term, n_texts, n_contexts, is_known, _ in candidates:
        support = max(n_contexts, uncovered_counts.get(term, 0))
        is_eligible = not is_known and (
            2 * support >= n_texts or n_contexts >= WIDESPREAD_MIN_CONTEXTS
        )
        stems = {f"{term[:length]}*" for length in STEM_LENGTHS}
        if is_eligible and term not in selected_prefixes and selected.isdisjoint(stems):
            selected.add(term)
            selected_prefixes |= stems
    return selected


def _count_uncovered_texts(ranked_df: DataFrame, insults: set[str]) -> dict[str, int]:
    """Count the texts per term that are not covered by insults with a lower ``rank``."""
    window = "PARTITION BY text ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_insult_count = f"sum(if({_is_in('term', insults)}, uses, 0)) OVER ({window})"
    coverage_df = derive_columns(
        ranked_df, explained=f"coalesce({prior_insult_count}, 0)"
    )
    uncovered_df = coverage_df.filter(f"explained < {MIN_INSULTS_TO_COVER}")
    return dict(aggregate(uncovered_df, ["term"], texts="count(*)").collect())


def _find_candidate_terms(
    terms_df: DataFrame, occurrences_df: DataFrame, odds: float
) -> DataFrame:
    """Return known insults, plus the words and stems (ending in ``*``) that indicate toxic texts.

    For each ``term``, ``texts`` counts its toxic texts and ``contexts`` counts its distinct
    preceding or following words there, whichever is fewer. Text boundaries count as neighbours, so
    every term has a context. ``rank`` orders known terms first, then by descending surprisal.
    """
    term_stats_df = aggregate(
        occurrences_df,
        ["term"],
        texts="count(DISTINCT text)",
        contexts="least(count(DISTINCT before), count(DISTINCT after))",
    ).filter(f"texts >= {MIN_TOXIC_TEXTS}")
    toxic_terms_df = _filter_toxic_terms(
        join_key_attributes(term_stats_df, terms_df, ["term"], "inner"), odds
    )
    rank_expr = "struct(NOT is_known, -surprise, -length(term), term) AS rank"
    return toxic_terms_df.selectExpr("term", "texts", "contexts", "is_known", rank_expr)


def _prefilter_terms(
    texts_df: DataFrame, known_insults: set[str], odds: float
) -> DataFrame:
    """Prefilter terms, using toxic occurrence counts as an upper bound on distinct contexts.

    This drops no true candidates and avoids shuffling the neighbours of nearly all words.
    """
    count_label = "count_if(label = {})".format
    word_counts_df = aggregate(
        _word_occurrences(texts_df),
        ["word"],
        toxic=count_label(1),
        clean=count_label(0),
    )
    agg_exprs = {"contexts": "sum(toxic)", "clean": "sum(clean)"}
    terms_df = aggregate(
        _explode_terms(word_counts_df, known_insults), ["term"], **agg_exprs
    )
    frequent_df = derive_columns(
        terms_df.filter(f"contexts >= {MIN_TOXIC_TEXTS}"),
        is_known=_is_in("term", known_insults),
    )
    return _filter_toxic_terms(frequent_df, odds).select("term", "clean", "is_known")


def _filter_toxic_terms(terms_df: DataFrame, odds: float) -> DataFrame:
    """Keep known terms and those with far more toxic ``contexts`` than ``clean`` counts predict."""
    ratio = literal(odds)
    expected_clean = f"(contexts + clean) / (1 + {ratio})"
    log_likelihood_ratio = (
        f"contexts * ln(contexts / ({ratio} * {expected_clean})) "
        f"+ if(clean = 0, 0, clean * ln(clean / ({expected_clean})))"
    )
    is_toxic = (
        f"contexts >= {MIN_LIFT} * {ratio} * clean AND surprise >= {MIN_SURPRISAL}"
    )
    return derive_columns(terms_df, surprise=log_likelihood_ratio).filter(
        f"is_known OR {is_toxic}"
    )


def _toxic_occurrences(texts_df: DataFrame, known_insults: set[str]) -> DataFrame:
    occurrences_df = _explode_terms(
        _word_occurrences(texts_df.filter("label = 1")), known_insults
    )
    return occurrences_df.select("term", "text", "before", "after")


def _word_occurrences(texts_df: DataFrame) -> DataFrame:
    """Return each ``word`` with its neighbours and ``text`` hash, skipping consecutive repeats."""
    tokenized_df = derive_columns(
        texts_df,
        words=f"regexp_extract_all({_normalize_text('text')}, {literal(WORD)}, 0)",
    )
    next_words = "slice(array_append(words, ''), 2, size(words))"
    neighbours = f"arrays_zip(words, array_prepend(words, ''), {next_words})"
    words_df = derive_columns(tokenized_df, text="xxhash64(text)").selectExpr(
        "text", "label", f"inline({neighbours}) AS (word, before, after)"
    )
    return words_df.filter("word != before")


def _explode_terms(words_df: DataFrame, known_insults: set[str]) -> DataFrame:
    """Explode each ``word`` into ``term`` rows: the word, plus its stems if not a known insult."""
    stems = [
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LENGTHS
    ]
    terms = f"if({_is_in('word', known_insults)}, array(word), array(word, {', '.join(stems)}))"
    return words_df.selectExpr("*", f"explode({terms}) AS term").filter(
        "term IS NOT NULL"
    )


def _is_in(column: str, terms: set[str]) -> str:
    return is_in(column, [literal(term) for term in sorted(terms)])
