"""Compute per-document sampling rates so that the token mix matches target weights.

A document's tokens count towards each domain in proportion to its posterior for that domain, and
fully towards its own source. With ``A`` as these token counts, the rates ``r`` minimise the squared
error between ``A r`` and the target totals, subject to ``0 <= r <= max_rate``.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from fleetfold.functions.sql import literal
from fleetfold.llm.corpus import (
    pack_documents,
    repeat_rows,
    row_hash,
    repeat_rows_distributed,
    unpack_documents,
)
from fleetfold.llm.domains import DomainClassifier
from fleetfold.llm.expressions import constant_array, let, uniform
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import (
    derive_columns,
    require_columns,
    add_pushdown_barrier,
    union_by_name,
)
from fleetfold.operators.joins import join_key_attributes
from fleetfold.workspace import materialize, release_tables

log = logging.getLogger(__name__)

# Used to estimate token counts without a tokenizer.
BYTES_PER_TOKEN = 4
# The smallest domains or sources are negligible up to this combined share of the tokens.
NEGLIGIBLE_THRESHOLD = 0.01
# Sources are binned by log(tokens / weight), rounded to this many decimal places.
SCARCITY_DECIMALS = 4
# Rows with the same id, text and source form one member of the mix and share a rate.
MEMBER_KEY = ("doc_id", "member_key")

Steps = Sequence[Sequence[float]]


class MixTargets(NamedTuple):
    """Target weights and limits for the data mix.

    ``domains`` and ``sources`` map names to weights; unlisted names get weight 0. If a mapping is
    omitted, its weights default to the current token shares raised to ``exponent``, which upsamples
    small groups as far as ``max_rate`` allows. Each source gets its own weight, regardless of the
    number of sources.

    Without a ``tokens`` budget, the mix is the largest in which every domain and source can supply
    its share within ``max_rate``, capped at the corpus size. With default weights, negligible
    groups do not limit the budget and contribute as many tokens as they can.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str, float] | None = None
    tokens: float | None = None
    max_rate: float = 4.0
    exponent: float = 0.7


class _Demand(NamedTuple):
    """The ``weights`` and token capacities (``most``) of a set of groups (domains or sources).

    If ``is_elastic`` is set, any shortfall from groups at capacity is redistributed to the others.
    """

    weights: np.ndarray
    most: np.ndarray
    is_elastic: bool

    def largest_budget(self) -> float:
        """Return the budget at which the first non-negligible group reaches capacity."""
        weights, capacity = self._scarcest_first()
        negligible_tokens = (
            NEGLIGIBLE_THRESHOLD * capacity.sum() if self.is_elastic else 0
        )
        bottleneck = np.searchsorted(capacity.cumsum(), negligible_tokens, side="right")
        return np.minimum(
            capacity, weights * capacity[bottleneck] / weights[bottleneck]
        ).sum()

    def tokens_per_weight(self, budget: float) -> float:
        """Return the tokens allocated per unit of weight to groups with enough capacity."""
        weights, capacity = self._scarcest_first()
        levels = (budget - (capacity.cumsum() - capacity)) / weights[::-1].cumsum()[
            ::-1
        ]
        return float(levels.max() if self.is_elastic else levels[0])

    def wanted_tokens(self, budget: float) -> np.ndarray:
        """Allocate the budget across the non-empty groups."""
        target_tokens = self.tokens_per_weight(budget) * self.weights * (self.most > 0)
        return (
            np.minimum(target_tokens, self.most) if self.is_elastic else target_tokens
        )

    def _scarcest_first(self) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights * (self.most > 0)
        if not (np.isfinite(weights).all() and weights.min() >= 0 and weights.any()):
            raise ValueError(
                "Weights must not be negative, and one with documents must be positive"
            )
        weights, capacity = weights[weights > 0], self.most[weights > 0]
        order = np.argsort(capacity / weights)
        return weights[order], capacity[order]


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> DataFrame:
    """Add each row's ``n_tokens``, domain ``posteriors``, ``rate`` and sampled ``copies`` count.

    Fitting stops once every domain and source is within ``tolerance`` of its target, as a fraction
    of the budget. Infeasible targets are approximated for up to ``max_steps`` steps and a warning
    is logged. ``copies`` is the rate stochastically rounded using a hash of the row, so its
    expected value equals the rate.

    Null or empty text counts as one token with the classifier's priors, and all null sources count
    as one source. Duplicate rows count separately and share a rate, but are sampled independently.
    """
    parts = _assign_rates_and_copies(
        docs, classifier, targets, seed, tolerance, max_steps
    )
    domain_names = constant_array(
        [str(domain) for domain in classifier.domains], "array<string>"
    )
    posteriors = f"map_from_arrays({domain_names}, posteriors)"
    new_columns = {
        "n_tokens": "n_tokens",
        "posteriors": posteriors,
        "rate": "rate",
        "copies": "copies",
    }
    return union_by_name(*(unpack_documents(part, new_columns) for part in parts))


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> DataFrame:
    """Resample the documents using the ``copies`` counts from ``compute_mixing_rates``."""
    parts = _assign_rates_and_copies(
        docs, classifier, targets, seed, tolerance, max_steps
    )
    return union_by_name(
        *(unpack_documents(repeat_rows(part, "copies")) for part in parts)
    )


def _assign_rates_and_copies(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    seed: int,
    tolerance: float,
    max_steps: int,
) -> list[DataFrame]:
    """Return packed DataFrames with rates and copies: unique rows first, then any duplicates."""
    packed = pack_documents(require_columns(docs, ["source"], "the documents"))
    packed = derive_columns(packed, source="string(document.source)")
    packed = derive_columns(
        packed, member_key="xxhash64(text_key, source IS NULL, source)"
    )
    classified = classifier.with_posteriors(packed).selectExpr(
        *MEMBER_KEY,
        "source",
        f"octet_length(text) DIV {BYTES_PER_TOKEN} + 1 AS n_tokens",
        "posteriors",
    )
    members = materialize(aggregate(classified, classified.columns, repeats="count(*)"))
    rates = _fit_rates(members, classifier.domains, targets, tolerance, max_steps)
    rates = rates.select(*MEMBER_KEY, "n_tokens", "posteriors", "rate", "repeats")

    def join_documents(condition: str) -> DataFrame:
        documents = packed.select(*MEMBER_KEY, "document")
        return join_key_attributes(
            documents, rates.filter(condition), MEMBER_KEY, "inner", null_safe=True
        )

    parts = [derive_columns(join_documents("repeats = 1"), row_key="0L", copy_no="0L")]
    if not members.filter("repeats > 1").isEmpty():
        # Identical rows have no unique key, so group them and number the copies when re-expanding.
        duplicates = derive_columns(
            join_documents("repeats > 1"), row_key=row_hash(packed)
        )
        measures = {"equals": "count(*)", "document": "first(document)"}
        deduplicated = aggregate(duplicates, [*rates.columns, "row_key"], **measures)
        parts.append(repeat_rows_distributed(deduplicated, "equals", ["row_key"]))
    random_value = uniform(f"xxhash64({seed}L, doc_id, member_key, row_key, copy_no)")
    copies = f"floor(rate) + int({random_value} < rate - floor(rate))"
    return [derive_columns(part, copies=copies).drop("copy_no") for part in parts]


def _fit_rates(
    members: DataFrame,
    domains: Sequence[str],
    targets: MixTargets,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Fit ``rate`` by accelerated projected gradient descent from 0, with one aggregation per step.

    A row's gradient is a per-source offset (from ``lifts``) plus, for each domain, a coefficient
    times the difference between the row's posterior and its source's mean. A step consists of just
    these coefficients, so per-row rates are never stored. Residuals are whitened by the Gram matrix
    of the memberships, which makes a step size of 1 stable, and exact while no rate hits a bound.
    """
    sources = materialize(_compute_source_supply(members, targets))
    supply, whitening = _build_domain_system(members, sources, len(domains))
    if not supply.any():
        return derive_columns(members, rate="0D")
    domain_demand = _compute_domain_demand(domains, supply, targets)
    source_demand = _compute_source_demand(sources, targets)
    budget = targets.tokens or min(
        supply.sum(), domain_demand.largest_budget(), source_demand.largest_budget()
    )
    target_tokens = domain_demand.wanted_tokens(budget)
    source_target = f"weight * {literal(source_demand.tokens_per_weight(budget))}"
    if source_demand.is_elastic:
        source_target = (
            f"least({source_target}, tokens * {literal(float(targets.max_rate))})"
        )
    initial_fit = (
        f"tokens, blend, {source_target} AS wanted, array_repeat(0D, 0) AS lifts"
    )

    evaluate = partial(_aggregate_token_totals, members, len(domains), targets.max_rate)
    steps = []
    state = evaluate(
        sources.selectExpr("source", f"struct({initial_fit}) AS fit"), steps
    )
    while state.miss(target_tokens) > tolerance * budget and len(steps) < max_steps:
        # Round away floating-point noise from Spark's nondeterministic summation order.
        steps.append(
            (whitening @ (target_tokens - state.once_lifted)).round(9).tolist()
        )
        prev_state = state
        state = evaluate(state.lifted(), steps)
        release_tables(prev_state.totals)
        if state.distance(prev_state) < tolerance * budget / max_steps:
            break
    if (max_error := state.miss(target_tokens)) > tolerance * budget:
        log.warning(
            "The mix misses a target by %.2f%% of its tokens", 100 * max_error / budget
        )
    return _apply_gradient_steps(
        members, state.totals.filter("domain IS NULL"), steps, targets.max_rate
    )


class _State(NamedTuple):
    """Optimizer state at one gradient descent iteration.

    ``totals`` is materialized with one row per source and one per domain. ``given`` holds the
    current tokens per domain, and ``once_lifted`` the tokens each domain would get if every source
    met its target. ``source_miss`` is the largest absolute error across sources.
    """

    totals: DataFrame
    given: np.ndarray
    once_lifted: np.ndarray
    source_miss: float

    def miss(self, target_tokens: np.ndarray) -> float:
        """Return the largest absolute error of any domain or source, in tokens."""
        return max(np.abs(target_tokens - self.given).max(), self.source_miss)

    def distance(self, other: "_State") -> float:
        """Return the largest change in domain totals or source error from ``other``, in tokens."""
        return np.abs(
            [*(self.given - other.given), self.source_miss - other.source_miss]
        ).max()

    def lifted(self) -> DataFrame:
        """Return the sources, appending to ``lifts`` the rate offset that meets each target."""
        lifts = "array_append(fit.lifts, round((fit.wanted - given) / fit.tokens, 9)) AS lifts"
        fit = f"struct(fit.tokens, fit.blend, fit.wanted, {lifts}) AS fit"
        return self.totals.filter("domain IS NULL").selectExpr("source", fit)


def _aggregate_token_totals(
    members: DataFrame,
    n_domains: int,
    max_rate: float,
    sources: DataFrame,
    steps: Steps,
) -> _State:
    """Sum tokens at the current rates. Steps are passed as data, so the code is compiled once."""
    rates = add_pushdown_barrier(
        _apply_gradient_steps(members, sources, steps, max_rate), "rate"
    )
    is_source_row = "domain = size(posteriors)"
    entries = rates.selectExpr(
        "*", "explode(sequence(0, size(posteriors))) AS domain"
    ).selectExpr(
        f"if({is_source_row}, source, NULL) AS source",
        f"if({is_source_row}, fit, NULL) AS fit",
        f"if({is_source_row}, NULL, domain) AS domain",
        "repeats * n_tokens * rate * coalesce(get(posteriors, domain), 1) AS given",
        "repeats * n_tokens * (fit.wanted / fit.tokens - rate) * get(fit.blend, domain) AS owed",
    )
    keys = ["source", "fit", "domain"]
    totals = materialize(aggregate(entries, keys, given="sum(given)", owed="sum(owed)"))
    errors = totals.selectExpr(
        "domain", "given", "owed", "abs(fit.wanted - given) AS gap"
    )
    *domain_rows, worst_source = errors.orderBy(
        asc_nulls_last("domain"), desc("gap")
    ).take(n_domains + 1)
    domain_tokens, corrections = np.array(
        [(row.given, row.owed) for row in domain_rows]
    ).T
    return _State(totals, domain_tokens, domain_tokens + corrections, worst_source.gap)


def _apply_gradient_steps(
    members: DataFrame, sources: DataFrame, steps: Steps, max_rate: float
) -> DataFrame:
    """Replay the gradient steps for each row, clipping ``rate`` to its bounds after every step.

    Step k applies Nesterov momentum by adding (k - 1) / (k + 2) times the last update.
    """
    products = "zip_with(_excess, _step, (_share, _length) -> _share * _length)"
    gradient = f"aggregate({products}, _lift, (_sum, _one) -> _sum + _one)"
    steps_array = constant_array(steps, "array<array<double>>")
    gradients = let(
        "_excess",
        "zip_with(posteriors, fit.blend, (_own, _usual) -> _own - _usual)",
        f"zip_with(_steps, fit.lifts, (_step, _lift) -> {gradient})",
    )
    updated = "(_at.rate + _gradient)"
    momentum = f"greatest(_at.step - 1, 0) / (_at.step + 2) * ({updated} - _at.aim)"
    projected = (
        f"greatest(0D, least({literal(float(max_rate))}, {updated} + {momentum}))"
    )
    rate_expr = f"""aggregate({let("_steps", steps_array, gradients)},
        struct(0 AS step, 0D AS aim, 0D AS rate),
        (_at, _gradient) -> struct(_at.step + 1 AS step, {updated} AS aim, {projected} AS rate)).rate"""
    joined = join_key_attributes(
        members, sources.select("source", "fit"), ["source"], null_safe=True
    )
    return derive_columns(joined, rate=rate_expr)


def _compute_source_supply(members: DataFrame, targets: MixTargets) -> DataFrame:
    """Compute each source's ``tokens``, domain distribution (``blend``) and ``weight``."""
    shares = members.selectExpr("*", "posexplode(posteriors) AS (domain, share)")
    tokens = "repeats * n_tokens"
    sources = aggregate(
        aggregate(
            shares,
            ["source", "domain"],
            n=f"sum({tokens})",
            mass=f"sum({tokens} * share)",
        ),
        ["source"],
        tokens="max(n)",
        blend="sort_array(collect_list(struct(domain, mass / n AS share))).share",
    )
    if targets.sources is None:
        return derive_columns(
            sources, weight=f"pow(tokens, {literal(float(targets.exponent))})"
        )
    records = [
        {"source": name, "weight": float(value)}
        for name, value in targets.sources.items()
    ]
    weights = members.sparkSession.range(1).selectExpr(
        f"inline({constant_array(records, 'array<struct<source: string, weight: double>>')})"
    )
    sources = join_key_attributes(sources, weights, ["source"], null_safe=True)
    return derive_columns(sources, weight="coalesce(weight, 0D)")


def _build_domain_system(
    members: DataFrame, sources: DataFrame, n_domains: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens per domain and the pseudo-inverse of the within-source Gram matrix."""
    vectors = union_by_name(
        members.selectExpr("repeats * n_tokens AS mass", "posteriors AS shares"),
        sources.selectExpr("-tokens AS mass", "blend AS shares"),
    )
    pairs = vectors.selectExpr("*", "posexplode(shares) AS (row, one)").selectExpr(
        "mass", "row", "one", "posexplode(slice(shares, 1, row + 1)) AS (column, other)"
    )
    sums = {
        "within": "sum(mass * one * other)",
        "tokens": "sum(greatest(mass, 0) * one)",
    }
    supply = np.zeros(n_domains)
    gram = np.zeros((n_domains, n_domains))
    for row, column, gram_entry, tokens in aggregate(
        pairs, ["row", "column"], **sums
    ).collect():
        supply[row], gram[row, column] = tokens, gram_entry
    eigenvalues, vectors = np.linalg.eigh(gram, UPLO="L")
    # If the source fully determines the domain, the matrix contains only rounding error.
    is_nonzero = eigenvalues > 1e-9 * supply.sum()
    return (
        supply,
        (vectors[:, is_nonzero] / eigenvalues[is_nonzero]) @ vectors[:, is_nonzero].T,
    )


def _compute_domain_demand(
    domains: Sequence[str], supply: np.ndarray, targets: MixTargets
) -> _Demand:
    capacity = targets.max_rate * supply
    if targets.domains is None:
        return _Demand(supply**targets.exponent, capacity, is_elastic=True)
    weights = np.array([targets.domains.get(name, 0.0) for name in domains])
    return _Demand(weights, capacity, is_elastic=False)


def _compute_source_demand(sources: DataFrame, targets: MixTargets) -> _Demand:
    """Compute source demand from a log-scale histogram of tokens per unit of weight.

    Sources in the same bin reach capacity together, so only the bin totals are collected. The
    histogram's size does not depend on the number of sources.
    """
    scarcity = f"round(ln(tokens / abs(weight)), {SCARCITY_DECIMALS})"
    binned = derive_columns(
        sources.filter("weight != 0"), scarcity=scarcity, sign="sign(weight)"
    )
    bins = aggregate(
        binned, ["scarcity", "sign"], weight="sum(weight)", tokens="sum(tokens)"
    )
    weights, tokens = np.array(
        [(0, 0), *bins.select("weight", "tokens").collect()], float
    ).T
    return _Demand(weights, targets.max_rate * tokens, targets.sources is None)
