"""Record linkage for server list and inventory rows that share neither name nor serial number.

Candidate pairs are generated from the rows not matched by name, without using serial numbers.
Pairs in which both rows have a serial number provide labels for a logistic regression on name,
model, size and date features. The model then scores the pairs that serial numbers leave
unresolved.

A pair's competing candidates (``rivals``) are the other inventory rows that match the server on
the same fields and were created at least as soon after its first record. A server has only one
true match, so a pair with many competitors cannot be more likely right than wrong. Competitors are
counted from daily running totals, and only pairs with few of them are generated, which keeps the
cost linear in the number of rows.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from fleetfold.functions.numbers import sum_or_zero
from fleetfold.functions.sql import literal
from fleetfold.functions.text import normalize_or_null, short_name
from fleetfold.models import held_out
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.similarity import one_edit_pairs
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.plans.records import identified_records
from fleetfold.sources.tables import Estate
from fleetfold.workspace import materialize

TEXT_FIELDS = ("server_model", "cpu_model", "environment", "os")
SIZE_FIELDS = ("cores", "ram_gb")
BLOCKING_FIELDS = (*TEXT_FIELDS, *SIZE_FIELDS)
# Any value may be missing or wrong, so every combination of two or more fields is a blocking key,
# identified by its bit mask (the ``build`` column). Rows that match on a blocking key form a block.
BLOCKING_MASKS = tuple(
    mask for mask in range(2 ** len(BLOCKING_FIELDS)) if mask.bit_count() > 1
)
# Two competitors already make a pair unlikely. The margin allows for ones that differ in other ways.
MAX_COMPETING_CANDIDATES = 8
# Thresholds, in days, for the delay between a server's first record and its inventory entry.
DELAY_THRESHOLDS_DAYS = (7, 30, 90, 365)
# Blocks are joined in tiles of about this many rows per side. This only affects partitioning.
TILE_ROWS = 512
TILE_KEY = ("block", "list_strip", "inventory_strip")
FEATURES = (
    "similar_name",
    "NOT similar_name AND listed.short_name != inventoried.short_name",
    "if(similar_name, bit_count(build), 0)",
    "if(similar_name, 0, floor(log2(inventory_rows)))",
    *(f"rivals <= {count}" for count in (0, 2, 8)),
    *(
        f"listed.{name} {op} inventoried.{name}"
        for name in BLOCKING_FIELDS
        for op in ("=", "!=")
    ),
    *(
        f"datediff(inventoried.created_at, listed.created_at) BETWEEN 0 AND {d}"
        for d in DELAY_THRESHOLDS_DAYS
    ),
)
LINK_THRESHOLD = 0.5
# L2 regularization strength, expressed as an equivalent number of training pairs.
REGULARIZATION = 1.0
MAX_ITERATIONS = 30


def unmatched_records(estate: Estate) -> DataFrame:
    """Return list and inventory rows with no name match in the other table; flag shared serials."""
    records = identified_records(
        estate,
        ["server_list", "inventory"],
        [*TEXT_FIELDS, *SIZE_FIELDS, "created_at", "hostname"],
        written_name=short_name("hostname"),
        written_serial="serial_number",
    )
    records = derive_columns(records, is_listed="table_name = 'server_list'").drop(
        "table_name"
    )

    def in_both_tables(identifier: str) -> str:
        # Each identifier has few rows, and nulls get one window partition per row, avoiding skew.
        window = (
            f"OVER (PARTITION BY {identifier}, if({identifier} IS NULL, row_id, 0))"
        )
        return f"{identifier} IS NOT NULL AND min(is_listed) {window} != max(is_listed) {window}"

    unmatched = (
        derive_columns(records, named=in_both_tables("short_name"))
        .filter("NOT named")
        .drop("named")
    )
    normalized = {name: normalize_or_null(name) for name in TEXT_FIELDS}
    return materialize(
        derive_columns(
            unmatched, serial_shared=in_both_tables("serial_number"), **normalized
        )
    )


def _merge(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Inner join with a sort-merge hint, so that neither side is broadcast through the driver.

    Spark estimates the size of exploded rows from their compressed source table, so it would
    otherwise broadcast data hundreds of times larger than its estimate.
    """
    return join_key_attributes(left, right.hint("merge"), keys, "inner", null_safe)


def _similar_names(records: DataFrame) -> DataFrame:
    """Return row pairs whose names differ by one edit, or by a suffix such as '-old'."""
    named = records.dropna(subset="short_name").select(
        "is_listed", "short_name", "row_id"
    )
    list_df = named.filter("is_listed").drop("is_listed").toDF("list_name", "list_row")
    inventory_df = (
        named.filter("NOT is_listed")
        .drop("is_listed")
        .toDF("inventory_name", "inventory_row")
    )
    names = (
        list_df.select("list_name").distinct(),
        inventory_df.select("inventory_name").distinct(),
    )
    stem = "regexp_replace({}, '[-_ ][^-_ ]*$', '')"
    pairs = union_by_name(
        one_edit_pairs(*names, swaps=True),
        list_df.selectExpr(
            "list_name", f"{stem.format('list_name')} AS inventory_name"
        ),
        inventory_df.selectExpr(
            "inventory_name", f"{stem.format('inventory_name')} AS list_name"
        ),
    )
    pairs = _merge(pairs, list_df, ["list_name"])
    pairs = _merge(pairs, inventory_df, ["inventory_name"])
    return pairs.select("list_row", "inventory_row").distinct()


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Return one row per record and block, with block sizes and running inventory row counts.

    ``earlier`` counts the block's inventory rows created before the record's day, and ``by_then``
    also includes that day.
    """
    bits = {field: 2**index for index, field in enumerate(BLOCKING_FIELDS)}
    non_null_mask = " + ".join(
        f"if({field} IS NULL, 0, {bit})" for field, bit in bits.items()
    )
    rows = records.selectExpr(
        "is_listed",
        "row_id",
        "unix_date(date(created_at)) AS day",
        f"{non_null_mask} AS known",
        *(f"xxhash64({field}) AS {field}" for field in BLOCKING_FIELDS),
    )
    rows = derive_columns(rows, build=f"explode(array{BLOCKING_MASKS})").filter(
        "build & known = build"
    )
    masked_fields = ", ".join(
        f"if(build & {bit} = 0, 0, {field})" for field, bit in bits.items()
    )
    rows = derive_columns(rows, block=f"xxhash64(build, {masked_fields})").drop(
        "known", *BLOCKING_FIELDS
    )

    daily_counts = aggregate(
        rows, ["block", "day"], own="count_if(is_listed)", new="count_if(!is_listed)"
    )
    # Window partitions are bounded by the date range: a block has one row per day.
    block_window = "OVER (PARTITION BY block ORDER BY day NULLS LAST ROWS {})".format
    full_window = block_window("BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
    daily_counts = daily_counts.selectExpr(
        "block",
        "day",
        f"sum(own) {full_window} AS list_rows",
        f"sum(new) {full_window} AS inventory_rows",
        f"sum(new) {block_window('UNBOUNDED PRECEDING')} AS by_then",
        f"sum(new) {block_window('UNBOUNDED PRECEDING')} - new AS earlier",
    ).filter("list_rows > 0 AND inventory_rows > 0")
    return materialize(_merge(rows, daily_counts, ["block", "day"], null_safe=True))


def _block_pairs(members: DataFrame, max_competitors: int | None) -> DataFrame:
    """Return the pairs in each block whose ``rivals`` count is at most ``max_competitors``."""
    list_df = members.filter("is_listed").withColumnRenamed("row_id", "list_row")
    inventory_df = members.filter("NOT is_listed").withColumnRenamed(
        "row_id", "inventory_row"
    )

    def join_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        right = right.selectExpr(
            *keys, "inventory_row", "day AS added", "by_then AS place"
        )
        # If the inventory row predates the list row, or a date is null, the whole block competes.
        competitor_count = (
            "if(added >= day, place - earlier, inventory_rows) - 1 AS rivals"
        )
        pairs = left.join(right.hint("merge"), list(keys))
        return pairs.selectExpr(
            "list_row", "inventory_row", "build", "inventory_rows", competitor_count
        )

    is_exhaustive = (
        "true"
        if max_competitors is None
        else f"inventory_rows <= {max_competitors + 1}"
    )
    list_tiles = _tiled(list_df.filter(is_exhaustive), "list", "inventory")
    pairs = join_pairs(
        list_tiles,
        _tiled(inventory_df.filter(is_exhaustive), "inventory", "list"),
        TILE_KEY,
    )
    if max_competitors is None:
        return pairs
    # Bucket larger blocks by date rank: the next bucket_size rows span at most two buckets.
    bucket_size = max_competitors + 1
    is_bucketed = f"NOT {is_exhaustive} AND day IS NOT NULL"
    buckets = f"explode(sequence(earlier DIV {bucket_size}, (earlier + {max_competitors}) DIV {bucket_size}))"
    eligible = inventory_df.filter(
        f"{is_bucketed} AND by_then - earlier <= {bucket_size}"
    )
    bucketed = derive_columns(eligible, run=f"(by_then - 1) DIV {bucket_size}")
    nearest = join_pairs(
        derive_columns(list_df.filter(is_bucketed), run=buckets),
        bucketed,
        ["block", "run"],
    )
    return union_by_name(pairs, nearest.filter(f"rivals <= {max_competitors}"))


def _tiled(members: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt one side's rows within each block and replicate them across the other side's salts."""
    tiles = members.selectExpr(
        "*",
        f"pmod(xxhash64({side}_row), ceil({side}_rows / {TILE_ROWS})) AS {side}_strip",
        f"explode(sequence(0L, ceil({other_side}_rows / {TILE_ROWS}) - 1)) AS {other_side}_strip",
    )
    # A tile has few rows but produces many pairs, so AQE must not coalesce these partitions.
    return tiles.repartition(shuffle_partitions(members.sparkSession), *TILE_KEY)


def serial_pairs(records: DataFrame) -> DataFrame:
    """Return the ground-truth pairs: rows that share a serial number but not a name."""
    rows = records.select("serial_number", "row_id", "written_name", "is_listed")
    sides = (
        rows.filter(condition)
        .drop("is_listed")
        .toDF("serial_number", f"{side}_row", side)
        for side, condition in (("list", "is_listed"), ("inventory", "NOT is_listed"))
    )
    pairs = _merge(*sides, ["serial_number"])
    return pairs.filter("(list = inventory) IS NOT TRUE").select(
        "list_row", "inventory_row"
    )


def candidate_pairs(
    records: DataFrame, max_competitors: int | None = MAX_COMPETING_CANDIDATES
) -> DataFrame:
    """Return candidate pairs with ``features``, and a ``label`` if both rows have a serial number.

    A list row is paired with every inventory row that has a similar name. It is also paired with
    those that match on two or more blocking fields, regardless of date, unless the pair exceeds
    ``max_competitors``. Passing None removes the limit, making the pair count quadratic in block
    size.
    """
    block_pairs = _block_pairs(_assign_blocks(records), max_competitors)
    # The block keyed on all of a pair's matching fields has the highest mask and the fewest rows.
    pairs = aggregate(
        union_by_name(_similar_names(records), block_pairs),
        ["list_row", "inventory_row"],
        similar_name="any(build IS NULL)",
        build="max(build)",
        inventory_rows="min(inventory_rows)",
        rivals="min(rivals)",
    )
    list_df = records.filter("is_listed").selectExpr(
        "row_id AS list_row", "struct(*) AS listed"
    )
    inventory_df = records.filter("NOT is_listed").selectExpr(
        "row_id AS inventory_row", "struct(*) AS inventoried"
    )
    pairs = _merge(materialize(pairs), list_df, ["list_row"])
    pairs = _merge(pairs, inventory_df, ["inventory_row"])
    matches_on = "(listed.written_{0} = inventoried.written_{0}) IS TRUE".format
    return pairs.filter(f"NOT {matches_on('name')}").selectExpr(
        "list_row",
        "inventory_row",
        "listed.written_name AS list_name",
        "inventoried.written_name AS inventory_name",
        "similar_name",
        f"array({', '.join(f'coalesce(double({sql}), 0)' for sql in FEATURES)}) AS features",
        "double(listed.serial_number = inventoried.serial_number) AS label",
        f"NOT (listed.serial_shared OR inventoried.serial_shared OR {matches_on('serial')}) AS is_open",
    )


def _fit_link_model(patterns: DataFrame) -> str:
    """Fit a logistic regression on feature pattern counts and return its probability as SQL."""
    label_counts = dict(aggregate(patterns, ["label"], pairs="sum(pairs)").collect())
    if len(label_counts) < 2:
        return "double(NULL)"
    estimator = LogisticRegression(
        weightCol="pairs",
        regParam=REGULARIZATION / sum(label_counts.values()),
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(patterns.withColumn("features", array_to_vector("features")))
    terms = (
        f"features[{i}] * {literal(w)}"
        for i, w in enumerate(model.coefficients.toArray())
    )
    return f"1 / (1 + exp(-({literal(model.intercept)} + {' + '.join(terms)})))"


def learn_record_links(
    estate: Estate, max_competitors: int | None = MAX_COMPETING_CANDIDATES
) -> tuple[DataFrame, DataFrame]:
    """Return predicted links, at most one per row, and precision and recall on held-out pairs.

    Recall counts every pair confirmed by a serial number, whether or not it became a candidate.
    No links are proposed unless the training data has both positive and negative examples.
    """
    records = unmatched_records(estate)
    pairs = candidate_pairs(records, max_competitors)
    labelled = derive_columns(
        pairs.filter("label IS NOT NULL"), held_out=held_out("list_row")
    )
    patterns = materialize(
        aggregate(labelled, ["features", "label", "held_out"], pairs="count(*)")
    )
    probability = _fit_link_model(patterns.filter("NOT held_out"))
    is_match = f"match_probability >= {LINK_THRESHOLD}"

    true_pair_count = serial_pairs(records).filter(held_out("list_row")).count()
    true_positives = f"sum(if({is_match}, label * pairs, 0))"
    metrics = derive_columns(
        patterns.filter("held_out"), match_probability=probability
    ).selectExpr(
        f"{sum_or_zero('pairs')} AS held_out_pairs",
        f"try_divide({true_positives}, sum(if({is_match}, pairs, 0))) AS precision",
        f"try_divide({true_positives}, {true_pair_count}) AS recall",
        f"try_divide(sum(label * pairs), {true_pair_count}) AS candidate_recall",
    )
    # Conflicting serial numbers rule out a pair unless the names are similar.
    unresolved = pairs.filter("is_open AND (label IS NULL OR similar_name)")
    links = derive_columns(unresolved, match_probability=probability).filter(is_match)
    links = links.drop("features", "label", "is_open")
    links = keep_last(links, ["list_row"], ["match_probability", "inventory_row"])
    return (
        keep_last(links, ["inventory_row"], ["match_probability", "list_row"]),
        metrics,
    )
