"""Uniform random shuffling of documents into equally sized shards.

In a uniform shuffle, the row counts sent from each input block to each shard follow a multivariate
hypergeometric distribution. This communication matrix is sampled first, using only the block sizes.
Each block then permutes its rows and sends the sampled number to each shard, and each shard
permutes the rows it receives (Gustedt, "Efficient sampling of random permutations", 2008).
"""

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetfold.functions.sql import is_in
from fleetfold.llm.corpus import (
    DOCUMENT_KEY,
    pack_documents,
    row_hash,
    repeat_rows_distributed,
    unpack_documents,
)
from fleetfold.llm.expressions import constant_array
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.workspace import materialize

MIN_BLOCK_ROWS = 128
# The matrix and the cell table are broadcast. Each has at most one entry per block and lane.
MAX_BLOCKS, MAX_LANES = 2**16, 16
# Only duplicate rows, which share a hash, can push a block past this multiple of the mean size.
SKEW_FACTOR = 2


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard sizes differ by at most one row, with the larger shards first. The order depends on the
    rows and the seed but not on input partitioning, so task retries are deterministic. Null, empty
    and duplicate rows are assigned like any others.

    Each shard is split into cells that are sorted in parallel, so no task holds a whole shard. Up
    to 16 shards map directly to the matrix columns (lanes). Beyond that, rows from 16 shuffled
    lanes are distributed round-robin, which preserves uniformity. The input is scanned more than
    once and must not change between scans.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_rows = docs.count()
    n_lanes = min(n_shards, MAX_LANES)
    n_blocks = max(1, min(n_rows // MIN_BLOCK_ROWS, MAX_BLOCKS))
    df, block_sizes = _assign_random_blocks(pack_documents(docs), n_blocks, seed)

    lane_sizes = [len(range(lane, n_rows, n_lanes)) for lane in range(n_lanes)]
    matrix = communication_matrix(block_sizes, lane_sizes, random.Random(seed))
    end_offsets = constant_array(
        [list(accumulate(counts)) for counts in matrix], "array<array<long>>"
    )
    offsets_df = docs.sparkSession.sql(
        f"SELECT posexplode({end_offsets}) AS (block, ends)"
    )

    # Routing depends only on block and rank, so cell sizes are computed without scanning the data.
    rank_hash = f"xxhash64({seed}L, block, rank)"
    routing_exprs = {
        "lane": "size(filter(ends, end -> end < rank))",
        "cell": f"int(pmod(xxhash64({rank_hash}), {n_blocks}))",
    }
    ranks_df = offsets_df.repartition("block").filter("element_at(ends, -1) > 0")
    ranks_df = ranks_df.selectExpr(
        "*", "explode(sequence(1L, element_at(ends, -1))) AS rank"
    )
    cells_df = aggregate(
        derive_columns(ranks_df, **routing_exprs), list(routing_exprs), size="count(*)"
    )
    cells_df = derive_columns(
        cells_df, before="sum(size) OVER (PARTITION BY lane ORDER BY cell) - size"
    )

    # Duplicate rows are adjacent when sorted by draw, so rehash with the position to separate them.
    numbered_df = derive_columns(
        df, position="row_number() OVER (PARTITION BY block ORDER BY draw)"
    )
    random_window = "PARTITION BY block ORDER BY xxhash64(draw, position), position"
    permuted_df = derive_columns(
        numbered_df, rank=f"bigint(row_number() OVER ({random_window}))"
    )
    routed_df = derive_columns(
        permuted_df.join(broadcast(offsets_df), "block"), **routing_exprs
    )
    index_in_cell = f"row_number() OVER (PARTITION BY lane, cell ORDER BY {rank_hash}, block, rank) - 1"
    indexed_df = derive_columns(routed_df, in_cell=index_in_cell).join(
        broadcast(cells_df), list(routing_exprs)
    )
    global_index = f"((before + in_cell) * {n_lanes} + lane)"
    shard_exprs = {
        "shard": f"int({global_index} % {n_shards})",
        "slot": f"{global_index} DIV {n_shards}",
    }
    return unpack_documents(indexed_df, shard_exprs)


def _assign_random_blocks(
    rows: DataFrame, n_blocks: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Add a random ``draw`` and ``block`` to packed rows, and return them with the block sizes.

    Rows in skewed blocks are deduplicated and counted, then re-expanded and salted by copy number.
    """

    def assign_blocks(
        rows: DataFrame, hash_expr: str
    ) -> tuple[DataFrame, Counter[int]]:
        hashed_df = rows.selectExpr(*DOCUMENT_KEY, "document", f"{hash_expr} AS draw")
        hashed_df = derive_columns(
            hashed_df, block=f"int(pmod(xxhash64(draw), {n_blocks}))"
        )
        return hashed_df, Counter(
            dict(aggregate(hashed_df, ["block"], size="count(*)").collect())
        )

    rows, sizes = assign_blocks(rows, f"xxhash64({seed}L, {row_hash(rows)})")
    skew_threshold = SKEW_FACTOR * sizes.total() / n_blocks
    if skewed_sizes := Counter(
        {block: size for block, size in sizes.items() if size > skew_threshold}
    ):
        is_skewed = is_in("block", map(str, skewed_sizes))
        dedup_keys = [*DOCUMENT_KEY, "draw"]
        deduped_df = aggregate(
            rows.filter(is_skewed),
            dedup_keys,
            document="any_value(document)",
            copies="count(*)",
        )
        copies_df = repeat_rows_distributed(
            materialize(deduped_df), "copies", dedup_keys
        )
        copies_df, salted_sizes = assign_blocks(copies_df, "xxhash64(draw, copy_no)")
        rows = union_by_name(rows.filter(f"NOT {is_skewed}"), copies_df)
        sizes = sizes - skewed_sizes + salted_sizes
    return rows, [sizes[block] for block in range(n_blocks)]


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def communication_matrix(
    block_sizes: Sequence[int], shard_sizes: Sequence[int], rng: random.Random
) -> Iterator[list[int]]:
    """Yield each block's row count per shard. Row and column sums match the given sizes exactly."""
    capacities = list(shard_sizes)
    for unassigned in block_sizes:
        counts, remaining_capacity = [], sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            counts.append(
                sample_hypergeometric(capacity, remaining_capacity, unassigned, rng)
            )
            unassigned -= counts[-1]
            capacities[shard] -= counts[-1]
        yield counts


def sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: random.Random
) -> int:
    """Sample the number of good items drawn without replacement from a population of any size.

    Probabilities are computed outwards from the mode until they are negligible in double precision.
    """
    mode = (n_draws + 1) * (n_good + 1) // (n_good + n_bad + 2)
    weights = {mode: 1.0}
    for step in (1, -1):
        count, weight = mode, 1.0
        while weight > math.ulp(1.0):
            k = min(count, count + step)
            numer = (n_good - k) * (n_draws - k)
            denom = (k + 1) * (n_bad - n_draws + k + 1)
            count = count + step
            weight = weight * (numer / denom if step > 0 else denom / numer)
            if weight:
                weights[count] = weight
    return rng.choices(list(weights), weights.values())[0]
