"""Bin packing of indivisible servers onto machines with core and memory limits.

Spark hash-partitions each pool into shards of bounded size, each with the pool's distribution of
server sizes. Tasks pack the shards in parallel. The partially filled last machines of the shards
are then repacked together, and each pool's machines are numbered consecutively.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfold.functions.numbers import exact_sum
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.capacity import Target
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.operators.tasks import register_pickle_by_value
from fleetfold.workspace import materialize

register_pickle_by_value(__name__)

ROWS_PER_SHARD = 20_000
BUNDLES_PER_TASK = 4
# Sizes are scaled to integers of this many bits so that rounding errors do not accumulate.
SIZE_BITS = 52
# Relative capacity tolerance for floating-point error, so that 10 x 4.8 cores fit in 48.
TOLERANCE = 1e-13


def pack_first_fit(
    df: DataFrame,
    pool_keys: Sequence[str],
    row_key: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``machine_no`` within its pool using first-fit decreasing.

    ``cores`` and ``ram_gb`` must be positive and must not exceed the pool's ``target_cores`` and
    ``target_memory_gb``.
    """

    def pack_shard(shard: np.ndarray) -> np.ndarray:
        sizes, capacities = _scale_to_integers(shard[:, :2], shard[:1, 2:])
        return _first_fit(sizes, capacities[0])[:, None]

    input_cols = ["cores", "ram_gb", "target_cores", "target_memory_gb"]
    return _Packer(
        pool_keys, input_cols, pack_shard, ["machine_no"], rows_per_shard
    ).pack(df, row_key)


def pack_best_mix(
    df: DataFrame,
    pool_keys: Sequence[str],
    row_key: Sequence[str],
    models: Sequence[Target],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``machine_no`` within its pool and a ``model_no`` chosen to limit waste.

    ``cores`` and ``ram_gb`` must be positive and fit at least one model. A ``dedicated`` row gets
    its own machine. Cores and memory are normalized by their total capacity across the models.
    """
    model_capacities = np.array(
        [(model.cores, model.memory_gb) for model in models], float
    )

    def pack_shard(shard: np.ndarray) -> np.ndarray:
        sizes, capacities = _scale_to_integers(shard[:, :2], model_capacities)
        return np.column_stack(_best_mix(sizes, shard[:, 2] > 0, capacities))

    input_cols = ["cores", "ram_gb", "dedicated"]
    output_cols = ["machine_no", "model_no"]
    return _Packer(pool_keys, input_cols, pack_shard, output_cols, rows_per_shard).pack(
        df, row_key
    )


@dataclass(frozen=True)
class _Packer:
    """Applies ``place`` to each shard's matrix of ``inputs`` and appends the resulting columns."""

    pool: Sequence[str]
    inputs: Sequence[str]
    place: Callable[[np.ndarray], np.ndarray]
    added: Sequence[str]
    rows_per_shard: int

    def __post_init__(self):
        if self.rows_per_shard < 2:
            raise ValueError("A shard must hold at least two rows")

    @property
    def shard(self) -> list[str]:
        return [*self.pool, "_shard"]

    def pack(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Pack each shard, then recursively repack the shards' last machines."""
        pool_sizes = materialize(aggregate(df, self.pool, _rows="count(*)"))
        total_rows, max_pool_rows = pool_sizes.selectExpr(
            "sum(_rows)", "max(_rows)"
        ).first()
        if not total_rows:
            return derive_columns(df, **dict.fromkeys(self.added, "bigint(NULL)"))
        # A single-shard pool gets a null shard ID, as there are no other shards to merge with.
        num_shards_expr = f"nullif(ceil(_rows / {self.rows_per_shard}), 1)"
        shard_expr = f"pmod(xxhash64({', '.join(row_key)}), {num_shards_expr})"
        sharded = derive_columns(
            join_key_attributes(df, pool_sizes, self.pool, null_safe=True),
            _shard=shard_expr,
        ).drop("_rows")
        placements = materialize(self._place_shards(sharded, row_key, total_rows))
        return (
            self._join_shards(placements)
            if max_pool_rows > self.rows_per_shard
            else placements.drop("_shard")
        )

    def _place_shards(
        self, sharded: DataFrame, row_key: Sequence[str], total_rows: int
    ) -> DataFrame:
        """Pack each shard independently. Most are tiny, so they are sent to Python in bundles."""
        # Capture only these in the closure; pickling self would require the package on executors.
        shard_keys = self.shard
        input_cols = self.inputs
        pack_shard = self.place
        output_cols = self.added

        def pack_bundle(bundle: pa.Table) -> pa.Table:
            bundle = bundle.sort_by(
                [(name, "ascending") for name in (*shard_keys, *row_key)]
            )
            numbered = bundle.append_column("_row", pa.array(np.arange(len(bundle))))
            shard_starts = numbered.group_by(shard_keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            values = np.column_stack([bundle[name].to_numpy() for name in input_cols])
            shards = np.split(values, np.sort(shard_starts["_row_min"].to_numpy())[1:])
            for name, column in zip(
                output_cols, np.vstack(list(map(pack_shard, shards))).T
            ):
                bundle = bundle.append_column(name, pa.array(column))
            return bundle

        spark = sharded.sparkSession
        min_bundles = BUNDLES_PER_TASK * spark.sparkContext.defaultParallelism
        num_bundles = max(min_bundles, total_rows // self.rows_per_shard)
        num_partitions = min(num_bundles // BUNDLES_PER_TASK, shuffle_partitions(spark))
        bundled = derive_columns(
            sharded, _bundle=f"pmod(xxhash64({', '.join(self.shard)}), {num_bundles})"
        )
        schema = derive_columns(
            bundled, **dict.fromkeys(self.added, "bigint(NULL)")
        ).schema
        grouped = bundled.repartition(num_partitions, "_bundle").groupBy("_bundle")
        return grouped.applyInArrow(pack_bundle, schema).drop("_bundle")

    def _join_shards(self, placements: DataFrame) -> DataFrame:
        """Repack the load of each shard's last machine as one server, then renumber each pool."""
        load_exprs = {name: f"max({name})" for name in self.inputs}
        # Round down so that a full machine's total load cannot exceed its capacity.
        load_exprs |= {
            name: exact_sum(f"double(floor({name}, 12))")
            for name in ("cores", "ram_gb")
        }
        machines = aggregate(
            placements.dropna(subset="_shard"),
            [*self.shard, "machine_no"],
            **load_exprs,
        )
        last_machines = keep_last(machines, self.shard, ["machine_no"]).selectExpr(
            *self.pool, *self.inputs, "_shard AS _tail", "machine_no - 1 AS _full"
        )
        # These windows stay small, with only one row per shard.
        pool_window = f"PARTITION BY {', '.join(self.pool)}"
        reassignments = derive_columns(
            self.pack(materialize(last_machines), ["_tail"]),
            machine_no=f"machine_no + sum(_full) OVER ({pool_window})",
            _shift=f"sum(_full) OVER ({pool_window} ORDER BY _tail) - _full",
        )
        reassigned_expr = f"struct({', '.join(self.added)}) AS _moved"
        reassignments = reassignments.selectExpr(
            *self.pool, "_tail AS _shard", "_full AS _kept", "_shift", reassigned_expr
        )
        default_exprs = {name: name for name in self.added}
        default_exprs["machine_no"] = "machine_no + coalesce(_shift, 0)"
        output_exprs = {
            name: f"if(machine_no > _kept, _moved.{name}, {default_exprs[name]})"
            for name in default_exprs
        }
        joined = join_key_attributes(
            placements, materialize(reassignments), self.shard, null_safe=True
        )
        return derive_columns(joined, **output_exprs).drop(
            "_shard", "_kept", "_shift", "_moved"
        )


def _scale_to_integers(sizes: np.ndarray, capacities: np.ndarray) -> list[np.ndarray]:
    """Convert sizes and capacities to integers on a common scale."""
    scale = 2.0 ** (SIZE_BITS - np.frexp(capacities.max(axis=0))[1])
    padded_capacities = capacities * (1 + TOLERANCE)
    return [
        np.maximum(amounts * scale, 1).astype(np.int64)
        for amounts in (sizes, padded_capacities)
    ]


def _kinds(
    rows: np.ndarray, priority: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices by descending priority, and the start and length of each equal-row run."""
    order = np.lexsort((*-rows.T[::-1], -priority))
    starts = np.flatnonzero(np.diff(rows[order], axis=0, prepend=-1).any(axis=1))
    return order, starts, np.diff(starts, append=len(rows))


def _first_fit(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each server's 1-based machine number, placing equal-sized servers in one step."""
    order, starts, counts = _kinds(sizes, (sizes / capacity).max(axis=1))
    free_cores, free_ram = np.tile(capacity[:, None], len(sizes))
    machine_no = np.empty(len(sizes), np.int64)
    num_machines = 0
    for start, count, (cores, ram) in zip(starts, counts, sizes[order[starts]]):
        search_limit = num_machines + count
        candidates = (
            (free_cores[:search_limit] >= cores) & (free_ram[:search_limit] >= ram)
        ).nonzero()[0][:count]
        free_slots = np.minimum(
            free_cores[candidates] // cores, free_ram[candidates] // ram
        )
        assignments = candidates[
            free_slots.cumsum().searchsorted(np.arange(count), side="right")
        ]
        np.subtract.at(free_cores, assignments, cores)
        np.subtract.at(free_ram, assignments, ram)
        machine_no[order[start : start + count]] = assignments + 1
        num_machines = max(num_machines, assignments[-1] + 1)
    return machine_no


def _best_mix(
    sizes: np.ndarray, dedicated: np.ndarray, capacities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each server's 1-based machine number and that machine's model index.

    The largest remaining server seeds one machine per model that fits it, and each is filled with
    the best-matching servers. The highest-utilization load is repeated while enough servers remain.
    """
    weights = 1 / capacities.sum(axis=0, dtype=float)
    order, next_row, remaining = _kinds(
        np.column_stack([sizes, dedicated]), sizes @ weights
    )
    group_sizes = sizes[order[next_row]]
    shareable = ~dedicated[order[next_row]]
    machine_no, model_no = np.empty((2, len(sizes)), np.int64)
    num_machines = 0
    for seed_group in range(len(group_sizes)):
        eligible_models = (
            (capacities >= group_sizes[seed_group]).all(axis=1).nonzero()[0]
        )
        while remaining[seed_group]:
            eligible_groups = (
                (shareable & (remaining > 0)).nonzero()[0]
                if shareable[seed_group]
                else [seed_group]
            )
            available_counts = (
                remaining[eligible_groups]
                if shareable[seed_group]
                else np.ones(1, np.int64)
            )
            loads, free_capacity = _fill_machines(
                capacities[eligible_models],
                group_sizes[eligible_groups],
                available_counts,
                weights,
            )
            best_index = (
                (free_capacity @ weights) / (capacities[eligible_models] @ weights)
            ).argmin()
            best_load = {
                eligible_groups[group]: loads[best_index, group]
                for group in loads[best_index].nonzero()[0]
            }
            repeats = min(
                remaining[group] // count for group, count in best_load.items()
            )
            for group, count in best_load.items():
                rows = order[next_row[group] : next_row[group] + count * repeats]
                machine_no[rows] = num_machines + 1 + np.arange(len(rows)) // count
                model_no[rows] = eligible_models[best_index]
                next_row[group] += len(rows)
                remaining[group] -= len(rows)
            num_machines += repeats
    return machine_no, model_no


def _fill_machines(
    capacities: np.ndarray,
    group_sizes: np.ndarray,
    available_counts: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill one machine per model, seeded from the first group; return loads and free capacity."""
    loads = np.zeros((len(capacities), len(group_sizes)), np.int64)
    loads[:, 0] = 1
    free_capacity = capacities - group_sizes[0]
    weighted_sizes = (group_sizes * weights**2).T
    while True:
        fits = (
            (loads < available_counts)
            & (group_sizes[:, 0] <= free_capacity[:, :1])
            & (group_sizes[:, 1] <= free_capacity[:, 1:])
        )
        open_models = fits.any(axis=1).nonzero()[0]
        if not len(open_models):
            return loads, free_capacity
        best_groups = (fits * (free_capacity @ weighted_sizes)).argmax(axis=1)[
            open_models
        ]
        half_free_slots = (
            (free_capacity[open_models] // group_sizes[best_groups]).min(axis=1) + 1
        ) // 2
        added_counts = np.minimum(
            half_free_slots,
            available_counts[best_groups] - loads[open_models, best_groups],
        )
        loads[open_models, best_groups] += added_counts
        free_capacity[open_models] -= added_counts[:, None] * group_sizes[best_groups]
