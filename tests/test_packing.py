import random
from collections import defaultdict

import pyarrow as pa
import pytest

from fleetfold import STANDARD_POLICY, Target
from fleetfold.operators.packing import pack_best_mix, pack_first_fit
from tests.support import assert_rows

TOLERANCE = 1e-9
LIMITS = {target.name: target[1:] for target in STANDARD_POLICY.targets if target.name}


def count_first_fit_machines(sizes, cores, memory):
    free_capacities = []
    for c, m in sorted(
        sizes, key=lambda s: (max(s[0] / cores, s[1] / memory), *s), reverse=True
    ):
        free = next(
            (
                free
                for free in free_capacities
                if c <= free[0] + TOLERANCE and m <= free[1] + TOLERANCE
            ),
            None,
        )
        if free is None:
            free_capacities.append(free := [cores, memory])
        free[:] = free[0] - c, free[1] - m
    return len(free_capacities)


def by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def validate_and_count_machines(pool, get_limits):
    """Assert that a pool's machines are consecutively numbered and within capacity; return their count."""
    machines = by(pool, "machine_no")
    assert sorted(machines) == [(index + 1,) for index in range(len(machines))]
    for servers in machines.values():
        ((cores, memory),) = set(map(get_limits, servers))
        assert sum(server.cores for server in servers) <= cores + TOLERANCE
        assert sum(server.ram_gb for server in servers) <= memory + TOLERANCE
    return len(machines)


def assert_efficient_packing(pool, limits):
    baseline_count = count_first_fit_machines(
        [(row.cores, row.ram_gb) for row in pool], *limits
    )
    assert (
        validate_and_count_machines(pool, lambda _: limits) <= 1 + 1.1 * baseline_count
    )


def servers(spark, pools, **constants):
    sizes = [(pool, *size) for pool, members in pools.items() for size in members]
    rows = [
        {
            "id": server_id,
            "pool": pool,
            "cores": float(cores),
            "ram_gb": float(ram),
            **constants,
        }
        for server_id, (pool, cores, ram) in enumerate(sizes)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_sharded_first_fit_is_efficient_and_deterministic(spark):
    rng = random.Random(3)
    pools = {
        "all different": [
            (rng.uniform(1, 30), rng.uniform(1, 500)) for _ in range(2_500)
        ],
        None: [(40, 60)] * 1_000 + [(8, 700)] * 1_000,
        "tenths": [(4.8, 1)] * 100,
        "sevenths": [(48 / 7, 1)] * 5_600,
        "tiny": [(0.001, 0.001)] * 4_000,
    }
    df = servers(spark, pools, target_cores=48.0, target_memory_gb=768.0)
    packed = pack_first_fit(df, ["pool"], ["id"], rows_per_shard=800).collect()
    assert len(packed) == df.count()
    for pool in by(packed, "pool").values():
        assert_efficient_packing(pool, (48, 768))
    assert max(row.machine_no for row in packed if row.pool == "tenths") == 10
    assert_rows(
        pack_first_fit(df.repartition(3), ["pool"], ["id"], rows_per_shard=800), *packed
    )


def test_best_mix_finds_placement_with_no_unused_capacity(spark):
    models = [
        Target("lean", 32, 256),
        Target("rich", 16, 1024),
        Target("big", 99, 9999),
    ]
    pools = {"a": [(24, 56), (8, 200), (8, 512), (8, 512)] * 10}
    placed = pack_best_mix(
        servers(spark, pools, dedicated=False), ["pool"], ["id"], models
    )
    machines = (
        placed.select("machine_no", "model_no").distinct().groupBy("model_no").count()
    )
    assert_rows(machines, (0, 10), (1, 10))


def test_sharding_increases_best_mix_cost_by_at_most_two_percent(spark):
    models = [Target("lean", 32, 256), Target("rich", 48, 1024)]
    rng = random.Random(4)
    sizes = [(2 ** rng.randrange(5), 2 ** rng.randrange(2, 9)) for _ in range(3_000)]
    df = servers(spark, {"a": sizes}, dedicated=False)

    def compute_cost(rows_per_shard):
        rows = pack_best_mix(df, ["pool"], ["id"], models, rows_per_shard).collect()
        assert len(rows) == len(sizes)
        validate_and_count_machines(rows, lambda row: models[row.model_no][1:])
        machines = {row.machine_no: models[row.model_no] for row in rows}.values()
        return sum(model.cores / 80 + model.memory_gb / 1280 for model in machines)

    assert compute_cost(500) <= 1.02 * compute_cost(3_000)
