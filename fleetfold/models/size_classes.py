"""Server size classes from k-means clustering on the logarithms of cores and memory.

Spark counts the distinct sizes, samples initial centers from all of them with k-means++, and runs
Lloyd's algorithm. Several restarts share each pass. Sampling is hash-based and sums are exact, so
the classes do not depend on row order or partitioning.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from fleetfold.functions.sql import literal
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.workspace import materialize

CLASS_COUNT = 5
RESTARTS = 12
MAX_ITERATIONS = 100
# A restart has converged when an iteration reduces its squared error by less than this fraction.
TOLERANCE = 1e-3
CENTER_DECIMALS = 10

_DISTANCES = (
    "transform(centers, center -> pow(x - center[0], 2) + pow(y - center[1], 2))"
)
_NEAREST = "int(array_position(distances, array_min(distances))) - 1"


def _centers_literal(centers: np.ndarray) -> str:
    coordinates = ", ".join(
        f"array({literal(x)}, {literal(y)})" for x, y in centers.tolist()
    )
    return f"CAST(array({coordinates}) AS array<array<double>>)"


def _with_distances(points: DataFrame, restarts: Mapping[int, np.ndarray]) -> DataFrame:
    """Return one row per point and ``restart``, with squared ``distances`` to each center."""
    map_entries = ", ".join(
        f"{restart}, {_centers_literal(centers)}"
        for restart, centers in restarts.items()
    )
    exploded = points.selectExpr(
        "*", f"explode(map({map_entries})) AS (restart, centers)"
    )
    return derive_columns(exploded, distances=_DISTANCES)


def _initialize_centers(points: DataFrame, num_classes: int) -> dict[int, np.ndarray]:
    """Sample distinct k-means++ centers per restart, weighted by rows times squared distance."""
    restarts = dict.fromkeys(range(RESTARTS), np.empty((0, 2)))
    for center_index in range(num_classes):
        uniform = (
            f"(pmod(xxhash64(restart, {center_index}, x, y), {2**30}) + 0.5D) / {2**30}"
        )
        weighted = derive_columns(
            _with_distances(points, restarts), gap="coalesce(array_min(distances), 1)"
        )
        # Weighted sampling: an exponential variate is smallest with probability proportional to its rate.
        sample_expr = f"min(struct(-ln({uniform}) / (rows * gap) AS wait, x, y))"
        for restart, sample in aggregate(
            weighted.filter("gap > 0"), ["restart"], it=sample_expr
        ).collect():
            restarts[restart] = np.vstack([restarts[restart], sample[1:]])
    return restarts


def _run_kmeans_step(
    points: DataFrame, restarts: Mapping[int, np.ndarray]
) -> dict[int, tuple[np.ndarray, float]]:
    """Return each restart's cluster means and the squared error of its current centers."""
    exact_sum = "double(sum(CAST({} * rows AS DECIMAL(38, 18))))".format
    clusters = aggregate(
        derive_columns(_with_distances(points, restarts), nearest=_NEAREST),
        ["restart", "nearest"],
        x=f"{exact_sum('x')} / sum(rows)",
        y=f"{exact_sum('y')} / sum(rows)",
        error=exact_sum("array_min(distances)"),
    )
    stats = defaultdict(list)
    for restart, _, *values in sorted(clusters.collect()):
        stats[restart].append(values)
    return {
        n: (np.array(rows)[:, :2], np.array(rows)[:, 2].sum())
        for n, rows in stats.items()
    }


def _fit_best_restart(
    points: DataFrame, active_restarts: Mapping[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centers used in the best restart's last assignment, and the cluster means."""
    errors = dict.fromkeys(active_restarts, np.inf)
    results = {}
    for _ in range(MAX_ITERATIONS):
        centers, active_restarts = active_restarts, {}
        for restart, (means, error) in _run_kmeans_step(points, centers).items():
            if len(means) == len(centers[restart]):
                if errors[restart] - error > TOLERANCE * error:
                    active_restarts[restart] = means
                errors[restart], results[restart] = error, (centers[restart], means)
        best = min(errors, key=errors.get)
        if best not in active_restarts:
            break
    return results[best]


def server_size_classes(
    server_list: DataFrame, num_classes: int = CLASS_COUNT
) -> DataFrame:
    """Assign a size class to each server with positive cores and memory.

    Classes are numbered in order of their centers, which are geometric means.
    """
    sized = server_list.filter("cores > 0 AND ram_gb > 0").select(
        "row_id", "cores", "ram_gb"
    )
    servers = derive_columns(sized, x="log2(cores)", y="log2(ram_gb)")
    points = materialize(aggregate(servers, ["x", "y"], rows="count(*)"))
    if points.isEmpty():
        return derive_columns(
            sized, size_class="0", center_cores="cores", center_ram_gb="ram_gb"
        )

    assignment_centers, means = _fit_best_restart(
        points, _initialize_centers(points, num_classes)
    )
    centers = (2 ** means.round(CENTER_DECIMALS)).tolist()
    sorted_clusters = sorted(range(len(centers)), key=centers.__getitem__)
    class_structs = ", ".join(
        f"""struct({sorted_clusters.index(cluster)} AS size_class, {literal(cores)} AS center_cores,
                   {literal(ram_gb)} AS center_ram_gb)"""
        for cluster, (cores, ram_gb) in enumerate(centers)
    )
    with_distances = derive_columns(
        derive_columns(servers, centers=_centers_literal(assignment_centers)),
        distances=_DISTANCES,
    )
    assigned = derive_columns(
        with_distances, found=f"array({class_structs})[{_NEAREST}]"
    )
    return assigned.select(*sized.columns, "found.*")
