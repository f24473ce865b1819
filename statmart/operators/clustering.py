"""Feature standardisation, and k-means that is deterministic regardless of input order or partitioning."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    lit,
    ln,
    max_by,
    min_by,
    pmod,
    posexplode,
    sqrt,
    stddev_pop,
    when,
    xxhash64,
)

from statmart.sources.scratch import materialize_with_metrics

_MAX_ITERATIONS = 100
_SQUARED_DISTANCE_EPSILON = 1e-20


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and population standard deviation. A constant column has a standard deviation of 0."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> tuple[Self, DataFrame]:
        """Fit the scaling while materializing `df` in a single pass; return it with the materialized DataFrame."""

        def stddev_or_zero(name: str) -> Column:
            return when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)

        means = {f"mean_{name}": coalesce(avg(name), lit(0.0)) for name in columns}
        stddevs = {f"deviation_{name}": stddev_or_zero(name) for name in columns}
        materialized_df, metrics = materialize_with_metrics(df, **means, **stddevs)
        return (
            cls(
                columns,
                [metrics[name] for name in means],
                [metrics[name] for name in stddevs],
            ),
            materialized_df,
        )

    def vector(self) -> Column:
        """Return the standardised columns as an array, with 0 for constant columns."""
        stats = zip(self.columns, self.means, self.deviations)
        return array(
            *(
                (col(name) - mean) / stddev if stddev else lit(0.0)
                for name, mean, stddev in stats
            )
        )


def squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of squared distances from the row's `vector` to each centroid."""

    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"power(vector[{dim}] - {value!r}D, 2)"
            for dim, value in enumerate(centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")


def nearest_centre(centroids: np.ndarray) -> Column:
    """Return the zero-based index of the centroid nearest to the row's `vector`."""
    sq_distances = squared_distances(centroids)
    return array_position(sq_distances, array_min(sq_distances)).cast("int") - 1


def kmeans(
    points: DataFrame,
    id_cols: Sequence[str],
    k: int,
    tolerance: float = 0.005,
    n_starts: int = 12,
    trial_iterations: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster standardised points; return them with their `cluster` and `distance` to its centroid, and the centroids.

    Each of the `n_starts` initialisations runs `trial_iterations` of Lloyd's algorithm. The best continues until the
    fraction of points closer to another cluster's centroid is at most `tolerance`. Each iteration is one aggregation
    over all points. There are fewer than `k` clusters only if there are fewer than `k` distinct vectors.
    """
    centroids = _select_best_start(
        points, _init_kmeans_plus_plus(points, id_cols, k, n_starts), trial_iterations
    )
    if not len(centroids):
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)}), centroids
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        means, reassigned_fraction, farthest_point = _run_lloyd_iteration(
            points, centroids, prev_centroids
        )
        if len(means) < k and farthest_point is not None:
            prev_centroids = None
            centroids = np.vstack([means, farthest_point])
        elif reassigned_fraction <= tolerance:
            assigned = points.withColumn("cluster", nearest_centre(prev_centroids))
            return (
                assigned.withColumn(
                    "distance", sqrt(get(squared_distances(centroids), "cluster"))
                ),
                centroids,
            )
        else:
            prev_centroids = centroids if len(centroids) == len(means) else None
            centroids = means
    raise ArithmeticError(f"The groups have not settled after {_MAX_ITERATIONS} passes")


def _run_lloyd_iteration(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[np.ndarray, float, list[float] | None]:
    """Return the non-empty clusters' means, the reassigned fraction and the point farthest from its centroid."""
    is_reassigned = (
        lit(True)
        if prev_centroids is None
        else nearest_centre(prev_centroids) != col("cluster")
    )
    assigned = points.withColumns(
        {
            "cluster": nearest_centre(centroids),
            "gap": array_min(squared_distances(centroids)),
        }
    )
    summary = assigned.groupBy("cluster").agg(
        array(*(avg(col("vector")[dim]) for dim in range(centroids.shape[1]))).alias(
            "mean"
        ),
        count("*").alias("n"),
        count_if(is_reassigned).alias("moved"),
        F.max("gap").alias("gap"),
        array(
            *(max_by(col("vector")[dim], "gap") for dim in range(centroids.shape[1]))
        ).alias("farthest"),
    )
    clusters = sorted(summary.collect())
    widest = max(clusters, key=lambda row: row.gap)
    reassigned_fraction = sum(row.moved for row in clusters) / sum(
        row.n for row in clusters
    )
    return (
        np.array([row.mean for row in clusters]),
        reassigned_fraction,
        widest.farthest if widest.gap > _SQUARED_DISTANCE_EPSILON else None,
    )


def _assign_clusters_per_start(points: DataFrame, starts: np.ndarray) -> DataFrame:
    """Return one row per point and `start`, with the nearest `cluster` and the squared distance to it as `gap`."""
    _, n_centroids, n_dims = starts.shape
    starts_col = from_json(
        lit(json.dumps(starts.tolist())), "array<array<array<double>>>"
    )
    starts_col = (
        points.sparkSession.range(1, numPartitions=1).select(starts_col).scalar()
    )
    sq_distances = (
        " + ".join(
            f"power(vector[{dim}] - centres[{cluster}][{dim}], 2)"
            for dim in range(n_dims)
        )
        for cluster in range(n_centroids)
    )
    df = points.withColumn("starts", starts_col).select(
        *points.columns, posexplode("starts").alias("start", "centres")
    )
    df = df.withColumn("squares", expr(f"array({', '.join(sq_distances)})")).withColumn(
        "gap", array_min("squares")
    )
    return df.withColumn("cluster", array_position("squares", col("gap")) - 1)


def _init_kmeans_plus_plus(
    points: DataFrame, id_cols: Sequence[str], k: int, n_starts: int
) -> np.ndarray:
    """Sample the centroids of `n_starts` k-means++ initialisations in the same `k` passes.

    Each point gets an exponentially distributed sampling key, derived from a hash of its ids, with a rate equal to its
    squared distance to the nearest existing centroid. Taking the minimum key samples in proportion to that rate.
    """
    first_point = points.first()
    starts = np.empty((n_starts, 0, len(first_point.vector) if first_point else 0))
    df = points.select(
        "*", explode(lit(list(range(n_starts)))).alias("start"), lit(1.0).alias("gap")
    )
    for step in range(k):
        key = -ln(
            (pmod(xxhash64(*id_cols, "start", lit(step)), lit(2**52)) + 1) / 2**52
        ) / col("gap")
        centroid = array(
            *(min_by(col("vector")[dim], "wait") for dim in range(starts.shape[2]))
        )
        samples = (
            df.filter(col("gap") > _SQUARED_DISTANCE_EPSILON)
            .withColumn("wait", key)
            .groupBy("start")
            .agg(centroid)
            .collect()
        )
        if len(samples) < n_starts:
            break
        starts = np.concatenate(
            [starts, [[vector] for _, vector in sorted(samples)]], axis=1
        )
        df = _assign_clusters_per_start(points, starts)
    return starts


def _select_best_start(
    points: DataFrame, starts: np.ndarray, n_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all initialisations at once and return the centroids with the lowest inertia."""
    inertia = np.zeros(len(starts))
    mean = array(*(avg(col("vector")[dim]) for dim in range(starts.shape[2])))
    for _ in range(n_iterations if starts.size else 0):
        clusters = (
            _assign_clusters_per_start(points, starts)
            .groupBy("start", "cluster")
            .agg(mean, F.sum("gap"))
            .collect()
        )
        inertia[:] = 0
        for start, cluster, centroid, cluster_inertia in sorted(clusters):
            starts[start, cluster] = centroid
            inertia[start] += cluster_inertia
    return starts[np.flatnonzero(np.isclose(inertia, inertia.min(), rtol=1e-9))[0]]
