"""Exact k-nearest neighbour search for low-dimensional vectors.

A k-d tree, stored as one table per level, partitions the space into cells of bounded size. Each point is first queried
against its own cell, giving an upper bound on the distance to its k-th neighbour. Only the other cells within that
radius are then searched, so the work per point doesn't grow with the data and no neighbour is missed.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    expr,
    get,
    inline,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from statmart.operators.joins import HotKeys, lookup_join, salted_join
from statmart.operators.rows import top_n_per_key
from statmart.sources.scratch import materialize, materialize_with_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell's ID is the path of child indices from the root.
_ROOT = ""
_SPLIT_QUANTILES = [0.25, 0.5, 0.75]
_SKETCH_ACCURACY = 100
_QUERIES_PER_BLOCK = 64
_ROUNDING_MARGIN = 1 + 1e-9
_LOCATED_POINT_SCHEMA = "id bigint, vector array<double>, cell string, radius double"
_NEIGHBOURS_SCHEMA = "neighbours array<bigint>, distances array<double>"


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 2_048
) -> DataFrame:
    """Return the `k` nearest neighbours of each point (`id`, `vector`), excluding the point itself.

    Each row has `id`, `place` (the rank), `neighbour` and Euclidean `distance`. Ties are broken by the lower ID.
    `points` is read more than once.
    """
    if cell_size <= k:
        raise ValueError("A cell must be able to hold a point and all its neighbours")
    # Among points with identical vectors, only the lowest k + 1 IDs can be selected as neighbours.
    candidates = top_n_per_key(points, ["vector"], ["id"], k + 1)
    candidates = materialize(
        candidates.withColumns({"cell": lit(_ROOT), "radius": lit(math.inf)})
    )
    indexed_points, levels = _build_tree(
        candidates.drop("place"), dimensions, cell_size
    )

    def search_own_cell(cell: pa.Table) -> pa.Table:
        return pa.table(
            [*cell.columns, *_search_cell(cell, cell, k)],
            [*cell.column_names, "neighbours", "distances"],
        )

    def search_other_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        return pa.table(
            [queries["id"], *_search_cell(queries, cell, k)],
            ["id", "neighbours", "distances"],
        )

    own_cell_matches = indexed_points.select("id", "vector", "cell", "radius").groupBy(
        "cell"
    )
    own_cell_matches = own_cell_matches.applyInArrow(
        search_own_cell, f"{_LOCATED_POINT_SCHEMA}, {_NEIGHBOURS_SCHEMA}"
    )
    radius = coalesce(get("distances", k - 1), "radius")
    own_cell_matches = materialize(
        own_cell_matches.withColumns(
            {"radius": radius, "home": col("cell"), "cell": lit(_ROOT)}
        )
    )
    routed_queries = materialize(_route_queries(own_cell_matches, levels, dimensions))
    hot_cells = HotKeys.find(routed_queries, ["cell"], split_by=["id"])
    points_by_cell = hot_cells.copy(
        indexed_points.select("id", "vector", "cell")
    ).groupBy(*hot_cells.columns)
    other_cell_matches = (
        hot_cells.spread(routed_queries)
        .groupBy(*hot_cells.columns)
        .cogroup(points_by_cell)
        .applyInArrow(search_other_cell, f"id bigint, {_NEIGHBOURS_SCHEMA}")
    )
    matches = own_cell_matches.select(*other_cell_matches.columns).union(
        other_cell_matches
    )
    pairs = matches.select(
        "id",
        inline(arrays_zip("neighbours", "distances")).alias("neighbour", "distance"),
    )
    nearest = top_n_per_key(pairs, ["id"], ["distance", "neighbour"], k)
    return nearest.select("id", "place", "neighbour", "distance").unionByName(
        _get_excess_duplicate_neighbours(points, candidates, k)
    )


def _get_excess_duplicate_neighbours(
    points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the neighbours of points excluded from `candidates`: the `k` lowest IDs with the same vector."""
    duplicate_groups = (
        candidates.groupBy("vector")
        .agg(array_sort(collect_list("id")).alias("ids"))
        .filter(size("ids") > k)
    )
    excess_points = salted_join(points, duplicate_groups, ["vector"]).filter(
        col("id") > array_max("ids")
    )
    pairs = excess_points.select(
        "id", posexplode(F.slice("ids", 1, k)).alias("place", "neighbour")
    )
    return pairs.withColumns({"place": col("place") + 1, "distance": lit(0.0)})


def _build_tree(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf `cell` and a `radius` bounding their neighbours, and each level's splits."""
    levels = []
    while True:
        splits, metrics = materialize_with_metrics(
            _compute_splits(points, dimensions, cell_size), cells=count("*")
        )
        if not metrics["cells"]:
            return points, levels
        levels.append(splits)
        child = expr(
            " + ".join(
                f"int(vector[axis] > cuts[{i}])" for i in range(len(_SPLIT_QUANTILES))
            )
        )
        reassigned = lookup_join(points, splits, ["cell"]).select(
            "id",
            "vector",
            _child_cell(child).alias("cell"),
            coalesce("diameter", "radius").alias("radius"),
        )
        points = materialize(reassigned)


def _compute_splits(points: DataFrame, dimensions: int, cell_size: int) -> DataFrame:
    """Return the widest `axis`, its split thresholds (`cuts`) and the `diameter` of each cell above `cell_size`."""

    def compute_axis_stats(axis: int) -> Column:
        value = col("vector")[axis]
        thresholds = percentile_approx(value, _SPLIT_QUANTILES, _SKETCH_ACCURACY)
        spreads = (thresholds[len(_SPLIT_QUANTILES) - 1] - thresholds[0]).alias(
            "middle"
        ), (F.max(value) - F.min(value)).alias("range")
        bounds = F.min(value).alias("least"), F.max(value).alias("greatest")
        return struct(
            *spreads, lit(axis).alias("axis"), thresholds.alias("cuts"), *bounds
        )

    def adjust_threshold(threshold: Column) -> Column:
        """Replace a threshold at the maximum, which splits nothing, with the midpoint or, failing that, the minimum."""
        min_value = col("widest.least")
        max_value = col("widest.greatest")
        midpoint = (min_value + max_value) / 2
        return (
            when(threshold < max_value, threshold)
            .when(midpoint < max_value, midpoint)
            .otherwise(min_value)
        )

    cell_stats = points.groupBy("cell").agg(
        count("*").alias("n"),
        array(*map(compute_axis_stats, range(dimensions))).alias("axes"),
    )
    squared_diameter = aggregate(
        "axes", lit(0.0), lambda acc, axis: acc + axis["range"] ** 2
    )
    return (
        cell_stats.filter(col("n") > cell_size)
        .withColumn("widest", array_max("axes"))
        .select(
            "cell",
            "widest.axis",
            array_sort(transform("widest.cuts", adjust_threshold)).alias("cuts"),
            sqrt(squared_diameter).alias("diameter"),
        )
    )


def _child_cell(child: Column) -> Column:
    return when(isnull("axis"), col("cell")).otherwise(
        concat("cell", child.cast("string"))
    )


def _route_queries(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Route each query from the root to every leaf cell within its radius, excluding its own cell (`home`).

    `gaps` holds the per-axis distances from the query to the current cell, and `squared` holds their sum of squares.
    """
    initial_columns = {"gaps": lit([0.0] * dimensions), "squared": lit(0.0)}
    queries = queries.select("id", "vector", "radius", "home", "cell").withColumns(
        initial_columns
    )
    children = explode_outer(sequence(lit(0), array_size("cuts")))
    axis_distance = expr(
        "greatest(gaps[axis], get(cuts, child - 1) - vector[axis], vector[axis] - get(cuts, child))"
    )
    child_columns = {
        "cell": _child_cell(col("child")),
        "gaps": array(
            *(
                expr(f"if(axis = {axis}, gap, gaps[{axis}])")
                for axis in range(dimensions)
            )
        ),
        "squared": expr("squared + nvl(power(gap, 2) - power(gaps[axis], 2), 0)"),
    }
    is_within_radius = sqrt("squared") <= col("radius") * _ROUNDING_MARGIN
    for splits in levels:
        expanded = (
            lookup_join(queries, splits, ["cell"])
            .withColumn("child", children)
            .withColumn("gap", axis_distance)
        )
        queries = (
            expanded.withColumns(child_columns)
            .select(*queries.columns)
            .filter(is_within_radius)
        )
    return queries.filter(col("cell") != col("home")).select(
        "id", "vector", "radius", "cell"
    )


def _search_cell(
    queries: pa.Table, cell: pa.Table, k: int
) -> tuple[pa.Array, pa.Array]:
    """Return the IDs and distances of each query's `k` nearest other points in the cell, within its radius."""
    neighbours = np.zeros((queries.num_rows, k), np.int64)
    distances = np.full((queries.num_rows, k), np.inf)
    if queries.num_rows and cell.num_rows:
        cell = cell.sort_by("id")
        point_ids = cell["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        point_coords = _coordinates(cell)
        query_coords = _coordinates(queries)
        for start in range(0, queries.num_rows, _QUERIES_PER_BLOCK):
            block = slice(start, start + _QUERIES_PER_BLOCK)
            sq_distances = sum(
                np.subtract.outer(query_axis[block], point_axis) ** 2
                for query_axis, point_axis in zip(query_coords, point_coords)
            )
            sq_distances[np.equal.outer(query_ids[block], point_ids)] = np.inf
            for rank in range(k):
                nearest = np.arange(len(sq_distances)), sq_distances.argmin(axis=1)
                neighbours[block, rank], distances[block, rank] = point_ids[
                    nearest[1]
                ], np.sqrt(sq_distances[nearest])
                sq_distances[nearest] = np.inf
    valid_mask = np.isfinite(distances) & (
        distances <= queries["radius"].to_numpy()[:, None] * _ROUNDING_MARGIN
    )
    offsets = np.concatenate([[0], valid_mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, neighbours[valid_mask]
    ), pa.ListArray.from_arrays(offsets, distances[valid_mask])


def _coordinates(points: pa.Table) -> np.ndarray:
    return (
        points["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(points.num_rows, -1)
        .T.copy()
    )
