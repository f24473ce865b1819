"""Player similarity and clustering on standardised points, rebounds, assists, steals and blocks per minute."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from statmart.functions.metrics import TWO_GAMES_MINUTES, per_minute_rates
from statmart.operators.clustering import Scaling, kmeans, nearest_centre
from statmart.operators.neighbours import nearest_neighbours
from statmart.operators.rows import create_literal_df
from statmart.plans.lines import current_lines, filter_valid_counts
from statmart.schemas import POSITIVE_STATS, FACT, LINE_KEY
from statmart.sources.tables import read_table
from statmart.sources.warehouse import StoredTable, Warehouse

_MODEL_SCHEMA = {
    "measure": "string",
    "mean": "double",
    "deviation": "double",
    "centres": "array<double>",
}


def _compute_qualified_rates(totals: DataFrame, *id_cols: str) -> DataFrame:
    qualified = totals.filter(col("mins") >= TWO_GAMES_MINUTES)
    return qualified.withColumns(per_minute_rates(POSITIVE_STATS)).select(
        *id_cols, *POSITIVE_STATS
    )


def find_nearest_players(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` nearest neighbours of each player with at least two games' worth of minutes across all teams."""
    lines = filter_valid_counts(current_lines(fact), POSITIVE_STATS).filter(
        col("mins") > 0
    )
    totals = lines.groupBy("player_id").agg(
        *(F.sum(name).alias(name) for name in ("mins", *POSITIVE_STATS))
    )
    scaler, rates = Scaling.learn(
        _compute_qualified_rates(totals, "player_id"), POSITIVE_STATS
    )
    vectors = rates.select(
        col("player_id").alias("id"), scaler.vector().alias("vector")
    )
    return nearest_neighbours(vectors, len(POSITIVE_STATS), k).toDF(
        "player_id", "place", "neighbour_id", "distance"
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five players most similar to each player by per-minute profile, for scouting replacements."""
    return find_nearest_players(read_table(spark, data_dir, FACT))


def _compute_line_rates(fact: DataFrame) -> DataFrame:
    return _compute_qualified_rates(
        filter_valid_counts(current_lines(fact), POSITIVE_STATS), *LINE_KEY
    )


def fit_archetypes(model_table: StoredTable, fact: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on current stat lines with at least two games' worth of minutes, and store the scaler and centroids.

    Returns each line's `archetype` and its `distance` to that cluster's centroid.
    """
    scaler, rates = Scaling.learn(_compute_line_rates(fact), POSITIVE_STATS)
    clustered, centroids = kmeans(
        rates.select(*LINE_KEY, scaler.vector().alias("vector")), LINE_KEY, k
    )
    model_rows = zip(
        POSITIVE_STATS, scaler.means, scaler.deviations, centroids.T.tolist()
    )
    model_table.replace(create_literal_df(model_table.spark, model_rows, _MODEL_SCHEMA))
    return clustered.select(*LINE_KEY, col("cluster").alias("archetype"), "distance")


def assign_archetypes(model_table: StoredTable, fact: DataFrame) -> DataFrame:
    """Assign the nearest stored `archetype` to each current stat line with at least two games' worth of minutes."""
    feature_cols, means, stddevs, centroids = zip(*model_table.read().collect())
    vectors = _compute_line_rates(fact).withColumn(
        "vector", Scaling(feature_cols, means, stddevs).vector()
    )
    return vectors.select(
        *LINE_KEY, nearest_centre(np.array(centroids).T).alias("archetype")
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playing styles by their per-minute rates."""
    return fit_archetypes(
        Warehouse.scratch(spark).table("archetype_model"),
        read_table(spark, data_dir, FACT),
    )
