"""Deterministic stratified sampling of the fact table for model development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from statmart.operators.joins import salted_join
from statmart.operators.ordered import OrderedGroups
from statmart.plans.lines import drop_null_keys
from statmart.schemas import FACT
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table
from statmart.sources.warehouse import StoredTable, Warehouse


def sample_players(fact: DataFrame, one_in_n: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly `ceil(stratum size / one_in_n)` players per stratum, stratified by each player's lowest `team_id`.

    Players are ranked by a seeded hash of their ID, so selection is uniform within a stratum and reproducible.
    """
    stratum = "stratum_team_id"
    by_player = drop_null_keys(fact).groupBy("player_id")
    players = by_player.agg(
        F.min("team_id").alias(stratum), count("*").alias("fact_rows")
    )
    hashed = players.withColumn("draw", xxhash64(lit(seed), "player_id"))
    ordered = OrderedGroups.of(hashed, [stratum], ["draw", "player_id"])
    stratum_sizes = ordered.rows.groupBy(stratum).agg(
        count("*").alias("stratum_players")
    )
    ranked = salted_join(
        ordered.with_running_totals(turn=lit(1)).rows,
        stratum_sizes,
        [stratum],
        sized_by=ordered.rows,
    )
    sample_size = ceil(col("stratum_players") / one_in_n)
    weight = (col("stratum_players") / sample_size).alias("weight")
    return ranked.filter(col("turn") <= sample_size).select(
        "player_id", stratum, "stratum_players", weight, "fact_rows"
    )


def write_sample(
    table: StoredTable, fact: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Write the full history of the sampled players to `table`, and return the sampled players."""
    sampled_players = materialize(sample_players(fact, one_in_n, seed))
    history = salted_join(
        drop_null_keys(fact),
        sampled_players.select("player_id"),
        ["player_id"],
        "left_semi",
    )
    table.replace(history.select(*fact.columns))
    return sampled_players


def stratified_player_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible 10% sample of each team's players, and write their full history to a sample table."""
    return write_sample(
        Warehouse.scratch(spark).table("player_stats_sample"),
        read_table(spark, data_dir, FACT),
    )
