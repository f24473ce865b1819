"""Player transfers and the resulting graph of teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
)

from statmart.functions.metrics import impact_score
from statmart.operators.graphs import connected_components, pagerank
from statmart.operators.joins import salted_join
from statmart.operators.ordered import OrderedGroups
from statmart.plans.lines import drop_null_keys
from statmart.schemas import FACT, LINE_KEY
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table


def find_transfers(fact: DataFrame) -> DataFrame:
    """Return one row per transfer between a player's consecutive teams, ordered by first appearance.

    Impact at each team comes from the player's current stat line there. A placeholder id may appear with every
    team, in which case its rows are sorted in slices to handle the skew.
    """
    recency_key = struct("run_date", bitwise_not("line_id"))
    stints = drop_null_keys(fact).groupBy(*LINE_KEY)
    stints = stints.agg(
        F.min("run_date").alias("joined"),
        max_by(impact_score(), recency_key).alias("impact"),
    )
    ordered_stints = OrderedGroups.of(
        stints, ["player_id"], ["joined", "team_id"], sized_by=drop_null_keys(fact)
    )
    transitions = (
        ordered_stints.with_running_totals(move_no=lit(1))
        .with_next("to", ["team_id", "joined", "impact"])
        .rows
    )
    return transitions.filter(isnotnull("to")).select(
        "player_id",
        col("move_no").cast("int"),
        col("team_id").alias("from_team_id"),
        col("to.team_id").alias("to_team_id"),
        col("to.joined").alias("moved_on"),
        col("impact").alias("impact_before"),
        col("to.impact").alias("impact_after"),
    )


def player_team_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List player transfers, with each player's impact at the old and the new team."""
    return find_transfers(read_table(spark, data_dir, FACT))


def find_transfer_markets(fact: DataFrame) -> DataFrame:
    """Return each team with the lowest team id, team count and player count of its market (connected component).

    Linking each of a player's teams to the one with the lowest id gives the same components as linking every pair.
    """
    player_teams = materialize(
        fact.filter(isnotnull("team_id")).select(*LINE_KEY).distinct()
    )
    min_team_ids = materialize(
        drop_null_keys(player_teams)
        .groupBy("player_id")
        .agg(F.min("team_id").alias("other"))
    )
    edges = salted_join(player_teams, min_team_ids, ["player_id"]).select(
        col("team_id").alias("node"), "other"
    )
    # Count each player only under their lowest team id, so counts are additive across a market's teams.
    player_counts = min_team_ids.groupBy(col("other").alias("team_id")).agg(
        count("*").alias("players")
    )
    teams = (
        player_teams.select("team_id").distinct().join(player_counts, "team_id", "left")
    )
    teams = teams.join(
        connected_components(edges).withColumnRenamed("node", "team_id"),
        "team_id",
        "left",
    )
    teams = materialize(
        teams.select(
            "team_id", coalesce("component", "team_id").alias("market_id"), "players"
        )
    )
    market_sizes = teams.groupBy("market_id").agg(
        count("*").alias("market_teams"),
        coalesce(F.sum("players"), lit(0)).alias("market_players"),
    )
    return salted_join(teams, market_sizes, ["market_id"]).select(
        "team_id", *market_sizes.columns
    )


def team_transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into markets: connected components of teams linked by shared players."""
    return find_transfer_markets(read_table(spark, data_dir, FACT))


def compute_team_pagerank(fact: DataFrame) -> DataFrame:
    """Compute each team's arrivals, departures and PageRank in the transfer graph."""
    edges = find_transfers(fact).groupBy(
        col("from_team_id").alias("node"), col("to_team_id").alias("target")
    )
    edges = materialize(edges.agg(count("*").alias("weight")))
    nodes = fact.select(col("team_id").alias("node")).dropna().distinct()
    arrivals = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    departures = edges.groupBy("node").agg(F.sum("weight").alias("moves_out"))
    ranked = (
        pagerank(nodes, edges)
        .join(arrivals, "node", "left")
        .join(departures, "node", "left")
    )
    count_cols = ["moves_in", "moves_out"]
    return ranked.select(col("node").alias("team_id"), *count_cols, "score").fillna(
        0, count_cols
    )


def team_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams by transfer PageRank, which gives more weight to arrivals from highly ranked teams."""
    return compute_team_pagerank(read_table(spark, data_dir, FACT))
