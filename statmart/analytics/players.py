"""Leaderboards, percentiles and the age curve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    floor,
    isnotnull,
)

from statmart.functions.metrics import ONE_GAME_MINUTES, impact_score, per_minute_rates
from statmart.functions.numbers import safe_divide
from statmart.operators.joins import null_safe_join, salted_join
from statmart.operators.ordered import Distribution, exact_quantiles
from statmart.operators.rows import unpivot_metrics, top_n_per_key
from statmart.plans.lines import (
    current_lines,
    first_per_run,
    latest_per_key,
    get_scored_lines,
    weekly_lines,
    with_impact,
)
from statmart.schemas import COUNTING_STATS, POSITIVE_STATS, FACT, LINE_KEY, PLAYERS
from statmart.session import run_concurrently
from statmart.sources.scratch import materialize, materialize_with_metrics
from statmart.sources.tables import read_table

_QUARTILES = {"impact_p25": 0.25, "impact_median": 0.5, "impact_p75": 0.75}


def build_leaderboards(
    fact: DataFrame, players: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each run's top stat lines by impact and per-minute rate, among those with at least a full game's minutes.

    Ties share a rank and are all kept. Top values are computed first and joined back, so a large tie cannot skew a task.
    """
    leaderboard_key = ["run_date", "metric"]
    qualified = weekly_lines(fact).filter(col("mins") >= ONE_GAME_MINUTES)
    qualified = materialize(
        qualified.select("run_date", *LINE_KEY, "mins", *COUNTING_STATS)
    )
    metric_values = unpivot_metrics(
        qualified,
        ["run_date", *LINE_KEY],
        {"impact": impact_score(), **per_minute_rates(POSITIVE_STATS)},
    )
    top_values = top_n_per_key(
        metric_values.select(*leaderboard_key, "value"),
        leaderboard_key,
        [desc("value")],
        top_n,
    )
    # Safe to broadcast: at most `top_n` values per run and metric.
    top_values = broadcast(
        top_values.groupBy(*leaderboard_key, "value").agg(F.min("place").alias("place"))
    )
    leaders = materialize(metric_values.join(top_values, [*leaderboard_key, "value"]))
    join_keys = ["player_id", "run_date"]
    matched_players = salted_join(
        players, leaders.select(*join_keys), join_keys, "left_semi"
    )
    enriched = salted_join(
        leaders, first_per_run(matched_players, "player_id"), join_keys, "left"
    )
    return enriched.select(
        *leaderboard_key,
        *LINE_KEY,
        "player_name",
        col("value").alias("metric_value"),
        "place"
    )


def stat_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten players by impact and by each per-minute rate."""
    return build_leaderboards(
        read_table(spark, data_dir, FACT), read_table(spark, data_dir, PLAYERS)
    )


def get_top_players(fact: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each team's top current stat lines with at least a full game's minutes, and their points and minutes shares."""
    lines = materialize(
        with_impact(current_lines(fact)).select(*LINE_KEY, "impact", "pts", "mins")
    )
    team_totals = lines.groupBy("team_id").agg(
        F.sum("pts").alias("team_pts"), F.sum("mins").alias("team_mins")
    )
    qualified = lines.filter(isnotnull("impact") & (col("mins") >= ONE_GAME_MINUTES))
    top_players = top_n_per_key(
        qualified, ["team_id"], [desc("impact"), "player_id"], top_n
    )
    return top_players.join(team_totals, "team_id").select(
        "team_id",
        "place",
        "player_id",
        "impact",
        safe_divide(col("pts"), col("team_pts")).alias("points_share"),
        safe_divide(col("mins"), col("team_mins")).alias("minutes_share"),
    )


def team_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's three highest-impact players and their shares of the team's points and minutes."""
    return get_top_players(read_table(spark, data_dir, FACT))


def compute_impact_percentiles(fact: DataFrame) -> DataFrame:
    """Compute each scored current stat line's rank, and its overall and team percentiles (percent at or below it)."""
    lines, observed_metrics = materialize_with_metrics(
        get_scored_lines(current_lines(fact)).select(*LINE_KEY, "impact"), n=count("*")
    )
    overall_dist, team_dist = run_concurrently(
        fact.sparkSession,
        lambda: Distribution.of(lines, [], "impact"),
        lambda: Distribution.of(lines, ["team_id"], "impact"),
    )
    cumulative_count = col("n_up_to")
    overall_ranks = overall_dist.cumulative().select(
        "impact",
        (observed_metrics["n"] - cumulative_count + 1).alias("overall_rank"),
        (100 * cumulative_count / observed_metrics["n"]).alias("overall_percentile"),
    )
    team_ranks = salted_join(
        team_dist.cumulative(), team_dist.sizes(), ["team_id"], sized_by=lines
    )
    team_ranks = team_ranks.select(
        "team_id",
        "impact",
        (100 * cumulative_count / col("n_total")).alias("team_percentile"),
    )
    ranked = salted_join(
        salted_join(lines, overall_ranks, ["impact"]),
        team_ranks,
        ["team_id", "impact"],
        sized_by=lines,
    )
    return ranked.select(*LINE_KEY, *overall_ranks.columns, "team_percentile")


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's exact impact percentile, overall and within their team."""
    return compute_impact_percentiles(read_table(spark, data_dir, FACT))


def aggregate_impact_by_age(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Compute player count, minutes, minute-weighted impact and exact impact quartiles by latest age in whole years."""
    ages = latest_per_key(players, "player_id").select(
        "player_id", floor("age").alias("age_years")
    )
    lines = salted_join(
        get_scored_lines(current_lines(fact)),
        ages,
        ["player_id"],
        "left",
        sized_by=fact,
    )
    lines = materialize(lines.select("player_id", "age_years", "mins", "impact"))
    totals = lines.groupBy("age_years").agg(
        count_distinct("player_id").alias("players"),
        F.sum("mins").alias("total_minutes"),
        (F.sum(col("impact") * col("mins")) / F.sum("mins")).alias("weighted_impact"),
    )
    return null_safe_join(
        totals,
        exact_quantiles(lines, ["age_years"], "impact", _QUARTILES),
        ["age_years"],
    )


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report playing time and impact by age. Players of unknown age are grouped separately."""
    return aggregate_impact_by_age(
        read_table(spark, data_dir, FACT), read_table(spark, data_dir, PLAYERS)
    )
