"""Build and publish the team marts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from statmart.functions.metrics import impact_score
from statmart.functions.numbers import safe_divide
from statmart.functions.times import job_timestamp, utc_now
from statmart.models.incremental import INCREMENTAL, merge_pending_runs
from statmart.models.views import register_staging_views
from statmart.plans.enrichment import enrich_with_duplicate_counts, merge_all_runs
from statmart.plans.marts import (
    BOX_SCORE,
    MART_KEY,
    SCORE,
    join_team_names,
    order_by_impact,
    per_minute_stats,
    build_player_team_own_scores,
    player_team_pairs,
    build_player_team_shared_scores,
    ranked_team_summary,
)
from statmart.schemas import COUNTING_STATS, LINE_KEY, STAGED_NAMES, TEAM_NAMES
from statmart.sources.scratch import freeing_scratch, materialize
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse

PER_MINUTE = "stats_per_minute"
PLAYER_TEAM = "player_team"
PLAYER_TEAM_SCORES = "player_team_scores"
MART = "team_mart"
WEEKLY_MARTS = "weekly_team_marts"

MART_SCHEMA = {
    **dict.fromkeys(MART_KEY, "string"),
    "total_players": "bigint",
    "win_pct": "double",
    "avg_player_impact": "double",
    **{f"avg_total_{STAGED_NAMES[name]}": "double" for name in COUNTING_STATS},
    "impact_rank": "bigint",
    "loaded_at": "timestamp_ntz",
}

_ROW_IDS = (*LINE_KEY, "team_abbreviation")


@freeing_scratch()
def publish_marts(
    warehouse: Warehouse,
    stats: DataFrame,
    team_names: DataFrame,
    run_time: datetime | None = None,
    run: date | None = None,
) -> DataFrame:
    """Rebuild the per-minute, player-team and mart tables from the incremental table, and return the mart."""
    per_minute = warehouse.table(PER_MINUTE).replace(per_minute_stats(stats, _ROW_IDS))
    player_team = warehouse.table(PLAYER_TEAM).replace(
        build_player_team_shared_scores(stats, per_minute, team_names)
    )
    mart = ranked_team_summary(player_team).withColumn(
        "loaded_at", job_timestamp(run_time)
    )
    return warehouse.table(MART).replace(mart, run)


def register_player_team_view(warehouse: Warehouse) -> DataFrame:
    """Register the `player_team_scores` view, which expands the published player-team rows to one row per joined pair.

    The stored table represents the join fan-out as weights, which is all the mart needs.
    """
    pairs = player_team_pairs(
        warehouse.table(PLAYER_TEAM).read(), warehouse.table(PER_MINUTE).read()
    )
    pairs.createOrReplaceTempView(PLAYER_TEAM_SCORES)
    return pairs


def build_models(
    warehouse: Warehouse,
    raw: RawTables,
    team_names: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Register the staging views, merge pending runs, publish the marts, and return the team mart."""
    run_time = run_time or utc_now()
    register_staging_views(raw, run_time)
    mart = publish_marts(
        warehouse,
        merge_pending_runs(warehouse.table(INCREMENTAL), raw),
        team_names,
        run_time,
    )
    register_player_team_view(warehouse)
    return mart


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models from the raw tables, and return the ranked summary per team and coach."""
    raw = RawTables.read(spark, data_dir)
    team_names = read_table(spark, data_dir, TEAM_NAMES)
    return order_by_impact(build_models(Warehouse.scratch(spark), raw, team_names))


def with_impact_score(stats: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the mart input columns and add the impact score. Materialized because the self-join reads it twice."""
    score = impact_score(staged=True).alias(SCORE)
    return materialize(
        stats.select(
            *extra_columns, *_ROW_IDS, "coach_name", *BOX_SCORE, score, "loaded_at"
        )
    )


def rebuild_weekly_marts(
    warehouse: Warehouse, raw: RawTables, team_names: DataFrame
) -> DataFrame:
    """Rebuild the mart partition of each run in `raw` from that run's data alone. Other partitions are unchanged."""
    stats = with_impact_score(enrich_with_duplicate_counts(raw), "run_date", "copies")
    player_team = build_player_team_shared_scores(
        stats, stats, team_names, by=["run_date"], copies="copies"
    )
    return warehouse.table(WEEKLY_MARTS).replace_partitions(
        ranked_team_summary(player_team, ["run_date"]), "run_date"
    )


def full_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the team mart for every week, without incremental state."""
    raw = RawTables.read(spark, data_dir)
    team_names = read_table(spark, data_dir, TEAM_NAMES)
    return rebuild_weekly_marts(Warehouse.scratch(spark), raw, team_names)


def player_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the player-team table with one row per joined pair: a player with k rows fans out to k * k."""
    stats = with_impact_score(merge_all_runs(RawTables.read(spark, data_dir)))
    pairs = player_team_pairs(
        join_team_names(stats, read_table(spark, data_dir, TEAM_NAMES)), stats
    )
    return Warehouse.scratch(spark).table(PLAYER_TEAM_SCORES).replace(pairs)


def team_summary_own_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team mart without join fan-out: each row is counted once, with only its own score."""
    stats = merge_all_runs(RawTables.read(spark, data_dir))
    return ranked_team_summary(
        build_player_team_own_scores(stats, read_table(spark, data_dir, TEAM_NAMES))
    )


def measure_join_fanout(player_team: DataFrame) -> DataFrame:
    """Return row counts and points per mart key before and after joining on player alone, and the points ratio."""
    totals = player_team.groupBy(*MART_KEY).agg(
        count("*").alias("own_rows"),
        F.sum("pairings").alias("joined_rows"),
        F.sum("points").alias("own_points"),
        F.sum(col("points") * col("pairings")).alias("joined_points"),
    )
    return totals.withColumn(
        "inflation", safe_divide(col("joined_points"), col("own_points"))
    )


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the fan-out from joining on player alone inflates each team's published points."""
    stats = with_impact_score(merge_all_runs(RawTables.read(spark, data_dir)))
    return measure_join_fanout(
        build_player_team_shared_scores(
            stats, stats, read_table(spark, data_dir, TEAM_NAMES)
        )
    )
