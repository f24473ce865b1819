"""Staging views and the row-level models built on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, when

from statmart.functions.times import job_timestamp
from statmart.operators.rows import union_with_label
from statmart.plans.enrichment import enrich_player_stats
from statmart.plans.marts import per_minute_stats
from statmart.plans.staging import stage_fact, staging_views
from statmart.schemas import FACT, FILE_SCHEMAS, LINE_KEY, PLAYERS, TEAMS
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse

STAGED_FACT = f"stg_{FACT}"

# The published labels; both start with a space.
_NO_NICKNAME = " No Nickname"
_HAS_NICKNAME = " Has Nickname"


def register_staging_views(
    raw: RawTables, run_time: datetime | None = None
) -> dict[str, DataFrame]:
    """Register the four staging relations as temp views and return them by name."""
    spark = raw.fact.sparkSession
    views = staging_views(raw, run_time)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in views}


def stage_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the raw fact as the view `stg_fact_player_stats`, under readable column names."""
    return register_staging_views(RawTables.read(spark, data_dir))[STAGED_FACT]


def stage_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose players, teams and coaches as staging views and return their union."""
    views = register_staging_views(RawTables.read(spark, data_dir))
    dimensions = union_with_label(
        {name: view for name, view in views.items() if name != STAGED_FACT}, "view_name"
    )
    attributes = (
        *FILE_SCHEMAS[PLAYERS],
        *FILE_SCHEMAS[TEAMS],
        "coach_id",
        "coach_name",
    )
    return dimensions.select(
        "view_name", "line_id", "run_date", *attributes, "loaded_at"
    )


def enriched_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its run's player, team and head coaches. Two head coaches fan out to two rows."""
    return enrich_player_stats(RawTables.read(spark, data_dir))


def stats_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store five per-minute rates and the impact score for every fact row of every run."""
    rates = per_minute_stats(
        stage_fact(read_table(spark, data_dir, FACT)),
        ["line_id", "run_date", *LINE_KEY],
    )
    return Warehouse.scratch(spark).table("line_stats_per_minute").replace(rates)


def nickname_flag(players: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Flag whether each player's nickname is non-empty after trimming spaces."""
    flag = when(trim("nickname") != "", _HAS_NICKNAME).otherwise(_NO_NICKNAME)
    return players.drop("age").withColumns(
        {"nickname_flag": flag, "queried_at": job_timestamp(run_time)}
    )


def player_nickname_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which players have a nickname."""
    return nickname_flag(read_table(spark, data_dir, PLAYERS))
