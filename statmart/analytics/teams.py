"""Team rankings, coach tenures and the effects of coaching changes.

Windows are partitioned by team, or by team and coach, after the data is reduced to one row per key and run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    when,
)

from statmart.functions.logic import all_present
from statmart.functions.metrics import production
from statmart.functions.numbers import round_half_up
from statmart.operators.joins import HotKeys
from statmart.operators.ordered import rank_rounded
from statmart.operators.versions import find_unchanged_intervals
from statmart.plans.lines import get_scored_lines, deduplicate_timelines, weekly_lines
from statmart.plans.runs import next_run, previous_run, run_dates
from statmart.plans.staging import coach_name
from statmart.schemas import COACHES, FACT
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table

_MIN_NEW_MINUTES = 1


def compute_rank_movement(fact: DataFrame) -> DataFrame:
    """Compute each team's mean impact and rank per run, and its rank change since the previous run."""
    team_averages = get_scored_lines(weekly_lines(fact)).groupBy("run_date", "team_id")
    team_averages = materialize(
        team_averages.agg(round_half_up(avg("impact")).alias("avg_player_impact"))
    )
    ranked = rank_rounded(
        team_averages, ["run_date"], "avg_player_impact", "impact_rank"
    )
    team_window = Window.partitionBy("team_id").orderBy("run_date")
    has_previous_rank = lag("run_date").over(team_window) == previous_run(
        run_dates(fact)
    )
    with_previous_rank = ranked.withColumn(
        "previous_rank", when(has_previous_rank, lag("impact_rank").over(team_window))
    )
    return with_previous_rank.withColumn(
        "places_gained", col("previous_rank") - col("impact_rank")
    )


def team_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by average player impact in every run, and show how many places each gained or lost."""
    return compute_rank_movement(read_table(spark, data_dir, FACT))


def compute_tenures(coaches: DataFrame) -> DataFrame:
    """Return one row per interval of consecutive runs that list a coach at a team, using the interval's latest name."""
    runs = run_dates(coaches)
    key_cols = ["team_id", "coach_id"]
    return find_unchanged_intervals(
        deduplicate_timelines(coaches, *key_cols),
        key_cols,
        "run_date",
        previous_run(runs),
    ).select(
        *key_cols,
        coach_name(),
        col("first_batch").alias("first_run"),
        col("run_date").alias("last_run"),
        col("n_batches").alias("runs"),
        next_run(runs).isNull().alias("is_current"),
    )


def coach_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each head coach's tenures with each team from the weekly coach lists."""
    return compute_tenures(read_table(spark, data_dir, COACHES))


def find_coaching_changes(coaches: DataFrame) -> DataFrame:
    """Return each coaching change, with the last run before it and the last run of the new coach's tenure.

    If a team has several coaches in a run, the lowest id is used. Runs with no coach for the team are skipped.
    """
    by_team_run = coaches.filter(all_present(["team_id", "coach_id"])).groupBy(
        "team_id", col("run_date").alias("run")
    )
    team_window = Window.partitionBy("team_id")
    ordered_window = team_window.orderBy("run")
    coach_history = by_team_run.agg(
        F.min("coach_id").alias("new_coach_id")
    ).withColumns(
        {
            "old_coach_id": lag("new_coach_id").over(ordered_window),
            "before_run": lag("run").over(ordered_window),
            "last_run": F.max("run").over(team_window),
        }
    )
    return coach_history.filter(col("old_coach_id") != col("new_coach_id")).select(
        "team_id",
        col("run").alias("changed_on"),
        "old_coach_id",
        "new_coach_id",
        "before_run",
        coalesce(lead("before_run").over(ordered_window), "last_run").alias(
            "after_run"
        ),
    )


def compute_coaching_change_effects(fact: DataFrame, coaches: DataFrame) -> DataFrame:
    """Compute impact before each coaching change and over the same players' minutes under the new coach."""
    change_key = ["team_id", "changed_on"]
    changes = materialize(find_coaching_changes(coaches))
    boundary_runs = changes.select(
        *change_key, explode(array("before_run", "after_run")).alias("run_date")
    )
    # Few of a team's runs are tenure boundaries, so filter to those before deduplicating the stat lines.
    hot_keys = HotKeys.find(fact, ["run_date", "team_id"], split_by=["player_id"])
    lines = weekly_lines(
        hot_keys.join(fact, boundary_runs.select("run_date", "team_id"), "left_semi")
    )
    lines = lines.select(
        "run_date", "team_id", "player_id", "mins", production().alias("production")
    )
    lines = lines.filter((col("mins") > 0) & isnotnull("production"))
    is_before = col("run_date") < col("changed_on")
    period_aggs = [
        F.max(when(in_period, col(metric))).alias(f"{metric}_{period}")
        for period, in_period in (("before", is_before), ("after", ~is_before))
        for metric in ("mins", "production")
    ]
    player_totals = (
        hot_keys.join(lines, boundary_runs)
        .groupBy(*change_key, "player_id")
        .agg(*period_aggs)
    )
    minutes_delta = F.sum(col("mins_after") - col("mins_before"))
    production_delta = F.sum(col("production_after") - col("production_before"))
    effects = (
        player_totals.filter(all_present(["mins_before", "mins_after"]))
        .groupBy(*change_key)
        .agg(
            count("*").alias("players"),
            (F.sum("production_before") / F.sum("mins_before")).alias("impact_before"),
            when(
                F.round(minutes_delta, 9) >= _MIN_NEW_MINUTES,
                production_delta / minutes_delta,
            ).alias("impact_after"),
        )
    )
    return (
        changes.drop("before_run", "after_run")
        .join(effects, change_key, "left")
        .fillna(0, ["players"])
    )


def coach_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a team's impact before each coaching change with the same players' impact after it."""
    return compute_coaching_change_effects(
        read_table(spark, data_dir, FACT), read_table(spark, data_dir, COACHES)
    )
