"""Season-level player statistics, aggregated across the fact table's per-team rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from statmart.functions.numbers import safe_divide
from statmart.operators.joins import repartition_unless_skewed
from statmart.operators.versions import find_unchanged_intervals
from statmart.plans.lines import (
    current_lines,
    drop_null_keys,
    weekly_lines,
    with_impact,
)
from statmart.plans.runs import next_run, previous_run, run_dates
from statmart.schemas import COUNTING_STATS, FACT, PCT_COLUMNS
from statmart.sources.tables import read_table


def compute_season_totals(fact: DataFrame) -> DataFrame:
    """Return one row per player with their team count and current stat lines summed across teams.

    Percentages and impact are minute-weighted averages. Percentages outside [0, 1] are excluded from the average.
    """

    def minute_weighted_avg(value: Column) -> Column:
        minutes = when(value.isNotNull() & (col("mins") > 0), col("mins"))
        return safe_divide(F.sum(value * minutes), F.sum(minutes))

    by_player = with_impact(current_lines(fact)).groupBy("player_id")
    return by_player.agg(
        count("*").alias("teams"),
        *(F.sum(name).alias(name) for name in ("mins", *COUNTING_STATS, "plus_minus")),
        *(
            minute_weighted_avg(when(col(name).between(0, 1), col(name))).alias(name)
            for name in PCT_COLUMNS
        ),
        minute_weighted_avg(col("impact")).alias("impact"),
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one season stat line per player, so players who changed teams are comparable with the rest."""
    return compute_season_totals(read_table(spark, data_dir, FACT))


def find_absences(fact: DataFrame) -> DataFrame:
    """Return one row per interval of consecutive runs in which a player is listed but gains no minutes with any team.

    `idle_since` is the first run with the unchanged total. `status` is `ongoing` if the interval reaches the latest
    run, `dropped_out` if the player is missing from the next run, and `ended` otherwise.
    """
    runs = run_dates(fact)
    lines = weekly_lines(repartition_unless_skewed(drop_null_keys(fact), ["player_id"]))
    # Round so that floating-point summation order does not cause false changes.
    minutes_by_run = lines.groupBy("player_id", "run_date").agg(
        F.round(F.sum("mins"), 6).alias("mins")
    )
    intervals = find_unchanged_intervals(
        minutes_by_run, ["player_id"], "run_date", previous_run(runs), ["mins"]
    )
    next_run_date = next_run(runs)
    status = when(next_run_date.isNull(), "ongoing").when(
        col("seen_next") == next_run_date, "ended"
    )
    return intervals.filter(isnotnull("mins") & (col("n_batches") > 1)).select(
        "player_id",
        col("first_batch").alias("idle_since"),
        col("run_date").alias("last_idle_run"),
        (col("n_batches") - 1).alias("runs_missed"),
        status.otherwise("dropped_out").alias("status"),
    )


def player_absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player absences, which appear in the fact table only as unchanged cumulative totals."""
    return find_absences(read_table(spark, data_dir, FACT))
