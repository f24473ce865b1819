"""Players and teams that are referenced by a run's fact table but missing from its dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, last, lit, struct

from statmart.operators.joins import repartition_and_reduce, compute_num_partitions
from statmart.operators.rows import union_with_label, union_batches
from statmart.plans.lines import first_per_run
from statmart.schemas import PLAYERS, TEAMS
from statmart.sources.tables import RawTables


def _rows_per_run(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys, "run_date").agg(F.sum("fact_rows").alias("fact_rows"))


def find_missing_members(
    fact: DataFrame, dimension: DataFrame, key: str, label_column: str
) -> DataFrame:
    """Return the IDs missing from the dimension per run, with fact row counts and any last known run and label.

    Both tables are first reduced to one row per ID and run, which bounds the size of each window partition.
    They are co-partitioned, so the window needs no extra shuffle, and the partition count scales with their size.
    """
    num_partitions = compute_num_partitions(
        fact.sparkSession, fact.count() + dimension.count()
    )
    fact_keys = fact.filter(isnotnull(key)).select(
        key, "run_date", lit(1).alias("fact_rows")
    )
    dimension_rows = dimension.filter(isnotnull(key)).select(
        key, "run_date", "line_id", label_column
    )
    fact_counts = repartition_and_reduce(
        fact_keys, [key], _rows_per_run, num_partitions
    )
    listing = struct(
        col("run_date").alias("last_listed"), col(label_column).alias("last_label")
    )
    members = repartition_and_reduce(
        dimension_rows, [key], first_per_run, num_partitions
    ).select(key, "run_date", listing.alias("listing"))
    history_window = (
        Window.partitionBy(key)
        .orderBy("run_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = union_batches([fact_counts, members]).withColumn(
        "listing", last("listing", ignorenulls=True).over(history_window)
    )
    missing = forward_filled.filter(
        isnull("listing") | (col("listing.last_listed") < col("run_date"))
    )
    return missing.select(
        "run_date", col(key).alias("missing_id"), "fact_rows", "listing.*"
    )


def missing_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing players and teams, distinguishing those that can be carried forward from unknown ones."""
    raw = RawTables.read(spark, data_dir)
    players = find_missing_members(raw.fact, raw.players, "player_id", "player_name")
    teams = find_missing_members(raw.fact, raw.teams, "team_id", "team_abbreviation")
    return union_with_label({PLAYERS: players, TEAMS: teams}, "relation")
