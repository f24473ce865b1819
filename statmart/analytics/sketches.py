"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from statmart.functions.metrics import impact_score
from statmart.operators.rows import unpivot_metrics, union_with_label
from statmart.plans.lines import drop_null_keys
from statmart.schemas import FACT, PLAYERS, TEAMS
from statmart.sources.tables import read_table
from statmart.sources.warehouse import StoredTable, Warehouse

# 2**14 buckets: at most 16 KB per sketch, and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# Limits the rank error to 0.05 percentage points.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = [5, 25, 50, 75, 95, 99]

# Count error is under 0.05 percent of all rows, so any value with a frequency of 0.5 percent exceeds the threshold.
_MAX_ITEMS_TRACKED = 6_000
_HOT_KEY_MIN_SHARE = 0.004
_MERGE_BRANCHES = 256
_HOT_KEY_COLUMNS = {
    FACT: ["team_id", "player_id"],
    PLAYERS: ["nickname"],
    TEAMS: ["team_abbreviation"],
}


def store_player_sketches(table: StoredTable, fact: DataFrame) -> DataFrame:
    """Write a row count and a HyperLogLog sketch of player ids per run and team, preserving other run partitions."""
    sketches = (
        drop_null_keys(fact)
        .groupBy("run_date", "team_id")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("player_id", _HLL_LG_CONFIG_K).alias("players"),
        )
    )
    return table.replace_partitions(sketches, "run_date")


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct player counts by team and month, by team, by month and overall."""
    grain = get(lit(["team_month", "team", "month", "all"]), grouping_id().cast("int"))
    cube = sketches.withColumn("month_start", trunc("run_date", "month")).cube(
        "team_id", "month_start"
    )
    return cube.agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("players")).alias("approx_players"),
    ).select("grain", "team_id", "month_start", "row_count", "approx_players")


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per team, month and season from weekly sketches, without rescanning the fact table."""
    table = Warehouse.scratch(spark).table("player_sketches")
    return estimate_distinct_players(
        store_player_sketches(table, read_table(spark, data_dir, FACT))
    )


def estimate_quantile_bands(fact: DataFrame) -> DataFrame:
    """Estimate percentiles of impact and minutes per run, over all fact rows."""
    metric_values = unpivot_metrics(
        fact, ["run_date"], {"impact": impact_score(), "mins": col("mins")}
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    bands = metric_values.groupBy("run_date", "metric").agg(
        count("*").alias("n_values"), estimates.alias("estimates")
    )
    exploded = bands.select(
        "*",
        inline(arrays_zip(lit(_PERCENTILES), "estimates")).alias(
            "percentile", "estimate"
        ),
    )
    return exploded.select("run_date", "metric", "percentile", "n_values", "estimate")


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of impact and playing time per run, as low-cost reference ranges for dashboards and checks."""
    return estimate_quantile_bands(read_table(spark, data_dir, FACT))


def find_frequent_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Use frequent-item sketches to find values, including null, that make up about 0.4 percent or more of a column.

    Per-task sketches are merged in two stages, so no single task reads a sketch from every input partition.
    """

    def call_approx_top_k(operation: str, column: str, size: int) -> Column:
        return call_function(f"approx_top_k_{operation}", col(column), lit(size))

    string_values = df.select(
        *(col(name).cast("string") for name in columns),
        spark_partition_id().alias("task"),
    )
    unpivoted = string_values.unpivot("task", columns, "column_name", "value")
    partial_sketches = unpivoted.groupBy(
        "column_name", col("task") % _MERGE_BRANCHES
    ).agg(
        count("*").alias("rows"),
        call_approx_top_k("accumulate", "value", _MAX_ITEMS_TRACKED).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        call_approx_top_k("combine", "sketch", _MAX_ITEMS_TRACKED).alias("sketch"),
    )
    top_items = inline(
        call_approx_top_k("estimate", "sketch", round(2 / _HOT_KEY_MIN_SHARE))
    ).alias("key_value", "approx_rows")
    value_counts = merged_sketches.select("column_name", top_items, "total_rows")
    return value_counts.filter(
        col("approx_rows") >= _HOT_KEY_MIN_SHARE * col("total_rows")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the raw tables' id and text columns, such as pool teams and placeholder nicknames."""
    hot_keys_by_table = {
        name: find_frequent_values(read_table(spark, data_dir, name), columns)
        for name, columns in _HOT_KEY_COLUMNS.items()
    }
    return union_with_label(hot_keys_by_table, "relation")
