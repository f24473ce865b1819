"""Monitoring reports that detect a bad load even when all declared checks pass."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from statmart.functions.logic import is_distinct_from
from statmart.functions.metrics import ONE_GAME_MINUTES, impact_score, per_minute_rates
from statmart.functions.numbers import finite_or_null, safe_divide
from statmart.operators.incremental import (
    HIGH_WATER_MARK_COLUMN,
    high_water_mark,
    with_batch_high_water_marks,
)
from statmart.operators.joins import null_safe_join
from statmart.operators.ordered import OrderedGroups, exact_quantiles
from statmart.operators.rows import create_literal_df, unpivot_metrics
from statmart.plans.enrichment import (
    NAME_COLUMNS,
    build_merge_candidates,
    merge_all_runs,
)
from statmart.plans.lines import weekly_lines
from statmart.plans.runs import next_run, previous_run, run_dates
from statmart.schemas import (
    COUNTING_STATS,
    FACT,
    LINE_KEY,
    MEASURES,
    MERGE_KEY,
    STAGED_MEASURES,
)
from statmart.sources.scratch import materialize
from statmart.sources.tables import RawTables, read_table, table_scan

_RUN_METRIC = ["run_date", "metric"]
_OUTLIER_DEVIATIONS = 20


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute counts, min, max and mean of each numeric column per group. Values are pre-aggregated before the shuffle."""
    value_counts = (
        df.unpivot(list(group_by), list(columns), "column_name", "value")
        .groupBy(*group_by, "column_name", "value")
        .count()
    )
    value = col("value")
    finite_value = finite_or_null(col("value"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy(*group_by, "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value.isNotNull() & finite_value.isNull()).alias(
            "nonfinite_count"
        ),
        count_rows_where(finite_value < 0).alias("negative_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        safe_divide(
            F.sum(finite_value * col("count")),
            count_rows_where(finite_value.isNotNull()),
        ).alias("mean_value"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure of the raw fact table per run, for the catalog and for detecting bad loads."""
    return profile_columns(table_scan(spark, data_dir, FACT), MEASURES, ["run_date"])


def summarize_high_water_filter(fact: DataFrame) -> DataFrame:
    """Return each run's high-water mark and count the rows above it, equal to it, below it or with a null timestamp."""
    loaded_at = col("loaded_at")
    watermark = col(HIGH_WATER_MARK_COLUMN)
    return (
        with_batch_high_water_marks(fact, "loaded_at", "run_date")
        .groupBy("run_date", HIGH_WATER_MARK_COLUMN)
        .agg(
            count_if(watermark.isNull() | (loaded_at > watermark)).alias("rows_taken"),
            count_if(loaded_at == watermark).alias("rows_equal"),
            count_if(loaded_at < watermark).alias("rows_older"),
            count_if(watermark.isNotNull() & loaded_at.isNull()).alias(
                "rows_unstamped"
            ),
        )
    )


def high_water_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows of each run the incremental filter keeps, and how many it silently drops."""
    return summarize_high_water_filter(read_table(spark, data_dir, FACT))


def reconcile(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Diff two versions of the incremental table, returning each mismatched key, its status and both load timestamps."""

    def nest_columns(df: DataFrame, side: str) -> DataFrame:
        fields = (
            struct(*STAGED_MEASURES).alias("measures"),
            struct(*NAME_COLUMNS).alias("names"),
            "loaded_at",
        )
        return df.select(*MERGE_KEY, struct(*fields).alias(side))

    status = (
        when(isnull("rebuilt"), "only_stored")
        .when(isnull("stored"), "only_rebuilt")
        .when(
            is_distinct_from(col("stored.measures"), col("rebuilt.measures")),
            "measures_differ",
        )
        .when(
            is_distinct_from(col("stored.names"), col("rebuilt.names")), "names_differ"
        )
    )
    joined = null_safe_join(
        nest_columns(stored, "stored"),
        nest_columns(rebuilt, "rebuilt"),
        MERGE_KEY,
        "full",
    )
    timestamps = (
        col(f"{side}.loaded_at").alias(f"{side}_loaded_at")
        for side in ("stored", "rebuilt")
    )
    return joined.select(*MERGE_KEY, status.alias("status"), *timestamps).filter(
        isnotnull("status")
    )


def incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incremental table with a rebuild from the latest run, to find stale rows and missed updates."""
    raw = RawTables.read(spark, data_dir)
    latest_run = high_water_mark(raw.fact, "run_date").first()[0]
    return reconcile(
        merge_all_runs(raw), build_merge_candidates(raw.of_run(latest_run))
    )


def distribution_drift(fact: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive runs for impact, `w_pct` and `fg_pct`."""
    runs = run_dates(fact)
    metrics = {"impact": impact_score(), "w_pct": col("w_pct"), "fg_pct": col("fg_pct")}

    def build_sample_tag(run: Column, current_flag: int, previous_flag: int) -> Column:
        return struct(
            run.alias("run_date"),
            lit(current_flag).alias("now"),
            lit(previous_flag).alias("before"),
        )

    # Each value belongs to two samples: the current sample of its own run and the baseline of the next run.
    sample_tags = array(
        build_sample_tag(col("run_date"), 1, 0), build_sample_tag(next_run(runs), 0, 1)
    )
    values = unpivot_metrics(weekly_lines(fact), ["run_date"], metrics).select(
        "metric", "value", inline(sample_tags)
    )
    grouped = values.filter(previous_run(runs).isNotNull()).groupBy(
        *_RUN_METRIC, "value"
    )
    counts = OrderedGroups.of(
        grouped.agg(F.sum("now").alias("now"), F.sum("before").alias("before")),
        _RUN_METRIC,
        ["value"],
    )
    sample_sizes = counts.rows.groupBy(*_RUN_METRIC).agg(
        F.sum("now").alias("n_values"), F.sum("before").alias("previous_n_values")
    )
    cumulative_counts = counts.with_running_totals(
        now_up_to=col("now"), before_up_to=col("before")
    ).rows
    cdf_diff = safe_divide(col("now_up_to"), col("n_values")) - safe_divide(
        col("before_up_to"), col("previous_n_values")
    )
    # The sample sizes are small enough to broadcast: one row per run and metric.
    distances = cumulative_counts.join(broadcast(sample_sizes), _RUN_METRIC).groupBy(
        *sample_sizes.columns
    )
    distances = distances.agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
    comparisons = [
        (run, metric, baseline_run)
        for baseline_run, run in pairwise(runs)
        for metric in metrics
    ]
    schema = {"run_date": "date", "metric": "string", "previous_run_date": "date"}
    expected = create_literal_df(fact.sparkSession, comparisons, schema)
    return expected.join(distances, _RUN_METRIC, "left").fillna(
        0, ["n_values", "previous_n_values"]
    )


def run_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of impact and key percentages between consecutive runs."""
    return distribution_drift(read_table(spark, data_dir, FACT))


def rate_outliers(fact: DataFrame, threshold: float = _OUTLIER_DEVIATIONS) -> DataFrame:
    """Return the per-minute rates more than `threshold` median absolute deviations from their run's median."""
    lines = weekly_lines(fact).filter(col("mins") >= ONE_GAME_MINUTES)
    lines = materialize(lines.select("run_date", *LINE_KEY, "mins", *COUNTING_STATS))
    rates = unpivot_metrics(
        lines, ["run_date", *LINE_KEY], per_minute_rates(COUNTING_STATS)
    ).withColumnRenamed("value", "rate")
    residual = col("rate") - col("median_rate")
    # Both broadcast tables have one row per run and metric.
    medians = materialize(
        exact_quantiles(rates, _RUN_METRIC, "rate", {"median_rate": 0.5})
    )
    centered = rates.join(broadcast(medians), _RUN_METRIC).withColumn(
        "distance", F.abs(residual)
    )
    scored = centered.join(
        broadcast(exact_quantiles(centered, _RUN_METRIC, "distance", {"mad": 0.5})),
        _RUN_METRIC,
    )
    scored = scored.select(
        *rates.columns,
        "median_rate",
        "mad",
        safe_divide(residual, col("mad")).alias("deviation"),
    )
    return scored.filter(F.abs("deviation") > threshold)


def stat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by distance from the run's median rate, among stat lines with at least a full game's minutes."""
    return rate_outliers(read_table(spark, data_dir, FACT))
