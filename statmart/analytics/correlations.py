"""Correlations between impact score, per-minute rates and win percentage."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from statmart.functions.logic import all_present
from statmart.functions.metrics import ONE_GAME_MINUTES, impact_score, per_minute_rates
from statmart.operators.joins import salted_join
from statmart.operators.ordered import Distribution
from statmart.operators.regression import Moments
from statmart.operators.rows import create_literal_df
from statmart.plans.lines import current_lines
from statmart.schemas import COUNTING_STATS, FACT, LINE_KEY
from statmart.session import run_concurrently
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table

_CORRELATION_SCHEMA = {
    "metric_a": "string",
    "metric_b": "string",
    "n_lines": "bigint",
    "pearson": "double",
    "spearman": "double",
}


def replace_with_average_ranks(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Replace the values in `value_cols`, which must be non-null, with their ranks. Ties get the average rank."""
    unpivoted = df.unpivot(list(id_cols), list(value_cols), "metric", "value")
    cumulative_counts = Distribution.of(unpivoted, ["metric"], "value").cumulative()
    ranks = cumulative_counts.select(
        "metric", "value", (col("n_up_to") - (col("n_equal") - 1) / 2).alias("rank")
    )
    grouped = salted_join(unpivoted, ranks, ["metric", "value"]).groupBy(*id_cols)
    return grouped.agg(
        *(
            F.max(when(col("metric") == name, col("rank"))).alias(name)
            for name in value_cols
        )
    )


def compute_correlations(fact: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over current stat lines with no null metrics."""
    metrics = {
        "impact": impact_score(),
        "w_pct": col("w_pct"),
        **per_minute_rates([*COUNTING_STATS, "plus_minus"]),
    }
    metric_names = sorted(metrics)
    lines = (
        current_lines(fact).filter(col("mins") >= ONE_GAME_MINUTES).withColumns(metrics)
    )
    lines = materialize(
        lines.select(*LINE_KEY, *metric_names).filter(all_present(metric_names))
    )
    value_moments, rank_moments = run_concurrently(
        fact.sparkSession,
        lambda: Moments.of(lines, metric_names),
        lambda: Moments.of(
            materialize(replace_with_average_ranks(lines, LINE_KEY, metric_names)),
            metric_names,
        ),
    )
    pairs = combinations(metric_names, 2)
    rows = [
        (
            *pair,
            value_moments.n_rows,
            value_moments.correlation(*pair),
            rank_moments.correlation(*pair),
        )
        for pair in pairs
    ]
    return create_literal_df(fact.sparkSession, rows, _CORRELATION_SCHEMA)


def stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate impact, win percentage and seven per-minute rates for players with at least a full game's minutes."""
    return compute_correlations(read_table(spark, data_dir, FACT))
