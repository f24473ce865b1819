"""Forecast each player's additional points and dropout risk for the next weekly load.

Features use only backward-looking windows with at most one row per run. Both jobs hold out the latest runs, so their
output is a backtest of the models.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    log1p,
    row_number,
    when,
)

from statmart.functions.logic import is_distinct_from
from statmart.functions.metrics import production
from statmart.functions.numbers import clamp, safe_divide
from statmart.operators.joins import repartition_unless_skewed
from statmart.operators.regression import LinearModel, Moments, fit_logistic_regression
from statmart.operators.rows import keep_first, union_batches
from statmart.plans.lines import deduplicate_timelines
from statmart.plans.runs import next_run, run_dates
from statmart.schemas import FACT, LINE_KEY, PLAYERS
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table
from statmart.sources.warehouse import StoredTable, Warehouse

_DROPOUT_TEST_RUNS = 3


@dataclass(frozen=True)
class PlayerLimits:
    """Outlier thresholds and imputation values for players. The defaults suit basketball with up to five games a week.

    Weekly values that are negative or exceed `most_weekly_points` or `most_weekly_minutes` are treated as data
    corrections and excluded from training and features. Impact is capped at `most_impact`, and years past `prime_age`
    at `most_years_past_prime`. Missing stats are imputed with `bench_minutes` and `typical_impact`. Any limit may be
    infinite, and none of them drops rows from the output.
    """

    most_weekly_points: float = 200.0
    most_weekly_minutes: float = 250.0
    most_impact: float = 1.5
    prime_age: float = 30.0
    most_years_past_prime: float = 15.0
    bench_minutes: float = 10.0
    typical_impact: float = 0.7


def _to_numeric_features(features: dict[str, Column]) -> list[Column]:
    return [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    ]


def _weekly_increment(total_col: str, window: WindowSpec) -> Column:
    return (
        (col(total_col) - lag(total_col).over(window))
        * 7
        / datediff("run_date", lag("run_date").over(window))
    )


def _nullify_implausible_points(points: Column, limits: PlayerLimits) -> Column:
    return when(points.between(0, limits.most_weekly_points), points)


def forecast_points(
    model_table: StoredTable, fact: DataFrame, limits: PlayerLimits = PlayerLimits()
) -> DataFrame:
    """Train on all weeks but the last, store the model, and return predicted and actual points for the last week.

    The model predicts points per seven days; predictions are scaled to the interval between the last two runs.
    """
    runs = run_dates(fact)
    window = Window.partitionBy(*LINE_KEY).orderBy("run_date")
    lines = deduplicate_timelines(fact, *LINE_KEY).withColumns(
        {
            "gain": _nullify_implausible_points(
                _weekly_increment("pts", window), limits
            ),
            "idle": (col("mins") == lag("mins").over(window)).cast("int"),
            # A cumulative total below the previous two is a data error, which the next load usually corrects.
            "shortfall": greatest(
                F.min("pts").over(window.rowsBetween(-2, -1)) - col("pts"), lit(0.0)
            ),
        }
    )
    idle = coalesce("idle", lit(0))
    avg_active_gain = avg(when(idle == 0, col("gain"))).over(window)
    is_new = count("gain").over(window) == 0
    features = {
        "playing": 1 - idle,
        "usual_gain": (1 - idle) * avg_active_gain,
        "last_gain": coalesce("gain", (1 - idle) * avg_active_gain),
        "usual_gain_if_idle": idle * avg_active_gain,
        "usual_gain_if_long_idle": F.min("idle").over(window.rowsBetween(-2, 0))
        * avg_active_gain,
        "is_new": is_new,
        "first_points": when(is_new, _nullify_implausible_points(col("pts"), limits)),
        "rebound": when(row_number().over(window) > 2, col("shortfall")),
    }
    examples = lines.select(
        *LINE_KEY,
        *_to_numeric_features(features),
        when(lead("run_date").over(window) == next_run(runs), next_run(runs)).alias(
            "outcome_run"
        ),
        (lead("pts").over(window) - col("pts")).alias("actual_points"),
        datediff(next_run(runs), "run_date").alias("days_ahead"),
    )
    examples = materialize(examples.dropna(subset=["outcome_run", "actual_points"]))
    is_test = col("outcome_run").isin(runs[-1:])
    next_gain = greatest(col("actual_points") * 7 / col("days_ahead"), lit(0.0))
    is_plausible = next_gain <= limits.most_weekly_points + col("rebound")
    train_examples = examples.filter(~is_test & is_plausible).withColumn(
        "next_gain", next_gain
    )
    Moments.of(train_examples, [*features, "next_gain"]).least_squares(ridge=1.0).store(
        model_table
    )
    predicted = (
        greatest(LinearModel.load(model_table).predict(), lit(0.0))
        * col("days_ahead")
        / 7
    )
    return examples.filter(is_test).select(
        *LINE_KEY, "actual_points", predicted.alias("predicted_points")
    )


def next_run_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the points each player will add in the next weekly run, backtested on the latest run."""
    return forecast_points(
        Warehouse.scratch(spark).table("points_model"),
        read_table(spark, data_dir, FACT),
    )


def _build_player_weeks(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate to one row per run and player: minutes and impact across fact lines, age, and presence in `players`."""
    combined = union_batches(
        [
            fact.select(
                "line_id",
                "run_date",
                *LINE_KEY,
                "mins",
                production().alias("production"),
            ),
            players.select(
                "line_id", "run_date", "player_id", "age", lit(True).alias("listed")
            ),
        ]
    )
    combined = repartition_unless_skewed(
        combined.filter(isnotnull("player_id")), ["player_id"]
    )
    grouped = keep_first(
        combined, [*LINE_KEY, "run_date", "listed"], ["line_id"]
    ).groupBy("player_id", "run_date")
    return grouped.agg(
        F.sum(when(col("mins") >= 0, col("mins"))).alias("mins"),
        safe_divide(F.sum("production"), F.sum("mins")).alias("impact"),
        F.max("age").alias("age"),
        F.max("listed").alias("listed"),
        count_if(isnull("listed")).alias("fact_lines"),
    ).filter("fact_lines > 0")


def _build_dropout_examples(
    weeks: DataFrame, runs: Sequence[date], limits: PlayerLimits
) -> tuple[DataFrame, list[str]]:
    """Return one labelled example per player-week, and the feature column names.

    The `dropped` label is true if the player is absent from the next run. Missing or implausible values carry no
    signal, so they are forward-filled.
    """
    window = Window.partitionBy("player_id").orderBy("run_date")

    def forward_fill(value: Column) -> Column:
        return last(value, ignorenulls=True).over(window)

    is_first = row_number().over(window) == 1
    weeks = weeks.withColumns(
        {
            "new_minutes": when(is_first, col("mins")).otherwise(
                _weekly_increment("mins", window)
            ),
            "mean_minutes": col("mins")
            / (1 + datediff("run_date", first("run_date").over(window)) / 7),
        }
    )
    new_minutes = col("new_minutes")
    mean_minutes = col("mean_minutes")
    valid_minutes = when(
        (new_minutes > 0) & (new_minutes <= limits.most_weekly_minutes), new_minutes
    )
    usual_minutes = coalesce(
        avg(valid_minutes).over(window),
        forward_fill(when(mean_minutes > 0, mean_minutes)),
    )
    age = forward_fill(when(col("age") > 0, col("age")))
    features = {
        "usual_minutes": log1p(coalesce(usual_minutes, lit(limits.bench_minutes))),
        "impact_over_typical": clamp(forward_fill(col("impact")), 0, limits.most_impact)
        - limits.typical_impact,
        "years_past_prime": clamp(
            age - limits.prime_age, 0, limits.most_years_past_prime
        ),
        "several_teams": col("fact_lines") > 1,
        "unlisted": isnull("listed"),
    }
    dropped = is_distinct_from(lead("run_date").over(window), next_run(runs))
    return weeks.select(
        "run_date",
        "player_id",
        dropped.alias("dropped"),
        *_to_numeric_features(features),
    ), list(features)


def predict_dropout_risks(
    model_table: StoredTable,
    fact: DataFrame,
    players: DataFrame,
    limits: PlayerLimits = PlayerLimits(),
) -> DataFrame:
    """Train a logistic regression on the earlier runs, store it, and score the last three runs that have a next run."""
    runs = run_dates(fact)
    examples, feature_cols = _build_dropout_examples(
        _build_player_weeks(fact, players), runs, limits
    )
    examples = materialize(examples.filter(next_run(runs).isNotNull()))
    is_test = col("run_date").isin(runs[:-1][-_DROPOUT_TEST_RUNS:])
    fit_logistic_regression(examples.filter(~is_test), feature_cols, "dropped").store(
        model_table
    )
    risk = LinearModel.load(model_table).probability()
    return examples.filter(is_test).select(
        "run_date", "player_id", "dropped", risk.alias("risk")
    )


def player_dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a player will be missing from the next weekly load."""
    model_table = Warehouse.scratch(spark).table("dropout_model")
    return predict_dropout_risks(
        model_table,
        read_table(spark, data_dir, FACT),
        read_table(spark, data_dir, PLAYERS),
    )
