"""Predict a team's expected win percentage from its box-score stats."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, get, lit, pmod, when

from statmart.functions.metrics import per_minute_rates
from statmart.functions.numbers import clamp
from statmart.operators.regression import Moments
from statmart.plans.lines import current_lines
from statmart.schemas import FACT, SHOOTING_PCT_COLUMNS
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table

_FOLDS = 5
_RIDGE_PENALTY = 3.0

# Feature -> (prior mean, maximum plausible value) for basketball, as a per-minute rate or a fraction.
DEFAULT_FEATURE_LIMITS = {
    "pts": (0.45, 1.5),
    "reb": (0.18, 0.8),
    "ast": (0.11, 0.6),
    "stl": (0.035, 0.25),
    "blk": (0.025, 0.25),
    "tov": (0.06, 0.35),
    "fg_pct": (0.46, 1.0),
    "fg3_pct": (0.35, 1.0),
    "ft_pct": (0.76, 1.0),
}

FeatureLimits = Mapping[str, tuple[float, float]]


def build_team_features(
    fact: DataFrame,
    limits: FeatureLimits = DEFAULT_FEATURE_LIMITS,
    prior_minutes: float = 500,
) -> DataFrame:
    """Return each team's `fold`, mean win percentage (`actual`), and minute-weighted rates and shooting percentages.

    `limits` maps each feature to its prior mean and maximum plausible value, which may be infinite. Values below 0 or
    above the maximum are treated as data errors and excluded from that feature only. Features are shrunk toward the
    prior mean with a weight of `prior_minutes`, so that a few outlier minutes cannot dominate.
    """
    features = per_minute_rates(limits) | {
        name: col(name) for name in SHOOTING_PCT_COLUMNS if name in limits
    }

    def aggregate_feature(name: str) -> Column:
        prior_mean, max_value = limits[name]
        valid_minutes = when(features[name].between(0, max_value), col("mins"))
        deviation = F.sum(valid_minutes * (features[name] - prior_mean)) / (
            F.sum(valid_minutes) + prior_minutes
        )
        return (prior_mean + coalesce(deviation, lit(0.0))).alias(name)

    lines = current_lines(fact).filter((col("mins") > 0) & col("w_pct").between(0, 1))
    teams = lines.groupBy("team_id").agg(
        *map(aggregate_feature, features), avg("w_pct").alias("actual")
    )
    return teams.withColumn("fold", pmod("team_id", lit(_FOLDS)).cast("int"))


def predict_win_shares(
    fact: DataFrame,
    limits: FeatureLimits = DEFAULT_FEATURE_LIMITS,
    prior_minutes: float = 500,
) -> DataFrame:
    """Return each team's `actual` win percentage and its out-of-fold ridge regression estimate, `predicted`.

    See `build_team_features` for the parameters. Per-fold moments are additive, so one pass fits all five models.
    """
    teams = materialize(build_team_features(fact, limits, prior_minutes))
    columns = [*limits, "actual"]
    fold_moments = Moments.by_group(teams, columns, col("fold"))

    def predict_out_of_fold(test_fold: int) -> Column:
        train_moments = sum(
            (fold_moments[i] for i in sorted(fold_moments) if i != test_fold),
            Moments.empty(columns),
        )
        return (
            train_moments.least_squares(_RIDGE_PENALTY).predict()
            if train_moments.n_rows
            else lit(0.5)
        )

    predicted = get(array(*map(predict_out_of_fold, range(_FOLDS))), "fold")
    return teams.select(
        "team_id", "fold", "actual", clamp(predicted, 0.0, 1.0).alias("predicted")
    )


def team_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's win percentage from its box score, to show which teams win more or less than expected."""
    return predict_win_shares(read_table(spark, data_dir, FACT))
