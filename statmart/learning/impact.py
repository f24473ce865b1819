"""Refine the impact score by fitting event weights and separating player effects from team effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from statmart.functions.metrics import TWO_GAMES_MINUTES, per_minute_rates
from statmart.functions.numbers import safe_divide
from statmart.operators.effects import fit_crossed_effects
from statmart.operators.regression import INTERCEPT, Moments
from statmart.operators.rows import create_literal_df, union_with_label
from statmart.plans.lines import current_lines, get_scored_lines, filter_valid_counts
from statmart.schemas import COUNTING_STATS, FACT, LINE_KEY
from statmart.sources.scratch import materialize, materialize_with_metrics
from statmart.sources.tables import read_table

# Shrink each effect toward zero with a prior equivalent to this many minutes of average play.
_PRIOR_MINUTES = 200
_EFFECT_TOLERANCE = 5e-5
_FIT_SCHEMA = {
    "term": "string",
    "weight": "double",
    "n_lines": "bigint",
    "r_squared": "double",
}


def fit_event_weights(fact: DataFrame) -> DataFrame:
    """Regress per-minute plus-minus on the six per-minute counting stats, using least squares weighted by minutes.

    The coefficients and `r_squared` are null if there is no unique solution.
    """
    columns = [*COUNTING_STATS, "plus_minus"]
    lines = filter_valid_counts(current_lines(fact), COUNTING_STATS)
    lines = lines.filter((col("mins") >= TWO_GAMES_MINUTES) & isnotnull("plus_minus"))
    rates = materialize(
        lines.withColumns(per_minute_rates(columns)).select("mins", *columns)
    )
    moments = Moments.of(rates, columns, col("mins"))
    model = moments.least_squares()
    weights = (
        {INTERCEPT: model.intercept, **model.weights}
        if model
        else dict.fromkeys([INTERCEPT, *COUNTING_STATS])
    )
    r_squared = moments.r_squared(model) if model else None
    rows = [
        (term, weight, moments.n_rows, r_squared) for term, weight in weights.items()
    ]
    return create_literal_df(fact.sparkSession, rows, _FIT_SCHEMA)


def impact_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each box-score event's contribution to plus-minus, to replace the impact score's equal weights."""
    return fit_event_weights(read_table(spark, data_dir, FACT))


def compute_adjusted_impacts(fact: DataFrame) -> DataFrame:
    """Return minutes and adjusted impact (global mean plus regularised effect) for each player and each team."""
    observations, metrics = materialize_with_metrics(
        get_scored_lines(current_lines(fact))
        .select(*LINE_KEY, "mins", "impact")
        .toDF("member", "group", "weight", "value"),
        mean=safe_divide(F.sum(col("weight") * col("value")), F.sum("weight")),
    )
    mean = metrics["mean"] or 0.0
    effects = fit_crossed_effects(
        observations.withColumn("value", col("value") - mean),
        _PRIOR_MINUTES,
        _EFFECT_TOLERANCE,
    )
    players, teams = (df.toDF("entity_id", "minutes", "effect") for df in effects)
    entities = union_with_label({"player": players, "team": teams}, "entity")
    return entities.withColumn("adjusted_impact", mean + col("effect")).drop("effect")


def adjusted_player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate player and team effects on impact, shrinking low-minute estimates toward the global mean."""
    return compute_adjusted_impacts(read_table(spark, data_dir, FACT))
