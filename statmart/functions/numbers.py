"""Numeric helpers for cleaning, division and rounding."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, signum, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    template = "if(abs(`{0}`) < double('Infinity'), `{0}`, NULL) AS `{0}`"
    return df.selectExpr(
        *(
            template.format(name) if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the range [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_up(value: Column) -> Column:
    """Round a sum or mean to two decimal places, with ties away from zero, matching decimal arithmetic.

    A mean of exactly 0.615 can be slightly higher or lower in floating point, depending on summation order.
    Shifting it away from zero by an epsilon larger than that error makes ties round consistently.
    The trade-off is that a value less than epsilon below a tie also rounds up. Epsilon is 1e-12 times the
    absolute value, clamped to [1e-11, 1e-5].
    """
    epsilon = least(greatest(F.abs(value) * 1e-12, lit(1e-11)), lit(1e-5))
    return F.round(value + signum(value) * epsilon, 2)
