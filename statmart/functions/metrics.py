"""Per-minute rates and the player impact score."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

from statmart.functions.numbers import safe_divide
from statmart.schemas import POSITIVE_STATS, STAGED_NAMES

ONE_GAME_MINUTES = 48
TWO_GAMES_MINUTES = 96


def _measure_col(name: str, staged: bool) -> Column:
    return col(STAGED_NAMES[name] if staged else name)


def production(staged: bool = False) -> Column:
    """Sum points, rebounds, assists, steals and blocks, minus turnovers. Return null if any input is null.

    If `staged` is true, use the staged column names instead of the raw ones.
    """
    first, *rest = (_measure_col(name, staged) for name in POSITIVE_STATS)
    return sum(rest, first) - _measure_col("tov", staged)


def impact_score(staged: bool = False) -> Column:
    """Return production per minute, or null if minutes played is not positive."""
    return safe_divide(production(staged), _measure_col("mins", staged))


def per_minute_rates(
    measures: Iterable[str], staged: bool = False
) -> dict[str, Column]:
    """Return each measure's per-minute rate, keyed by raw name. Rates are null if minutes played is not positive."""
    return {
        name: safe_divide(_measure_col(name, staged), _measure_col("mins", staged))
        for name in measures
    }
