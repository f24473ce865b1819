"""Boolean predicates over multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false instead of null."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_present(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def any_negative(columns: Iterable[str]) -> Column:
    """Return true if any column is negative, ignoring nulls."""
    return any_of(col(name) < 0 for name in columns)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality: two nulls are treated as equal, including inside structs."""
    return ~left.eqNullSafe(right)
