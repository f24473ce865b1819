"""Validation of numeric strings.

The rules are stricter than a cast, which also accepts padded values, `NaN`, `1d` and hexadecimal floats. Any string
that passes validation can be cast without error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, when, zip_with

from statmart.functions.numbers import finite_or_null

# Fast path: common number formats, length-limited to rule out overflow, so one match can validate a whole row.
PLAIN_NUMBER_PATTERNS = {
    "bigint": r"-?+[0-9]{1,18}+",
    "double": r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+",
}

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def has_bad_number(values: Column, dtypes: Column) -> Column:
    """Check whether any string is not a valid `bigint` or finite `double`, per the matching entry in `dtypes`.

    Nulls and values of other types always pass. The result is false or null if no value is invalid.
    """

    def is_invalid(value: Column, dtype: Column) -> Column:
        is_bigint = value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
        is_double = (
            value.rlike(_DECIMAL_PATTERN)
            & finite_or_null(value.try_cast("double")).isNotNull()
        )
        return value.isNotNull() & ~when(dtype == "bigint", is_bigint).when(
            dtype == "double", is_double
        ).otherwise(True)

    return array_contains(zip_with(values, dtypes, is_invalid), True)
