"""Data quality checks. Each can list its violations, and `build_check_report` counts them for many checks at once."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from statmart.functions.logic import any_negative
from statmart.functions.times import seconds_between
from statmart.operators.joins import salted_join
from statmart.operators.rows import union_with_label, union_batches

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIP = "relationship"
MIN_ZERO = "min_zero"

# SQL templates for a value's violation count, given its row counts in the checked relation and in the parent.
_VIOLATIONS = {
    NOT_NULL: "if({value} IS NULL, {rows}, 0)",
    UNIQUE: "if({value} IS NOT NULL AND {rows} > 1, 1, 0)",
    RELATIONSHIP: "if({value} IS NOT NULL AND {parent_rows} = 0, {rows}, 0)",
    MIN_ZERO: "if({value} < 0, {rows}, 0)",
}


@dataclass(frozen=True)
class Check:
    """A declarative check on one column. A relationship check names a `parent` relation with the same column."""

    relation: str
    column: str
    kind: str
    parent: str | None = None

    def __post_init__(self):
        if self.kind not in _VIOLATIONS:
            raise ValueError(f"Unknown kind of check: {self.kind}")
        if (self.kind == RELATIONSHIP) != (self.parent is not None):
            raise ValueError(
                "A relationship check needs a parent, and no other kind takes one"
            )

    def labels(self) -> list[Column]:
        """Return the `relation` and `column_name` columns that identify the check in a result."""
        return [
            lit(self.relation).alias("relation"),
            lit(self.column).alias("column_name"),
        ]

    def violations(self, count_expr: str) -> str:
        """Return SQL for the violation count of one column value, whose row count is given by `count_expr`."""
        return _VIOLATIONS[self.kind].format(
            value=f"`{self.column}`", rows=count_expr, parent_rows=f"`{self.parent}`"
        )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(col(column).isNull())


def find_duplicate_values(
    df: DataFrame, column: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values that are duplicated within a scope, with their `occurrences`."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*scope_cols, column)
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") > 1)


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent row in the same scope."""
    keys = [*scope_cols, column]
    return salted_join(
        child.filter(col(column).isNotNull()),
        parent.select(*keys).distinct(),
        keys,
        "left_anti",
    )


def classify_range_violation(
    value: Column, min_value: float | None = None, max_value: float | None = None
) -> Column:
    """Return `below` or `above` for a value outside the inclusive bounds, otherwise null."""
    return when(value < lit(min_value), "below").when(value > lit(max_value), "above")


def count_negative_rows(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count total rows and rows with a negative value in any of `columns` per group, and add a `status`."""
    invalid_count = count_if(any_negative(columns))
    return df.groupBy(*group_by).agg(
        count("*").alias("rows_checked"),
        invalid_count.alias("num_of_invalid_records"),
        _status(invalid_count),
    )


def with_freshness(
    df: DataFrame,
    ts_col: str,
    now: Column,
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Add a timestamp's `age_seconds` and freshness `status` (pass, warn or error). A null timestamp is an error."""
    age = col("age_seconds")
    status = (
        when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return df.withColumn("age_seconds", seconds_between(col(ts_col), now)).withColumn(
        "status", status
    )


def build_check_report(
    relations: Mapping[str, DataFrame],
    checks: Sequence[Check],
    scope: str | None = None,
    per_scope: bool = False,
) -> DataFrame:
    """Return one row per check: `relation`, `column_name`, `check_name`, `rows_checked`, `violations` and `status`.

    A relation with the `scope` column is checked separately for each scope value; a child and its parent must both
    have the column or both lack it. With `per_scope`, results are reported per scope value instead of being summed.

    All checks on a key column share one count-by-value aggregation across relations, which avoids joins and tolerates
    key skew. A DataFrame passed under several names is counted once. A relation's other checks share one scan.
    """
    key_checks = [check for check in checks if check.kind in (UNIQUE, RELATIONSHIP)]
    key_columns = {
        (name, check.column)
        for check in key_checks
        for name in (check.relation, check.parent)
        if name
    }
    key_exprs = defaultdict(list)
    row_exprs = defaultdict(list)
    count_cols = {}
    for index, check in enumerate(checks):
        is_key = (check.relation, check.column) in key_columns
        exprs, count_expr = (
            (key_exprs[check.column], f"`{check.relation}`")
            if is_key
            else (row_exprs[check.relation], "1")
        )
        exprs.append(f"{check.violations(count_expr)} AS check_{index}")
        if check.relation not in count_cols:
            count_cols[check.relation] = f"rows_{index}"
            exprs.append(f"{count_expr} AS rows_{index}")

    def count_by_value(column: str) -> DataFrame:
        names = sorted(name for name, key in key_columns if key == column)
        canonical = {
            name: next(other for other in names if relations[other] is relations[name])
            for name in names
        }
        keys = {
            name: [scope, column] if scope in relations[name].columns else [column]
            for name in canonical.values()
        }
        values = union_with_label(
            {name: relations[name].select(*keys[name]) for name in keys}, "_in"
        )
        counts = (count_if(col("_in") == canonical[name]).alias(name) for name in names)
        return values.groupBy(*values.columns[1:]).agg(*counts)

    group_by = [scope] if per_scope else []
    count_dfs = [
        count_by_value(column).selectExpr(*group_by, *exprs)
        for column, exprs in key_exprs.items()
    ]
    count_dfs += [
        relations[name].selectExpr(*group_by, *exprs)
        for name, exprs in row_exprs.items()
    ]
    sum_cols = [count_cols[check.relation] for check in checks], [
        f"check_{index}" for index in range(len(checks))
    ]
    totals = (
        expr(f"array({', '.join(f'coalesce(sum({name}), 0)' for name in names)})")
        for names in sum_cols
    )
    labels = (
        lit(list(field))
        for field in zip(
            *((check.relation, check.column, check.kind) for check in checks)
        )
    )
    results = (
        union_batches(count_dfs)
        .groupBy(*group_by)
        .agg(arrays_zip(*labels, *totals).alias("results"))
    )
    columns = ("relation", "column_name", "check_name", "rows_checked", "violations")
    report = results.select(*group_by, inline("results").alias(*columns))
    return report.select("*", _status(col("violations")))


def _status(violations: Column) -> Column:
    return when(violations == 0, "pass").otherwise("fail").alias("status")
