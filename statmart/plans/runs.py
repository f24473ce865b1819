"""Run calendar helpers. Runs are identified by date, so the list stays small regardless of table size."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from statmart.sources.scratch import materialize


def run_dates(df: DataFrame, column: str = "run_date") -> list[date]:
    """Collect the distinct dates in a column, oldest first."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _lookup(pairs: Sequence[tuple[date, date]], column: str) -> Column:
    if not pairs:
        return lit(None).cast("date")
    entries = ", ".join(f"date'{key}', date'{value}'" for key, value in pairs)
    return expr(f"map({entries})")[col(column)]


def previous_run(runs: Sequence[date], column: str = "run_date") -> Column:
    """Map `column` to the previous run date, regardless of any gap, or to null for the first run."""
    return _lookup([(later, earlier) for earlier, later in pairwise(runs)], column)


def next_run(runs: Sequence[date], column: str = "run_date") -> Column:
    """Map `column` to the next run date, or to null for the last run."""
    return _lookup(list(pairwise(runs)), column)


def iter_runs(
    df: DataFrame, runs: Sequence[date], reread: bool = False
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each run date with its rows.

    With multiple runs or `reread`, the rows are materialized in one pass so each step reads only its own partition.
    """
    rows = df.filter(col("run_date").isin(list(runs)))
    if len(runs) > 1 or reread:
        rows = materialize(rows, partition_by="run_date").select(*df.columns)
    for run in runs:
        yield run, rows.filter(col("run_date") == run)
