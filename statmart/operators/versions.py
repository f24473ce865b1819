"""SCD Type 2 history: one row per version of a key, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

The input to `scd2_snapshot` and `find_unchanged_intervals` has one row per key and batch, so window partition size is
bounded by the number of batches, regardless of how skewed the table was before deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from statmart.functions.logic import is_distinct_from
from statmart.operators.ordered import OrderedGroups


def scd2_snapshot(
    open_versions: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    tracked_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Apply one or more batches to the open versions and return the existing and new versions, closed or open.

    Every source row carries its candidate `valid_from`. With `tracked_cols`, a row opens a new version if any of those
    columns changed. Otherwise, it opens one if its `valid_from` is strictly later than the open version's. Keys missing
    from the source stay open. Applying several batches at once is equivalent to applying them sequentially.
    """
    rows = source
    if open_versions is not None:
        rows = source.unionByName(
            open_versions.drop("valid_to"), allowMissingColumns=True
        )
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first(batch_col))
    if tracked_cols is None:
        max_valid_from = F.max("valid_from").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_version = max_valid_from.isNull() | (col("valid_from") > max_valid_from)
    else:
        is_new_version = is_distinct_from(
            struct(*tracked_cols), lag(struct(*tracked_cols)).over(window)
        )
    versions = rows.withColumn("_opens", is_new_version).filter("_opens")
    return versions.withColumn("valid_to", lead("valid_from").over(window)).drop(
        "_opens", batch_col
    )


def find_unchanged_intervals(
    df: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    previous_batch: Column,
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Find the maximal intervals of consecutive batches in which a key is present and `tracked_cols` are unchanged.

    Returns the last row of each interval, with `first_batch`, `n_batches` and `seen_next` (the key's next batch).
    """
    window = Window.partitionBy(*keys).orderBy(batch_col)
    previous = lag(struct(col(batch_col).alias("batch"), *tracked_cols)).over(window)
    flagged = df.withColumn(
        "_starts",
        is_distinct_from(
            previous, struct(previous_batch.alias("batch"), *tracked_cols)
        ),
    )
    numbered = flagged.withColumn("_position", row_number().over(window))
    start = last(
        when(col("_starts"), struct(batch_col, "_position")), ignorenulls=True
    ).over(window)
    intervals = numbered.withColumns(
        {
            "first_batch": start[batch_col],
            "n_batches": (col("_position") - start["_position"] + 1).cast("bigint"),
            "seen_next": lead(batch_col).over(window),
            "_ends": lead("_starts", default=True).over(window),
        }
    )
    return intervals.filter("_ends").drop("_starts", "_position", "_ends")


def build_versions_by_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tracked_cols: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Rebuild history from rows that are unique per key and timestamp; a key may have any number of timestamps.

    A version is a maximal sequence of consecutive rows with equal `tracked_cols`, and `loads` is its row count. For
    `sized_by`, see `OrderedGroups.of`.
    """
    ordered = OrderedGroups.of(
        df.select(*keys, timestamp_col, struct(*tracked_cols).alias("state")),
        keys,
        [timestamp_col],
        sized_by,
    )
    is_version_end = is_distinct_from(col("state"), col("following.state"))
    numbered = (
        ordered.with_next("following", [timestamp_col, "state"])
        .with_running_totals(ended=is_version_end.cast("int"))
        .rows
    )
    versions = numbered.groupBy(
        *keys, (col("ended") - is_version_end.cast("int")).alias("version"), "state"
    ).agg(
        F.min(timestamp_col).alias("valid_from"),
        F.max(when(is_version_end, col("following")[timestamp_col])).alias("valid_to"),
        count("*").alias("loads"),
    )
    return versions.select(*keys, "state.*", "valid_from", "valid_to", "loads")
