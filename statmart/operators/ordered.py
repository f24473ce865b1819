"""Running totals, lead values, ranks and exact quantiles for groups of any size.

A window function sorts each group in a single task. Here, rows are first range-partitioned by (group, order) into
slices of similar size, so a large group spans many slices. Windows then run per slice, and the carry-over between
slices is computed from per-slice summaries. Each boundary splits at most one group, so there are fewer carry-over rows
than slices, which makes them safe to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_first,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from statmart.operators.joins import HotKeys, lookup_join, null_safe_join
from statmart.sources.scratch import materialize

_SLICE = "_slice"
_SKETCH_ACCURACY = 1_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ascending order within their groups. The order columns must be non-null and unique within a group."""

    frame: DataFrame
    groups: Sequence[str]
    order: Sequence[str]

    @staticmethod
    def of(
        df: DataFrame,
        groups: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Range-partition the rows into slices, materializing them because the boundaries come from a sample.

        If groups are usually small, pass as `sized_by` a table with at least as many rows per group. If it has no hot
        keys, plain windows are used and nothing is repartitioned or materialized.
        """
        if sized_by is not None and HotKeys.find(sized_by, groups).pieces is None:
            return OrderedGroups(df, groups, order)
        partitioned = df.repartitionByRange(*groups, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return _SlicedGroups(materialize(partitioned), groups, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal slice ID."""
        return self.frame.drop(_SLICE)

    def with_running_totals(self, **weights: Column) -> Self:
        """Add a per-group running total, including the current row, for each named non-null weight."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(weight).over(running_window) for name, weight in weights.items()
        }
        return replace(self, frame=self.frame.withColumns(totals))

    def with_next(self, name: str, columns: Sequence[str]) -> Self:
        """Add a struct of `columns` from the group's next row, or null for the group's last row."""
        return replace(
            self,
            frame=self.frame.withColumn(
                name, lead(struct(*columns)).over(self._window())
            ),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)


@dataclass(frozen=True)
class _SlicedGroups(OrderedGroups):
    """Ordered groups that evaluate windows per slice, then apply the carry-over across slice boundaries."""

    in_tasks: bool = False

    def with_running_totals(self, **weights: Column) -> Self:
        slice_totals = self._per_slice(
            *(F.sum(weight).alias(name) for name, weight in weights.items())
        )
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_over = self._at_cuts(
            slice_totals,
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in weights)
            ),
            lag,
        )
        adjusted_columns = {
            name: col(name) + coalesce(col("_carried")[name], lit(0))
            for name in weights
        }
        return self._completed(
            self._within_slices().with_running_totals(**weights),
            carry_over,
            adjusted_columns,
        )

    def with_next(self, name: str, columns: Sequence[str]) -> Self:
        first_rows = self._per_slice(
            min_by(struct(*columns), struct(*self.order)).alias("head")
        )
        carry_over = self._at_cuts(
            first_rows, lead("head").over(self._across_slices()), lead
        )
        adjusted_columns = {name: coalesce(name, "_carried")}
        return self._completed(
            self._within_slices().with_next(name, columns), carry_over, adjusted_columns
        )

    def _within_slices(self) -> OrderedGroups:
        """Partition directly by slice ID, since hash collisions would overload some tasks and leave others idle."""
        num_partitions = int(
            self.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        df = (
            self.frame
            if self.in_tasks
            else self.frame.repartitionById(num_partitions, col(_SLICE))
        )
        return OrderedGroups(df, [_SLICE, *self.groups], self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(_SLICE)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self.frame.groupBy(_SLICE, *self.groups).agg(*aggregates)

    def _at_cuts(
        self,
        summaries: DataFrame,
        carry_over: Column,
        offset_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Return the carry-over value only for slices whose group continues in the adjacent slice."""
        has_adjacent_slice = offset_fn(_SLICE).over(self._across_slices()).isNotNull()
        flagged = summaries.select(
            _SLICE,
            *self.groups,
            carry_over.alias("_carried"),
            has_adjacent_slice.alias("_continues"),
        )
        return flagged.filter("_continues").drop("_continues")

    def _completed(
        self,
        slice_results: OrderedGroups,
        carry_over: DataFrame,
        columns: dict[str, Column],
    ) -> Self:
        joined = null_safe_join(
            slice_results.frame, broadcast(carry_over), [_SLICE, *self.groups], "left"
        )
        return replace(
            self, frame=joined.withColumns(columns).drop("_carried"), in_tasks=True
        )


@dataclass(frozen=True)
class Distribution:
    """The exact distribution of a non-null column within groups.

    Values are aggregated into counts before sorting, so even a heavily skewed value takes only one row.
    """

    counts: OrderedGroups

    @classmethod
    def of(cls, df: DataFrame, groups: Sequence[str], value_column: str) -> Self:
        """Count and order the distinct values in each group."""
        return cls(
            OrderedGroups.of(
                df.groupBy(*groups, value_column).agg(count("*").alias("n_equal")),
                groups,
                [value_column],
            )
        )

    def sizes(self) -> DataFrame:
        """Return each group's row count as `n_total`."""
        return self.counts.rows.groupBy(*self.counts.groups).agg(
            F.sum("n_equal").alias("n_total")
        )

    def cumulative(self) -> DataFrame:
        """Return the count (`n_equal`) and inclusive cumulative count (`n_up_to`) for each group and value."""
        return self.counts.with_running_totals(n_up_to=col("n_equal")).rows


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute named quantiles of each group's non-null values, interpolated linearly at zero-based rank p * (n - 1).

    The input is scanned twice but never sorted. A sketch with bounded rank error first gives a narrow interval around
    each quantile. Values outside all intervals are then snapped to the nearest bound below them, which preserves the
    ranks inside the intervals and lets nearly all rows be aggregated before the shuffle.
    """
    non_null_df = df.select(
        struct(*groups).alias("group"), col(value_column).alias("value")
    ).filter(isnotnull("value"))
    margin = 3 / _SKETCH_ACCURACY
    bound_probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(probabilities.values())
        for offset in (-margin, margin)
    ]
    sketch = percentile_approx("value", bound_probabilities, _SKETCH_ACCURACY)
    intervals = materialize(
        non_null_df.groupBy("group").agg(
            sketch.alias("edges"), count("*").alias("n_total")
        )
    )

    value, bounds = col("value"), col("edges")
    clamped_values = (
        when(value >= bounds[i], least(value, bounds[i + 1]))
        for i in range(0, len(bound_probabilities), 2)
    )
    # Leave small groups unchanged: their margin is less than the one rank that interpolation needs.
    snapped_value = when(col("n_total") < 2 * _SKETCH_ACCURACY, value).otherwise(
        greatest(bounds[0], *clamped_values)
    )
    snapped_df = lookup_join(non_null_df, intervals, ["group"]).withColumn(
        "value", snapped_value
    )
    cumulative_counts = Distribution.of(
        snapped_df, ["group", "n_total"], "value"
    ).cumulative()

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("n_up_to") > position, value))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("n_total") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.min(position - floor(position))

    quantiles = cumulative_counts.groupBy("group").agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )
    return quantiles.select("group.*", *probabilities)


def rank_rounded(
    df: DataFrame, groups: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Add each row's descending rank within its group, with nulls first and ties handled as in SQL's RANK.

    This is intended for values rounded to a few digits. The window processes one row per distinct value, so its size
    depends on the precision rather than on the size of the table.
    """
    counts = df.groupBy(*groups, value_column).agg(count("*").alias("_rows"))
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(desc_nulls_first(value_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.select(
        *groups,
        value_column,
        (coalesce(F.sum("_rows").over(preceding_window), lit(0)) + 1).alias(
            rank_column
        ),
    )
    hot_keys = HotKeys.find(df, [*groups, value_column])
    return null_safe_join(
        hot_keys.spread(df), hot_keys.copy(ranks), hot_keys.columns, "left"
    ).drop(hot_keys.salt)
