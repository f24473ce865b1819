"""Skew-aware joins and repartitioning."""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from statmart.operators.rows import Order, keep_first
from statmart.session import setting
from statmart.sources.scratch import materialize_with_metrics
from statmart.sources.storage import input_bytes, preserves_file_order

ROWS_PER_KEY_SETTING = "spark.statmart.join.rowsPerKey"
BROADCAST_BYTES_SETTING = "spark.statmart.join.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.statmart.shuffle.rowsPerTask"

_DEFAULT_ROWS_PER_KEY = 200_000
_DEFAULT_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_TO_SALT = 100
_SAMPLED_ROWS_PER_KEY = 50
_DEFAULT_BROADCAST_BYTES = 8 << 20
_SALT_BUCKETS_PER_TIER = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality. Each key column appears once, as when joining on column names."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows a join key may have before it is salted."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(_DEFAULT_ROWS_PER_KEY)))


def compute_skew_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return twice the mean rows per shuffle partition, bounded by `_MIN_ROWS_TO_SALT` and `get_max_rows_per_key`."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        get_max_rows_per_key(spark),
        max(2 * n_rows // num_partitions, _MIN_ROWS_TO_SALT),
    )


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and bounds the number of rows per task."""
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / max_rows_per_task)
    )


def fits_broadcast(stored_df: DataFrame) -> bool:
    """Return whether a stored table's files are small enough to broadcast."""
    max_bytes = stored_df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return input_bytes(stored_df) <= int(max_bytes)


def is_auto_broadcast(stored_df: DataFrame) -> bool:
    """Return whether a stored table is small enough for Spark to broadcast without a hint."""
    return (
        input_bytes(stored_df)
        <= stored_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def allow_subset_key_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let Spark skip the shuffle when join inputs are co-partitioned by a subset of the join keys.

    Salted joins in this context should use `HotKeys.attach_in_pieces`, or Spark may omit the salt from their shuffles.
    """
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, materialized in `pieces` with their salt bucket counts.

    They affect only partitioning, never which rows match, so an estimate is sufficient.
    """

    keys: Sequence[str]
    pieces: DataFrame | None
    split_by: Sequence[str] = ()
    by_place: bool = True
    salt: str = "_salt"

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        limit: int | None = None,
        split_by: Sequence[str] = (),
    ) -> Self:
        """Estimate from a sample which keys, including null, have more than `limit` rows. The list is not capped.

        `split_by` names a few columns that vary within a key and are already being read. If they divide every hot key
        finely enough, the salt is a deterministic function of them, which preserves predicate pushdown.
        """
        limit = limit or get_max_rows_per_key(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / limit)
        sample_counts = (
            df.select(*keys, *split_by)
            .sample(fraction, seed=0)
            .groupBy(*keys, *split_by)
            .count()
        )
        bucket_counts = sample_counts.groupBy(*keys).agg(
            ceil(F.sum("count") / (fraction * limit)).alias("_pieces"),
            (F.max("count") > fraction * limit).alias("_lumpy"),
        )
        hot_keys_df, metrics = materialize_with_metrics(
            bucket_counts.filter("_pieces > 1"), n=count("*"), lumpy=bool_or("_lumpy")
        )
        return (
            cls(keys, hot_keys_df.drop("_lumpy"), split_by, metrics["lumpy"])
            if metrics["n"]
            else cls(keys, None)
        )

    @property
    def columns(self) -> list[str]:
        """The join keys, plus the salt column if there are hot keys."""
        return [*self.keys] if self.pieces is None else [*self.keys, self.salt]

    def with_salt_named(self, salt: str) -> Self:
        """Return a copy with a different salt column name, for rows that need two independent salts."""
        return replace(self, salt=salt)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to a salt bucket, numbered from 1. All other rows get salt 0.

        Rows that can't be split by value, such as heavily duplicated ones, are salted by row position if they are read
        directly from files, and by partition ID otherwise. Unlike a random salt, both assign a row to the same bucket
        when a task is retried.
        """
        if self.pieces is None:
            return df
        hash_inputs = [col(name) for name in self.split_by]
        if self.by_place:
            hash_inputs.append(
                monotonically_increasing_id()
                if preserves_file_order(df)
                else spark_partition_id()
            )
        bucket = when(isnotnull("_pieces"), 1 + pmod(self.salt, "_pieces")).otherwise(0)
        return self._with_salt(df.withColumn(self.salt, xxhash64(*hash_inputs)), bucket)

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt bucket."""
        if self.pieces is None:
            return df
        return self._with_salt(df, expr("explode(nvl(sequence(1, _pieces), array(0)))"))

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys, salting the left side's hot keys. `how` must be inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would repeat the copied rows of the right side"
            )
        return (
            self.spread(left).join(self.copy(right), self.columns, how).drop(self.salt)
        )

    def attach(
        self, df: DataFrame, *dimensions: DataFrame, may_repeat: bool = False
    ) -> DataFrame:
        """Left join several dimensions on the keys, shuffling `df` only once.

        With `may_repeat`, a dimension's hot keys are salted too, and matching rows are replicated to each bucket.
        """
        df = self.spread(df)
        for dimension in dimensions:
            dimension = dimension.dropna(subset=list(self.keys))
            dim_hot_keys = (
                HotKeys.find(dimension, self.keys).with_salt_named("_dimension_salt")
                if may_repeat
                else None
            )
            if dim_hot_keys is None or dim_hot_keys.pieces is None:
                df = df.join(self.copy(dimension), self.columns, "left")
                continue
            salted_dimension = self.copy(dim_hot_keys.spread(dimension)).withColumn(
                "_matched", lit(True)
            )
            df = dim_hot_keys.copy(df).join(
                salted_dimension, [*self.columns, dim_hot_keys.salt], "left"
            )
            # A hot dimension key always matches in some bucket, so drop unmatched replicas from empty buckets.
            df = df.filter(col("_matched") | (col(dim_hot_keys.salt) == 0)).drop(
                "_matched", dim_hot_keys.salt
            )
        return df.drop(self.salt)

    def attach_in_pieces(
        self, df: DataFrame, dimension: DataFrame, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Run `attach` with both sides partitioned by exactly `columns`, even if `also_on` adds more join keys.

        Under `allow_subset_key_joins`, this keeps each salt bucket in one partition. The result retains the salt
        column so that later per-bucket operations need no further shuffle.
        """
        sides = (
            side.repartition(*self.columns)
            for side in (self.spread(df), self.copy(dimension))
        )
        return HotKeys(
            [*self.columns, *also_on], pieces=None, salt="_no_further_salt"
        ).attach(*sides)

    def keep_first(
        self, salted_df: DataFrame, keys: Sequence[str], order: Order
    ) -> DataFrame:
        """Deduplicate salted rows, keeping the first row per key, and drop the salt column.

        If the key determines the salt, deduplication runs within each bucket, so rows already partitioned by bucket
        need no shuffle.
        """
        key_determines_salt = (
            self.pieces is not None
            and not self.by_place
            and {*self.keys, *self.split_by} <= {*keys}
        )
        return keep_first(
            salted_df, [*keys, self.salt] if key_determines_salt else keys, order
        ).drop(self.salt)

    def _with_salt(self, df: DataFrame, bucket: Column) -> DataFrame:
        return self._with_pieces(df).withColumn(self.salt, bucket).drop("_pieces")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        """Join the bucket counts. If they are too large to broadcast, shuffle and recursively salt the hottest keys."""
        if fits_broadcast(self.pieces):
            return null_safe_join(df, broadcast(self.pieces), self.keys, "left")
        tier_counts = self.pieces.withColumn(
            "_pieces", ceil(col("_pieces") / _SALT_BUCKETS_PER_TIER)
        ).filter("_pieces > 1")
        tier_counts, metrics = materialize_with_metrics(tier_counts, n=count("*"))
        tier_hot_keys = HotKeys(
            self.keys, tier_counts if metrics["n"] else None, salt=f"{self.salt}_tier"
        )
        replicated_counts = tier_hot_keys.copy(
            self.pieces.withColumnRenamed("_pieces", f"{self.salt}_pieces")
        )
        joined = null_safe_join(
            tier_hot_keys.spread(df), replicated_counts, tier_hot_keys.columns, "left"
        )
        return joined.drop(tier_hot_keys.salt).withColumnRenamed(
            f"{self.salt}_pieces", "_pieces"
        )


@dataclass(frozen=True)
class KeySample:
    """A materialized sample of a table's key columns, letting several `HotKeys.find` calls share one table scan.

    A key is hot if it appears more than `limit` times in `rows`. `batches` lists every batch in the table, including
    those with no sampled rows.
    """

    rows: DataFrame
    limit: int
    batches: DataFrame

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        batch: Sequence[str] = (),
        limit: int | None = None,
    ) -> Self:
        """Sample the columns at the same rate as `HotKeys.find`. Unsampled rows collapse to one per `batch`."""
        limit = limit or get_max_rows_per_key(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / limit)
        is_sampled = col("_lot") < fraction
        masked_columns = (
            when(is_sampled, col(name)).alias(name) for name in (*columns, "_lot")
        )
        reduced = (
            df.withColumn("_lot", rand(seed=0))
            .select(*batch, *masked_columns)
            .distinct()
        )
        sample, metrics = materialize_with_metrics(reduced, n=count("*"))
        # Scale the partition count with the sample size. A single partition can be grouped without a shuffle.
        sample = sample.coalesce(1 + metrics["n"] // limit)
        return cls(
            sample.filter(is_sampled).drop("_lot"),
            min(limit, _SAMPLED_ROWS_PER_KEY),
            sample.select(*batch),
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Run `left.join(right, keys, how)`, salting the left side's hot keys across several tasks.

    Detecting hot keys requires a sampled scan of the key columns. If the left side is expensive to compute, pass as
    `sized_by` a cheaper DataFrame with at least as many rows per key, such as its source table.
    """
    return HotKeys.find(
        left if sized_by is None else sized_by, keys, split_by=split_by
    ).join(left, right, how)


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the keys once so that subsequent per-key operations need no further shuffle.

    This shuffles unaggregated rows, so it is done only if there are no hot keys. Otherwise the DataFrame is returned
    unchanged, and each operation shuffles its own partial aggregates.
    """
    return df.repartition(*keys) if HotKeys.find(df, keys).pieces is None else df


def repartition_and_reduce(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[..., DataFrame],
    num_partitions: int,
) -> DataFrame:
    """Repartition by the keys into `num_partitions`, which Spark won't coalesce, and apply `reduce_fn(df, *keys)`.

    Hot keys are first reduced per salt bucket, so `reduce_fn` must accept its own output, as sum or first does.
    """
    hot_keys = HotKeys.find(df, keys)
    if hot_keys.pieces is not None:
        df = reduce_fn(
            hot_keys.spread(df).repartition(num_partitions, *hot_keys.columns),
            *hot_keys.columns,
        ).drop(hot_keys.salt)
    return reduce_fn(df.repartition(num_partitions, *keys), *keys)


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a stored lookup table, using a broadcast join if it `fits_broadcast` and a salted join otherwise."""
    if fits_broadcast(lookup):
        return left.join(broadcast(lookup), list(keys), how)
    return salted_join(left, lookup, keys, how, sized_by)
