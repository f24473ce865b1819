"""Row selection, deduplication, unions and reshaping."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    inline_outer,
    lit,
    row_number,
    struct,
)

from statmart.schemas import Schema, to_ddl
from statmart.sources.storage import input_bytes

Order = Sequence[Column | str]

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 384 << 10


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, place: str = "place"
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`. Null keys are grouped together.

    Spark also applies the limit on the map side (a partial `WindowGroupLimit`), so even the hottest key shuffles only
    `n` rows per input partition. The sort is fastest if the highest-cardinality key comes first.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, row_number().over(window)).filter(col(place) <= n)


def keep_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Rows are reduced before the shuffle, as in `top_n_per_key`."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames with `union_batches`, recording each one's name in the `label` column."""
    return union_batches(
        df.select(lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def unpivot_metrics(
    df: DataFrame, ids: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Unpivot the metrics into (ids, `metric`, `value`) rows, dropping null values."""
    wide_df = df.select(*ids, *(value.alias(name) for name, value in metrics.items()))
    return wide_df.unpivot(list(ids), list(metrics), "metric", "value").filter(
        col("value").isNotNull()
    )


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With `withColumns`, predicate pushdown would copy the expression into every later filter on the column.
    A generator blocks that pushdown, and this one yields exactly one row per input row.
    """
    computed_struct = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline_outer(array(computed_struct)))


def ensure_parallelism(df: DataFrame, *ids: str) -> DataFrame:
    """Repartition by `ids` before expensive processing, unless the input is tiny or has enough splits for every core.

    A Parquet row group cannot be split, so without this a modest table of well-compressed text is parsed by one task.
    """
    size_bytes = input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not _MIN_BYTES_PER_TASK < size_bytes < num_cores * _ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(
        min(num_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)), *ids
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame of literal values, such as fitted weights, that can be read without a Python worker."""
    records_json = lit(
        json.dumps([dict(zip(schema, row)) for row in rows], default=str)
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(records_json, f"array<struct<{to_ddl(schema)}>>"))
    )
