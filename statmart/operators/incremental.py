"""High-water mark filtering, schema synchronisation and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when
from pyspark.sql.types import FractionalType, LongType, StructField, StructType

from statmart.functions.logic import is_distinct_from
from statmart.operators.joins import null_safe_join

HIGH_WATER_MARK_COLUMN = "high_water_mark"


def high_water_mark(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the column's maximum, which is null if there are no non-null values."""
    return df.agg(F.max(column).alias(HIGH_WATER_MARK_COLUMN))


def filter_above_high_water_mark(df: DataFrame, column: str) -> DataFrame:
    """Keep rows strictly above their high-water mark and drop the mark column. Rows with a null mark are kept."""
    return df.filter(
        col(HIGH_WATER_MARK_COLUMN).isNull()
        | (col(column) > col(HIGH_WATER_MARK_COLUMN))
    ).drop(HIGH_WATER_MARK_COLUMN)


def high_water_filter(
    source: DataFrame, target: DataFrame, column: str, mark: Column | None = None
) -> DataFrame:
    """Return source rows above the target's high-water mark, if any. Equal, older and null values are dropped.

    Pass `mark` if it is already known to avoid scanning the target.
    """
    mark = high_water_mark(target, column).scalar() if mark is None else mark
    return filter_above_high_water_mark(
        source.withColumn(HIGH_WATER_MARK_COLUMN, mark), column
    )


def with_batch_high_water_marks(
    df: DataFrame, column: str, batch_date: str
) -> DataFrame:
    """Add each batch's high-water mark: the column's maximum over all earlier batches.

    Batches are dates, so the window and the broadcast hold at most one row per calendar day.
    """
    preceding_window = Window.orderBy(batch_date).rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_marks = df.groupBy(batch_date).agg(
        F.max(F.max(column)).over(preceding_window).alias(HIGH_WATER_MARK_COLUMN)
    )
    return df.join(broadcast(batch_marks), batch_date)


def sync_columns(target: DataFrame, schema: StructType) -> DataFrame:
    """Align the target with a new schema.

    Added columns are null, removed columns are dropped and columns whose type changed are cast. Casts to integers
    truncate toward zero, and a value that doesn't fit its new type becomes null.
    """
    target_types = {field.name: field.dataType for field in target.schema}

    def align_column(field: StructField):
        if field.name not in target_types:
            return lit(None).cast(field.dataType)
        value = col(field.name)
        if target_types[field.name] == field.dataType:
            return value
        if (
            isinstance(target_types[field.name], FractionalType)
            and field.dataType == LongType()
        ):
            # The cast alone would clamp 2**63 to the maximum long instead of returning null.
            value = when(value < 2.0**63, value)
        return value.try_cast(field.dataType)

    if list(target_types.items()) == [(field.name, field.dataType) for field in schema]:
        return target
    return target.select(*(align_column(field).alias(field.name) for field in schema))


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Upsert the source into the target with `replace_keys`. Raise ValueError if the source has duplicate keys."""
    matchable_rows = source if null_safe else source.dropna(subset=list(keys))
    if (
        duplicate_key := matchable_rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
        .first()
    ):
        raise ValueError(f"The source has several rows for {duplicate_key.asDict()}")
    return replace_keys(target, source, keys, null_safe)


def replace_keys(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Return all source rows plus the unmatched target rows, using the source's schema.

    Use this to upsert a source that is already deduplicated by key. With `null_safe=False`, a key containing a null
    never matches, as in SQL's MERGE. The source is read twice, but only its keys are shuffled.
    """
    if target is None:
        return source
    target = sync_columns(target, source.schema)
    source_keys = source.select(*keys)
    if null_safe:
        return source.unionByName(
            null_safe_join(target, source_keys, keys, "left_anti")
        )
    return source.unionByName(target.join(source_keys, list(keys), "left_anti"))


def upsert_with_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Upsert rows with unique keys and add a `merge_action` column.

    The action is `inserted` for source-only keys and `kept` for target-only keys. Matched keys are `updated` if any
    of `compare_columns` differs, and `unchanged` otherwise.
    """
    value_columns = [name for name in source.columns if name not in keys]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*value_columns).alias(name))

    def build_comparison_struct(name: str):
        return struct(*(col(name)[column].alias(column) for column in compare_columns))

    joined = null_safe_join(
        pack_values(sync_columns(target, source.schema), "old"),
        pack_values(source, "new"),
        keys,
        "full",
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(
            is_distinct_from(
                build_comparison_struct("old"), build_comparison_struct("new")
            ),
            "updated",
        )
        .otherwise("unchanged")
    )
    merged = joined.select(
        *keys, coalesce("new", "old").alias("row"), action.alias("merge_action")
    )
    return merged.select(*keys, "row.*", "merge_action")


def incremental_build(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    column: str,
    null_safe: bool = True,
    mark: Column | None = None,
) -> DataFrame:
    """Upsert rows above the high-water mark, or load all rows on the first run. Source keys must be unique."""
    if target is None:
        return source
    return replace_keys(
        target, high_water_filter(source, target, column, mark), keys, null_safe
    )
