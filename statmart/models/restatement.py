"""Restatement of a published mart after late-arriving or corrected files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from statmart.functions.logic import is_distinct_from
from statmart.functions.times import seconds_between
from statmart.ingest.uploads import DELIVERY_KEY
from statmart.models.marts import MART_SCHEMA
from statmart.models.refresh import Refresh
from statmart.operators.joins import lookup_join, null_safe_join, salted_join
from statmart.plans.marts import MART_KEY
from statmart.schemas import LANDING_FILES, TEAM_NAMES
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table
from statmart.sources.warehouse import Warehouse
from statmart.streaming.deliveries import ON_TIME_SECONDS, compute_delivery_readiness

_METRIC_COLUMNS = [
    name for name in MART_SCHEMA if name not in (*MART_KEY, "impact_rank", "loaded_at")
]


def drop_late_uploads(uploads: DataFrame) -> DataFrame:
    """Drop uploads that arrived more than eight minutes after the first fresh file of their delivery."""
    upload_times = salted_join(
        uploads.select("file_id", *DELIVERY_KEY, "modified_at"),
        compute_delivery_readiness(uploads),
        DELIVERY_KEY,
    )
    late_uploads = upload_times.filter(
        seconds_between(col("first_file_at"), col("modified_at")) > ON_TIME_SECONDS
    )
    return lookup_join(
        uploads, materialize(late_uploads.select("file_id")), ["file_id"], "left_anti"
    )


def diff_marts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the `change_type`, new metrics and rank, and old points and rank for each team and coach in either mart.

    The change type is `added`, `removed`, `restated` if any metric differs, or otherwise `unchanged`.
    """

    def pack_metrics(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(
            *MART_KEY,
            struct(*_METRIC_COLUMNS).alias(name),
            col("impact_rank").alias(f"{name}_rank"),
        )

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(is_distinct_from(col("old"), col("new")), "restated")
        .otherwise("unchanged")
    )
    return null_safe_join(
        pack_metrics(old_df, "old"), pack_metrics(new_df, "new"), MART_KEY, "full"
    ).select(
        *MART_KEY,
        change_type.alias("change_type"),
        "new.*",
        col("new_rank").alias("impact_rank"),
        col("old.avg_total_points").alias("old_points"),
        "old_rank",
    )


def late_delivery_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart from on-time uploads, rerun with late uploads included and return the diff."""
    job = Refresh(Warehouse.scratch(spark), read_table(spark, data_dir, TEAM_NAMES))
    uploads = read_table(spark, data_dir, LANDING_FILES)
    job.from_uploads(drop_late_uploads(uploads))
    old_mart = materialize(job.mart())
    job.from_uploads(uploads)
    return diff_marts(old_mart, job.mart())
