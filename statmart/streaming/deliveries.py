"""Streams of uploads to the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    lit,
    size,
    when,
)

from statmart.functions.times import seconds_between
from statmart.ingest.load import validate_deliveries
from statmart.ingest.uploads import DELIVERY_KEY, file_name, is_stale
from statmart.models.incremental import INCREMENTAL, merge_landed_runs
from statmart.plans.enrichment import ENRICHED_COLUMNS
from statmart.plans.runs import run_dates
from statmart.schemas import LANDING_FILES
from statmart.session import run_concurrently
from statmart.sources.scratch import materialize
from statmart.sources.tables import RAW_TABLE_NAMES, table_scan
from statmart.sources.warehouse import Warehouse
from statmart.streaming.runner import run_available_now, replay
from statmart.streaming.state import KeyedTable

RECEIVED = "received_uploads"
READINESS = "delivery_readiness"
ON_TIME_SECONDS = 480


def merge_deliveries(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Merge accepted deliveries from an upload stream into the incremental table, and record the rejected ones.

    Uploads may arrive out of order. They are stored, and each run affected by a batch is revalidated and merged again
    from all its uploads so far. Late or corrected files therefore take effect, and batch replays are idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        received, affected_runs = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(RECEIVED).append(batch, batch_id),
            lambda: run_dates(batch),
        )
        validated = validate_deliveries(
            warehouse, received.filter(col("run_date").isin(affected_runs))
        )
        merge_landed_runs(warehouse, validated.raw_tables(), affected_runs)

    run_available_now(uploads, warehouse, INCREMENTAL, process_batch)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream newly landed deliveries and merge each into the incremental table exactly once."""
    warehouse = replay(
        merge_deliveries, (table_scan(spark, data_dir, LANDING_FILES), "run_date")
    )
    return warehouse.table(INCREMENTAL).read().select(*ENRICHED_COLUMNS)


def compute_delivery_readiness(uploads: DataFrame) -> DataFrame:
    """Compute each delivery's fresh file count, first arrival time, completion time and timeliness status.

    Supports both batch and streaming DataFrames. The streaming state is four timestamps per delivery.
    """
    arrived_at = when(~is_stale(), col("modified_at"))
    arrivals = (
        F.min(when(col("file_name") == file_name(table), arrived_at))
        for table in RAW_TABLE_NAMES
    )
    deliveries = uploads.groupBy(*DELIVERY_KEY).agg(
        array_compact(array(*arrivals)).alias("arrivals")
    )
    readiness = deliveries.select(
        *DELIVERY_KEY,
        size("arrivals").alias("files_present"),
        array_min("arrivals").alias("first_file_at"),
        when(size("arrivals") == len(RAW_TABLE_NAMES), array_max("arrivals")).alias(
            "ready_at"
        ),
    )
    elapsed = seconds_between(col("first_file_at"), col("ready_at"))
    status = (
        when(elapsed <= ON_TIME_SECONDS, "on_time")
        .when(elapsed > ON_TIME_SECONDS, "late")
        .otherwise("incomplete")
    )
    return readiness.withColumn("status", status)


def _readiness_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.table(READINESS), DELIVERY_KEY, [desc("batch")])


def watch_deliveries(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Apply `compute_delivery_readiness` to an upload stream and upsert the results into the readiness table."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Force evaluation, which a replay would otherwise skip: Spark only commits its state for a computed batch.
        _readiness_table(warehouse).upsert(
            materialize(updates).withColumn("batch", lit(batch_id)), batch_id
        )

    run_available_now(
        compute_delivery_readiness(uploads),
        warehouse,
        READINESS,
        process_batch,
        "update",
    )


def read_readiness(warehouse: Warehouse) -> DataFrame:
    """Return the latest readiness record for each delivery seen so far."""
    return _readiness_table(warehouse).read().drop("batch")


def stream_delivery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each delivery in the upload stream became complete, and whether it did so within eight minutes."""
    uploads = table_scan(spark, data_dir, LANDING_FILES).drop("csv_text")
    return read_readiness(replay(watch_deliveries, (uploads, "modified_at")))
