"""Uploads to the landing folder: which ones count, whether they are complete, and what is wrong inside them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    substring_index,
    when,
)

from statmart.functions.times import run_start
from statmart.ingest.extract import stamp_load_time
from statmart.operators.joins import lookup_join
from statmart.operators.rows import ensure_parallelism
from statmart.plans.runs import run_dates
from statmart.schemas import FACT, FILE_SCHEMAS, LANDING_FILES
from statmart.session import run_concurrently
from statmart.sources.csv_records import parse_records, split_records
from statmart.sources.scratch import freeing_scratch, materialize
from statmart.sources.tables import RAW_TABLE_NAMES, read_table
from statmart.sources.warehouse import Warehouse

DELIVERY_KEY = ["league_id", "run_date"]
REJECTED_RECORDS = "rejected_records"
FACT_ARCHIVE = "fact_archive"


def file_name(table: str) -> str:
    """Return the expected upload file name for a table."""
    return f"{table}.csv"


def is_stale() -> Column:
    """Return a predicate for uploads last modified before their run started, i.e. left over from an earlier run."""
    return col("modified_at") < run_start()


def filter_expected_uploads(
    uploads: DataFrame, tables: Sequence[str] = RAW_TABLE_NAMES
) -> DataFrame:
    """Keep uploads whose file name exactly matches that of one of `tables`, and add a `table_name` column."""
    matched = uploads.filter(
        col("file_name").isin([file_name(table) for table in tables])
    )
    return matched.withColumn("table_name", substring_index("file_name", ".", 1))


def get_latest_uploads(
    uploads: DataFrame, tables: Sequence[str] = RAW_TABLE_NAMES
) -> DataFrame:
    """Return the latest upload for each delivery and table.

    The few re-uploaded files are identified from metadata alone, which avoids shuffling file contents.
    """
    files = filter_expected_uploads(uploads, tables)
    file_key = [*DELIVERY_KEY, "file_name"]
    sort_key = struct("modified_at", "file_id")
    latest_versions = files.groupBy(*file_key).agg(
        when(count("*") > 1, F.max(sort_key)).alias("_latest")
    )
    files = lookup_join(
        files, materialize(latest_versions.filter(isnotnull("_latest"))), file_key
    )
    return files.filter(isnull("_latest") | (col("_latest") == sort_key)).drop(
        "_latest"
    )


def parse_uploads(
    files: DataFrame, tables: Sequence[str] = RAW_TABLE_NAMES
) -> DataFrame:
    """Parse uploaded files into records and validate them against the schemas of `tables`."""
    records = ensure_parallelism(split_records(files), "file_id", "line_no")
    return parse_records(records, {table: FILE_SCHEMAS[table] for table in tables})


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their source location, rejection reason and raw text."""
    rejected = records.filter(col("reason").isNotNull())
    return rejected.select(
        "file_id", "line_no", "file_name", "reason", "record_text", *DELIVERY_KEY
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Return the upload count and the latest upload's size and status for each league, run and expected table."""
    latest_upload = F.max(
        struct(
            "modified_at",
            "file_id",
            octet_length("csv_text").cast("bigint").alias("bytes"),
        )
    )
    received = filter_expected_uploads(uploads).groupBy(*DELIVERY_KEY, "table_name")
    received = received.agg(
        count("*").alias("files"), latest_upload.alias("upload")
    ).select("*", "upload.*")
    expected = (
        uploads.select("league_id")
        .distinct()
        .withColumn("run_date", explode(lit(run_dates(uploads)).cast("array<date>")))
        .withColumn("table_name", explode(lit(list(RAW_TABLE_NAMES))))
    )
    status = (
        when(col("files") == 0, "missing").when(is_stale(), "stale").otherwise("ready")
    )
    audit = expected.join(received, [*DELIVERY_KEY, "table_name"], "left").fillna(
        0, ["files", "bytes"]
    )
    return audit.select(
        *DELIVERY_KEY, "table_name", "files", "bytes", status.alias("status")
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every league and run whether each of the four files is ready, stale or missing."""
    return audit_uploads(read_table(spark, data_dir, LANDING_FILES))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every landed record that would fail a load, including those in stale and superseded uploads."""
    records = parse_uploads(
        filter_expected_uploads(read_table(spark, data_dir, LANDING_FILES))
    )
    return (
        Warehouse.scratch(spark)
        .table(REJECTED_RECORDS)
        .replace(get_rejected_records(records))
        .drop(*DELIVERY_KEY)
    )


@freeing_scratch()
def archive_fact_files(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Compact valid records from the latest fact uploads into a Parquet table partitioned by run date, and return it.

    Invalid records go to the rejected records table without failing the rest of their file. Only the partitions for
    runs present in `uploads` are overwritten.
    """
    parsed = parse_uploads(get_latest_uploads(uploads, [FACT]), [FACT])
    records, runs = run_concurrently(
        warehouse.spark, lambda: materialize(parsed), lambda: run_dates(uploads)
    )
    valid = stamp_load_time(records.filter(col("reason").isNull()))
    valid = valid.select("file_id", "line_no", *DELIVERY_KEY, *FILE_SCHEMAS[FACT])
    archive, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(FACT_ARCHIVE).replace_partitions(
            valid, "run_date", runs
        ),
        lambda: warehouse.table(REJECTED_RECORDS).replace_partitions(
            get_rejected_records(records), "run_date", runs
        ),
    )
    return archive


def landed_fact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed fact files as a single typed table, with each row's source file and line number."""
    return archive_fact_files(
        Warehouse.scratch(spark), read_table(spark, data_dir, LANDING_FILES)
    )
