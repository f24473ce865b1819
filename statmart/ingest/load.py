"""Load job: accept or reject each league's delivery as a whole, then replace the league's raw rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    exists,
    struct,
    when,
)

from statmart.ingest.extract import stamp_load_time
from statmart.ingest.uploads import (
    DELIVERY_KEY,
    file_name,
    is_stale,
    parse_uploads,
    get_latest_uploads,
)
from statmart.operators.incremental import replace_keys
from statmart.operators.joins import HotKeys, salted_join
from statmart.operators.rows import union_with_label
from statmart.schemas import FACT, FILE_SCHEMAS, LANDING_FILES, STAR_COLUMNS
from statmart.sources.raw_store import RAW, store_raw, load_raw
from statmart.sources.scratch import freeing_scratch, materialize
from statmart.sources.tables import RAW_TABLE_NAMES, RawTables, read_table
from statmart.sources.warehouse import Warehouse

DELIVERIES = "deliveries"


class ValidatedDeliveries(NamedTuple):
    """Parsed records from the latest uploads, and the stored validation status of every delivery to date."""

    records: DataFrame
    verdicts: DataFrame

    def accepted(self) -> DataFrame:
        """Return the league and run date of every delivery that passed validation."""
        return self.verdicts.filter(col("refusal").isNull()).select(*DELIVERY_KEY)

    def raw_tables(self, deliveries: DataFrame | None = None) -> RawTables:
        """Build raw tables for the deliveries (default: all accepted). `line_id` holds the file ID and line number."""
        deliveries = self.accepted() if deliveries is None else deliveries
        hot_keys = HotKeys.find(self.records, DELIVERY_KEY, split_by=["line_no"])

        def build_table(name: str) -> DataFrame:
            df = hot_keys.join(
                self.records.filter(col("table_name") == name), deliveries, "left_semi"
            )
            df = stamp_load_time(df) if name == FACT else df
            return df.select(
                struct("file_id", "line_no").alias("line_id"),
                *DELIVERY_KEY,
                *FILE_SCHEMAS[name]
            )

        return RawTables(*map(build_table, RAW_TABLE_NAMES))


def compute_delivery_statuses(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per delivery with uploads, setting `refusal` to `incomplete`, `stale`, `bad_record` or null.

    Only a file's latest upload is used, and it is fresh if and only if any upload of that file is fresh.
    """
    freshness_flags = [
        bool_or(when(col("file_name") == file_name(table), ~is_stale()))
        for table in RAW_TABLE_NAMES
    ]
    file_freshness = uploads.groupBy(*DELIVERY_KEY).agg(
        array(*freshness_flags).alias("fresh")
    )
    bad_record_counts = (
        records.filter(col("reason").isNotNull())
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("bad_records"))
    )
    rejection_reason = (
        when(exists("fresh", lambda is_fresh: is_fresh.isNull()), "incomplete")
        .when(array_contains("fresh", False), "stale")
        .when(col("bad_records") > 0, "bad_record")
    )
    statuses = file_freshness.join(bad_record_counts, DELIVERY_KEY, "left").fillna(
        0, ["bad_records"]
    )
    return statuses.select(
        *DELIVERY_KEY, rejection_reason.alias("refusal"), "bad_records"
    )


def _upsert_delivery_statuses(
    warehouse: Warehouse, uploads: DataFrame, records: DataFrame
) -> DataFrame:
    table = warehouse.table(DELIVERIES)
    return table.replace(
        replace_keys(
            table.read_if_exists(),
            compute_delivery_statuses(uploads, records),
            DELIVERY_KEY,
        )
    )


def validate_deliveries(
    warehouse: Warehouse, uploads: DataFrame
) -> ValidatedDeliveries:
    """Validate every field of the latest uploads in a single pass, and record each delivery's status."""
    records = materialize(
        parse_uploads(get_latest_uploads(uploads)),
        partition_by=["run_date", "table_name"],
    )
    return ValidatedDeliveries(
        records, _upsert_delivery_statuses(warehouse, uploads, records)
    )


@freeing_scratch()
def load_deliveries(warehouse: Warehouse, uploads: DataFrame) -> RawTables:
    """Replace each league's rows in the four raw tables with its latest accepted delivery, and return the tables.

    Newer deliveries supersede older ones, so only the latest is written. A late-arriving delivery is ignored if a newer
    one was already accepted. The four tables are updated atomically. If the job is interrupted, rerun it with the same
    uploads to complete the load.
    """
    validated = validate_deliveries(warehouse, uploads)
    latest_deliveries = (
        validated.accepted()
        .groupBy("league_id")
        .agg(F.max("run_date").alias("run_date"))
    )
    incoming = materialize(
        latest_deliveries.join(
            uploads.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_semi"
        )
    )
    raw = validated.raw_tables(incoming)
    if warehouse.table(RAW).exists():
        updated_leagues = incoming.select("league_id")
        unchanged_dfs = (
            salted_join(df, updated_leagues, ["league_id"], "left_anti")
            for df in load_raw(warehouse)
        )
        raw = RawTables(
            *(new.unionByName(existing) for new, existing in zip(raw, unchanged_dfs))
        )
    return store_raw(warehouse, raw)


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete, fresh and well-formed deliveries, and return the union of the four raw tables."""
    raw = load_deliveries(
        Warehouse.scratch(spark), read_table(spark, data_dir, LANDING_FILES)
    )
    return union_with_label(raw.by_name(), "table_name").select(
        "table_name", *DELIVERY_KEY, *STAR_COLUMNS, "loaded_at"
    )


def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's status and any rejection reason, so that its league can be asked to resend it."""
    uploads = read_table(spark, data_dir, LANDING_FILES)
    return _upsert_delivery_statuses(
        Warehouse.scratch(spark), uploads, parse_uploads(get_latest_uploads(uploads))
    )
