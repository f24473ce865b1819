"""Extraction job: convert service responses into one fact table and three dimensions, and land them as CSV."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from statmart.functions.times import run_start
from statmart.ingest.responses import QUARANTINE, decode_rosters, decode_stats, unusable
from statmart.operators.rows import Order, keep_first, union_with_label
from statmart.plans.runs import run_dates
from statmart.schemas import (
    COACHES,
    FACT,
    FILE_SCHEMAS,
    LINE_KEY,
    PLAYERS,
    ROSTER_RESPONSES,
    STAR_COLUMNS,
    STATS_RESPONSES,
    TEAMS,
)
from statmart.session import run_concurrently
from statmart.sources.result_sets import decoded_rows
from statmart.sources.scratch import freeing_scratch, materialize
from statmart.sources.tables import RAW_TABLE_NAMES, RawTables, read_table
from statmart.sources.warehouse import Warehouse

_RUN_SCOPE = ("run_date",)
_HEAD_COACH = "Head Coach"
_TABLE_KEYS = {
    FACT: LINE_KEY,
    PLAYERS: ("player_id",),
    TEAMS: ("team_id",),
    COACHES: ("coach_id", "team_id"),
}


def _deduplicate_records(
    df: DataFrame, table_name: str, order: Order, scope: Sequence[str]
) -> DataFrame:
    return keep_first(df, [*_TABLE_KEYS[table_name], *scope], order).select(
        *scope, *FILE_SCHEMAS[table_name]
    )


def split_into_star_schema(
    lines: DataFrame, order: Order, scope: Sequence[str] = _RUN_SCOPE
) -> dict[str, DataFrame]:
    """Split denormalized stat lines into the fact, player and team tables, keeping the first row per key and scope.

    The fact table's `loaded_at` is null until it is set at load time.
    """
    lines = lines.withColumn("loaded_at", lit(None).cast("timestamp_ntz"))
    return {
        name: _deduplicate_records(lines, name, order, scope)
        for name in (FACT, PLAYERS, TEAMS)
    }


def get_head_coaches(
    staff: DataFrame, order: Order, scope: Sequence[str] = _RUN_SCOPE
) -> DataFrame:
    """Select staff whose role is exactly "Head Coach", keeping the first row per scope, coach and team."""
    return _deduplicate_records(
        staff.filter(col("coach_type") == _HEAD_COACH), COACHES, order, scope
    )


def extract_star_schema(
    stats: DataFrame, rosters: DataFrame, scope: Sequence[str] = _RUN_SCOPE
) -> dict[str, DataFrame]:
    """Build the four tables, keyed by name, from decoded responses. Keep the earliest record per key and scope."""
    tables = split_into_star_schema(
        decoded_rows(stats), ["response_id", "row_no"], scope
    )
    return {
        **tables,
        COACHES: get_head_coaches(
            decoded_rows(rosters), ["response_id", "set_no", "row_no"], scope
        ),
    }


@freeing_scratch()
def extract_runs(
    warehouse: Warehouse, stats: DataFrame, rosters: DataFrame, runs: Sequence[date]
) -> dict[str, int]:
    """Decode the runs' responses once, quarantine invalid ones, land the rest and return record counts per table."""
    run_filter = col("run_date").isin(list(runs))
    decoded = run_concurrently(
        warehouse.spark,
        lambda: materialize(decode_stats(stats.filter(run_filter))),
        lambda: materialize(decode_rosters(rosters.filter(run_filter))),
    )
    record_counts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.landing().publish(extract_star_schema(*decoded), runs),
        lambda: warehouse.table(QUARANTINE).replace_partitions(
            unusable(*decoded), "run_date", runs
        ),
    )
    return record_counts


def stamp_load_time(fact: DataFrame) -> DataFrame:
    """Set `loaded_at` to the start of the run. Without a timestamp, no row would pass the incremental filter."""
    return fact.withColumn("loaded_at", run_start())


def read_landed_runs(warehouse: Warehouse, *runs: date) -> RawTables:
    """Read the runs' raw tables from landed CSV files. Raise `FileNotFoundError` if any run has not fully landed."""
    landing = warehouse.landing()
    if missing_runs := sorted(set(runs) - set(landing.runs())):
        raise FileNotFoundError(
            f"The run of {missing_runs[0]} has not landed all its tables"
        )
    line_id = monotonically_increasing_id().alias("line_id")
    raw = RawTables(
        *(landing.read(name, runs).select(line_id, "*") for name in RAW_TABLE_NAMES)
    )
    return raw._replace(fact=stamp_load_time(raw.fact))


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the responses into fact and dimension tables, land them as CSV, and return the records read back."""
    stats = read_table(spark, data_dir, STATS_RESPONSES)
    rosters = read_table(spark, data_dir, ROSTER_RESPONSES)
    warehouse = Warehouse.scratch(spark)
    runs = run_dates(stats.select("run_date").union(rosters.select("run_date")))
    extract_runs(warehouse, stats, rosters, runs)
    landed_tables = {
        name: warehouse.landing().read(name, runs) for name in RAW_TABLE_NAMES
    }
    return union_with_label(landed_tables, "table_name").select(
        "table_name", "run_date", *STAR_COLUMNS
    )
