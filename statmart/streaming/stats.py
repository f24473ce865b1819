"""Streaming queries over fact lines and statistics responses.

Rows can arrive weeks late and must not be dropped, so a watermark could never expire per-player state. That state is
kept in stored tables instead, where it is columnar, queryable, and reduced on the map side before any shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc

from statmart.functions.logic import all_present, any_negative
from statmart.functions.numbers import nullify_non_finite
from statmart.functions.times import run_start
from statmart.ingest.responses import decode_stats, player_lines, unusable
from statmart.operators.incremental import replace_keys
from statmart.operators.rows import keep_first
from statmart.plans.lines import drop_null_keys, with_impact
from statmart.plans.runs import run_dates
from statmart.schemas import COUNTING_STATS, FACT, LINE_KEY, MEASURES, STATS_RESPONSES
from statmart.session import run_concurrently
from statmart.sources.scratch import materialize
from statmart.sources.tables import table_scan
from statmart.sources.warehouse import Warehouse
from statmart.streaming.runner import run_available_now, replay
from statmart.streaming.state import KeyedTable

LATEST_STATS = "latest_player_stats"
STREAM_QUARANTINE = "quarantined_stream_responses"
UNIQUE_LINES = "unique_fact_lines"
LOAD_WINDOWS = "load_windows"
CURRENT_LINES = "current_lines"
TEAM_SUMMARY = "live_team_summary"

# Windows are aligned to 1970-01-01, a Thursday.
_WINDOW_START_OFFSET = "3 days"


def _get_latest_stats_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.table(LATEST_STATS),
        LINE_KEY,
        [desc("run_date"), "response_id", "row_no"],
    )


def keep_latest_stats(warehouse: Warehouse, responses: DataFrame) -> None:
    """Decode a stream of responses and upsert the first record of the latest run for each player and team."""
    columns = (
        *LINE_KEY,
        "run_date",
        "response_id",
        "row_no",
        "player_name",
        "team_abbreviation",
        *MEASURES,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = materialize(decode_stats(batch_df))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(STREAM_QUARANTINE).append(
                unusable(decoded_df), batch_id
            ),
            lambda: _get_latest_stats_table(warehouse).upsert(
                drop_null_keys(player_lines(decoded_df)).select(*columns), batch_id
            ),
        )

    run_available_now(responses, warehouse, LATEST_STATS, process_batch)


def read_latest_stats(warehouse: Warehouse) -> DataFrame:
    """Return the latest decoded stat line for each player and team."""
    return _get_latest_stats_table(warehouse).read().drop("row_no")


def stream_decode_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode statistics responses as they arrive, and maintain a table of the latest stat line per player and team."""
    return read_latest_stats(
        replay(
            keep_latest_stats,
            (table_scan(spark, data_dir, STATS_RESPONSES), "fetched_at"),
        )
    )


def append_lines_once(warehouse: Warehouse, fact: DataFrame) -> None:
    """Append each line of a fact stream exactly once, regardless of duplicate or late delivery."""
    table = warehouse.table(UNIQUE_LINES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = keep_first(batch_df, ["line_id"], ["run_date"])
        existing_df = table.read_if_exists()
        if existing_df is not None:
            # Duplicates share a run date, so only the IDs for this batch's run dates need to be read.
            existing_ids_df = existing_df.filter(
                col("run_date").isin(run_dates(batch_df))
            ).select("line_id")
            deduplicated_df = deduplicated_df.join(
                existing_ids_df, "line_id", "left_anti"
            )
        table.append(deduplicated_df, batch_id)

    run_available_now(nullify_non_finite(fact), warehouse, UNIQUE_LINES, process_batch)


def stream_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream of fact lines, appending each line to a table exactly once."""
    return (
        replay(append_lines_once, (table_scan(spark, data_dir, FACT), "run_date"))
        .table(UNIQUE_LINES)
        .read()
    )


def monitor_loads(warehouse: Warehouse, fact: DataFrame) -> None:
    """Count rows and data quality failures in a fact stream, over two-week windows that start every Sunday.

    The state is only one row per week, so it can be retained indefinitely and written in complete output mode.
    """
    window = F.window("loaded_at", "14 days", "7 days", _WINDOW_START_OFFSET)
    metrics = {
        "row_count": count("*"),
        "null_key_rows": count_if(~all_present(LINE_KEY)),
        "negative_rows": count_if(any_negative(COUNTING_STATS)),
        "late_rows": count_if(col("loaded_at") < run_start()),
        "newest_loaded_at": F.max("loaded_at"),
    }
    counts_df = (
        nullify_non_finite(fact)
        .groupBy(window)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    windows_df = counts_df.select("window.*", *metrics).withColumnsRenamed(
        {"start": "window_start", "end": "window_end"}
    )
    run_available_now(
        windows_df,
        warehouse,
        LOAD_WINDOWS,
        warehouse.table(LOAD_WINDOWS).replace,
        "complete",
    )


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously monitor load volume and data quality failures over sliding two-week windows of `loaded_at`."""
    fact = table_scan(spark, data_dir, FACT).select(
        "run_date", *LINE_KEY, *COUNTING_STATS, "loaded_at"
    )
    return replay(monitor_loads, (fact, "run_date")).table(LOAD_WINDOWS).read()


def aggregate_team_metrics(lines_df: DataFrame) -> DataFrame:
    """Compute the player count, averages, totals and latest run date per team. Requires an `impact` column."""
    return lines_df.groupBy("team_id").agg(
        count("*").alias("total_players"),
        (100 * avg("w_pct")).alias("win_pct"),
        avg("impact").alias("avg_player_impact"),
        F.sum("pts").alias("total_points"),
        F.sum("reb").alias("total_rebounds"),
        F.sum("ast").alias("total_assists"),
        F.max("run_date").alias("last_run_date"),
    )


def summarise_teams(warehouse: Warehouse, fact: DataFrame) -> None:
    """Maintain the latest stat line per player and team from a fact stream, and a per-team summary of those lines.

    After a small batch, only the affected teams are re-aggregated.
    """
    lines_table = KeyedTable(
        warehouse.table(CURRENT_LINES), LINE_KEY, [desc("run_date"), "line_id"]
    )
    summary_table = warehouse.table(TEAM_SUMMARY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_table.upsert(drop_null_keys(batch_df), batch_id)
        if lines_table.is_compact():
            summary_table.replace(aggregate_team_metrics(lines_table.read()), batch_id)
        else:
            updates_df = materialize(
                aggregate_team_metrics(
                    lines_table.read(matching=batch_df.select("team_id"))
                )
            )
            summary_table.replace(
                replace_keys(summary_table.read(), updates_df, ["team_id"]), batch_id
            )

    required_columns = (
        "line_id",
        "run_date",
        *LINE_KEY,
        "w_pct",
        "impact",
        "pts",
        "reb",
        "ast",
    )
    run_available_now(
        with_impact(nullify_non_finite(fact)).select(*required_columns),
        warehouse,
        TEAM_SUMMARY,
        process_batch,
    )


def stream_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live team summary in which each player's latest totals replace, rather than add to, earlier ones."""
    fact = table_scan(spark, data_dir, FACT).select(
        "line_id", "run_date", *LINE_KEY, "w_pct", "mins", *COUNTING_STATS
    )
    return replay(summarise_teams, (fact, "run_date")).table(TEAM_SUMMARY).read()
