"""SCD Type 2 history for the fact table and the player dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, when

from statmart.functions.logic import all_present
from statmart.operators.joins import repartition_unless_skewed
from statmart.operators.rows import keep_first
from statmart.operators.versions import (
    scd2_snapshot,
    find_unchanged_intervals,
    build_versions_by_timestamp,
)
from statmart.plans.lines import drop_null_keys, latest_per_key, deduplicate_timelines
from statmart.plans.runs import iter_runs, next_run, previous_run, run_dates
from statmart.schemas import FACT, LINE_KEY, MEASURES, PLAYERS
from statmart.sources.scratch import freeing_scratch
from statmart.sources.tables import read_table
from statmart.sources.warehouse import StoredTable, Warehouse

STATS_HISTORY = "player_stats_history"

_PLAYER_ATTRIBUTES = ("player_name", "nickname", "age")
_SEGMENT_COL = "segment"
_OPEN_SEGMENT = "open"


def _merge_into_history(
    table: StoredTable,
    updates: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str] | None,
    last_run: date | None,
) -> None:
    """Merge runs into a history table in a single commit.

    Open versions have their own partition, and closed versions are partitioned by the run that closed them. An update
    therefore reads and rewrites only the open versions, regardless of the size of the history.
    """
    existing = table.read_if_exists()
    open_versions = (
        None
        if existing is None
        else existing.filter(col(_SEGMENT_COL) == _OPEN_SEGMENT).drop(_SEGMENT_COL)
    )
    versions = scd2_snapshot(open_versions, updates, keys, "run_date", tracked_cols)
    segment = when(col("valid_to").isNull(), _OPEN_SEGMENT).otherwise(
        f"closed_{last_run}"
    )
    table.replace_partitions(
        versions.withColumn(_SEGMENT_COL, segment), _SEGMENT_COL, step=last_run
    )


def read_history(table: StoredTable) -> DataFrame:
    """Read all versions from a fact history table."""
    return table.read().drop(_SEGMENT_COL)


def record_changes(
    table: StoredTable, fact: DataFrame, runs: Sequence[date] | None = None
) -> None:
    """Merge all pending runs in one batch, adding a version per player and team whenever a measure changes."""
    pending_runs = table.pending(run_dates(fact) if runs is None else runs)
    if pending_runs or not table.exists():
        lines = deduplicate_timelines(
            fact.filter(col("run_date").isin(pending_runs)), *LINE_KEY
        )
        lines = lines.select(
            *LINE_KEY,
            *MEASURES,
            "loaded_at",
            col("run_date").alias("valid_from"),
            "run_date",
        )
        _merge_into_history(
            table, lines, LINE_KEY, MEASURES, max(pending_runs, default=None)
        )


def forget_changes(table: StoredTable, since: date) -> None:
    """Roll back a change history: drop versions created on or after `since` and reopen those closed on or after it."""
    if table.has_reached(since):
        versions = read_history(table).filter(col("valid_from") < since)
        versions = versions.withColumn(
            "valid_to", when(col("valid_to") < since, col("valid_to"))
        )
        segment = when(col("valid_to").isNull(), _OPEN_SEGMENT).otherwise(
            f"closed_before_{since}"
        )
        table.rewind(versions.withColumn(_SEGMENT_COL, segment), since, _SEGMENT_COL)


@freeing_scratch()
def record_stamps(table: StoredTable, fact: DataFrame) -> None:
    """Merge pending runs one at a time, adding a version per player whenever `loaded_at` advances."""
    valid_rows = fact.filter(all_present(["player_id", "loaded_at"]))
    lines = keep_first(
        valid_rows, ["player_id", "run_date"], [desc("loaded_at"), "line_id"]
    )
    lines = lines.select(
        *LINE_KEY, *MEASURES, col("loaded_at").alias("valid_from"), "run_date"
    )
    for run, batch in iter_runs(lines, table.pending(run_dates(fact))):
        _merge_into_history(table, batch, ["player_id"], None, run)
    if not table.exists():
        _merge_into_history(table, lines, ["player_id"], None, None)


def stats_snapshot_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's stats history, adding a version whenever `loaded_at` advances, even if no stat changed."""
    table = Warehouse.scratch(spark).table(STATS_HISTORY)
    record_stamps(table, read_table(spark, data_dir, FACT))
    return read_history(table)


def stats_snapshot_by_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stats history per player and team, adding a version only when a measure changes.

    Earlier runs are backfilled in one batch. The latest run is then merged incrementally, as in a weekly load.
    """
    table = Warehouse.scratch(spark).table(STATS_HISTORY)
    fact = read_table(spark, data_dir, FACT)
    runs = run_dates(fact)
    record_changes(table, fact, runs[:-1])
    record_changes(table, fact, runs)
    return read_history(table)


def build_history_by_timestamp(fact: DataFrame) -> DataFrame:
    """Build the history per player and team in load timestamp order, regardless of which run delivered each row."""
    version_key = (*LINE_KEY, "loaded_at")
    loads = latest_per_key(
        repartition_unless_skewed(fact.filter(all_present(version_key)), LINE_KEY),
        *version_key,
    )
    return build_versions_by_timestamp(
        loads, LINE_KEY, "loaded_at", MEASURES, sized_by=drop_null_keys(fact)
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history table from all archived loads so that late-arriving rows are ordered correctly."""
    return (
        Warehouse.scratch(spark)
        .table(STATS_HISTORY)
        .replace(build_history_by_timestamp(read_table(spark, data_dir, FACT)))
    )


def build_player_versions(players: DataFrame) -> DataFrame:
    """Return one row per interval of consecutive runs in which a player has the same name, nickname and age."""
    runs = run_dates(players)
    deduplicated = deduplicate_timelines(players, "player_id")
    versions = find_unchanged_intervals(
        deduplicated, ["player_id"], "run_date", previous_run(runs), _PLAYER_ATTRIBUTES
    )
    end_reason = when(col("valid_to") == col("seen_next"), "changed").when(
        isnotnull("valid_to"), "absent"
    )
    return versions.withColumn("valid_to", next_run(runs)).select(
        "player_id",
        *_PLAYER_ATTRIBUTES,
        col("first_batch").alias("valid_from"),
        "valid_to",
        end_reason.alias("end_reason"),
    )


def player_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the player history. A version closes when an attribute changes or the player is missing from a load."""
    versions = build_player_versions(read_table(spark, data_dir, PLAYERS))
    return Warehouse.scratch(spark).table("player_history").replace(versions)
