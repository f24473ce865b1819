"""The incremental player table, and other merges into stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from statmart.operators.incremental import (
    high_water_mark,
    incremental_build,
    replace_keys,
    upsert,
    upsert_with_actions,
)
from statmart.operators.joins import allow_subset_key_joins, null_safe_join, salted_join
from statmart.operators.rows import keep_first, union_batches
from statmart.plans.enrichment import (
    ENRICHED_COLUMNS,
    build_merge_candidates,
    merge_all_runs,
    sample_keys,
)
from statmart.plans.lines import latest_per_key
from statmart.plans.runs import iter_runs, run_dates
from statmart.schemas import CHANGED_FACT, FACT, LINE_KEY, MEASURES, MERGE_KEY
from statmart.sources.scratch import freeing_scratch, materialize
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import StoredTable, Warehouse

INCREMENTAL = "incremental_player_stats"
MERGE_CANDIDATES = "offered_player_stats"


@freeing_scratch()
def merge_runs(
    table: StoredTable,
    raw: RawTables,
    runs: Sequence[date] | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Merge pending runs, committing after each, and return the table. `runs` defaults to the fact table's runs.

    The first run is a full load. Later runs merge only rows newer than the table's high-water mark. Nothing is deleted,
    so rows for a former coach or team remain. Each row keeps the `run_date` of the run that wrote it.
    """
    key_sample = sample_keys(table.pending_rows(raw.fact, "run_date"))
    pending_runs = table.pending(runs or run_dates(key_sample.batches))
    target = table.read_if_exists()
    if not pending_runs:
        return (
            table.replace(build_merge_candidates(raw, key_sample))
            if target is None
            else target
        )
    candidates = build_merge_candidates(raw.since(pending_runs[0]), key_sample)
    watermark = None
    for run, run_candidates in iter_runs(
        candidates, pending_runs, reread=target is not None
    ):
        merged = incremental_build(
            target, run_candidates, MERGE_KEY, "loaded_at", null_safe, watermark
        )
        observation = Observation()
        target = table.replace(
            merged.observe(
                observation, F.max("loaded_at").cast("string").alias("stamp")
            ),
            run,
        )
        watermark = lit(observation.get["stamp"]).cast("timestamp_ntz")
    return target


@freeing_scratch()
def merge_landed_runs(
    warehouse: Warehouse, raw: RawTables, runs: Sequence[date]
) -> None:
    """Merge complete runs whose facts are timestamped with their run date. Runs may be out of order or reprocessed.

    Each key keeps the row from the latest run that contains it. Every run's merge candidates are persisted, so a key
    removed from a corrected run falls back to its row from an earlier run.
    """
    table = warehouse.table(INCREMENTAL)
    in_runs = col("run_date").isin(list(runs))
    candidates = warehouse.table(MERGE_CANDIDATES).replace_partitions(
        build_merge_candidates(raw), "run_date", runs
    )
    target = table.read_if_exists()
    source = candidates.filter(in_runs)
    if table.pending(runs) == list(runs):
        merged = replace_keys(
            target, _get_latest_records(source) if len(runs) > 1 else source, MERGE_KEY
        )
    else:
        existing_keys = target.filter(in_runs).select(*MERGE_KEY)
        removed_keys = materialize(
            null_safe_join(
                existing_keys, source.select(*MERGE_KEY), MERGE_KEY, "left_anti"
            )
        )
        fallbacks = null_safe_join(candidates, removed_keys, MERGE_KEY, "left_semi")
        merged = _get_latest_records(
            union_batches([target.filter(~in_runs), source, fallbacks])
        )
    table.replace(merged, max(runs, default=None))


def unmerge_since(warehouse: Warehouse, run: date) -> None:
    """Roll back a table built by `merge_landed_runs` to its state before `run`."""
    if warehouse.table(INCREMENTAL).has_reached(run):
        earlier_candidates = (
            warehouse.table(MERGE_CANDIDATES).read().filter(col("run_date") < run)
        )
        warehouse.table(INCREMENTAL).rewind(
            _get_latest_records(earlier_candidates), run
        )


def _get_latest_records(df: DataFrame) -> DataFrame:
    return keep_first(df, MERGE_KEY, [desc("run_date")])


def merge_pending_runs(table: StoredTable, raw: RawTables) -> DataFrame:
    """Merge pending runs with `merge_runs`, or build the table from all runs in a single write if it doesn't exist."""
    if table.exists():
        return merge_runs(table, raw)
    merged = merge_all_runs(raw, by_team=True)
    last_run = max(run_dates(raw.fact), default=None)
    with allow_subset_key_joins(table.spark):
        return table.replace(merged, last_run)


def incremental_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched player table incrementally: each weekly run merges only rows newer than the high-water mark."""
    table = Warehouse.scratch(spark).table(INCREMENTAL)
    return merge_runs(table, RawTables.read(spark, data_dir)).select(*ENRICHED_COLUMNS)


def incremental_null_keys_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental table with plain SQL MERGE semantics, for row-level reconciliation of a migration.

    Null keys never match, so every run reinserts rows that have no coach.
    """
    return merge_runs(
        Warehouse.scratch(spark).table(INCREMENTAL),
        RawTables.read(spark, data_dir),
        null_safe=False,
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest run into a table of all earlier runs, and report the merge action for each row."""
    raw = RawTables.read(spark, data_dir)
    is_latest = col("run_date") == lit(high_water_mark(raw.fact, "run_date").first()[0])

    def get_latest_stats(run_filter: Column) -> DataFrame:
        coaches = (
            raw.coaches.filter(run_filter)
            .select("run_date", "team_id", "coach_id")
            .distinct()
        )
        lines = salted_join(
            raw.fact.filter(run_filter),
            coaches,
            ["run_date", "team_id"],
            "left",
            split_by=["line_id"],
        )
        return latest_per_key(lines, *MERGE_KEY).select(
            *MERGE_KEY, *MEASURES, "loaded_at"
        )

    table = Warehouse.scratch(spark).table("player_stats")
    target = table.replace(get_latest_stats(~is_latest))
    return table.replace(
        upsert_with_actions(target, get_latest_stats(is_latest), MERGE_KEY, MEASURES)
    )


def schema_sync_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with schema evolution: add, drop and cast target columns to match the source schema."""
    table = Warehouse.scratch(spark).table("player_stats")
    target = table.replace(latest_per_key(read_table(spark, data_dir, FACT), *LINE_KEY))
    source = latest_per_key(read_table(spark, data_dir, CHANGED_FACT), *LINE_KEY)
    return table.replace(upsert(target, source, LINE_KEY))
