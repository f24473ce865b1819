"""Tests that interrupted, repeated and weekly incremental jobs give the same result as one uninterrupted job."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from statmart.analytics.sketches import store_player_sketches
from statmart.history.snapshots import (
    STATS_HISTORY,
    read_history,
    record_changes,
    record_stamps,
)
from statmart.ingest.extract import extract_runs, read_landed_runs
from statmart.ingest.load import load_deliveries
from statmart.ingest.responses import QUARANTINE
from statmart.ingest.uploads import DELIVERY_KEY, archive_fact_files
from statmart.models.incremental import INCREMENTAL, merge_runs
from statmart.models.marts import build_models, rebuild_weekly_marts
from statmart.models.refresh import Refresh
from statmart.operators.rows import union_with_label
from statmart.quality.gates import publication_status, publish_team_batches
from statmart.schemas import (
    FACT,
    FILE_SCHEMAS,
    LANDING_FILES,
    ROSTER_RESPONSES,
    STAR_COLUMNS,
    STATS_RESPONSES,
    TEAM_NAMES,
)
from statmart.sources import storage
from statmart.sources.landing_area import LandingArea
from statmart.sources.raw_store import RAW, store_raw, load_raw
from statmart.sources.tables import RAW_TABLE_NAMES, RawTables, read_table
from tests.awkward import LATER_RUN_DATES, RUN_DATES
from tests.support import assert_matches_sql, settings, tuples


class SimulatedCrash(Exception):
    """Simulates an application crash between a write and its commit."""


@pytest.fixture
def doomed(monkeypatch) -> set[str]:
    """Return a mutable set of crash points: table names or `table/commit number` entries whose next commit fails."""
    crash_points = set()
    original_create_text = storage.create_text

    def commit_or_crash(spark, path, text):
        table_name = Path(path).parents[1].name
        for crash_point in crash_points & {
            table_name,
            f"{table_name}/{int(Path(path).stem)}",
        }:
            crash_points.remove(crash_point)
            raise SimulatedCrash(crash_point)
        original_create_text(spark, path, text)

    monkeypatch.setattr(storage, "create_text", commit_or_crash)
    return crash_points


@pytest.fixture
def raw(spark, awkward) -> RawTables:
    return RawTables.read(spark, awkward)


def filter_up_to_run(raw: RawTables, run_date) -> RawTables:
    return RawTables(*(df.filter(col("run_date") <= run_date) for df in raw))


def test_restart_publishes_run_after_next_run_was_merged(
    spark, warehouse, awkward, doomed
):
    uploads_df = read_table(spark, awkward, LANDING_FILES)
    job = Refresh(warehouse, read_table(spark, awkward, TEAM_NAMES))
    doomed.add("team_mart/1")
    with pytest.raises(SimulatedCrash):
        job.from_uploads(uploads_df)
    assert (
        warehouse.table(INCREMENTAL).has_reached(LATER_RUN_DATES[1])
        and job.ledger().isEmpty()
    )
    job.from_uploads(uploads_df)
    assert_matches_sql(job.ledger(), awkward, "refresh_restart_ledger")


def test_held_run_is_merged_but_not_published(spark, warehouse, awkward):
    job = Refresh(
        warehouse, read_table(spark, awkward, TEAM_NAMES), hold_at=LATER_RUN_DATES[0]
    )
    job.from_uploads(read_table(spark, awkward, LANDING_FILES))
    assert warehouse.table(INCREMENTAL).pending(LATER_RUN_DATES) == LATER_RUN_DATES[1:]
    assert job.mart().isEmpty() and job.ledger().isEmpty()


def read_landing_lines(warehouse) -> list[tuple[str, str]]:
    """Return sorted (directory, line) pairs for all CSV files in the landing area, excluding headers."""
    files = Path(warehouse.landing().root).rglob("*.csv")
    return sorted(
        (str(file.parent), line)
        for file in files
        for line in file.read_text().splitlines()[1:]
    )


@pytest.mark.parametrize("arrow_opens", [True, False])
def test_landed_files_are_overwritten_on_executors_when_arrow_supports_filesystem(
    spark, tmp_path, monkeypatch, arrow_opens
):
    landing = LandingArea(spark, str(tmp_path / "landing area"))
    run_date = LATER_RUN_DATES[0]
    copied_files = []
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(files_df, *args):
        copied_files.extend(Path(row.target).name for row in files_df.collect())
        return original_map_in_arrow(files_df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    if not arrow_opens:
        monkeypatch.setattr(storage, "_arrow_opens", lambda uri: False)
    for df in (spark.range(100, 200, numPartitions=2), spark.range(9, numPartitions=3)):
        landing.publish({FACT: df.withColumn("run_date", lit(run_date))}, [run_date])
    assert tuples(
        spark.read.csv(f"{landing.root}/{FACT}", "id long", header=True), "id"
    ) == [(n,) for n in range(9)]
    assert sorted(copied_files) == (
        ["part-00000.csv", "part-00001.csv"] if arrow_opens else []
    )


def test_partially_landed_run_is_not_loaded_and_extraction_is_idempotent(
    spark, warehouse, awkward, monkeypatch
):
    def crash(*args):
        raise SimulatedCrash

    response_dfs = [
        read_table(spark, awkward, name) for name in (STATS_RESPONSES, ROSTER_RESPONSES)
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "put_file", crash)
        extract_runs(warehouse, *response_dfs, LATER_RUN_DATES)
    with pytest.raises(FileNotFoundError, match=str(LATER_RUN_DATES[0])):
        read_landed_runs(warehouse, LATER_RUN_DATES[0])

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        records = extract_runs(warehouse, *response_dfs, LATER_RUN_DATES)
    initial_lines = read_landing_lines(warehouse)
    extract_runs(warehouse, *response_dfs, LATER_RUN_DATES[:1])
    assert read_landing_lines(warehouse) == initial_lines and len(initial_lines) == sum(
        records.values()
    )
    landed_df = union_with_label(
        {
            name: warehouse.landing().read(name, LATER_RUN_DATES)
            for name in RAW_TABLE_NAMES
        },
        "table_name",
    )
    assert_matches_sql(
        landed_df.select("table_name", "run_date", *STAR_COLUMNS),
        awkward,
        "extract_to_landing",
    )
    assert records == dict(tuples(landed_df.groupBy("table_name").count()))
    assert_matches_sql(
        warehouse.table(QUARANTINE).read().drop("payload"),
        awkward,
        "payload_quarantine",
    )
    assert not read_landed_runs(warehouse, LATER_RUN_DATES[-1]).fact.isEmpty()
    fact_file = Path(
        warehouse.landing().root,
        FACT,
        f"run_date={LATER_RUN_DATES[0]}",
        "part-00000.csv",
    )
    header, *records = fact_file.read_text().splitlines()
    assert header == ",".join(FILE_SCHEMAS[FACT]) and all(
        record.endswith(",") for record in records
    )


def test_failed_load_leaves_all_raw_tables_unchanged(spark, warehouse, awkward, doomed):
    uploads_df = read_table(spark, awkward, LANDING_FILES)
    initial_tables = load_deliveries(
        warehouse, uploads_df.filter(col("run_date") == LATER_RUN_DATES[0])
    )
    initial_rows = list(map(tuples, initial_tables))
    failing_df = initial_tables.coaches.withColumn(
        "last_name", raise_error("first_name").cast("string")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store_raw(
            warehouse,
            initial_tables._replace(
                fact=initial_tables.fact.limit(1), coaches=failing_df
            ),
        )
    doomed.add(RAW)
    with pytest.raises(SimulatedCrash):
        load_deliveries(warehouse, uploads_df)
    assert list(map(tuples, load_raw(warehouse))) == initial_rows
    assert list(map(tuples, load_deliveries(warehouse, uploads_df))) != initial_rows


def test_merge_resumes_from_first_uncommitted_run(warehouse, awkward, raw, doomed):
    table = warehouse.table(INCREMENTAL)
    doomed.add(f"{INCREMENTAL}/4")
    with pytest.raises(SimulatedCrash):
        merge_runs(table, raw, null_safe=False)
    assert table.pending(RUN_DATES) == RUN_DATES[3:]
    assert table.read().agg(F.max("run_date")).first()[0] == RUN_DATES[2]
    assert_matches_sql(
        merge_runs(table, raw, null_safe=False),
        awkward,
        "incremental_null_keys_unmatched",
    )
    assert len(list(Path(table.path).glob("write=*"))) == 2


def test_timestamp_snapshot_resumes_from_first_uncommitted_run(
    warehouse, awkward, raw, doomed
):
    table = warehouse.table(STATS_HISTORY)
    doomed.add(f"{STATS_HISTORY}/5")
    with pytest.raises(SimulatedCrash):
        record_stamps(table, raw.fact)
    record_stamps(table, raw.fact)
    assert_matches_sql(read_history(table), awkward, "stats_snapshot_by_timestamp")


def test_incremental_change_snapshot_matches_backfill(warehouse, awkward, raw):
    table = warehouse.table(STATS_HISTORY)
    for run_date in [*RUN_DATES, RUN_DATES[2]]:
        record_changes(table, raw.of_run(run_date).fact)
    assert_matches_sql(read_history(table), awkward, "stats_snapshot_by_change")


def test_incremental_build_merges_into_existing_table(spark, warehouse, awkward, raw):
    team_names_df = read_table(spark, awkward, TEAM_NAMES)
    build_models(warehouse, filter_up_to_run(raw, RUN_DATES[-3]), team_names_df)
    mart_df = build_models(warehouse, raw.since(RUN_DATES[-2]), team_names_df)
    assert_matches_sql(mart_df.drop("loaded_at"), awkward, "build_marts")


def test_deliveries_can_be_loaded_out_of_order(spark, warehouse, awkward):
    uploads_df = read_table(spark, awkward, LANDING_FILES)
    for run_date in (LATER_RUN_DATES[0], LATER_RUN_DATES[2], LATER_RUN_DATES[1]):
        raw_tables = load_deliveries(
            warehouse, uploads_df.filter(col("run_date") == run_date)
        )
    loaded_df = union_with_label(raw_tables.by_name(), "table_name").select(
        "table_name", *DELIVERY_KEY, *STAR_COLUMNS, "loaded_at"
    )
    assert_matches_sql(loaded_df, awkward, "load_raw_tables")


def test_team_keeps_last_valid_week_between_publications(warehouse, awkward, raw):
    for run_date in (RUN_DATES[3], RUN_DATES[5], RUN_DATES[-1], RUN_DATES[-1]):
        publish_team_batches(warehouse, filter_up_to_run(raw, run_date))
    assert_matches_sql(publication_status(warehouse), awkward, "audited_team_publish")


def assert_only_one_run_was_rewritten(before_df, after_df, run_date):
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert changed_files and all(
        f"run_date={run_date}" in file for file in changed_files
    )
    assert tuples(after_df) == tuples(before_df)


def test_rebuilding_weekly_mart_rewrites_only_its_partition(
    spark, warehouse, awkward, raw
):
    team_names_df = read_table(spark, awkward, TEAM_NAMES)
    before_df = rebuild_weekly_marts(warehouse, raw, team_names_df)
    assert_only_one_run_was_rewritten(
        before_df,
        rebuild_weekly_marts(warehouse, raw.of_run(RUN_DATES[2]), team_names_df),
        RUN_DATES[2],
    )


def test_rearchiving_run_rewrites_only_its_partition(spark, warehouse, awkward):
    uploads_df = read_table(spark, awkward, LANDING_FILES)
    run_date = LATER_RUN_DATES[1]
    before_df = archive_fact_files(warehouse, uploads_df)
    after_df = archive_fact_files(
        warehouse, uploads_df.filter(col("run_date") == run_date)
    )
    assert_only_one_run_was_rewritten(before_df, after_df, run_date)


def test_recomputing_sketches_for_run_rewrites_only_its_partition(warehouse, raw):
    table = warehouse.table("sketches")
    fact_dfs = (raw.fact, raw.of_run(RUN_DATES[1]).fact)
    before_df, after_df = (
        store_player_sketches(table, fact_df).drop("players") for fact_df in fact_dfs
    )
    assert_only_one_run_was_rewritten(before_df, after_df, RUN_DATES[1])
