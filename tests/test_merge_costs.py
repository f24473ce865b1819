"""Test the scan and shuffle costs of incremental merges, and their correctness on edge-case rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from statmart.models.incremental import (
    INCREMENTAL,
    merge_pending_runs,
    incremental_null_keys_unmatched,
    incremental_player_stats,
    merge_runs,
)
from statmart.models.marts import build_marts
from statmart.operators.joins import ROWS_PER_KEY_SETTING, HotKeys, KeySample
from statmart.plans.enrichment import build_merge_candidates, sample_keys
from statmart.plans.runs import run_dates
from statmart.schemas import COACHES, FACT, PLAYERS, TEAMS
from statmart.sources.scratch import materialize
from statmart.sources.tables import RawTables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    timestamp_at,
    settings,
    tuples,
    week,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

parametrize_data_size = pytest.mark.parametrize(
    "size", [{}, LARGE_DATA_CONF], ids=["small", "as_if_large"]
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build four runs covering null keys, duplicates, a coach change, null load timestamps and missing dimensions."""
    # All IDs and names are synthetic.
    line_keys = [
        *((player, 10) for player in range(8)),
        (1, 20),
        (None, 10),
        (2, None),
        (None, None),
    ]
    load_timestamps = [
        timestamp_at(week(0)),
        timestamp_at(week(1)),
        None,
        timestamp_at(week(3)),
    ]
    fact = [
        {
            "run_date": week(run),
            "player_id": player,
            "team_id": team,
            "pts": run + 0.5,
            "loaded_at": loaded_at,
        }
        for run, loaded_at in enumerate(load_timestamps)
        for player, team in line_keys[run:]
    ]
    fact += [{**fact[0], "line_id": 0}, {**fact[0], "pts": 99.0}]
    staff = [
        (0, 100, "Ash"),
        (0, 100, "Birch"),
        (1, 101, None),
        (1, 102, "Cedar"),
        (1, None, "Elm"),
        (2, 103, "Fir"),
    ]
    coaches = [
        {
            "run_date": week(run),
            "team_id": 10,
            "coach_id": coach,
            "first_name": "Sam",
            "last_name": name,
        }
        for run, coach, name in staff
    ]
    dim_rows = [
        (week(run), key, name)
        for run in range(3)
        for key in (0, 1, 10, None)
        for name in (f"N{run}", None)
    ]
    players = [
        {"run_date": run, "player_id": key, "player_name": name}
        for run, key, name in dim_rows
    ]
    teams = [
        {"run_date": run, "team_id": key, "team_abbreviation": name}
        for run, key, name in dim_rows
    ]
    # Add a team with a coach but no team row, a team row with no coach, and a coach with a null team_id.
    coaches += [
        {**coaches[0], "run_date": week(1), "team_id": team} for team in (20, None)
    ]
    teams.append({"run_date": week(0), "team_id": 30, "team_abbreviation": "T30"})
    fact.append({**fact[0], "team_id": 30})
    return {FACT: fact, PLAYERS: players, TEAMS: teams, COACHES: coaches}


@pytest.fixture(scope="module")
def odd_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_rows"), **make_edge_case_tables())


@pytest.fixture
def written_plans(capsys, monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write in the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def all_plans(spark, written_plans, capsys, monkeypatch) -> list[str]:
    """Extend `written_plans` with the query plan of every DataFrame collected in the test."""
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def capture_plan_and_collect(df):
        df.explain("formatted")
        written_plans.append(capsys.readouterr().out)
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", capture_plan_and_collect)
    return written_plans


def count_fact_scans(plans: list[str]) -> int:
    return "".join(plans).count(f"/{FACT}.parquet]")


def test_hot_team_and_player_keys_are_detected_in_one_scan(
    spark, odd_rows, written_plans
):
    materialize(build_merge_candidates(RawTables.read(spark, odd_rows)))
    assert count_fact_scans(written_plans) == 2


def test_single_sample_detects_hot_keys_in_each_column(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 4500, -1, id) AS team", "if(id < 15500, id, NULL) AS player"
    )
    with settings(spark, {ROWS_PER_KEY_SETTING: "1000"}):
        sample = KeySample.draw(df, ["team", "player"])
    for column, hot_key in (("team", -1), ("player", None)):
        [(key, num_salts)] = tuples(
            HotKeys.find(sample.rows, [column], sample.limit).pieces
        )
        assert key == hot_key and 4 <= num_salts <= 6


@parametrize_data_size
def test_null_key_rows_accumulate_without_null_safe_merge(spark, odd_rows, size):
    with settings(spark, size):
        merged = incremental_null_keys_unmatched(spark, odd_rows)
    assert_matches_sql(merged, odd_rows, "incremental_null_keys_unmatched")


def test_merge_lists_runs_without_extra_scan(spark, odd_rows, all_plans):
    incremental_player_stats(spark, odd_rows)
    assert count_fact_scans(all_plans) == 2


def test_incremental_merge_skips_processed_runs_via_predicate_pushdown(
    spark, warehouse, odd_rows, all_plans
):
    table = warehouse.table(INCREMENTAL)
    raw = RawTables.read(spark, odd_rows)
    merge_runs(table, raw, [week(0), week(1)])
    all_plans.clear()
    merged = merge_runs(table, raw)
    pushed_filters = [
        scan.splitlines()[1]
        for scan in "".join(all_plans).split(f"/{FACT}.parquet]")[1:]
    ]
    assert len(pushed_filters) == 2 and all(
        "GreaterThan" in filters for filters in pushed_filters
    )
    assert_matches_sql(merged.drop("run_date"), odd_rows, "incremental_player_stats")


def test_runs_without_sampled_rows_are_still_listed(spark, odd_rows):
    with settings(spark, {ROWS_PER_KEY_SETTING: str(10**15)}):
        sample = sample_keys(RawTables.read(spark, odd_rows).fact)
    assert sample.rows.isEmpty()
    assert run_dates(sample.batches) == [week(run) for run in range(4)]


def test_key_sample_counts_each_duplicate_row(spark):
    with settings(spark, {ROWS_PER_KEY_SETTING: "10"}):
        sample = KeySample.draw(
            spark.range(30).selectExpr("1 AS key", "0 AS run"), ["key"], batch=["run"]
        )
    assert tuples(HotKeys.find(sample.rows, ["key"], sample.limit).pieces) == [(1, 3)]


@parametrize_data_size
def test_merge_deduplicates_edge_case_rows_by_key(spark, odd_rows, size):
    with settings(spark, size):
        merged = incremental_player_stats(spark, odd_rows)
    assert_matches_sql(merged, odd_rows, "incremental_player_stats")


@pytest.mark.parametrize(
    "query", [incremental_player_stats, incremental_null_keys_unmatched]
)
def test_merging_empty_tables_returns_empty_table(spark, tmp_path, query):
    data_dir = write_tables(tmp_path / "empty")
    assert_matches_sql(query(spark, data_dir), data_dir, query.__name__)


# Synthetic rows that skew one team with either many distinct players or duplicates of a single player.
SKEW_CASES = {
    "none": [],
    "players": [
        {"player_id": 100 + i // 2, "run_date": week(i % 2)} for i in range(60)
    ],
    "copies": [{"player_id": 1, "line_id": 1_000, "run_date": week(1)}] * 60,
}


@pytest.mark.parametrize(
    ("crowd", "shuffled_by"),
    [
        ("none", ["team_id", "player_id run_date"]),
        ("players", ["team_id _salt", "player_id run_date"]),
        (
            "copies",
            ["team_id _salt", "player_id team_id coach_id", "player_id run_date _salt"],
        ),
    ],
)
def test_initial_load_reuses_coach_join_shuffle_for_deduplication(
    spark, warehouse, tmp_path, written_plans, crowd, shuffled_by
):
    tables = make_edge_case_tables()
    tables[FACT] += [
        {**row, "team_id": 10, "loaded_at": timestamp_at(row["run_date"])}
        for row in SKEW_CASES[crowd]
    ]
    data_dir = write_tables(tmp_path / "crowded", **tables)
    with settings(spark, {**NO_BROADCAST_CONF, ROWS_PER_KEY_SETTING: "640"}):
        original_conf = spark.conf.getAll
        merged = merge_pending_runs(
            warehouse.table(INCREMENTAL), RawTables.read(spark, data_dir)
        )
        assert spark.conf.getAll == original_conf
    shuffle_keys = re.findall(
        r"\) Exchange\nInput.*points#.*\nArguments: hashpartitioning\((.*)\)",
        written_plans[-1],
    )
    assert [
        " ".join(re.findall(r"(\w+)#", keys)) for keys in shuffle_keys
    ] == shuffled_by
    assert_matches_sql(merged.drop("run_date"), data_dir, "incremental_player_stats")


def test_mart_builds_from_empty_tables_with_broadcast_disabled(spark, tmp_path):
    data_dir = write_tables(tmp_path / "empty")
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            build_marts(spark, data_dir).drop("loaded_at"), data_dir, "build_marts"
        )
