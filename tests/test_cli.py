"""End-to-end CLI tests, from input directories to warehouse tables."""

from pathlib import Path

import pytest

from statmart import cli
from statmart.history.snapshots import STATS_HISTORY
from statmart.ingest.responses import QUARANTINE
from statmart.models.marts import MART
from statmart.schemas import TEAM_NAMES
from statmart.sources.raw_store import RAW
from statmart.sources.tables import read_table
from tests.support import assert_matches_sql, tuples

# Synthetic CSV files for one delivery.
FILES = {
    "fact_player_stats.csv": "header\n1,10,0.5,20,,,,6,4,1,1,2,10,0,\n",
    "dim_players.csv": "header\n1,Ann Ash,,25\n",
    "dim_teams.csv": "header\n10,AAA\n",
    "dim_coaches.csv": "header\n10,100,Gil,Gray\n",
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.fixture
def landing(tmp_path) -> Path:
    write_landing_files(tmp_path / "landing", "2020-01-05", FILES)
    return tmp_path / "landing"


@pytest.fixture
def names(tmp_path) -> Path:
    (tmp_path / "names.csv").write_text('code,name\nAAA,"Ants, Alder"\n')
    return tmp_path / "names.csv"


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def write_landing_files(root: Path, run_date: str, files: dict[str, str]) -> None:
    partition_dir = root / "league_id=1" / f"run_date={run_date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    for file_name, text in files.items():
        (partition_dir / file_name).write_text(text)


def read_mart_rows(warehouse) -> list[tuple]:
    return tuples(
        warehouse.table(MART).read(), "team_name", "coach_name", "avg_player_impact"
    )


def test_refresh_from_landing_folder(run, warehouse, landing, names):
    assert (
        run(
            "refresh-from-uploads",
            "--strict",
            "--landing-folder",
            landing,
            "--team-names-csv",
            names,
        )
        == 0
    )
    assert read_mart_rows(warehouse) == [("Ants, Alder", "Gil Gray", 1.0)]


def test_refresh_checks_all_runs_and_restates_mart_after_correction(
    run, warehouse, landing, names
):
    write_landing_files(
        landing,
        "2020-01-05",
        {"fact_player_stats.csv": "header\n2,10,0.5,20,,,,6,4,1,1,2,-10,0,\n"},
    )
    write_landing_files(landing, "2020-01-12", FILES)
    refresh_args = ("refresh-from-uploads", "--strict", "--landing-folder", landing)
    assert run(*refresh_args, "--team-names-csv", names) == 1
    assert read_mart_rows(warehouse) == [("Ants, Alder", "Gil Gray", 0.5)]
    write_landing_files(landing, "2020-01-05", FILES)
    assert run(*refresh_args) == run(*refresh_args, "--rerun", "all") == 0
    assert read_mart_rows(warehouse) == [("Ants, Alder", "Gil Gray", 1.0)]


def test_extract_load_build_matches_reference_sql(spark, run, warehouse, awkward):
    warehouse.table(TEAM_NAMES).replace(read_table(spark, awkward, TEAM_NAMES))
    assert run("extract", "--tables", awkward) == run("load") == run("build") == 0
    assert_matches_sql(
        warehouse.table(MART).read().drop("loaded_at"), awkward, "weekly_refresh"
    )


def test_each_step_reads_upstream_tables(run, warehouse, landing, names):
    assert (
        run("load", "--landing-folder", landing)
        == run("seed", "--team-names-csv", names)
        == 0
    )
    assert [
        run(step, "--strict")
        for step in ("snapshot", "build", "check", "catalog", "freshness")
    ] == [0, 0, 0, 0, 1]
    assert read_mart_rows(warehouse) == [("Ants, Alder", "Gil Gray", 1.0)]
    assert tuples(warehouse.table(cli.FRESHNESS).read(), "scope", "status") == [
        ("table", "error"),
        ("team", "error"),
    ]


def test_stream_ingests_new_and_overwritten_files(run, warehouse, landing, names):
    assert run("stream", "--landing-folder", landing, "--team-names-csv", names) == 0
    assert read_mart_rows(warehouse) == [("Ants, Alder", "Gil Gray", 1.0)]
    write_landing_files(
        landing,
        "2020-01-12",
        {**FILES, "fact_player_stats.csv": "header\n1,10,0.5,40,,,,6,4,1,1,2,10,0,\n"},
    )
    assert run("stream", "--landing-folder", landing) == 0
    assert read_mart_rows(warehouse) == [("Ants, Alder", "Gil Gray", 0.5)]
    write_landing_files(landing, "2020-01-12", {"fact_player_stats.csv": ""})
    assert run("stream", "--landing-folder", landing) == 0
    assert read_mart_rows(warehouse) == [("Ants, Alder", "Gil Gray", 1.0)]


def test_query_writes_result_table(run, warehouse, awkward):
    assert run("query", "analytics.teams.coach_tenures", "--tables", awkward) == 0
    assert_matches_sql(
        warehouse.table("result_coach_tenures").read(), awkward, "coach_tenures"
    )


def test_strict_build_publishes_mart_before_reporting_failure(warehouse, awkward):
    assert (
        cli.main(
            ["build", "--warehouse", warehouse.root, "--tables", awkward, "--strict"]
        )
        == 1
    )
    assert_matches_sql(
        warehouse.table(MART).read().drop("loaded_at"), awkward, "build_marts"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [("extract", QUARANTINE), ("load", RAW), ("snapshot", STATS_HISTORY)],
)
def test_standalone_step_populates_output_table(warehouse, awkward, job, table):
    assert cli.main([job, "--warehouse", warehouse.root, "--tables", awkward]) == 0
    assert not warehouse.table(table).read().isEmpty()
