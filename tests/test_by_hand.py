"""Small test cases with hand-calculated expected results. All names and files are synthetic."""

import pytest
from pytest import approx

from statmart.analytics.dashboard import dashboard_charts, dashboard_kpi_cube
from statmart.analytics.seasons import player_absence_spells, player_season_totals
from statmart.analytics.teams import coach_change_effect
from statmart.history.changes import rolling_player_form, team_totals_as_of
from statmart.ingest.csv_tables import team_name_gaps
from statmart.ingest.load import delivery_log
from statmart.ingest.rosters import fetched_head_coaches, roster_service_levels
from statmart.ingest.service import live_extraction, stats_fetch_with_retry
from statmart.models.restatement import late_delivery_rerun
from statmart.quality.declared import check_trend
from statmart.quality.members import missing_dimension_members
from statmart.quality.monitoring import run_distribution_drift, stat_outliers
from statmart.schemas import COUNTING_STATS, FILE_SCHEMAS
from tests.support import (
    STAFF_HEADERS,
    STATS_HEADERS,
    timestamp_at,
    payload,
    tuples,
    week,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path / query.__name__, **tables)
    )


def make_fact_row(
    week_number: int,
    player_id: int | None,
    team_id: int,
    mins: float,
    pts: float,
    **overrides,
) -> dict:
    """Build a fact row in which all counting stats other than points default to zero."""
    values = dict.fromkeys(COUNTING_STATS, 0) | {
        "pts": pts,
        "mins": mins,
        "loaded_at": timestamp_at(week(week_number)),
    }
    return {
        "run_date": week(week_number),
        "player_id": player_id,
        "team_id": team_id,
        **values,
        **overrides,
    }


def make_upload_rows(league_id: int, minutes: float = 0, **records: str) -> list[dict]:
    csv_files = {
        f"{table}.csv": f"header\n{records.get(table, '')}" for table in FILE_SCHEMAS
    }
    metadata = {
        "league_id": league_id,
        "modified_at": timestamp_at(week(0), minutes=minutes),
    }
    return [
        {**metadata, "file_name": name, "csv_text": text}
        for name, text in csv_files.items()
    ]


def add_row_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows)]


def test_coach_change_effect(run):
    coaches = [
        {"run_date": week(n), "team_id": 10, "coach_id": coach_id}
        for n, coach_id in enumerate([1, 1, 2, 2])
    ]
    retained_player_rows = [
        make_fact_row(1, 1, 10, 40, 20),
        make_fact_row(1, 2, 10, 60, 30),
        make_fact_row(3, 1, 10, 70, 65),
        make_fact_row(3, 2, 10, 70, 35),
    ]
    excluded_rows = [
        make_fact_row(1, 3, 10, 50, 99),
        make_fact_row(3, 4, 10, 50, 99),
        make_fact_row(2, 1, 10, 41, 99),
    ]
    effects_df = run(
        coach_change_effect,
        fact_player_stats=retained_player_rows + excluded_rows,
        dim_coaches=coaches,
    )
    assert tuples(effects_df) == [(10, week(2), 1, 2, 2, 50 / 100, 50 / 40)]


def test_rolling_player_form(run):
    fact_rows = [
        make_fact_row(0, 1, 10, 10, 5),
        make_fact_row(3, 1, 10, 40, 10),
        make_fact_row(4, 1, 10, 50, 45),
        make_fact_row(8, 1, 10, 50, 45),
    ]
    assert tuples(
        run(rolling_player_form, fact_player_stats=fact_rows).drop(
            "player_id", "team_id"
        )
    ) == [
        (week(0), None, 10, 0.5, 0.5),
        (week(3), None, 40, 0.25, 0.25),
        (week(4), week(0), 40, 1.0, 0.9),
        (week(8), week(4), 0, None, 0.9),
    ]


def test_team_totals_as_of(run):
    fact_rows = [
        make_fact_row(0, 1, 10, 10, 5),
        make_fact_row(0, 2, 10, 20, 30),
        make_fact_row(2, 1, 10, 30, 30),
        make_fact_row(2, 3, 20, 0, 0),
    ]
    assert tuples(run(team_totals_as_of, fact_player_stats=fact_rows)) == [
        (week(0), 10, 2, 35, 30, 1.0),
        (week(1), 10, 2, 35, 30, 1.0),
        (week(2), 10, 2, 60, 50, 1.25),
        (week(2), 20, 1, 0, 0, None),
    ]


def test_stat_outliers(run):
    fact_rows = [
        make_fact_row(0, player_id, 10, 64, pts)
        for player_id, pts in enumerate([8, 16, 24, 32, 288])
    ]
    outliers_df = run(
        stat_outliers,
        fact_player_stats=[*fact_rows, make_fact_row(0, 9, 10, 47, 9_000)],
    )
    assert tuples(outliers_df) == [(week(0), 4, 10, "pts", 4.5, 0.375, 0.125, 33.0)]


def test_run_distribution_drift(run):
    win_pcts_by_week = {0: [0.1, 0.2, 0.3, 0.4], 2: [0.3, 0.9]}
    fact_rows = [
        make_fact_row(n, player_id, 10, 0, 0, w_pct=win_pct)
        for n in win_pcts_by_week
        for player_id, win_pct in enumerate(win_pcts_by_week[n])
    ]
    assert tuples(run(run_distribution_drift, fact_player_stats=fact_rows)) == [
        (week(2), "fg_pct", week(0), 0, 0, None),
        (week(2), "impact", week(0), 0, 0, None),
        (week(2), "w_pct", week(0), 2, 4, 0.5),
    ]


def test_dashboard_kpi_cube(run):
    fact_rows = [
        make_fact_row(0, 1, 10, 10, 10, w_pct=0.25),
        make_fact_row(0, 1, 20, 10, 20, w_pct=0.75),
        make_fact_row(0, 2, 10, 10, 30, w_pct=0.5),
    ]
    teams = [{"team_id": 10, "team_abbreviation": "AAA"}]
    cube_df = run(
        dashboard_kpi_cube,
        fact_player_stats=fact_rows,
        dim_teams=teams,
        dim_players=[{"player_id": 1, "age": 25}],
    )
    assert tuples(cube_df.drop("run_date")) == [
        ("age", None, None, 1, 50, 3, 30),
        ("age", None, "25_to_29", 1, 50, 1.5, 30),
        ("all", None, None, 2, 50, 2, 60),
        ("team", None, None, 1, 75, 2, 20),
        ("team", "AAA", None, 2, 37.5, 2, 40),
        ("team_age", None, "25_to_29", 1, 75, 2, 20),
        ("team_age", "AAA", None, 1, 50, 3, 30),
        ("team_age", "AAA", "25_to_29", 1, 25, 1, 10),
    ]


def test_dashboard_player_rankings_and_histogram(run):
    fact_rows = [
        make_fact_row(0, 1, 10, 50, 999),
        make_fact_row(1, 1, 10, 50, 25),
        make_fact_row(1, 2, 10, 10, 40),
        make_fact_row(1, 3, 10, 50, 0, tov=5),
    ]
    player_names = {1: "Ann", 2: "Bo", 3: "Cy"}
    players = [
        {"run_date": week(1), "player_id": player_id, "player_name": name}
        for player_id, name in player_names.items()
    ]
    charts_df = run(dashboard_charts, fact_player_stats=fact_rows, dim_players=players)

    def get_chart_rows(chart_name: str) -> list[tuple]:
        return tuples(
            charts_df.filter(f"chart = '{chart_name}'"), "position", "label", "value"
        )

    assert get_chart_rows("players_by_points") == [
        (1, "Bo", 40),
        (2, "Ann", 25),
        (3, "Cy", 0),
    ]
    assert get_chart_rows("players_by_impact") == [(1, "Ann", 0.5), (2, "Cy", -0.1)]
    assert get_chart_rows("impact_histogram") == [
        (1, "under 0.1", 1),
        (6, "0.5", 1),
        (21, "2.0 and over", 1),
    ]


def test_delivery_log(run):
    corrected_uploads = [
        *make_upload_rows(5, dim_teams="x,AAA"),
        *make_upload_rows(5, minutes=1),
    ]
    uploads = [
        *make_upload_rows(1),
        *make_upload_rows(2)[1:],
        *make_upload_rows(3, minutes=-1),
        *make_upload_rows(4, dim_teams="x,A\n1"),
        *corrected_uploads,
    ]
    log_df = run(delivery_log, landing_files=add_row_ids(uploads, "file_id")).drop(
        "run_date"
    )
    assert tuples(log_df) == [
        (1, None, 0),
        (2, "incomplete", 0),
        (3, "stale", 0),
        (4, "bad_record", 2),
        (5, None, 0),
    ]


def test_late_delivery_rerun(run):
    def make_team_uploads(
        team_id: int, coach_name: str, points: int, minutes: float = 0
    ) -> list[dict]:
        fact_csv = f"{team_id},{team_id},0.5,10,,,,0,0,0,0,0,{points},0,"
        return make_upload_rows(
            team_id,
            minutes,
            fact_player_stats=fact_csv,
            dim_coaches=f"{team_id},{team_id},{coach_name},X",
        )

    corrected_uploads = [
        *make_team_uploads(2, "Bo", 20),
        *make_team_uploads(2, "Bo", 5, minutes=9),
        *make_team_uploads(3, "Cy", 30),
        *make_team_uploads(3, "Di", 30, minutes=9),
    ]
    uploads = add_row_ids(
        [
            *make_team_uploads(1, "Al", 99),
            *make_team_uploads(1, "Al", 10, minutes=8),
            *corrected_uploads,
        ],
        "file_id",
    )
    columns = (
        "coach_name",
        "change_type",
        "avg_total_points",
        "impact_rank",
        "old_points",
        "old_rank",
    )
    assert tuples(run(late_delivery_rerun, landing_files=uploads), *columns) == [
        ("Al X", "unchanged", 10, 2, 10, 3),
        ("Bo X", "restated", 5, 3, 20, 2),
        ("Cy X", "removed", None, None, 30, 1),
        ("Di X", "added", 30, 1, None, None),
    ]


def test_extraction_from_replayed_service_responses(run):
    def make_player_row(player_id: int, team_id: int, points: int) -> list:
        return [
            {"PLAYER_ID": player_id, "TEAM_ID": team_id, "PTS": points}.get(header)
            for header in STATS_HEADERS
        ]

    stats_payload = payload(
        (
            "Totals",
            STATS_HEADERS,
            [
                make_player_row(1, 10, 7),
                make_player_row(1, 10, 99),
                make_player_row(2, 20, 5),
            ],
        )
    )
    staff_payload = payload(
        (
            "Coaches",
            STAFF_HEADERS,
            [[10, 100, "Gil", "Gray", "Head Coach"], [10, 101, "A", "B", "Scout"]],
        )
    )
    responses = [
        {"league_id": n, "fetched_at": timestamp_at(week(0)), "payload": text}
        for n, text in ((1, stats_payload), (2, "<html>"))
    ]
    failures = [
        {"league_id": n, "requested_at": timestamp_at(week(0)), "outcome": "timeout"}
        for n in (1, 3)
    ]
    outcomes = [(10, "error"), (10, "ok"), (30, "ok")]
    roster_attempts = [
        {"team_id": team_id, "outcome": outcome, "payload": staff_payload}
        for team_id, outcome in outcomes
    ]
    log_tables = {
        "stats_responses": add_row_ids(responses, "response_id"),
        "stats_failures": add_row_ids(failures, "failure_id"),
        "roster_responses": add_row_ids(roster_attempts, "response_id"),
    }
    fetch_results = tuples(run(stats_fetch_with_retry, **log_tables).drop("run_date"))
    assert fetch_results == [
        (1, 2, stats_payload, None, 10),
        (2, 1, "<html>", None, 0),
        (3, 3, None, "error", 25),
    ]
    assert tuples(run(fetched_head_coaches, **log_tables)) == [
        (week(0), 10, 100, "Gil", "Gray")
    ]
    assert tuples(run(live_extraction, **log_tables).drop("run_date")) == [
        (1, "landed", 2 + 2 + 3, 1, 2, 2, 2, 1, 12),
        (2, "unusable", 1, 0, 0, 0, 0, 0, None),
        (3, "fetch_failed", 3, 0, 0, 0, 0, 0, None),
    ]


def test_team_name_gaps(run):
    team_names = [
        {"team_abbreviation": code, "team_name": name}
        for code, name in (("AAA", "Ants"), ("BBB", ""))
    ]
    weekly_team_codes = [
        (0, 1, "AAA"),
        (0, 2, " aaa"),
        (1, 3, " aaa"),
        (1, 4, "BBB"),
        (1, 5, None),
    ]
    teams = [
        {"run_date": week(n), "team_id": team_id, "team_abbreviation": code}
        for n, team_id, code in weekly_team_codes
    ]
    gaps = tuples(run(team_name_gaps, team_names=team_names, dim_teams=teams))
    assert gaps == [
        (" aaa", 2, week(0), week(1), "Ants"),
        ("BBB", 1, week(1), week(1), None),
    ]


def test_check_trend(run):
    fact_rows = [
        make_fact_row(0, None, 10, 1, 1),
        *[make_fact_row(1, None, 10, 1, 1)] * 3,
        make_fact_row(3, 1, 10, 1, 1),
    ]
    trend_df = run(check_trend, fact_player_stats=fact_rows)
    trend_df = trend_df.filter(
        "relation = 'fact_player_stats' AND column_name = 'player_id' AND check_name = 'not_null'"
    )
    assert tuples(trend_df, "run_date", "violations", "change") == [
        (week(0), 1, None),
        (week(1), 3, 2),
        (week(3), 0, -3),
    ]


def test_missing_dimension_members(run):
    fact_rows = [
        make_fact_row(0, 1, 10, 1, 1),
        make_fact_row(1, 1, 10, 1, 1),
        make_fact_row(1, 1, 20, 1, 1),
    ]
    teams = [
        {"run_date": week(n), "team_id": team_id}
        for n, team_id in ((0, 10), (1, 10), (2, 20))
    ]
    players = [{"player_id": 1, "player_name": "Ann"}]
    assert tuples(
        run(
            missing_dimension_members,
            fact_player_stats=fact_rows,
            dim_teams=teams,
            dim_players=players,
        )
    ) == [
        ("dim_players", week(1), 1, 2, week(0), "Ann"),
        ("dim_teams", week(1), 20, 1, None, None),
    ]


def test_roster_service_levels(run):
    request_log = [
        ("ok", 100),
        ("ok", 200),
        ("ok", 1_200),
        ("timeout", 90_000),
        ("error", 7),
    ]
    service_levels_df = run(
        roster_service_levels,
        roster_responses=[
            {"outcome": outcome, "elapsed_ms": ms} for outcome, ms in request_log
        ],
    )
    assert tuples(service_levels_df) == [
        (week(0), 5, 1, 1, 90_007, 200, approx(1_100), approx(1_180))
    ]


def test_player_season_totals(run):
    latest_rows = [
        make_fact_row(1, 1, 10, 30, 30, w_pct=1, fg_pct=45),
        make_fact_row(1, 1, 20, 10, 30, w_pct=0, fg_pct=0.5),
    ]
    totals_df = run(
        player_season_totals,
        fact_player_stats=[make_fact_row(0, 1, 10, 5, 99), *latest_rows],
    )
    assert tuples(totals_df, "teams", "mins", "pts", "w_pct", "fg_pct", "impact") == [
        (2, 40, 60, 0.75, 0.5, 1.5)
    ]


def test_player_absence_spells(run):
    minutes = {1: [10, 10, 10, 20], 2: [10, 20, 30, 30], 3: [10, 10], 4: [1, 2, 3, 4]}
    fact_rows = [
        make_fact_row(n, player_id, 10, mins, 0)
        for player_id in minutes
        for n, mins in enumerate(minutes[player_id])
    ]
    assert tuples(run(player_absence_spells, fact_player_stats=fact_rows)) == [
        (1, week(0), week(2), 2, "ended"),
        (2, week(2), week(3), 1, "ongoing"),
        (3, week(0), week(1), 1, "dropped_out"),
    ]
