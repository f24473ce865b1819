"""End-to-end tests on a small league dataset with hand-computed expected results.

Covers the pipeline from API responses to the mart, plus a second weekly load.
All people and teams are fictional.
"""

import pytest
from pyspark.sql.functions import lit

from statmart.history.snapshots import read_history, record_changes, record_stamps
from statmart.ingest.responses import QUARANTINE
from statmart.ingest.service import fetch_responses
from statmart.models.incremental import INCREMENTAL, merge_runs
from statmart.models.marts import MART, register_player_team_view
from statmart.models.refresh import Refresh
from statmart.models.views import nickname_flag, register_staging_views
from statmart.plans.marts import (
    order_by_impact,
    build_player_team_own_scores,
    ranked_team_summary,
)
from statmart.quality.report import CHECK_HISTORY
from statmart.schemas import (
    COACHES,
    COUNTING_STATS,
    FACT,
    MERGE_KEY,
    PLAYER_LINE_SCHEMA,
    ROSTER_RESPONSES,
    SHOOTING_PCT_COLUMNS,
    STATS_RESPONSES,
    TABLE_SCHEMAS,
    TEAM_NAMES,
)
from statmart.sources.fetch import RetryPolicy
from statmart.sources.raw_store import load_raw
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse
from tests.brute_force import group_by_key
from tests.support import (
    STAFF_HEADERS,
    STATS_HEADERS,
    timestamp_at,
    frame,
    payload,
    tuples,
    week,
    write_tables,
)

FIELDS = (
    "player_id",
    "player_name",
    "nickname",
    "team_id",
    "team_abbreviation",
    "w_pct",
    "mins",
    *COUNTING_STATS,
)
LINES = [
    {
        "age": 25,
        "plus_minus": 0,
        **dict.fromkeys(SHOOTING_PCT_COLUMNS, 0.5),
        **dict(zip(FIELDS, values)),
    }
    for values in [
        (1, "Ann Ash", "Ann", 10, "AAA", 0.5, 20, 10, 6, 4, 1, 1, 2),
        (2, "Bo Birch, Jr.", "", 10, "AAA", 0.75, 10, 4, 2, 1, 0, 0, 2),
        (2, "Bo Birch", "Bo", 20, "BBB", 0.25, 10, 12, 5, 3, 1, 0, 1),
        (3, "Cy Cedar", None, 20, "BBB", 1.0, 0, 0, 0, 0, 0, 0, 0),
        (4, "Di Dale", "  ", 30, "CCC", 0.4, 8, 0, 1, 0, 0, 0, 3),
        (5, "Ed Elm", "Ed", 40, "DDD", 0.0, 0, 0, 0, 0, 0, 0, 0),
        (1, "Ann Again", "Annie", 10, "AAA", 0.9, 99, 99, 9, 9, 9, 9, 9),
    ]
]
STAFF = [
    [10, 100, "Gil", "Gray", "Head Coach"],
    [10, 100, "Gilbert", "Gray", "Head Coach"],
    [10, 101, "Hal", "Hunt", "Assistant Coach"],
    [20, 200, "Ivy", "Irons", "Head Coach"],
    [30, 300, "Jo", "Jett", "head coach"],
    [40, 400, "Kit", None, "Head Coach"],
]
NAMES = {"AAA": "Alder Ants", "BBB": "Brook Bees", "DDD": "Dune Ducks"}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Warehouse:
    stats = payload(
        (
            "Totals",
            STATS_HEADERS,
            [[line[name] for name in PLAYER_LINE_SCHEMA] for line in LINES],
        )
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("league"),
        stats_responses=[{"response_id": 1, "payload": stats}],
        roster_responses=[
            {
                "response_id": 1,
                "outcome": "ok",
                "payload": payload(("Coaches", STAFF_HEADERS, STAFF)),
            }
        ],
        team_names=[
            {"team_abbreviation": code, "team_name": name}
            for code, name in NAMES.items()
        ],
    )
    job = Refresh(
        Warehouse.scratch(spark),
        read_table(spark, data_dir, TEAM_NAMES),
        run_time=timestamp_at(week(0), hours=7),
    )
    job.from_responses(
        read_table(spark, data_dir, STATS_RESPONSES),
        read_table(spark, data_dir, ROSTER_RESPONSES),
    )
    return job.warehouse


@pytest.fixture(scope="module")
def first_week(refreshed) -> RawTables:
    return load_raw(refreshed)


@pytest.fixture(scope="module")
def second_week(spark, first_week) -> RawTables:
    """Return raw tables with a new coach for team 20, new player 6, and one stale and one null `loaded_at`."""
    fresh_ts = timestamp_at(week(1))
    stale_ts = timestamp_at(week(0))
    changes = [
        (0, 1, 15, fresh_ts),
        (4, 4, 0, fresh_ts),
        (3, 3, 0, fresh_ts),
        (0, 6, 7, fresh_ts),
    ]
    changes += [(1, 2, 40, stale_ts), (5, 5, 0, None)]
    fact_rows = [
        {
            **LINES[line_index],
            "line_id": line_id,
            "run_date": week(1),
            "player_id": player_id,
            "pts": pts,
            "loaded_at": loaded_at,
        }
        for line_id, (line_index, player_id, pts, loaded_at) in enumerate(changes)
    ]
    raw = RawTables(
        *(table.withColumn("run_date", lit(week(1))) for table in first_week)
    )
    return raw._replace(
        fact=frame(spark, TABLE_SCHEMAS[FACT], fact_rows),
        coaches=raw.coaches.replace(200, 201, "coach_id"),
    )


def test_raw_tables_keep_first_row_per_key(first_week):
    assert [table.count() for table in first_week] == [6, 5, 4, 3]
    assert tuples(first_week.by_name()[COACHES], "coach_id", "first_name") == [
        (100, "Gil"),
        (200, "Ivy"),
        (400, "Kit"),
    ]


def test_mart_matches_expected_rows(refreshed):
    mart_df = order_by_impact(refreshed.table(MART).read())
    assert [tuple(row) for row in mart_df.drop("loaded_at").collect()] == [
        ("Dune Ducks", None, 1, 0.0, None, 0, 0, 0, 0, 0, 0, 1),
        ("Brook Bees", "Ivy Irons", 2, 50.0, 1.25, 24, 10, 6, 2, 0, 2, 2),
        ("Alder Ants", "Gil Gray", 2, 66.67, 1.17, 18, 10, 6, 1, 1, 6, 3),
        (None, None, 1, 40.0, -0.25, 0, 1, 0, 0, 0, 3, 4),
    ]
    assert set(tuples(mart_df, "loaded_at")) == {(timestamp_at(week(0), hours=7),)}


def test_fetch_with_retries_produces_same_mart(spark, warehouse, refreshed):
    stats = payload(
        (
            "Totals",
            STATS_HEADERS,
            [[line[name] for name in PLAYER_LINE_SCHEMA] for line in LINES],
        )
    )
    staff_by_team = group_by_key((row[0], row) for row in STAFF)
    rosters = {
        team_id: payload(("Coaches", STAFF_HEADERS, rows))
        for team_id, rows in staff_by_team.items()
    }

    def fetch_stats(request, attempt):
        return {(1, "2025-26"): stats}[request["league_id"], request["season"]]

    def fetch_roster(request, attempt):
        if attempt == 1:
            raise TimeoutError
        return rosters[request["team_id"]]

    leagues_df = (
        spark.range(1, 3)
        .toDF("league_id")
        .withColumns({"run_date": lit(week(0)), "season": lit("2025-26")})
    )
    job = Refresh(
        warehouse,
        refreshed.table(TEAM_NAMES).read(),
        run_time=timestamp_at(week(0), hours=7),
    )
    job.from_responses(
        *fetch_responses(
            warehouse, leagues_df, fetch_stats, fetch_roster, RetryPolicy(sleep=False)
        )
    )
    assert tuples(job.mart()) == tuples(refreshed.table(MART).read())
    assert tuples(
        warehouse.table(QUARANTINE).read(), "source", "league_id", "reason"
    ) == [("stats", 2, "unreadable")]


def test_mart_with_own_scores(refreshed):
    scores_df = build_player_team_own_scores(
        refreshed.table(INCREMENTAL).read(), refreshed.table(TEAM_NAMES).read()
    )
    assert [
        tuple(row) for row in order_by_impact(ranked_team_summary(scores_df)).collect()
    ] == [
        ("Dune Ducks", None, 1, 0.0, None, 0, 0, 0, 0, 0, 0, 1),
        ("Brook Bees", "Ivy Irons", 2, 62.5, 2.0, 12, 5, 3, 1, 0, 1, 2),
        ("Alder Ants", "Gil Gray", 2, 62.5, 0.75, 14, 8, 5, 1, 1, 4, 3),
        (None, None, 1, 40.0, -0.25, 0, 1, 0, 0, 0, 3, 4),
    ]


def test_multi_team_player_scores_fan_out_to_each_team(refreshed):
    register_player_team_view(refreshed)
    player_team_df = refreshed.spark.table("player_team_scores")
    assert player_team_df.count() == 8
    scores = tuples(
        player_team_df.filter("player_id = 2"), "team_id", "player_impact_score"
    )
    assert scores == [(10, 0.5), (10, 2.0), (20, 0.5), (20, 2.0)]


def test_only_fact_player_id_uniqueness_check_fails(refreshed):
    report_df = refreshed.table(CHECK_HISTORY).read()
    assert report_df.count() == 29
    failures = tuples(report_df.filter("status != 'pass'"))
    assert failures == [
        (week(0), "stg_fact_player_stats", "player_id", "unique", 6, 1, "fail")
    ]


def test_nickname_flags(first_week):
    flags = dict(
        tuples(nickname_flag(first_week.players), "player_id", "nickname_flag")
    )
    assert flags == {
        **dict.fromkeys([1, 5], " Has Nickname"),
        **dict.fromkeys([2, 3, 4], " No Nickname"),
    }


def test_staging_views_are_queryable_with_sql(spark, first_week):
    register_staging_views(first_week)
    assert tuples(spark.sql("SELECT coach_name FROM stg_dim_coaches")) == [
        (None,),
        ("Gil Gray",),
        ("Ivy Irons",),
    ]
    assert spark.sql("SELECT sum(points) FROM stg_fact_player_stats").first()[0] == 26


@pytest.mark.parametrize(("null_safe", "coachless_rows"), [(True, 1), (False, 2)])
def test_incremental_merge_upserts_second_week(
    warehouse, first_week, second_week, null_safe, coachless_rows
):
    table = warehouse.table(INCREMENTAL)
    for raw in (first_week, second_week, second_week, first_week):
        merge_runs(table, raw, null_safe=null_safe)
    assert tuples(table.read(), *MERGE_KEY, "points") == [
        (1, 10, 100, 15),
        (2, 10, 100, 4),
        (2, 20, 200, 12),
        (3, 20, 200, 0),
        (3, 20, 201, 0),
        *[(4, 30, None, 0)] * coachless_rows,
        (5, 40, 400, 0),
        (6, 10, 100, 7),
    ]


@pytest.mark.parametrize(
    ("record", "closed", "still_open"),
    [(record_changes, [1, 2], 7), (record_stamps, [1, 3, 4], 6)],
)
def test_second_snapshot_closes_superseded_versions(
    warehouse, first_week, second_week, record, closed, still_open
):
    table = warehouse.table("history")
    for raw in (first_week, second_week, second_week):
        record(table, raw.fact)
    history_df = read_history(table)
    assert tuples(history_df.filter("valid_to IS NOT NULL"), "player_id") == [
        (player_id,) for player_id in closed
    ]
    assert history_df.filter("valid_to IS NULL").count() == still_open
