"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from statmart.analytics.dashboard import dashboard_charts
from statmart.analytics.teams import coach_change_effect
from statmart.history.changes import compute_increments
from statmart.ingest.responses import decode_stats, player_lines, unusable
from statmart.ingest.uploads import (
    filter_expected_uploads,
    get_rejected_records,
    parse_uploads,
    get_latest_uploads,
)
from statmart.models.marts import (
    full_refresh_marts,
    mart_fanout_audit,
    player_team_scores,
    team_summary_own_scores,
)
from statmart.models.views import enriched_player_stats
from statmart.operators import neighbours
from statmart.operators import rows as row_operators
from statmart.operators.joins import (
    ROWS_PER_KEY_SETTING,
    ROWS_PER_TASK_SETTING,
    lookup_join,
)
from statmart.plans.enrichment import merge_all_runs
from statmart.plans.lines import current_lines, weekly_lines
from statmart.plans.marts import (
    per_minute_stats,
    build_player_team_shared_scores,
    team_summary,
)
from statmart.quality.declared import check_not_null, source_freshness
from statmart.quality.members import find_missing_members
from statmart.quality.report import quality_report
from statmart.schemas import (
    FACT,
    LANDING_FILES,
    STAGED_MEASURES,
    STATS_RESPONSES,
    TEAM_NAMES,
)
from statmart.sources.scratch import materialize
from statmart.sources.tables import RawTables, read_table
from tests.support import settings, tuples, week


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def as_if_many_files(monkeypatch):
    monkeypatch.setattr(row_operators, "input_bytes", lambda df: 100 << 40)


@pytest.mark.parametrize("reduce", [weekly_lines, current_lines])
def test_duplicate_keys_are_dropped_before_shuffle(spark, season, plan, reduce):
    plan_text = plan(reduce(read_table(spark, season, FACT)).select("player_id", "pts"))
    assert re.search(r"row_number\(\), 1, Partial", plan_text)
    assert (
        "ReadSchema: struct<line_id:bigint,run_date:date,player_id:bigint,team_id:bigint,pts:double>"
        in plan_text
    )


def test_increments_use_one_shuffle_unless_keys_are_skewed(spark, season, plan):
    fact_df = read_table(spark, season, FACT)
    assert plan(compute_increments(fact_df)).count("hashpartitioning(") == 1
    with settings(spark, {ROWS_PER_KEY_SETTING: "4"}):
        assert re.search(
            r"row_number\(\), 1, Partial.*?hashpartitioning\(",
            plan(compute_increments(fact_df)),
            re.DOTALL,
        )


@pytest.mark.parametrize(("ids", "copies"), [(300, 0), (1_200, 0), (300, 600)])
def test_missing_members_partition_size_stays_bounded_as_tables_grow(
    spark, plan, ids, copies
):
    df = spark.range(ids + copies).selectExpr(
        "id AS line_id", f"if(id < {ids}, id, 0) AS key", "string(id) AS name"
    )
    fact_df, dimension_df = (
        df.withColumn("run_date", lit(week(run))) for run in (1, 0)
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "100", ROWS_PER_KEY_SETTING: "50"}):
        missing_df = find_missing_members(fact_df, dimension_df, "key", "name")
        assert (
            missing_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 100
        )
        assert tuples(missing_df) == [
            (week(1), n, 1 if n else 1 + copies, week(0), str(n)) for n in range(ids)
        ]
        assert ("_salt" in plan(missing_df)) == bool(copies)


def test_filters_are_pushed_down_to_scans(spark, season, plan):
    assert plan(check_not_null(spark, season)).count("PushedFilters: [IsNull(") == 6
    plan_text = plan(merge_all_runs(RawTables.read(spark, season).since(week(3))))
    assert all(
        "GreaterThanOrEqual(run_date" in line
        for line in plan_text.splitlines()
        if line.startswith("PushedFilters")
    )


@pytest.mark.parametrize("use", [player_lines, unusable])
def test_response_is_parsed_once_without_shuffle_or_python(
    spark, season, as_if_many_files, plan, use
):
    plan_text = plan(use(decode_stats(read_table(spark, season, STATS_RESPONSES))))
    conditional_parses = re.findall(
        r"CASE WHEN exists\(.*? THEN forall\(from_json\(", plan_text, re.DOTALL
    )
    assert (plan_text.count("from_json("), len(conditional_parses)) == (2, 1)
    assert not re.search("Exchange|Python", plan_text)


def test_records_are_validated_without_shuffle_or_python(
    spark, season, as_if_many_files, plan
):
    records_df = parse_uploads(
        filter_expected_uploads(read_table(spark, season, LANDING_FILES))
    )
    assert not re.search("Exchange|Python", plan(get_rejected_records(records_df)))


def test_latest_uploads_are_selected_without_shuffling_or_broadcasting_csv_text(
    spark, season, as_if_many_files, plan
):
    plan_text = plan(
        parse_uploads(get_latest_uploads(read_table(spark, season, LANDING_FILES)))
    )
    assert not re.search(r"\) (Exchange|Sort)", plan_text)
    assert not re.search(r"BroadcastExchange\nInput.*csv_text", plan_text)


@pytest.fixture
def scans_of(spark, awkward, plan, monkeypatch):
    """Return a helper that runs a query and collects its plans and each input scan's filters and columns.

    Plans that sample the data are excluded.
    """
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def collect_plans_and_scans(query) -> tuple[str, list[tuple]]:
        captured_dfs.clear()
        captured_dfs.append(query(spark, awkward))
        plan_text = "".join(
            text for text in map(plan, captured_dfs) if ") Sample" not in text
        )
        scans = re.findall(
            rf"{awkward}/(\w+).*\n(?:PushedFilters: \[(.*)\]\n)?ReadSchema: (.*)",
            plan_text,
        )
        return plan_text, sorted(
            (table, sorted(filters.split(", ")), columns)
            for table, filters, columns in scans
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return collect_plans_and_scans


@pytest.mark.parametrize(
    "query",
    [
        coach_change_effect,
        quality_report,
        full_refresh_marts,
        player_team_scores,
        team_summary_own_scores,
        mart_fanout_audit,
        dashboard_charts,
    ],
)
def test_salting_preserves_column_pruning_and_predicate_pushdown(
    spark, scans_of, query
):
    unsalted_plans, unsalted_scans = scans_of(query)
    with settings(spark, {ROWS_PER_KEY_SETTING: "16"}):
        salted_plans, salted_scans = scans_of(query)
    assert "_salt" in salted_plans and "_salt" not in unsalted_plans
    assert salted_scans == unsalted_scans


def test_source_freshness_scans_fact_table_once(scans_of):
    assert [table for table, _, _ in scans_of(source_freshness)[1]] == [FACT]


def test_single_row_group_of_responses_is_parsed_on_all_cores(
    spark, season, monkeypatch
):
    monkeypatch.setattr(row_operators, "input_bytes", lambda df: 100 << 20)
    lines_df = player_lines(decode_stats(read_table(spark, season, STATS_RESPONSES)))
    assert (
        lines_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_joins_are_salted_for_skewed_pool_team(spark, season, as_if_large, plan):
    plan_text = plan(enriched_player_stats(spark, season))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_text)
    shuffles = [
        line
        for line in plan_text.splitlines()
        if "hashpartitioning(" in line and "team_id" in line
    ]
    assert shuffles and all("_salt" in line for line in shuffles)


def test_nearest_neighbours_uses_only_equi_joins(spark, plan, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    points_df = spark.range(40).selectExpr(
        "id", "array(sin(id), cos(3 * id)) AS vector"
    )
    plans.append(
        plan(neighbours.nearest_neighbours(points_df, dimensions=2, k=2, cell_size=20))
    )
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", "".join(plans))


def test_lookup_join_broadcasts_only_small_tables(spark, season, as_if_large, plan):
    df = spark.range(3).selectExpr("string(id) AS team_abbreviation")
    large_df = materialize(
        spark.range(300_000).selectExpr(
            "string(id) AS team_abbreviation", "sha(string(id)) AS name"
        )
    )
    assert "BroadcastHashJoin" in plan(
        lookup_join(df, read_table(spark, season, TEAM_NAMES), ["team_abbreviation"])
    )
    assert "BroadcastHashJoin" not in plan(
        lookup_join(df, large_df, ["team_abbreviation"])
    )


def test_mart_avoids_quadratic_join_fanout_per_player(spark, season):
    row_count = 300_000
    stats_df = spark.range(row_count).selectExpr(
        *(
            "1L AS player_id",
            "id AS team_id",
            "'?' AS team_abbreviation",
            "'C' AS coach_name",
            "NULL AS loaded_at",
        ),
        *(f"1D AS {name}" for name in STAGED_MEASURES),
    )
    scores_df = per_minute_stats(stats_df, ["player_id"])
    player_team_df = build_player_team_shared_scores(
        stats_df, scores_df, read_table(spark, season, TEAM_NAMES)
    )
    [summary] = team_summary(player_team_df).collect()
    assert (
        summary.total_players,
        summary.avg_player_impact,
        summary.avg_total_points,
    ) == (1, 4.0, row_count**2)
