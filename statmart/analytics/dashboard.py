"""Precomputed tables for the dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    desc,
    floor,
    get,
    grouping,
    isnotnull,
    lit,
    posexplode,
    when,
)

from statmart.functions.metrics import ONE_GAME_MINUTES
from statmart.functions.numbers import clamp, safe_divide
from statmart.models.marts import with_impact_score
from statmart.operators.joins import salted_join
from statmart.operators.rows import (
    keep_first,
    unpivot_metrics,
    top_n_per_key,
    union_batches,
)
from statmart.plans.enrichment import merge_all_runs
from statmart.plans.lines import (
    first_per_run,
    drop_null_keys,
    weekly_lines,
    with_impact,
)
from statmart.plans.marts import SCORE, build_player_team_shared_scores, team_summary
from statmart.schemas import LINE_KEY, TEAM_NAMES
from statmart.session import run_concurrently
from statmart.sources.scratch import materialize
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse

_TEAM_CODE_COL = "team_abbreviation"
_AGE_BAND_COL = "age_band"
_MAX_BARS = 10
_BINS_PER_UNIT = 10
_LAST_BIN = 20


def _get_lines_with_age_band(raw: RawTables) -> DataFrame:
    ages = first_per_run(raw.players, "player_id").select(
        "run_date", "player_id", "age"
    )
    team_codes = first_per_run(raw.teams, "team_id").select(
        "run_date", "team_id", _TEAM_CODE_COL
    )
    lines = with_impact(weekly_lines(raw.fact)).select(
        "run_date", *LINE_KEY, "w_pct", "impact", "pts"
    )
    lines = salted_join(
        lines,
        team_codes,
        ["team_id", "run_date"],
        "left",
        sized_by=raw.fact,
        split_by=["player_id"],
    )
    lines = salted_join(
        lines,
        ages,
        ["player_id", "run_date"],
        "left",
        sized_by=raw.fact,
        split_by=["team_id"],
    )
    age = col("age")
    return lines.withColumn(
        _AGE_BAND_COL,
        when(age < 25, "under_25")
        .when(age < 30, "25_to_29")
        .when(age >= 30, "30_plus"),
    )


def build_kpi_cube(raw: RawTables) -> DataFrame:
    """Build a per-run cube of player count, win percentage, mean impact and points by team code and age band.

    Each player has one age per run, so distinct player counts are additive across bands. Only the two grouping sets
    that include the band are aggregated from the stat lines; the other two are rolled up from those.
    """
    group_cols = ["run_date", _TEAM_CODE_COL, _AGE_BAND_COL]
    sums = (F.sum(name).alias(name) for name in ("w_pct", "impact", "pts"))
    counts = (count(name).alias(f"n_{name}") for name in ("w_pct", "impact"))
    by_band = _get_lines_with_age_band(raw).groupingSets(
        [group_cols, ["run_date", _AGE_BAND_COL]], *group_cols
    )
    by_band = by_band.agg(
        grouping(_TEAM_CODE_COL).alias("pooled"),
        count_distinct("player_id").alias("n"),
        *sums,
        *counts,
    )
    grain = get(
        lit(["team_age", "team", "age", "all"]),
        2 * col("pooled") + grouping(_AGE_BAND_COL),
    )
    kpis = {
        "total_players": F.sum("n"),
        "win_pct": 100 * safe_divide(F.sum("w_pct"), F.sum("n_w_pct")),
        "avg_player_impact": safe_divide(F.sum("impact"), F.sum("n_impact")),
        "total_points": F.sum("pts"),
    }
    cube = by_band.groupingSets(
        [["pooled", *group_cols], ["pooled", "run_date", _TEAM_CODE_COL]],
        "pooled",
        *group_cols,
    )
    cube = cube.agg(
        grain.alias("grain"), *(kpi.alias(name) for name, kpi in kpis.items())
    )
    return cube.select("run_date", "grain", _TEAM_CODE_COL, _AGE_BAND_COL, *kpis)


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's KPIs per run for every combination of team code and age band, with subtotals."""
    return (
        Warehouse.scratch(spark)
        .table("dashboard_kpi_cube")
        .replace(build_kpi_cube(RawTables.read(spark, data_dir)))
    )


def _build_bar_charts(
    df: DataFrame, label_col: str, detail_col: str, metrics: Mapping[str, Column]
) -> DataFrame:
    metric_values = unpivot_metrics(df, [label_col, detail_col], metrics)
    bars = top_n_per_key(
        metric_values,
        ["metric"],
        [desc("value"), label_col, detail_col],
        _MAX_BARS,
        "position",
    )
    return bars.withColumnsRenamed(
        {"metric": "chart", label_col: "label", detail_col: "detail"}
    )


def _aggregate_by_impact_bin(
    df: DataFrame, chart_name: str, impact_col: str, agg_expr: Column
) -> DataFrame:
    """Aggregate rows into impact bins of width 0.1. The first and last bins are open-ended."""
    bin_index = clamp(floor(col(impact_col) * _BINS_PER_UNIT), 0, _LAST_BIN).cast("int")
    bins = df.filter(isnotnull(impact_col)).groupBy((bin_index + 1).alias("position"))
    lower_edge = (
        ((col("position") - 1) / _BINS_PER_UNIT).cast("decimal(3,1)").cast("string")
    )
    label = (
        when(col("position") == 1, f"under {1 / _BINS_PER_UNIT}")
        .when(col("position") > _LAST_BIN, concat(lower_edge, lit(" and over")))
        .otherwise(lower_edge)
    )
    return bins.agg(agg_expr.cast("double").alias("value")).withColumns(
        {"chart": lit(chart_name), "label": label}
    )


def _build_headline_kpis(players: DataFrame) -> DataFrame:
    kpis = {
        "players": count_distinct("player_id"),
        "teams": count_distinct("team_id"),
        "points": F.sum("points"),
        "win_pct": 100 * avg("win_percentage"),
        "avg_player_impact": avg(SCORE),
    }
    kpi_values = players.agg(
        array(*(kpi.cast("double") for kpi in kpis.values())).alias("values")
    )
    return kpi_values.select(posexplode("values").alias("index", "value")).select(
        lit("headline").alias("chart"),
        (col("index") + 1).alias("position"),
        get(lit(list(kpis)), "index").alias("label"),
        "value",
    )


def build_chart_data(stats: DataFrame, mart: DataFrame) -> DataFrame:
    """Build one row per data point (`chart`, `position`, `label`, `detail`, `value`) from the incremental table and mart.

    Player charts use the latest row per player and team to avoid double-counting rows from a former coach.
    """
    latest_stats = keep_first(
        drop_null_keys(stats), LINE_KEY, [desc("run_date"), "coach_id"]
    )
    players, mart = run_concurrently(
        stats.sparkSession, lambda: materialize(latest_stats), lambda: materialize(mart)
    )
    team_metrics = {
        "teams_by_impact": col("avg_player_impact"),
        "teams_by_win_pct": col("win_pct"),
        "teams_by_points": col("avg_total_points"),
    }
    player_metrics = {
        "players_by_impact": when(
            col("minutes_played") >= ONE_GAME_MINUTES, col(SCORE)
        ),
        **{
            f"players_by_{name}": col(name)
            for name in ("points", "rebounds", "assists")
        },
    }
    panels = [
        _build_headline_kpis(players),
        _build_bar_charts(
            mart.filter(isnotnull("team_name")), "team_name", "coach_name", team_metrics
        ),
        _build_bar_charts(players, "player_name", _TEAM_CODE_COL, player_metrics),
        _aggregate_by_impact_bin(players, "impact_histogram", SCORE, count("*")),
        _aggregate_by_impact_bin(
            mart, "win_pct_by_team_impact", "avg_player_impact", avg("win_pct")
        ),
    ]
    return union_batches(panels).select("chart", "position", "label", "detail", "value")


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's chart data: headline KPIs, top ten teams and players, and two charts binned by impact."""
    stats = with_impact_score(
        merge_all_runs(RawTables.read(spark, data_dir)),
        "run_date",
        "coach_id",
        "player_name",
    )
    mart = team_summary(
        build_player_team_shared_scores(
            stats, stats, read_table(spark, data_dir, TEAM_NAMES)
        )
    )
    return (
        Warehouse.scratch(spark)
        .table("dashboard_charts")
        .replace(build_chart_data(stats, mart))
    )
