"""Test queries with no SQL equivalent against brute-force results, error bounds or held-out accuracy."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when

from statmart.analytics.dashboard import dashboard_charts
from statmart.analytics.sketches import (
    approx_distinct_players,
    approx_hot_keys,
    approx_impact_quantiles,
    find_frequent_values,
)
from statmart.analytics.transfers import team_transfer_rank
from statmart.learning.forecasts import (
    PlayerLimits,
    predict_dropout_risks,
    forecast_points,
    next_run_points_forecast,
    player_dropout_risk,
)
from statmart.learning.impact import adjusted_player_impact, impact_weight_fit
from statmart.learning.profiles import (
    assign_archetypes,
    fit_archetypes,
    player_archetypes,
    similar_players,
)
from statmart.learning.sampling import stratified_player_sample, write_sample
from statmart.learning.wins import predict_win_shares, team_win_model
from statmart.plain_sql import render_sql
from statmart.quality.catalog import warehouse_catalog
from statmart.quality.identities import player_identity_clusters
from statmart.schemas import COUNTING_STATS, POSITIVE_STATS, FACT, LINE_KEY, PLAYERS
from statmart.sources.tables import read_table
from tests import brute_force
from tests.awkward import RUN_DATES
from tests.support import assert_same_rows, run_sql, tuples, week, write_tables

KEY = list(LINE_KEY)


@pytest.fixture(params=["awkward", "season"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def relation(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, render_sql(name)).to_pandas()


def filter_valid_lines(lines: pd.DataFrame, stat_cols) -> pd.DataFrame:
    return lines[(lines[list(stat_cols)] >= 0).all(axis=1)]


def compute_per_minute_rates(lines: pd.DataFrame, stat_cols) -> np.ndarray:
    return lines[list(stat_cols)].to_numpy() / lines[["mins"]].to_numpy()


def test_transfer_rank(spark, data_dir):
    teams = sorted(relation(data_dir, "finite_fact").team_id.dropna().unique())
    moves = relation(data_dir, "player_team_moves")
    ranked = team_transfer_rank(spark, data_dir).toPandas().sort_values("team_id")
    assert list(ranked.team_id) == teams
    assert list(ranked.moves_in) == [(moves.to_team_id == team).sum() for team in teams]
    assert list(ranked.moves_out) == [
        (moves.from_team_id == team).sum() for team in teams
    ]
    expected = brute_force.pagerank(teams, zip(moves.from_team_id, moves.to_team_id))
    assert list(ranked.score) == pytest.approx(expected, rel=1e-3)
    assert ranked.score.sum() == pytest.approx(1, abs=1e-12)


def test_adjusted_impact(spark, data_dir):
    lines = relation(data_dir, "current_lines").dropna(subset="impact")
    design = np.hstack([pd.get_dummies(lines[name]).to_numpy(float) for name in KEY])
    minutes = lines.mins.to_numpy()
    mean = np.average(lines.impact, weights=lines.mins)
    normal_matrix = design.T * minutes @ design + 200 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design.T @ (minutes * (lines.impact - mean))
    )
    adjusted = (
        adjusted_player_impact(spark, data_dir)
        .toPandas()
        .sort_values(["entity", "entity_id"])
    )
    assert list(adjusted.entity_id) == [
        *sorted(set(lines.player_id)),
        *sorted(set(lines.team_id)),
    ]
    assert list(adjusted.minutes) == pytest.approx(design.T @ minutes)
    assert list(adjusted.adjusted_impact) == pytest.approx(mean + effects, abs=1e-4)


def test_impact_weights(spark, data_dir):
    lines = (
        filter_valid_lines(relation(data_dir, "current_lines"), COUNTING_STATS)
        .query("mins >= 96")
        .dropna(subset="plus_minus")
    )
    design = np.column_stack(
        [np.ones(len(lines)), compute_per_minute_rates(lines, COUNTING_STATS)]
    )
    margin = compute_per_minute_rates(lines, ["plus_minus"])[:, 0]
    sqrt_mins = np.sqrt(lines.mins.to_numpy())
    weights, [residual_ss], _, _ = np.linalg.lstsq(
        design * sqrt_mins[:, None], margin * sqrt_mins
    )
    r_squared = (
        1
        - residual_ss
        / (lines.mins * (margin - np.average(margin, weights=lines.mins)) ** 2).sum()
    )
    fit = impact_weight_fit(spark, data_dir).toPandas()
    assert dict(zip(fit.term, fit.weight)) == pytest.approx(
        dict(zip(["intercept", *COUNTING_STATS], weights))
    )
    assert list(fit.n_lines) == [len(lines)] * 7
    assert list(fit.r_squared) == pytest.approx([r_squared] * 7)


def test_impact_weights_are_null_with_too_few_lines(spark, tmp_path):
    rng = Random(0)
    fact = [
        {
            "player_id": n,
            "team_id": 1,
            "mins": 100,
            **{name: rng.randrange(50) for name in (*COUNTING_STATS, "plus_minus")},
        }
        for n in range(6)
    ]
    fit = impact_weight_fit(spark, write_tables(tmp_path, fact_player_stats=fact))
    assert tuples(fit.drop("term")) == [(None, 6, None)] * 7


def test_identity_clusters_match_brute_force(spark, as_if_large, tmp_path):
    # Synthetic names use a small alphabet so that many pairs have an edit distance of 1.
    rng = Random(0)
    names = ["".join(rng.choices("aBbé🏀", k=rng.randint(1, 4))) for _ in range(110)]
    names += [" Ann Ash "] * 40 + [
        "ann ash",
        "an ash",
        "\tann ash",
        "nan ash",
        "",
        "  ",
        None,
    ] * 3
    ages = [20, 20.5, 21, 21.9, 22.9, 23.95, 30, 31, None, math.nan]
    players = {
        n: (name, rng.choice(ages), set(rng.choices([1, 1, 2, 3, None], k=2)))
        for n, name in enumerate(names)
    }
    outdated = [{"player_id": n, "player_name": "same", "age": 20} for n in players]
    latest = [
        {"player_id": n, "player_name": name, "age": age, "run_date": week(1)}
        for n, (name, age, _) in players.items()
    ]
    fact = [
        {"player_id": n, "team_id": team}
        for n, (_, _, teams) in players.items()
        for team in teams
    ]
    data_dir = write_tables(
        tmp_path, dim_players=outdated + latest, fact_player_stats=fact * 2
    )

    def is_match(a: tuple, b: tuple) -> bool:
        name_a, name_b = ((player[0] or "").strip(" ").lower() for player in (a, b))
        comparable = name_a and name_b and a[1] and b[1] and a[2] & b[2] - {None}
        return (
            bool(comparable)
            and abs(a[1] - b[1]) <= 1
            and brute_force.edit_distance(name_a, name_b) <= 1
        )

    expected = brute_force.components(
        (a, b) for a, b in combinations(players, 2) if is_match(players[a], players[b])
    )
    assert len({cluster for _, cluster, _ in expected}) > 3
    assert tuples(player_identity_clusters(spark, data_dir)) == expected


def test_long_names_are_compared_in_full(spark, tmp_path):
    # Synthetic names of a few thousand characters, with edits at either end and in the middle.
    name = "".join(Random(0).choices("abcdefgh", k=3_001))
    names = [
        name,
        f"x{name}",
        name[:-1],
        f"{name[:1_500]}x{name[1_501:]}",
        f"{name[:-2]}xy",
        name * 300,
    ]
    players = [
        {"player_id": n, "player_name": variant, "age": 20}
        for n, variant in enumerate(names)
    ]
    fact = [{"player_id": n, "team_id": 1} for n in range(len(names))]
    clusters = player_identity_clusters(
        spark, write_tables(tmp_path, dim_players=players, fact_player_stats=fact)
    )
    assert tuples(clusters) == [(n, 0, 4) for n in range(4)]


def test_similar_players(spark, data_dir):
    lines = filter_valid_lines(
        relation(data_dir, "current_lines"), POSITIVE_STATS
    ).query("mins > 0")
    totals = (
        lines.groupby("player_id")[["mins", *POSITIVE_STATS]].sum().query("mins >= 96")
    )
    profiles = pd.DataFrame(
        brute_force.standardise(compute_per_minute_rates(totals, POSITIVE_STATS)),
        totals.index,
    )
    expected = brute_force.nearest(totals.index.to_numpy(), profiles.to_numpy(), 5)
    actual = (
        similar_players(spark, data_dir).toPandas().sort_values(["player_id", "place"])
    )
    assert list(zip(actual.player_id, actual.place)) == [row[:2] for row in expected]
    assert list(actual.distance) == pytest.approx(
        [row[3] for row in expected], abs=1e-9
    )
    diffs = (
        profiles.loc[actual.player_id].to_numpy()
        - profiles.loc[actual.neighbour_id].to_numpy()
    )
    assert list(actual.distance) == pytest.approx(
        np.linalg.norm(diffs, axis=1), abs=1e-9
    )
    assert (
        not actual.duplicated(["player_id", "neighbour_id"]).any()
        and (actual.player_id != actual.neighbour_id).all()
    )


def test_archetypes(spark, data_dir):
    lines = (
        filter_valid_lines(relation(data_dir, "current_lines"), POSITIVE_STATS)
        .query("mins >= 96")
        .sort_values(KEY)
    )
    profiles = brute_force.standardise(compute_per_minute_rates(lines, POSITIVE_STATS))
    actual = player_archetypes(spark, data_dir).toPandas().sort_values(KEY)
    assert actual[KEY].to_numpy().tolist() == lines[KEY].to_numpy().tolist()
    centroids = np.array(
        [profiles[actual.archetype == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(actual.distance) == pytest.approx(
        distances[np.arange(len(actual)), actual.archetype], abs=1e-9
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (actual.distance**2).sum() <= (profiles**2).sum() / 2


def test_archetypes_are_deterministic_and_saved_model_is_reusable(
    spark, warehouse, season
):
    fact = read_table(spark, season, FACT)
    model = warehouse.table("model")
    assignments = tuples(fit_archetypes(model, fact), *KEY, "archetype")
    assert (
        tuples(fit_archetypes(model, fact.repartition(5)), *KEY, "archetype")
        == assignments
    )
    assert len(
        set(tuples(assign_archetypes(model, fact))) & set(assignments)
    ) >= 0.98 * len(assignments)


def test_stratified_sample(spark, warehouse, data_dir):
    fact = relation(data_dir, "finite_fact").dropna(subset=KEY)
    players = fact.groupby("player_id").team_id.agg(["min", "size"])
    stratum_sizes = players["min"].value_counts().to_dict()
    sample = (
        stratified_player_sample(spark, data_dir)
        .toPandas()
        .set_index("player_id", verify_integrity=True)
    )
    assert (
        sample[["stratum_team_id", "fact_rows"]].to_numpy().tolist()
        == players.loc[sample.index].to_numpy().tolist()
    )
    assert list(sample.stratum_players) == [
        stratum_sizes[team] for team in sample.stratum_team_id
    ]
    strata = sample.groupby("stratum_team_id")
    assert strata.size().to_dict() == {
        team: math.ceil(n / 10) for team, n in stratum_sizes.items()
    }
    assert strata.weight.sum().to_dict() == pytest.approx(stratum_sizes)

    write_sample(
        warehouse.table("sample"), read_table(spark, data_dir, FACT).repartition(5)
    )
    assert (
        dict(tuples(warehouse.table("sample").read().groupBy("player_id").count()))
        == sample.fact_rows.to_dict()
    )


def test_distinct_players(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT team_id, month_start, count(*) AS n_rows, count(DISTINCT player_id) AS players
           FROM (SELECT *, date_trunc('month', run_date)::DATE AS month_start FROM fact_player_stats)
           WHERE player_id IS NOT NULL AND team_id IS NOT NULL GROUP BY CUBE (team_id, month_start)""",
    ).to_pylist()
    estimates = {
        (row.team_id, row.month_start): row
        for row in approx_distinct_players(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for group in exact:
        row = estimates[group["team_id"], group["month_start"]]
        assert row.grain == (
            "_".join(["team"] * bool(row.team_id) + ["month"] * bool(row.month_start))
            or "all"
        )
        assert row.row_count == group["n_rows"]
        assert abs(row.approx_players - group["players"]) <= max(
            2, 0.05 * group["players"]
        )


def test_quantile_bands(spark, data_dir):
    fact = relation(data_dir, "finite_fact")
    bands = (
        approx_impact_quantiles(spark, data_dir).toPandas().sort_values("percentile")
    )
    bands = bands.groupby(["run_date", "metric"])
    assert len(bands) == 2 * fact.run_date.nunique()
    for (run_date, metric), band in bands:
        values = fact.loc[fact.run_date == run_date, metric].dropna()
        assert (
            list(band.percentile) == [5, 25, 50, 75, 95, 99]
            and band.estimate.is_monotonic_increasing
        )
        assert set(band.n_values) == {len(values)}
        for percentile, estimate in zip(band.percentile, band.estimate):
            assert (
                100 * (values < estimate).mean() - 0.5
                <= percentile
                <= 100 * (values <= estimate).mean() + 0.5
            )


def assert_finds_heavy_hitters(reported: list, counts: Counter) -> None:
    total = counts.total()
    assert {value for value, n in counts.items() if n >= 0.005 * total} <= {
        row.key_value for row in reported
    }
    for row in reported:
        assert row.total_rows == total and counts[row.key_value] >= 0.0025 * total
        assert abs(row.approx_rows - counts[row.key_value]) <= math.ceil(0.001 * total)


def test_hot_keys(spark, data_dir):
    reported = brute_force.group_by_key(
        (row[:2], row) for row in approx_hot_keys(spark, data_dir).collect()
    )
    assert {(FACT, "team_id"), (PLAYERS, "nickname")} <= set(reported)
    for (table_name, column), rows in reported.items():
        values = run_sql(data_dir, f"SELECT {column}::VARCHAR FROM {table_name}")[
            0
        ].to_pylist()
        assert_finds_heavy_hitters(rows, Counter(values))


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 197 = 1 THEN -1 WHEN id < 2300 THEN -2 ELSE id END AS v"
    df = spark.range(300_000, numPartitions=5).selectExpr(value_expr)
    counts = Counter(df.select(col("v").cast("string")).toArrow()[0].to_pylist())
    assert_finds_heavy_hitters(find_frequent_values(df, ["v"]).collect(), counts)


def test_dashboard_matches_mart(spark, data_dir):
    panels = dict(
        list(
            dashboard_charts(spark, data_dir)
            .toPandas()
            .sort_values("position")
            .groupby("chart")
        )
    )
    mart = relation(data_dir, "build_marts").dropna(subset="team_name")
    lines = relation(data_dir, "incremental_player_stats").dropna(subset=KEY)
    assert list(panels["teams_by_impact"].value) == list(
        mart.avg_player_impact.dropna().nlargest(10)
    )
    assert list(panels["teams_by_points"].value) == list(
        mart.avg_total_points.dropna().nlargest(10)
    )
    headline = dict(zip(panels["headline"].label, panels["headline"].value))
    assert (headline["players"], headline["teams"]) == (
        lines.player_id.nunique(),
        lines.team_id.nunique(),
    )
    assert 0 < panels["impact_histogram"].value.sum() <= len(lines.drop_duplicates(KEY))
    assert list(panels["players_by_points"].position) == list(range(1, 11))


def test_catalog_describes_every_column(spark, awkward):
    catalog = warehouse_catalog(spark, awkward).toPandas().sort_values("position")
    assert catalog.relation.nunique() == 13 and catalog.meaning.notna().all()
    assert catalog.checks.dropna().str.split(",").str.len().sum() == 27
    for name, query_name in {
        "stg_fact_player_stats": "stage_player_stats",
        "team_mart": "build_marts",
    }.items():
        expected = relation(awkward, query_name)
        entries = catalog[catalog.relation == name]
        assert set(entries.row_count) == {len(expected)}
        assert (
            dict(zip(entries.column_name, entries.null_count)).items()
            >= expected.isna().sum().to_dict().items()
        )


def test_win_model_beats_mean_baseline_on_held_out_teams(spark, season):
    teams = team_win_model(spark, season).toPandas()
    assert len(teams) >= 100
    assert np.sqrt(
        ((teams.predicted - teams.actual) ** 2).mean()
    ) <= 0.85 * teams.actual.std(ddof=0)


def test_win_model_has_no_label_leakage_from_held_out_fold(spark, awkward):
    lines = relation(awkward, "current_lines").query("mins > 0 and 0 <= w_pct <= 1")
    original = team_win_model(spark, awkward)
    result = original.toPandas().set_index("team_id")
    assert result.actual.to_dict() == pytest.approx(
        lines.groupby("team_id").w_pct.mean().to_dict()
    )
    assert (result.fold == result.index % 5).all() and result.predicted.between(
        0, 1
    ).all()
    flipped_w_pct = when(pmod("team_id", lit(5)) == 2, 1 - col("w_pct")).otherwise(
        col("w_pct")
    )
    retrained = predict_win_shares(
        read_table(spark, awkward, FACT).withColumn("w_pct", flipped_w_pct)
    )
    assert_same_rows(
        *(
            df.where("fold = 2").select("team_id", "predicted").toArrow()
            for df in (original, retrained)
        )
    )


@pytest.mark.parametrize(
    "last_run", [week(12), week(8)], ids=["a week ahead", "after a week without a run"]
)
def test_forecast_beats_median_baseline_on_last_run(spark, warehouse, season, last_run):
    fact = read_table(spark, season, FACT).where(col("run_date") <= last_run)
    forecast = forecast_points(warehouse.table("model"), fact).toPandas()
    assert len(forecast) >= 1_000
    baseline_mae = (
        (forecast.actual_points - forecast.actual_points.median()).abs().mean()
    )
    assert (
        forecast.actual_points - forecast.predicted_points
    ).abs().mean() <= 0.9 * baseline_mae


def test_max_weekly_points_is_configurable(spark, warehouse, tmp_path):
    lines = [(player, run) for player in range(40) for run in range(5)]
    fact = [
        {
            "player_id": n,
            "team_id": 1,
            "run_date": week(run),
            "pts": (300 + 9 * n) * (run + 1),
        }
        for n, run in lines
    ]
    fact = read_table(
        spark, write_tables(tmp_path / "input", fact_player_stats=fact), FACT
    )

    def compute_max_error(limits: PlayerLimits) -> float:
        forecast = forecast_points(warehouse.table("model"), fact, limits).toPandas()
        return (forecast.predicted_points / forecast.actual_points - 1).abs().max()

    # The ridge penalty causes an error of a few percent even when each player's weekly gain is constant.
    assert (
        compute_max_error(PlayerLimits()) == 1
        and compute_max_error(PlayerLimits(most_weekly_points=math.inf)) < 0.03
    )


def test_forecast_has_no_leakage_from_last_run(spark, warehouse, awkward):
    points = relation(awkward, "weekly_lines").pivot(
        index=KEY, columns="run_date", values="pts"
    )
    original = next_run_points_forecast(spark, awkward)
    result = original.toPandas().set_index(KEY)
    assert (
        result.actual_points.to_dict()
        == (points[RUN_DATES[-1]] - points[RUN_DATES[-2]]).dropna().to_dict()
    )
    assert result.predicted_points.between(0, 1e6).all()
    offset = (col("run_date") == RUN_DATES[-1]).cast("int") * 9
    perturbed = read_table(spark, awkward, FACT).withColumns(
        {name: col(name) + offset for name in ("pts", "mins")}
    )
    retrained = forecast_points(warehouse.table("model"), perturbed)
    assert_same_rows(
        *(df.drop("actual_points").toArrow() for df in (original, retrained))
    )


def test_dropout_risk_ranks_dropouts_above_retained_players(spark, season):
    result = player_dropout_risk(spark, season).toPandas()
    dropout_scores = result.risk[result.dropped].to_numpy()
    retained_scores = result.risk[~result.dropped].to_numpy()
    assert min(len(dropout_scores), len(retained_scores)) >= 50
    assert np.greater.outer(dropout_scores, retained_scores).mean() >= 0.62


def test_dropout_risk_has_no_leakage_from_later_runs(spark, warehouse, awkward):
    rows = relation(awkward, "finite_fact").dropna(subset="player_id")
    present = set(zip(rows.run_date, rows.player_id))
    next_run = dict(zip(RUN_DATES[-4:], RUN_DATES[-3:]))
    risks = player_dropout_risk(spark, awkward)
    expected = [
        (run, player, (next_run[run], player) not in present)
        for run, player in present
        if run in next_run
    ]
    assert tuples(risks.drop("risk")) == sorted(expected)
    assert risks.where("risk BETWEEN 0 AND 1").count() == len(expected)
    row_filter = (col("run_date") <= RUN_DATES[-4]) | (col("player_id") % 2 == 0)
    fact, players = (
        read_table(spark, awkward, name).where(row_filter) for name in (FACT, PLAYERS)
    )
    retrained = predict_dropout_risks(warehouse.table("model"), fact, players)
    assert_same_rows(
        *(
            df.where(col("run_date") == RUN_DATES[-4]).drop("dropped").toArrow()
            for df in (risks, retrained)
        )
    )


def test_models_return_defaults_without_training_data(spark, tmp_path):
    fact = [
        {
            "player_id": 1,
            "team_id": 1,
            "run_date": week(n),
            "pts": 9 * n,
            "mins": 9,
            "w_pct": 1,
        }
        for n in (0, 1)
    ]
    data_dir = write_tables(tmp_path, fact_player_stats=fact)
    assert tuples(next_run_points_forecast(spark, data_dir)) == [(1, 1, 9.0, 0.0)]
    assert tuples(player_dropout_risk(spark, data_dir)) == [(week(0), 1, False, 0.5)]
    assert tuples(team_win_model(spark, data_dir)) == [(1, 1, 1.0, 0.5)]
