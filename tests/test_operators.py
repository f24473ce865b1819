"""Test the generic operators against brute-force results, mostly with hot keys salted and large groups split."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_set, spark_partition_id, when

from statmart.functions.numbers import round_half_up
from statmart.functions.times import job_timestamp, time_bucket
from statmart.operators.checks import (
    MIN_ZERO,
    NOT_NULL,
    RELATIONSHIP,
    UNIQUE,
    Check,
    build_check_report,
    with_freshness,
)
from statmart.operators.clustering import kmeans
from statmart.operators.effects import fit_crossed_effects
from statmart.operators.graphs import connected_components, pagerank
from statmart.operators.incremental import sync_columns, upsert
from statmart.operators.joins import BROADCAST_BYTES_SETTING, HotKeys, salted_join
from statmart.operators.neighbours import nearest_neighbours
from statmart.operators.ordered import OrderedGroups, exact_quantiles
from statmart.operators.regression import Moments
from statmart.operators.versions import scd2_snapshot
from statmart.quality.declared import ERROR_AFTER, WARN_AFTER
from statmart.sources import storage
from statmart.sources.scratch import materialize
from statmart.sources.storage import input_bytes
from tests import brute_force
from tests.support import timestamp_at, frame, tuples, week
from tests.support import settings as session_settings


def table(spark, rows, **schema):
    return frame(spark, schema, [dict(zip(schema, row)) for row in rows])


def make_vectors_df(spark, vectors):
    rows = [(n, *vector) for n, vector in enumerate(vectors)]
    df = table(spark, rows, id="bigint", x="double", y="double", z="double")
    return df.select("id", array("x", "y", "z").alias("vector"))


def test_rounded_means_match_decimal_arithmetic(spark):
    rng = Random(0)
    groups = [
        [Decimal(rng.randint(-999, 999)) / 1000 for _ in range(rng.choice([4, 20, 40]))]
        for _ in range(600)
    ]
    rows = [(n, float(value)) for n, group in enumerate(groups) for value in group]
    df = table(spark, rows, n="int", value="double")
    expected = [
        float((100 * sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group in groups
    ]
    assert tuples(df.groupBy("n").agg(round_half_up(100 * avg("value")))) == list(
        enumerate(expected)
    )


def test_time_buckets_have_microsecond_precision(spark):
    timestamps = [
        timestamp_at(week(21), hours=2, microseconds=offset)
        for offset in (-1, 0, 299_999_999, 300_000_000)
    ]
    first, *others = (
        spark.range(1)
        .select(*(time_bucket(job_timestamp(ts), 300) for ts in timestamps))
        .first()
    )
    assert others == [first + 1, first + 1, first + 2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    keys = [1] * 60 + [None] * 30 + [9] * 20 + [2, 3]
    left = table(spark, [(key, n % 25) for n, key in enumerate(keys)], k="int", a="int")
    right = table(spark, [(1, 1), (1, 2), (2, 3), (None, 4), (4, 5)], k="int", b="int")
    assert tuples(salted_join(left, right, ["k"], how)) == tuples(
        left.join(right, "k", how)
    )


def test_only_hot_keys_are_salted(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    left = spark.range(30_000).withColumn("k", key)
    right = spark.range(-1, 100).toDF("k")
    hot_keys = HotKeys.find(left, ["k"], limit=1_000, split_by=["id"])
    assert (
        hot_keys.spread(left)
        .groupBy(*hot_keys.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_300
    )
    assert hot_keys.copy(right).filter("k >= 0").count() == 100


def test_hot_key_detection_does_not_open_files_outside_spark(
    spark, tmp_path, monkeypatch
):
    spark.range(300).selectExpr("least(id, 100) AS k").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    locate = storage._locate
    paths = []
    monkeypatch.setattr(
        storage,
        "_locate",
        lambda session, path: paths.append(str(path)) or locate(session, path),
    )
    assert HotKeys.find(df, ["k"], limit=1_000).pieces is None
    assert HotKeys.find(df.filter("false"), ["k"]).pieces is None
    assert HotKeys.find(df, ["k"], limit=50).pieces.collect() == [(100, 4)]
    assert not [path for path in paths if path.endswith(".parquet")]


def test_salting_distributes_exact_duplicates(spark):
    duplicates = spark.range(40_000, numPartitions=40).selectExpr(
        "1 AS k", "'same' AS v"
    )
    hot_keys = HotKeys.find(duplicates, ["k"], limit=1_000)
    assert (
        hot_keys.spread(duplicates)
        .groupBy(*hot_keys.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 5_000
    )


def test_hot_key_in_single_small_file_is_salted(spark):
    skewed_df = materialize(
        spark.range(3_000_000, numPartitions=1).selectExpr("1 AS k")
    )
    hot_keys = HotKeys.find(skewed_df, ["k"])
    assert input_bytes(skewed_df) < 100_000
    assert (
        hot_keys.spread(skewed_df)
        .groupBy(*hot_keys.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 250_000
    )


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_thousands_of_hot_keys_are_all_salted(spark, broadcast_bytes):
    df = spark.range(240_000).selectExpr("id", "if(id % 4 = 0, NULL, id % 4000) AS k")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        hot_keys = HotKeys.find(df, ["k"], limit=10, split_by=["id"])
        bucket_counts = hot_keys.spread(df).groupBy(*hot_keys.columns).count()
        total_rows, max_bucket_size = bucket_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert (hot_keys.pieces.count(), total_rows) == (
        3_001,
        240_000,
    ) and max_bucket_size < 30


def test_attach_matches_left_joins_with_skew_on_either_side(spark, as_if_large):
    df = table(
        spark,
        [(key, n) for n, key in enumerate([1] * 30 + [None] * 9 + [9] * 9 + [2, 3])],
        k="int",
        a="int",
    )
    dim_b = table(
        spark,
        [(1, 0)] * 20 + [(2, n) for n in range(20)] + [(None, 1)] * 9 + [(3, 1)],
        k="int",
        b="int",
    )
    dim_c = table(
        spark, [(1, 1), (1, 2)] + [(3, 7)] * 30 + [(4, 4)] * 9, k="int", c="int"
    )
    joined = HotKeys.find(df, ["k"]).attach(df, dim_b, dim_c, may_repeat=True)
    assert tuples(joined) == tuples(
        df.join(dim_b, "k", "left").join(dim_c, "k", "left")
    )


def test_running_totals_and_lead_values_span_partitions(spark, as_if_large):
    rows = [
        (group, n, n % 7)
        for n, group in enumerate([None] * 5 + [1] * 200 + [2, 3, 3] + [None] * 70)
    ]
    ordered = OrderedGroups.of(
        table(spark, rows, g="int", n="int", w="int"), ["g"], ["n"]
    )
    result = ordered.with_next("next", ["n"]).with_running_totals(total=col("w")).rows
    expected = []
    for group_rows in brute_force.group_by_key(
        (group, (n, w)) for group, n, w in rows
    ).values():
        row_ids, weights = zip(*group_rows)
        expected += zip(row_ids, [*row_ids[1:], None], accumulate(weights))
    assert tuples(result, "n", "next.n", "total") == sorted(expected)
    row_partitions = tuples(result.select("g", "total", spark_partition_id()))
    assert (
        len({partition_id for group, _, partition_id in row_partitions if group == 1})
        > 1
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in row_partitions).values())
        < len(rows) / 2
    )


def test_quantiles_are_exact(spark, as_if_large):
    rng = np.random.default_rng(0)
    groups = {
        None: rng.normal(size=20_001),
        1: np.concatenate([rng.exponential(size=6_000), np.full(3_000, 0.5)]),
        2: np.repeat([0.0, 1.0], 1_500),
        3: np.sort(rng.standard_cauchy(size=2_000)),
        4: rng.normal(size=1_999),
        5: np.array([1.0, 4.0]),
        6: np.array([7.0]),
    }
    probabilities = {
        "least": 0,
        "p25": 0.25,
        "median": 0.5,
        "close_by": 0.501,
        "p999": 0.999,
        "greatest": 1,
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    result = exact_quantiles(
        table(spark, rows, g="int", x="double").repartition(7),
        ["g"],
        "x",
        probabilities,
    )
    assert {row[0]: list(row[1:]) for row in result.collect()} == {
        group: pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-11
        )
        for group, values in groups.items()
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    path_edges = list(pairwise(rng.sample(range(150), 150)))
    star_edges = [(2**63 - 1, leaf) for leaf in range(1_000, 1_200)]
    random_edges = [
        (rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *random_edges[:9], (5_000, 5_000)]
    result = connected_components(table(spark, edges, node="bigint", other="bigint"))
    assert tuples(result) == brute_force.components(edges)


def test_pagerank_with_hub_cycle_and_dangling_nodes(spark, as_if_large):
    nodes = list(range(30))
    edges = (
        [(0, n) for n in range(1, 20)]
        + [(n, 0) for n in range(1, 12)]
        + [(3, 0), (20, 21), (21, 20), (22, 20)]
    )
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]
    edges_df = table(
        spark, weighted_edges, node="bigint", target="bigint", weight="bigint"
    )
    result = pagerank(spark.range(30).toDF("node"), edges_df, damping=0.6)
    assert [score for _, score in tuples(result)] == pytest.approx(
        brute_force.pagerank(nodes, edges, 0.6), rel=1e-3
    )


def test_crossed_effects_match_closed_form_ridge_solution(spark, as_if_large):
    rng = Random(0)
    pairs = {(rng.randrange(40), rng.randrange(6)) for _ in range(80)} | {
        (40, group) for group in range(6)
    }
    rows = [
        (*pair, rng.choice([1.0, 300.0, 1e5]), rng.gauss(pair[1] / 5, 1))
        for pair in sorted(pairs)
    ]
    design = np.array(
        [np.eye(47)[member] + np.eye(47)[41 + group] for member, group, _, _ in rows]
    )
    weights, values = np.array([row[2:] for row in rows]).T
    expected = np.linalg.solve(
        design.T * weights @ design + 200 * np.eye(47), design.T @ (weights * values)
    )
    schema = {
        "member": "bigint",
        "group": "bigint",
        "weight": "double",
        "value": "double",
    }
    members, groups = fit_crossed_effects(table(spark, rows, **schema), 200, 1e-6)
    member_ids = sorted({member for member, _ in pairs})
    assert [effect for _, _, effect in tuples(members)] == pytest.approx(
        expected[member_ids], abs=1e-6
    )
    assert [effect for _, _, effect in tuples(groups)] == pytest.approx(
        expected[41:], abs=1e-6
    )


def test_nearest_neighbours_are_exact_with_ties_duplicates_and_outliers(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 3, (150, 3))
    duplicates = np.full((200, 3), 0.5)
    outliers = [[90, 0, 0], [-40, 70, 1]]
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(250, 3)), lattice, duplicates, outliers])
    )
    actual = tuples(
        nearest_neighbours(
            make_vectors_df(spark, vectors), dimensions=3, k=5, cell_size=16
        )
    )
    expected = brute_force.nearest(np.arange(len(vectors)), vectors, 5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    result = nearest_neighbours(
        make_vectors_df(spark, [(0, 0, 0), (3, 4, 0)]), dimensions=3, k=5
    )
    assert tuples(result) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]


@pytest.mark.parametrize(
    ("vectors", "groups"),
    [
        ([(0.1, 0.7, 0.3)] * 9, 1),
        ([(0.1, 0, 0)] * 7 + [(0.3, 1, 0)] * 3, 2),
        ([(0, 0, 0), (1, 0, 0), (0, 1, 0)] * 20_000 + [(0, 0, 0.01)], 4),
    ],
    ids=["one spot", "two spots", "a lone spot among thousands"],
)
def test_kmeans_finds_one_cluster_per_distinct_point(spark, vectors, groups):
    assignments, centroids = kmeans(make_vectors_df(spark, vectors), ["id"], 4)
    assert len(centroids) == groups
    clusters, max_distance = assignments.agg(
        collect_set("cluster"), F.max("distance")
    ).first()
    assert sorted(clusters) == list(range(groups)) and max_distance < 1e-9


def test_least_squares_from_merged_moments_with_large_offset(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    w = rng.uniform(1, 9, 200)
    y = 3 + x @ [2, -1] + rng.normal(size=200)
    df = table(
        spark,
        zip(x[:, 0] + 1e6, x[:, 1], y, w),
        a="double",
        b="double",
        y="double",
        w="double",
    )
    first_moments, other_moments = Moments.by_group(
        df, ["a", "b", "y"], col("w") > 3, col("w")
    ).values()
    design = np.column_stack([np.ones(200), x])
    intercept, a, b = np.linalg.solve(design.T * w @ design, design.T @ (w * y))
    model = (first_moments + other_moments).least_squares()
    assert model.weights == pytest.approx({"a": a, "b": b})
    assert model.intercept == pytest.approx(intercept - 1e6 * a)


@pytest.mark.parametrize("b", ["0.1D", "0.3D * a + 7"], ids=["constant", "collinear"])
def test_rank_deficient_fit_returns_none_without_ridge(spark, b):
    df = spark.range(50).selectExpr("sqrt(id) AS a", f"{b} AS b", "sin(id) AS y")
    moments = Moments.of(df, ["a", "b", "y"])
    assert moments.least_squares() is None
    assert moments.least_squares(ridge=1.0) is not None


def test_sync_columns_conforms_to_new_schema(spark):
    values = [2.9, -2.9, 2.0**63, -1e30, None]
    df = table(
        spark,
        [(n, x, "gone") for n, x in enumerate(values)],
        n="int",
        x="double",
        y="string",
    )
    synced = sync_columns(
        df, table(spark, [], n="int", added="date", x="bigint").schema
    )
    assert synced.dtypes == [("n", "int"), ("added", "date"), ("x", "bigint")]
    assert tuples(synced) == [
        (0, None, 2),
        (1, None, -2),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]


def test_each_check_type_counts_violations(spark):
    relations = {
        "child": table(
            spark,
            [(1, -1), (1, -1), (1, 0), (9, None), (9, 2), (None, 2), (None, 2)],
            k="int",
            x="int",
        ),
        "parent": table(spark, [(1,), (2,), (None,)], k="int"),
    }
    checks = [
        Check("child", "k", NOT_NULL),
        Check("child", "k", UNIQUE),
        Check("child", "k", RELATIONSHIP, "parent"),
        Check("child", "x", MIN_ZERO),
        Check("child", "x", NOT_NULL),
        Check("parent", "k", UNIQUE),
    ]
    report = build_check_report(relations, checks).collect()
    assert [(row.violations, row.status) for row in report] == [
        *[(2, "fail")] * 4,
        (1, "fail"),
        (0, "pass"),
    ]


def test_freshness_thresholds_are_inclusive(spark):
    times = [
        timestamp_at(week(1), days=-days, microseconds=-offset)
        for days in (3, 7)
        for offset in (0, 1)
    ]
    df = table(
        spark,
        enumerate([timestamp_at(week(1), seconds=1.5), *times, None]),
        n="int",
        stamp="timestamp_ntz",
    )
    result = tuples(
        with_freshness(
            df, "stamp", job_timestamp(timestamp_at(week(1))), WARN_AFTER, ERROR_AFTER
        )
    )
    assert [row[-1] for row in result] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]
    assert result[0][-2] == -1.5


def test_upsert_rejects_duplicate_source_keys(spark):
    source = table(spark, [(1, 1), (None, 2), (None, 3)], k="int", v="int")
    with pytest.raises(ValueError, match="several rows"):
        upsert(None, source, ["k"])
    assert upsert(source, source, ["k"], null_safe=False).count() == 5


small_or_null = st.none() | st.integers(0, 2)
keyed_rows = st.dictionaries(st.tuples(small_or_null, small_or_null), small_or_null)
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(stored=keyed_rows, arriving=keyed_rows)
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, arriving):
    target, source = (
        table(
            spark,
            [(*key, value) for key, value in rows.items()],
            a="int",
            b="int",
            v="int",
        )
        for rows in (stored, arriving)
    )
    upserted_twice = upsert(upsert(target, source, ["a", "b"]), source, ["a", "b"])
    assert Counter(tuples(upserted_twice)) == Counter(
        (*key, value) for key, value in (stored | arriving).items()
    )


@hypothesis_settings
@given(
    loads=st.dictionaries(
        st.tuples(st.integers(0, 1), st.integers(0, 5)), small_or_null
    ),
    cut=st.integers(0, 5),
)
def test_incremental_scd2_snapshot_matches_full_refresh(spark, loads, cut):
    rows = [(key, batch, value, batch) for (key, batch), value in loads.items()]
    source = table(spark, rows, k="int", batch="int", v="int", valid_from="int")
    earlier = scd2_snapshot(
        None, source.filter(col("batch") < cut), ["k"], "batch", ["v"]
    )
    later = scd2_snapshot(
        earlier.filter("valid_to IS NULL"),
        source.filter(col("batch") >= cut),
        ["k"],
        "batch",
        ["v"],
    )
    columns = ("k", "valid_from", "valid_to", "v")
    history = tuples(
        earlier.filter("valid_to IS NOT NULL").unionByName(later), *columns
    )
    assert history == tuples(
        scd2_snapshot(None, source, ["k"], "batch", ["v"]), *columns
    )
    for versions in brute_force.group_by_key(
        (row[0], row[1:]) for row in history
    ).values():
        assert all(
            old[1] == new[0] and old[2] != new[2] for old, new in pairwise(versions)
        )
        assert versions[-1][1] is None
