"""Tests for source mixing: sampling exponent constraints and per-source token quotas."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, explode, lit

from statmart.llm.mixing import (
    MixingConfig,
    mix_sources,
    build_mixing_plan,
    mixing_report,
    compute_source_weights,
)
from tests.llm.support import collect_row_counts, make_documents_df, split_words

SIZES = np.array([10**13, 10**11, 10**11, 10**9])


def compute_mixing_weights(spark, config: MixingConfig) -> np.ndarray:
    totals_df = spark.range(1).select(
        explode(lit([*SIZES.tolist(), 0])).alias("source_tokens")
    )
    rows = (
        compute_source_weights(totals_df, config)
        .orderBy(desc("source_tokens"))
        .collect()
    )
    raw_weights = SIZES ** rows[0].exponent
    assert [row.weight for row in rows] == pytest.approx(
        raw_weights / raw_weights.sum()
    )
    return raw_weights / raw_weights.sum()


def test_exponent_meets_entropy_target(spark):
    weights = compute_mixing_weights(spark, MixingConfig(entropy=0.7, max_epochs=1e9))
    assert -weights @ np.log(weights) == pytest.approx(0.7 * np.log(4))


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    weights = compute_mixing_weights(
        spark, MixingConfig(entropy=0.7, max_epochs=3, budget=0.5)
    )
    assert 3 - 1e-6 < (weights * 0.5 * SIZES.sum() / SIZES).max() <= 3


@pytest.mark.parametrize(
    ("entropy", "expected"), [(0, SIZES / SIZES.sum()), (1, [0.25] * 4)]
)
def test_entropy_bounds_give_proportional_and_uniform_weights(spark, entropy, expected):
    assert compute_mixing_weights(
        spark, MixingConfig(entropy, max_epochs=1e9)
    ) == pytest.approx(expected, rel=1e-4)


@pytest.fixture
def skewed(spark):
    rng = Random(0)
    sources = ["big"] * 400 + ["small"] * 25 + [None] * 60
    return make_documents_df(
        spark,
        [
            (n, "w " * rng.randint(1, 30), None, source)
            for n, source in enumerate(sources)
        ],
    )


def test_plan_fills_source_quotas_in_contiguous_blocks(skewed, request):
    plan_df = build_mixing_plan(skewed, block_documents=8).withColumn(
        "document", col("document.doc_id")
    )
    plan_pdf = plan_df.toPandas().fillna({"source": ""}).sort_values("position")
    token_budget = sum(len(split_words(row.text)) for row in skewed.collect())
    for _, rows in plan_pdf.groupby("source"):
        assert abs(rows.n_tokens.sum() - rows.weight.max() * token_budget) <= 15.5
        assert (
            rows.epoch.is_monotonic_increasing
            and np.ptp(rows.document.value_counts()) <= 1
        )
        block_keys = list(zip(rows.epoch, rows.block))
        assert (
            sum(a != b for a, b in zip(block_keys, block_keys[1:]))
            == len(set(block_keys)) - 1
        )
    first_epoch, second_epoch = (
        list(plan_pdf.query(f"source == 'small' and epoch == {epoch}").document)
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(400, 425))

    request.getfixturevalue("nothing_broadcast")
    assert collect_row_counts(
        mix_sources(skewed.repartition(7), block_documents=8), "doc_id"
    ) == Counter(zip(plan_pdf.document))


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    upsampled_df = mix_sources(odd, MixingConfig(entropy=0, budget=2))
    assert collect_row_counts(upsampled_df) == Counter(
        tuple(row) for row in odd.collect() * 2 if split_words(row.text)
    )
    assert mix_sources(empty).collect() == []


def test_config_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixingConfig(max_epochs=2, budget=3)


def test_balanced_sources_are_sampled_exactly_once(spark, season, corpus_sql):
    doc_ids = corpus_sql("SELECT doc_id FROM documents")["doc_id"].to_pylist()
    assert collect_row_counts(
        mixing_report(spark, season), "doc_id", "epoch", "exponent"
    ) == Counter((n, 0, 1) for n in doc_ids)
