"""Tests for Golomb coding, and for exact deduplication against an in-memory reference implementation."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statmart.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    exact_duplicate_report,
    find_exact_duplicates,
)
from statmart.llm.golomb import golomb_decode, golomb_encode
from tests import brute_force
from tests.llm.support import collect_row_counts, make_documents_df, odd_rows
from tests.support import assert_same_rows


def expected_row_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for text, ids in brute_force.group_by_key(
        (re.sub(r"[ \t-\r]+", " ", row[1] or ""), row[0]) for row in rows
    ).items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).digest()
        counts.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return counts


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 9), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb_decode(golomb_encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_code_length_is_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb_encode(values)) / len(values) < 12 + 1.6


def test_handles_edge_cases(odd):
    assert collect_row_counts(find_exact_duplicates(odd)) == expected_row_counts(
        odd_rows()
    )


def test_saturated_filter_does_not_affect_results(odd):
    assert collect_row_counts(
        find_exact_duplicates(odd, max_filter_bytes=1)
    ) == expected_row_counts(odd_rows())


def test_handles_empty_input(empty):
    assert find_exact_duplicates(empty).count() == 0


@pytest.mark.parametrize(
    "spare_bits", [10, -6], ids=["rare collisions", "all fingerprints collide"]
)
def test_handles_skew_and_hash_collisions_without_broadcast(
    spark, nothing_broadcast, spare_bits
):
    rng = Random(1)
    texts = (
        ["a b"] * 100
        + ["a\tb", "a \n b", " a b", "a b ", "A b", "a\xa0b"]
        + [str(n % 150) for n in range(200)]
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_row_counts(
        find_exact_duplicates(
            make_documents_df(spark, rows), spare_bits, fingerprints_per_task=40
        )
    ) == expected_row_counts(rows)


def test_report_matches_reference_sql(spark, season, corpus_sql):
    assert_same_rows(
        exact_duplicate_report(spark, season).toArrow(),
        corpus_sql(EXACT_DUPLICATES_SQL),
    )
