"""Tests for SimHash and the anchor search, checked against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from statmart.llm.anchors import find_spanning_edges
from statmart.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_report,
    find_near_duplicates,
)
from tests import brute_force
from tests.llm.support import collect_row_counts, odd_rows, split_words
from tests.support import settings, tuples


def simhash(text: str | None) -> int:
    tokens = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_fingerprints(rng: Random, max_distance: int) -> list[int]:
    """Generate fingerprint pairs at Hamming distances max_distance and max_distance + 1, plus a dense cluster.

    The pairs cover every split of the distance between the low and high 32 bits.
    """

    def sample_bit_mask(n_bits: int, start: int, stop: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(start, stop), n_bits))

    fingerprints = {0, 1 << 63, 1 << 31, 2**64 - 1}
    cluster_centre = rng.getrandbits(64)
    for distance in (max_distance, max_distance + 1):
        for n_low_bits in [*range(distance + 1)] * 25:
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base
                ^ sample_bit_mask(n_low_bits, 0, 32)
                ^ sample_bit_mask(distance - n_low_bits, 32, 64),
            }
    return sorted(
        map(
            signed,
            fingerprints
            | {
                cluster_centre ^ sample_bit_mask(rng.randint(1, 6), 20, 64)
                for _ in range(150)
            },
        )
    )


def assert_same_components(spark, max_distance: int) -> None:
    fingerprints = generate_fingerprints(Random(max_distance), max_distance)
    edges = tuples(
        find_spanning_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), max_distance
        )
    )
    assert brute_force.components(edges) == brute_force.components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_anchor_search_preserves_connected_components(spark, max_distance):
    assert_same_components(spark, max_distance)


def test_skewed_anchors_can_be_split_and_span_arrow_batches(spark, as_if_large):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        assert_same_components(spark, 4)


def test_handles_edge_case_rows_without_broadcast(odd, nothing_broadcast):
    rows = find_near_duplicates(odd).collect()
    expected = Counter((row[0], signed(simhash(row[1]))) for row in odd_rows())
    assert Counter((row.doc_id, row.fingerprint) for row in rows) == expected
    representatives = Counter(
        (row.doc_id, row.component_id, row.group_size) for row in rows if row.kept
    )
    assert representatives == Counter(
        [(1, 1, 3), (-5, -5, 4), *((n, n, 1) for n in (1, None, 4, 6, 2**63 - 1))]
    )


def test_retains_one_unmodified_row_per_duplicate_group(odd):
    rows = odd.collect()
    assert collect_row_counts(drop_near_duplicates(odd)) == Counter(
        tuple(rows[n]) for n in (0, 2, 4, 5, 8, 9, 10)
    )


def test_handles_empty_input(empty):
    assert drop_near_duplicates(empty).collect() == []


def test_report_matches_brute_force(spark, season, corpus_sql):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in corpus_sql("FROM documents").to_pylist()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = {
        node: component for node, component, _ in brute_force.components(edges)
    }
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    )
    assert (
        tuples(
            near_duplicate_report(spark, season),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
