"""Link 64-bit fingerprints within a small Hamming distance by bucketing them on the codewords of a covering code.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014. The anchors
are the 2 ** 26 codewords of the length-31 Hamming code, which has covering radius 1: every 31-bit string is *indexed*
under one home anchor at most one bit away. A string also *probes* the anchors within the covering radius plus the
threshold, which include the home anchors of all its near neighbours.

Covering all 64 bits at a threshold of 4 would take 130,000 anchors per fingerprint, so each half is covered separately:
fingerprints within 4 bits are within 2 in the first half or within 1 in the second, which takes 156 + 16 anchors. Each
pair only needs one comparison, so a fingerprint skips anchors numerically below its home anchor, half on average.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode_outer,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    split,
    xxhash64,
)

from statmart.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_weight,
)
from statmart.operators.joins import HotKeys, get_max_rows_per_key
from statmart.operators.rows import union_batches

COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 7

_BIT_POSITIONS = range(1, 32)
_CHECK_BITS = 5
_INDEXED_ROWS_PER_CELL = 2_000
_COMPARISONS_PER_BATCH = 1 << 19


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`node`, `other`) between distinct `fingerprint` values that span each near-duplicate cluster.

    The edges have the same connected components as the graph of all pairs within `max_distance`. Those pairs are never
    materialised in full: each task emits a spanning forest of its matches, at most one edge per row. Skewed anchors are
    salted into a grid of cells, so that every split of the index side is compared with every split of the probe side.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_HAMMING_DISTANCE} bits")
    thresholds = [
        limit for limit in (max_distance // 2, (max_distance - 1) // 2) if limit >= 0
    ]
    halves = [
        _with_nearest_codeword(fingerprints, half_index)
        for half_index in range(len(thresholds))
    ]
    indexed = union_batches(
        half.select(col("home").alias("anchor"), "fingerprint") for half in halves
    )
    probes = union_batches(
        _generate_probes(half, COVERING_RADIUS + limit)
        for half, limit in zip(halves, thresholds)
    )

    max_indexed_rows = min(
        _INDEXED_ROWS_PER_CELL, get_max_rows_per_key(fingerprints.sparkSession)
    )
    hot_index_keys = HotKeys.find(
        indexed, ["anchor"], max_indexed_rows, ["fingerprint"]
    )
    hot_probe_keys = HotKeys.find(
        probes, ["anchor"], split_by=["fingerprint"]
    ).with_salt_named("_visitor_salt")
    salt_cols = [*hot_index_keys.columns[1:], *hot_probe_keys.columns[1:]]
    # Hash collisions between cells only cause redundant comparisons.
    cell = (xxhash64("anchor", *salt_cols) if salt_cols else col("anchor")).alias(
        "cell"
    )
    sides = hot_probe_keys.copy(hot_index_keys.spread(indexed)), hot_index_keys.copy(
        hot_probe_keys.spread(probes)
    )
    rows = union_batches(
        side.select(cell, lit(n).alias("visiting"), "fingerprint")
        for n, side in enumerate(sides)
    )
    partitioned = rows.repartition("cell").sortWithinPartitions("cell", "visiting")
    return partitioned.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance),
        "node bigint, other bigint",
    )


def _with_nearest_codeword(fingerprints: DataFrame, half_index: int) -> DataFrame:
    """Decode one half of each fingerprint to its nearest Hamming codeword.

    Returns `fingerprint`, `bits` (31 bits tagged with the half's index), `syndrome` (the position of the error bit)
    and `home` (the nearest codeword).
    """
    bits = (
        shiftrightunsigned("fingerprint", 32 * half_index)
        .bitwiseAND((1 << 31) - 1)
        .bitwiseOR(half_index << 31)
    )

    def compute_parity(check_bit: int) -> Column:
        parity_mask = sum(
            1 << (position - 1)
            for position in _BIT_POSITIONS
            if position >> check_bit & 1
        )
        return shiftleft(bit_count(bits.bitwiseAND(parity_mask)) % 2, check_bit)

    syndrome = sum(map(compute_parity, range(_CHECK_BITS)))
    rows = fingerprints.select(
        "fingerprint", bits.alias("bits"), syndrome.alias("syndrome")
    )
    return rows.withColumn(
        "home", expr("bits ^ shiftright(shiftleft(1L, syndrome), 1)")
    )


def _generate_probes(half: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into the anchors within `radius` bits, skipping those below its home anchor.

    Flipping a set of bits yields a codeword if and only if the XOR of their positions equals the syndrome.
    """
    flip_masks: list[list[str]] = [[] for _ in range(1 << _CHECK_BITS)]
    for n_flips in range(radius + 1):
        for positions in combinations(_BIT_POSITIONS, n_flips):
            flip_masks[reduce(xor, positions, 0)].append(
                str(sum(1 << (position - 1) for position in positions))
            )
    masks_by_syndrome = array(
        *(
            split(lit(" ".join(masks)), " ").cast("array<bigint>")
            for masks in flip_masks
        )
    )
    exploded = half.select(
        "*", explode_outer(masks_by_syndrome[col("syndrome")]).alias("flip")
    )
    probes = exploded.withColumn("anchor", expr("bits ^ flip"))
    return probes.filter("anchor >= home").select("anchor", "fingerprint")


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probes with the indexed rows in the same cell, and yield spanning edges for the matches.

    Input must be sorted by cell, indexed rows first. Only the last cell's indexed rows carry over between batches.
    """
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        cells, is_probe, values = rows
        indexed_rows = np.flatnonzero(is_probe == 0)
        probe_rows = np.flatnonzero(is_probe)
        cell_starts = np.searchsorted(cells[indexed_rows], cells[probe_rows], "left")
        n_candidates = (
            np.searchsorted(cells[indexed_rows], cells[probe_rows], "right")
            - cell_starts
        )
        roots = np.arange(len(values))
        for chunk in slice_by_weight(n_candidates, _COMPARISONS_PER_BATCH):
            offsets = lengths_to_offsets(n_candidates[chunk])
            parent_indices = offsets_to_parent_indices(offsets)
            probes = probe_rows[chunk][parent_indices]
            candidates = indexed_rows[
                (cell_starts[chunk] - offsets[:-1])[parent_indices]
                + np.arange(offsets[-1])
            ]
            is_match = (
                np.bitwise_count((values[probes] ^ values[candidates]).view(np.uint64))
                <= max_distance
            )
            roots = _union_roots(roots, probes[is_match], candidates[is_match])
        edges = np.unique(
            np.stack([values, values[roots]])[:, values != values[roots]], axis=1
        )
        if edges.size:
            yield pa.record_batch({"node": edges[0], "other": edges[1]})
        carryover = rows[:, indexed_rows[cells[indexed_rows] == cells[-1]]]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the pairs using union-find with path compression, and return each row's root (its set's lowest index)."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
