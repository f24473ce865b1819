"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Texts are read once and never shuffled. Only distinct fingerprints are compared, so exact duplicates add no comparisons.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from statmart.llm.anchors import find_spanning_edges
from statmart.llm.batches import map_slices
from statmart.llm.corpus import (
    join_decisions,
    document_key,
    evaluate_once,
    read_documents,
    text_or_empty,
    split_words,
)
from statmart.operators.graphs import connected_components
from statmart.operators.joins import lookup_join, salted_join
from statmart.operators.rows import with_computed_once
from statmart.sources.scratch import materialize, materialize_with_metrics

_HASHES_PER_SLICE = 1 << 17
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_simhashes(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `document` key and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are `shingle_words`
    consecutive words, ASCII-lowercased and joined by spaces; duplicates are counted. A shorter text forms a single
    shingle, and a text without words has fingerprint 0.
    """
    text = text_or_empty()
    is_ascii = octet_length(text) == char_length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, start + offset) for offset in range(shingle_words))
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_at)).otherwise(array())

    fingerprint = map_slices(_majority_bits, col("hashes"), "bigint", _HASHES_PER_SLICE)
    hashed = with_computed_once(
        docs.select(document_key(), "text"),
        hashes=evaluate_once(split_words(lowercased), hash_shingles),
    )
    return hashed.select("document", fingerprint.alias("fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept` per input row.

    Fingerprints within Hamming distance `max_distance` are linked. Each group is a connected component, identified by
    its smallest `doc_id`, or null if it has none. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. Exactly one row with that id is kept per group, even if the input has duplicate rows.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "document.doc_id",
        "fingerprint",
        col("keeper.document.doc_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the input rows that `find_near_duplicates` marks as `kept`, unchanged."""
    duplicates = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        "NOT kept"
    )
    duplicates = duplicates.select(
        "document", (col("document") == col("keeper.document")).alias("repeats_keeper")
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates.distinct(), repeats=count_if("repeats_keeper")
    )
    deduplicated = join_decisions(docs, duplicates, "left_anti")
    if metrics["repeats"]:
        canonical_copies = join_decisions(
            docs, duplicates.filter("repeats_keeper"), "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each text's hashes. Eight byte histograms are cheaper than 64 bit counts."""
    sizes = pc.list_value_length(hashes).to_numpy().astype(np.int64)
    byte_lanes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    bin_offsets = np.repeat(256 * np.arange(len(sizes)), sizes)
    bit_counts = [
        np.bincount(bin_offsets + lane, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for lane in byte_lanes
    ]
    bits = 2 * np.hstack(bit_counts) > sizes[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view(np.int64))


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhashes = materialize(
        compute_simhashes(docs, shingle_words).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    distinct_fingerprints = materialize(
        simhashes.groupBy("fingerprint").agg(
            F.min(struct("document", "serial")).alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    components = components.select(col("node").alias("fingerprint"), "component")
    members = distinct_fingerprints.join(components, "fingerprint", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n").alias("group_size")
    )
    group_lookup = salted_join(members, groups, ["component"], split_by=["fingerprint"])
    group_lookup = materialize(
        group_lookup.select("fingerprint", "keeper", "group_size")
    )
    return lookup_join(simhashes, group_lookup, ["fingerprint"]).withColumns(
        {
            "kept": coalesce(col("serial") == col("keeper.serial"), lit(True)),
            "keeper": coalesce("keeper", struct("document", "serial")),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
