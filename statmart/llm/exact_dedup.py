"""Exact deduplication that exchanges compressed fingerprints so that only candidate duplicates' texts are shuffled.

Uses the single-shot Bloom filter of Sanders, Schlag and Müller ("Communication Efficient Algorithms for Fundamental
Big Data Problems", 2013). Each partition sends its sorted, Golomb-coded fingerprints to the tasks that own them, and
receives one bit per fingerprint indicating whether it also occurs in another partition. The exchange costs about
three bytes per document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    getbit,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from statmart.llm.corpus import read_documents, text_or_empty
from statmart.llm.golomb import golomb_decode, golomb_encode
from statmart.operators.joins import HotKeys, compute_skew_threshold, lookup_join
from statmart.sources.scratch import materialize, materialize_with_metrics

_FILTER_BITS_PER_FINGERPRINT = 128
_TEXTS_PER_TASK = 20_000

EXACT_DUPLICATES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM squeezed
WINDOW same AS (PARTITION BY text)
"""


def find_exact_duplicates(
    docs: DataFrame,
    extra_bits: int = 10,
    fingerprints_per_task: int = 2_000_000,
    max_filter_bytes: int = 512 << 20,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's binary SHA-256 `digest` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. Exactly
    one row per group is kept, even among identical rows: one with the smallest id, with null ids ordered last.

    About one in 2 ** `extra_bits` unique texts has a fingerprint collision. Each task holds at most roughly
    `fingerprints_per_task` fingerprints. Duplicate fingerprints are broadcast to the text scan as a bitmap of at most
    `max_filter_bytes`; a saturated bitmap only adds false positives, which the full-text comparison removes. A heavily
    duplicated text sends one fingerprint per partition, and is salted across tasks when joined to its group.
    """
    spark = docs.sparkSession
    text = _collapse_whitespace(text_or_empty())
    hashes, metrics = materialize_with_metrics(
        docs.select(xxhash64(text).alias("hash")), rows=count("*")
    )
    dropped_bits = max(64 - max(metrics["rows"].bit_length() + extra_bits, 1), 1)

    def to_fingerprint(full_hash: Column) -> Column:
        return shiftrightunsigned(full_hash, dropped_bits).alias("fingerprint")

    fingerprints = hashes.select(to_fingerprint(col("hash")))
    duplicate_fingerprints = _find_duplicate_fingerprints(
        fingerprints, metrics["rows"], fingerprints_per_task
    )
    texts = docs.select("doc_id", text.alias("text")).select(
        "*", to_fingerprint(xxhash64("text"))
    )
    flagged_docs = _flag_candidates(
        texts, duplicate_fingerprints, max_filter_bytes
    ).select(
        "doc_id",
        "fingerprint",
        monotonically_increasing_id().alias("serial"),
        unhex(sha2("text", 256)).alias("digest"),
        when(col("suspect"), col("text")).alias("text"),
    )
    flagged_docs, metrics = materialize_with_metrics(
        flagged_docs, suspects=count("text")
    )
    skew_threshold = min(
        compute_skew_threshold(spark, metrics["suspects"]), _TEXTS_PER_TASK
    )
    unique_docs = flagged_docs.filter(isnull("text")).select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
        "digest",
    )
    return unique_docs.unionByName(
        _verify_candidates(flagged_docs.filter(isnotnull("text")), skew_threshold)
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size and the SHA-256 of its whitespace-collapsed text."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _collapse_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space. The pattern skips single spaces, which are common and need no change."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, n_rows: int, per_task: int
) -> DataFrame:
    """Run the exchange and return each partition's fingerprints that occur more than once in the corpus."""
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    owners = max(
        min(shuffle_partitions, math.isqrt(n_rows) + 1), math.ceil(n_rows / per_task)
    )
    encode_messages = partial(
        _encode_fingerprint_messages, owners=owners, per_task=per_task
    )
    messages = fingerprints.mapInArrow(
        encode_messages, "owner int, code binary, repeated_here binary"
    )
    messages = materialize(
        messages.withColumn("message", monotonically_increasing_id())
    )
    by_owner = (
        messages.drop("repeated_here")
        .repartitionById(owners, col("owner"))
        .groupBy("owner")
    )
    replies = materialize(
        by_owner.applyInArrow(
            _build_duplicate_replies, "message bigint, repeated_elsewhere binary"
        )
    )
    messages_with_replies = lookup_join(messages, replies, ["message"], "inner")
    return messages_with_replies.mapInArrow(
        partial(_decode_duplicate_replies, owners=owners), "fingerprint bigint"
    )


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], owners: int, per_task: int
) -> Iterator[pa.RecordBatch]:
    """Encode fingerprints as messages per owner. The owner is `fingerprint % owners`, so only the quotient is sent."""
    for block in _iter_blocks(batches, per_task):
        distinct, counts = np.unique(block, return_counts=True)
        quotients, remainders = np.divmod(distinct, owners)
        owner_order = np.argsort(remainders, kind="stable")
        owner_ids, group_starts = np.unique(remainders[owner_order], return_index=True)
        indices_by_owner = np.split(owner_order, group_starts[1:])
        yield pa.record_batch(
            {
                "owner": owner_ids.astype(np.int32),
                "code": [
                    golomb_encode(quotients[indices]) for indices in indices_by_owner
                ],
                "repeated_here": [
                    np.packbits(counts[indices] > 1).tobytes()
                    for indices in indices_by_owner
                ],
            }
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        n_buffered += batch.num_rows
        if n_buffered >= block_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _build_duplicate_replies(inbox: pa.Table) -> pa.Table:
    decoded = [golomb_decode(encoded) for encoded in inbox["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        np.cumsum([len(values) for values in decoded[:-1]], dtype=np.int64),
    )
    bitmaps = [np.packbits(mask).tobytes() for mask in duplicate_masks]
    return pa.table({"message": inbox["message"], "repeated_elsewhere": bitmaps})


def _decode_duplicate_replies(
    batches: Iterator[pa.RecordBatch], owners: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        duplicates = [np.empty(0, np.int64)]
        for message in batch.to_pylist():
            fingerprints = golomb_decode(message["code"]) * owners + message["owner"]
            local, remote = (
                np.frombuffer(message[f"repeated_{scope}"], np.uint8)
                for scope in ("here", "elsewhere")
            )
            duplicates.append(
                fingerprints[np.flatnonzero(np.unpackbits(local | remote))]
            )
        yield pa.record_batch({"fingerprint": np.concatenate(duplicates)})


def _flag_candidates(
    texts: DataFrame, duplicate_fingerprints: DataFrame, max_bytes: int
) -> DataFrame:
    """Flag all duplicate fingerprints, plus a few false positives, as `suspect`. The texts are never shuffled."""
    duplicate_fingerprints, metrics = materialize_with_metrics(
        duplicate_fingerprints, rows=count("*")
    )
    bit = (
        col("fingerprint")
        % min(_FILTER_BITS_PER_FINGERPRINT * (metrics["rows"] + 1), 8 * max_bytes)
        + 1
    )
    bucket = bitmap_bucket_number(bit)
    bit_position = bitmap_bit_position(bit).cast("int")
    buckets = (
        duplicate_fingerprints.withColumn("page", bucket)
        .repartition("page")
        .groupBy("page")
    )
    buckets = buckets.agg(bitmap_construct_agg(bit_position).alias("bits"))
    byte = conv(
        F.hex(substring("bits", shiftright(bit_position, 3) + 1, 1)), 16, 10
    ).cast("int")
    joined = texts.withColumn("page", bucket).join(broadcast(buckets), "page", "left")
    return joined.withColumn("suspect", getbit(byte, bit_position % 8) == 1)


def _verify_candidates(candidates: DataFrame, per_task: int) -> DataFrame:
    """Group candidate duplicates by their full text to rule out false positives."""
    groups = candidates.groupBy("fingerprint", "text").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "serial")).alias("keeper"),
        count("*").alias("group_size"),
    )
    hot_keys = HotKeys.find(candidates, ["fingerprint"], per_task, split_by=["serial"])
    members = hot_keys.spread(candidates).join(
        hot_keys.copy(groups), [*hot_keys.columns, "text"]
    )
    return members.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
        "digest",
    )
