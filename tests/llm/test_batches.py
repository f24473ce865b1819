"""Tests for the batching helpers that limit memory usage in Python tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat

from statmart.llm.batches import (
    MAX_BATCH_BYTES,
    index_words,
    map_slices,
    slice_by_weight,
    sum_over_rows,
)


def test_slice_exceeds_weight_limit_by_at_most_its_last_item():
    weights = np.array([0, 4, 4, 4, 100, 0, 1, 1])
    chunks = [weights[span].tolist() for span in slice_by_weight(weights, 10)]
    assert chunks == [[0, 4, 4, 4], [100], [0, 1, 1]] and not list(
        slice_by_weight(weights[:0], 10)
    )


def test_words_do_not_cross_document_boundaries():
    words = index_words(
        pa.array(["skipped", "ab", "", "ab  c", " "])[1:], np.arange(256) != ord(" ")
    )
    assert words.distinct.take(words.places).to_pylist() == [b"ab", b"ab", b"c"]
    assert words.bounds.tolist() == [0, 1, 1, 3, 3]


def test_udf_batch_size_is_bounded(spark):
    texts_df = spark.range(200, numPartitions=1).select(
        repeat(col("id").cast("string"), 50_000).alias("text")
    )
    batch_bytes = map_slices(
        lambda batch: pa.array([batch.nbytes] * len(batch)),
        col("text"),
        "bigint",
        1 << 40,
    )
    assert (
        texts_df.select(batch_bytes.alias("size")).agg(F.max("size")).first()[0]
        < 1.1 * MAX_BATCH_BYTES
    )


def test_sum_over_rows_merges_partial_sums_from_all_tasks(spark):
    def accumulate(batch, sums):
        np.add.at(sums, (batch["id"].to_numpy() % 2, 1), 1)

    assert sum_over_rows(
        spark.range(9, numPartitions=12), (2, 2), accumulate
    ).tolist() == [[0, 5], [0, 4]]
