"""Arrow and NumPy helpers for processing text in size-bounded slices within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from statmart.llm.corpus import text_or_empty

MAX_BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size() -> None:
    """Cap the session's Arrow batch size at `MAX_BATCH_BYTES`, unless a limit is already configured.

    At Spark's default of 64 MiB, the JVM and Python copies of a batch use hundreds of MB of off-heap memory per task.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def sanitized_text() -> Column:
    """Return an Arrow-safe `text` column, with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty())


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total weight, excluding the last item, is at most `limit`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights, dtype=np.int64) - weights) // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_size(values: pa.Array, limit: int) -> Iterator[slice]:
    """Apply `slice_by_weight`, weighting strings by byte length and lists by element count."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_weight(length_func(values).to_numpy(), limit)


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str, limit: int
) -> Column:
    """Apply `func` to each `slice_by_size` slice of `column` in an Arrow UDF. The column must not contain nulls."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(batch, limit):
                yield func(batch[chunk])
            # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size()
    return apply(column)


def sum_over_rows(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Aggregate `df` into a fixed-shape array, calling `accumulate` to add each batch in place.

    Spark sums the per-task arrays element-wise, so the collected result doesn't grow with the number of tasks.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(batch, sums)
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"slot": nonzero_indices, "total": sums.flat[nonzero_indices]}
        )

    limit_arrow_batch_size()
    summed = (
        df.mapInArrow(compute_partial_sums, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[summed[0].to_numpy()] = summed[1].to_numpy()
    return totals


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to Arrow-style offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_strings`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class WordIndex(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    `distinct` is the vocabulary, `places` holds each token's vocabulary index, and `bounds` holds each text's offsets
    into `places`.
    """

    distinct: pa.Array
    places: np.ndarray
    bounds: np.ndarray


def index_words(texts: pa.Array, is_word_byte: np.ndarray) -> WordIndex:
    """Tokenise texts into runs of word bytes and dictionary-encode them, so each distinct word is processed once."""
    data, offsets = flatten_strings(texts)
    in_word = is_word_byte[data]
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[offsets] = True
    is_start = in_word & follows_boundary[:-1]
    word_bytes = data[in_word]
    words = unflatten_strings(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return WordIndex(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )
