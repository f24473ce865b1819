"""Helpers for document loading, word splitting, keys and labels, using only built-in Spark functions."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from statmart.operators.joins import lookup_join
from statmart.operators.rows import ensure_parallelism
from statmart.sources.scratch import materialize
from statmart.sources.tables import table_scan


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return ensure_parallelism(table_scan(spark, data_dir, "documents"), "doc_id")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a public vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Java's `\\S` matches every other character."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def document_key() -> Column:
    """Build the `document` struct, a composite join and sort key that handles null and duplicate ids.

    Rows share a key only if they have the same id and text.
    """
    fields = (
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("version"),
    )
    return struct(*fields).alias("document")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each row of `docs` into a `row` struct and join it to the materialized decisions on `document`.

    Operators emit decisions only for the documents they change, so the texts are not shuffled if `decisions` is small.
    """
    return lookup_join(
        docs.select(struct("*").alias("row"), document_key()),
        decisions,
        ["document"],
        how,
    )


def sample_labels(labels: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id` and a 0/1 `label`.

    Rows with a null id or label are dropped. Conflicting labels for a document resolve to 1.
    """
    non_null = labels.dropna(subset=["doc_id", label_col])
    deduplicated = non_null.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
    return materialize(
        deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
