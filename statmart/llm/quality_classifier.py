"""A quality classifier co-trained on two views of a document: its text content and its page metadata.

Each text is read once and encoded as a 133-byte feature vector. All training and scoring uses that narrow table.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    char_length,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    size,
    sqrt,
    struct,
)

from statmart.llm.batches import (
    flatten_strings,
    index_words,
    map_slices,
    offsets_to_parent_indices,
    sanitized_text,
)
from statmart.llm.corpus import in_fold, sample_labels, read_documents, split_words
from statmart.llm.cotraining import CoTrainedModel, LabelledExamples, Views, co_train
from statmart.operators.joins import lookup_join
from statmart.operators.rows import with_computed_once
from statmart.sources.scratch import materialize
from statmart.sources.tables import table_scan

_SLICE_BYTES = 1 << 20
_WORD_BUCKETS = 64
_TAG_SLOTS = 48
_CALIBRATION_ONE_IN = 4

# Byte classes, numbered from 1. Class 0 covers the rest, including lowercase letters and non-ASCII bytes.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)
_N_CONTENT_FEATURES = _N_BYTE_CLASSES**2 + _WORD_BUCKETS + 5
_N_NUMERIC_PAGE_FEATURES = 9


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Extract one row of metadata features per id from crawled pages (`doc_id`, `url`, `html`).

    `tags` holds hashed categorical features and `figures` holds numeric features in [0, 1]. They describe the URL,
    title and markup, not the body text. If a document has several pages, the one whose (`tags`, `figures`) sorts first
    is kept. Pages with a null id are dropped; a null URL or HTML is treated as empty.
    """
    url = coalesce("url", lit(""))
    html = coalesce("html", lit(""))
    title = col("title")
    valid_pages = pages.where(isnotnull("doc_id")).select("doc_id", "url", "html")
    valid_pages = with_computed_once(
        valid_pages, title=regexp_extract(html, r"(?i)<title[^<>]*>([^<]*)", 1)
    )

    def sqrt_ratio(numerator: Column, denominator: Column) -> Column:
        return sqrt(least(numerator / greatest(denominator, lit(1)), lit(1.0)))

    def pattern_density(text: Column, pattern: str, scale: int = 1) -> Column:
        return sqrt_ratio(
            scale * regexp_count(text, lit(pattern)).cast("bigint"), char_length(text)
        )

    title_words = split_words(title)
    numeric_features = array(
        lit(1.0),
        *(
            pattern_density(title, pattern)
            for pattern in (r"\p{Lu}", "[!?]", r"[#$%&*|]", r"\d")
        ),
        sqrt_ratio(
            size(title_words) - size(array_distinct(title_words)), size(title_words)
        ),
        *(
            pattern_density(html, pattern, scale=20)
            for pattern in ("<p[ >]", "<a ", "&[a-z]+;")
        ),
    )
    tags = array(
        _hash_tag("scheme", regexp_extract(url, r"^(\w+):", 1)),
        _hash_tag("host", regexp_extract(url, r"//([^/?#]*)", 1)),
        _hash_tag("query", url.contains("?")),
    )
    metadata = struct(
        tags.alias("tags"), numeric_features.cast("array<float>").alias("figures")
    )
    return (
        valid_pages.groupBy("doc_id")
        .agg(F.min(metadata).alias("page"))
        .select("doc_id", "page.*")
    )


def build_quality_features(
    docs: DataFrame, pages: DataFrame | None = None
) -> DataFrame:
    """Materialize both feature views for every row, including duplicates: `doc_id`, `content`, `tags` and `figures`.

    The content view holds byte-class bigram frequencies, hashed word frequencies and repetition metrics; all are 0 for
    null or empty text. The metadata view holds the document's `source`, `lang` and log2 bucket of `n_chars`, with null
    as its own category, plus the features from `extract_page_metadata` if `pages` has a matching row.
    """
    tags = [
        _hash_tag("source", col("source")),
        _hash_tag("lang", col("lang")),
        _hash_tag("size", floor(log2("n_chars"))),
    ]
    content = map_slices(
        _extract_content_features, sanitized_text(), "binary", _SLICE_BYTES
    )
    features = docs.select(
        "doc_id", content.alias("content"), array(*tags).alias("own_tags")
    )
    if pages is None:
        pages = docs.select(
            "doc_id", lit("").alias("url"), lit("").alias("html")
        ).limit(0)
    features = lookup_join(
        features, materialize(extract_page_metadata(pages)), ["doc_id"], sized_by=docs
    )
    return materialize(
        features.select(
            "doc_id",
            "content",
            concat("own_tags", coalesce("tags", array())).alias("tags"),
            coalesce(
                "figures",
                array_repeat(lit(0.0).cast("float"), _N_NUMERIC_PAGE_FEATURES),
            ).alias("figures"),
        )
    )


def train_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    iterations: int = 3,
    confidence: float = 0.95,
) -> CoTrainedModel:
    """Co-train a model on the output of `build_quality_features`, using the binary `quality` column of `labels`.

    The model is fitted locally on a sample of at most `max_examples` labelled documents, with a quarter held out for
    calibration. All other documents contribute through pseudo-labels. Null labels are ignored; with no labels, every
    score is 0.5.
    """
    sampled_labels = broadcast(sample_labels(labels, "quality", max_examples))
    is_calibration = pmod(F.hash("doc_id"), _CALIBRATION_ONE_IN) == 0
    deduplicated = (
        features.join(sampled_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*")
    )
    labelled = (
        deduplicated.withColumn("held_back", is_calibration).toArrow().sort_by("doc_id")
    )
    splits = (
        labelled.filter(pc.field("held_back") == held_out) for held_out in (False, True)
    )
    training, calibration = (
        LabelledExamples(_build_views(split), split["label"].to_numpy())
        for split in splits
    )
    unlabelled = features.join(sampled_labels, "doc_id", "left_anti").drop("doc_id")
    return co_train(
        training, calibration, unlabelled, _build_views, iterations, confidence
    )


def score_quality(features: DataFrame, model: CoTrainedModel) -> DataFrame:
    """Predict each row's probability of good quality, per view and combined (`score`). `kept` is `score >= 0.5`."""
    score_columns = ["content_score", "metadata_score", "score"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], *model.probabilities(_build_views(batch))],
                ["doc_id", *score_columns],
            )

    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in score_columns)])
    scores = features.withColumn("doc_id", col("doc_id").cast("bigint")).mapInArrow(
        score_batches, schema
    )
    return scores.withColumn("kept", col("score") >= 0.5)


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the 20% `held_out` fold.

    Crawled pages are joined to documents on the numeric id at the end of the URL path.
    """
    url_doc_id = regexp_extract("url", r"^[^?#]*/(\d+)(?:/|\.html?)?(?:[?#]|$)", 1)
    pages = table_scan(spark, data_dir, "pages").withColumn(
        "doc_id", url_doc_id.try_cast("bigint")
    )
    features = build_quality_features(read_documents(spark, data_dir), pages)
    held_out = in_fold(0, 5)
    model = train_quality_model(
        features, table_scan(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(features, model).withColumn("held_out", held_out)


def _hash_tag(name: str, value: Column) -> Column:
    return pmod(F.hash(lit(name), value), _TAG_SLOTS)


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Extract content features, each the square root of a relative frequency quantised to one byte."""

    def compute_frequencies(
        text_indices: np.ndarray, values: np.ndarray, n_values: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * n_values + values, minlength=len(texts) * n_values
        ).reshape(-1, n_values)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def lag(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.concatenate([[fill_value], values])
        shifted[offsets] = fill_value
        return shifted[:-1]

    text_bytes, offsets = flatten_strings(texts)
    byte_classes = _BYTE_TO_CLASS[text_bytes]
    class_bigram_freqs = compute_frequencies(
        offsets_to_parent_indices(offsets),
        lag(byte_classes, offsets, _BYTE_TO_CLASS[10]) * _N_BYTE_CLASSES + byte_classes,
        _N_BYTE_CLASSES**2,
    )

    words = index_words(pc.utf8_lower(texts), _BYTE_TO_CLASS <= 2)
    text_indices = offsets_to_parent_indices(words.bounds)
    word_ids = words.places.astype(np.int64)
    vocab_size = len(words.distinct)
    buckets = (
        pd.util.hash_array(words.distinct.to_numpy(False), categorize=False)
        % _WORD_BUCKETS
    ).astype(np.int64)
    prev_word_ids = lag(word_ids, words.bounds, vocab_size)

    def flag_duplicates(values: np.ndarray, n_values: int) -> np.ndarray:
        return np.diff(np.sort(text_indices * n_values + values), prepend=-1) == 0

    lengths = pc.binary_length(words.distinct).to_numpy()[word_ids]
    is_repeated_bigram = flag_duplicates(
        prev_word_ids * vocab_size + word_ids, (vocab_size + 1) ** 2
    )
    word_flags = (
        word_ids == prev_word_ids,
        flag_duplicates(word_ids, vocab_size),
        is_repeated_bigram,
        lengths <= 3,
        lengths >= 12,
    )
    columns = [
        class_bigram_freqs,
        compute_frequencies(text_indices, buckets[word_ids], _WORD_BUCKETS),
    ]
    columns += [
        compute_frequencies(text_indices, flag, 2)[:, 1:] for flag in word_flags
    ]
    quantised = np.rint(255 * np.sqrt(np.hstack(columns))).astype(np.uint8)
    return pa.array([row.tobytes() for row in quantised], pa.binary())


def _build_views(rows: pa.RecordBatch | pa.Table) -> Views:
    ones = np.ones((rows.num_rows, 1))
    content = (
        np.frombuffer(b"".join(rows["content"].to_pylist()), np.uint8).reshape(
            -1, _N_CONTENT_FEATURES
        )
        / 255
    )
    numeric_features = np.asarray(pc.list_flatten(rows["figures"])).reshape(
        -1, _N_NUMERIC_PAGE_FEATURES
    )
    # Most tags are uninformative, so scale them down to regularise their weights more strongly.
    tags = np.zeros((rows.num_rows, _TAG_SLOTS))
    row_indices = np.repeat(
        np.arange(rows.num_rows), pc.list_value_length(rows["tags"])
    )
    tags[row_indices, np.asarray(pc.list_flatten(rows["tags"]))] = 0.05
    return np.hstack([ones, content]), np.hstack([ones, numeric_features, tags])
