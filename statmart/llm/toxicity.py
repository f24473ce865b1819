"""A toxicity classifier: logistic regression on character n-grams, each scaled by its naive Bayes log-count ratio.

Follows Wang and Manning, "Baselines and Bigrams", 2012. Features are binary indicators of hashed n-grams in the
lowercased text, so an insult has the same weight regardless of text length. Spark counts the n-grams and MLlib fits
the weights; scoring is a single pass without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import StructType

from statmart.llm.batches import (
    lengths_to_offsets,
    map_slices,
    offsets_to_parent_indices,
    slice_by_size,
    sum_over_rows,
    sanitized_text,
)
from statmart.llm.corpus import in_fold, sample_labels, read_documents
from statmart.sources.scratch import materialize_with_metrics
from statmart.sources.tables import table_scan

_SLICE_BYTES = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CharNgramConfig:
    """Feature hashing settings: the n-gram lengths and the number of hash bits in a bucket index."""

    lengths: Sequence[int] = (3, 4, 5, 6)
    bits: int = 20

    def present(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, bucket) pairs, optionally filtered by `bucket_mask`.

        Control characters are treated as spaces, and each text is padded with a space at both ends.
        """
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.maximum(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
        )
        text_indices = offsets_to_parent_indices(
            lengths_to_offsets([len(text) for text in padded])
        )
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        pairs = []
        for length in range(1, max(self.lengths) + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _ODD_MULTIPLIER
            if length in self.lengths:
                buckets = (hashes >> (64 - self.bits)).view(np.int64)
                within_text = text_indices[: len(buckets)] == text_indices[length - 1 :]
                starts = np.flatnonzero(
                    within_text
                    if bucket_mask is None
                    else within_text & bucket_mask[buckets]
                )
                pairs.append(text_indices[starts] << self.bits | buckets[starts])
        sorted_pairs = np.sort(np.concatenate(pairs))
        distinct_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
        return distinct_pairs >> self.bits, distinct_pairs & ((1 << self.bits) - 1)

    def add_document_counts(self, examples: pa.RecordBatch, counts: np.ndarray) -> None:
        """Add document frequencies to `counts[label, bucket]` in place. The last column holds the total per label."""
        labels = examples["label"].to_numpy().astype(np.int64)
        counts[:, -1] += np.bincount(labels, minlength=2)
        for span in slice_by_size(examples["text"], _SLICE_BYTES):
            text_indices, buckets = self.present(examples["text"][span])
            np.add.at(
                counts.reshape(-1),
                (labels[span] * counts.shape[1])[text_indices] + buckets,
                1.0,
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which each selected bucket's weight is its log-count ratio times its fitted coefficient."""

    grams: CharNgramConfig
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_indices, feature_indices = _extract_features(
            self.grams, self.buckets, texts
        )
        log_odds = self.intercept + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ngram_config: CharNgramConfig = CharNgramConfig(),
    max_examples: int = 500_000,
    max_features: int = 20_000,
    min_evidence: float = 10.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the binary `toxic` column of `labels`, sampling down to `max_examples` if needed.

    Selects the top `max_features` buckets by G-test statistic, which must exceed `min_evidence`. `penalty` is the
    elastic-net regularisation strength relative to the summed loss. Null labels are ignored. If either class has no
    examples or no feature is selected, the model predicts the smoothed base rate for every text.
    """
    examples = docs.select("doc_id", sanitized_text().alias("text"))
    examples = examples.join(
        broadcast(sample_labels(labels, "toxic", max_examples)), "doc_id"
    ).drop("doc_id")
    counts_with_totals = sum_over_rows(
        examples, (2, (1 << ngram_config.bits) + 1), ngram_config.add_document_counts
    )
    counts, (n_clean, n_toxic) = counts_with_totals[:, :-1], counts_with_totals[:, -1]
    buckets = _select_informative_buckets(
        counts, counts_with_totals[:, -1:], max_features, min_evidence
    )
    if not len(buckets):
        return ToxicityModel(
            ngram_config, buckets, np.zeros(0), math.log((n_toxic + 1) / (n_clean + 2))
        )

    smoothed_freqs = (counts[:, buckets] + 1) / (
        counts.sum(axis=1, keepdims=True) + np.count_nonzero(counts.any(axis=0))
    )
    log_ratios = np.log(smoothed_freqs[1] / smoothed_freqs[0])
    vectors, metrics = materialize_with_metrics(
        _build_scaled_vectors(examples, ngram_config, buckets, log_ratios),
        rows=count("*"),
    )
    estimator = LogisticRegression(
        regParam=penalty / metrics["rows"],
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
    )
    lr_model = estimator.fit(
        vectors.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    )
    return ToxicityModel(
        ngram_config,
        buckets,
        log_ratios * lr_model.coefficients.toArray(),
        lr_model.intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability `score` and `predicted` (1 if `score >= 0.5`) to every row, including duplicates.

    A null or empty text has no n-grams, so its score depends only on the intercept.
    """
    score = map_slices(model.probabilities, sanitized_text(), "double", _SLICE_BYTES)
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the 20% `held_out` fold."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, table_scan(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _select_informative_buckets(
    counts: np.ndarray, n_texts: np.ndarray, max_features: int, min_evidence: float
) -> np.ndarray:
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    g_scores = np.zeros(len(nonempty_buckets))
    for observed in (
        counts[:, nonempty_buckets],
        n_texts - counts[:, nonempty_buckets],
    ):
        expected = observed.sum(axis=0) * n_texts / max(n_texts.sum(), 1)
        ratio = np.divide(
            observed, expected, out=np.ones_like(observed), where=observed > 0
        )
        g_scores += 2 * (observed * np.log(ratio)).sum(axis=0)
    top_indices = np.argsort(-g_scores, kind="stable")[:max_features]
    return np.sort(nonempty_buckets[top_indices[g_scores[top_indices] > min_evidence]])


def _extract_features(
    ngram_config: CharNgramConfig, buckets: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature index) pairs, where the feature index is a position in `buckets`."""
    bucket_mask = np.zeros(1 << ngram_config.bits, bool)
    bucket_mask[buckets] = True
    text_indices, matched_buckets = ngram_config.present(texts, bucket_mask)
    return text_indices, np.searchsorted(buckets, matched_buckets)


def _build_scaled_vectors(
    examples: DataFrame,
    ngram_config: CharNgramConfig,
    buckets: np.ndarray,
    log_ratios: np.ndarray,
) -> DataFrame:
    """Encode each example as an MLlib sparse vector of its n-grams' log-count ratios."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_size(batch["text"], _SLICE_BYTES):
                chunk = batch[span]
                text_indices, feature_indices = _extract_features(
                    ngram_config, buckets, chunk["text"]
                )
                offsets = np.searchsorted(
                    text_indices, np.arange(len(chunk) + 1)
                ).astype(np.int32)
                fields = {
                    "type": np.zeros(len(chunk), np.int8),
                    "size": np.full(len(chunk), len(buckets), np.int32),
                    "indices": pa.ListArray.from_arrays(
                        offsets, feature_indices.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, log_ratios[feature_indices]
                    ),
                }
                yield pa.record_batch(
                    {
                        "label": chunk["label"],
                        "features": pa.record_batch(fields).to_struct_array(),
                    }
                )

    return examples.mapInArrow(
        vectorise, StructType().add("label", "integer").add("features", VectorUDT())
    )
