"""Language identification with one unigram model per language over a fixed, pretrained vocabulary of subword pieces.

The forward algorithm sums a text's likelihood over all segmentations of its words into pieces. Piece probabilities
are learned by expectation-maximisation (Kudo, "Subword Regularization", 2018), run as Spark jobs over the word count
table. Words are lower-cased runs of ASCII letters and non-ASCII characters.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from statmart.llm.batches import (
    MAX_BATCH_BYTES,
    WordIndex,
    flatten_strings,
    index_words,
    map_slices,
    offsets_to_parent_indices,
    slice_by_size,
    sum_over_rows,
    limit_arrow_batch_size,
    sanitized_text,
)
from statmart.llm.corpus import in_fold, read_documents, get_tokenizer_path
from statmart.llm.trie import Trie
from statmart.operators.rows import ensure_parallelism
from statmart.sources.scratch import materialize

MULTILINGUAL_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

_LATTICE_BYTES = 1 << 16
_MAX_LANGUAGES = 256
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def read_pieces(path: str) -> list[bytes]:
    """Read the subword pieces from a `.tiktoken` rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


class Lattice:
    """Segmentation lattice for a batch of space-prefixed words. States are byte boundaries; edges are pieces."""

    def __init__(self, trie: Trie, words: pa.Array) -> None:
        data, offsets = flatten_strings(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        lengths, starts, pieces = zip(*trie.matches(data, offsets))
        positions = np.concatenate(starts)
        self.piece = np.concatenate(pieces)
        self.word = offsets_to_parent_indices(offsets)[positions]
        self.source = positions + self.word
        self.target = self.source + np.repeat(
            lengths, [len(matches) for matches in starts]
        )
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = offsets[1:] + np.arange(len(words))

    def forward(
        self, log_weights: np.ndarray, weight_indices: np.ndarray
    ) -> np.ndarray:
        """Return the log total weight of all paths to each state. Edge n uses `log_weights[weight_indices[n]]`."""
        return self._sweep(
            self.source,
            self.target,
            self.target - self.first[self.word],
            log_weights,
            weight_indices,
        )

    def backward(
        self, log_weights: np.ndarray, weight_indices: np.ndarray
    ) -> np.ndarray:
        """Return the log total weight of all paths from each state to the end of its word."""
        return self._sweep(
            self.target,
            self.source,
            self.last[self.word] - self.source,
            log_weights,
            weight_indices,
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_weights: np.ndarray,
        weight_indices: np.ndarray,
    ) -> np.ndarray:
        """Sum path weights in log space, vectorised across words. Step n computes the states at a depth of n bytes."""
        n_states = self.last[-1] + 1
        order = np.argsort(depths * n_states + targets)
        log_sums = np.zeros((n_states, *log_weights.shape[1:]))
        for edges in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
            states = targets[edges]
            group_starts = np.flatnonzero(
                np.concatenate([[True], states[1:] != states[:-1]])
            )
            path_scores = log_sums.take(sources[edges], axis=0) + log_weights.take(
                weight_indices[edges], axis=0
            )
            log_sums[states[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model holding the log-probability of each piece (row) in each language (column)."""

    languages: tuple[str, ...]
    trie: Trie
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with a row per text, a column per language and a final uniform baseline column."""
        n_pieces = len(self.log_probabilities)
        log_probs = np.column_stack(
            [self.log_probabilities, np.full(n_pieces, -np.log(n_pieces))]
        )
        words = _words(texts)
        word_scores = np.empty((log_probs.shape[1], len(words.distinct)))
        for span in slice_by_size(words.distinct, _LATTICE_BYTES):
            lattice = Lattice(self.trie, words.distinct[span])
            word_scores[:, span] = lattice.forward(log_probs, lattice.piece)[
                lattice.last
            ].T
        text_indices = offsets_to_parent_indices(words.bounds)
        return np.column_stack(
            [
                np.bincount(text_indices, scores[words.places], len(texts))
                for scores in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        log_likelihoods = self.log_likelihoods(texts)
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        best_indices = log_likelihoods[:, :-1].argmax(axis=1)
        scores = odds[np.arange(len(texts)), best_indices] / odds.sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        labels = pc.if_else(
            has_letter, pa.array(self.languages).take(best_indices), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [labels, pc.if_else(has_letter, scores, 0.0)], ["lang_pred", "score"]
        )

    def add_expected_counts(
        self, word_counts: pa.RecordBatch, totals: np.ndarray
    ) -> None:
        """Add the expected piece counts per language for a batch of word counts to `totals` (the E-step)."""
        lang_indices = pc.index_in(
            word_counts["lang"], pa.array(self.languages)
        ).to_numpy()
        counts = word_counts["count"].to_numpy()
        log_probs = self.log_probabilities.ravel()
        for span in slice_by_size(word_counts["word"], _LATTICE_BYTES):
            lattice = Lattice(self.trie, word_counts["word"][span])
            flat_indices = (
                lattice.piece * len(self.languages) + lang_indices[span][lattice.word]
            )
            log_alpha = lattice.forward(log_probs, flat_indices)
            log_beta = lattice.backward(log_probs, flat_indices)
            edge_scores = (
                log_alpha[lattice.source]
                + log_probs[flat_indices]
                + log_beta[lattice.target]
            )
            log_scale = np.log(counts[span]) - log_alpha[lattice.last]
            np.add.at(
                totals.reshape(-1),
                flat_indices,
                np.exp(edge_scores + log_scale[lattice.word]),
            )


def train_language_model(
    docs: DataFrame, pieces: list[bytes], iterations: int = 2, smoothing: float = 0.01
) -> LanguageModel:
    """Train on the `text` of all rows with a non-null `lang`, counting every occurrence of a duplicate row.

    All single bytes are added to the vocabulary, so every text has a segmentation. `smoothing` is the fraction of each
    language's probability mass that is distributed uniformly. More than 256 distinct labels raise ValueError.
    """
    limit_arrow_batch_size()
    pieces = sorted({*filter(None, pieces), *(bytes([byte]) for byte in range(256))})
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    counts = labelled.mapInArrow(_count_words, "lang string, word binary, count bigint")
    counts = materialize(
        counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    languages = tuple(
        sorted(
            row.lang
            for row in counts.select("lang").distinct().take(_MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values")
    shape = (len(pieces), len(languages))
    model = LanguageModel(
        languages, Trie(enumerate(pieces), 256), np.full(shape, -np.log(len(pieces)))
    )
    for _ in range(iterations if languages else 0):
        expected_counts = sum_over_rows(
            ensure_parallelism(counts, "word"), shape, model.add_expected_counts
        )
        probabilities = (1 - smoothing) * expected_counts / expected_counts.sum(
            axis=0
        ) + smoothing / len(pieces)
        model = replace(model, log_probabilities=np.log(probabilities))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language `lang_pred` and its probability `score` to every row, preserving duplicates.

    The prior over languages is uniform, and ties are broken alphabetically. The posterior also includes a uniform
    baseline model, so text in an unknown script scores near 0. Null text and text without letters get `und` with
    score 0, as does every text if the model has no languages.
    """
    prediction = _predict_language(model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`, leaving their columns unchanged.

    A model with no languages cannot score text, so it drops only rows without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def language_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document, excluding the `held_out` quarter from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    pieces = read_pieces(get_tokenizer_path(MULTILINGUAL_PIECES_FILE, tokenizer_dir))
    model = train_language_model(docs.filter(~col("held_out")), pieces)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return map_slices(
        model.predict,
        sanitized_text(),
        "lang_pred string, score double",
        MAX_BATCH_BYTES,
    )


def _words(texts: pa.Array) -> WordIndex:
    return index_words(pc.utf8_lower(texts), _IS_WORD_BYTE)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for span in slice_by_size(texts, MAX_BATCH_BYTES):
                words = _words(texts[span])
                labels = pa.repeat(language, len(words.distinct))
                yield pa.record_batch(
                    {
                        "lang": labels,
                        "word": words.distinct.cast(pa.binary()),
                        "count": np.bincount(words.places),
                    }
                )
