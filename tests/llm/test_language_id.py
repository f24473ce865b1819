"""Tests for language identification against brute-force segmentation and on held-out documents."""

import zlib
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from statmart.llm.language_id import (
    MULTILINGUAL_PIECES_FILE,
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    language_report,
    train_language_model,
)
from statmart.llm.trie import Trie
from tests.llm.support import (
    collect_row_counts,
    make_documents_df,
    generate_text,
    vocabulary,
)

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab"]


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture
def chances() -> np.ndarray:
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


@pytest.fixture
def toy(chances) -> LanguageModel:
    return LanguageModel(("xx", "yy"), Trie(enumerate(PIECES), 256), np.log(chances))


def test_forward_algorithm_sums_over_all_segmentations(toy, chances):
    def compute_log_likelihood(word: bytes) -> np.ndarray:
        return np.log(
            sum(
                chances[path].prod(axis=0)
                for path in enumerate_segmentations(b" " + word)
            )
        )

    actual = toy.log_likelihoods(pa.array(["abababa", "", "B, Aba-b", "b" * 5_000]))[
        :, :2
    ]
    long_word_log_likelihood = np.log(chances[0]) + 5_000 * np.log(chances[2])
    np.testing.assert_allclose(
        actual,
        [
            compute_log_likelihood(b"abababa"),
            [0, 0],
            2 * compute_log_likelihood(b"b") + compute_log_likelihood(b"aba"),
            long_word_log_likelihood,
        ],
    )


def test_expected_counts_weight_segmentations_by_probability(toy, chances):
    actual, expected = np.zeros((2, *chances.shape))
    word_counts = {"lang": ["yy", "xx"], "word": [b"ababa", b"bab"], "count": [3, 1]}
    toy.add_expected_counts(pa.record_batch(word_counts), actual)
    for language_index, word, count in zip(
        (1, 0), word_counts["word"], word_counts["count"]
    ):
        paths = list(enumerate_segmentations(b" " + word))
        weights = np.array([chances[path, language_index].prod() for path in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            np.add.at(expected[:, language_index], path, count * weight)
    np.testing.assert_allclose(actual, expected)


def test_rejects_texts_without_letters_or_in_unknown_script(spark):
    rng = Random(0)
    rows = [
        (1, generate_text(rng, 300, "abcd"), "xx"),
        (2, generate_text(rng, 300, "cdéß"), "yy"),
    ]
    model = train_language_model(make_documents_df(spark, rows), [b"ab", "éß".encode()])
    held_out_df = make_documents_df(
        spark,
        [
            (1, "ABBA dab", "yy"),
            (2, "déß cé", "xx"),
            (3, "12 … 🏀"),
            (4, None),
            (5, "привет мир"),
        ],
    )
    predictions = {
        row.doc_id: (row.lang_pred, round(row.score, 2))
        for row in identify_languages(held_out_df, model).collect()
    }
    assert [predictions[n] for n in (1, 2, 3, 4)] == [
        ("xx", 1),
        ("yy", 1),
        ("und", 0),
        ("und", 0),
    ] and predictions[5][1] == 0
    assert collect_row_counts(
        filter_by_language_score(held_out_df, model)
    ) == collect_row_counts(held_out_df.filter("doc_id <= 2"))


def test_handles_edge_cases_and_empty_input(odd, empty):
    model, untrained_model = (
        train_language_model(train_df, PIECES) for train_df in (odd, empty)
    )
    rows = identify_languages(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.lang_pred == "und") == (not (row.text or "").strip()) for row in rows
    )
    assert identify_languages(empty, model).collect() == []
    assert set(
        collect_row_counts(
            identify_languages(odd, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert filter_by_language_score(odd, untrained_model).count() == 8


def test_held_out_accuracy(with_inputs):
    vocabulary(MULTILINGUAL_PIECES_FILE)
    report_df = with_inputs(language_report)
    assert list(report_df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in report_df.doc_id
    ]
    assert (report_df.lang == report_df.lang_pred)[report_df.held_out].mean() >= 0.99
