"""Tests for byte-pair encoding against the `tokenizers` library and a naive reference implementation."""

import hashlib
import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statmart.llm.batches import lengths_to_offsets
from statmart.llm.bpe import (
    WORD_BPE_FILE,
    BpeTokenizer,
    bpe_decode,
    bpe_encode,
    bpe_round_trip,
    token_report,
)
from statmart.llm.merges import NO_TOKEN, MergeRules
from tests.llm.support import vocabulary

FRAGMENTS = [
    *"ab'sS 1.\n\t\r\x1c\x85\xa0   　́éàÅİΣß中🏀",
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
]


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[BpeTokenizer, Tokenizer]:
    return BpeTokenizer.from_file(vocabulary(request.param)), Tokenizer.from_file(
        vocabulary(request.param)
    )


def round_trip(reference: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@settings(derandomize=True, database=None, deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(tokenizers, texts):
    tokenizer, reference = tokenizers
    ids = tokenizer.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())) == [
        round_trip(reference, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(8))
def test_pair_check_flags_exactly_the_incorrect_proposals(seed):
    rng, vocab, merges = Random(seed), ["0", "1"], []
    while len(merges) < 25:
        left, right = (int(len(vocab) * rng.random() ** 2) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def encode_naive(word: list[int]) -> list[int]:
        text = "".join(map(chr, word))
        for left, right, merged in merges:
            text = text.replace(chr(left) + chr(right), chr(merged))
        return list(map(ord, text))

    words = [
        rng.choices([0, 1], k=length) for length in [*range(1, 12)] * 30 + [129, 700]
    ]
    rules = MergeRules(np.array(merges), len(vocab))
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets([*map(len, words)])
    proposed_tokens = rules.propose(symbols, offsets)
    exact_tokens = rules.encode(symbols, offsets)
    proposed_encodings, exact_encodings = (
        [word[word != NO_TOKEN].tolist() for word in np.split(tokens, offsets[1:-1])]
        for tokens in (proposed_tokens, exact_tokens)
    )
    assert exact_encodings == list(map(encode_naive, words))
    mismatches = [a != b for a, b in zip(proposed_encodings, exact_encodings)]
    assert rules.failing_words(
        proposed_tokens, offsets
    ).tolist() == mismatches and 0 < sum(mismatches) < len(words)


def test_handles_edge_cases_and_empty_input(tokenizers, odd, empty):
    tokenizer, reference = tokenizers
    for result_df in (
        bpe_round_trip(odd, tokenizer),
        bpe_decode(bpe_encode(odd, tokenizer), tokenizer),
    ):
        rows = result_df.collect()
        assert len(rows) == odd.count() and result_df.columns == [
            *odd.columns,
            "token_ids",
            "decoded",
        ]
        assert all(
            (row.token_ids, row.decoded) == round_trip(reference, row.text)
            for row in rows
        )
    assert bpe_round_trip(empty, tokenizer).collect() == []


def test_decode_tolerates_unknown_ids_and_truncated_sequences(spark, tokenizers):
    tokenizer, reference = tokenizers
    df = spark.createDataFrame(
        [([158, None, -1, 99_999, 5],), (None,)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe_decode(df, tokenizer).collect()] == [
        reference.decode([158, 5]),
        "",
    ]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(vocabulary("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="must not depend"):
        BpeTokenizer(json.dumps(spec))


def test_token_report_matches_reference_tokenizer(with_inputs):
    reference = Tokenizer.from_file(vocabulary(WORD_BPE_FILE))
    for row in with_inputs(token_report).itertuples():
        ids, decoded = round_trip(reference, row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids),
            *digests,
        )
