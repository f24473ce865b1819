"""Encode and decode text with a pretrained byte-level BPE tokenizer, without a shuffle.

Texts are split into chunks at whitespace, and each task encodes a distinct chunk only once. The tokenizer file's
normalizer and pre-tokenizer turn each chunk into words, which `MergeRules` then encodes as tokens.
"""

import json
import re
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, coalesce, col, sha2, size
from tokenizers import Tokenizer

from statmart.llm.batches import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    map_slices,
    sanitized_text,
)
from statmart.llm.corpus import read_documents, get_tokenizer_path
from statmart.llm.merges import NO_TOKEN, MergeRules

WORD_BPE_FILE = "word_bpe_49k.json"

_SLICE_BYTES = 1 << 20
_MAX_CACHE_BYTES = 16 << 20

# Byte-level vocabularies map printable bytes to themselves and the remaining bytes, in order, to U+0100 and up.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}
_FIRST_FREE_CHARACTER = 256 + len(_UNPRINTABLE)

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IN_MULTIBYTE_WHITESPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class BpeTokenizer:
    """Apply a `tokenizers` JSON definition to Arrow arrays, without truncation, padding or templates.

    Special tokens are recognised in the text. Unsupported options that would change the output raise ValueError.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        model = spec["model"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"] | special_ids
        suffix = model.get("end_of_word_suffix") or ""
        self.normalizer = hf_tokenizer.normalizer
        self.pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._check_supported(spec)

        # Represent each special token as a single-character placeholder word outside the byte alphabet.
        self.stand_ins = {
            content: chr(_FIRST_FREE_CHARACTER + i)
            for i, content in enumerate(special_ids)
        }
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
        )
        self.inner_symbol, self.final_symbol = (
            np.array(
                [
                    *(
                        vocab.get(chr(code) + end, 0)
                        for code in range(_FIRST_FREE_CHARACTER)
                    ),
                    *special_ids.values(),
                ]
            )
            for end in ("", suffix)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        self.rules = MergeRules(merges.reshape(-1, 3), len(vocab))

        tokens = sorted(vocab, key=vocab.get)
        if spec["decoder"]:
            token_bytes = [
                (
                    token.encode()
                    if token in special_ids
                    else bytes(map(_CHAR_TO_BYTE.get, token))
                )
                for token in tokens
            ]
        else:
            token_bytes = [token.encode() for token in tokens]
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if spec["decoder"] else b" "
        self.remembered = pa.schema(
            {"chunk": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer on the submitting machine; it is serialised to the executors with the job."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = flatten_strings(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = unflatten_strings(data, chunk_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_strings(
            self._recalled_ids(chunks.dictionary).take(chunks.indices)
        )
        list_offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), id_bytes.view(np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        ].astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(flat_ids[in_vocab])),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _recalled_ids(self, chunks: pa.Array) -> pa.Array:
        """Return `_packed_ids` for distinct chunks, using a bounded cache to avoid re-encoding common ones."""
        if self.remembered.nbytes > _MAX_CACHE_BYTES:
            self.remembered = self.remembered.schema.empty_table()
        cache_hits = self.remembered.filter(pc.is_in(self.remembered["chunk"], chunks))
        cache_misses = chunks.filter(pc.invert(pc.is_in(chunks, cache_hits["chunk"])))
        new_entries = pa.table(
            {"chunk": cache_misses, "ids": self._packed_ids(cache_misses)}
        )
        self.remembered, lookup = pa.concat_tables(
            [self.remembered, new_entries]
        ), pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(chunks, lookup["chunk"]))

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk and pack its token ids into a binary value as 32-bit integers."""
        words, chunk_ends = [], [0]
        for chunk in chunks.to_pylist():
            for i, part in enumerate(self.specials.split(chunk.decode())):
                words += self.stand_ins[part] if i % 2 else self._words(part)
            chunk_ends.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self.inner_symbol[code_points]
        symbols[word_offsets[1:] - 1] = self.final_symbol[
            code_points[word_offsets[1:] - 1]
        ]
        tokens = self.rules.encode(symbols, word_offsets)
        ids = tokens[tokens != NO_TOKEN].astype(np.int32)
        return unflatten_strings(
            ids, 4 * lengths_to_offsets(tokens != NO_TOKEN)[word_offsets[chunk_ends]]
        )

    def _words(self, text: str) -> list[str]:
        normalized = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]

    def _check_supported(self, spec: dict) -> None:
        model = spec["model"]
        sample_chunks = ["It's", "  é", "\n1,", " "]
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain BPE models are supported")
        if (
            not all(character in model["vocab"] for character in _CHAR_TO_BYTE)
            or self.pre_tokenizer is None
        ):
            raise ValueError("Only byte-level vocabularies are supported")
        if any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError("Added tokens must be matched exactly as they are written")
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only the byte-level decoder, or none, is supported")
        if self._words("".join(sample_chunks)) != [
            word for chunk in sample_chunks for word in self._words(chunk)
        ]:
            raise ValueError(
                "Words must not depend on the text before the white space that precedes them"
            )


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace that follows a known non-whitespace character."""
    is_whitespace = _IS_WHITESPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        is_whitespace[2:] & ~is_whitespace[1:-1] & ~_IN_MULTIBYTE_WHITESPACE[data[:-2]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def bpe_encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add `token_ids` to every row, preserving duplicates. Null or empty text yields an empty array."""
    return docs.withColumn(
        "token_ids",
        map_slices(tokenizer.encode, sanitized_text(), "array<int>", _SLICE_BYTES),
    )


def bpe_decode(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null array yields an empty string.

    If the tokenizer has no decoder, the raw token strings are joined with spaces.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    return encoded.withColumn(
        "decoded", map_slices(tokenizer.decode, ids, "string", _SLICE_BYTES // 4)
    )


def bpe_round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Apply the equivalent of `bpe_encode` followed by `bpe_decode` in a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
        )

    result = map_slices(
        encode_and_decode,
        sanitized_text(),
        "token_ids array<int>, decoded string",
        _SLICE_BYTES,
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the space-separated ids and the decoded text to a round-trip result."""
    return encoded.withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "ids_sha256": sha2(
                array_join(col("token_ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    encoded = bpe_round_trip(read_documents(spark, data_dir), tokenizer)
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
