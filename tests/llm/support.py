"""Helpers for building small test corpora. All texts are synthetic, and the unusual ones are intentional edge cases."""

import os
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from statmart.llm.corpus import get_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "words",
    "lines",
    "hashes",
    "fingerprint",
    "removed",
    "uses",
    "count",
    "label",
    "a.b",
)


def make_documents_df(
    spark, rows: list[tuple], extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows. Each extra column holds its name."""
    records = [
        dict(
            zip(DOCUMENT_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def odd_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and conflicting IDs."""
    rng = Random(0)
    first_text = generate_text(rng, 40)
    second_text = generate_text(rng, 40)
    return [
        (1, first_text, "xx", "a"),
        (1, first_text, "xx", "a"),
        (1, second_text, "xx", None),
        (None, first_text, None, "b"),
        (None, generate_text(rng, 30), "yy", "b"),
        (-5, None, "xx", "a"),
        (2, "", "yy", None),
        (3, " \t\r\n\v\f", None, None),
        (4, "ΣΑΣ İ é é 🏀 \x00 \xa0   \x85 \x1c 中文", "yy", "b"),
        (2**63 - 1, generate_text(rng, 30_000), "xx", "a"),
        (6, "z" * 20_000, "yy", "b"),
        (None, None, None, None),
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def vocabulary(file_name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of the public tokenizers")
    return get_tokenizer_path(file_name)
