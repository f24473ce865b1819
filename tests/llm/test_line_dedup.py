"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, md5

from statmart.llm.line_dedup import (
    LINE_DEDUP_SQL,
    line_dedup_report,
    remove_duplicate_lines,
    drop_duplicate_lines_and_emptied_docs,
)
from tests.llm.support import collect_row_counts, make_documents_df, split_words
from tests.support import assert_same_rows, tuples


def expected_deduplicated_rows(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_number, words in enumerate(set(split_words(line)) for line in lines):
            if words and any(
                len(words & seen_words) >= threshold * len(words | seen_words)
                for seen_words in seen
            ):
                removed.append(line_number)
            seen.append(words)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                removed,
            )
        )
    return result


def generate_near_duplicate_lines(seed: int) -> list[tuple]:
    """Generate documents with lines of varying length, near-threshold variants and a large near-duplicate cluster."""
    rng, lines = Random(seed), ["", " ", "\r", "a\tb  c\r", " c b a a"]
    for size in [*range(1, 14), 20, 45, 63, 64, 65, 130, 400] * 2:
        base_words = [f"w{n}" for n in rng.sample(range(3 * size + 9), size)]
        for _ in range(6):
            n_removed, n_added = (rng.randint(0, (size + 4) // 6) for _ in range(2))
            added_words = [f"x{rng.randrange(9 * size)}" for _ in range(n_added)]
            lines.append(
                " ".join(rng.sample(base_words, size - n_removed) + added_words)
            )
    lines += [
        f"the same long notice stands on page {n} of this site" for n in range(60)
    ] * 2
    rng.shuffle(lines)
    return [
        (rng.getrandbits(40), "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]


def assert_matches_brute_force(spark, seed: int, threshold: str) -> None:
    rows = generate_near_duplicate_lines(seed)
    deduped_df = remove_duplicate_lines(
        make_documents_df(spark, rows), float(threshold)
    )
    assert tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == expected_deduplicated_rows(rows, Fraction(threshold))


@pytest.mark.parametrize(("seed", "threshold"), [(0, "0.8"), (1, "0.55"), (2, "1")])
def test_removes_only_later_duplicates(spark, seed, threshold):
    assert_matches_brute_force(spark, seed, threshold)


def test_deduplicates_isolated_pairs_across_64_word_boundaries(spark):
    """Pairs have disjoint vocabularies, so no third line can help their entries pass candidate filtering."""
    sizes = [
        size
        for pair in [(64, 78), (56, 70), (128, 160), (64, 81)]
        for size in (*pair, *reversed(pair))
    ]
    rows = [
        (doc_id, " ".join(f"p{doc_id // 2}w{n}" for n in range(size)))
        for doc_id, size in enumerate(sizes)
    ]
    actual = tuples(
        remove_duplicate_lines(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert [doc_id for doc_id, _, removed in actual if removed] == [1, 3, 5, 7, 9, 11]
    assert actual == expected_deduplicated_rows(rows, Fraction("0.8"))


def test_handles_skewed_words_without_broadcast(spark, nothing_broadcast):
    assert_matches_brute_force(spark, 3, "0.8")


def test_deduplicates_parquet_input_without_broadcast(
    spark, nothing_broadcast, tmp_path
):
    rows = generate_near_duplicate_lines(4)
    path = str(tmp_path / "documents")
    make_documents_df(spark, rows).write.parquet(path)
    deduped_df = remove_duplicate_lines(spark.read.parquet(path))
    assert tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == expected_deduplicated_rows(rows, Fraction("0.8"))


def test_handles_edge_case_rows(odd):
    rows = odd.collect()
    assert collect_row_counts(drop_duplicate_lines_and_emptied_docs(odd)) == Counter(
        map(tuple, rows[:3] + rows[4:])
    )


def test_query_plans_reuse_exchange_and_do_not_copy_rarity_table(
    spark, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.collect()
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    remove_duplicate_lines(make_documents_df(spark, generate_near_duplicate_lines(0)))
    plans = capsys.readouterr().out
    assert re.search(r"ReusedExchange .*hashpartitioning\(word", plans)
    assert not re.search(
        r"Subquery [^\n]*\] AS rarity|Python|Arrow|NestedLoop|Cartesian", plans
    )


def test_materializes_only_prefixes(spark, monkeypatch):
    """Parquet encodes arrays element by element, so writing every word in the corpus would be too slow."""
    original_write = DataFrameWriter.parquet
    array_lengths = []

    def count_and_write(writer, *args, **kwargs):
        written_rows = writer._df.drop("rarity").collect()
        array_lengths.extend(
            len(value)
            for row in written_rows
            for value in row
            if isinstance(value, list)
        )
        original_write(writer, *args, **kwargs)

    rows = [
        (doc_id, " ".join(f"d{doc_id}w{n}" for n in range(100))) for doc_id in range(30)
    ]
    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    remove_duplicate_lines(make_documents_df(spark, rows))
    assert 0 < sum(array_lengths) < 30 * 100 / 3


def test_does_not_leak_cached_rdds_or_config_changes(spark):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    original_conf = spark.conf.getAll
    remove_duplicate_lines(make_documents_df(spark, [(0, "a b"), (1, "b a")]))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert spark.conf.getAll == original_conf


def test_distinguishes_words_with_colliding_hashes(spark):
    vocabulary_df = spark.range(300_000).select(
        md5(col("id").cast("string")).alias("word")
    )
    hash_groups_df = vocabulary_df.groupBy(F.hash("word")).agg(
        collect_list("word").alias("words")
    )
    word_a, word_b = hash_groups_df.filter("size(words) = 2").first()["words"]
    texts = [
        word_a,
        word_b,
        f"{word_a} {word_b}",
        f"{word_a} {word_b} a b",
        f"{word_b} {word_a} a b c",
        f"{word_a} x y z",
        f"{word_b} x y z",
    ]
    rows = list(enumerate(texts))
    actual = tuples(
        remove_duplicate_lines(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert [doc_id for doc_id, _, removed in actual if removed] == [4]
    assert actual == expected_deduplicated_rows(rows, Fraction("0.8"))


def test_splits_words_on_each_ascii_whitespace_character(spark):
    rows = [
        (doc_id, f"a{separator}b")
        for doc_id, separator in enumerate(" \t\v\f\r\N{NO-BREAK SPACE}")
    ]
    actual = tuples(
        remove_duplicate_lines(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert [doc_id for doc_id, _, removed in actual if removed] == [1, 2, 3, 4]


def test_handles_empty_input(empty):
    assert remove_duplicate_lines(empty).collect() == []


def test_report_matches_reference_sql(spark, season, corpus_sql):
    assert_same_rows(
        line_dedup_report(spark, season).toArrow(), corpus_sql(LINE_DEDUP_SQL)
    )
