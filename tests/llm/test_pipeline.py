"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from statmart.llm.bpe import WORD_BPE_FILE
from statmart.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    make_documents_df,
    odd_rows,
    generate_text,
    vocabulary,
)


@pytest.fixture(autouse=True)
def published() -> Tokenizer:
    return Tokenizer.from_file(vocabulary(WORD_BPE_FILE))


def test_each_stage_produces_expected_output(spark, published):
    rng = Random(0)
    texts = [generate_text(rng, 60) for _ in range(40)]
    long_text = generate_text(rng, 2_000)
    rows = [
        (n, text, "xx", "small" if n < 6 else "large") for n, text in enumerate(texts)
    ]
    injected_texts = [
        "12 34",
        "привет мир",
        texts[7],
        f"{texts[8]} ab\nkept line",
        long_text,
        long_text.replace("a ", "a\n"),
    ]
    rows += [(100 + n, text, None, "large") for n, text in enumerate(injected_texts)]
    docs_df, stage_outputs = make_documents_df(spark, rows), {}
    for name, stage in STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, ""))

    def get_injected_ids(stage_name: str) -> list[int]:
        return sorted(
            row.doc_id
            for row in stage_outputs[stage_name].filter("doc_id >= 100").collect()
        )

    assert get_injected_ids("language_id") == [102, 103, 104, 105]
    assert get_injected_ids("line_dedup") == [103, 104, 105]
    assert collect_row_counts(
        stage_outputs["line_dedup"].filter("doc_id = 103"), "text", "n_chars"
    ) == {("kept line", 9): 1}
    assert (
        get_injected_ids("simhash_dedup") == [103, 104]
        and stage_outputs["simhash_dedup"].count() == 42
    )
    mixed_rows = stage_outputs["source_mixing"].collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts["small"] > 6 and source_counts["large"] < 36
    expected = [
        (row.doc_id, published.encode(row.text, add_special_tokens=False).ids)
        for row in mixed_rows
    ]
    assert sorted((row.doc_id, row.token_ids) for row in docs_df.collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd rows", "no rows"])
def test_stages_chain_on_edge_case_rows_and_empty_input(spark, rows):
    docs_df = make_documents_df(spark, rows, CONFLICTING_COLUMNS)
    input_dtypes = docs_df.dtypes
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(spark, docs_df, "")
    assert bool(docs_df.collect()) == bool(rows)


def test_pipeline_end_to_end(spark, season, corpus_sql):
    query = "SELECT count(*), count(DISTINCT text), min(n_tokens) FROM result JOIN documents USING (doc_id)"
    n_rows, n_distinct_texts, min_tokens = (
        corpus_sql(query, result=run(spark, season)).to_pylist()[0].values()
    )
    assert (
        n_rows == n_distinct_texts > 0.85 * len(corpus_sql("FROM documents"))
        and min_tokens > 0
    )
