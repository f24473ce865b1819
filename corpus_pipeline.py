"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage except the last
preserves its input columns. Each result is materialized before the next stage reads it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from statmart.llm.bpe import (
    WORD_BPE_FILE,
    BpeTokenizer,
    bpe_round_trip,
    with_token_digests,
)
from statmart.llm.corpus import read_documents, get_tokenizer_path
from statmart.llm.language_id import (
    MULTILINGUAL_PIECES_FILE,
    filter_by_language_score,
    read_pieces,
    train_language_model,
)
from statmart.llm.line_dedup import drop_duplicate_lines_and_emptied_docs
from statmart.llm.mixing import mix_sources
from statmart.llm.simhash import drop_near_duplicates
from statmart.operators.rows import ensure_parallelism
from statmart.sources.scratch import materialize_step


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the labelled documents."""
    return filter_by_language_score(
        docs,
        train_language_model(
            docs, read_pieces(get_tokenizer_path(MULTILINGUAL_PIECES_FILE))
        ),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left empty, and recompute `n_chars`."""
    return drop_duplicate_lines_and_emptied_docs(docs).withColumn(
        "n_chars", char_length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per SimHash cluster (4-word shingles, linked by Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to near-uniform weights, keeping the total word count."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each input row's token ids and token count, with digests of the ids and the decoded text."""
    tokenizer = BpeTokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    encoded = with_token_digests(
        bpe_round_trip(docs.select("doc_id", "lang", "source", "text"), tokenizer)
    )
    return encoded.drop("text", "decoded")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final result is kept in the scratch directory."""

    def run_stages() -> DataFrame:
        *upstream_stages, (_, final_stage) = STAGES
        docs = read_documents(spark, sf_dir)
        for _, stage in upstream_stages:
            docs = ensure_parallelism(
                materialize_step(spark, partial(stage, spark, docs, sf_dir)), "doc_id"
            )
        return final_stage(spark, docs, sf_dir)

    return materialize_step(spark, run_stages)
