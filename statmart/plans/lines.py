"""Deduplicate the raw tables to their grain, the starting point for most reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from statmart.functions.logic import all_of, all_present
from statmart.functions.metrics import impact_score
from statmart.operators.joins import repartition_unless_skewed
from statmart.operators.rows import keep_first
from statmart.schemas import LINE_KEY


def drop_null_keys(fact: DataFrame) -> DataFrame:
    """Drop fact rows with a null player or team id."""
    return fact.filter(all_present(LINE_KEY))


def first_per_run(df: DataFrame, *keys: str) -> DataFrame:
    """Return the first delivered row per run and key, excluding rows with a null in any key column."""
    return keep_first(df.filter(all_present(keys)), [*keys, "run_date"], ["line_id"])


def deduplicate_timelines(df: DataFrame, *keys: str) -> DataFrame:
    """Apply `first_per_run`, sharing one shuffle with a downstream step that tracks each key across runs."""
    return first_per_run(
        repartition_unless_skewed(df.filter(all_present(keys)), keys), *keys
    )


def latest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the first delivered row from each key's latest run. Null keys are treated as equal."""
    return keep_first(df, keys, [desc("run_date"), "line_id"])


def weekly_lines(fact: DataFrame) -> DataFrame:
    """Return one stat line per run, player and team."""
    return first_per_run(fact, *LINE_KEY)


def current_lines(fact: DataFrame) -> DataFrame:
    """Return the latest stat line per player and team, even if the pair is missing from later loads."""
    return latest_per_key(drop_null_keys(fact), *LINE_KEY)


def with_impact(lines: DataFrame) -> DataFrame:
    """Add the `impact` score, which is null for lines with no minutes or a null counting stat."""
    return lines.withColumn("impact", impact_score())


def get_scored_lines(lines: DataFrame) -> DataFrame:
    """Add the `impact` score and drop lines where it is null."""
    return with_impact(lines).filter(col("impact").isNotNull())


def filter_valid_counts(lines: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Keep lines where all `count_cols` are non-null and non-negative."""
    return lines.filter(all_of(col(name) >= 0 for name in count_cols))
