"""Heuristic quality rules in pure Spark SQL.

Texts are read once, without a shuffle. The rule results hold each document's metrics and a bitmask of its failed
rules, so applying a new policy or running a rule ablation only takes bitwise operations on those results.
Most rules follow those published for the Gopher corpus (Rae et al., 2021).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    bitwise_not,
    char_length,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from statmart.llm.corpus import (
    evaluate_once,
    read_documents,
    text_or_empty,
    split_words,
)
from statmart.operators.rows import with_computed_once
from statmart.sources.scratch import materialize

REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's position is its bit index in stored results, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "100 * dup_line_chars > 30 * n_chars",
    "capitals": "2 * n_capitals > word_chars",
    "few_alphabetic_words": "100 * n_letterless_words > 20 * n_words",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask of the named rules. Raise ValueError for an unknown name."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """A document is kept if it fails no `fatal` rule and at most `tolerance` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        """Return whether a document with the given `failed_rules` bitmask passes the policy."""
        n_minor_failures = bit_count(failed_rules.bitwiseAND(rule_mask(self.minor)))
        return (failed_rules.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_minor_failures <= self.tolerance
        )

    def decisive_rules(self, failed_rules: Column) -> Column:
        """Return the bitmask of rules whose individual removal would let a document pass, or 0 if it already passes."""
        bits = (rule_mask([name]) for name in RULES)
        decisive_mask = sum(
            when(self.keeps(failed_rules.bitwiseAND(~bit)), bit).otherwise(0)
            for bit in bits
        )
        return when(self.keeps(failed_rules), 0).otherwise(decisive_mask).cast("bigint")


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbols", "duplicate_lines", "capitals", "stuttering"),
    minor=(
        "too_long",
        "odd_word_length",
        "few_alphabetic_words",
        "bullet_lines",
        "cut_off_lines",
    ),
    tolerance=1,
)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the text metrics and the `failed_rules` bitmask for every row, including duplicates.

    A null or empty text has all metrics 0 and fails only `too_short`. Blank lines are ignored.
    `n_repeat_words` counts the words covered by 8-grams that repeat within the text, including the first occurrence.
    `n_echo_words` counts the words that equal the preceding word.
    """
    text, words, lines, distinct_lines = map(
        col, ("text", "words", "lines", "distinct_lines")
    )
    df = with_computed_once(
        docs.select("doc_id", text_or_empty().alias("text")),
        words=split_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    )
    df = with_computed_once(df, distinct_lines=array_distinct(lines))

    def count_chars(strings: Column) -> Column:
        return char_length(array_join(strings, ""))

    def count_matches(strings: Column, pattern: str) -> Column:
        return size(F.filter(strings, lambda value: value.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(r"\.\.\.|…$")

    metrics = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_chars": char_length(text),
        "n_lines": size(lines),
        "dup_line_chars": count_chars(lines) - count_chars(distinct_lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": size(words) - regexp_count(text, lit(r"\p{L}\S*")),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    df = with_computed_once(
        df, **{name: value.cast("bigint") for name, value in metrics.items()}
    )
    failure_bits = (
        shiftleft(expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    return df.select(
        "doc_id",
        *metrics,
        reduce(lambda a, b: a.bitwiseOR(b), failure_bits).alias("failed_rules")
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to the rule results."""
    return rule_results.withColumns(
        {
            "kept": policy.keeps(col("failed_rules")),
            "policy_version": lit(policy.version),
        }
    )


def rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count the documents that fail each `rule`, and the documents and words recovered by removing it from the policy.

    Results are pre-aggregated by `failed_rules` bitmask. Empty input returns no rows.
    """
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(rule_mask([name])).alias("bit"))
            for name in RULES
        )
    )
    failed_rules = col("failed_rules")
    is_recovered = policy.keeps(
        failed_rules.bitwiseAND(bitwise_not("bit"))
    ) & ~policy.keeps(failed_rules)
    return (
        _aggregate_by_failed_rules(rule_results)
        .select("*", inline(rules))
        .groupBy("rule")
        .agg(
            _sum_if(failed_rules.bitwiseAND(col("bit")) != 0, "documents").alias(
                "documents_failing"
            ),
            _sum_if(is_recovered, "documents").alias("documents_regained"),
            _sum_if(is_recovered, "words").alias("words_regained"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count `documents` and `words` for each observed combination of `kept_before` and `kept_after`."""
    failed_rules = col("failed_rules")
    kept_flags = old_policy.keeps(failed_rules).alias("kept_before"), new_policy.keeps(
        failed_rules
    ).alias("kept_after")
    return (
        _aggregate_by_failed_rules(rule_results)
        .groupBy(*kept_flags)
        .agg(*(F.sum(name).alias(name) for name in ("documents", "words")))
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, failed rules, and outcome under the base and current policies.

    The last column, `decisive_rules`, is a per-document ablation: the bitmask of rules whose individual removal would
    let the document pass.
    """
    report = apply_policy(
        materialize(evaluate_quality_rules(read_documents(spark, data_dir)))
    )
    report = report.withColumn("base_failed", ~BASE_POLICY.keeps(col("failed_rules")))
    report = report.withColumn(
        "decisive_rules", CURRENT_POLICY.decisive_rules(col("failed_rules"))
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(
        *leading_columns,
        *(name for name in report.columns if name not in leading_columns)
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, so this is O(n log n). Texts without duplicates skip the sort.
    """

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            evaluate_once(
                evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return when(
        size(words) > REPEAT_WINDOW, evaluate_once(ngrams, count_repeated_words)
    ).otherwise(0)


def _aggregate_by_failed_rules(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.sum(when(condition, col(column_name)).otherwise(0))
