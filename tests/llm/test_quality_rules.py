"""Tests that quality metrics match a pure Python reference and that policies and ablations are consistent."""

import re
from collections import Counter
from dataclasses import replace
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from statmart.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    apply_policy,
    compare_policies,
    quality_rule_report,
    rule_ablations,
    evaluate_quality_rules,
    rule_mask,
)
from tests.llm.support import (
    collect_row_counts,
    make_documents_df,
    odd_rows,
    generate_text,
    split_words,
)
from tests.support import tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def measured(doc_id: int | None, text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark, odd, empty):
    rng = Random(0)
    fragments = ["a ", "a ", "a\n", "a ", "b\t", "# ", "🏀\r\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 7)], k=rng.randrange(60)))
        for _ in range(200)
    ]
    rows = list(enumerate([*texts, "a " * 8, "a " * 9]))
    assert collect_row_counts(
        evaluate_quality_rules(make_documents_df(spark, rows)), *BASE_COLUMNS
    ) == Counter(measured(*row) for row in rows)
    assert collect_row_counts(evaluate_quality_rules(odd), *BASE_COLUMNS) == Counter(
        measured(*row[:2]) for row in odd_rows()
    )
    assert rule_ablations(evaluate_quality_rules(empty)).collect() == []


def test_each_rule_flags_only_its_own_violation(spark):
    rng = Random(1)
    clean_words = split_words(generate_text(rng, 100))
    failing_text_by_rule = {
        "too_short": " ".join(clean_words[:19]),
        "repeated_passages": " ".join(clean_words + clean_words[:20]),
        "too_long": generate_text(rng, 100_001),
        "odd_word_length": " ".join(word * 4 for word in clean_words),
        "symbols": " #".join(clean_words),
        "duplicate_lines": "\n".join(clean_words + clean_words[::-1]),
        "capitals": " ".join(clean_words).upper(),
        "few_alphabetic_words": " 12 ".join(clean_words),
        "stuttering": " ".join(f"{word} {word}" for word in clean_words),
        "bullet_lines": "".join(f"• {generate_text(rng, 9)}\n" for _ in range(9)),
        "cut_off_lines": "".join(
            f"{generate_text(rng, 9)}{end}\n" for end in ("... ", "…", ".", ".", ".")
        ),
    }
    rule_results_df = evaluate_quality_rules(
        make_documents_df(
            spark,
            list(
                enumerate(
                    [" ".join(clean_words), *map(failing_text_by_rule.get, RULES)]
                )
            ),
        )
    )
    actual = [
        row[1:]
        for row in tuples(
            apply_policy(rule_results_df), "doc_id", "failed_rules", "kept"
        )
    ]
    assert actual == [
        (0, True),
        *((rule_mask([name]), name in CURRENT_POLICY.minor) for name in RULES),
    ]


def test_ablation_matches_policy_with_rule_removed(spark):
    rule_results_df = spark.range(1 << len(RULES)).selectExpr(
        "id AS failed_rules", "id % 7 AS n_words"
    )

    def sum_retained_words(*excluded_rules: str):
        fatal, minor = (
            tuple(set(rules) - set(excluded_rules))
            for rules in (CURRENT_POLICY.fatal, CURRENT_POLICY.minor)
        )
        policy = replace(CURRENT_POLICY, fatal=fatal, minor=minor)
        return F.sum(
            when(policy.keeps(rule_results_df.failed_rules), rule_results_df.n_words)
        )

    baseline_total, *ablated_totals = rule_results_df.agg(
        sum_retained_words(), *map(sum_retained_words, RULES)
    ).first()
    expected = sorted(
        (name, rule_results_df.count() // 2, total - baseline_total)
        for name, total in zip(RULES, ablated_totals)
    )
    assert (
        tuples(
            rule_ablations(rule_results_df),
            "rule",
            "documents_failing",
            "words_regained",
        )
        == expected
    )
    policy_diff = tuples(
        compare_policies(rule_results_df, BASE_POLICY, CURRENT_POLICY).drop("words")
    )
    assert policy_diff == [(False, False, 1_536), (True, False, 506), (True, True, 6)]


def test_decisive_rules_for_all_failure_combinations(spark):
    fatal_mask = rule_mask(CURRENT_POLICY.fatal)
    minor_mask = rule_mask(CURRENT_POLICY.minor)

    def passes_policy(failed_mask: int) -> bool:
        return (
            not failed_mask & fatal_mask
            and (failed_mask & minor_mask).bit_count() <= CURRENT_POLICY.tolerance
        )

    for failed_mask, actual in (
        spark.range(1 << len(RULES))
        .select("id", CURRENT_POLICY.decisive_rules(col("id")))
        .collect()
    ):
        assert actual == sum(
            1 << n
            for n in range(len(RULES))
            if not passes_policy(failed_mask) and passes_policy(failed_mask & ~(1 << n))
        )


def test_report_decisive_rules_match_ablations(spark, season):
    report_df = quality_rule_report(spark, season)
    decisive_masks = [row.decisive_rules for row in report_df.collect()]
    regained_counts = {
        name: sum(bool(mask & rule_mask([name])) for mask in decisive_masks)
        for name in RULES
    }
    assert any(decisive_masks) and regained_counts == dict(
        tuples(rule_ablations(report_df), "rule", "documents_regained")
    )


def test_rule_evaluation_avoids_shuffles_and_python_udfs(odd, capsys):
    evaluate_quality_rules(odd).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_report_matches_reference_metrics_and_policy(with_inputs):
    rows = with_inputs(quality_rule_report)
    assert list(rows[list(BASE_COLUMNS)].itertuples(index=False)) == list(
        map(measured, rows.doc_id, rows.text)
    )
    assert (
        rows.base_failed
        == (rows.n_words < 20) | (100 * rows.n_repeat_words > 30 * rows.n_words)
    ).all()
    assert not rows.kept[rows.base_failed | (rows.quality == 0)].any()
    assert rows.kept[~rows.base_failed & (rows.quality == 1)].all()
