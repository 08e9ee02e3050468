"""Test quality metrics against a Python reference, plus cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from portledger.llm import quality_rules as rules
from portledger.llm.quality_rules import QualityRule, CascadeStep
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_words,
    generate_text,
)
from tests.support.compare import assert_rows, get_physical_plan


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        repeated_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\t", "#\n", "\n", "a\r\n"]
    random_rows = [(200 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    rows = make_edge_case_rows() + random_rows
    report_df = rules.build_quality_report(documents(spark, rows))
    assert_rows(
        report_df.drop("kept"),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_base_threshold_boundaries(spark):
    def make_text_with_repeat(n_unique):
        return " ".join(
            ["a b c d e", *(f"word{n}" for n in range(n_unique)), "a b c d e"]
        )

    texts = [
        " ".join("abcdefghi"),
        " ".join("abcdefghij"),
        make_text_with_repeat(40),
        make_text_with_repeat(39),
    ]
    docs_df = documents(spark, enumerate(texts))
    assert_rows(
        rules.build_quality_report(docs_df).filter("kept").select("doc_id"),
        [(1,), (2,)],
    )
    assert_rows(rules.drop_low_quality(docs_df).select("doc_id"), [(1,), (2,)])


def test_style_rules_reject_low_quality_text_and_accept_prose(spark):
    words = generate_words(60, "junk")
    text_by_rule = {
        "many_symbols": " | ".join(words),
        "repeated_lines": "\n".join(
            f"{word} {n}\nmenu" for n, word in enumerate(words)
        ),
        "mostly_digits": " ".join(str(7**n) for n in range(10, 40)),
        "mostly_capitals": generate_text(80, 1).upper(),
        "stammering": " ".join(f"{word} {word}" for word in words[:12]),
        "trailing_off": "\n".join(f"{generate_text(8, n)}..." for n in range(6)),
        None: generate_text(300, 2),
    }
    cascade = [CascadeStep(rule, 0, 0) for rule in rules.STYLE_RULES]
    df = spark.createDataFrame(list(text_by_rule.items()), "name string, text string")
    actual = df.select("name", rules.first_failed_rule(F.col("text"), cascade))
    assert_rows(actual, [(name, name) for name in text_by_rule])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    broad, redundant, narrow, noop = all_rules = [
        QualityRule(name, None) for name in "wide echo narrow idle".split()
    ]
    outcome_counts = {
        (True, True, False, False): 40,
        (False, False, True, False): 10,
        (False, False, False, False): 50,
    }
    steps = rules.order_rules(all_rules, [10, 11, 5, 1], outcome_counts)
    assert [step.rule for step in steps] == [broad, narrow, noop, redundant]
    assert [step.rejection_rate for step in steps] == pytest.approx([0.4, 1 / 6, 0, 0])
    assert (
        rules.order_rules(all_rules, [100, 110, 5, 1], outcome_counts)[0].rule == narrow
    )


def test_plan_cascade_puts_cheaper_equivalent_rule_first(spark):
    def slow_predicate(text):
        return (F.length(F.sha2(F.repeat(text, 3_000), 512)) > 0) & text.startswith("b")

    docs_df = documents(spark, ((n, generate_text(50, n)) for n in range(200)))
    fast_rule = QualityRule("fast", lambda text: text.startswith("b"))
    steps = rules.plan_cascade(
        docs_df, [QualityRule("slow", slow_predicate), fast_rule]
    )
    assert [step.rule.name for step in steps] == ["fast", "slow"]
    assert steps[0].rejection_rate > 0 == steps[1].rejection_rate


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        CascadeStep(QualityRule("first", lambda text: F.length(text) > 0), 0, 0),
        CascadeStep(
            QualityRule("trap", lambda text: F.raise_error(text).cast("boolean")), 0, 0
        ),
    ]
    actual = documents(spark, [(1, "x")]).select(
        rules.first_failed_rule(F.col("text"), cascade)
    )
    assert_rows(actual, [("first",)])


def test_filter_matches_report_without_python_udfs_or_shuffles(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    report_df = rules.build_quality_report(docs_df)
    filtered_df = rules.drop_low_quality(docs_df)
    assert_rows(
        filtered_df.select("doc_id"),
        report_df.filter("kept").select("doc_id").collect(),
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(report_df) + get_physical_plan(filtered_df),
    )


def test_empty_input(spark):
    assert rules.build_quality_report(documents(spark, [])).isEmpty()
