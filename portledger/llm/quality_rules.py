"""Filter low-quality documents with a rule cascade ordered to minimise the cost per document.

Each rule is profiled on a sample. The cascade starts with the rule with the most rejections per
nanosecond and short-circuits on a document's first rejection. Ordering only affects cost: a
document is kept if and only if no rule rejects it. Everything runs as native Spark expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.llm.corpus import select_id_and_text, text_column
from portledger.llm.expressions import let
from portledger.llm.text_measures import (
    NON_SPACE,
    SPACE,
    SYMBOL,
    count_chars,
    count_matches,
    count_chars_not_matching,
    count_repeated_words,
    count_duplicates,
    hash_windows,
    extract_nonblank_lines,
    extract_words,
)

MIN_WORDS = 10
MAX_REPEATED_PCT = 20
SAMPLE_ROWS = 1_000
_SHORT_TEXT_BYTES = 500


class QualityRule(NamedTuple):
    """A named text predicate that is true for documents to reject; null is treated as false."""

    name: str
    rejects: Callable[[Column], Column]


class CascadeStep(NamedTuple):
    """A rule, its mean cost, and its rejection rate among the sampled texts that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


def _has_too_few_words(text: Column) -> Column:
    return ~text.rlike(rf"\A(?:{SPACE}*+{NON_SPACE}++){{{MIN_WORDS}}}")


def _has_repeated_phrases(text: Column) -> Column:
    def exceeds_threshold(words: Column) -> Column:
        n_repeated = let(hash_windows(words), count_repeated_words)
        return 100 * n_repeated > MAX_REPEATED_PCT * F.size(words).cast("bigint")

    return let(extract_words(text), exceeds_threshold)


def _has_many_symbols(text: Column) -> Column:
    def exceeds_threshold(n_symbols: Column) -> Column:
        return (n_symbols > 2) & (10 * n_symbols > F.size(extract_words(text)))

    return let(count_matches(text, SYMBOL), exceeds_threshold)


def _has_repeated_lines(text: Column) -> Column:
    def exceeds_threshold(lines: Column) -> Column:
        return count_duplicates(lines) > F.greatest(0.3 * F.size(lines), F.lit(2))

    return let(extract_nonblank_lines(text), exceeds_threshold)


def _is_mostly_digits(text: Column) -> Column:
    return count_chars_not_matching(text, "[^0-9]") > 0.5 * F.length(text)


def _is_mostly_uppercase(text: Column) -> Column:
    return count_chars_not_matching(text, r"\P{Lu}") > 0.5 * F.length(text)


def _has_repeated_words(text: Column) -> Column:
    """Detect duplicate words in short texts, which can be repetitive without a repeated 5-gram."""
    is_repetitive = let(
        extract_words(text), lambda words: 2 * count_duplicates(words) >= F.size(words)
    )
    return F.octet_length(text).between(1, _SHORT_TEXT_BYTES) & is_repetitive


def _has_many_ellipsis_lines(text: Column) -> Column:
    def exceeds_threshold(lines: Column) -> Column:
        truncated = F.filter(
            lines, lambda line: line.endswith("...") | line.endswith("\u2026")
        )
        return F.size(truncated) > F.greatest(0.3 * F.size(lines), F.lit(2))

    return let(extract_nonblank_lines(text), exceeds_threshold)


# Reject texts with fewer than 10 words, or with over 20% of their words in repeated 5-grams.
BASE_RULES = (
    QualityRule("too_few_words", _has_too_few_words),
    QualityRule("repeated_phrases", _has_repeated_phrases),
)
# Heuristics for markup, tables, menus and teasers. Symbol and line rules need at least three hits.
STYLE_RULES = (
    QualityRule("many_symbols", _has_many_symbols),
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule("mostly_digits", _is_mostly_digits),
    QualityRule("mostly_capitals", _is_mostly_uppercase),
    QualityRule("stammering", _has_repeated_words),
    QualityRule("trailing_off", _has_many_ellipsis_lines),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Order `rules` by cost and rejection rate on about `sample_rows` random documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    trials = docs.select(text_column().alias("text")).sample(fraction, seed=0)
    trials = trials.select(
        let(F.col("text"), lambda text: _time_rules(text, rules)).alias("trial")
    )
    timestamps = F.col("trial.clock")
    outcomes = (
        trials.groupBy(F.slice("trial.rejects", 2, len(rules)))
        .agg(
            F.count("*"),
            *(F.sum(timestamps[i + 1] - timestamps[i]) for i in range(len(rules))),
        )
        .collect()
    )
    n_sampled = max(sum(row[1] for row in outcomes), 1)
    costs = [sum(row[2 + i] for row in outcomes) / n_sampled for i in range(len(rules))]
    return order_rules(rules, costs, {tuple(row[0]): row[1] for row in outcomes})


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order rules by rejections per unit cost, breaking ties by lower cost.

    `outcomes` maps each combination of per-rule rejection flags to a text count. A rule is scored
    only on the texts that reach it, so one made redundant by an earlier rule moves to the end.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_rejected = {
            i: sum(n for flags, n in outcomes.items() if flags[i]) for i in remaining
        }
        best = max(
            remaining, key=lambda i: (n_rejected[i] / max(costs[i], 1), -costs[i])
        )
        rejection_rate = n_rejected[best] / max(sum(outcomes.values()), 1)
        steps.append(CascadeStep(rules[best], costs[best], rejection_rate))
        outcomes = {flags: n for flags, n in outcomes.items() if not flags[best]}
        remaining.remove(best)
    return steps


def first_failed_rule(text: Column, cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects a text, or null; later rules are skipped."""

    def evaluate_rules(bound_text: Column) -> Column:
        failures = (
            F.when(step.rule.rejects(bound_text), step.rule.name) for step in cascade
        )
        return F.coalesce(*failures, F.lit(None).cast("string"))

    return let(text, evaluate_rules)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = STYLE_RULES
) -> DataFrame:
    """Return the rows that `build_quality_report` marks as kept, preserving all columns."""
    cascade = plan_cascade(docs, [*BASE_RULES, *rules])
    return docs.filter(first_failed_rule(text_column(), cascade).isNull())


def build_quality_report(
    docs: DataFrame, rules: Sequence[QualityRule] = STYLE_RULES
) -> DataFrame:
    """Return `doc_id`, five full-text counts, `base_failed` and `kept` for each row.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`. The
    base rules are evaluated from them, and only texts that pass enter the cascade of `rules`. Null
    or empty texts get zero counts and fail. Duplicate rows and rows with null ids are evaluated
    independently, and empty input yields empty output. A text of n words takes O(n log n) time.
    """
    cascade = plan_cascade(docs, rules)
    text, words = F.col("text"), F.col("words")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")
    )
    return (
        select_id_and_text(docs)
        .withColumn("words", extract_words(text))
        .withColumn("windows", hash_windows(words))
        .withColumns(
            {
                "n_words": F.size(words).cast("bigint"),
                "word_chars": count_chars(words),
                "n_symbols": count_matches(text, SYMBOL),
                "n_dup_lines": count_duplicates(extract_nonblank_lines(text)),
                "n_repeat_words": count_repeated_words(F.col("windows")),
            }
        )
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~F.col("base_failed") & first_failed_rule(text, cascade).isNull()
        )
        .drop("text", "words", "windows")
    )


def _time_rules(text: Column, rules: Sequence[QualityRule]) -> Column:
    """Return an initial executor timestamp, followed by each rule's result and end timestamp."""
    flags = [
        F.lit(False),
        *(F.coalesce(rule.rejects(text), F.lit(False)) for rule in rules),
    ]
    timestamp = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    return F.array(
        *(F.struct(flag.alias("rejects"), timestamp.alias("clock")) for flag in flags)
    )
