"""Detect licences sentence by sentence, using only native Spark expressions and no shuffle.

Each text is split into sentences. Those containing legal keywords are normalised and mapped to the
IDs of known licence sentences, and rules are matched in order against the sequence of IDs.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.llm.corpus import select_id_and_text
from portledger.llm.expressions import let
from portledger.llm.license_rules import (
    LEGAL_KEYWORDS,
    NORMALISATION_RULES,
    RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"
# Matches terminal punctuation before whitespace (except in abbreviations), or a line that is blank
# or has only comment markers. A single newline is not a boundary, as notices are usually wrapped.
_SENTENCE_END = r"[.!?](?=\s)(?<!\b(?:v|ver|inc|ltd|co)\.)|\n[ \t\r#*/;-]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return `doc_id`, `licenses`, the effective `license`, `usage` and `sentence_ids` per row.

    `sentence_ids` lists the legal sentences in order. A sentence that matches no pattern is listed
    as `unknown` and interrupts a rule's sequence. `licenses` is deduplicated and sorted strictest
    first, then by name. `license` is its first entry and `usage` is that licence's usage category.
    If no licence matches, `usage` is `unknown` when there is legal text and `none` otherwise,
    including for null or empty text.

    Licences joined by "and" or "or" all count, so the strictest also applies to dual licensing.
    Texts are scanned in full. Each input row yields one output row, including duplicates and rows
    with a null ID.
    """
    undefined = {name for rule in rules for name in rule.sentences} - set(
        sentence_patterns
    )
    if undefined:
        raise ValueError(f"rules refer to undefined sentences: {sorted(undefined)}")
    sentence_ids = let(
        F.lower("text"), lambda text: _extract_sentence_ids(text, sentence_patterns)
    )
    strictest_match = F.get("matches", 0)
    fallback_usage = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return (
        select_id_and_text(docs)
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("matches", _matching_rules(F.col("sentence_ids"), rules))
        .select(
            "doc_id",
            F.col("matches.license").alias("licenses"),
            strictest_match.license.alias("license"),
            F.coalesce(
                F.get(F.lit(list(USAGE_CATEGORIES)), strictest_match.precedence),
                fallback_usage,
            ).alias("usage"),
            "sentence_ids",
        )
    )


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a lowercase sentence to the canonical form that the sentence patterns expect."""
    normalised = F.replace(sentence, F.lit("\u00a9"), F.lit(" copyright "))
    normalised = F.regexp_replace(normalised, r"[^\p{L}\p{N}]+", " ")
    for pattern, replacement in NORMALISATION_RULES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return normalised


def _extract_sentence_ids(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    def match_patterns(normalised: Column) -> Column:
        # Headings and list items lack terminal punctuation, so one split may hold several sentences.
        positions = F.array(
            *(
                F.regexp_instr(normalised, F.lit(pattern))
                for pattern in sentence_patterns.values()
            )
        )
        candidates = F.arrays_zip(
            positions.alias("place"), F.lit(list(sentence_patterns)).alias("id")
        )
        matched_ids = F.sort_array(
            F.filter(candidates, lambda x: x.place > 0)
        ).getField("id")
        return let(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
        )

    legal_sentences = F.filter(F.split(text, _SENTENCE_END), _has_legal_keywords)
    ids = F.flatten(
        F.transform(
            legal_sentences,
            lambda sentence: let(normalise_sentence(sentence), match_patterns),
        )
    )
    return F.when(_has_legal_keywords(text), ids).otherwise(F.array())


def _has_legal_keywords(text: Column) -> Column:
    conditions = (
        text.contains(substring) & text.rlike(pattern)
        for substring, pattern in LEGAL_KEYWORDS.items()
    )
    return reduce(or_, conditions)


def _matching_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the sorted, distinct (`precedence`, `license`) structs of the matching rules."""
    encoded_sequences = [
        "".join(f"<{name}>" for name in rule.sentences) for rule in rules
    ]
    rule_table = F.arrays_zip(
        F.lit(encoded_sequences).alias("spelling"),
        F.lit([USAGE_CATEGORIES.index(rule.usage) for rule in rules]).alias(
            "precedence"
        ),
        F.lit([rule.license for rule in rules]).alias("license"),
    )
    empty_matches = F.array().cast("array<struct<precedence: int, license: string>>")

    def build_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("rest"), matches.alias("matches"))

    def apply_rule(state: Column, rule: Column) -> Column:
        match = F.struct(
            rule.precedence.alias("precedence"), rule.license.alias("license")
        )
        remaining = F.replace(state.rest, rule.spelling, F.lit("<>"))
        next_state = build_state(remaining, F.array_append(state.matches, match))
        return F.when(state.rest.contains(rule.spelling), next_state).otherwise(state)

    encoded_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    matches = F.aggregate(
        rule_table, build_state(encoded_ids, empty_matches), apply_rule
    ).getField("matches")
    has_legal_text = F.size(sentence_ids) > 0
    return F.when(has_legal_text, F.sort_array(F.array_distinct(matches))).otherwise(
        empty_matches
    )
