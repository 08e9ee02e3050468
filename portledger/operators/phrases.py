"""Match texts against a table of keyword rules without a cross join."""

import re
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.operators.joins import lookup_join
from portledger.workspace import SizedTable, materialize_with_stats

# Maximum size of a rule table that is compiled into an automaton and broadcast.
MAX_AUTOMATON_BYTES = 4 << 20
# Larger tables are joined on an anchor: a prefix of this length from each rule's longest term.
_ANCHOR_LENGTH = 4


def with_best_rule(
    rows: DataFrame,
    text: str,
    rules: DataFrame,
    whole_words: bool = False,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add to each row the columns of the best rule whose terms all occur in its `text` column.

    `rows` need a unique `row_id`. `rules` need a unique bigint `rule_id`, a `precedence` and a
    `terms` array, and may have other columns. The lowest precedence wins, then the lowest id. Terms
    are matched literally; null and empty terms are ignored, and a rule without terms never matches.
    With `whole_words`, an occurrence must not be adjacent to a letter or digit.
    """
    terms = F.array_distinct(F.filter("terms", lambda term: F.length(term) > 0))
    valid_rules = materialize_with_stats(
        rules.withColumn("terms", terms).filter(F.size("terms") > 0), "rules"
    )
    matcher = (
        _match_by_automaton
        if 0 < valid_rules.n_bytes <= max_automaton_bytes
        else _match_by_join
    )
    outputs = valid_rules.select(*rules.drop("precedence", "terms").columns)
    return lookup_join(
        matcher(rows, text, valid_rules, whole_words), outputs, ["rule_id"], "left"
    )


def _match_by_automaton(
    rows: DataFrame, text: str, rules: SizedTable, whole_words: bool
) -> DataFrame:
    """Match all rules in a single Aho-Corasick pass over each text, without a shuffle."""
    automaton = ahocorasick.Automaton()
    by_longest_term = defaultdict(list)
    for rule in rules.rows.select("precedence", "rule_id", "terms").collect():
        sort_key = (rule.precedence, rule.rule_id)
        by_longest_term[max(rule.terms, key=len)].append(
            (sort_key, frozenset(rule.terms))
        )
        for term in rule.terms:
            automaton.add_word(term, term)
    automaton.make_automaton()
    rules_bc = rows.sparkSession.sparkContext.broadcast(
        (automaton, dict(by_longest_term))
    )

    @F.arrow_udf("bigint")
    def find_rule_ids(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        rule_ids = [
            _find_best_rule(*rules_bc.value, whole_words, t)
            for t in encoded.dictionary.tolist()
        ]
        return pa.array(rule_ids, pa.int64()).take(encoded.indices)

    # Mark the UDF nondeterministic so that pushdown of a later filter cannot evaluate it twice.
    return rows.withColumn("rule_id", find_rule_ids.asNondeterministic()(text))


def _find_best_rule(
    automaton: ahocorasick.Automaton,
    by_longest_term: dict,
    whole_words: bool,
    text: str,
) -> int | None:
    found_terms = {
        term
        for end_index, term in automaton.iter(text)
        if not whole_words
        or _has_word_boundaries(text, end_index + 1 - len(term), end_index + 1)
    }
    candidates = (
        rule for term in found_terms for rule in by_longest_term.get(term, ())
    )
    matches = [sort_key for sort_key, terms in candidates if terms <= found_terms]
    return min(matches)[1] if matches else None


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    adjacent_chars = text[max(start - 1, 0) : start] + text[end : end + 1]
    return not any(char.isalpha() or char.isdecimal() for char in adjacent_chars)


def _contains_whole_word(text: str, term: str) -> bool:
    starts = (match.start() for match in re.finditer(f"(?={re.escape(term)})", text))
    return any(_has_word_boundaries(text, start, start + len(term)) for start in starts)


def _match_by_join(
    rows: DataFrame, text: str, rules: SizedTable, whole_words: bool
) -> DataFrame:
    """Join each text's n-grams to the prefix of each rule's longest term, then check all terms."""
    text_col = F.col(text)
    by_length = F.transform(
        "terms", lambda term: F.struct(F.length(term), term.alias("term"))
    )
    rule_index = rules.rows.select(
        F.substring(F.array_max(by_length)["term"], 1, _ANCHOR_LENGTH).alias("_anchor"),
        F.struct("precedence", "rule_id").alias("_order"),
        "terms",
    )
    rule_index = materialize_with_stats(
        rule_index, "anchors", shortest=F.min(F.length("_anchor"))
    )
    lengths = range(
        rule_index.statistics["shortest"] or _ANCHOR_LENGTH, _ANCHOR_LENGTH + 1
    )

    def extract_ngrams(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text_col))
        return F.transform(starts, lambda start: F.substring(text_col, start, length))

    @F.arrow_udf("boolean")
    def contains_all_whole_words(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.tolist(), term_lists.tolist())
        results = (
            all(_contains_whole_word(value, term) for term in terms)
            for value, terms in pairs
        )
        return pa.array(results, pa.bool_())

    anchors = F.array_distinct(F.concat(*map(extract_ngrams, lengths)))
    probes = rows.select("row_id", text, F.explode(anchors).alias("_anchor"))
    matches = lookup_join(probes, rule_index, ["_anchor"])
    matches = matches.filter(F.forall("terms", lambda term: text_col.contains(term)))
    if whole_words:
        # Check word boundaries in Python: the JVM's Unicode version classifies letters differently.
        matches = matches.filter(contains_all_whole_words(text_col, "terms"))
    best_matches = matches.groupBy("row_id").agg(
        F.min("_order")["rule_id"].alias("rule_id")
    )
    return rows.join(best_matches, "row_id", "left")
