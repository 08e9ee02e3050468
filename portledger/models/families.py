"""Discover product families among descriptions that match no product rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import (
    all_not_null,
    leader,
    line_count,
    total,
    sum_columns,
)
from portledger.functions.text import strip_accents, words
from portledger.models.phrase_classifier import (
    classify,
    train_phrase_model,
    extract_phrases,
)
from portledger.operators.joins import lookup_join
from portledger.report.enrichment import with_product
from portledger.workspace import materialize

# Stop words for packaging, size, strength and lot, which do not indicate the beverage type.
PACKAGING_WORDS = (
    "ML CL LT LTS LITRO LITROS OZ ALC VOL GL LOTE SABOR CAJA CAJAS LATA LATAS BOTELLA BOTELLAS"
).split()
# Words allowed inside a name, but not at its start or end.
CONNECTORS = "DE DEL CON SIN EN PARA POR AL EL LA LOS LAS".split()

# Minimum classifier confidence to assign a text without a seed phrase to a family.
_MIN_CONFIDENCE = 0.9
# A prefix is treated as a misspelling if another one edit away is this many times as frequent.
_MISSPELLING_RATIO = 10
# A family name is extended while at least this share of its texts have the same next word.
_NAME_COVERAGE = 0.55
# Keyword thresholds: coverage is the share of the family's descriptions containing the keyword;
# precision is the share of descriptions containing the keyword that belong to the family.
_MIN_KEYWORD_COVERAGE = 0.05
_MIN_PRECISION = 0.9
_MIN_KEYWORD_LENGTH = 4


def discover_families(lines: DataFrame, min_support: int = 3) -> DataFrame:
    """Return one row per family with a proposed name, keywords, size, value and example.

    Descriptions usually start with the beverage type, while brands, flavours and packaging can
    appear anywhere. A unigram or bigram therefore seeds a family if it is a prefix of at least
    half the distinct normalised texts containing it, and of at least `min_support` texts. Texts
    without a seed phrase are assigned to a family if the classifier is confident enough.

    Each row is intended to become `ProductRule(family, any_of=keywords)`, so keywords are evaluated
    with that rule's matching logic, and families without a precise keyword are not proposed. The
    rest are reported under a null `family`, so totals reconcile with all unmatched descriptions.
    """
    content_words = F.filter(
        words(strip_accents(F.upper("producto_raw")), min_letters=2),
        lambda word: ~word.isin(PACKAGING_WORDS),
    )
    descriptions = materialize(
        with_product(lines.filter(all_not_null("producto_raw")))
        .groupBy("producto_raw")
        .agg(line_count(), *sum_columns("fob_usd"), F.max("rule_no").alias("rule_no"))
        .filter(F.col("rule_no").isNull())
        .withColumn("text", F.array_join(content_words, " ")),
        "descriptions",
    )
    texts = descriptions.groupBy("text").agg(*sum_columns("n_lines"))
    seeds = _seed_families(texts, min_support)
    predictions = classify(
        texts.join(seeds, "text", "left_anti"), train_phrase_model(seeds)
    )
    predictions = predictions.filter(F.col("confidence") >= _MIN_CONFIDENCE)
    membership = seeds.select("text", "label").unionByName(
        predictions.select("text", "label")
    )
    members = materialize(descriptions.join(membership, "text", "left"), "members")
    family_stats = members.groupBy("label").agg(
        F.count("*").alias("n_descriptions"),
        *sum_columns("n_lines", "fob_usd"),
        leader("producto_raw", "n_lines").alias("example"),
    )
    return (
        family_stats.join(
            _extract_keywords(members, _build_family_names(seeds), family_stats),
            "label",
            "left",
        )
        .groupBy("family", "keywords")
        .agg(
            *sum_columns("n_descriptions", "n_lines"),
            total("fob_usd").cast("double").alias("fob_usd"),
            F.min("example")["name"].alias("example"),
        )
    )


def _seed_families(texts: DataFrame, min_support: int) -> DataFrame:
    """Return texts containing a seed phrase, with the most frequent such phrase as their `label`."""
    text = F.col("text")
    phrase = F.col("phrase")
    prefix_count = F.col("n_opened")
    occurrences = texts.select(
        text, "n_lines", F.explode(extract_phrases(text)).alias("phrase")
    )
    prefixes = materialize(
        occurrences.groupBy(phrase)
        .agg(
            F.count_if(
                _pad_with_spaces(text).startswith(_pad_with_spaces(phrase))
            ).alias("n_opened"),
            F.count("*").alias("n_wordings"),
        )
        .filter(
            (prefix_count >= min_support)
            & ~F.substring_index(phrase, " ", 1).isin(CONNECTORS)
        )
        .withColumn("label", F.when(2 * prefix_count >= F.col("n_wordings"), phrase)),
        "openers",
    )
    # Symmetric delete: phrases one edit apart match after deleting at most one character from each.
    positions = F.sequence(F.lit(1), F.length(phrase) + 1)
    deletion_hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(phrase, F.lit(""), pos, 1))
    )
    variants = prefixes.withColumn("variant", F.explode(deletion_hashes))
    most_frequent = variants.groupBy("variant").agg(
        F.max(F.struct(prefix_count, "label")).alias("usual")
    )
    is_misspelling = F.col("usual.n_opened") >= _MISSPELLING_RATIO * prefix_count
    seed_phrases = (
        variants.join(most_frequent, "variant")
        .groupBy(phrase, "n_wordings")
        .agg(
            F.max(
                F.when(is_misspelling, F.col("usual")).otherwise(
                    F.struct(prefix_count, "label")
                )
            )
        )
        .toDF("phrase", "n_wordings", "founder")
        .filter(all_not_null("founder.label"))
    )
    seeds = (
        lookup_join(
            occurrences,
            seed_phrases,
            ["phrase"],
            spread_by="text",
            counted_by="n_wordings",
        )
        .groupBy("text", "n_lines")
        .agg(leader("founder.label", "founder.n_opened")["name"].alias("label"))
    )
    return materialize(seeds, "families")


def _build_family_names(seeds: DataFrame) -> DataFrame:
    """Build a `family` name from each `label` and the words that usually follow it."""
    text = _pad_with_spaces(F.col("text"))
    start = F.position(_pad_with_spaces(F.col("label")), text)
    suffix_words = F.posexplode(F.split(F.trim(F.substr(text, start)), " ")).alias(
        "place", "word"
    )
    word_counts = (
        seeds.filter(start > 0)
        .select("label", suffix_words)
        .groupBy("label", "place", "word")
        .count()
    )
    label_counts = word_counts.filter(F.col("place") == 0).select(
        "label", F.col("count").alias("size")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    contiguous_prefix = F.array_join(
        F.filter(sorted_words, lambda x, i: x.place == i)["word"], " "
    )
    name = F.regexp_replace(contiguous_prefix, f"(?: (?:{'|'.join(CONNECTORS)}))+$", "")
    frequent_words = word_counts.join(label_counts, "label").filter(
        F.col("count") >= _NAME_COVERAGE * F.col("size")
    )
    return frequent_words.groupBy("label").agg(name.alias("family"))


def _extract_keywords(
    members: DataFrame, family_names: DataFrame, family_stats: DataFrame
) -> DataFrame:
    """Return `label`, `family` and `keywords`: high-precision spellings of phrases in the name."""
    text = F.upper("producto_raw")
    keyword = F.col("keyword")
    spellings = members.select(
        "label", F.explode(extract_phrases(text)).alias("keyword")
    ).distinct()
    candidates = (
        spellings.filter(F.length(keyword) >= _MIN_KEYWORD_LENGTH)
        .join(family_names, "label")
        .filter(
            _pad_with_spaces(F.col("family")).contains(
                _pad_with_spaces(strip_accents(keyword))
            )
        )
        .withColumn("anchor", F.left(keyword, F.lit(_MIN_KEYWORD_LENGTH)))
    )
    char_ngrams = F.regexp_extract_all(
        text, F.lit(f"(?=(.{{{_MIN_KEYWORD_LENGTH}}}))."), 1
    )
    probes = members.select(
        F.col("label").alias("own_label"),
        text.alias("text"),
        F.explode(F.array_distinct(char_ngrams)).alias("anchor"),
    )
    true_positives = F.col("n_inside")
    keywords_by_coverage = F.sort_array(
        F.collect_list(F.struct(-true_positives, keyword))
    )["keyword"]

    def is_non_redundant(candidate: Column) -> Column:
        return ~F.exists(
            "keywords", lambda other: (other != candidate) & candidate.contains(other)
        )

    return (
        lookup_join(probes, candidates, ["anchor"], spread_by="text")
        .filter(F.col("text").contains(keyword))
        .groupBy("label", "family", keyword)
        .agg(
            F.count_if(F.col("own_label") == F.col("label")).alias("n_inside"),
            line_count(),
        )
        .join(family_stats.select("label", "n_descriptions"), "label")
        .filter(true_positives >= _MIN_PRECISION * F.col("n_lines"))
        .filter(true_positives >= _MIN_KEYWORD_COVERAGE * F.col("n_descriptions"))
        .groupBy("label", "family")
        .agg(keywords_by_coverage.alias("keywords"))
        .withColumn("keywords", F.filter("keywords", is_non_redundant))
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))
