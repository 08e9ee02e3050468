"""Decision list classifier over unigrams and bigrams, stored as a table for any number of labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import leader
from portledger.functions.text import words
from portledger.operators.joins import lookup_join

# A phrase seen in this many distinct texts gets a confidence of half its label purity.
_CONFIDENCE_SMOOTHING = 2


def train_phrase_model(examples: DataFrame) -> DataFrame:
    """Return each `phrase` with its most frequent `label` and a `confidence` between 0 and 1.

    `examples` has one row per `text` and non-null `label`, with the line count in `n_lines`.
    """
    top_label = leader("label", "n_lines")
    purity = top_label["amount"] / F.sum("n_lines")
    support_weight = F.sum("n_texts") / (F.sum("n_texts") + _CONFIDENCE_SMOOTHING)
    return (
        examples.withColumn("phrase", F.explode(extract_phrases(F.col("text"))))
        .groupBy("phrase", "label")
        .agg(F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_texts"))
        .groupBy("phrase")
        .agg(
            top_label["name"].alias("label"),
            (purity * support_weight).alias("confidence"),
        )
    )


def classify(texts: DataFrame, model: DataFrame, key: str = "text") -> DataFrame:
    """Return `confidence`, `phrase` and `label` for each `text`'s highest-confidence match, if any.

    Texts are identified by the `key` column, the only column shuffled along with each phrase.
    """
    phrases = texts.select(
        key, F.explode(extract_phrases(F.col("text"))).alias("phrase")
    )
    return (
        lookup_join(phrases, model, ["phrase"], spread_by=key)
        .groupBy(key)
        .agg(F.max(F.struct("confidence", "phrase", "label")).alias("best"))
        .select(key, "best.*")
    )


def extract_phrases(text: Column) -> Column:
    """Extract distinct words of two or more letters and their single-space-separated bigrams."""
    bigrams = F.regexp_extract_all(
        text, F.lit(r"(?<!\p{L})(?=(\p{L}{2,}+ \p{L}{2,}+))"), 1
    )
    return F.array_union(words(text, min_letters=2), bigrams)
