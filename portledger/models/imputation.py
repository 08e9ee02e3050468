"""Impute missing tariff codes and values using models trained on the lines that have them.

Lines in the holdout year are scored but excluded from training, so each run reports its own
accuracy: `split` is `train`, `test`, or `fill` for lines whose target is missing.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import (
    all_not_null,
    leader,
    line_count,
    price_per_litre,
    total,
    sum_columns,
)
from portledger.functions.periods import REPORTING_PERIOD
from portledger.functions.tariffs import tariff_heading
from portledger.functions.text import words
from portledger.models.phrase_classifier import classify, train_phrase_model
from portledger.operators.joins import lookup_join
from portledger.session import run_concurrently
from portledger.workspace import SizedTable, materialize, materialize_with_stats

HOLDOUT_YEAR = REPORTING_PERIOD.years[-1]
# Prior weight: at this many lines, a group's mean price and its parent's estimate weigh equally.
_PRIOR_LINES = 2


def predict_tariff_codes(
    lines: DataFrame, holdout_year: int | None = HOLDOUT_YEAR
) -> DataFrame:
    """Return lines with a description, adding `split`, `predicted_partida` and the deciding `phrase`.

    `confidence` is that phrase's score. Texts with no known phrase default to the most frequent code.
    """
    lines_with_text = lines.filter(all_not_null("producto_raw")).withColumns(
        {"split": _split("partida", holdout_year), "text": F.upper("producto_raw")}
    )
    label = F.when(F.col("split") == "train", F.col("partida")).alias("label")
    texts = materialize(
        lines_with_text.groupBy("text", label).agg(line_count()), "descriptions"
    )
    examples = texts.filter(all_not_null("label"))

    text_id = {"text_id": F.xxhash64("text")}
    distinct_texts = texts.select("text").distinct().withColumns(text_id)
    predictions = classify(distinct_texts, train_phrase_model(examples), key="text_id")
    text_counts = (
        texts.withColumns(text_id)
        .groupBy("text_id")
        .agg(F.sum("n_lines").alias("n_uses"))
    )
    predictions = text_counts.join(predictions, "text_id", "left")
    code_counts = examples.groupBy("label").agg(*sum_columns("n_lines"))
    most_frequent_code = code_counts.agg(leader("label", "n_lines")["name"]).scalar()
    return (
        lookup_join(
            lines_with_text.withColumns(text_id),
            predictions,
            ["text_id"],
            counted_by="n_uses",
        )
        .withColumn("predicted_partida", F.coalesce("label", most_frequent_code))
        .drop("text", "text_id", "label", "n_uses")
    )


def find_disputed_codes(lines: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Find each importer's declared tariff headings that differ from a high-confidence prediction.

    Only the four-digit heading is compared, since it determines the taxes and report category.
    `phrase` is the highest-confidence phrase supporting the suggested heading.
    """
    declared = tariff_heading(F.col("partida")).alias("declared_hs4")
    suggested = tariff_heading(F.col("predicted_partida")).alias("suggested_hs4")
    return (
        predict_tariff_codes(lines, holdout_year=None)
        .filter((declared != suggested) & (F.col("confidence") >= min_confidence))
        .groupBy("importador", declared, suggested)
        .agg(
            line_count(),
            total("fob_usd").cast("double").alias("fob_usd"),
            leader("phrase", "confidence")["name"].alias("phrase"),
        )
    )


def estimate_values(lines: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Return lines with positive litres and a positive or null value, adding `split` and `estimated_usd`.

    Log price per litre is estimated hierarchically by tariff code, beverage type, supplier and
    full description. Each group's mean is shrunk towards its parent's estimate, so sparse and
    unseen groups fall back to the parent level.
    """
    tokens = words(F.upper("producto_raw"), min_letters=3)
    features = [F.col("partida"), F.get(tokens, 0), F.col("proveedor"), tokens]
    group_keys = {
        f"group_{n}": F.xxhash64(*features[:n]) for n in range(1, len(features) + 1)
    }
    *parent_keys, leaf_key = group_keys

    value = F.col("fob_usd")
    eligible_lines = lines.filter(
        (F.col("cantidad_litros") > 0) & (value.isNull() | (value > 0))
    )
    eligible_lines = eligible_lines.withColumns(
        {"split": _split("fob_usd", holdout_year), **group_keys}
    )
    log_price = F.when(F.col("split") == "train", F.log(price_per_litre()))
    leaf_stats = eligible_lines.groupBy(*group_keys).agg(
        F.count(log_price), total(log_price), line_count()
    )
    leaf_stats = materialize_with_stats(
        leaf_stats.toDF(*group_keys, "n", "logs", "n_uses"), "price-groups"
    )

    def roll_up(key: str) -> SizedTable:
        level_stats = (
            leaf_stats.rows.groupBy(key).sum("n", "logs").toDF(key, "its_n", "its_logs")
        )
        return materialize_with_stats(level_stats, "price-groups")

    def shrink_mean(count_col: str, sum_col: str) -> Column:
        return (F.col(sum_col) + _PRIOR_LINES * F.col("estimate")) / (
            F.col(count_col) + _PRIOR_LINES
        )

    parent_stats = run_concurrently(
        lines.sparkSession, *(partial(roll_up, k) for k in parent_keys)
    )
    global_mean = leaf_stats.rows.agg(F.try_divide(F.sum("logs"), F.sum("n"))).scalar()
    estimates = leaf_stats.rows.withColumn("estimate", global_mean)
    for key, level_stats in zip(parent_keys, parent_stats):
        estimates = (
            lookup_join(estimates, level_stats, [key], spread_by=leaf_key)
            .withColumn("estimate", shrink_mean("its_n", "its_logs"))
            .drop("its_n", "its_logs")
        )
    price = F.exp(shrink_mean("n", "logs")).alias("price")
    prices = estimates.select(*group_keys, price, "n_uses")
    return (
        lookup_join(eligible_lines, prices, list(group_keys), counted_by="n_uses")
        .withColumn("estimated_usd", F.col("cantidad_litros") * F.col("price"))
        .drop("price", "n_uses", *group_keys)
    )


def _split(target_col: str, holdout_year: int | None) -> Column:
    is_holdout = F.col("anio") == holdout_year
    return (
        F.when(F.col(target_col).isNull(), "fill")
        .when(is_holdout, "test")
        .otherwise("train")
    )
