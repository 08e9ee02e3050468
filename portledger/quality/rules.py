"""Coverage metrics for the product classification rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions import products
from portledger.functions.measures import line_count, total, sum_columns
from portledger.functions.products import PRODUCT_RULES, ProductRule
from portledger.functions.text import strip_accents
from portledger.report.enrichment import with_product


def rule_coverage(
    lines: DataFrame, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> DataFrame:
    """Count lines per rule: matched, shadowed by an earlier rule, or missed only due to accents."""
    text = F.col("text")
    first_match = F.col("winner")
    rule_no = F.col("rule_no")
    matching_rules = F.array(
        *(F.when(rule.matches(text), n) for n, rule in enumerate(rules, 1))
    )
    unaccented_match = F.array(
        products.first_matching_rule_index(F.col("plain"), rules)
    )
    matches = (
        lines.groupBy("producto_raw")
        .agg(line_count(), *sum_columns("fob_usd"))
        .withColumn("text", products.normalise_description(F.col("producto_raw")))
        .withColumn("matching", matching_rules)
        .withColumn("winner", F.array_min("matching"))
        .withColumn("plain", strip_accents(F.when(first_match.isNull(), text)))
        .select(
            F.explode(
                F.when(first_match.isNull(), unaccented_match).otherwise(
                    F.col("matching")
                )
            ),
            "winner",
            "n_lines",
            "fob_usd",
        )
        .withColumnRenamed("col", "rule_no")
        .filter(rule_no.isNotNull())
    )
    all_rules = lines.sparkSession.range(1, len(rules) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("rule_no")
    )
    return (
        matches.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_no")
        .agg(
            products.rule_label(rule_no, rules).alias("producto"),
            total("n_lines", first_match == rule_no).alias("n_won"),
            total("fob_usd", first_match == rule_no).cast("double").alias("fob_won"),
            F.count_if(first_match == rule_no).alias("n_descriptions"),
            total("n_lines", first_match < rule_no).alias("n_shadowed"),
            total("n_lines", first_match.isNull()).alias("n_accent_missed"),
        )
    )


def count_unmatched_products(
    lines: DataFrame, ignored: Sequence[str] = ()
) -> DataFrame:
    """Count the lines that match no built-in rule by `producto`, excluding `ignored` products."""
    # Count instead of filtering: a pushed-down filter would normalise the text once per keyword.
    should_count = F.col("rule_no").isNull() & ~F.col("producto").isin(*ignored)
    counts = (
        with_product(lines)
        .groupBy("producto")
        .agg(F.count_if(should_count).alias("n_lines"))
    )
    return counts.filter(F.col("n_lines") > 0)


def find_frequent_unmatched_products(
    lines: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return products that account for at least 1 / `share_denominator` of unmatched lines."""
    counts = count_unmatched_products(lines)
    total_unmatched = counts.agg(F.sum("n_lines")).scalar()
    return counts.filter(F.col("n_lines") * share_denominator >= total_unmatched)
