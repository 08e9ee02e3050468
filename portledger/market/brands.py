"""Import metrics for competitor brands, matched by name in product descriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    is_priced,
    line_count,
    ratio,
    share_pct,
    total,
    sum_columns,
)
from portledger.operators.phrases import with_best_rule


def with_brand(lines: DataFrame, brands: DataFrame, *attributes: str) -> DataFrame:
    """Add the matching brand's `brand_id` and `attributes` to each line, or null if unmatched.

    Matching is case-insensitive and on whole words. The longest name takes precedence, then the
    lowest id, which distinguishes a line extension from the parent brand that prefixes its name.
    """
    rules = brands.select(
        F.col("brand_id").alias("rule_id"),
        (-F.length("marca")).alias("precedence"),
        F.array(F.upper("marca")).alias("terms"),
        *attributes,
    )
    lines_with_text = lines.withColumn("_text", F.upper("producto_raw"))
    matched = with_best_rule(lines_with_text, "_text", rules, whole_words=True)
    return matched.drop("_text").withColumnRenamed("rule_id", "brand_id")


def competitor_matrix(lines: DataFrame, brands: DataFrame) -> DataFrame:
    """Join each brand's retail attributes to its line count, value, importer count and import price."""
    price = ratio(total("fob_usd", is_priced()), total("cantidad_litros", is_priced()))
    imports = (
        with_brand(lines, brands)
        .groupBy("brand_id")
        .agg(
            line_count(),
            total("fob_usd").cast("double").alias("fob_usd"),
            F.count_distinct("importador").alias("n_importadores"),
            price.alias("usd_per_litre"),
        )
    )
    matrix = brands.join(imports, "brand_id", "left")
    return matrix.fillna(0, ["n_lines", "fob_usd", "n_importadores"])


def formulation_mix(lines: DataFrame, brands: DataFrame) -> DataFrame:
    """Aggregate branded value by year and alcohol base, keeping a null base as a separate group."""
    mix = (
        with_brand(lines.filter(all_not_null("anio")), brands, "formulacion")
        .filter(all_not_null("brand_id"))
        .groupBy("anio", "formulacion")
        .agg(
            F.count_distinct("brand_id").alias("n_brands"),
            *sum_columns("fob_usd", "cantidad_litros"),
        )
    )
    share = share_pct("fob_usd", F.sum("fob_usd").over(Window.partitionBy("anio")))
    return cast_to_double(
        mix.withColumn("share_pct", share), "fob_usd", "cantidad_litros"
    )
