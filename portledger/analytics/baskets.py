"""Market basket analysis of products shipped on the same declaration."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portledger.functions.measures import all_not_null
from portledger.functions.products import MISSING_DESCRIPTION
from portledger.operators.joins import lookup_join
from portledger.schema import empty_frame
from portledger.workspace import materialize, materialize_with_stats

_RESULT_SCHEMA = "productos array<string>, n_docs bigint, lift double"


def find_frequent_itemsets(
    lines: DataFrame, min_docs: int = 3, support_divisor: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more products, with their count and lift.

    An itemset must appear on at least `min_docs` declarations and have a support of at least
    1 / `support_divisor`. Infrequent products are pruned before baskets are collected, which bounds
    the number of products at `support_divisor` times the mean basket size, however large a single
    declaration is. FP-growth then mines the itemsets without enumerating each basket's combinations.
    """
    basket_items = (
        lines.filter(all_not_null("nro_doc")).select("nro_doc", "producto").distinct()
    )
    basket_items = materialize(basket_items, "basket-contents")
    n_declarations = basket_items.select("nro_doc").distinct().count()
    min_support_count = max(min_docs, math.ceil(n_declarations / support_divisor))

    frequent_products = materialize_with_stats(
        basket_items.filter(~F.col("producto").isin(MISSING_DESCRIPTION, ""))
        .groupBy("producto")
        .agg(F.count("*").alias("n_alone"))
        .filter(F.col("n_alone") >= min_support_count),
        "frequent-products",
    )
    baskets = materialize_with_stats(
        lookup_join(
            basket_items,
            frequent_products,
            ["producto"],
            "left_semi",
            spread_by="nro_doc",
        )
        .groupBy("nro_doc")
        .agg(F.collect_list("producto").alias("items"))
        .filter(F.size("items") > 1)
        .select("items"),
        "baskets",
    )
    if baskets.n_rows < min_support_count:
        return empty_frame(lines.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))

    # Subtract 0.5 so that FPGrowth rounds the support back up to exactly `min_support_count`.
    model = FPGrowth(minSupport=(min_support_count - 0.5) / baskets.n_rows).fit(
        baskets.rows
    )
    exploded_itemsets = model.freqItemsets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("productos"),
        F.col("freq").alias("n_docs"),
        F.explode("items").alias("producto"),
    )
    expected_support = F.product(F.col("n_alone") / n_declarations)
    return (
        lookup_join(
            exploded_itemsets, frequent_products, ["producto"], spread_by="productos"
        )
        .groupBy("productos", "n_docs")
        .agg((F.col("n_docs") / n_declarations / expected_support).alias("lift"))
    )
