"""Detect emerging flavour and product terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import fraction_order, sum_columns
from portledger.functions.text import normalize, words
from portledger.operators.ranking import top_rows


def emerging_terms(
    lines: DataFrame,
    first_year: int,
    last_year: int,
    k: int = 50,
    support_divisor: int = 1000,
) -> DataFrame:
    """Return the `k` description terms whose share of lines grew most between two years.

    A term must have four or more letters and appear in at least one in `support_divisor` lines of
    `last_year`. Add-one smoothing keeps growth finite for terms that are absent in `first_year`.
    """
    first_count_col = f"n_{first_year}"
    last_count_col = f"n_{last_year}"
    filtered_lines = lines.filter(F.col("anio").isin(first_year, last_year))
    yearly_counts = [
        F.count_if(F.col("anio") == year).alias(f"n_{year}")
        for year in (first_year, last_year)
    ]
    first_total, last_total = (
        filtered_lines.agg(count).scalar() for count in yearly_counts
    )

    text = F.upper(normalize(F.col("producto_raw"), "NFC"))
    first_smoothed = F.col(first_count_col) + 1
    last_smoothed = F.col(last_count_col) + 1
    candidates = (
        filtered_lines.groupBy("producto_raw")
        .agg(*yearly_counts)
        .withColumn("term", F.explode(F.array_distinct(words(text, min_letters=4))))
        .groupBy("term")
        .agg(*sum_columns(first_count_col, last_count_col))
        .filter(
            (F.col(last_count_col) > 0)
            & (F.col(last_count_col) * support_divisor >= last_total)
        )
        .withColumn("order", fraction_order(last_smoothed, first_smoothed))
    )
    growth = (last_smoothed / first_smoothed) * ((first_total + 1) / (last_total + 1))
    top_terms = top_rows(candidates, [F.desc("order"), "term"], k)
    return top_terms.withColumn("growth", growth).drop("order")
