"""Import prices per litre, computed only for lines with a positive value and volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    is_priced,
    line_count,
    price_per_litre,
    sum_columns,
)
from portledger.functions.products import strength_band
from portledger.operators.quantiles import exact_quantiles


def compute_price_quartiles(lines: DataFrame) -> DataFrame:
    """Compute exact price quartiles and the average price by year and tariff code."""
    group_keys = ["anio", "partida"]
    priced = lines.filter(is_priced() & all_not_null(*group_keys)).withColumn(
        "price", price_per_litre()
    )
    sum_cols = ["fob_usd", "cantidad_litros"]
    quartiles = exact_quantiles(
        priced, group_keys, "price", sum_cols, p25=0.25, p50=0.5, p75=0.75
    )
    bands = quartiles.rows.withColumnRenamed("n", "n_lines")
    return bands.withColumn("usd_per_litre", price_per_litre()).drop(*sum_cols)


def estimate_price_quantiles(lines: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles by tariff code and origin in a single pass."""
    group_keys = ["partida", "pais_origen"]
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        price_per_litre(), [*quantiles.values()], round(1 / rank_error)
    )
    return (
        lines.filter(is_priced() & all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(
            line_count(),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def compute_price_by_abv(lines: DataFrame) -> DataFrame:
    """Compute the average price by category and whole-percent ABV parsed from the description."""
    bands = (
        lines.filter(is_priced())
        .groupBy("categoria", strength_band(F.col("producto_raw")).alias("abv_band"))
        .agg(line_count(), *sum_columns("fob_usd", "cantidad_litros"))
        .withColumn("usd_per_litre", price_per_litre())
    )
    return cast_to_double(bands, "fob_usd", "cantidad_litros")
