"""Detect lines with inconsistent amounts or with outliers relative to their peer group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import all_not_null, is_priced, price_per_litre
from portledger.operators.joins import lookup_join
from portledger.operators.quantiles import exact_quantiles, order_statistics


def find_exchange_rate_anomalies(
    enriched: DataFrame, rate_tolerance_pct: int = 10, value_tolerance_pct: int = 1
) -> DataFrame:
    """Return lines with a rate far from the monthly median or with mismatched MXN and USD values.

    Both checks use decimal arithmetic, so a line exactly at a tolerance is not flagged.
    """
    month_keys = ["anio", "mes"]
    rate = F.col("tasa_cambio")
    month_rate = F.col("month_rate")
    expected = F.col("expected_mxn")
    middle_values = order_statistics(
        enriched.filter((rate > 0) & all_not_null(*month_keys)),
        month_keys,
        "tasa_cambio",
        lambda n: [F.floor((n - 1) / 2), F.floor(n / 2)],
    )
    median = (F.col("values")[0] + F.col("values")[1]) / 2
    medians = middle_values.select(*month_keys, median.alias("month_rate"))

    is_rate_anomaly = F.abs(rate - month_rate) * 100 > month_rate * rate_tolerance_pct
    # Reduce precision so multiplying keeps scale 12. Any overflow far exceeds every MXN amount.
    narrowed = expected.try_cast("decimal(30,12)")
    mismatch = (
        F.abs(F.col("fob_mxn") - narrowed) * 100 > F.abs(narrowed) * value_tolerance_pct
    )
    is_value_anomaly = F.coalesce(
        mismatch, expected.isNotNull() & all_not_null("fob_mxn")
    )
    return (
        lookup_join(enriched, medians, month_keys, "left")
        .withColumn("expected_mxn", F.col("fob_usd") * rate)
        .select(
            "row_id",
            "tasa_cambio",
            month_rate.cast("double"),
            "fob_mxn",
            expected.cast("double"),
            F.coalesce(is_rate_anomaly, F.lit(False)).alias("rate_off"),
            is_value_anomaly.alias("value_off"),
        )
        .filter(F.col("rate_off") | F.col("value_off"))
    )


def find_price_outliers(
    enriched: DataFrame, factor: float = 5.0, min_peers: int = 10
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their peer group's median.

    Peers share tariff code, origin and year. Outliers are usually caused by a wrong unit or a
    misdeclared value.
    """
    peer_keys = ["partida", "pais_origen", "anio"]
    priced = enriched.filter(is_priced() & all_not_null(*peer_keys)).withColumn(
        "price", price_per_litre()
    )
    medians = exact_quantiles(priced, peer_keys, "price", median_price=0.5)
    ratio = F.col("ratio")

    def is_outlier(value: Column) -> Column:
        return (value > factor) | (value < 1 / factor)

    # Round so that floating-point error cannot flag a price of exactly `factor` times the median.
    return (
        lookup_join(priced, medians.rows, peer_keys, counted_by="n")
        .filter(F.col("n") >= min_peers)
        .withColumn("ratio", F.col("price") / F.col("median_price"))
        .filter(is_outlier(ratio) & is_outlier(F.round(ratio, 6)))
        .select(
            "row_id",
            "price",
            "median_price",
            F.col("n").alias("n_peers"),
            "ratio",
            F.when(ratio > 1, "high").otherwise("low").alias("direction"),
        )
    )
