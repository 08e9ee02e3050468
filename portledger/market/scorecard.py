"""Compare market research expectations with metrics from the customs records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import share_pct, sum_columns
from portledger.market.growth import cagr_pct
from portledger.market.taxes import tax_burden
from portledger.workspace import materialize


def market_scorecard(
    lines: DataFrame,
    profiles: DataFrame,
    tax_rates: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Return each profiled market's trade and growth as an origin, and tax burden as a destination."""
    trade = lines.groupBy(F.col("pais_origen").alias("mercado")).agg(
        *sum_columns("fob_usd"),
        F.count_distinct("importador").alias("n_importadores"),
        cagr_pct(first_year, last_year).alias("measured_cagr_pct"),
    )
    value_by_code = materialize(
        lines.groupBy("partida").agg(*sum_columns("fob_usd")), "codes"
    )
    burdens = tax_burden(value_by_code, tax_rates).select("mercado", "burden_pct")
    grand_total = value_by_code.agg(F.sum("fob_usd")).scalar()
    return (
        profiles.join(trade, "mercado", "left")
        .join(burdens, "mercado", "left")
        .select(
            "mercado",
            "perfil",
            F.col("cagr_pct").cast("double").alias("expected_cagr_pct"),
            F.zeroifnull("fob_usd").cast("double").alias("fob_usd"),
            F.zeroifnull("n_importadores").alias("n_importadores"),
            share_pct("fob_usd", grand_total).alias("share_pct"),
            "measured_cagr_pct",
            "burden_pct",
        )
    )
