"""Estimate the tax each destination market would levy on the traded value."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    percent,
    total,
    sum_columns,
)
from portledger.functions.tariffs import tariff_heading
from portledger.workspace import materialize_with_stats

# Ad valorem rate columns for each market and heading, in compounding order.
LEVIES = ("duty", "excise", "vat")


def combined_rate() -> Column:
    """Compound duty, excise and VAT into a single rate, treating nulls as 0."""
    duty, excise, vat = (F.coalesce(levy, F.lit(Decimal(0))) + 1 for levy in LEVIES)
    return duty * excise * vat - 1


def value_by_heading(lines: DataFrame) -> DataFrame:
    """Sum `fob_usd` by four-digit tariff heading `hs4`."""
    lines_with_code = lines.filter(all_not_null("partida"))
    return lines_with_code.groupBy(tariff_heading(F.col("partida")).alias("hs4")).agg(
        *sum_columns("fob_usd")
    )


def tax_burden(lines: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Return the traded value and tax per market, covering only headings it has rates for.

    Tax is linear in value, so lines are pre-aggregated by heading before the join to the rates.
    """
    tax = F.col("fob_usd").cast("double") * combined_rate()
    markets = (
        value_by_heading(lines)
        .join(tax_rates, "hs4")
        .groupBy("mercado")
        .agg(*sum_columns("fob_usd"), F.sum(tax).alias("tax_usd"))
        .withColumn("burden_pct", percent("tax_usd", "fob_usd"))
    )
    return cast_to_double(markets, "fob_usd")


def tax_alerts(
    lines: DataFrame, tax_rates: DataFrame, margin_pct: int = 25
) -> DataFrame:
    """Flag rate anomalies that affect the tax comparison, each with the affected traded value.

    `incomplete_rates`: a traded heading has a null rate, so the market's burden is understated.
    `high_rate`: the heading's combined rate is more than `margin_pct` per cent above the mean
    across markets with complete rates.
    `unrated_trade`: headings missing from the market's rates, reported with a null `hs4`.
    """
    heading_totals = materialize_with_stats(
        value_by_heading(lines), "headings", whole=total("fob_usd")
    )
    rates = tax_rates.withColumns(
        {"rate": combined_rate(), "complete": all_not_null(*LEVIES)}
    )
    rates = rates.join(heading_totals.rows, "hs4", "left")
    mean_rate = F.avg(F.when(F.col("complete"), F.col("rate"))).over(
        Window.partitionBy("hs4")
    )
    alert = F.when(~F.col("complete"), "incomplete_rates").when(
        F.col("rate") * 100 > mean_rate * (100 + margin_pct), "high_rate"
    )
    heading_alerts = rates.select(
        "mercado",
        "hs4",
        alert.alias("alert"),
        (F.col("rate") * 100).alias("rate_pct"),
        "fob_usd",
    ).filter(all_not_null("alert", "fob_usd"))
    unrated_alerts = (
        rates.groupBy("mercado", F.lit("unrated_trade").alias("alert"))
        .agg(
            (F.lit(heading_totals.statistics["whole"]) - total("fob_usd")).alias(
                "fob_usd"
            )
        )
        .filter(F.col("fob_usd") != 0)
    )
    alerts = heading_alerts.unionByName(unrated_alerts, allowMissingColumns=True)
    return cast_to_double(alerts, "rate_pct", "fob_usd")
