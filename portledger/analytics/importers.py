"""Importer ranking, market concentration, directory and retention.

Importer cardinality grows with the data, so nothing here sorts all importers in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    leader,
    percent,
    share_pct,
    total,
    sum_columns,
    value_and_ops,
)
from portledger.functions.periods import REPORTING_PERIOD, Period, month_key
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import (
    with_running_aggregates,
    top_rows,
    top_rows_per_group,
)
from portledger.operators.series import filter_to_period
from portledger.report.layers import importer_addresses
from portledger.workspace import materialize_with_stats

# Minimum active months per year for each purchase frequency segment, in descending order.
FREQUENCY_THRESHOLDS = {"monthly": 10, "regular": 4, "occasional": 2, "once": 1}


def importer_ranking(lines: DataFrame, name_col: str = "importador") -> DataFrame:
    """Rank all importers by value, with their share and cumulative share.

    Tied importers get the same rank and cumulative share. Rows with a null `name_col` are not
    ranked, but count towards the grand total.
    """
    totals = materialize_with_stats(
        lines.groupBy(name_col).agg(*sum_columns("fob_usd")),
        "sums",
        whole=total("fob_usd"),
    )
    grand_total = F.lit(totals.statistics["whole"])
    importers = totals.rows.filter(all_not_null(name_col))
    tie_groups = importers.groupBy("fob_usd").agg(
        F.count("*").alias("n_tied"),
        F.count("*").alias("n_so_far"),
        F.sum("fob_usd").alias("fob_so_far"),
    )
    tie_groups = with_running_aggregates(
        tie_groups, [F.desc("fob_usd")], {"n_so_far": F.sum, "fob_so_far": F.sum}
    )
    ranked = lookup_join(
        importers, totals.derive(tie_groups, growth=2), ["fob_usd"], spread_by=name_col
    )
    return ranked.select(
        name_col,
        (F.col("n_so_far") - F.col("n_tied") + 1).alias("ranking"),
        F.col("fob_usd").cast("double"),
        share_pct("fob_usd", grand_total).alias("share_pct"),
        share_pct("fob_so_far", grand_total).alias("cum_share_pct"),
    )


def market_concentration(lines: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` importers with their cumulative share of the value of all lines."""
    totals = lines.groupBy("importador").agg(*sum_columns("fob_usd"))
    grand_total = totals.agg(F.sum("fob_usd")).scalar()
    # Drop the null importer group last, so that the ranking and the grand total share one scan.
    has_importer = all_not_null("importador")
    top_importers = top_rows(
        totals, [has_importer.desc(), F.desc("fob_usd"), "importador"], n
    ).filter(has_importer)
    running_total = F.sum("fob_usd").over(Window.orderBy("position"))
    return cast_to_double(
        top_importers.withColumn(
            "cum_share_pct", share_pct(running_total, grand_total)
        ),
        "fob_usd",
    )


def concentration_by_tariff(lines: DataFrame) -> DataFrame:
    """Compute the top importer, top-three share and Herfindahl index per year and tariff code.

    Importers without a positive total value in a market are excluded from that market.
    """
    market_keys = ["anio", "partida"]
    importer_value = F.col("stake")
    importer_totals = (
        lines.filter(all_not_null(*market_keys, "importador"))
        .groupBy(*market_keys, "importador")
        .agg(F.sum("fob_usd").alias("stake"))
        .filter(importer_value > 0)
    )
    market_totals = importer_totals.groupBy(*market_keys).agg(
        F.count("*").alias("n_importadores"),
        F.sum(importer_value).alias("fob_usd"),
        F.sum(F.pow(importer_value, 2)).alias("squares"),
    )
    leaders = (
        top_rows_per_group(
            importer_totals, market_keys, [importer_value.desc(), "importador"], 3
        )
        .groupBy(*market_keys)
        .agg(
            F.min_by("importador", "position").alias("leader"),
            F.sum(importer_value).alias("top_three"),
        )
    )
    return market_totals.join(leaders, market_keys).select(
        *market_keys,
        "n_importadores",
        F.col("fob_usd").cast("double"),
        "leader",
        percent("top_three", "fob_usd").alias("top_three_pct"),
        (F.col("squares") / F.pow("fob_usd", 2) * 10_000).alias("hhi"),
    )


def search_importers(lines: DataFrame, text: str) -> DataFrame:
    """Return directory entries whose importer name contains the literal `text`, ignoring case."""
    return importer_addresses(
        lines.filter(F.upper("importador").contains(F.upper(F.lit(text))))
    )


def importer_profiles(lines: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Profile each importer: totals, origin and supplier counts, top port and supplier, active months."""
    dimensions = ("pais_origen", "proveedor", "aduana", "month")
    dimension_totals = (
        lines.filter(all_not_null("importador"))
        .withColumn("month", period.month_of(F.col("anio"), F.col("mes")))
        .groupingSets(
            [["importador", dimension] for dimension in dimensions],
            "importador",
            *dimensions,
        )
        .agg(*value_and_ops(), (F.grouping("month") == 0).alias("by_month"))
    )
    # Each grouping set covers all of an importer's lines, so any one of them gives the totals.
    total_value = total("fob_usd", F.col("by_month"))
    top_supplier = leader("proveedor", "fob_usd")
    return dimension_totals.groupBy("importador").agg(
        total_value.cast("double").alias("fob_usd"),
        total("ops", F.col("by_month")).alias("ops"),
        F.count("pais_origen").alias("n_paises"),
        F.count("proveedor").alias("n_proveedores"),
        leader("aduana", "fob_usd")["name"].alias("main_aduana"),
        top_supplier["name"].alias("main_proveedor"),
        percent(top_supplier["amount"], total_value).alias("main_proveedor_pct"),
        month_key(F.min("month")).alias("first_fecha"),
        month_key(F.max("month")).alias("last_fecha"),
        F.count("month").cast("int").alias("active_months"),
    )


def importer_cohorts(lines: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Compute yearly retention for importer cohorts, defined by their first active year."""
    year = F.col("anio")

    def yearly_activity(calendar_year: int) -> Column:
        return F.struct(
            F.lit(calendar_year).alias("anio"),
            F.bool_or(year == calendar_year).alias("active"),
            total("fob_usd", year == calendar_year).alias("fob_usd"),
        )

    cohort_size = F.count("*")
    n_active = F.count_if("active")
    return (
        lines.filter(all_not_null("importador") & year.isin(*period.years))
        .groupBy("importador")
        .agg(
            F.min(year).alias("cohort"),
            F.array(*map(yearly_activity, period.years)).alias("years"),
        )
        .select("cohort", F.inline("years"))
        .filter(year >= F.col("cohort"))
        .groupBy("cohort", "anio")
        .agg(
            cohort_size.alias("cohort_size"),
            n_active.alias("n_active"),
            percent(n_active, cohort_size).alias("retention_pct"),
            F.sum("fob_usd").cast("double").alias("fob_usd"),
        )
    )


def purchase_frequency(
    lines: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the importer count and value share per purchase frequency segment and complete year.

    Partial years are excluded, since no importer could have bought in every month of one yet.
    """
    segment = F.coalesce(
        *(
            F.when(F.col("n_months") >= n, name)
            for name, n in FREQUENCY_THRESHOLDS.items()
        )
    )
    segment_totals = (
        filter_to_period(lines, period)
        .filter(all_not_null("importador") & F.col("anio").isin(*period.complete_years))
        .groupBy("anio", "importador")
        .agg(
            F.bit_count(F.bit_or(F.expr("1 << mes"))).alias("n_months"),
            *sum_columns("fob_usd"),
        )
        .groupBy("anio", segment.alias("habit"))
        .agg(F.count("*").alias("n_importadores"), *sum_columns("fob_usd"))
    )
    shares = {
        name: share_pct(measure, F.sum(measure).over(Window.partitionBy("anio")))
        for name, measure in (
            ("importers_pct", "n_importadores"),
            ("value_pct", "fob_usd"),
        )
    }
    return cast_to_double(segment_totals.withColumns(shares), "fob_usd")
