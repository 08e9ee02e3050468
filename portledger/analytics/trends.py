"""Import value time series and growth decomposition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    growth_pct,
    is_priced,
    percent,
    ratio,
    total,
    sum_columns,
    value_and_ops,
)
from portledger.functions.periods import REPORTING_PERIOD, Period, month_key
from portledger.functions.tariffs import DISTILLED, FERMENTED
from portledger.operators.series import filter_to_period, monthly_series


def monthly_timeline(lines: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return the period's monthly totals with one value column per category, zero-filling gaps."""
    monthly_totals = (
        filter_to_period(lines, period)
        .groupBy("month", "categoria")
        .agg(*value_and_ops())
    )
    calendar = lines.sparkSession.range(
        period.months.start, period.months.stop, numPartitions=1
    )
    category = F.col("categoria")
    timeline = (
        monthly_totals.unionByName(calendar.toDF("month"), allowMissingColumns=True)
        .groupBy(month_key(F.col("month")).alias("fecha"))
        .agg(
            total("fob_usd", category == FERMENTED).alias("fob_fermentadas"),
            total("fob_usd", category == DISTILLED).alias("fob_destilados"),
            total("fob_usd", ~category.isin(FERMENTED, DISTILLED)).alias("fob_otros"),
            *sum_columns("fob_usd", "ops"),
        )
    )
    return cast_to_double(
        timeline, "fob_fermentadas", "fob_destilados", "fob_otros", "fob_usd"
    )


def compute_rolling_trend(
    lines: DataFrame, group_col: str = "pais_origen", period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each group's gap-filled monthly series with its trailing 12-month total and YoY growth."""
    month_window = Window.partitionBy(group_col).orderBy("month")
    has_full_year = F.col("month") >= period.months.start + 11
    trailing_total = F.when(
        has_full_year, F.sum("fob_usd").over(month_window.rowsBetween(-11, 0))
    )
    return (
        monthly_series(lines, group_col, period)
        .withColumns(
            {
                "trailing_usd": trailing_total,
                "earlier": F.lag("fob_usd", 12).over(month_window),
            }
        )
        .select(
            group_col,
            month_key(F.col("month")).alias("fecha"),
            F.col("fob_usd").cast("double"),
            F.col("trailing_usd").cast("double"),
            growth_pct("fob_usd", "earlier").alias("yoy_pct"),
        )
    )


def like_for_like_growth(
    lines: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute YoY growth by category, using only the months covered by the period's final year."""
    year_window = Window.partitionBy("categoria").orderBy("anio")
    has_previous_year = F.lag("anio").over(year_window) == F.col("anio") - 1
    growth = (
        lines.filter(F.col("mes").between(1, period.end[1]) & all_not_null("anio"))
        .groupBy("anio", "categoria")
        .agg(*sum_columns("fob_usd"))
        .withColumn(
            "previous_usd",
            F.when(has_previous_year, F.lag("fob_usd").over(year_window)),
        )
        .withColumn("yoy_pct", growth_pct("fob_usd", "previous_usd"))
    )
    return cast_to_double(growth, "fob_usd", "previous_usd")


def compute_growth_contributions(
    lines: DataFrame, base_year: int, target_year: int, group_col: str = "importador"
) -> DataFrame:
    """Compute each group's change in value between two years and its contribution to growth.

    Contributions are in percentage points. Null keys form their own group, so the contributions
    sum to the total growth.
    """
    in_base_year = F.col("anio") == base_year
    in_target_year = F.col("anio") == target_year
    base_col = f"fob_{base_year}"
    target_col = f"fob_{target_year}"
    status = F.when(~F.bool_or(in_base_year), "entered").when(
        ~F.bool_or(in_target_year), "left"
    )
    yearly_totals = (
        lines.filter(in_base_year | in_target_year)
        .groupBy(group_col, "anio")
        .agg(*sum_columns("fob_usd"))
    )
    contributions = (
        yearly_totals.groupBy(group_col)
        .agg(
            status.otherwise("stayed").alias("status"),
            total("fob_usd", in_base_year).alias(base_col),
            total("fob_usd", in_target_year).alias(target_col),
        )
        .withColumn("change_usd", F.col(target_col) - F.col(base_col))
    )
    base_total = yearly_totals.agg(total("fob_usd", in_base_year)).scalar()
    contributions = contributions.withColumn(
        "points", percent("change_usd", base_total)
    )
    return cast_to_double(contributions, base_col, target_col, "change_usd")


def price_volume_split(lines: DataFrame, base_year: int, target_year: int) -> DataFrame:
    """Decompose each tariff code's value change into volume, price and origin entry/exit effects.

    The volume effect is computed per origin, at the base year's price per litre.
    """

    def sum_for_year(measure: str, year: int) -> Column:
        return F.sum(F.when(F.col("anio") == year, F.col(measure)))

    origin_totals = (
        lines.filter(
            is_priced()
            & all_not_null("partida")
            & F.col("anio").isin(base_year, target_year)
        )
        .groupBy("partida", "pais_origen")
        .agg(
            sum_for_year("fob_usd", base_year).alias("value_before"),
            sum_for_year("fob_usd", target_year).alias("value_after"),
            sum_for_year("cantidad_litros", base_year).alias("litres_before"),
            sum_for_year("cantidad_litros", target_year).alias("litres_after"),
        )
    )
    value_before = F.col("value_before")
    value_after = F.col("value_after")
    volume_effect = value_before * ratio(
        F.col("litres_after") - F.col("litres_before"), "litres_before"
    )
    effects = origin_totals.groupBy("partida").agg(
        (total(value_after) - total(value_before)).alias("change_usd"),
        total(volume_effect).alias("volume_usd"),
        total(value_after - value_before - volume_effect).alias("price_usd"),
        total(value_after, value_before.isNull()).alias("entry_usd"),
        total(-value_before, value_after.isNull()).alias("exit_usd"),
    )
    return cast_to_double(effects, "change_usd", "entry_usd", "exit_usd")
