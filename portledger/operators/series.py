"""Gap-filled monthly time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import all_not_null, sum_columns
from portledger.functions.periods import Period


def filter_to_period(lines: DataFrame, period: Period) -> DataFrame:
    """Filter enriched lines to `period` and add the month number as `month`."""
    month = period.month_of(F.col("anio"), F.col("mes"))
    return lines.withColumn("month", month).filter(all_not_null("month"))


def monthly_series(lines: DataFrame, by: str, period: Period) -> DataFrame:
    """Sum `fob_usd` per non-null `by` value and `month` of `period`, filling gaps with 0."""
    totals = (
        filter_to_period(lines, period)
        .filter(all_not_null(by))
        .groupBy(by, "month")
        .agg(*sum_columns("fob_usd"))
    )
    totals_by_month = F.map_from_entries(F.collect_list(F.struct("month", "fob_usd")))
    all_months = F.sequence(
        F.lit(period.months[0]).cast("bigint"), F.lit(period.months[-1])
    )
    filled_value = F.coalesce(F.try_element_at("sums", F.col("month")), F.lit(0))
    return (
        totals.groupBy(by)
        .agg(totals_by_month.alias("sums"))
        .withColumn("month", F.explode(all_months))
        .select(by, "month", filled_value.alias("fob_usd"))
    )
