"""Compound annual growth rate (CAGR) between two complete years, and projections based on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import cast_to_double, all_not_null, ratio, total


def compound_growth(
    lines: DataFrame, first_year: int, last_year: int, group_col: str = "pais_origen"
) -> DataFrame:
    """Return each group's first-year value `v0`, last-year value `v1` and growth rate `cagr_pct`.

    The rate is null unless `v0` is positive and `v1` is non-negative.
    """
    grouped = lines.filter(all_not_null(group_col)).groupBy(group_col)
    growth = grouped.agg(
        _value_in(first_year).alias("v0"),
        _value_in(last_year).alias("v1"),
        cagr_pct(first_year, last_year).alias("cagr_pct"),
    )
    return cast_to_double(growth, "v0", "v1")


def project_value(
    lines: DataFrame,
    first_year: int,
    last_year: int,
    horizon_year: int,
    group_col: str = "pais_origen",
) -> DataFrame:
    """Return yearly `projected_usd` after `last_year` through `horizon_year`, for groups with a CAGR."""
    if horizon_year <= last_year:
        raise ValueError("the projection must end after the last measured year")
    periods_ahead = (F.col("anio") - last_year) / (last_year - first_year)
    projected = F.col("v1") * F.pow(ratio("v1", "v0"), periods_ahead)
    return (
        compound_growth(lines, first_year, last_year, group_col)
        .filter(all_not_null("cagr_pct"))
        .withColumn(
            "anio", F.explode(F.sequence(F.lit(last_year + 1), F.lit(horizon_year)))
        )
        .select(group_col, "anio", projected.alias("projected_usd"))
    )


def cagr_pct(first_year: int, last_year: int) -> Column:
    """Return an aggregate expression for the compound annual growth rate, as a percentage."""
    if last_year <= first_year:
        raise ValueError("the last year must come after the first")
    first_value = _value_in(first_year)
    last_value = _value_in(last_year)
    yearly_factor = F.pow(ratio(last_value, first_value), 1 / (last_year - first_year))
    return F.when((first_value > 0) & (last_value >= 0), (yearly_factor - 1) * 100)


def _value_in(year: int) -> Column:
    return total("fob_usd", F.col("anio") == year)
