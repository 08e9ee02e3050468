"""Aggregates and ratios with the report's conventions for missing values and zero totals."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount`, optionally filtered by `where`. Nulls are skipped and an empty sum is 0."""
    filtered_amount = amount if where is None else F.when(where, _to_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def value_and_ops() -> list[Column]:
    """Sum `fob_usd` and count lines with a document number (not distinct documents) as `ops`."""
    return [*sum_columns("fob_usd"), F.count("nro_doc").alias("ops")]


def line_count() -> Column:
    """Return the row count as `n_lines`."""
    return F.count("*").alias("n_lines")


def leader(name: Column | str, amount: Column | str) -> Column:
    """Aggregate to the non-null `name` with the highest `amount`, breaking ties by lowest name.

    The result is a struct with the fields `name` and `amount`. Unlike a ranking window, this
    aggregates map-side, so skewed groups add no extra cost.
    """
    name = _to_column(name)
    amount = _to_column(amount)
    candidate = F.struct(
        (-amount).alias("order"), name.alias("name"), amount.alias("amount")
    )
    return F.min(F.when(name.isNotNull(), candidate))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return ratio(part, whole) * 100


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, or 0 if `whole` is 0."""
    return F.coalesce(percent(part, whole), F.lit(0.0))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return percent(_to_column(current) - _to_column(previous), previous)


def rounded_percent(part: Column, whole: Column, scale: int) -> Column:
    """Return the `percent` of two decimals, rounded half to even, or null if `whole` is 0.

    Ties are detected from the exact remainder, since decimal or floating-point division would
    lose that precision.
    """
    dividend = F.abs(part) * (100 * 10**scale)
    divisor = F.abs(F.nullif(whole, F.lit(0)))
    remainder = dividend % divisor
    quotient = (dividend - remainder) / divisor
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (quotient % 2 == 1)
    )
    magnitude = quotient + round_up.cast("int")
    return (
        F.when((part < 0) == (whole < 0), magnitude)
        .otherwise(-magnitude)
        .cast("double")
        / 10**scale
    )


def fraction_order(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for fractions of positive counts, by long division to 36 decimals."""
    digit_groups = []
    dividend = numerator.cast("decimal(19,0)")
    for _ in range(3):
        digit_groups.append(F.call_function("div", dividend, denominator))
        dividend = (dividend % denominator).cast("decimal(18,0)") * F.lit(
            10**18
        ).cast("decimal(19,0)")
    return F.array(*digit_groups)


def is_priced() -> Column:
    """Check whether a line has a price per litre: its value and volume must both be positive."""
    return (F.col("fob_usd") > 0) & (F.col("cantidad_litros") > 0)


def price_per_litre() -> Column:
    """Return the USD price per litre for a line or an aggregated row."""
    return ratio("fob_usd", "cantidad_litros")


def cast_to_double(df: DataFrame, *names: str) -> DataFrame:
    """Cast exact decimal sums to double. Apply only after all comparisons and additions."""
    return df.withColumns({name: F.col(name).cast("double") for name in names})
