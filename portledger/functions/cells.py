"""Exact type conversion of spreadsheet cell text. Numbers never pass through floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from portledger.schema import AMOUNT

# Cell values treated as missing, matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MANTISSA = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"^{_MANTISSA}(?:[eE][+-]?[0-9]++)? *+\z"
# A cast would try to expand exponents of six or more digits, so handle those by their sign instead.
_CASTABLE_PATTERN = rf"^{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})? *+\z"
_UNDERFLOW_PATTERN = rf"^{_MANTISSA}[eE]-0*+[0-9]{{6,}} *+\z"
_ZERO_PATTERN = r"^ *+[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)? *+\z"


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def is_number(cell: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point, exponent and space padding."""
    return cell.rlike(_NUMBER_PATTERN)


def is_integer(number: Column) -> Column:
    """Check whether a string that passes `is_number` has no fractional part, at any precision."""
    mantissa = F.regexp_extract(number, r"[0-9.]+", 0)
    digits = F.regexp_extract(F.replace(mantissa, F.lit(".")), r"^.*[1-9]", 0)
    scale = F.length(digits) - F.length(F.substring_index(mantissa, ".", 1))
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1).try_cast("double")
    return number.rlike(rf"^[0-9]++\z|{_ZERO_PATTERN}") | (
        scale <= F.coalesce(exponent, F.lit(0.0))
    )


def to_amount(cell: Column) -> Column:
    """Parse a decimal rounded to six places, half away from zero; null if invalid or too large."""
    return _to_decimal(cell, AMOUNT)


def to_integer(cell: Column) -> Column:
    """Parse an integer of up to 18 digits, such as `2.2060091E7`; null for anything else."""
    return F.when(
        is_integer(cell), _to_decimal(cell, DecimalType(18, 0)).cast("bigint")
    )


def _to_decimal(cell: Column, decimal_type: DecimalType) -> Column:
    return F.coalesce(
        F.when(cell.rlike(_CASTABLE_PATTERN), cell.try_cast(decimal_type)),
        F.when(
            cell.rlike(f"{_ZERO_PATTERN}|{_UNDERFLOW_PATTERN}"),
            F.lit(0).cast(decimal_type),
        ),
    )
