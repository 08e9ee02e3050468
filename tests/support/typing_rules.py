"""Arbitrary-precision Python reference implementation of numeric cell parsing."""

import re
from fractions import Fraction
from math import floor

from portledger.functions.cells import MISSING_TOKENS


def parse_numeric_cell(
    cell: str | None, whole: bool
) -> tuple[Fraction | None, str | None]:
    """Parse a numeric cell into `(value, reason)`; `reason` is set only for invalid cells."""
    if cell is None or cell in MISSING_TOKENS:
        return None, None
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII):
        return None, "not_a_number"
    number = Fraction(cell)
    if whole:
        if number.denominator != 1:
            return None, "not_whole"
        return (number, None) if -(2**31) <= number < 2**31 else (None, "out_of_range")
    magnitude = Fraction(floor(abs(number) * 10**6 + Fraction(1, 2)), 10**6)
    return (
        (-magnitude if number < 0 else magnitude, None)
        if magnitude < 10**12
        else (None, "out_of_range")
    )
