"""Unicode-aware text expressions."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = r"\p{IsWhite_Space}"
# Whitespace and the ASCII file, group, record and unit separators.
_PADDING = rf"[{_WHITE_SPACE}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove Unicode whitespace and separators from both ends; `trim` only removes ASCII spaces."""
    stripped = F.regexp_replace(
        text, rf"^{_PADDING}++|(?<!{_PADDING}){_PADDING}++\z", ""
    )
    return F.when(_has_visible_ascii_ends(text), text).otherwise(stripped)


def is_empty_or_untrimmed(text: Column) -> Column:
    """Check whether the text is empty or has leading or trailing Unicode whitespace."""
    return ~_has_visible_ascii_ends(text) & text.rlike(
        rf"^\z|^{_WHITE_SPACE}|{_WHITE_SPACE}\z"
    )


def normalize(text: Column, form: str) -> Column:
    """Convert the text to a Unicode normal form such as NFC or NFD.

    Spark has no built-in for this, so it uses a pandas UDF. Apply it to distinct values.
    """

    @F.pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.str.normalize(form)

    return normalize_udf(text)


def strip_accents(text: Column) -> Column:
    """Decompose the text and remove combining marks: `SANGRÍA` becomes `SANGRIA`."""
    return F.regexp_replace(normalize(text, "NFD"), r"\p{M}+", "")


def words(text: Column, min_letters: int) -> Column:
    """Extract maximal runs of at least `min_letters` letters, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether the first and last bytes are visible ASCII, so most values can skip the regex."""
    first_byte, last_byte = (
        F.substring(text.cast("binary"), pos, 1) for pos in (1, -1)
    )
    return first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
