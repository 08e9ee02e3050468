"""Keyword rules that map free-text descriptions to product names."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from portledger.functions.text import strip

# Placeholder product name for lines without a description.
MISSING_DESCRIPTION = "NAN"
# Descriptions that match no rule are truncated to this length and used as the product name.
MAX_NAME_LENGTH = 50


@dataclass(frozen=True)
class ProductRule:
    """Assigns `label` to text containing all of `all_of` and, if set, at least one of `any_of`."""

    label: str
    all_of: Sequence[str] = ()
    any_of: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.all_of, str) or isinstance(self.any_of, str):
            raise TypeError(
                f"the keywords of rule {self.label!r} must be a list of strings"
            )
        if not (self.all_of or self.any_of):
            raise ValueError(f"rule {self.label!r} has no keywords")

    def matches(self, text: Column) -> Column:
        """Check the text against this rule, matching keywords as accent-sensitive substrings."""
        conditions = [text.contains(keyword) for keyword in self.all_of]
        if self.any_of:
            conditions.append(reduce(operator.or_, map(text.contains, self.any_of)))
        return reduce(operator.and_, conditions)


# The built-in product labels and their keywords, in order of precedence.
PRODUCT_RULES = (
    ProductRule("APERITIVO APEROL", ["APEROL"]),
    ProductRule("SANGRIA KIRKLAND", ["SANGRIA KIRKLAND"]),
    ProductRule("MIMOSA KIRKLAND", ["MIMOSA KIRKLAND"]),
    ProductRule("BEBIDA JINRO (SOJU)", ["JINRO"]),
    ProductRule("FERMENTADA DE MANZANA", ["PREPARACION FERMENTADA", "MANZANA"]),
    ProductRule("BEBIDA BASE MALTA", ["BEBIDA ALCOHOLICA NATURAL A BASE DE MALTA"]),
    ProductRule("SANGRIA", ["SANGRIA"]),
    ProductRule("TEQUILA", ["TEQUILA"]),
    ProductRule("SAKE / VINO ARROZ", any_of=["SAKE", "VINO DE ARROZ"]),
    ProductRule("SIDRA", ["SIDRA"]),
    ProductRule("WHISKY CHIVAS REGAL", ["CHIVAS"]),
    ProductRule("BEBIDA STELLA ROSA", ["STELLA ROSA"]),
    ProductRule("FERMENTADA ESPUMOSA VERDI", ["VERDI"]),
    ProductRule("MOSCATO", ["MOSCATO"]),
    ProductRule("APERITIVO (OTROS)", ["APERITIVO"]),
    ProductRule("ALCOHOL ETILICO", ["ALCOHOL ETILICO"]),
    ProductRule("AGUARDIENTE", ["AGUARDIENTE"]),
)


def normalise_description(description: Column) -> Column:
    """Strip and upper-case the full description for rule matching. Never returns null."""
    return F.coalesce(F.upper(strip(description)), F.lit(MISSING_DESCRIPTION))


def first_matching_rule_index(
    text: Column, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> Column:
    """Return the 1-based index of the first rule matching the normalised text, or null if none."""
    indices = (F.when(rule.matches(text), index) for index, rule in enumerate(rules, 1))
    return F.coalesce(*indices, F.lit(None).cast("int"))


def rule_label(
    rule_index: Column, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> Column:
    """Return the label for the 1-based `rule_index`, or null if the index is null."""
    return F.get(
        F.lit([rule.label for rule in rules]).cast("array<string>"), rule_index - 1
    )


def fallback_name(text: Column) -> Column:
    """Truncate normalised text for use as the product name when no rule matches."""
    return F.substring(text, 1, MAX_NAME_LENGTH)


def strength_band(description: Column) -> Column:
    """Extract the alcohol percentage: the first number before a `%`, floored; null above 100."""
    number_pattern = r"[0-9]++(?:[.,][0-9]++)?+"
    prefix_pattern = rf"(?:[^0-9]++|{number_pattern}(?! *+%))*+"
    strength = F.regexp_extract(description, rf"^{prefix_pattern}({number_pattern})", 1)
    valid_percent_pattern = r"^0*(100(?=(?:[.,]0+)?$)|[0-9]{1,2}(?![0-9]))"
    return F.regexp_extract(strength, valid_percent_pattern, 1).try_cast("int")
