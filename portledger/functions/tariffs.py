"""Map tariff codes to categories and product types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

FERMENTED = "Fermentadas (22.06)"
DISTILLED = "Destilados (22.08)"
OTHER = "Otros"

# Category of each four-digit tariff heading.
CATEGORIES = {"2206": FERMENTED, "2208": DISTILLED}

# Product type of each eight-digit tariff code.
PRODUCT_TYPES = {
    "22060091": "Bebidas Fermentadas - Otras",
    "22060002": "Bebidas Fermentadas - Mezclas",
    "22060001": "Bebidas Refrescantes Base Limón",
    "22089003": "Tequila",
    "22089001": "Alcohol Etílico",
    "22089005": "Mezcal",
    "22089007": "Raicilla",
    "22089099": "Destilados - Los Demás",
}


def tariff_heading(code: Column) -> Column:
    """Return the first four characters of a tariff code."""
    return F.substring(code, 1, 4)


def tariff_category(code: Column, categories: Mapping[str, str] = CATEGORIES) -> Column:
    """Look up the category by heading, defaulting to `Otros` for unknown headings or null codes."""
    return _lookup_label(tariff_heading(code), categories)


def tariff_product_type(
    code: Column, product_types: Mapping[str, str] = PRODUCT_TYPES
) -> Column:
    """Look up the product type by exact code, defaulting to `Otros` for unknown or null codes."""
    return _lookup_label(code, product_types)


def _lookup_label(key: Column, labels: Mapping[str, str]) -> Column:
    cases = (F.when(key == code, label) for code, label in labels.items())
    return F.coalesce(*cases, F.lit(OTHER))
