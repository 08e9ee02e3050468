"""Derived columns for customs lines. Enrichment is a projection: no row is dropped or shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions import periods, products, tariffs
from portledger.functions.products import PRODUCT_RULES, ProductRule
from portledger.operators.phrases import with_best_rule
from portledger.sinks.tables import replace_table

# The columns of the fact table, in published order.
FACT_FIELDS = (
    "anio",
    "mes",
    "fecha",
    "categoria",
    "tipo_producto",
    "producto",
    "importador",
    "estado",
    "aduana",
    "pais_origen",
    "proveedor",
    "fob_usd",
    "fob_mxn",
    "tasa_cambio",
    "cantidad_litros",
    "nro_doc",
)


def with_period(lines: DataFrame) -> DataFrame:
    """Add the four-digit year `anio` and the month key `fecha`."""
    year = periods.full_year(F.col("anio_raw"))
    return lines.withColumns(
        {"anio": year, "fecha": periods.period_key(year, F.col("mes"))}
    )


def with_tariff_labels(
    lines: DataFrame,
    categories: Mapping[str, str] = tariffs.CATEGORIES,
    product_types: Mapping[str, str] = tariffs.PRODUCT_TYPES,
) -> DataFrame:
    """Add `categoria` and `tipo_producto`, both derived from the tariff code."""
    code = F.col("partida")
    return lines.withColumns(
        {
            "categoria": tariffs.tariff_category(code, categories),
            "tipo_producto": tariffs.tariff_product_type(code, product_types),
        }
    )


def with_labels(lines: DataFrame) -> DataFrame:
    """Add all derived columns except the product name, which most analyses do not need."""
    return with_tariff_labels(with_period(lines))


def with_product(
    lines: DataFrame, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> DataFrame:
    """Add the product name `producto` and `rule_no`, the first matching rule (null if none)."""
    text = F.col("_text")
    name = F.coalesce(
        products.rule_label(F.col("rule_no"), rules), products.fallback_name(text)
    )
    # Use separate projections so each description is normalised once, not once per keyword.
    return (
        lines.withColumn("_text", products.normalise_description(F.col("producto_raw")))
        .withColumn("rule_no", products.first_matching_rule_index(text, rules))
        .withColumn("producto", name)
        .drop("_text")
    )


def enrich(lines: DataFrame, rules: Sequence[ProductRule] = PRODUCT_RULES) -> DataFrame:
    """Add `anio`, `fecha`, `categoria`, `tipo_producto` and `producto` (batch or streaming)."""
    return with_product(with_labels(lines), rules).drop("rule_no")


def facts(enriched: DataFrame) -> DataFrame:
    """Select the fact columns shown in the explorer, preceded by `row_id` if present."""
    id_cols = ["row_id"] if "row_id" in enriched.columns else []
    return enriched.select(*id_cols, *FACT_FIELDS)


def write_facts(enriched: DataFrame, path: str) -> DataFrame:
    """Overwrite the fact table at `path`, partitioned by year, and return it."""
    return replace_table(facts(enriched), path, "anio")


def classify_by_rule_table(lines: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Classify lines with an analyst's rule table, returning `row_id`, `rule_id` and `producto`.

    Each rule has a label `etiqueta` and a list of `terms`, all of which must match
    case-insensitively. The lowest `rule_id` takes precedence.
    """
    rules = keyword_rules.select(
        "rule_id",
        F.col("rule_id").alias("precedence"),
        F.transform("terms", lambda term: F.upper(term)).alias("terms"),
        "etiqueta",
    )
    texts = lines.select(
        "row_id", products.normalise_description(F.col("producto_raw")).alias("text")
    )
    is_unmatched = F.col("rule_id").isNull()
    name = F.when(is_unmatched, products.fallback_name(F.col("text"))).otherwise(
        F.col("etiqueta")
    )
    return with_best_rule(texts, "text", rules).select(
        "row_id", "rule_id", name.alias("producto")
    )
