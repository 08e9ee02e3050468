"""The ten summary layers of the report.

Each layer is a lazy transformation of enriched lines. Every measure is either additive or a
distinct count of keys, so a layer gives the same result on a roll-up that retains its keys.
`build_layers` relies on this to compute all ten in one pass over the lines.

A line with a null grouping key is excluded from that layer, but still counts in `headline`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    rounded_percent,
    total,
    sum_columns,
)
from portledger.functions.periods import REPORTING_PERIOD, Period, period_key
from portledger.functions.tariffs import DISTILLED, FERMENTED
from portledger.operators.ranking import top_rows
from portledger.workspace import materialize

IMPORTER_ADDRESS = ("importador", "estado", "ciudad")

# Grouping keys for each roll-up that the layers can be built from.
GRAINS = {
    "calendar": ("anio", "mes", "categoria", "aduana"),
    "actors": ("anio", "categoria", "pais_origen", *IMPORTER_ADDRESS),
    "products": ("categoria", "producto"),
}


def with_additive_counts(rows: DataFrame) -> DataFrame:
    """Add the additive counts `n_lines` and `ops`, unless the input is already a roll-up."""
    if "n_lines" in rows.columns:
        return rows
    return rows.withColumns(
        {"n_lines": F.lit(1), "ops": all_not_null("nro_doc").cast("int")}
    )


def headline(rows: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return one row of totals. `period` is only a label, and percentages use the rounded sums."""

    def sum_fob_rounded(condition: Column | None = None) -> Column:
        return F.bround(total("fob_usd", condition), 2)

    def pct_of_total(column: str) -> Column:
        return F.coalesce(
            rounded_percent(F.col(column), F.col("total_fob_usd"), 1), F.lit(0.0)
        )

    metrics = with_additive_counts(rows).agg(
        sum_fob_rounded().alias("total_fob_usd"),
        total("n_lines").alias("total_ops"),
        _n_countries(),
        _n_importers(),
        F.lit(period.label).alias("periodo"),
        sum_fob_rounded(F.col("categoria") == FERMENTED).alias("fob_fermentadas"),
        sum_fob_rounded(F.col("categoria") == DISTILLED).alias("fob_destilados"),
    )
    metrics = metrics.withColumns(
        {
            "pct_fermentadas": pct_of_total("fob_fermentadas"),
            "pct_destilados": pct_of_total("fob_destilados"),
        }
    )
    return cast_to_double(metrics, "total_fob_usd", "fob_fermentadas", "fob_destilados")


def monthly(rows: DataFrame) -> DataFrame:
    """Aggregate FOB value, operations and weight by month and category.

    `peso_kg` is the whole declaration's weight summed once per line, so it over-counts;
    use `quality.declarations.monthly_weight` for the corrected total.
    """
    totals = _aggregate_by(rows, ("anio", "mes", "categoria"), *sum_columns("peso_kg"))
    fecha = period_key(F.col("anio"), F.col("mes"))
    return cast_to_double(totals, "fob_usd", "peso_kg").withColumn("fecha", fecha)


def annual(rows: DataFrame) -> DataFrame:
    """Aggregate FOB value and operation, country and importer counts by year and category."""
    totals = _aggregate_by(rows, ("anio", "categoria"), _n_countries(), _n_importers())
    return cast_to_double(totals, "fob_usd")


def annual_growth(rows: DataFrame) -> DataFrame:
    """Return annual FOB value and growth over the previous available year, to two decimals."""
    value = F.col("fob_usd")
    # An unpartitioned window is safe here because there is only one row per year.
    previous = F.lag(value).over(Window.orderBy("anio"))
    return (
        _aggregate_by(rows, ("anio",))
        .withColumn("previous", previous)
        .select(
            "anio",
            F.bround(value, 2).cast("double").alias("fob_usd"),
            rounded_percent(value - F.col("previous"), F.col("previous"), 2).alias(
                "yoy_pct"
            ),
        )
    )


def importer_addresses(rows: DataFrame) -> DataFrame:
    """Aggregate FOB value, operations and distinct origin countries by importer and address."""
    return cast_to_double(
        _aggregate_by(rows, IMPORTER_ADDRESS, _n_countries()), "fob_usd"
    )


@dataclass(frozen=True)
class Ranking:
    """The top `k` groups by FOB value, with ties broken by key ascending and no remainder row."""

    keys: tuple[str, ...]
    k: int
    count_countries: bool = False

    def exact(self, rows: DataFrame, k: int | None = None) -> DataFrame:
        """Return the ranking with decimal values and each group's `n_lines`."""
        extra_aggs = [_n_countries()] if self.count_countries else []
        totals = _aggregate_by(rows, self.keys, *extra_aggs, *sum_columns("n_lines"))
        return top_rows(
            totals, [F.desc("fob_usd"), *self.keys], self.k if k is None else k
        )

    def __call__(self, rows: DataFrame, k: int | None = None) -> DataFrame:
        return cast_to_double(self.exact(rows, k).drop("n_lines"), "fob_usd")


top_countries = Ranking(("pais_origen",), 20)
top_country_categories = Ranking(("pais_origen", "categoria"), 30)
top_importers = Ranking(IMPORTER_ADDRESS, 20, count_countries=True)
top_products = Ranking(("producto", "categoria"), 20)
top_ports = Ranking(("aduana",), 10)
top_states = Ranking(("estado",), 10)


@dataclass(frozen=True)
class Layer:
    """Specification of a summary layer: its builder, grouping keys and source roll-up."""

    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    grain: str


# The layers that follow `meta` in the report, keyed by published name and in published order.
LAYER_SPECS = {
    "monthly": Layer(monthly, ("anio", "mes", "categoria"), "calendar"),
    "annual": Layer(annual, ("anio", "categoria"), "actors"),
    "annual_pivot": Layer(annual_growth, ("anio",), "calendar"),
    "country_total": Layer(top_countries, top_countries.keys, "actors"),
    "country_cat": Layer(top_country_categories, top_country_categories.keys, "actors"),
    "importer": Layer(top_importers, top_importers.keys, "actors"),
    "product": Layer(top_products, top_products.keys, "products"),
    "aduana": Layer(top_ports, top_ports.keys, "calendar"),
    "estado": Layer(top_states, top_states.keys, "actors"),
}


def roll_up(enriched: DataFrame) -> dict[str, DataFrame]:
    """Materialize all roll-ups in one scan and one shuffle, and return them keyed by grain."""
    keys = list(
        dict.fromkeys(key for grain_keys in GRAINS.values() for key in grain_keys)
    )
    totals = (
        with_additive_counts(enriched)
        .groupingSets([list(grain_keys) for grain_keys in GRAINS.values()], *keys)
        .agg(
            F.grouping_id().alias("grain"),
            *sum_columns("fob_usd", "ops", "peso_kg", "n_lines")
        )
    )
    rollups = materialize(totals, "roll-ups", "grain")

    def grouping_id(grain_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain_keys
        )

    return {
        name: rollups.filter(F.col("grain") == grouping_id(grain_keys))
        for name, grain_keys in GRAINS.items()
    }


def build_layers(
    enriched: DataFrame, period: Period = REPORTING_PERIOD
) -> dict[str, DataFrame]:
    """Build all ten summary layers in a single pass over the lines, keyed by published name."""
    rollups = roll_up(enriched)
    layers = {
        name: spec.build(rollups[spec.grain]) for name, spec in LAYER_SPECS.items()
    }
    return {"meta": headline(rollups["actors"], period), **layers}


def _aggregate_by(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    valid_rows = with_additive_counts(rows).filter(all_not_null(*keys))
    return valid_rows.groupBy(*keys).agg(*sum_columns("fob_usd", "ops"), *extra_aggs)


def _n_countries() -> Column:
    return F.count_distinct("pais_origen").alias("n_paises")


def _n_importers() -> Column:
    return F.count_distinct("importador").alias("n_importadores")
