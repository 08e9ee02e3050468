"""Named queries that run the dashboard's analyses, with its defaults, on a folder's primary export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from portledger.analytics import (
    baskets,
    explorer,
    importers,
    network,
    prices,
    shares,
    sketches,
    trends,
)
from portledger.functions.tariffs import FERMENTED
from portledger.report.inputs import read_enriched_lines, read_labelled_lines
from portledger.sinks.tables import replace_table
from portledger.workspace import new_scratch_path

DEFAULT_SEARCH = "compañía"
DEFAULT_YEARS = (2023, 2024)
DEFAULT_FILTERS = {
    "anio": 2024,
    "categoria": FERMENTED,
    "pais_origen": "VALDORIA",
    "importador": "IMPORTADORA ZELMORAL SA DE CV",
}


def monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals for the reporting period, with one value column per category."""
    return trends.monthly_timeline(read_labelled_lines(spark, data_dir))


def country_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value, trailing 12-month total and year-over-year growth per country."""
    return trends.compute_rolling_trend(read_labelled_lines(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth, restricted to the months covered by the partial final year."""
    return trends.like_for_like_growth(read_labelled_lines(spark, data_dir))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each importer's contribution to the change in value from 2023 to 2024."""
    return trends.compute_growth_contributions(
        read_labelled_lines(spark, data_dir), *DEFAULT_YEARS
    )


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, volume, and origin entry and exit effects per tariff code from 2023 to 2024."""
    return trends.price_volume_split(
        read_labelled_lines(spark, data_dir), *DEFAULT_YEARS
    )


def value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total value for each country, port, state and category."""
    return shares.value_share(read_labelled_lines(spark, data_dir))


def leading_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top product by value for each country and importer."""
    return shares.leading_product(read_enriched_lines(spark, data_dir))


def trade_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value by country, port and state."""
    return shares.trade_routes(read_labelled_lines(spark, data_dir))


def importer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All importers ranked by value, with share and cumulative share."""
    return importers.importer_ranking(read_labelled_lines(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market share of the three largest importers."""
    return importers.market_concentration(read_labelled_lines(spark, data_dir))


def concentration_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market concentration by year and tariff code."""
    return importers.concentration_by_tariff(read_labelled_lines(spark, data_dir))


def importer_search(
    spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH
) -> DataFrame:
    """Importer directory entries whose name contains `text`."""
    return importers.search_importers(read_labelled_lines(spark, data_dir), text)


def importer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importer directory, with one profile per importer."""
    return importers.importer_profiles(read_labelled_lines(spark, data_dir))


def importer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importer retention by yearly cohort."""
    return importers.importer_cohorts(read_labelled_lines(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importers segmented by number of active months per year."""
    return importers.purchase_frequency(read_labelled_lines(spark, data_dir))


def fact_explorer(
    spark: SparkSession, data_dir: str, filters: Mapping[str, object] | None = None
) -> DataFrame:
    """Facts matching the explorer's filters, paginated by descending value."""
    active_filters = DEFAULT_FILTERS if filters is None else filters
    return explorer.drill_down(read_enriched_lines(spark, data_dir), active_filters)


def explorer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of the explorer's four filters."""
    return explorer.build_filter_cube(read_labelled_lines(spark, data_dir))


def fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic, weighted 1% sample, stratified by year and category."""
    sample = explorer.stratified_sample(read_labelled_lines(spark, data_dir))
    return sample.select("row_id", "anio", "categoria", "fob_usd", "weight")


def unit_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles by year and tariff code."""
    return prices.compute_price_quartiles(read_labelled_lines(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles by tariff code and origin."""
    return prices.estimate_price_quantiles(read_labelled_lines(spark, data_dir))


def price_strength_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price by category and alcohol by volume (ABV)."""
    return prices.compute_price_by_abv(read_labelled_lines(spark, data_dir))


def product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of products shipped on the same declaration."""
    return baskets.find_frequent_itemsets(read_enriched_lines(spark, data_dir))


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct importer, supplier and declaration counts, estimated from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_labelled_lines(spark, data_dir)
    )
    return sketches.estimate_distinct_actors(
        replace_table(monthly_sketches, new_scratch_path(spark, "actor-summaries"))
    )


def trade_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the importer-supplier graph."""
    return network.find_trade_components(read_labelled_lines(spark, data_dir))


def trade_network_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank centrality of each importer and supplier in the trade network."""
    return network.compute_pagerank(read_labelled_lines(spark, data_dir))
