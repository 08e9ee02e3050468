"""Market queries on the tables in a data directory, over the reporting period's complete years."""

from pyspark.sql import DataFrame, SparkSession

from portledger.functions.periods import REPORTING_PERIOD
from portledger.market import brands, growth, scorecard, taxes, terms
from portledger.report.inputs import read_labelled_lines
from portledger.sources.tables import read_table

FIRST_YEAR = REPORTING_PERIOD.complete_years[0]
LAST_YEAR = REPORTING_PERIOD.complete_years[-1]
PLANNING_HORIZON = 2034


def market_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound annual growth rate per country of origin."""
    return growth.compound_growth(
        read_labelled_lines(spark, data_dir), FIRST_YEAR, LAST_YEAR
    )


def value_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each country's value to the planning horizon using its CAGR."""
    lines = read_labelled_lines(spark, data_dir)
    return growth.project_value(lines, FIRST_YEAR, LAST_YEAR, PLANNING_HORIZON)


def tax_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tax each destination market would levy on the traded value."""
    return taxes.tax_burden(
        read_table(spark, data_dir, "customs_lines"),
        read_table(spark, data_dir, "tax_rates"),
    )


def tax_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually high, incomplete and missing tax rates, with the affected traded value."""
    return taxes.tax_alerts(
        read_table(spark, data_dir, "customs_lines"),
        read_table(spark, data_dir, "tax_rates"),
    )


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected growth with measured trade, growth and tax burden for each profiled market."""
    return scorecard.market_scorecard(
        read_labelled_lines(spark, data_dir),
        read_table(spark, data_dir, "market_profiles"),
        read_table(spark, data_dir, "tax_rates"),
        FIRST_YEAR,
        LAST_YEAR,
    )


def competitor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor brand's import metrics, shelf price and alcohol content."""
    competitors = read_table(spark, data_dir, "competitor_brands")
    return brands.competitor_matrix(
        read_table(spark, data_dir, "customs_lines"), competitors
    )


def formulation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly breakdown of branded value by alcohol base."""
    competitors = read_table(spark, data_dir, "competitor_brands")
    return brands.formulation_mix(read_labelled_lines(spark, data_dir), competitors)


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 fastest-growing terms in product descriptions."""
    return terms.emerging_terms(
        read_labelled_lines(spark, data_dir), FIRST_YEAR, LAST_YEAR
    )
