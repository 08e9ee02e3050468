"""Queries that run the models on the primary export of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from portledger.models import families, forecast, imputation, names, segments, suppliers
from portledger.report.inputs import read_labelled_lines
from portledger.sources.tables import read_table

# Last year of training data for supplier suggestions. Later years are held out for evaluation.
SUGGESTION_HISTORY_END = 2024


def importer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each importer name variant to its resolved company."""
    return names.resolve_companies(read_table(spark, data_dir, "customs_lines")).drop(
        "fob_usd"
    )


def company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all importers by value after merging their name variants."""
    return names.company_ranking(read_table(spark, data_dir, "customs_lines"))


def product_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest merges for near-duplicate product names that the rules do not merge."""
    return names.suggest_product_merges(read_table(spark, data_dir, "customs_lines"))


def tariff_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared and text-predicted tariff codes for each line with a description."""
    predictions = imputation.predict_tariff_codes(read_labelled_lines(spark, data_dir))
    return predictions.select("row_id", "split", "partida", "predicted_partida")


def tariff_code_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importers and value of lines whose tariff heading and description disagree."""
    return imputation.find_disputed_codes(read_labelled_lines(spark, data_dir))


def missing_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's declared value and the estimate used to impute it when missing."""
    estimates = imputation.estimate_values(read_labelled_lines(spark, data_dir))
    return estimates.select("row_id", "split", "fob_usd", "estimated_usd")


def import_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly value per country a year ahead, with a backtest on the last 12 months."""
    return forecast.forecast_imports(read_labelled_lines(spark, data_dir))


def importer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster importers into five segments."""
    return segments.segment_importers(read_labelled_lines(spark, data_dir))


def supplier_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five new suppliers that each importer is likely to buy from next."""
    return suppliers.suggest_suppliers(
        read_labelled_lines(spark, data_dir), SUGGESTION_HISTORY_END
    )


def product_family_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unmatched descriptions into families and propose a name and rule keywords for each."""
    return families.discover_families(read_table(spark, data_dir, "customs_lines"))
