"""Readers that load the primary export from a data directory and add derived columns."""

from pyspark.sql import DataFrame, SparkSession

from portledger.report.enrichment import enrich, with_labels
from portledger.sources.tables import read_table


def read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customs lines and add the year, month key, category and product type."""
    return with_labels(read_table(spark, data_dir, "customs_lines"))


def read_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customs lines and add all derived columns, including the product name."""
    return enrich(read_table(spark, data_dir, "customs_lines"))
