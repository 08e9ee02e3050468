"""Queries that build the report's layers and outputs from a data directory's primary export."""

from pyspark.sql import DataFrame, SparkSession

from portledger.report import enrichment, layers, publishing
from portledger.report.inputs import read_enriched_lines, read_labelled_lines
from portledger.sources.tables import read_table
from portledger.workspace import new_scratch_path


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its full year, month key, category, product type and product name."""
    return read_enriched_lines(spark, data_dir)


def product_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's product name and the built-in rule that matched it."""
    classified = enrichment.with_product(read_table(spark, data_dir, "customs_lines"))
    return classified.select("row_id", "producto", "rule_no")


def rule_table_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line's product using the analyst-defined keyword rules."""
    return enrichment.classify_by_rule_table(
        read_table(spark, data_dir, "customs_lines"),
        read_table(spark, data_dir, "keyword_rules"),
    )


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by year and read it back."""
    return enrichment.write_facts(
        read_enriched_lines(spark, data_dir), new_scratch_path(spark, "facts")
    )


def meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics."""
    return layers.headline(read_labelled_lines(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate FOB value, operations and weight by month and category."""
    return layers.monthly(read_labelled_lines(spark, data_dir))


def annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate FOB value and operation, country and importer counts by year and category."""
    return layers.annual(read_labelled_lines(spark, data_dir))


def annual_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual FOB value and growth."""
    return layers.annual_growth(read_labelled_lines(spark, data_dir))


def country_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries of origin by FOB value."""
    return layers.top_countries(read_labelled_lines(spark, data_dir))


def country_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 (country, category) pairs by FOB value."""
    return layers.top_country_categories(read_labelled_lines(spark, data_dir))


def importer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (importer, address) pairs by FOB value."""
    return layers.top_importers(read_labelled_lines(spark, data_dir))


def product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (product, category) pairs by FOB value."""
    return layers.top_products(read_enriched_lines(spark, data_dir))


def aduana(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ports of entry by FOB value."""
    return layers.top_ports(read_labelled_lines(spark, data_dir))


def estado(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 importer states by FOB value."""
    return layers.top_states(read_labelled_lines(spark, data_dir))


def layer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts as JSON Lines and return each line's `row_id` and `record`."""
    lines = read_enriched_lines(spark, data_dir)
    return publishing.export_fact_records(
        lines, new_scratch_path(spark, "fact-records")
    )


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON report and return every value in the written summary document."""
    output = new_scratch_path(spark, "report-bundle")
    publishing.publish_report(
        read_enriched_lines(spark, data_dir), output, compression=publishing.GZIP
    )
    return publishing.read_published_values(spark, output)
