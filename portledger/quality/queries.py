"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from portledger.quality import (
    anomalies,
    declarations,
    overlaps,
    profiles,
    reconciliation,
    rules,
)
from portledger.report.inputs import read_enriched_lines, read_labelled_lines
from portledger.sources.tables import read_table


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row count, tariff code count and actual month range."""
    return profiles.load_profile(read_labelled_lines(spark, data_dir))


def tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tariff codes by descending record count."""
    return profiles.tariff_coverage(read_labelled_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct and suspicious values in each export field."""
    return profiles.column_profile(read_table(spark, data_dir, "customs_lines"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each summary layer with the headline total."""
    return reconciliation.reconcile_layers(read_enriched_lines(spark, data_dir))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, shadowed matches and accent-only misses for each built-in product rule."""
    return rules.rule_coverage(read_table(spark, data_dir, "customs_lines"))


def frequent_unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unmatched products, as candidates for new rules."""
    return rules.find_frequent_unmatched_products(
        read_table(spark, data_dir, "customs_lines")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines in the primary export."""
    return overlaps.repeated_lines(read_table(spark, data_dir, "customs_lines"))


def secondary_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the secondary export is a subset of the primary."""
    return overlaps.export_overlap(
        read_table(spark, data_dir, "customs_lines"),
        read_table(spark, data_dir, "customs_secondary"),
    )


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the changes to each declaration restated by a later export."""
    return overlaps.classify_restatements(
        read_table(spark, data_dir, "customs_lines"),
        read_table(spark, data_dir, "customs_updates"),
    )


def declaration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines by declaration and flag conflicting headers."""
    return declarations.declaration_totals(read_labelled_lines(spark, data_dir))


def monthly_declaration_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weight by month, counting each declaration's weight once."""
    return declarations.monthly_weight(read_labelled_lines(spark, data_dir))


def exchange_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with an anomalous exchange rate or peso value."""
    return anomalies.find_exchange_rate_anomalies(read_labelled_lines(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose price per litre is an outlier within their peer group."""
    return anomalies.find_price_outliers(read_labelled_lines(spark, data_dir))
