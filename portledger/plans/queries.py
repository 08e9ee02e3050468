"""End-to-end jobs that read tables from a data directory and write to the shared directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from portledger.plans import merge, refresh
from portledger.plans.line_table import load_lines
from portledger.plans.revisions import DeclarationTable, MonthlyLayer, apply_updates
from portledger.report.editions import ReportVersionStore
from portledger.report.enrichment import enrich
from portledger.report.publishing import GZIP
from portledger.sources.archive import as_archived, restore_workbooks
from portledger.sources.tables import split_into_batches, read_deliveries, read_table
from portledger.workspace import new_scratch_path


def workbook_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived workbooks, publish their JSON report and return the run summary."""
    work_dir = new_scratch_path(spark, "workbook-refresh")
    inbox = restore_workbooks(
        read_table(spark, data_dir, "customs_workbooks"), f"{work_dir}/inbox"
    )
    output = f"{work_dir}/report"
    return refresh.refresh_from_workbooks(
        spark, inbox, output, allow_empty=True, compression=GZIP
    )


def workbook_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived workbooks into the line table used by the analyses and return it."""
    work_dir = new_scratch_path(spark, "workbook-lines")
    archive = read_deliveries(spark, data_dir, "customs_workbooks")
    inbox = restore_workbooks(archive, f"{work_dir}/inbox")
    lines = load_lines(
        spark, inbox, f"{work_dir}/data", describe=partial(as_archived, archive)
    )
    return lines.drop("source_file")


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven layers of the primary export as tables and return their control totals."""
    lines = read_table(spark, data_dir, "customs_lines")
    return refresh.refresh_tables(lines, new_scratch_path(spark, "report-refresh"))


def report_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report before and after applying updates and return the change in each metric."""
    lines = read_table(spark, data_dir, "customs_lines")
    store = ReportVersionStore(spark, new_scratch_path(spark, "report-editions"))
    base_version = store.publish(enrich(lines))
    updated_lines = apply_updates(lines, read_table(spark, data_dir, "customs_updates"))
    return store.compare(base_version, store.publish(enrich(updated_lines)))


def exports_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the union of the primary and secondary exports without double counting."""
    return merge.write_merged(
        read_table(spark, data_dir, "customs_lines"),
        read_table(spark, data_dir, "customs_secondary"),
        new_scratch_path(spark, "merged-exports"),
    )


def declaration_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the primary export, upsert the later exports and return the resulting lines."""
    lines = read_table(spark, data_dir, "customs_lines")
    table = DeclarationTable.create(lines, new_scratch_path(spark, "declarations"))
    table.upsert(read_table(spark, data_dir, "customs_updates"))
    return table.lines()


def monthly_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the later exports to the stored monthly layer in batches and return the layer."""
    work_dir = new_scratch_path(spark, "monthly-update")
    lines = read_table(spark, data_dir, "customs_lines")
    table = DeclarationTable.create(lines, f"{work_dir}/lines", MonthlyLayer.fields)
    layer = MonthlyLayer(table, f"{work_dir}/monthly")
    layer.catch_up()
    for batch in split_into_batches(
        read_table(spark, data_dir, "customs_updates"), "row_id"
    ):
        layer.apply(batch)
    return layer.read()
