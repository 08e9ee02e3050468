"""Backfill the streaming jobs from the tables in a data folder.

Each table is replayed in full, in two batches that ignore arrival order, and the job is stopped and
restarted from its checkpoint in between. Checkpoints and tables are written to the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from portledger.sources.archive import archived_id, restore_workbooks
from portledger.sources.tables import split_into_batches, read_deliveries, read_table
from portledger.streaming.loading import WorkbookIngestJob
from portledger.streaming.matching import SecondaryMatchJob
from portledger.streaming.report import FactTableJob, MonthlyLayerJob, TopImportersJob
from portledger.streaming.tracking import (
    ArrivalMonitor,
    DeclarationVersionTracker,
    TradeLinkTracker,
)
from portledger.workspace import new_scratch_path


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each distinct archived workbook once as its files arrive in a folder."""
    job = WorkbookIngestJob(
        spark, new_scratch_path(spark, "workbook-load"), archived_id
    )
    for batch in split_into_batches(
        read_table(spark, data_dir, "customs_workbooks"), "workbook_id"
    ):
        job.catch_up(restore_workbooks(batch, f"{job.path}/inbox"))
    return job.read().withColumnRenamed("first_file", "workbook_id")


def stream_facts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the fact table as lines arrive."""
    job = FactTableJob(spark, new_scratch_path(spark, "live-facts"))
    return job.backfill(read_table(spark, data_dir, "customs_lines"))


def stream_monthly_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly layer as lines arrive."""
    job = MonthlyLayerJob(spark, new_scratch_path(spark, "live-monthly"))
    return job.backfill(read_table(spark, data_dir, "customs_lines"))


def stream_top_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top 20 importers as lines arrive."""
    job = TopImportersJob(spark, new_scratch_path(spark, "live-importers"))
    return job.backfill(read_table(spark, data_dir, "customs_lines"))


def stream_declaration_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest version of each resubmitted declaration."""
    job = DeclarationVersionTracker(
        spark, new_scratch_path(spark, "declaration-versions")
    )
    return job.backfill(read_table(spark, data_dir, "customs_updates"))


def stream_new_trade_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each importer-supplier pair was first seen."""
    job = TradeLinkTracker(spark, new_scratch_path(spark, "trade-links"))
    return job.backfill(read_deliveries(spark, data_dir, "customs_lines"))


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor arrivals and late lines over one-week sliding windows."""
    job = ArrivalMonitor(spark, new_scratch_path(spark, "arrival-monitor"))
    return job.backfill(read_deliveries(spark, data_dir, "customs_lines"))


def stream_secondary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each secondary line to identical primary lines received within a week of it."""
    job = SecondaryMatchJob(spark, new_scratch_path(spark, "secondary-matches"))
    return job.backfill(
        read_deliveries(spark, data_dir, "customs_lines"),
        read_deliveries(spark, data_dir, "customs_secondary"),
    )
