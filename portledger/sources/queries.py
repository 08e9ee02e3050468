"""Ingestion jobs that read the tables in a data folder and write to the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger.schema import EXPORT_FIELDS
from portledger.sinks.tables import replace_table
from portledger.sources import conform, workbooks
from portledger.sources.archive import archived_id, restore_workbooks
from portledger.sources.tables import read_table
from portledger.workspace import new_scratch_path


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived workbooks and return their cell text, recording skipped files separately."""
    work_dir = new_scratch_path(spark, "xlsx-scan")
    inbox = restore_workbooks(
        read_table(spark, data_dir, "customs_workbooks"), f"{work_dir}/inbox"
    )
    scan = workbooks.scan_workbooks(workbooks.read_files(spark, inbox))
    replace_table(scan.skipped, f"{work_dir}/skipped_files")
    workbook_id = archived_id(F.col("path")).alias("workbook_id")
    return scan.rows.select(workbook_id, "sheet_row", *EXPORT_FIELDS)


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived workbook can be loaded and whether it is a duplicate."""
    return workbooks.validate_workbooks(
        read_table(spark, data_dir, "customs_workbooks")
    )


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed table from the raw export, writing rejected rows to a quarantine table."""
    raw_df = read_table(spark, data_dir, "customs_text_rows")
    return conform.conform_export(raw_df, new_scratch_path(spark, "schema-conform"))


def cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cells that cannot be cast to a quarantine table, so the export can be corrected."""
    invalid_cells = conform.find_invalid_cells(
        read_table(spark, data_dir, "customs_text_rows")
    )
    return replace_table(invalid_cells, new_scratch_path(spark, "cell-quarantine"))
