"""Build the `customs_lines` table, which all analyses read, from a directory of workbooks."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portledger import filesystem
from portledger.schema import DATA_SHEET, EXPORT_FIELDS
from portledger.session import run_concurrently
from portledger.sinks.batches import BatchLog
from portledger.sources import conform
from portledger.sources.files import list_files
from portledger.sources.workbooks import scan_workbooks
from portledger.workspace import SizedTable, materialize_with_stats

# A `row_id` is the file number followed by this many low bits, enough for any sheet row index.
_ROW_BITS = 20
_FILE_NUMBERS = 1 << 63 - _ROW_BITS
_FILE_KEY_COLUMNS = ["source_file", "size"]
_MANIFEST_SCHEMA = "source_file string, size bigint, file_no bigint"


def as_found(files: DataFrame) -> DataFrame:
    """Add `file_name` from each file's base name and `received_at` from its modification time."""
    file_name = F.substring_index("source_file", "/", -1)
    return files.withColumns({"received_at": F.col("modified"), "file_name": file_name})


def load_lines(
    spark: SparkSession,
    exports: str,
    data_dir: str,
    sheet: str = DATA_SHEET,
    describe: Callable[[DataFrame], DataFrame] = as_found,
) -> DataFrame:
    """Incrementally load new workbooks from `exports` into `data_dir` and return the full table.

    A file is identified by its size and its path relative to `exports`. Each line records that
    path as `source_file`, along with its `sheet_row` and the file metadata added by `describe`.
    Invalid files and rejected rows go to `quarantine` with their reasons. A load is committed once
    it is recorded in the `loaded_files` manifest, so an interrupted load is safe to rerun.
    """
    manifest = BatchLog(spark, f"{data_dir}/loaded_files")
    lines = BatchLog(spark, f"{data_dir}/customs_lines.parquet")
    batch_id = len(manifest.numbers())
    loaded_files = manifest.read(schema=StructType.fromDDL(_MANIFEST_SCHEMA))
    relative_path = F.substr(
        "path", F.lit(len(filesystem.qualify_path(spark, exports)) + 2)
    )
    all_files = list_files(spark, exports).withColumn("source_file", relative_path)
    new_files = materialize_with_stats(
        all_files.join(loaded_files, _FILE_KEY_COLUMNS, "left_anti"), "new-files"
    )
    if new_files.n_rows or not batch_id:
        scan = scan_workbooks(
            describe(_assign_file_numbers(new_files, loaded_files.select("file_no"))),
            sheet,
        )
        row_id = F.shiftleft("file_no", _ROW_BITS) + (F.col("sheet_row") - 1)
        lineage_columns = scan.rows.drop(
            "path", "size", "modified", "file_no", *EXPORT_FIELDS
        ).columns
        valid_df = conform.get_valid_rows(scan.rows).withColumn("row_id", row_id)
        bad_files = BatchLog(spark, f"{data_dir}/quarantine/files")
        bad_rows = BatchLog(spark, f"{data_dir}/quarantine/rows")
        run_concurrently(
            spark,
            lambda: lines.write(
                batch_id, valid_df.select("row_id", *EXPORT_FIELDS, *lineage_columns)
            ),
            lambda: bad_files.write(batch_id, scan.skipped),
            lambda: bad_rows.write(batch_id, conform.get_rejected_rows(scan.rows)),
        )
        manifest.write(batch_id, scan.files)
    return lines.read(manifest.numbers()).drop("batch")


def _assign_file_numbers(files: SizedTable, used_numbers: DataFrame) -> DataFrame:
    """Assign each file a unique `file_no` by hashing its key, rehashing on collision."""
    pending = files.rows
    numbered = None
    n_numbered = 0
    for attempt in count():
        file_no = F.pmod(
            F.xxhash64(*_FILE_KEY_COLUMNS, F.lit(attempt)), F.lit(_FILE_NUMBERS)
        )
        candidates = pending.groupBy(file_no.alias("file_no")).agg(
            F.min(F.struct("*")).alias("file")
        )
        available = candidates.join(used_numbers, "file_no", "left_anti")
        assigned = materialize_with_stats(
            available.select("file.*", "file_no"), "numbered-files"
        )
        numbered = (
            assigned.rows if numbered is None else numbered.unionByName(assigned.rows)
        )
        n_numbered += assigned.n_rows
        if n_numbered == files.n_rows:
            return numbered
        pending = pending.join(assigned.rows, "path", "left_anti")
        used_numbers = used_numbers.union(assigned.rows.select("file_no"))
