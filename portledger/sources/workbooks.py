"""Parallel scan and validation of XLSX exports.

Workbooks are not splittable, so the unit of work is a file. Each is decoded once, in the task that
read it.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portledger import filesystem
from portledger.functions.fingerprints import file_digest
from portledger.functions.measures import all_not_null
from portledger.operators.joins import lookup_join
from portledger.schema import DATA_SHEET, EXPORT_FIELDS, SHEET_HEADERS
from portledger.session import get_shuffle_partitions
from portledger.sources import xlsx
from portledger.sources.files import list_files
from portledger.workspace import materialize, materialize_with_stats

OK = "ok"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_HEADERS = "missing_headers"
# A task holds one whole file in memory at a time.
MAX_FILE_BYTES = 1 << 30

_STATUS_FIELDS = ("status", "missing_headers", "error")
_DECODED_SCHEMA = pa.schema(
    [
        ("sheet_row", pa.int32()),
        *((name, pa.string()) for name in (*_STATUS_FIELDS, *EXPORT_FIELDS)),
    ]
)
_ROWS_PER_BATCH = 10_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkbookScan:
    """File statuses and data rows from one scan, both starting with the file identifier columns."""

    files: DataFrame
    """One row per file: `status`, `missing_headers` and, if it is unreadable, the `error`."""

    rows: DataFrame
    """`sheet_row` and the sixteen fields as cell text, for the files whose status is `ok`."""

    n_files: int
    n_skipped: int

    @property
    def skipped(self) -> DataFrame:
        """The files that produced no rows because of a read or validation error."""
        return self.files.filter(F.col("status") != OK)


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """List `path` and `size` for a file, all files under a folder, or those matching a glob."""
    return list_files(spark, location).select("path", "size")


def scan_workbooks(
    files: DataFrame, sheet: str = DATA_SHEET, max_bytes: int = MAX_FILE_BYTES
) -> WorkbookScan:
    """Decode files from their `content` column or, if it is absent, from `path` and `size`.

    Other columns are passed through to identify each file. An invalid file, or one larger than
    `max_bytes`, yields a status and no rows without affecting the others. The decoded text is
    materialized once, so that everything downstream reads Parquet.
    """
    if "content" not in files.columns:
        files = files.repartition(get_shuffle_partitions(files.sparkSession), "path")
    decoded = materialize_with_stats(
        _decode_workbooks(files, sheet, with_rows=True, max_bytes=max_bytes),
        "cells",
        n_files=F.count("status"),
        n_skipped=F.count_if(F.col("status") != OK),
    )
    if decoded.statistics["n_skipped"]:
        _log.warning(
            "%(n_skipped)d of %(n_files)d workbooks are skipped", decoded.statistics
        )
    return WorkbookScan(
        files=decoded.rows.filter(all_not_null("status")).drop(
            "sheet_row", *EXPORT_FIELDS
        ),
        rows=decoded.rows.filter(all_not_null("sheet_row")).drop(*_STATUS_FIELDS),
        **decoded.statistics,
    )


def validate_workbooks(workbooks: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Return each archived workbook's `status` and, if it duplicates an earlier one, `copy_of`.

    The whole data sheet is read, since corruption can occur anywhere in a file.
    """
    files = workbooks.select(
        "workbook_id",
        "file_name",
        file_digest(F.col("file_bytes")).alias("digest"),
        F.col("file_bytes").alias("content"),
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        # Decoding takes far longer per byte than Spark's input split size assumes.
        files = files.repartition(parallelism, "workbook_id")
    statuses = _decode_workbooks(files, sheet, with_rows=False).drop(
        "sheet_row", *EXPORT_FIELDS
    )
    statuses = materialize(statuses, "verdicts")
    originals = statuses.groupBy("digest").agg(F.min("workbook_id").alias("original"))
    return lookup_join(statuses, originals, ["digest"], spread_by="workbook_id").select(
        "workbook_id",
        "file_name",
        "status",
        "missing_headers",
        F.nullif("original", "workbook_id").alias("copy_of"),
    )


def _decode_workbooks(
    files: DataFrame, sheet: str, with_rows: bool, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Emit a status row with a null `sheet_row` for each file, followed by its data rows."""
    schema = StructType([*files.drop("content").schema]).add("sheet_row", "integer")
    for name in (*_STATUS_FIELDS, *EXPORT_FIELDS):
        schema.add(name, "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.select(
                [name for name in batch.column_names if name != "content"]
            )
            for index in range(batch.num_rows):
                (file,) = batch.slice(index, 1).to_pylist()
                status, row_batches = _load_file(file, sheet, with_rows, max_bytes)
                for decoded in [
                    pa.RecordBatch.from_pylist([status], _DECODED_SCHEMA),
                    *row_batches,
                ]:
                    file_meta = metadata.take([index] * decoded.num_rows)
                    yield pa.record_batch(
                        file_meta.columns + decoded.columns, names=schema.names
                    )

    return files.mapInArrow(decode, schema)


def _load_file(
    file: dict, sheet: str, with_rows: bool, max_bytes: int
) -> tuple[dict, list[pa.RecordBatch]]:
    """Read and decode one file. Transient storage errors propagate so Spark retries the task."""
    if "content" in file:
        return _decode_file(file["content"], sheet, with_rows)
    if file["size"] > max_bytes:
        return {
            "status": UNREADABLE,
            "error": f"the file has more than {max_bytes} bytes",
        }, []
    try:
        with filesystem.open_input_file(file["path"]) as stream:
            content = stream.read()
    except (FileNotFoundError, PermissionError) as error:
        return {"status": UNREADABLE, "error": repr(error)}, []
    return _decode_file(content, sheet, with_rows)


def _decode_file(
    content: bytes, sheet: str, with_rows: bool
) -> tuple[dict, list[pa.RecordBatch]]:
    """Decode a sheet, buffering rows until it is fully read; the XLSX row limit caps the buffer."""
    try:
        rows = xlsx.read_sheet(content, sheet)
        if rows is None:
            return {"status": MISSING_SHEET}, []
        row_number, cells = next(rows, (0, {}))
        headers = sorted(cells.items(), reverse=True) if row_number == 1 else ()
        column_by_header = {header: column for column, header in headers}
        missing = [
            header
            for header in SHEET_HEADERS.values()
            if header not in column_by_header
        ]
        columns = {
            name: column_by_header.get(header) for name, header in SHEET_HEADERS.items()
        }
        batches = [
            batch
            for batch in _iter_record_batches(rows, columns)
            if with_rows and not missing
        ]
    except xlsx.DECODING_ERRORS as error:
        return {"status": UNREADABLE, "error": repr(error)}, []
    if missing:
        return {"status": MISSING_HEADERS, "missing_headers": "|".join(missing)}, []
    return {"status": OK}, batches


def _iter_record_batches(
    rows: Iterator[tuple[int, dict[int, str]]], columns: dict[str, int | None]
) -> Iterator[pa.RecordBatch]:
    """Yield batches from row 2 to the last non-empty row, including blank rows in between."""
    start_row, buffer = 2, []

    def build_batch() -> pa.RecordBatch:
        values = {
            name: [cells.get(column) for cells in buffer]
            for name, column in columns.items()
        }
        null_status = dict.fromkeys(_STATUS_FIELDS, pa.nulls(len(buffer), pa.string()))
        row_numbers = range(start_row, start_row + len(buffer))
        return pa.record_batch(
            {"sheet_row": row_numbers, **null_status, **values}, schema=_DECODED_SCHEMA
        )

    for row_number, cells in rows:
        buffer += [{}] * (row_number - start_row - len(buffer)) + [cells]
        if len(buffer) >= _ROWS_PER_BATCH:
            yield build_batch()
            start_row, buffer = row_number + 1, []
    if buffer:
        yield build_batch()
