"""Ingest workbooks as they arrive in a folder."""

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from portledger import filesystem
from portledger.functions.measures import total, sum_columns
from portledger.session import run_concurrently
from portledger.sinks.batches import KeyedTable
from portledger.sources import conform
from portledger.sources.files import list_files, file_digest
from portledger.sources.workbooks import MAX_FILE_BYTES, scan_workbooks
from portledger.streaming.jobs import StreamingJob
from portledger.workspace import materialize, materialize_with_stats, scratch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_SCHEMA = "path string, size bigint"


class WorkbookIngestJob(StreamingJob):
    """Appends the typed rows of each distinct workbook once, regardless of its file name.

    Files are deduplicated by content digest, which is tracked in the streaming state.
    Invalid files and rows that cannot be cast go to `quarantine`. As with any file stream, files
    must be placed in the folder or a sub-folder atomically.

    Spark's file source skips empty and hidden files. The job scans for them at each start and,
    while batches run, every `sweep_seconds`, and adds them to the stream through a separate source.
    """

    sweep_seconds = 300
    max_file_bytes = MAX_FILE_BYTES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        get_file_id: Callable[[Column], Column] = lambda p: p,
    ) -> None:
        super().__init__(spark, path)
        self._identify = get_file_id
        self._swept_at = 0.0

    def writer(self, inbox: str) -> DataStreamWriter:
        inbox = filesystem.qualify_path(self.spark, inbox)
        self._sweep(inbox)
        reader = self.spark.readStream.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        visible = (
            reader.schema(_BINARY_FILE_SCHEMA)
            .load(inbox)
            .selectExpr("path", "length AS size")
        )
        hidden_or_empty = self.spark.readStream.schema(_FILE_SCHEMA).parquet(
            self._overlooked_feed
        )
        # All rows in a micro-batch get the same timestamp, even when the batch is replayed.
        arrival = F.struct(F.col("batch_time"), "path", "size")
        distinct_files = (
            visible.filter(~_is_hidden_or_empty(inbox))
            .unionByName(hidden_or_empty)
            .withColumns(
                {"digest": file_digest("path"), "batch_time": F.current_timestamp()}
            )
            .groupBy("digest")
            .agg(
                F.min(self._identify(F.col("path"))).alias("first_file"),
                F.count("*").alias("n_files"),
                F.min(arrival).alias("first"),
                F.max("batch_time").alias("last_time"),
            )
        )
        return self._each_batch(
            distinct_files, "update", lambda n, df: self._load(n, df, inbox)
        )

    def lines(self) -> DataFrame:
        """Return the loaded lines with their `sheet_row` and source file's `path` and `digest`."""
        return (
            self._log("lines")
            .read(self._deliveries.log.numbers())
            .drop("batch", "size")
        )

    def read(self) -> DataFrame:
        """Return one row per distinct workbook; `first_file` is its lowest `get_file_id(path)`."""
        one = F.lit(1)
        null_file_id = self._identify(F.lit(None).cast("string"))
        dfs = [
            self._read("verdicts", "digest binary, status string, n_files bigint"),
            self._read("lines", "digest binary, fob_usd decimal(18,6)").withColumn(
                "n_loaded", one
            ),
            self._read("quarantine/rows", "digest binary").withColumn("n_refused", one),
        ]
        dfs = [df.withColumn("first_file", null_file_id) for df in dfs]
        if self._deliveries.log.numbers():
            dfs.append(self._deliveries.read())
        return (
            reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
            .groupBy("digest")
            .agg(
                F.min("first_file").alias("first_file"),
                *sum_columns("n_files"),
                F.max("status").alias("status"),
                *sum_columns("n_loaded", "n_refused"),
                total("fob_usd").cast("double").alias("fob_usd"),
            )
            .drop("digest")
        )

    def _read(self, name: str, schema_ddl: str) -> DataFrame:
        """Read only committed batches: those in the deliveries table, which is written last."""
        return self._log(name).read(
            self._deliveries.log.numbers(), StructType.fromDDL(schema_ddl)
        )

    def _load(self, batch_id: int, updates: DataFrame, inbox: str) -> None:
        updates = materialize(updates, "deliveries")
        new_workbooks = updates.filter(F.col("first.batch_time") == F.col("last_time"))
        files = new_workbooks.select("first.path", "first.size", "digest")
        scan = scan_workbooks(files, max_bytes=self.max_file_bytes)
        run_concurrently(
            self.spark,
            lambda: self._log("verdicts").write(batch_id, scan.files),
            lambda: self._log("lines").write(
                batch_id, conform.get_valid_rows(scan.rows)
            ),
            lambda: self._log("quarantine/rows").write(
                batch_id, conform.get_rejected_rows(scan.rows)
            ),
            lambda: self._log("quarantine/files").write(batch_id, scan.skipped),
        )
        self._deliveries.upsert(
            batch_id, updates.select("digest", "first_file", "n_files")
        )
        if time.monotonic() - self._swept_at > self.sweep_seconds:
            self._sweep(inbox)

    def _sweep(self, inbox: str) -> None:
        filesystem.make_dirs(self.spark, self._overlooked_feed)
        known = self.spark.read.schema(_FILE_SCHEMA).parquet(self._overlooked_feed)
        with scratch(self.spark):
            files = (
                list_files(self.spark, inbox)
                .filter(_is_hidden_or_empty(inbox))
                .drop("modified")
            )
            new_files = materialize_with_stats(
                files.join(known, "path", "left_anti"), "overlooked"
            )
            if new_files.n_rows:
                new_files.rows.write.mode("append").parquet(self._overlooked_feed)
        self._swept_at = time.monotonic()

    @property
    def _overlooked_feed(self) -> str:
        return f"{self.path}/overlooked"

    @property
    def _deliveries(self) -> KeyedTable:
        return KeyedTable(self._log("deliveries"), ["digest"])


def _is_hidden_or_empty(inbox: str) -> Column:
    return F.substr("path", F.lit(len(inbox) + 1)).rlike("/[_.]") | (F.col("size") == 0)
