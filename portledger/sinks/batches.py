"""Incremental tables stored as numbered batches, one Parquet directory each.

A batch is committed once its `_SUCCESS` marker exists, and reusing a batch ID overwrites that
batch. An interrupted job that replays its last batch therefore neither loses nor duplicates rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from portledger import filesystem
from portledger.schema import empty_frame
from portledger.sinks.tables import replace_table


@dataclass(frozen=True)
class BatchLog:
    """A log of batches that are either increments to a table or successive snapshots of it."""

    spark: SparkSession
    path: str

    def write(self, batch_id: int, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write `rows` as batch `batch_id` and return the written rows."""
        written = replace_table(rows, self._folder(batch_id), *partition_by)
        marker = f"{self._folder(batch_id)}/_SUCCESS"
        if not filesystem.matching(self.spark, marker):
            filesystem.write_text(self.spark, marker, "")
        return written

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = filesystem.matching(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def read(
        self, batch_ids: Sequence[int] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batches (all committed batches by default) with a `batch` column.

        Passing `schema` skips schema inference and gives an empty result if there are no batches.
        """
        paths = [
            self._folder(n)
            for n in (self.numbers() if batch_ids is None else batch_ids)
        ]
        reader = self.spark.read.option("basePath", self.path)
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"no complete batch under {self.path}")
            return reader.parquet(*paths)
        schema = StructType([*schema, StructField("batch", LongType())])
        if not paths:
            return empty_frame(self.spark, schema)
        return reader.schema(schema).parquet(*paths)

    def latest(self) -> DataFrame:
        """Read only the latest committed batch."""
        return self.read(self.numbers()[-1:]).drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch writes only changed rows.

    Every `fold_every`-th batch is compacted into a full snapshot, so a reader never merges more
    than that many batches and older ones can be expired. Batch IDs must be consecutive.
    """

    log: BatchLog
    keys: Sequence[str]
    fold_every: int = 32

    def upsert(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Write `updates` as batch `batch_id`, compacting when due, and return the written rows."""
        if batch_id and batch_id % self.fold_every == 0:
            existing = self.log.read(
                range(batch_id - self.fold_every, batch_id), updates.schema
            )
            updates = self._newest(
                existing.unionByName(updates.withColumn("batch", F.lit(batch_id)))
            )
        return self.log.write(batch_id, updates)

    def versions(self, schema: StructType | None = None) -> DataFrame:
        """Return all row versions from the latest snapshot onwards, each with its `batch`."""
        batch_ids = self.log.numbers()
        snapshot_id = max((n for n in batch_ids if n % self.fold_every == 0), default=0)
        return self.log.read([n for n in batch_ids if n >= snapshot_id], schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.versions())

    def _newest(self, versions: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versions.withColumn("_age", row_num)
            .filter(F.col("_age") == 1)
            .drop("_age", "batch")
        )
