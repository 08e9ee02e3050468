"""Base classes for streaming jobs: checkpointing, explicit input schemas and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from portledger import filesystem
from portledger.schema import FIELD_TYPES
from portledger.sinks.batches import BatchLog
from portledger.sources.tables import split_into_batches
from portledger.workspace import scratch

_FEED_TYPES = {
    "row_id": LongType(),
    "export_no": IntegerType(),
    "received_at": TimestampNTZType(),
    **FIELD_TYPES,
}


class StreamingJob(ABC):
    """A job that stores its checkpoint and tables under `path` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, *sources) -> DataStreamWriter:
        """Build the stream writer for `sources`, ready for a trigger and `start()`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def catch_up(self, *sources) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.writer(*sources).trigger(availableNow=True).start().awaitTermination()

    def _checkpointed(self, stream: DataFrame, mode: str) -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.outputMode(mode)

    def _each_batch(
        self,
        stream: DataFrame,
        mode: str,
        write_batch: Callable[[int, DataFrame], object],
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch(self.spark):
                write_batch(batch_id, batch_df)

        return self._checkpointed(stream, mode).foreachBatch(process_batch)

    def _log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/{name}")


class LineJob(StreamingJob):
    """A job that consumes streams of typed lines and requires only `columns`."""

    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The input schema for `columns`."""
        return StructType(
            [StructField(name, _FEED_TYPES[name]) for name in self.columns]
        )

    def feed(self, input_dir: str, **options: object) -> DataFrame:
        """Read the Parquet files arriving in `input_dir` as a stream."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(input_dir)
        )

    def backfill(self, *tables: DataFrame, loads: int = 2) -> DataFrame:
        """Replay stored tables in `loads` batches, stopping after each, and return `read()`.

        An interrupted backfill can be rerun on the same tables: completed batches are skipped.
        """
        marker = f"{self.path}/_BACKFILL_LOADS"
        if (saved_loads := filesystem.read_text(self.spark, marker)) and int(
            saved_loads
        ) != loads:
            raise ValueError(
                f"the backfill at {self.path} was begun with {saved_loads} loads"
            )
        filesystem.write_text(self.spark, marker, str(loads))
        input_logs = [self._log(f"backfill-{index}") for index in range(len(tables))]
        batches = list(
            zip(*(split_into_batches(table, "row_id", loads) for table in tables))
        )
        # The stream must not run until any partially written batch has been overwritten.
        resume_at = min(loads - 1, *(len(log.numbers()) for log in input_logs))
        for batch_id in range(resume_at, loads):
            for batch_df, log in zip(batches[batch_id], input_logs):
                if batch_id not in log.numbers():
                    log.write(batch_id, batch_df.select(*self.columns))
            self.catch_up(
                *(self.feed(log.path, recursiveFileLookup=True) for log in input_logs)
            )
        return self.read()
