"""Incrementally match the secondary export stream against the primary export stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from portledger.functions.fingerprints import LINE_KEY, line_key_columns
from portledger.operators.intervals import count_matches_within
from portledger.operators.joins import lookup_join
from portledger.schema import EXPORT_FIELDS
from portledger.sinks.batches import KeyedTable
from portledger.streaming.jobs import LineJob
from portledger.workspace import SizedTable

_KEY_BYTES = 8 * len(LINE_KEY)


class SecondaryMatchJob(LineJob):
    """Matches each secondary line to identical primary lines received within `reach` of it.

    A stream-stream join would emit every matching pair, which is quadratic for heavily duplicated
    lines, and without a watermark it could never report a line as unmatched. Arrivals are logged
    by fingerprint instead, and each batch recounts only the secondary lines that it can affect.
    """

    columns = ("row_id", "received_at", *EXPORT_FIELDS)
    reach = timedelta(days=7)

    def writer(self, primary: DataFrame, secondary: DataFrame) -> DataStreamWriter:
        since_epoch = F.col("received_at") - F.lit("1970-01-01").cast("timestamp_ntz")
        epoch_micros = (
            (since_epoch.cast("decimal(18,6)") * 10**6).cast("bigint").alias("time")
        )

        def to_events(lines: DataFrame, is_secondary: bool) -> DataFrame:
            side = F.lit(is_secondary).alias("is_secondary")
            return lines.withColumns(line_key_columns()).select(
                "row_id", *LINE_KEY, epoch_micros, side
            )

        events = to_events(primary, False).unionByName(to_events(secondary, True))
        return self._each_batch(events, "append", self._store)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _store(self, batch_id: int, events: DataFrame) -> None:
        log = self._log("arrivals")
        tolerance = self.reach // timedelta(microseconds=1)
        observation = Observation()
        metrics = (
            F.count("*").alias("n"),
            F.min("time").alias("min"),
            F.max("time").alias("max"),
        )
        batch = log.write(batch_id, events.observe(observation, *metrics))
        n_rows, min_time, max_time = (
            observation.get[name] or 0 for name in ("n", "min", "max")
        )
        batch_keys = SizedTable(
            batch.select(*LINE_KEY).distinct(), n_rows, n_rows * _KEY_BYTES, {}
        )
        history = log.read(
            [n for n in log.numbers() if n != batch_id], events.schema
        ).drop("batch")

        def filter_events(df: DataFrame, is_secondary: bool, margin: int) -> DataFrame:
            # Predicate pushdown on the time range skips Parquet data that is too old to match.
            in_range = F.col("time").between(min_time - margin, max_time + margin)
            return df.filter(in_range & (F.col("is_secondary") == is_secondary))

        affected = lookup_join(
            filter_events(history, True, tolerance), batch_keys, LINE_KEY, "left_semi"
        )
        secondary = filter_events(batch, True, tolerance).unionByName(affected)
        primary = filter_events(log.read(schema=events.schema), False, 2 * tolerance)
        counts = count_matches_within(secondary, primary, LINE_KEY, tolerance)
        self._matches.upsert(
            batch_id, counts.withColumnRenamed("first_match", "primary_row_id")
        )

    @property
    def _matches(self) -> KeyedTable:
        return KeyedTable(self._log("matches"), ["row_id"])
