"""Streaming jobs that track declaration versions, new trade links and late-arriving lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    line_count,
    total,
    sum_columns,
)
from portledger.functions.periods import full_year, month_number
from portledger.sinks.batches import KeyedTable
from portledger.streaming.jobs import LineJob


class DeclarationVersionTracker(LineJob):
    """Tracks the latest version of each declaration in a stream of updates.

    Rows can be redelivered at any time, so the deduplication state for `row_id` never expires.
    Totals are aggregated per version, so split deliveries and late-arriving older versions cannot
    corrupt the latest one. Each batch upserts only the versions it changed, and reads select the
    latest stored row for each declaration.
    """

    columns = ("row_id", "export_no", "nro_doc", "fob_usd")

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        versions = (
            updates.filter(all_not_null("nro_doc"))
            .dropDuplicates(["row_id"])
            .groupBy("nro_doc", "export_no")
            .agg(line_count(), *sum_columns("fob_usd"))
        )
        return self._each_batch(versions, "update", self._versions.upsert)

    def read(self) -> DataFrame:
        latest = F.max(F.struct("export_no", "batch", "n_lines", "fob_usd"))
        return (
            self._versions.versions()
            .groupBy("nro_doc")
            .agg(
                latest["export_no"].alias("export_no"),
                F.count_distinct("export_no").cast("int").alias("n_versions"),
                latest["n_lines"].alias("n_lines"),
                latest["fob_usd"].cast("double").alias("fob_usd"),
            )
        )

    @property
    def _versions(self) -> KeyedTable:
        return KeyedTable(self._log("declarations"), ["nro_doc", "export_no"])


class TradeLinkTracker(LineJob):
    """Tracks each importer-supplier pair's first trade by `received_at`, not processing order."""

    columns = (
        "row_id",
        "received_at",
        "importador",
        "proveedor",
        "pais_origen",
        "fob_usd",
    )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        earliest = F.min(F.struct("received_at", "row_id", "pais_origen", "fob_usd"))
        links = (
            lines.filter(all_not_null(*self._links.keys))
            .groupBy(*self._links.keys)
            .agg(
                earliest["row_id"].alias("first_row_id"),
                earliest["received_at"].cast("date").alias("first_seen"),
                earliest["pais_origen"].alias("pais_origen"),
                earliest["fob_usd"].alias("fob_usd"),
                line_count(),
            )
        )
        return self._each_batch(links, "update", self._links.upsert)

    def read(self) -> DataFrame:
        return self._links.read()

    @property
    def _links(self) -> KeyedTable:
        return KeyedTable(self._log("links"), ["importador", "proveedor"])


class ArrivalMonitor(LineJob):
    """Tracks total and late-arriving line counts and FOB value over sliding seven-day windows.

    State is kept per day and rolled up into windows, so each line is aggregated once rather than
    once for each of the seven windows that contain it.
    """

    columns = ("received_at", "anio_raw", "mes", "fob_usd")
    window_days = 7
    late_after_months = 2

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        received_month = month_number(F.year("received_at"), F.month("received_at"))
        trade_month = month_number(full_year(F.col("anio_raw")), F.col("mes"))
        is_late = received_month - trade_month >= self.late_after_months
        daily_df = lines.groupBy(F.col("received_at").cast("date").alias("day")).agg(
            line_count(),
            *sum_columns("fob_usd"),
            F.count_if(is_late).alias("n_late"),
            total("fob_usd", is_late).alias("fob_late"),
        )
        return self._each_batch(daily_df, "complete", self._store)

    def read(self) -> DataFrame:
        return self._log("weeks").latest()

    def _store(self, batch_id: int, daily_df: DataFrame) -> None:
        weekly_df = (
            daily_df.withColumn(
                "age", F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1)))
            )
            .groupBy(F.date_sub("day", "age").alias("window_start"))
            .agg(*sum_columns("n_lines", "fob_usd", "n_late", "fob_late"))
        )
        self._log("weeks").write(
            batch_id, cast_to_double(weekly_df, "fob_usd", "fob_late")
        )
