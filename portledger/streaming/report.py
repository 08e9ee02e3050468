"""Streaming jobs that incrementally maintain the fact table and summary layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from portledger.functions.measures import cast_to_double, all_not_null, value_and_ops
from portledger.operators.ranking import top_rows
from portledger.report import enrichment, layers
from portledger.schema import EXPORT_FIELDS, empty_frame
from portledger.sinks.batches import KeyedTable
from portledger.streaming.jobs import LineJob
from portledger.workspace import materialize


class FactTableJob(LineJob):
    """Appends each line to a fact table partitioned by year, exactly once."""

    columns = (
        "row_id",
        *(name for name in EXPORT_FIELDS if name not in ("ciudad", "peso_kg")),
    )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        writer = self._checkpointed(self._facts(lines), "append").partitionBy("anio")
        return writer.format("parquet").option("path", f"{self.path}/facts")

    def read(self) -> DataFrame:
        schema = self._facts(empty_frame(self.spark, self.schema)).schema
        return enrichment.facts(
            self.spark.read.schema(schema).parquet(f"{self.path}/facts")
        )

    @staticmethod
    def _facts(lines: DataFrame) -> DataFrame:
        return enrichment.facts(enrichment.enrich(lines))


class MonthlyLayerJob(LineJob):
    """Maintains the monthly layer. Late-arriving lines update their month regardless of age."""

    columns = ("anio_raw", "mes", "partida", "nro_doc", "fob_usd", "peso_kg")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        monthly_totals = layers.monthly(enrichment.with_labels(lines))
        return self._each_batch(monthly_totals, "update", self._months.upsert)

    def read(self) -> DataFrame:
        return self._months.read()

    @property
    def _months(self) -> KeyedTable:
        return KeyedTable(self._log("monthly"), layers.LAYER_SPECS["monthly"].keys)


class TopImportersJob(LineJob):
    """Maintains the top importers layer, writing a new snapshot after each micro-batch.

    Each batch upserts the totals of the changed addresses and ranks only those and the previous
    top k. A full scan of the stored totals is needed only when a negative correction pushes a
    top-k address below the previous cutoff, since an unchanged address may then re-enter.
    """

    columns = (*layers.IMPORTER_ADDRESS, "pais_origen", "nro_doc", "fob_usd")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        address_cols = layers.IMPORTER_ADDRESS
        lines = lines.filter(all_not_null(*address_cols))
        new_countries = lines.select(*address_cols, "pais_origen").dropDuplicates()
        updates = (
            lines.drop("pais_origen")
            .unionByName(new_countries, allowMissingColumns=True)
            .groupBy(*address_cols)
            .agg(*value_and_ops(), F.count("pais_origen").alias("n_paises"))
        )
        return self._each_batch(updates, "update", self._rank)

    def read(self) -> DataFrame:
        return cast_to_double(self._log("ranking").latest(), "fob_usd")

    def _rank(self, batch_id: int, updates: DataFrame) -> None:
        address_cols = layers.IMPORTER_ADDRESS
        k = layers.top_importers.k
        order_by = [F.desc("fob_usd"), *address_cols]
        addresses = KeyedTable(self._log("addresses"), address_cols)
        rankings = self._log("ranking")
        updates = addresses.upsert(batch_id, updates)
        prev_top = rankings.read(
            [batch_id - 1] if batch_id else [], updates.schema
        ).drop("batch")
        candidates = prev_top.join(
            updates, list(address_cols), "left_anti"
        ).unionByName(updates)
        ranking = materialize(top_rows(candidates, order_by, k), "ranking")

        def get_cutoff(top_df: DataFrame) -> list[tuple]:
            sort_keys = top_df.select(-F.col("fob_usd"), *address_cols).collect()
            return sorted(sort_keys)[k - 1 :]

        if (prev_cutoff := get_cutoff(prev_top)) and get_cutoff(ranking) > prev_cutoff:
            ranking = top_rows(addresses.read(), order_by, k)
        rankings.write(batch_id, ranking)
