"""Apply later exports, which re-send whole declarations, to stored lines and the monthly layer.

A declaration's latest version is the one with the highest `export_no`. Delivery is at-least-once
and unordered, and one version can span several batches. Update rows are therefore identified by
`row_id`, which makes every step here idempotent.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portledger import filesystem
from portledger.functions.measures import cast_to_double, all_not_null, sum_columns
from portledger.operators.joins import anti_join, lookup_join
from portledger.report.enrichment import with_labels
from portledger.report.layers import with_additive_counts
from portledger.schema import EXPORT_FIELDS, empty_frame, require_columns
from portledger.session import run_concurrently, get_shuffle_partitions
from portledger.sinks.batches import BatchLog
from portledger.workspace import (
    SizedTable,
    materialize,
    materialize_with_stats,
    scratch,
)

_PARTS_FILE = "_PARTS"
_MONTHLY_KEYS = ("anio", "mes", "categoria")
_SUM_COLUMNS = ("fob_usd", "ops", "peso_kg", "n_lines")


def newest_exports(updates: DataFrame) -> SizedTable:
    """Return the highest `export_no` for each non-null `nro_doc` in `updates`."""
    declarations = updates.filter(all_not_null("nro_doc")).groupBy("nro_doc")
    return materialize_with_stats(
        declarations.agg(F.max("export_no").alias("export_no")), "newest-exports"
    )


def get_latest_lines(updates: DataFrame, latest_exports: SizedTable) -> DataFrame:
    """Return the update rows for the versions in `latest_exports`, deduplicating redeliveries."""
    return lookup_join(
        updates, latest_exports, ["nro_doc", "export_no"], "left_semi"
    ).distinct()


def apply_updates(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `lines` with the latest version of each declaration in `updates` upserted.

    Most lines are unaffected and are read directly from the source. The rest are joined once and
    materialized, so reading the result requires no shuffle.
    """
    latest_exports = newest_exports(updates)
    latest_lines = materialize(
        get_latest_lines(updates, latest_exports).select(*lines.columns), "resent-lines"
    )
    return anti_join(lines, latest_exports, ["nro_doc"]).unionByName(latest_lines)


@dataclass(frozen=True)
class DeclarationTable:
    """A versioned, copy-on-write table of lines that supports upserting whole declarations.

    Lines are hash-partitioned by declaration number. An upsert reads only the affected partitions
    and rewrites them as the next version: first the unchanged lines, then the lines of the updated
    declarations, which commits the version. Reads use the latest copy of each partition and need
    no join. Assumes a single writer.
    """

    spark: SparkSession
    path: str

    @classmethod
    def create(
        cls,
        lines: DataFrame,
        path: str,
        fields: Sequence[str] = EXPORT_FIELDS,
        n_parts: int | None = None,
    ) -> "DeclarationTable":
        """Write the export's `fields` as version 0, unless a committed table already exists.

        `n_parts` defaults to the session's shuffle partition count.
        """
        table = cls(lines.sparkSession, path)
        if not table._versions.numbers():
            n_parts = n_parts or get_shuffle_partitions(table.spark)
            filesystem.write_text(table.spark, f"{path}/{_PARTS_FILE}", str(n_parts))
            null_export_no = F.lit(None).cast("int").alias("export_no")
            lines = require_columns(lines, ("row_id", *fields)).select(
                "row_id", null_export_no, *fields
            )
            table._quarantine.write(0, lines.limit(0))
            table._write(table._versions, 0, lines)
        return table

    @property
    def version(self) -> int:
        """The latest committed version."""
        versions = self._versions.numbers()
        if not versions:
            raise FileNotFoundError(f"no declaration table at {self.path}")
        return versions[-1]

    def upsert(self, updates: DataFrame) -> int:
        """Upsert `updates` and return the new version, quarantining rows with a null `nro_doc`."""
        columns = self._schema.names
        version = self.version + 1
        updates = require_columns(updates, columns).select(*columns)
        valid_df = updates.filter(all_not_null("nro_doc"))
        with scratch(self.spark):
            incoming = valid_df.groupBy("nro_doc").agg(
                F.max("export_no").alias("export_no")
            )
            incoming = materialize_with_stats(
                incoming, "declarations", parts=F.collect_set(self._part)
            )
            before = self._carry_over(version, incoming)
            # Any update supersedes primary lines; only previously updated lines can remain current.
            prior_updates = before.filter(all_not_null("export_no"))
            latest_exports = newest_exports(
                prior_updates.select("nro_doc", "export_no").unionByName(incoming.rows)
            )
            after = get_latest_lines(
                prior_updates.unionByName(valid_df), latest_exports
            ).withColumn("sign", F.lit(1))
            changes = before.withColumn("sign", F.lit(-1)).unionByName(after)
            changes, _ = run_concurrently(
                self.spark,
                lambda: self._changes.write(version, changes),
                lambda: self._quarantine.write(
                    version, updates.filter(~all_not_null("nro_doc"))
                ),
            )
            self._write(
                self._versions, version, changes.filter("sign = 1").drop("sign")
            )
        return version

    def lines(self, version: int | None = None) -> DataFrame:
        """Read the table at the given or latest version; `origin` is `primary` or `update`."""
        origin = (
            F.when(all_not_null("export_no"), "update")
            .otherwise("primary")
            .alias("origin")
        )
        return self._read(self.version if version is None else version).select(
            origin, "*"
        )

    def difference(self, from_version: int, to_version: int) -> DataFrame:
        """Return the deletes (`sign` -1) and inserts (`sign` 1) from one version to a later one.

        A line that was re-sent without effect appears with both signs and cancels out.
        """
        return self._changes.read(range(from_version + 1, to_version + 1)).drop("batch")

    def quarantined(self) -> DataFrame:
        """Return the distinct update rows quarantined for having no document number."""
        return self._quarantine.read(schema=self._schema).drop("batch").distinct()

    def _carry_over(self, version: int, incoming: SizedTable) -> DataFrame:
        """Copy unchanged lines to `version` and return the stored lines of `incoming` declarations.

        Only the affected partitions are read, and a single join separates the two sets of lines.
        """
        existing = self._read(version - 1, set(incoming.statistics["parts"]))
        flags = incoming.select("nro_doc", F.lit(True).alias("resent"))
        flagged = lookup_join(existing, flags, ["nro_doc"], "left").fillna(
            {"resent": False}
        )
        written = self._write(self._carried, version, flagged, "resent")
        return written.filter("resent").drop("resent", "part")

    def _read(self, version: int, partitions: set[int] | None = None) -> DataFrame:
        paths = [
            *filesystem.matching(self.spark, f"{self._versions.path}/batch=*/part=*"),
            *filesystem.matching(
                self.spark, f"{self._carried.path}/batch=*/resent=false/part=*"
            ),
        ]
        entries = sorted(
            (*map(int, re.findall(r"=(-?\d+)", path)[-2:]), path) for path in paths
        )
        latest_batches = {
            partition: batch for batch, partition, _ in entries if batch <= version
        }
        selected_paths = [
            path
            for batch, partition, path in entries
            if batch == latest_batches.get(partition)
            and (partitions is None or partition in partitions)
        ]
        if not selected_paths:
            return empty_frame(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*selected_paths)

    def _write(
        self, log: BatchLog, version: int, lines: DataFrame, *partition_by: str
    ) -> DataFrame:
        # Rebalancing keeps file counts low but splits partitions skewed by a huge declaration.
        partitioned = lines.withColumn("part", self._part).hint("rebalance", "part")
        return log.write(version, partitioned, *partition_by, "part")

    @cached_property
    def _part(self) -> Column:
        """The partition ID. Lines with a null `nro_doc` are never replaced and use partition -1."""
        n_parts = int(filesystem.read_text(self.spark, f"{self.path}/{_PARTS_FILE}"))
        return F.when(
            all_not_null("nro_doc"), F.pmod(F.xxhash64("nro_doc"), n_parts)
        ).otherwise(-1)

    @cached_property
    def _schema(self) -> StructType:
        return self._quarantine.read([0]).drop("batch").schema

    @property
    def _versions(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/versions")

    @property
    def _carried(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/carried")

    @property
    def _changes(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/changes")

    @property
    def _quarantine(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/quarantine")


@dataclass(frozen=True)
class MonthlyLayer:
    """Monthly aggregates of a `DeclarationTable`, maintained incrementally from its change log.

    Each snapshot is stored under the table version it reflects, with exact decimal sums. If a run
    fails between an upsert and the layer's update, the next `catch_up` applies the missed changes.
    """

    # The export fields that this layer requires in the table.
    fields: ClassVar = ("anio_raw", "mes", "partida", "nro_doc", "fob_usd", "peso_kg")

    table: DeclarationTable
    path: str

    def catch_up(self) -> None:
        """Write the initial snapshot if missing, then apply all changes since the latest one."""
        if not self._snapshots.numbers():
            initial = _signed_measures(self.table.lines(0).withColumn("sign", F.lit(1)))
            self._snapshots.write(0, _aggregate_by_month(initial))
        from_version = self._snapshots.numbers()[-1]
        to_version = self.table.version
        if from_version < to_version:
            changes = _signed_measures(self.table.difference(from_version, to_version))
            self._snapshots.write(
                to_version,
                _aggregate_by_month(self._snapshots.latest().unionByName(changes)),
            )

    def apply(self, updates: DataFrame) -> None:
        """Upsert `updates` into the table and incrementally refresh the layer."""
        self.table.upsert(updates)
        self.catch_up()

    def read(self) -> DataFrame:
        """Return FOB value, operation count and weight by month and category."""
        return cast_to_double(
            self._snapshots.latest().drop("n_lines"), "fob_usd", "peso_kg"
        )

    @property
    def _snapshots(self) -> BatchLog:
        return BatchLog(self.table.spark, self.path)


def _signed_measures(lines: DataFrame) -> DataFrame:
    valid_df = with_additive_counts(with_labels(lines)).filter(
        all_not_null(*_MONTHLY_KEYS)
    )
    return valid_df.select(
        *_MONTHLY_KEYS,
        *((F.col(name) * F.col("sign")).alias(name) for name in _SUM_COLUMNS),
    )


def _aggregate_by_month(measures: DataFrame) -> DataFrame:
    """Sum by month and category, using `n_lines` to drop empty groups but keep zero totals."""
    return (
        measures.groupBy(*_MONTHLY_KEYS)
        .agg(*sum_columns(*_SUM_COLUMNS))
        .filter(F.col("n_lines") > 0)
    )
