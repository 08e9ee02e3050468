"""Versioned storage for the published report, and diffs between versions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger import filesystem
from portledger.functions.periods import REPORTING_PERIOD, Period
from portledger.report import publishing
from portledger.report.layers import LAYER_SPECS, Ranking

_KEY_COLUMNS = ("key_1", "key_2", "key_3")


@dataclass(frozen=True)
class ReportVersionStore:
    """Stores each report version in its own immutable directory.

    The current version is the latest complete one, so an interrupted run does not affect readers.
    Every version contains all the fact records, so `compression` defaults to gzip.
    """

    spark: SparkSession
    path: str
    compression: str = publishing.GZIP

    def folder(self, version: int) -> str:
        """Return the directory containing a version's summary document and facts."""
        return f"{self.path}/edition-{version}"

    def current(self) -> int | None:
        """Return the latest complete version number, or None if there is none."""
        versions_desc = sorted(self._started(), reverse=True)
        complete = (
            v
            for v in versions_desc
            if publishing.is_complete(self.spark, self.folder(v))
        )
        return next(complete, None)

    def publish(self, enriched: DataFrame, period: Period = REPORTING_PERIOD) -> int:
        """Publish the report for `enriched` as a new version and return its number."""
        version = max(self._started(), default=0) + 1
        publishing.publish_report(
            enriched, self.folder(version), period, self.compression
        )
        return version

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        """Diff all numeric values in two versions by `layer`, row keys and `field`.

        `status` is `entered` or `left` if the row was added to or removed from its layer, otherwise
        `same` or `changed` depending on the value. A row's `position` in a ranking is compared too.
        """
        is_later = F.col("is_later")
        before = F.col("value_before")
        after = F.col("value_after")
        status = (
            F.when(F.col("only_later"), "entered")
            .when(F.col("only_earlier"), "left")
            .when(before.eqNullSafe(after), "same")
            .otherwise("changed")
        )
        return (
            self._figures(old_version)
            .withColumn("is_later", F.lit(False))
            .unionByName(self._figures(new_version).withColumn("is_later", F.lit(True)))
            .groupBy("layer", *_KEY_COLUMNS, "field")
            .agg(
                F.every(is_later).alias("only_later"),
                F.every(~is_later).alias("only_earlier"),
                F.max(F.when(~is_later, F.col("value"))).alias("value_before"),
                F.max(F.when(is_later, F.col("value"))).alias("value_after"),
            )
            .select(
                "layer", *_KEY_COLUMNS, "field", status.alias("status"), before, after
            )
        )

    def _started(self) -> list[int]:
        paths = filesystem.matching(self.spark, f"{self.path}/edition-*")
        return [int(path.rpartition("-")[2]) for path in paths]

    def _figures(self, version: int) -> DataFrame:
        if not publishing.is_complete(self.spark, self.folder(version)):
            raise FileNotFoundError(f"{self.folder(version)} is not a complete edition")
        layer = F.col("layer")
        record = F.col("record")
        field = F.col("field")
        rankings = [
            name
            for name, spec in LAYER_SPECS.items()
            if isinstance(spec.build, Ranking)
        ]
        position = F.create_map(F.lit("position"), F.col("position").cast("variant"))
        fields = F.when(layer.isin(rankings), F.map_concat(record, position)).otherwise(
            record
        )
        internal_name = field
        for name, column_mapping in publishing.LAYER_JSON_NAMES.items():
            for column, json_name in column_mapping.items():
                is_renamed = (layer == name) & (field == json_name)
                internal_name = F.when(is_renamed, column).otherwise(internal_name)
        return (
            publishing.read_published_records(self.spark, self.folder(version))
            .select(
                layer,
                *map(_layer_key_at, range(len(_KEY_COLUMNS))),
                F.explode(fields).alias("field", "value"),
            )
            .filter(~field.isin(*publishing.JSON_NAMES.values()))
            .filter(~F.schema_of_variant("value").eqNullSafe("STRING"))
            .withColumns(
                {"field": internal_name, "value": F.col("value").cast("double")}
            )
        )


def _layer_key_at(place: int) -> Column:
    """Return the value of the layer's grouping key at index `place`, cast to string."""
    values = (
        F.when(
            F.col("layer") == name,
            F.col("record")[publishing.JSON_NAMES[spec.keys[place]]],
        )
        for name, spec in LAYER_SPECS.items()
        if place < len(spec.keys)
    )
    return F.coalesce(*values).cast("string").alias(_KEY_COLUMNS[place])
