"""JSON output for the report: one small summary document plus the fact records.

The summary's size is bounded by the date range and top-k limits, so it fits in a single file. The
facts grow with the data and are written in parallel as JSON Lines. Every record repeats its field
names, so uncompressed they are about ten times the size of the source table.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger import filesystem
from portledger.functions.periods import REPORTING_PERIOD, Period
from portledger.report.enrichment import FACT_FIELDS
from portledger.report.layers import LAYER_SPECS, build_layers
from portledger.session import run_concurrently
from portledger.workspace import materialize

DOCUMENT_FILE = "report.json"
FACTS_FOLDER = "facts"
STATUS_FILE = "_STATUS"
_COMPLETE = "complete\n"
# Values for `compression`, which accepts any codec that Spark supports for text files.
PLAIN, GZIP = "none", "gzip"

# Maps the summary layers' key columns to the field names that the dashboard expects.
JSON_NAMES = {
    "anio": "AÑO_FULL",
    "mes": "MES",
    "categoria": "CATEGORIA",
    "producto": "PRODUCTO_CLEAN",
    "pais_origen": "PAÍS DE ORIGEN",
    "importador": "IMPORTADOR",
    "estado": "ESTADO DEL IMPORTADOR",
    "ciudad": "CIUDAD DEL IMPORTADOR",
    "aduana": "ADUANA, ESTADO, PUERTO",
}
# Additional layer-specific field name mappings.
LAYER_JSON_NAMES = {"annual_pivot": {"fob_usd": "FOB USD"}}

_EXPLICIT_NULLS = {"ignoreNullFields": "false"}


def fact_record() -> Column:
    """Serialise an enriched line's fact fields as one line of strict JSON with explicit nulls."""
    return F.to_json(F.struct(*FACT_FIELDS), _EXPLICIT_NULLS).alias("record")


def write_fact_records(
    enriched: DataFrame, path: str, compression: str = PLAIN
) -> None:
    """Overwrite the directory at `path` with one UTF-8 JSON line per fact."""
    writer = enriched.select(fact_record()).write.mode("overwrite")
    writer.option("zlib.compress.level", "THREE").text(path, compression=compression)


def export_fact_records(enriched: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with JSON facts and return `row_id` and `record`, serialising only once."""
    records = materialize(enriched.select("row_id", fact_record()), "fact-records")
    records.select("record").write.mode("overwrite").text(path)
    return records


def to_summary_records(name: str, layer: DataFrame) -> DataFrame:
    """Serialise each row of a summary layer as a JSON `record` with the dashboard's field names."""
    return layer.select(
        F.to_json(_to_published_struct(name, layer), _EXPLICIT_NULLS).alias("record")
    )


def summary_document(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Serialise the output of `build_layers` into a single row with a JSON `document` column."""
    layer_arrays = [
        _collect_layer_records(name, layers[name]).scalar().alias(name)
        for name in LAYER_SPECS
    ]
    summary = layers["meta"].select(F.struct("*").alias("meta"), *layer_arrays)
    return summary.select(F.to_json(F.struct("*"), _EXPLICIT_NULLS).alias("document"))


@contextmanager
def refreshing(spark: SparkSession, output: str) -> Iterator[None]:
    """Mark `output` as incomplete on entry, and as complete only if the block succeeds."""
    filesystem.write_text(spark, f"{output}/{STATUS_FILE}", "incomplete\n")
    yield
    filesystem.write_text(spark, f"{output}/{STATUS_FILE}", _COMPLETE)


def is_complete(spark: SparkSession, output: str) -> bool:
    """Return whether the status file marks `output` as the result of a single completed run."""
    return filesystem.read_text(spark, f"{output}/{STATUS_FILE}") == _COMPLETE


def publish_report(
    enriched: DataFrame,
    output: str,
    period: Period = REPORTING_PERIOD,
    compression: str = PLAIN,
) -> None:
    """Overwrite the report in `output`, marking it as incomplete until the write succeeds."""
    with refreshing(enriched.sparkSession, output):
        write_report(enriched, output, period, compression)


def write_report(
    enriched: DataFrame, output: str, period: Period, compression: str = PLAIN
) -> None:
    """Overwrite `output/facts` using `compression`, then `output/report.json` atomically."""
    spark = enriched.sparkSession
    document, _ = run_concurrently(
        spark,
        lambda: summary_document(build_layers(enriched, period)).first()["document"],
        lambda: write_fact_records(enriched, f"{output}/{FACTS_FOLDER}", compression),
    )
    filesystem.write_text_atomic(spark, f"{output}/{DOCUMENT_FILE}", document + "\n")


def read_document(spark: SparkSession, output: str) -> DataFrame:
    """Read the published summary as one row, strictly parsed into a variant `document` column."""
    text = spark.read.text(f"{output}/{DOCUMENT_FILE}", wholetext=True)
    return text.select(F.parse_json("value").alias("document"))


def read_published_records(spark: SparkSession, output: str) -> DataFrame:
    """Explode the published summary into rows of `layer`, `position` and a `record` map."""
    map_type = "map<string, variant>"
    array_type = "array<map<string, variant>>"
    content = F.col("content")
    records = F.coalesce(
        content.try_cast(array_type), F.array(content.try_cast(map_type))
    )
    return (
        read_document(spark, output)
        .select(F.explode(F.col("document").cast(map_type)).alias("layer", "content"))
        .select("layer", F.posexplode(records).alias("position", "record"))
        .withColumn("position", F.col("position") + 1)
    )


def read_published_values(spark: SparkSession, output: str) -> DataFrame:
    """Flatten the published summary to one value per layer, position and field.

    Intended for checks and diffs.
    """
    value = F.col("value")
    is_text = F.schema_of_variant(value) == "STRING"
    return (
        read_published_records(spark, output)
        .select("layer", "position", F.explode("record").alias("field", "value"))
        .select(
            "layer",
            "position",
            "field",
            F.when(is_text, value.cast("string")).alias("text_value"),
            F.when(~is_text, value.cast("double")).alias("number_value"),
        )
    )


def _to_published_struct(name: str, layer: DataFrame) -> Column:
    json_names = JSON_NAMES | LAYER_JSON_NAMES.get(name, {})
    columns = [column for column in layer.columns if column != "position"]
    return F.struct(
        *(F.col(column).alias(json_names.get(column, column)) for column in columns)
    )


def _collect_layer_records(name: str, layer: DataFrame) -> DataFrame:
    """Aggregate the layer's records into one array, using the published field names and order."""
    sort_keys = ["position"] if "position" in layer.columns else LAYER_SPECS[name].keys
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(*sort_keys, _to_published_struct(name, layer).alias("record"))
        )
    )
    return layer.agg(sorted_rows["record"])
