"""Customs export schema: the names, sheet headers and types of its sixteen fields."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructType

# Name of the worksheet that contains an export's lines.
DATA_SHEET = "Datasur"

# Column name and sheet header of each export field, in export order.
SHEET_HEADERS = {
    "anio_raw": "AÑO",
    "mes": "MES",
    "partida": "PARTIDA ARANCELARIA",
    "producto_raw": "PRODUCTO",
    "nro_doc": "NRO DOCUMENTO",
    "importador": "IMPORTADOR",
    "estado": "ESTADO DEL IMPORTADOR",
    "ciudad": "CIUDAD DEL IMPORTADOR",
    "aduana": "ADUANA, ESTADO, PUERTO",
    "pais_origen": "PAÍS DE ORIGEN",
    "proveedor": "NOMBRE PROVEEDOR",
    "fob_usd": "FOB USD",
    "fob_mxn": "FOB MXN",
    "tasa_cambio": "TASA DE CAMBIO",
    "cantidad_litros": "CANTIDAD ESTADÍSTICA",
    "peso_kg": "PESO TOTAL DECLARACIÓN",
}

EXPORT_FIELDS = tuple(SHEET_HEADERS)
WHOLE_FIELDS = ("anio_raw", "mes")
AMOUNT_FIELDS = ("fob_usd", "fob_mxn", "tasa_cambio", "cantidad_litros", "peso_kg")
NUMERIC_FIELDS = WHOLE_FIELDS + AMOUNT_FIELDS
TEXT_FIELDS = tuple(name for name in EXPORT_FIELDS if name not in NUMERIC_FIELDS)

# Amounts are decimals so that sums, and therefore rankings, do not depend on partitioning.
AMOUNT = DecimalType(18, 6)

FIELD_TYPES = {
    **dict.fromkeys(EXPORT_FIELDS, StringType()),
    **dict.fromkeys(WHOLE_FIELDS, IntegerType()),
    **dict.fromkeys(AMOUNT_FIELDS, AMOUNT),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df`, or raise `MissingColumnsError` listing any missing `columns`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def require_typed(lines: DataFrame) -> DataFrame:
    """Validate that all export fields exist and no numeric field is a string; return `lines`."""
    schema = require_columns(lines, EXPORT_FIELDS).schema
    uncast_cols = [
        name for name in NUMERIC_FIELDS if isinstance(schema[name].dataType, StringType)
    ]
    if uncast_cols:
        raise TypeError(f"columns still hold cell text: {', '.join(uncast_cols)}")
    return lines


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame([])`, this starts no Python workers."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
