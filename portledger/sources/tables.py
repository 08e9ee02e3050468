"""Read the Parquet tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from portledger.schema import EXPORT_FIELDS, require_columns

TABLE_COLUMNS = {
    "customs_lines": ("row_id", *EXPORT_FIELDS),
    "customs_secondary": ("row_id", *EXPORT_FIELDS),
    "customs_updates": ("row_id", "export_no", *EXPORT_FIELDS),
    "customs_text_rows": ("row_id", *EXPORT_FIELDS),
    "customs_workbooks": ("workbook_id", "file_name", "file_bytes"),
    "tax_rates": ("mercado", "hs4", "duty", "excise", "vat"),
    "market_profiles": ("mercado", "cagr_pct", "perfil"),
    "competitor_brands": (
        "brand_id",
        "marca",
        "precio_usd",
        "abv",
        "formulacion",
        "empaque",
    ),
    "keyword_rules": ("rule_id", "terms", "etiqueta"),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read a table's required columns and `extra_columns`; raise an error naming any missing."""
    columns = (*TABLE_COLUMNS[name], *extra_columns)
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(df, columns).selectExpr(*columns)


def read_deliveries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with `received_at` as UTC wall-clock time, regardless of session time zone."""
    df = read_table(spark, data_dir, name, "received_at")
    if isinstance(df.schema["received_at"].dataType, TimestampType):
        local_time = F.col("received_at").cast("timestamp_ntz")
        return df.withColumn(
            "received_at", F.convert_timezone(None, F.lit("UTC"), local_time)
        )
    return df


def split_into_batches(df: DataFrame, key: str, n_batches: int = 2) -> list[DataFrame]:
    """Split all rows by the hash of `key` into `n_batches` similar-sized batches for a backfill."""
    bucket = F.width_bucket(F.hash(key), F.lit(-(2**31)), F.lit(2**31), n_batches)
    return [df.filter(bucket == bucket_id) for bucket_id in range(1, n_batches + 1)]
