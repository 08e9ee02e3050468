"""Tables that are fully overwritten on each run."""

from pyspark.sql import DataFrame


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return the written table.

    Partitions absent from `rows` are deleted, even if the session uses dynamic partition overwrite.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
