"""Intermediate tables in the cluster's shared checkpoint directory.

Jobs truncate their lineage by writing Parquet under `spark.checkpoint.dir`. A materialized table
survives executor loss and has a known size, which determines whether it can be broadcast. Each
application writes to its own subdirectory, which can be cleaned up once the application has ended.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from portledger import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_FIELD_BYTES = 8

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="portledger-")).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/portledger-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Eagerly write `df` to Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    if (scratch_paths := _scratch_tables.get()) is not None:
        scratch_paths.append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside this context.

    Intended for work that repeats indefinitely, such as streaming micro-batches.
    """
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = filesystem.get_hadoop_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with upper bounds on its row count and uncompressed size (exact if measured)."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    statistics: Mapping[str, object]

    def derive(self, rows: DataFrame, growth: int = 1) -> "SizedTable":
        """Wrap a DataFrame derived from this table that is at most `growth` times as large."""
        return SizedTable(rows, self.n_rows * growth, self.n_bytes * growth, {})

    def select(self, *columns: Column | str) -> "SizedTable":
        """Select `columns`, keeping the size bounds. The projection must not increase row size."""
        return self.derive(self.rows.select(*columns))


def materialize_with_stats(
    df: DataFrame, label: str, **statistics: Column
) -> SizedTable:
    """Materialize `df`, computing its size and the given aggregates in the same pass."""
    row_bytes = sum(_size(F.col(field.name), field.dataType) for field in df.schema)
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("n_rows"),
        F.sum(row_bytes).alias("n_bytes"),
        *(aggregate.alias(name) for name, aggregate in statistics.items()),
    )
    materialized_df = materialize(observed_df, label)
    metrics = dict(observation.get)
    return SizedTable(
        materialized_df, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def _size(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("bigint")
        data_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _size(x, kind.elementType)
        )
    elif isinstance(kind, MapType):
        key_bytes = _size(F.map_keys(value), ArrayType(kind.keyType))
        data_bytes = key_bytes + _size(F.map_values(value), ArrayType(kind.valueType))
    elif isinstance(kind, StructType):
        data_bytes = sum(_size(value[field.name], field.dataType) for field in kind)
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(data_bytes, F.lit(0)) + _FIELD_BYTES
