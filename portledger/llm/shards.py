"""Manifest-based commits for shards that tasks write directly, in formats with no Spark writer.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits the
rows of one attempt per task to the directory's manifest, and only listed files are valid. Executor
loss can therefore leave an orphaned file, but never a missing, duplicate or partial record.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from portledger.filesystem import get_arrow_fs_and_path, make_dirs, qualify_path

_MANIFEST_FILE = "manifest.parquet"


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create the output directory and return its fully qualified path for use in tasks."""
    make_dirs(spark, output_dir)
    return qualify_path(spark, output_dir)


def new_shard() -> tuple[int, str]:
    """Return the current partition id and a file name unique to this task attempt."""
    partition_id = TaskContext.get().partitionId()
    return partition_id, f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}"


def commit_manifest(shards: DataFrame, output_dir: str) -> None:
    """Run the tasks that write `shards` and commit the manifest; fail if one already exists."""
    shards.write.parquet(f"{output_dir}/{_MANIFEST_FILE}")


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the manifest of a committed directory, with one row per shard."""
    return spark.read.parquet(f"{output_dir}/{_MANIFEST_FILE}")


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open a new file for writing without compression."""
    fs, path = get_arrow_fs_and_path(uri)
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, inferring compression from its extension."""
    fs, path = get_arrow_fs_and_path(uri)
    return fs.open_input_stream(path)
