"""Single-file operations on any file system that Spark is configured for.

Tasks have no SparkSession, so they access files through Arrow (local, HDFS, S3, GCS and Azure).
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of `path`, including its scheme, as Spark would resolve it."""
    hadoop_fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    hadoop_fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in hadoop_fs.globStatus(hadoop_path) or ()
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    hadoop_fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so that readers never see a partial write."""
    parent_dir, name = qualify_path(spark, path).rsplit("/", 1)
    temp_path = f"{parent_dir}/.{name}-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    (hadoop_fs, source), (_, target) = get_hadoop_fs_and_path(
        spark, temp_path
    ), get_hadoop_fs_and_path(spark, f"{parent_dir}/{name}")
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(target.toUri(), hadoop_fs.getConf())
    context.rename(source, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 text file, or None if it does not exist."""
    hadoop_fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_arrow_fs_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a URI from `qualify_path`."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, given a URI from `qualify_path`."""
    arrow_fs, path = get_arrow_fs_and_path(uri)
    return arrow_fs.open_input_file(path)
