"""Restore workbooks to a folder from the archive table, which stores each file's raw bytes."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger import filesystem


def restore_workbooks(archive: DataFrame, output_dir: str) -> str:
    """Write each workbook to `output_dir` as `wb<workbook_id>_<file_name>` on the executors.

    Original file names are not unique and can contain any character, so they are sanitized and
    prefixed with the id. Files are staged and moved into place only when complete, so tasks are
    safe to retry. Returns `output_dir`.
    """
    spark = archive.sparkSession
    output_uri = filesystem.qualify_path(spark, output_dir)
    for directory in (output_uri, f"{output_uri}-unfinished"):
        filesystem.make_dirs(spark, directory)
    safe_name = F.right(
        F.regexp_replace("file_name", r"[^A-Za-z0-9.-]+", "-"), F.lit(100)
    )
    name = F.concat(
        F.lit("wb"), F.col("workbook_id").cast("string"), F.lit("_"), safe_name
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = filesystem.get_arrow_fs_and_path(output_uri)
        for batch in batches:
            for file_name, content in zip(batch["name"], batch["file_bytes"]):
                staging_path = f"{base_path}-unfinished/{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(staging_path) as stream:
                    stream.write(content.as_py())
                arrow_fs.move(staging_path, f"{base_path}/{file_name}")
            yield batch.select(["name"])

    files = archive.select(name.alias("name"), "file_bytes")
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return output_dir


def archived_id(path: Column) -> Column:
    """Extract the `workbook_id` from the path of a restored file."""
    return F.regexp_extract(path, r"/wb(-?[0-9]+)_[^/]*$", 1).cast("bigint")


def as_archived(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Join restored files to the archive to add `received_at`, `workbook_id` and `file_name`."""
    metadata = archive.select("received_at", "workbook_id", "file_name")
    return files.join(metadata, archived_id(F.col("path")) == metadata["workbook_id"])
