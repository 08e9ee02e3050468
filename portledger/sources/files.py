"""Distributed file listing that includes every file without collecting all paths in one process.

Spark's built-in file sources skip empty files and names that begin with `_` or `.`.
"""

import fnmatch
import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import takewhile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger import filesystem
from portledger.session import get_shuffle_partitions
from portledger.workspace import materialize_with_stats

_ENTRY_SCHEMA = "path string, size bigint, modified bigint, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
_CHUNK_BYTES = 1 << 20


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List `path`, `size` and `modified` (UTC) for a file, or recursively for a folder's files.

    `location` may contain the wildcards `*`, `?`, `[abc]` and `{a,b}`. Each directory level
    is listed in parallel.
    """
    segments = filesystem.qualify_path(spark, location).split("/")
    prefix = list(
        takewhile(lambda segment: not re.search(r"[*?\[{]", segment), segments)
    )
    patterns = iter(segments[len(prefix) :])
    dirs = spark.range(1, numPartitions=1).select(F.lit("/".join(prefix)).alias("path"))
    levels = []
    while dirs is not None:
        entries = dirs.mapInArrow(
            partial(_list_folders, next(patterns, "*")), _ENTRY_SCHEMA
        )
        level = materialize_with_stats(
            entries, "listing", n_folders=F.count_if("is_folder")
        )
        levels.append(level.rows)
        n_tasks = min(level.statistics["n_folders"], get_shuffle_partitions(spark))
        dirs = (
            level.rows.filter("is_folder").select("path").repartition(n_tasks)
            if n_tasks
            else None
        )
    # Exclude files at levels where the glob still expects a directory.
    matching = levels[max(len(segments) - len(prefix) - 1, 0) :] or [levels[0].limit(0)]
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    modified = F.timestamp_add("microsecond", F.col("modified"), epoch).alias(
        "modified"
    )
    return (
        reduce(DataFrame.union, matching)
        .filter("NOT is_folder")
        .select("path", "size", modified)
    )


def file_digest(path: Column | str) -> Column:
    """Compute the SHA-256 digest of a file of any size, treating a missing file as empty."""

    def hash_file(uri: str) -> bytes:
        hasher = hashlib.sha256()
        with suppress(FileNotFoundError), filesystem.open_input_file(uri) as file:
            while chunk := file.read(_CHUNK_BYTES):
                hasher.update(chunk)
        return hasher.digest()

    @F.arrow_udf("binary")
    def hash_files(paths: pa.Array) -> pa.Array:
        return pa.array(map(hash_file, paths.to_pylist()), pa.binary())

    return hash_files(path)


def _list_folders(
    pattern: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matches = re.compile(
        "|".join(map(fnmatch.translate, _expand_braces(pattern)))
    ).match
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        arrow_fs, path = filesystem.get_arrow_fs_and_path(uri)
        if (file_info := arrow_fs.get_file_info(path)).is_file:
            listing = [(uri, file_info)]
        else:
            children = arrow_fs.get_file_info(fs.FileSelector(path))
            children = (entry for entry in children if matches(entry.base_name))
            listing = [(f"{uri}/{entry.base_name}", entry) for entry in children]
        for start in range(0, len(listing), _ENTRIES_PER_BATCH):
            paths, entries = zip(*listing[start : start + _ENTRIES_PER_BATCH])
            yield pa.record_batch(
                {
                    "path": paths,
                    "size": [entry.size or 0 for entry in entries],
                    "modified": [(entry.mtime_ns or 0) // 1_000 for entry in entries],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                }
            )


def _expand_braces(pattern: str) -> list[str]:
    if not (match := re.fullmatch(r"(.*?)\{([^{}]*)\}(.*)", pattern)):
        return [pattern]
    prefix, options, suffix = match.groups()
    return [
        glob
        for option in options.split(",")
        for glob in _expand_braces(prefix + option + suffix)
    ]
