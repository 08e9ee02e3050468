"""Write pages to WARC 1.1 archives and read archives as a table of chunks.

Both reads and writes represent payloads as one row per record and chunk number. The writer splits
each page's HTML into chunks and compresses them incrementally. The reader never buffers a whole
record, so an archived payload may be far larger than a task's memory.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from portledger.filesystem import qualify_path
from portledger.llm import shards
from portledger.llm.words import SLICE_BYTES
from portledger.operators.joins import lookup_join

CHUNK_BYTES = 1 << 16
_GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 1 << 24
_ROW_BYTES = 512
# The WARC profile URI for a revisit whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CONTENT_KEY = ["digest", "checksum"]

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write a gzipped record for each row of `page_id`, `url` and `html` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest `page_id` becomes a response
    record, and the rest become revisit records that reference it and omit the payload. Null ids
    sort lowest, and rows tied for the largest id are all responses. A null URL becomes
    `about:blank`, and invalid URI characters are percent-encoded. Empty input writes no archives.
    """
    folder = shards.prepare_output_dir(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    ).withColumns(
        {
            "n_bytes": F.octet_length("payload"),
            "digest": F.unhex(F.sha1("payload")),
            # Add a second hash because SHA-1 collisions can be crafted.
            "checksum": F.xxhash64("payload"),
        }
    )
    originals = _find_revisit_targets(
        records.where(F.col("n_bytes") >= min_revisit_bytes)
    )
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    last_chunk = (
        F.greatest(F.octet_length("payload") - 1, F.lit(0)) / chunk_bytes
    ).cast("int")
    header = F.struct("page_id", "url", "n_bytes", "digest", "original")
    chunks = (
        lookup_join(
            records, originals, _CONTENT_KEY, "left", "page_id", counted_by="n_rows"
        )
        .withColumn(
            "payload", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
        )
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk)))
        .select(
            F.when(F.col("chunk_no") == 0, header).alias("head"),
            F.substring(
                "payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes
            ).alias("data"),
            (F.col("chunk_no") == last_chunk).alias("is_last"),
        )
    )
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(_write_archive, folder, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}")
    shards.commit_manifest(
        chunks.mapInArrow(write_partition, "name string, n_records bigint"), folder
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each archive that `write_archives` committed to `folder`."""
    path = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "name")
    return shards.read_manifest(spark, folder).select(path.alias("path"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the `.warc` and `.warc.gz` files at the URIs in `path`, one task per file.

    Each row has a `record_id`, a 0-based `chunk_no` and up to `chunk_bytes` of payload in `data`;
    an empty payload produces one row. `bytes_so_far` and `digest_so_far` (base32 SHA-1) are
    cumulative through that chunk, so they cover the full payload where `is_last` is true. The other
    columns repeat the record's headers. A truncated or malformed archive fails the job.
    """
    paths = archives.select("path").dropna()
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with the size and digest of its full payload.

    Both are computed from the stored payload, and `intact` indicates whether the digest matches the
    header. Revisit records report the values that their headers declare for the referenced payload.
    """
    is_revisit = F.col("record_type") == "revisit"
    size = F.when(is_revisit, F.col("stated_bytes")).otherwise(F.col("bytes_so_far"))
    digest = F.when(is_revisit, F.col("stated_digest")).otherwise(
        F.col("digest_so_far")
    )
    return chunks.where("is_last").select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        (F.col("chunk_no") + 1).alias("n_chunks"),
        (digest == F.col("stated_digest")).alias("intact"),
    )


def _find_revisit_targets(records: DataFrame) -> DataFrame:
    """Return `n_rows` and the revisit target (`original`) for each payload shared across pages."""
    pages = records.groupBy(*_CONTENT_KEY, "page_id").agg(
        F.max("url").alias("url"), F.count("*").alias("n_rows")
    )
    # Record ids must be unique, so don't preassign one to a page that has multiple rows.
    record_id = F.when(F.col("last.n_rows") == 1, F.expr("uuid()")).alias("record_id")
    original = F.struct("last.page_id", "last.url", record_id).alias("original")
    return (
        pages.groupBy(*_CONTENT_KEY)
        .agg(
            F.max(F.struct("page_id", "url", "n_rows")).alias("last"),
            F.sum("n_rows").alias("n"),
        )
        .where(F.col("n") > F.col("last.n_rows"))
        .select(*_CONTENT_KEY, F.col("n").alias("n_rows"), original)
    )


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = _iter_rows(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    name = f"{shards.new_shard()[1]}.warc.gz"
    n_records = 0
    with shards.open_output_stream(f"{folder}/{name}") as archive:
        for chunk in chain([first_chunk], chunks):
            if chunk["head"]:
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
                archive.write(
                    compressor.compress(_build_record_headers(chunk["head"], date))
                )
            archive.write(compressor.compress(chunk["data"]))
            if chunk["is_last"]:
                archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                n_records += 1
    yield pa.record_batch({"name": [name], "n_records": [n_records]})


def _build_record_headers(page: dict, date: str) -> bytes:
    """Build the WARC and HTTP headers that precede a page's payload."""
    original = page["original"] or {"page_id": page["page_id"], "record_id": None}
    is_revisit = original["page_id"] != page["page_id"]
    http_headers = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["n_bytes"]},
    )
    original_id = original["record_id"] and f"<urn:uuid:{original['record_id']}>"
    new_id = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": new_id if is_revisit else original_id or new_id,
        "WARC-Date": date,
        "WARC-Target-URI": _quote_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if is_revisit else page["n_bytes"]),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _quote_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_header_block("WARC/1.1", fields) + http_headers


def _quote_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _format_header_block(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def _read_archives(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for archive in _iter_rows(batches):
        with io.BufferedReader(
            shards.open_input_stream(archive["path"]), CHUNK_BYTES
        ) as stream:
            try:
                for chunk in stream_chunks(stream, chunk_bytes):
                    buffer.append(chunk)
                    n_bytes += len(chunk["data"]) + _ROW_BYTES
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                        buffer, n_bytes = [], 0
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {archive['path']}: {error}") from error
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of one decompressed archive, as described in `read_chunks`."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        record, remaining = _read_record_headers(stream)
        digest, n_bytes = hashlib.sha1(), 0
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if remaining and not data:
                raise ValueError(f"record {record['record_id']} is cut short")
            digest.update(data)
            remaining = remaining - len(data)
            n_bytes = n_bytes + len(data)
            yield record | {
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "data": data,
                "bytes_so_far": n_bytes,
                "digest_so_far": base64.b32encode(digest.digest()).decode(),
            }
            if not remaining:
                break


def _read_record_headers(stream: BinaryIO) -> tuple[dict, int]:
    """Parse a record's headers and return their column values and the payload size in bytes."""
    fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
    remaining = _parse_int(fields.get("content-length"))
    http_headers = {}
    if remaining is None or remaining < 0:
        raise ValueError("a record has no valid Content-Length")
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, bytes_read = _read_header_fields(
            stream, min(remaining, _MAX_HEADER_BYTES)
        )
        remaining -= bytes_read
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "stated_bytes": _parse_int(http_headers.get("content-length")),
        "stated_digest": digest if algorithm.lower() == "sha1" else None,
    }
    return record, remaining


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse `name: value` lines up to the next blank line; return the fields and the byte count."""
    fields, bytes_read = {}, 0
    while (line := stream.readline(max_bytes - bytes_read)).strip():
        bytes_read += len(line)
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read + len(line)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
