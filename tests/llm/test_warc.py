"""Test WARC round trips, format compliance and bounded-memory reads. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from portledger.llm import warc
from tests.llm.corpora import EDGE_CASE_TEXTS, CONFLICTING_COLUMNS, generate_text
from tests.support.compare import assert_rows


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_archives(spark, output_dir, rows, **options):
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)
    pages_df = pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0)))
    warc.write_archives(pages_df, str(output_dir), **options)
    return warc.list_archives(spark, str(output_dir))


def test_round_trip_deduplicates_skewed_payload_as_revisits(
    spark, tmp_path, no_broadcast
):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(50_000, 1),
        *["<p>same</p>"] * 40,
    ]
    rows = [(n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    payloads = [(text or "").encode() for text in texts]
    last_page_ids = {payload: n for n, payload in enumerate(payloads)}
    expected = []
    for n, body in enumerate(payloads):
        type_and_ref = (
            ("response", None)
            if last_page_ids[body] == n
            else ("revisit", last_page_ids[body])
        )
        expected.append((n, len(body), digest(body), *type_and_ref))
    actual = warc.summarise_records(
        warc.read_chunks(make_warc_archives(spark, tmp_path, rows))
    ).collect()
    assert_rows([row[:5] for row in actual], expected)
    assert all(row.intact for row in actual)


def test_chunks_include_cumulative_size_and_digest(spark, tmp_path):
    payload = ("é" + generate_text(200, 1)).encode()
    archives = make_warc_archives(
        spark, tmp_path, [(1, None, payload.decode())], chunk_bytes=7
    )
    chunks = warc.read_chunks(archives, chunk_bytes=100).orderBy("chunk_no").collect()
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert len({chunk.record_id for chunk in chunks}) == 1
    for chunk_no, chunk in enumerate(chunks):
        prefix = payload[: 100 * (chunk_no + 1)]
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(prefix),
            digest(prefix),
        )
        assert (chunk.chunk_no, chunk.is_last) == (chunk_no, prefix == payload)


def test_handles_nulls_ties_small_payloads_and_header_injection(spark, tmp_path):
    rows = [
        (None, None, "long enough"),
        (2, "http://example.org/a b\r\nWARC-Type: x", "long enough"),
        *[(3, "http://example.org/3", "long enough")] * 2,
        (4, "", "tiny"),
        (5, "", "tiny"),
    ]
    archives = make_warc_archives(spark, tmp_path, rows, min_revisit_bytes=5)
    actual = warc.summarise_records(warc.read_chunks(archives))
    assert_rows(
        actual.select("page_id", "record_type", "refers_to", "url"),
        [
            (None, "revisit", 3, "about:blank"),
            (2, "revisit", 3, "http://example.org/a%20b%0D%0AWARC-Type:%20x"),
            *[(3, "response", None, "http://example.org/3")] * 2,
            (4, "response", None, "about:blank"),
            (5, "response", None, "about:blank"),
        ],
    )


def test_records_conform_to_warc_format(spark, tmp_path):
    make_warc_archives(
        spark, tmp_path, [(n, f"http://example.org/{n}", "<p>same</p>") for n in (1, 2)]
    )
    data = b"".join(gzip.decompress(p.read_bytes()) for p in tmp_path.glob("*.gz"))
    records = {}
    while data:
        header, rest = data.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        size = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        )
        records[fields["WARC-Type"]], data = (fields, rest[:size]), rest[size + 4 :]
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert response_block == revisit_block + b"<p>same</p>"


def test_streams_large_record_in_bounded_memory(tmp_path):
    size = 64 << 20
    with gzip.open(tmp_path / "large.warc.gz", "wb", compresslevel=1) as file:
        file.write(
            b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % size
        )
        file.write(bytes(size) + b"\r\n\r\n")
    tracemalloc.start()
    with gzip.open(tmp_path / "large.warc.gz") as stream:
        last_chunk = next(
            chunk for chunk in warc.stream_chunks(stream, 1 << 16) if chunk["is_last"]
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 << 20 and last_chunk["digest_so_far"] == digest(bytes(size))


@pytest.mark.parametrize(
    "broken",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_rejects_malformed_archive(broken):
    with pytest.raises(ValueError):
        list(warc.stream_chunks(io.BytesIO(broken), 4))


def test_empty_input(spark, tmp_path):
    assert warc.read_chunks(make_warc_archives(spark, tmp_path, [])).isEmpty()
