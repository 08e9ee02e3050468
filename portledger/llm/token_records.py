"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. A `.records` file uses TFRecord framing:

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload

A payload contains an int64 `doc_id`, a validity byte (0 if the id is null), a byte giving the token
id width (2 if the vocabulary fits, otherwise 4), and the token ids. The sidecar `.index` file holds
three int64 values per record: its byte offset, framed size and token offset within the shard.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portledger.filesystem import open_input_file, qualify_path
from portledger.llm import shards
from portledger.llm.corpus import select_id_and_text
from portledger.llm.crc32c import crc32c
from portledger.llm.tokenizing import TOKEN_ID_BYTES, TOKEN_ID_DTYPE, Encoder
from portledger.llm.words import SLICE_BYTES, to_raw_bytes, slice_by_size

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
_PAYLOAD_HEADER_BYTES = struct.calcsize(_PAYLOAD_HEADER_FORMAT)
_INDEX_ENTRY_DTYPE = np.dtype(
    [("offset", "<i8"), ("size", "<i8"), ("tokens_before", "<i8")]
)
# Range bounds are sampled keys. A short text prefix keeps them small but still splits a skewed id.
_BOUND_CHARS = 32
# Added to the rotated checksum so that the CRC stays effective on data with embedded checksums.
_MASK_DELTA = 0xA282EAD8


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    n_shards: int | None = None,
) -> None:
    """Write one record per row to a new folder: the text's token ids followed by `eos_id`.

    Shards are range-partitioned by ascending `doc_id`; Spark chooses the shard count unless
    `n_shards` is given. Null ids sort first. Duplicate ids are ordered by text and may span shards.
    Null or empty text produces only `eos_id`, long texts are never split across records, and empty
    input produces no shards.
    """
    encoder = Encoder(tokenizer_path, eos_id)
    storage_dtype = np.dtype("<u2") if encoder.largest_id < 1 << 16 else TOKEN_ID_DTYPE
    folder = shards.prepare_output_dir(docs.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder.encode(batches)
        if (first_batch := next(encoded, None)) is not None:
            yield _write_shard(folder, storage_dtype, chain([first_batch], encoded))

    partition_keys = ["doc_id", F.substring("text", 1, _BOUND_CHARS)]
    manifest = (
        select_id_and_text(docs)
        .repartitionByRange(*([n_shards] if n_shards else []), *partition_keys)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition,
            "shard bigint, name string, n_records bigint, n_tokens bigint",
        )
    )
    shards.commit_manifest(manifest, folder)


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None
) -> DataFrame:
    """Read records as `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids`.

    With a `seed`, shards and the records within them are read in a random order determined only by
    the seed, using the index to seek. A checksum mismatch fails the job.
    """
    manifest = shards.read_manifest(spark, folder)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sort_key = F.col("shard") if seed is None else F.xxhash64("shard", F.lit(seed))
    read_partition = partial(_read_shards, qualify_path(spark, folder), seed)
    return (
        manifest.withColumn(
            "start", F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
        )
        .repartitionByRange(max(manifest.count(), 1), sort_key)
        .sortWithinPartitions(sort_key)
        .mapInArrow(
            read_partition,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length and both checksums."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def _masked_checksums(messages: Sequence[bytes]) -> Iterator[bytes]:
    crcs = crc32c(messages)
    masked = (crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)
    return (
        checksum.to_bytes(_CHECKSUM_BYTES, "little") for checksum in masked.tolist()
    )


def _write_shard(
    folder: str, storage_dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    shard_id, name = shards.new_shard()
    n_records = n_tokens = n_bytes = 0
    with (
        shards.open_output_stream(f"{folder}/{name}.records") as records_file,
        shards.open_output_stream(f"{folder}/{name}.index") as index_file,
    ):
        for batch in batches:
            data, offsets = to_raw_bytes(batch["token_ids"])
            ids, bounds = (
                data.view(TOKEN_ID_DTYPE).astype(storage_dtype),
                offsets // TOKEN_ID_BYTES,
            )
            frames = frame_records(
                [
                    struct.pack(
                        _PAYLOAD_HEADER_FORMAT,
                        doc_id or 0,
                        doc_id is not None,
                        ids.itemsize,
                    )
                    + ids[start:end].tobytes()
                    for doc_id, start, end in zip(
                        batch["doc_id"].to_pylist(), bounds, bounds[1:]
                    )
                ]
            )
            entries = np.empty(len(frames), _INDEX_ENTRY_DTYPE)
            entries["size"] = list(map(len, frames))
            entries["offset"] = n_bytes + np.cumsum(entries["size"]) - entries["size"]
            entries["tokens_before"] = n_tokens + bounds[:-1]
            index_file.write(entries.tobytes())
            n_bytes += records_file.write(b"".join(frames))
            n_records += len(frames)
            n_tokens += len(ids)
    summary = {
        "shard": shard_id,
        "name": name,
        "n_records": n_records,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([summary])


def _read_shards(
    folder: str, seed: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{shard['name']}"
        with open_input_file(f"{path}.index") as index_file:
            entries = np.frombuffer(index_file.read(), _INDEX_ENTRY_DTYPE)
        if len(entries) != shard["n_records"]:
            raise ValueError(
                f"{path}.index lists {len(entries)} of {shard['n_records']} records"
            )
        if seed is not None:
            entries = np.random.default_rng([seed, shard["shard"]]).permutation(entries)
        with open_input_file(f"{path}.records") as records_file:
            for entry_slice in slice_by_size(entries["size"], SLICE_BYTES):
                payloads = _read_payloads(records_file, entries[entry_slice], path)
                yield _decode_payloads(
                    payloads, shard["start"] + entries["tokens_before"][entry_slice]
                )


def _read_payloads(
    records_file: pa.NativeFile, entries: np.ndarray, path: str
) -> list[bytes]:
    """Read and verify the payloads for the given index entries, coalescing adjacent reads."""
    ends = entries["offset"] + entries["size"]
    frames = []
    for run in np.split(
        entries, np.flatnonzero(entries["offset"][1:] != ends[:-1]) + 1
    ):
        run_start = int(run["offset"][0])
        data = records_file.read_at(int(run["size"].sum()), run_start)
        frames += [
            data[pos - run_start : pos - run_start + size]
            for pos, size, _ in run.tolist()
        ]
    payloads = [
        frame[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for frame in frames
    ]
    for offset, actual, expected in zip(
        entries["offset"], frames, frame_records(payloads)
    ):
        if actual != expected:
            raise ValueError(f"{path}.records has a damaged record at byte {offset}")
    return payloads


def _decode_payloads(payloads: Sequence[bytes], starts: np.ndarray) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in payloads:
        doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER_BYTES)
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": starts,
            "n_tokens": list(map(len, sequences)),
            "token_ids": [ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in sequences],
        }
    )
