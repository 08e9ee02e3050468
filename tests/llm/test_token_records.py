"""Test token record files: checksums, binary layout, round trips, shuffled reads and corruption."""

import random
import struct
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from portledger.llm.crc32c import crc32c
from portledger.llm.shards import read_manifest
from portledger.llm.token_records import read_token_records, write_token_records
from portledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support.compare import assert_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def slow_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked_crc32c(data):
    crc = slow_crc32c(data)
    return struct.pack("<I", (crc >> 15 | crc << 17) + 0xA282EAD8 & 0xFFFFFFFF)


@pytest.fixture
def folder(spark, tmp_path):
    docs_df = documents(spark, ((n, generate_text(n % 20, n)) for n in range(60)))
    write_token_records(
        docs_df,
        str(tmp_path / "a b"),
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
        n_shards=3,
    )
    return tmp_path / "a b"


def test_crc32c_matches_reference_implementation():
    messages = [
        random.Random(size).randbytes(size) for size in [*range(260), 1_000, 70_001]
    ]
    assert crc32c(messages).tolist() == list(map(slow_crc32c, messages))
    assert crc32c([b"123456789"])[0] == 0xE3069283


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_round_trip_in_id_order(spark, tmp_path, end_id):
    rows = make_edge_case_rows()
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    write_token_records(
        documents(spark, rows), str(tmp_path), tokenizer_path, end_id, n_shards=4
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encode = Tokenizer.from_file(tokenizer_path).encode
    sequences = [
        [*encode(text or "", add_special_tokens=False).ids, end_id] for _, text in rows
    ]
    expected = [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, sequences), initial=0), sequences
        )
    ]
    assert_rows(read_token_records(spark, str(tmp_path)), expected)


def test_files_match_documented_layout(folder):
    doc_ids = []
    for path in sorted(folder.glob("*.records")):
        data, pos = path.read_bytes(), 0
        for offset, size, _ in struct.iter_unpack(
            "<qqq", path.with_suffix(".index").read_bytes()
        ):
            (length,) = struct.unpack_from("<Q", data, pos)
            header = data[pos : pos + 8]
            payload = data[pos + 12 : pos + 12 + length]
            assert data[offset : offset + size] == header + masked_crc32c(
                header
            ) + payload + masked_crc32c(payload)
            doc_ids += struct.unpack_from("<q", payload)
            pos += 16 + length
        assert pos == len(data)
    assert doc_ids == list(range(60))


def test_shuffled_reads_are_deterministic_per_seed(spark, folder):
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        read_token_records(spark, str(folder), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows and shuffled != unshuffled
    assert sorted(shuffled) == sorted(other_seed_rows) == unshuffled


def test_ignores_orphan_file_from_failed_task(spark, folder):
    shard_path = next(folder.glob("*.records"))
    (folder / "shard-000000-abandoned.records").write_bytes(
        shard_path.read_bytes()[:50]
    )
    assert read_token_records(spark, str(folder)).count() == 60


def test_detects_corrupt_record(spark, folder):
    # Flip a single bit to simulate corruption.
    path = next(folder.glob("*.records"))
    data = bytearray(path.read_bytes())
    data[len(data) // 2] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        read_token_records(spark, str(folder)).collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
    )
    write_token_records(*args)
    assert read_token_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_records(*args)


def test_null_ids_do_not_skew_shards(spark, tmp_path):
    docs_df = documents(spark, [(None, generate_text(20, n)) for n in range(400)])
    write_token_records(
        docs_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 1, n_shards=4
    )
    shard_sizes = [
        shard.n_records for shard in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 150
