"""Encode full texts as token ids that exactly match the `tokenizers` library's output."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from portledger.llm.corpus import select_id_and_text
from portledger.llm.word_merger import PLAIN_PROBE_TEXT, WordMerger
from portledger.llm.words import (
    WordCache,
    Words,
    from_raw_bytes,
    to_python_strings,
    to_raw_bytes,
    split_batches,
    split_segments,
)

# `token_ids` is a binary column of packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_BYTES = TOKEN_ID_DTYPE.itemsize

_SEGMENTS_PER_CALL = 2_000
_PROBE_TEXT = (
    "It's one of  the\n\n\tfew (if any) 12 345 caf\u00e9s, isn't it?\r\n  - Yes .  \n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gather_segment_bytes(
    segments: Words, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each distinct segment's value to its occurrences; return bytes and per-text offsets."""
    data, offsets = to_raw_bytes(values.take(segments.codes))
    return data, offsets[segments.bounds]


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge in order, taking from `true_values` where `mask` is set and `false_values` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class Encoder:
    """Encodes text using a tokenizer file that is read on the driver and serialized with tasks.

    Two fast paths are enabled if they match the library's output on probe text: encoding each
    distinct word once and reusing its ids, and applying BPE merges to plain words in bulk.
    """

    def __init__(self, path: str, eos_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = eos_id
        tokenizer = self._load()
        self.largest_id = max(eos_id, *tokenizer.get_vocab().values())

        probe = pa.array([_PROBE_TEXT, PLAIN_PROBE_TEXT])
        expected, _ = to_raw_bytes(_encode_with_tokenizer(tokenizer, probe))
        segments = split_segments(probe)

        def matches_reference(merger: WordMerger | None) -> bool:
            ids, _ = gather_segment_bytes(
                segments, _encode_segments(tokenizer, merger, segments.distinct)
            )
            return np.array_equal(ids, expected)

        self._by_word = matches_reference(None)
        merger = WordMerger.for_model(json.loads(self._definition)["model"])
        self._merger = merger if self._by_word and matches_reference(merger) else None

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into batches of `doc_id` and `token_ids`."""
        token_cache = None
        for batch in split_batches(batches):
            token_cache = token_cache or WordCache(
                partial(_encode_segments, self._load(), self._merger)
            )
            segments = self._split(batch["text"])
            data, offsets = gather_segment_bytes(
                segments, token_cache(segments.distinct)
            )
            ids = np.insert(
                data.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_BYTES, self._end_id
            )
            offsets = offsets + TOKEN_ID_BYTES * np.arange(len(offsets))
            token_ids = from_raw_bytes(ids, offsets, pa.large_binary()).cast(
                pa.binary()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    def _split(self, texts: pa.Array) -> Words:
        if self._by_word:
            return split_segments(texts, wide_spaces=True)
        return Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode_documents(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, encoding the full text and appending `eos_id`."""
    encoder = Encoder(tokenizer_path, eos_id)
    return select_id_and_text(docs).mapInArrow(
        encoder.encode, "doc_id bigint, token_ids binary"
    )


def _encode_segments(
    tokenizer: Tokenizer, merger: WordMerger | None, segments: pa.Array
) -> pa.Array:
    if merger is None:
        return _encode_with_tokenizer(tokenizer, segments)
    is_plain = merger.accepts(segments)
    fallback = _encode_with_tokenizer(tokenizer, segments.filter(~is_plain))
    return interleave(is_plain, merger.encode(segments.filter(is_plain)), fallback)


def _encode_with_tokenizer(tokenizer: Tokenizer, segments: pa.Array) -> pa.Array:
    encoded = []
    for start in range(0, len(segments), _SEGMENTS_PER_CALL):
        batch = to_python_strings(segments.slice(start, _SEGMENTS_PER_CALL))
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        data = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            * TOKEN_ID_BYTES
        )
        encoded += [data[begin:end] for begin, end in pairwise(offsets.tolist())]
    return pa.array(encoded, pa.large_binary())
