"""Compute exact byte-level BPE token counts for every prefix of every text.

A single dynamic programming pass over each distinct word gives its prefix counts, and cumulative
sums combine them across words. Truncation and token budget queries then become array lookups.
"""

import json
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from portledger.llm.bpe import PLAIN_LETTERS
from portledger.llm.corpus import select_id_and_text
from portledger.llm.prefix_recurrence import PrefixRecurrence
from portledger.llm.tokenizing import interleave, gather_segment_bytes
from portledger.llm.words import (
    WordCache,
    from_raw_bytes,
    to_python_strings,
    to_raw_bytes,
    split_batches,
    split_segments,
)

# In most segments, pre-token boundaries are just transitions between letters, digits and punctuation.
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_SEGMENT_PATTERN = (
    f"^[ \n]?[{PLAIN_LETTERS}0-9{re.escape(_PUNCTUATION)}]{{1,32}}$"
)
_CHAR_CLASSES = (" ", "\n", string.digits, _PUNCTUATION)
_CHAR_CLASS_BY_BYTE = np.uint8(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `text` and `prefix_tokens`, an array with one token count per character.

    Element `k` (1-based) is the token count of the first `k` characters encoded on their own.
    Special tokens in the text count as one token each, and none are added. Counts can decrease as
    a word is completed. Each input row produces one output row, including rows with duplicate or
    null ids; null or empty text gives an empty array. Needs no shuffle and is linear in text length.
    """
    counter = _PrefixCounter(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def add_prefix_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        delta_cache = WordCache(counter.steps)
        for batch in split_batches(batches):
            segments = split_segments(batch["text"], wide_spaces=True)
            deltas, offsets = gather_segment_bytes(
                segments, delta_cache(segments.distinct)
            )
            yield batch.append_column(
                "prefix_tokens", _segmented_cumsum(deltas.view(np.int16), offsets // 2)
            )

    schema = "doc_id bigint, text string, prefix_tokens array<int>"
    return select_id_and_text(docs).mapInArrow(add_prefix_counts, schema)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(F.size("prefix_tokens"))


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the full text if shorter."""
    last_index = F.least(F.lit(n_chars), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", last_index), F.lit(0)).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens."""
    valid_lengths = F.transform(
        "prefix_tokens", lambda n, i: F.when(n <= budget, i + 1)
    )
    max_length = F.coalesce(F.array_max(valid_lengths), F.lit(0))
    return F.when(total_tokens() <= budget, F.size("prefix_tokens")).otherwise(
        max_length
    )


def truncated_text(budget: Column | int) -> Column:
    """Return the longest prefix of the text with at most `budget` tokens."""
    return F.left("text", max_prefix_length(budget))


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if not (
        config["model"]["type"] == "BPE"
        and not config["model"].get("ignore_merges")
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")


def _segmented_cumsum(deltas: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the cumulative sums of `deltas`, resetting at each offset."""
    cumulative = np.zeros(len(deltas) + 1, np.int32)
    np.cumsum(deltas, dtype=np.int32, out=cumulative[1:])
    counts = cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)


class _PrefixCounter:
    """Counts tokens in each prefix of a segment, matching how the tokenizer splits that prefix."""

    def __init__(self, config: dict):
        _require_byte_level(config)
        self._recurrence = PrefixRecurrence(config["model"]["merges"])
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(self._specials))) or "(?!)"
        )

    def steps(self, segments: pa.Array) -> pa.Array:
        """Return each segment's per-character token count deltas, packed as 16-bit integers."""
        is_plain = pc.match_substring_regex(segments, _PLAIN_SEGMENT_PATTERN)
        for special_token in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(segments, special_token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        fallback = map(
            self._segment_steps, to_python_strings(segments.filter(~is_plain))
        )
        fallback = pa.array(
            [array("h", deltas).tobytes() for deltas in fallback], pa.large_binary()
        )
        return interleave(
            is_plain, self._plain_steps(segments.filter(is_plain)), fallback
        )

    def _plain_steps(self, segments: pa.Array) -> pa.Array:
        data, offsets = to_raw_bytes(segments)
        char_classes = _CHAR_CLASS_BY_BYTE[data]
        is_piece_start = (char_classes != np.roll(char_classes, 1)) & (
            np.roll(data, 1) != ord(" ")
        )
        is_piece_start[offsets[:-1]] = True
        counts = self._recurrence.count_many(data, np.flatnonzero(is_piece_start))
        byte_deltas = np.where(is_piece_start, counts, counts - np.roll(counts, 1))
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        deltas = np.add.reduceat(byte_deltas, char_starts, dtype=np.int16)
        return from_raw_bytes(
            deltas, 2 * np.searchsorted(char_starts, offsets), pa.large_binary()
        )

    def _segment_steps(self, segment: str) -> list[int]:
        deltas, start = [], 0
        while special_match := self._special.search(segment, start):
            # A special token is tokenized as ordinary text until its last character.
            deltas += self._text_steps(segment[start : special_match.end() - 1])
            deltas.append(1 - sum(deltas[special_match.start() :]))
            start = special_match.end()
        return deltas + self._text_steps(segment[start:])

    def _text_steps(self, text: str) -> list[int]:
        spans = self._spans(text)
        piece_deltas = (self._piece_steps(text[start:end]) for start, end in spans)
        base_counts = list(accumulate(chain.from_iterable(piece_deltas), initial=0))
        counts, prev_start = base_counts.copy(), 0
        # Truncation changes pre-tokenization in two cases: trailing whitespace stays in one piece,
        # and the first two characters of a contraction such as 're become two pieces.
        for start, end in spans:
            if start and text[start].isspace():
                counts[start + 1] = base_counts[prev_start] + self._count(
                    text[prev_start : start + 1]
                )
            elif end - start == 3 and text[start] == "'":
                counts[end - 1] = base_counts[start] + self._count(
                    text[start : end - 1]
                )
            prev_start = start
        return [after - before for before, after in pairwise(counts)]

    def _count(self, text: str) -> int:
        return sum(
            sum(self._piece_steps(text[start:end])) for start, end in self._spans(text)
        )

    def _spans(self, text: str) -> list[tuple[int, int]]:
        return [span for _, span in self._splitter.pre_tokenize_str(text)]

    def _piece_steps(self, piece: str) -> list[int]:
        data = piece.encode()
        byte_counts = zip(self._recurrence.count_one(data), data + b" ")
        counts = (count for count, next_byte in byte_counts if next_byte & 0xC0 != 0x80)
        return [after - before for before, after in pairwise(counts)]
