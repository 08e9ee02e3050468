"""Vectorised BPE encoding for large batches of short, plain words.

Supports vocabularies that lower-case their input and use an end-of-word suffix. Their tokenizer
library spends most of its time tracking offsets, which are not needed for training data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portledger.llm.bpe import (
    BYTE_TO_CHAR,
    PLAIN_LETTERS,
    PairLookupTable,
    parse_merges,
)
from portledger.llm.words import from_raw_bytes, to_raw_bytes

_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[ \t\r\n]*[{PLAIN_LETTERS}]{{1,24}}[{_PUNCTUATION}]?$"
# Probe text covering every character allowed in a plain word, in every position.
PLAIN_PROBE_TEXT = "".join(
    f" {char}n{char}{punct}\n{char}" for char in PLAIN_LETTERS for punct in _PUNCTUATION
)


class WordMerger:
    """BPE encoder that applies the lowest-ranked merge in all words at once until none remain."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence, end_suffix: str):
        self._byte_ids = np.array(
            [
                [vocabulary[byte + suffix] for byte in BYTE_TO_CHAR]
                for suffix in ("", end_suffix)
            ],
            "<u4",
        )
        pairs = parse_merges(merges)
        self._merges = PairLookupTable(
            [(vocabulary[left], vocabulary[right]) for left, right in pairs]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], "<u4"
        )

    @classmethod
    def for_model(cls, model: dict) -> "WordMerger | None":
        """Return a merger for a byte-level BPE model with an end-of-word suffix, otherwise None."""
        end_suffix = model.get("end_of_word_suffix")
        if (
            not end_suffix
            or not model["merges"]
            or model.get("continuing_subword_prefix")
        ):
            return None
        if any(
            byte + suffix not in model["vocab"]
            for byte in BYTE_TO_CHAR
            for suffix in ("", end_suffix)
        ):
            return None
        return cls(model["vocab"], model["merges"], end_suffix)

    def accepts(self, segments: pa.Array) -> np.ndarray:
        """Return a mask of segments with one short, plain word and at most one punctuation mark."""
        return pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def encode(self, segments: pa.Array) -> pa.Array:
        """Encode each accepted segment as a binary value of little-endian 32-bit token ids."""
        if not len(segments):
            return pa.array([], pa.large_binary())
        data, offsets = to_raw_bytes(pc.utf8_lower(pc.ascii_ltrim_whitespace(segments)))
        is_word_end = np.append(np.isin(data[1:], list(_PUNCTUATION.encode())), True)
        is_word_end[offsets[1:] - 1] = True
        tokens = self._byte_ids[is_word_end.view(np.uint8), data]
        # An end-of-word token never merges with the next token, so merges cannot cross segments.
        ranks = self._merges.find(tokens, np.roll(tokens, -1))
        while True:
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < self._merges.missing
            if not has_merge.any():
                return from_raw_bytes(
                    tokens, offsets * tokens.itemsize, pa.large_binary()
                )
            positions = best_merges[has_merge] & 0xFFFFFFFF
            tokens[positions] = self._merged[ranks[positions]]
            tokens = np.delete(tokens, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            offsets[1:] -= np.cumsum(has_merge)
            positions -= np.arange(len(positions))
            for left in (positions - 1, positions):
                ranks[left] = self._merges.find(
                    tokens[left], tokens.take(left + 1, mode="wrap")
                )
