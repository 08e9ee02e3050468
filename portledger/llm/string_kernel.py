"""Gap-weighted subsequence kernel between words and a fixed list of landmark words.

Similarity is based on shared three-character subsequences, which need not be contiguous: each gap
only decays the subsequence's weight, so "stuupid" and "stu9pid" stay close to "stupid". Word
boundaries count as characters. Subsequences with more than `_MAX_GAPS` skipped characters have
negligible weight and are pruned, which makes the cost linear in word length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portledger.llm.words import (
    to_python_strings,
    ranges,
    run_starts,
    slice_by_size,
    mix_hashes,
)

_GAP_DECAY = 0.7
_MAX_GAPS = 4
_CHARS_PER_BLOCK = 4_000
# Each occurrence is packed into 64 bits: word index, subsequence hash and gap count.
_GAP_BITS, _HASH_BITS = 3, 46


class SubsequenceKernel:
    """Kernel backed by an inverted index from subsequences to landmarks."""

    def __init__(self, landmarks: pa.Array):
        self.size = len(landmarks)
        landmark_ids, keys, weights = _subsequence_features(landmarks)
        order = np.argsort(keys, kind="stable")
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._keys, self._starts, self._counts = np.unique(
            keys[order], True, False, True
        )

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield row blocks of the normalised kernel: 1 for equal words, 0 for unrelated ones."""
        for block in slice_by_size(
            pc.utf8_length(words).to_numpy() + 2, _CHARS_PER_BLOCK
        ):
            word_ids, keys, weights = _subsequence_features(words[block])
            key_indices = (
                pc.index_in(keys, pa.array(self._keys)).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(key_indices >= 0)
            counts = self._counts[key_indices[matched]]
            postings = ranges(self._starts[key_indices[matched]], counts)
            flat_indices = (
                np.repeat(word_ids[matched] * self.size, counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            n_rows = block.stop - block.start
            yield np.bincount(flat_indices, products, n_rows * self.size).reshape(
                n_rows, self.size
            )


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse features as (word index, subsequence hash, weight) arrays."""
    padded = "  ".join(["", *to_python_strings(words), ""])[1:-1]
    char_to_word = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    hashes = [np.frombuffer(padded.encode("utf-32-le"), "<u4")]
    for _ in range(3):
        hashes.append(mix_hashes(hashes[-1]))
    first, second, third = (
        (h >> 64 - _HASH_BITS << _GAP_BITS).view("i8") for h in hashes[1:]
    )
    first |= char_to_word << _HASH_BITS + _GAP_BITS

    occurrences = []
    for n_gaps in range(_MAX_GAPS + 1):
        span = n_gaps + 2
        starts = np.flatnonzero(char_to_word[:-span] == char_to_word[span:])
        endpoints = first[starts] ^ third[starts + span] | n_gaps
        occurrences += [
            endpoints ^ second[starts + offset] for offset in range(1, span)
        ]
    occurrences = np.sort(np.concatenate(occurrences))
    entries = occurrences >> _GAP_BITS
    starts = run_starts(entries)
    decay = _GAP_DECAY ** np.arange(1 << _GAP_BITS)
    weights = np.add.reduceat(decay[occurrences & len(decay) - 1], starts)
    word_ids = entries[starts] >> _HASH_BITS
    keys = entries[starts] & (1 << _HASH_BITS) - 1
    return (
        word_ids,
        keys,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )
