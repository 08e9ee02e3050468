"""Array-based utilities for byte-level BPE vocabularies."""

from collections.abc import Sequence

import numpy as np

# Latin and Cyrillic letters that have a single lower-case form and are unchanged by normalisation.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øį", "Ѐџ")
PLAIN_LETTERS = "".join(
    chr(n) for first, last in _LETTER_RANGES for n in range(ord(first), ord(last) + 1)
)

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CHAR = [
    chr(256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256)
]

_SLOT_BITS = 20
_SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def parse_merges(merges: Sequence) -> list[tuple[str, str]]:
    """Parse a tokenizer file's merges, given as either pairs or space-separated strings."""
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
    ]


class PairLookupTable:
    """A hash table of distinct 32-bit integer pairs that supports vectorised lookups."""

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        self.missing = len(pairs)
        self._keys = np.append(
            _pack_pair_keys(*np.array(pairs).reshape(-1, 2).T), ~np.uint64(0)
        )
        self._by_key = np.argsort(self._keys)
        slots = _hash_to_slots(self._keys)
        self._slots = np.full(1 << _SLOT_BITS, self.missing, np.int32)
        self._slots[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(slots))
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index, or `missing`. Only hash collisions need a binary search."""
        keys = _pack_pair_keys(left, right)
        indices = self._slots[_hash_to_slots(keys)].astype(np.int64)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = self._by_key[
            self._keys.searchsorted(keys[collisions], sorter=self._by_key)
        ]
        return np.where(self._keys[indices] == keys, indices, self.missing)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * _SLOT_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
