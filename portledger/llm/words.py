"""Split a task's texts into words without allocating a Python object per word.

Texts are processed a few megabytes at a time and dictionary-encoded, so expensive operations run
once per distinct word and the results are mapped back to each occurrence by array indexing.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256
_MAX_CACHE_BYTES = 24 << 20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# The odd multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class Words(NamedTuple):
    """Dictionary-encoded texts: text `i` is `distinct` at `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def normalised(self, normalise: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply `normalise` to every word and drop words that become empty."""
        encoded = normalise(self.distinct).dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        non_empty = np.flatnonzero(
            (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        )
        return Words(
            encoded.dictionary,
            codes[non_empty],
            np.searchsorted(non_empty, self.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.distinct)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordCache:
    """Size-bounded cache for a vectorised function that returns one value per word."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = self._answers = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._answers.nbytes > _MAX_CACHE_BYTES
        ):
            self._words, self._answers = words, self._compute(words)
            return self._answers
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(indices < 0)
        indices[missing] = len(self._words) + np.arange(len(missing))
        new_words = words.take(missing)
        self._words = pa.concat_arrays([self._words, new_words])
        self._answers = pa.concat_arrays([self._answers, self._compute(new_words)])
        return self._answers.take(indices)


def to_python_strings(values: pa.Array) -> list:
    """Convert to a Python list; equivalent to `to_pylist` but several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below `limit`."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    yield from slice_by_size(sizes + _ROW_BYTES, SLICE_BYTES)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS; the allocator otherwise retains it indefinitely."""
    pa.default_memory_pool().release_unused()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `SLICE_BYTES` in its `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array; the inverse of `to_raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_segments(texts: pa.Array, wide_spaces: bool = False) -> Words:
    """Split before each run of ASCII whitespace; concatenating the segments restores the text.

    With `wide_spaces`, do not split after a character that may be non-ASCII whitespace.
    """
    data, offsets = to_raw_bytes(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    if wide_spaces:
        after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[
            after_non_ascii[np.isin(data[after_non_ascii - 2], _UNICODE_SPACE_BYTES)]
        ] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    encoded = from_raw_bytes(data, starts, pa.large_string()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def letters_and_digits(segments: pa.Array) -> pa.Array:
    """Lower-case segments and remove whitespace, punctuation and symbols."""
    words = pc.utf8_lower(
        pc.ascii_trim(segments, string.whitespace + string.punctuation)
    )
    needs_cleaning = pc.invert(pc.utf8_is_alnum(words))
    cleaned = pc.replace_substring_regex(
        words.filter(needs_cleaning), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(words, needs_cleaning, cleaned)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = to_python_strings(values.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to pseudorandom values using the SplitMix64 mixer."""
    values = values.astype(np.uint64) + np.uint64(_STEP)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise into order-sensitive hashes."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= np.uint64(_STEP)
        combined += column
    return mix_hashes(combined)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of `width` hashes, indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    return hash_tuples([hashes[shift : shift + n_windows] for shift in range(width)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
