"""Shingling, MinHash LSH banding, odd sketches and similarity linking within a bounded block.

An odd sketch hashes each MinHash sample to one bit and flips it. Samples shared by two sets cancel
in the XOR of their sketches, so the Hamming distance tracks the few samples that differ. At high
similarities, a 64-byte sketch is about as accurate as the 1 KiB MinHash signature it is built from.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from portledger.llm.words import (
    SLICE_BYTES,
    hash_tuples,
    hash_windows,
    ranges,
    slice_by_size,
    mix_hashes,
    split_batches,
    split_segments,
)

N_SAMPLES = 256
SKETCH_BITS = 512
_MAX_BANDS = 40
# The second banding pass uses this many times as many bands as the first.
_REBANDING = 4
_SHINGLES_IN_CACHE = 1 << 15


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `shingle_words`
    words yields one shingle, and a text with no words yields none.
    """
    words = split_segments(texts).normalised(
        lambda segments: pc.ascii_lower(pc.ascii_ltrim_whitespace(segments))
    )
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        len(words.codes) + (shingle_words - 1) * len(word_counts), np.uint64
    )
    padded[ranges(starts, word_counts)] = words.hashes()
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingles = hash_windows(padded, shingle_words)[ranges(starts, shingle_counts)]
    offsets = np.append(0, np.cumsum(shingle_counts))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, permutations: range = range(N_SAMPLES)
) -> np.ndarray:
    """Compute each set's 32-bit MinHash for each permutation index. Empty sets get 0."""
    multipliers = mix_hashes(np.array(permutations)).astype(np.uint32) | 1
    samples = np.zeros((len(permutations), len(offsets) - 1), np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    for batch_slice in slice_by_size(np.diff(offsets)[non_empty], _SHINGLES_IN_CACHE):
        set_ids = non_empty[batch_slice]
        values = (
            shingles[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(np.uint32)
            | 1
        )
        starts = offsets[set_ids] - offsets[set_ids[0]]
        samples[:, set_ids] = [
            np.minimum.reduceat(values * factor, starts) for factor in multipliers
        ]
    return samples.T


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build the parity bitmap for each row of samples, packed into 64-bit words."""
    indexed_samples = samples | np.arange(N_SAMPLES, dtype=np.uint64) << 32
    bits = (mix_hashes(indexed_samples) % SKETCH_BITS).astype(np.int64)
    bits += SKETCH_BITS * np.arange(len(samples))[:, None]
    parity = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    return np.packbits(parity).view(np.uint64).reshape(len(samples), -1)


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    unsaturated = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(unsaturated), 0)


class LshScheme:
    """LSH banding and pair verification, with parameters derived from the similarity threshold.

    The band and sketch filters together miss a pair exactly at the threshold with probability at
    most `miss_probability`, and more similar pairs far less often. They never add a false link. The
    bound includes the second banding pass, in which a linked pair shares more than `n_spare_bands`
    bands.
    """

    def __init__(self, shingle_words: int, threshold_pct: int, miss_probability: float):
        if shingle_words < 1 or not 0 < threshold_pct <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be from 1 to 100"
            )
        self.shingle_words = shingle_words
        self.threshold_pct = threshold_pct
        threshold = min(threshold_pct / 100, 0.99)
        stage_miss_probability = miss_probability / 3

        def count_required_bands(rows: int) -> int:
            return math.ceil(
                math.log(stage_miss_probability) / math.log1p(-(threshold**rows))
            )

        self.band_rows = 1
        while count_required_bands(rows := self.band_rows + 1) <= min(
            _MAX_BANDS, N_SAMPLES // rows
        ):
            self.band_rows = rows
        self.n_bands = count_required_bands(self.band_rows)
        if self.n_bands > N_SAMPLES:
            raise ValueError("the threshold is too low for this miss probability")
        self.min_estimate = estimate_similarity(
            _max_hamming_distance(threshold, stage_miss_probability)
        )
        shared_bands_cdf = np.cumsum(
            _binomial_pmf(_REBANDING * self.n_bands, threshold**self.band_rows)
        )
        self.n_spare_bands = (
            int(np.searchsorted(shared_bands_cdf, stage_miss_probability, "right")) - 1
        )

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with `n_shingles`, a 128-bit `set_key`, `bands` and `sketch`."""
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], self.shingle_words)
            samples = compute_minhashes(shingles, offsets)
            signature = {
                "n_shingles": pa.array(np.diff(offsets)),
                "set_key": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                ),
                "bands": self._bands(samples, range(self.n_bands)),
                "sketch": _to_list_array(build_odd_sketches(samples)),
            }
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | signature
            )

    def reband(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with the second-pass `bands`, built from independent MinHash samples."""
        band_ids = range(self.n_bands, (1 + _REBANDING) * self.n_bands)
        permutations = range(N_SAMPLES, N_SAMPLES + self.band_rows * len(band_ids))
        for batch in split_batches(batches):
            samples = compute_minhashes(
                *build_shingle_sets(batch["text"], self.shingle_words), permutations
            )
            yield batch.drop_columns("text").append_column(
                "bands", self._bands(samples, band_ids)
            )

    def link(self, block: pa.Table, n_left: int) -> np.ndarray:
        """Return, for each row, the lowest row index in its connected component within the block.

        Rows with the same `label` start out connected. The first `n_left` rows are compared with
        the remaining rows, or with each other if none remain. A pair must pass the sketch filter,
        share a band and meet the threshold on exact Jaccard similarity. Pairs that are already
        connected are skipped.
        """
        _, first_indices, inverse = np.unique(
            block["label"].to_numpy(), return_index=True, return_inverse=True
        )
        roots, bitmaps = first_indices[inverse], None
        bands = _to_matrix(block["bands"])
        sketches = _to_matrix(block["sketch"])
        for row in range(n_left):
            start = row + 1 if n_left == len(roots) else n_left
            candidates = start + np.flatnonzero(roots[start:] != roots[row])
            if not len(candidates):
                continue
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1
            )
            candidates = candidates[estimate_similarity(distances) >= self.min_estimate]
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            if not len(candidates):
                continue
            bitmaps = bitmaps or _ShingleBitmaps(
                block["text"].combine_chunks(), self.shingle_words
            )
            intersection, union = bitmaps.between(row, candidates)
            merged_roots = roots[
                np.append(
                    candidates[100 * intersection >= self.threshold_pct * union], row
                )
            ]
            root_mapping = np.arange(len(roots))
            root_mapping[merged_roots] = merged_roots.min()
            roots = root_mapping[roots]
        return roots

    def _bands(self, samples: np.ndarray, band_ids: range) -> pa.ListArray:
        rows = np.split(
            samples[:, : self.band_rows * len(band_ids)], self.band_rows, axis=1
        )
        return _to_list_array(
            hash_tuples([np.broadcast_to(band_ids, rows[0].shape), *rows])
        )


class _ShingleBitmaps:
    """A block's full shingle sets, stored as bitmaps over the shingles found in multiple sets."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        shingles, offsets = zip(
            *(build_shingle_sets(texts[rows], shingle_words) for rows in slices)
        )
        self._sizes = np.concatenate(list(map(np.diff, offsets)))
        codes = (
            pa.array(np.concatenate(shingles)).dictionary_encode().indices.to_numpy()
        )
        is_shared_code = np.bincount(codes) > 1
        shared_mask = is_shared_code[codes]
        bits = (np.cumsum(is_shared_code) - 1)[codes[shared_mask]]
        row_indices = np.repeat(np.arange(len(texts)), self._sizes)[shared_mask]
        n_words = is_shared_code.sum() // 64 + 1
        bitmaps = np.zeros(len(texts) * n_words, np.int64)
        np.add.at(bitmaps, row_indices * n_words + (bits >> 6), 1 << (bits & 63))
        self._bitmaps = bitmaps.view(np.uint64).reshape(len(texts), n_words)

    def between(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of `row` with each of `other_rows`."""
        word_indices = np.flatnonzero(self._bitmaps[row])
        common_bits = (
            self._bitmaps[other_rows].take(word_indices, axis=1)
            & self._bitmaps[row, word_indices]
        )
        intersection = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
        return intersection, self._sizes[other_rows] + self._sizes[row] - intersection


def _max_hamming_distance(threshold: float, miss_probability: float) -> int:
    """Return the distance that a pair at the threshold exceeds with at most `miss_probability`."""
    distances = np.arange(SKETCH_BITS + 1)
    conditional_pmf = 1.0 * (distances == 0)
    marginal_pmf = np.zeros(len(distances))
    for probability in _binomial_pmf(N_SAMPLES, 1 - threshold):
        marginal_pmf += probability * conditional_pmf
        # Each differing sample flips one bit in each of the two sketches.
        for _ in range(2):
            clear_probability = conditional_pmf * distances / SKETCH_BITS
            conditional_pmf = np.roll(clear_probability, -1) + np.roll(
                conditional_pmf - clear_probability, 1
            )
    return int(np.searchsorted(np.cumsum(marginal_pmf), 1 - miss_probability))


def _binomial_pmf(trials: int, p: float) -> list[float]:
    return [
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
    ]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(lists), -1)
    )
