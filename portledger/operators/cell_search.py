"""Near-duplicate matching within one cell, a bounded set of complete buckets."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BITMAP_WORDS = ("bits_0", "bits_1", "bits_2", "bits_3")
# Each name is first compared with about this many candidates per bucket. While it remains
# unmatched, the search width is multiplied by the growth factor on each pass.
INITIAL_SEARCH_WIDTH = 4
SEARCH_GROWTH_FACTOR = 64
MATCH_SCHEMA = (
    "name string, weight bigint, wave int, upper_bound double, other_weight bigint, "
    "similar_to string, similarity double"
)
_PAIRS_PER_BATCH = 1 << 16


def search_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Find at most one match per name with trigram Jaccard similarity of at least `threshold`.

    The match comes from the first search pass (`wave`) that finds any. Within that pass, the one
    with the highest similarity upper bound is selected.

    Each input row has a `name`, its `weight`, `n_trigrams`, bitmap words and `pairs`. Each entry of
    `pairs` holds a `bucket` containing the name, whether that bucket comes from the name's `rarest`
    trigrams, and a `draw` that determines the name's position in the bucket.
    """
    name_ranks = pc.rank(cell["name"], tiebreaker="dense").to_numpy()
    _, first_rows, row_name_ids = np.unique(
        name_ranks, return_index=True, return_inverse=True
    )
    names = cell.drop_columns("pairs").take(first_rows)
    texts, weights, lengths = (
        names[key].to_numpy() for key in ("name", "weight", "n_trigrams")
    )
    bitmaps = [names[word].to_numpy().view(np.uint64) for word in BITMAP_WORDS]
    max_hamming = np.minimum(lengths * (1 - threshold) / threshold + 1e-9, 64).astype(
        np.uint8
    )

    @lru_cache(maxsize=1)
    def get_trigrams(name_id: int) -> set[str]:
        text = texts[name_id]
        return {text[i : i + 3] for i in range(len(text) - 2)}

    def rank_candidate_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        weight_diff = weights[right] - weights[left]
        is_higher_ranked = (weight_diff > 0) | ((weight_diff == 0) & (right < left))
        left, right = left[is_higher_ranked], right[is_higher_ranked]
        hamming = np.max(
            [np.bitwise_count(bits[left] ^ bits[right]) for bits in bitmaps], axis=0
        )
        length_sum = lengths[left] + lengths[right]
        bound = (length_sum - hamming) / (length_sum + hamming)
        fields = [
            x[bound >= threshold]
            for x in (left, bound, weights[right], right, length_sum)
        ]
        sort_order = np.lexsort(fields[3::-1])[::-1]
        return zip(*(field[sort_order].tolist() for field in fields))

    pairs = cell["pairs"].combine_chunks()
    name_ids = row_name_ids[pairs.value_parent_indices().to_numpy()]
    bucket, is_rarest, draw = (np.asarray(field) for field in pairs.flatten().flatten())
    _, bucket, bucket_sizes = np.unique(bucket, return_inverse=True, return_counts=True)
    bucket_size = bucket_sizes[bucket]
    position = draw % bucket_size

    matches: dict[int, tuple] = {}
    active = np.flatnonzero(bucket_size > 1)
    wave = 0
    prev_width = 0
    width = INITIAL_SEARCH_WIDTH
    while len(active):
        # Candidates flagged `rarest` sort first in each bucket. Only probes that are also flagged
        # `rarest` are compared with the remaining candidates.
        selected = np.flatnonzero((position >= prev_width) & (position < width))
        sort_key = 2 * bucket[selected] + ~is_rarest[selected]
        candidates = name_ids[selected[np.argsort(sort_key)]]
        offsets = np.append(
            0, np.bincount(sort_key, minlength=2 * len(bucket_sizes)).cumsum()
        )
        start = offsets[2 * bucket[active]]
        end = offsets[2 * bucket[active] + 1 + is_rarest[active]]
        for batch in _iter_candidate_pairs(
            name_ids[active], candidates, start, end, bitmaps[0], max_hamming
        ):
            for left, bound, weight, right, length_sum in rank_candidate_pairs(*batch):
                if left not in matches or (bound, weight, right) > matches[left]:
                    n_shared = sum(map(texts[right].__contains__, get_trigrams(left)))
                    if (similarity := n_shared / (length_sum - n_shared)) >= threshold:
                        matches[left] = (bound, weight, right, similarity, wave)
        active = active[
            (bucket_size[active] > width) & ~np.isin(name_ids[active], list(matches))
        ]
        wave = wave + 1
        prev_width = width
        width = width * SEARCH_GROWTH_FACTOR

    bounds, _, targets, similarities, waves = (
        zip(*matches.values()) if matches else [()] * 5
    )
    matched, targets = (
        names.take(pa.array(ids, pa.int64())) for ids in (list(matches), targets)
    )
    return pa.table(
        {
            "name": matched["name"],
            "weight": matched["weight"],
            "wave": pa.array(waves, pa.int32()),
            "upper_bound": pa.array(bounds, pa.float64()),
            "other_weight": targets["weight"],
            "similar_to": targets["name"],
            "similarity": pa.array(similarities, pa.float64()),
        }
    )


def _iter_candidate_pairs(
    probes: np.ndarray,
    candidates: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    bits: np.ndarray,
    max_hamming: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (probe, candidate) pairs within the probe's Hamming distance limit.

    Each probe is compared with its own `candidates[start:end]` slice.
    """
    longest_first = np.argsort(start - end)
    probes = probes[longest_first]
    start = start[longest_first]
    end = end[longest_first]
    probe_bits = bits[probes]
    candidate_bits = bits[candidates]
    limit = max_hamming[probes]
    n_steps = end[0] - start[0]
    batch, n_pairs = [], 0
    for step, n_active in enumerate(np.searchsorted(start - end, -np.arange(n_steps))):
        hamming = np.bitwise_count(
            candidate_bits[step:].take(start[:n_active]) ^ probe_bits[:n_active]
        )
        hits = np.flatnonzero(hamming <= limit[:n_active])
        batch.append((probes[hits], candidates[start[hits] + step]))
        n_pairs += len(hits)
        if n_pairs >= _PAIRS_PER_BATCH or step == n_steps - 1:
            yield np.concatenate(batch, axis=1)
            batch, n_pairs = [], 0
