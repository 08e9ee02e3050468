"""Detect benchmark items in training documents, including edited or reworded copies.

Low-probability word n-grams serve as seeds that match a passage to candidate benchmark items. Each
candidate passage is then aligned with the item at word level, ignoring case and punctuation. The
benchmark is sent to the executors in blocks of bounded size, so documents are never shuffled. Each
block takes two passes over the corpus: one to count its words and one to search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.llm.alignment import MATCH, align
from portledger.llm.corpus import (
    select_id_and_text,
    join_by_row_key,
    to_keyed_rows,
    row_key,
    text_column,
    anti_join_by_row_key,
)
from portledger.llm.words import (
    Words,
    hash_windows,
    letters_and_digits,
    ranges,
    run_starts,
    mix_hashes,
    split_batches,
    split_segments,
)
from portledger.workspace import materialize_with_stats

_OVERLAP_SCHEMA = (
    "row_key struct<id: bigint, text: bigint>, doc_id bigint, item_id bigint, similarity double, "
    "score bigint, start_word bigint, end_word bigint"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Match thresholds and search settings for overlap detection.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. The
    required score is `min_similarity` times that of an exact copy, clamped between the scores of
    `min_words` and `enough_words` matching words. Items shorter than `min_words` must match in full.

    A seed is an n-gram of `seed_words` words. Its probability is estimated as the product of the
    words' relative corpus frequencies, times the number of items containing it. Unlike the n-gram's
    own count, this does not rise when an item has leaked many times. N-grams with a probability of
    at most `max_seed_chance` become seeds, and the rarest quarter of each item is always included.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    max_seed_chance: float = 1e-8
    block_bytes: int = 8 << 20


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    `score` is the best alignment score and `similarity` is its ratio to the score of an exact copy.
    The match covers the 0-based range [`start_word`, `end_word`). Null texts and items shorter than
    a seed never match. Benchmark rows are deduplicated. Documents are never truncated.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_column().alias("text")
    )
    items = materialize_with_stats(items.distinct(), "benchmark")
    n_blocks = max(math.ceil(items.n_bytes / settings.block_bytes), 1)
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    texts_df = select_id_and_text(docs).select(row_key(), "doc_id", "text")
    overlap_dfs = []
    for block_id in range(n_blocks):
        block = items.rows.filter(item_block_id == block_id).toArrow()
        words = _words(block["text"].combine_chunks())
        frequencies = _compute_word_frequencies(texts_df, words.distinct)
        index = _SeedIndex(
            block["item_id"].combine_chunks(), words, frequencies, settings
        )
        overlap_dfs.append(texts_df.mapInArrow(index.search, _OVERLAP_SCHEMA))
    return reduce(DataFrame.union, overlap_dfs)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Report each row's `doc_id`, `contaminated` flag, match count (`n_items`) and best match.

    The best match has the highest `similarity`, with ties broken by lowest `item_id`. Clean
    documents have a similarity of 0 and a null item and word range. Every input row produces one
    output row, even if duplicated or missing an id. An empty benchmark marks all rows as clean.
    """
    detail_columns = ("item_id", "start_word", "end_word")
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("distance"), *detail_columns)
    )
    summary_df = (
        find_overlaps(docs, benchmark, settings)
        .distinct()
        .groupBy("row_key")
        .agg(F.count("*").alias("n_items"), best_match.alias("closest"))
    )
    doc_keys_df = select_id_and_text(docs).select(row_key(), "doc_id")
    return join_by_row_key(doc_keys_df, summary_df, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce(-F.col("closest.distance"), F.lit(0.0)).alias("similarity"),
        *(f"closest.{name}" for name in detail_columns),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, settings).select("row_key").distinct()
    )
    return anti_join_by_row_key(to_keyed_rows(docs), contaminated_keys).select("row.*")


def _words(texts: pa.Array) -> Words:
    return split_segments(texts).normalised(letters_and_digits)


def _encode_with_vocabulary(texts: pa.Array, vocabulary: pa.Array) -> Words:
    """Encode words as `vocabulary` indices, mapping out-of-vocabulary words to `len(vocabulary)`."""
    words = _words(texts)
    indices = (
        pc.index_in(words.distinct, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    return Words(vocabulary, indices[words.codes], words.bounds)


def _compute_word_frequencies(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's frequency relative to the total word count of the corpus."""
    count_table = (
        texts_df.select("text")
        .mapInArrow(partial(_count_words, vocabulary), "code bigint, n bigint")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.bincount(
        count_table["code"].to_numpy(), count_table["n"].to_numpy(), len(vocabulary)
    )
    return counts / max(counts.sum(), 1)


def _count_words(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in split_batches(batches):
        counts += np.bincount(
            _encode_with_vocabulary(batch["text"], vocabulary).codes,
            minlength=len(counts),
        )
    seen_codes = np.flatnonzero(counts)
    yield pa.record_batch({"code": seen_codes, "n": counts[seen_codes]})


def _hash_ngrams(
    words: Words, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, text index and hash of each n-gram with no out-of-vocabulary words."""
    hashes = hash_windows(
        mix_hashes(np.arange(len(words.distinct) + 1))[words.codes], ngram_size
    )
    text_indices = words.owners()
    is_valid = text_indices[: len(hashes)] == text_indices[ngram_size - 1 :]
    for offset in range(ngram_size):
        is_valid &= words.codes[offset : offset + len(hashes)] < len(words.distinct)
    positions = np.flatnonzero(is_valid)
    return positions, text_indices[positions], hashes[positions]


class _SeedIndex:
    """An index of one block of benchmark items, storing their words and seeds sorted by hash."""

    def __init__(
        self,
        item_ids: pa.Array,
        items: Words,
        frequencies: np.ndarray,
        settings: OverlapSettings,
    ):
        self._item_ids = item_ids
        self._items = items
        self._width = settings.seed_words
        self._sizes = np.diff(items.bounds)
        min_matches = settings.min_similarity * self._sizes
        min_matches = np.minimum(
            min_matches.clip(settings.min_words, settings.enough_words), self._sizes
        )
        self._needed = MATCH * min_matches
        # Gap penalties keep any alignment longer than this below the required score.
        self._reach = (self._sizes * (1 + MATCH) - self._needed).astype(np.int64)

        positions, item_indices, hashes = _hash_ngrams(items, self._width)
        order = np.lexsort((item_indices, hashes))
        order = order[
            np.union1d(run_starts(hashes[order]), run_starts(item_indices[order]))
        ]
        positions = positions[order]
        item_indices = item_indices[order]
        hashes = hashes[order]
        probabilities = 1.0 * (
            hashes.searchsorted(hashes, "right") - hashes.searchsorted(hashes)
        )
        for offset in range(self._width):
            probabilities *= frequencies[items.codes[positions + offset]]
        by_rarity = np.lexsort((probabilities, item_indices))
        ranks = np.arange(len(item_indices)) - item_indices[by_rarity].searchsorted(
            item_indices[by_rarity]
        )
        is_seed = probabilities <= settings.max_seed_chance
        is_seed[by_rarity[4 * ranks < self._sizes[item_indices[by_rarity]]]] = True
        self._seeds = hashes[is_seed]
        self._seed_items = item_indices[is_seed]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the best overlap for each matching document and item in a partition."""
        for batch in split_batches(batches):
            words = _encode_with_vocabulary(batch["text"], self._items.distinct)
            best_matches = {}
            for row, item, start, end in self._passages(words):
                item_words = self._items.codes[
                    slice(*self._items.bounds[item : item + 2])
                ]
                score, match_start, match_end = align(
                    item_words, words.codes[start:end]
                )
                if (
                    score >= self._needed[item]
                    and score > best_matches.get((row, item), (0,))[0]
                ):
                    offset = start - words.bounds[row]
                    best_matches[row, item] = (
                        score,
                        offset + match_start,
                        offset + match_end,
                    )
            if best_matches:
                rows, items = np.array(list(best_matches)).T
                scores, starts, ends = np.array(list(best_matches.values())).T
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"].take(rows),
                        "doc_id": batch["doc_id"].take(rows),
                        "item_id": self._item_ids.take(items),
                        "similarity": scores / (MATCH * self._sizes[items]),
                        "score": scores,
                        "start_word": starts,
                        "end_word": ends,
                    }
                )

    def _passages(self, words: Words) -> list[list[int]]:
        """Return [row, item, start, end] for the windows around seed hits, merging any overlaps."""
        positions, rows, hashes = _hash_ngrams(words, self._width)
        seed_starts = self._seeds.searchsorted(hashes)
        counts = self._seeds.searchsorted(hashes, "right") - seed_starts
        items = self._seed_items[ranges(seed_starts, counts)]
        order = np.argsort(items, kind="stable")
        items = items[order]
        hits = np.repeat(np.arange(len(counts)), counts)[order]
        positions = positions[hits]
        rows = rows[hits]
        max_spans = self._reach[items]
        starts = np.maximum(positions - max_spans, words.bounds[rows])
        ends = np.minimum(positions + max_spans, words.bounds[rows + 1])
        is_start = np.ones(len(items) + 1, bool)
        is_start[1:-1] = (items[1:] != items[:-1]) | (starts[1:] >= ends[:-1])
        is_end, is_start = is_start[1:], is_start[:-1]
        return np.column_stack(
            [rows[is_start], items[is_start], starts[is_start], ends[is_end]]
        ).tolist()
