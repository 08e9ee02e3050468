"""Smith-Waterman alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
# Each cell packs the alignment's start index into this many low bits and its score into the rest.
_START_BITS = 32


class Alignment(NamedTuple):
    """The score and word range [`start`, `end`) of the best local alignment."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of `query` in `passage`, breaking ties by latest start.

    Keeps a single row of the scoring matrix and vectorises its update. Horizontal gaps depend on
    the previous cell, so they are computed as a running maximum after offsetting each cell by its
    cumulative gap penalty.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_offsets = initial_row * GAP << _START_BITS
    row = initial_row.copy()
    best_cell = 0
    best_end = 0
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + (GAP << _START_BITS)), initial_row[1:]
        )
        row = np.maximum.accumulate(row - gap_offsets) + gap_offsets
        end = row.argmax()
        if row[end] > best_cell:
            best_cell, best_end = int(row[end]), int(end)
    return Alignment(*divmod(best_cell, 1 << _START_BITS), best_end)
