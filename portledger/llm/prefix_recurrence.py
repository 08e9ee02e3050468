"""Count the BPE tokens in every prefix of a text segment using dynamic programming.

Dropping the last token of an encoding leaves the encoding of the shorter text. So the count at a
position is one more than the count where its last token starts. That token is the only one ending
at the position that is compatible with the last token of the preceding prefix.

Two tokens are compatible if BPE encodes their concatenated bytes as exactly those two tokens. This
is checked by undoing their merges in reverse order: at no step may the two subtokens at the
boundary have a merge of their own with higher priority. Ties go to the leftmost merge.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from portledger.llm.bpe import BYTE_TO_CHAR, PairLookupTable, parse_merges

# In this module a byte's token ID is its value, and merges get sequential IDs starting here.
_FIRST_MERGE_ID = 256


class PrefixRecurrence:
    """Prefix token counter backed by a vocabulary's merges and a trie of its reversed tokens."""

    def __init__(self, merges: Sequence):
        pairs = parse_merges(merges)
        vocab = [*BYTE_TO_CHAR, *map("".join, pairs)]
        token_to_id = {token: token_id for token_id, token in enumerate(vocab)}
        id_pairs = [(token_to_id[left], token_to_id[right]) for left, right in pairs]
        self._merged = {
            pair: token_id for token_id, pair in enumerate(id_pairs, _FIRST_MERGE_ID)
        }
        self._merge_table = PairLookupTable(id_pairs)
        self._parts = np.array(
            [(byte, byte) for byte in range(_FIRST_MERGE_ID)] + id_pairs, np.int32
        )
        self._sizes = np.array(list(map(len, vocab)))

        self._edges: dict[tuple[int, int], int] = {}
        nodes = [0] * len(vocab)
        for token_id, token in enumerate(vocab):
            for char in reversed(token):
                edge = nodes[token_id], token_to_id[char]
                nodes[token_id] = self._edges.setdefault(edge, len(self._edges) + 1)
        self._edge_table = PairLookupTable(list(self._edges))
        self._token_at = np.full(len(self._edges) + 1, -1, np.int32)
        self._token_at[nodes] = np.arange(len(nodes))

    def count_many(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the prefix token count after each byte, vectorized across many short segments."""
        lengths = np.diff(starts, append=len(data))
        prefix_ids = np.zeros(len(starts), np.int64)
        last_tokens = np.zeros(len(data), np.int32)
        counts = np.zeros(len(data), np.int16)
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            starts = starts[is_active]
            lengths = lengths[is_active]
            prefix_ids = prefix_ids[is_active]
            positions = starts + depth
            prefix_keys = prefix_ids << 8 | data[positions]
            _, first_indices, prefix_ids = np.unique(
                prefix_keys, return_index=True, return_inverse=True
            )
            ends, token_ids = self._tokens_ending_at(
                data, positions[first_indices], depth + 1
            )
            spans_prefix = self._sizes[token_ids] > depth
            prev_ends = ends - self._sizes[token_ids]
            is_valid = spans_prefix | self._all_stay_apart(
                last_tokens[prev_ends], token_ids
            )
            last_tokens[ends[is_valid]] = token_ids[is_valid]
            counts[ends[is_valid]] = np.where(spans_prefix, 1, counts[prev_ends] + 1)[
                is_valid
            ]
            source_positions = positions[first_indices[prefix_ids]]
            last_tokens[positions], counts[positions] = (
                last_tokens[source_positions],
                counts[source_positions],
            )
        return counts

    def count_one(self, data: bytes) -> list[int]:
        """Return token counts for all prefixes, including the empty one, of a segment of any length."""
        is_compatible = lru_cache(1 << 16)(self._stay_apart)
        last_tokens, counts = [0], [0]
        for end in range(len(data)):
            node = 0
            for start in range(end, -1, -1):
                node = self._edges[node, data[start]]
                token_id = self._token_at.item(node)
                if token_id >= 0 and (
                    not start or is_compatible(last_tokens[start], token_id)
                ):
                    break
            last_tokens.append(token_id)
            counts.append(counts[start] + 1)
        return counts

    def _tokens_ending_at(
        self, data: np.ndarray, positions: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ends = []
        token_ids = []
        nodes = np.zeros(len(positions), np.int64)
        for lookback in range(max_length):
            edges = self._edge_table.find(nodes, data[positions - lookback])
            has_edge = edges != self._edge_table.missing
            positions = positions[has_edge]
            nodes = edges[has_edge] + 1
            ends.append(positions)
            token_ids.append(self._token_at[nodes])
            if not len(positions):
                break
        ends = np.concatenate(ends)
        token_ids = np.concatenate(token_ids)
        return ends[token_ids >= 0], token_ids[token_ids >= 0]

    def _stay_apart(self, left: int, right: int) -> bool:
        merge_id_limit = len(self._sizes)
        while self._merged.get((left, right), merge_id_limit) >= merge_id_limit:
            if max(left, right) < _FIRST_MERGE_ID:
                return True
            if left > right:
                merge_id_limit = left
                left = self._parts.item(left, 1)
            else:
                merge_id_limit = right + 1
                right = self._parts.item(right, 0)
        return False

    def _all_stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        merge_id_limit = len(self._sizes)
        while len(pair_indices):
            has_earlier_merge = (
                self._merge_table.find(left, right) + _FIRST_MERGE_ID < merge_id_limit
            )
            is_compatible[pair_indices[has_earlier_merge]] = False
            unresolved = np.flatnonzero(
                ~has_earlier_merge & (np.maximum(left, right) >= _FIRST_MERGE_ID)
            )
            pair_indices = pair_indices[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            split_left = left > right
            merge_id_limit = np.where(split_left, left, right + 1)
            left = np.where(split_left, self._parts[left, 1], left)
            right = np.where(split_left, right, self._parts[right, 0])
        return is_compatible
