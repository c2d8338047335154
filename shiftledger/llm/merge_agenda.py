"""Byte-pair encoding (BPE) merges of characters into pieces, in score order.

A word's merge candidates are the adjacent symbol pairs that form a vocabulary piece. The highest-scoring pair
(leftmost on ties) is merged and the two new neighbouring pairs are added, until no candidates remain.
Typical words are merged together with vectorised array operations. Very long words are merged one by one with a heap.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd

NO_ID = -1
_MAX_VECTORIZED_LENGTH = 48
_POSITION_BITS = 32


class BpeMerger:
    """Applies the BPE merges of a vocabulary, given each piece's id and score."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        splits = (
            (piece[:i], piece[i:], piece) for piece in ids for i in range(1, len(piece))
        )
        self.pieces = {
            ids[a] << _POSITION_BITS | ids[b]: ids[piece]
            for a, b, piece in splits
            if a in ids and b in ids
        }
        self._pair_index = pd.Index(list(self.pieces), np.int64)
        # Both arrays end with a sentinel, which is selected by indexing with NO_ID (-1).
        self._pair_pieces = np.array([*self.pieces.values(), NO_ID])
        self._ranks = (
            np.append(np.unique(-scores, return_inverse=True)[1], len(scores))
            << _POSITION_BITS
        )

    def merge(self, char_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words. Each piece id replaces its first character, and ``NO_ID`` the rest.

        ``char_ids`` uses ``NO_ID`` for out-of-vocabulary characters. Words must be non-empty.
        """
        merged = char_ids.astype(np.int64)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        self._merge_in_step(
            merged, np.flatnonzero(np.repeat(~is_long, lengths)), lengths[~is_long]
        )
        for end, length in zip(lengths.cumsum()[is_long], lengths[is_long]):
            merged[end - length : end] = self._merge_alone(
                merged[end - length : end].tolist()
            )
        return merged

    def _spelled(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_pieces[
            self._pair_index.get_indexer(left << _POSITION_BITS | right)
        ]

    def _merge_in_step(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge many words in place, applying one merge per word in each vectorised iteration.

        ``positions`` indexes the symbols of unfinished words, and ``candidates`` holds the piece each forms with the next.
        """
        candidates = self._spelled(symbols[positions], symbols[np.roll(positions, -1)])
        while len(lengths):
            ends = lengths.cumsum()
            candidates[ends - 1] = NO_ID
            best = np.minimum.reduceat(
                self._ranks[candidates] | np.arange(len(candidates)), ends - lengths
            )
            has_merge = best < self._ranks[NO_ID]
            merge_idx = best[has_merge] % 2**_POSITION_BITS
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                candidates[merge_idx],
                NO_ID,
            )
            left_candidates = self._spelled(
                symbols[positions[merge_idx - 1]], candidates[merge_idx]
            )
            candidates[merge_idx] = self._spelled(
                candidates[merge_idx],
                symbols[positions.take(merge_idx + 2, mode="clip")],
            )
            candidates[merge_idx - 1] = left_candidates
            remaining = np.repeat(has_merge, lengths)
            remaining[merge_idx + 1] = False
            remaining = np.flatnonzero(remaining)
            positions = positions[remaining]
            candidates = candidates[remaining]
            lengths = lengths[has_merge] - 1

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        size, heap = len(symbols), []
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := next_pos[left]) < size:
                piece = self.pieces.get(
                    symbols[left] << _POSITION_BITS | symbols[right]
                )
                if piece is not None:
                    heappush(
                        heap,
                        (self._ranks.item(piece), left, right, next_pos[right], piece),
                    )

        for position in range(size):
            push_candidate(position)
        while heap:
            _, left, right, end, piece = heappop(heap)
            if (
                symbols[left] != NO_ID
                and next_pos[left] == right
                and next_pos[right] == end
            ):
                symbols[left], symbols[right], next_pos[left], prev_pos[end] = (
                    piece,
                    NO_ID,
                    end,
                    left,
                )
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols
