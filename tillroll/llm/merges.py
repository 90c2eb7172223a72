"""Vectorised byte-pair encoding (BPE) merges on contiguous rank arrays.

Each word is a row of subword parts, with a row of merge ranks for its adjacent pairs. Each step finds the
lowest-ranked pair, merges it, and looks up the ranks on either side of the merged part. Words with the same
number of parts are stacked into one matrix and processed together.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from tillroll.llm.words import offsets

SHORT_WORD_LENGTH = 64
NO_PART = -1


class Merges:
    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        """Build the merge table from the left, right and merged token ids of each merge, in rank order."""
        self._pairs = pd.Index(_pack_pair(left, right))
        self._merged = merged
        self._no_rank = len(merged)

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word ``symbols[starts[i]:starts[i + 1]]``; return the tokens and per-word offsets."""
        lengths = np.diff(starts)
        tokens = np.full(len(symbols), NO_PART, np.int32)
        self._merge_short(symbols, starts[:-1], lengths, tokens)
        if len(long_words := np.flatnonzero(lengths > SHORT_WORD_LENGTH)):
            rank_by_pair = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
            for word_idx in long_words:
                span = slice(starts[word_idx], starts[word_idx + 1])
                tokens[span] = self._merge_long(symbols[span].tolist(), rank_by_pair)
        is_token = tokens != NO_PART
        return tokens[is_token], offsets(is_token)[starts]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(_pack_pair(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(indices < 0, self._no_rank, indices).astype(np.int32)

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge all short words as a batch, writing the results into ``tokens``.

        Rows are padded at both ends with a sentinel that never merges, so a merged part always has two neighbours.
        """
        max_width = lengths.max(initial=0, where=lengths <= SHORT_WORD_LENGTH)
        word_starts = np.empty(0, np.int64)
        parts = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_parts = np.pad(
                symbols[new_starts[:, None] + np.arange(width)],
                ((0, 0), (1, 1)),
                constant_values=NO_PART,
            )
            word_starts = np.concatenate([word_starts, new_starts])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == self._no_rank
            tokens[word_starts[done, None] + np.arange(width)] = parts[done, 1:-1]

            keep_mask = (np.arange(width + 2) != merge_pos[:, None]) & ~done[:, None]
            parts = parts[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            word_starts = word_starts[~done]
            merge_pos = merge_pos[~done]
            rows = np.arange(len(parts))
            parts[rows, merge_pos] = self._merged[min_ranks[~done]]
            for boundary in (merge_pos - 1, merge_pos):
                ranks[rows, boundary] = self._ranks(
                    parts[rows, boundary], parts[rows, boundary + 1]
                )

    def _merge_long(self, parts: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        """Merge one long word using a min-heap of ranks, since rescanning them is quadratic in the word length."""
        parts.append(NO_PART)
        prev_pos = list(range(-1, len(parts)))
        next_pos = list(range(1, len(parts) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return (
                None
                if parts[pos] == NO_PART
                else rank_by_pair.get(parts[pos] << 32 | parts[next_pos[pos]])
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(parts))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                parts[pos], parts[next_pos[pos]] = int(self._merged[rank]), NO_PART
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return parts[:-1]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
