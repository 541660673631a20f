"""Apply ranked byte-pair encoding (BPE) merges to independent fragments."""

import heapq

import numpy as np
import pandas as pd

REMOVED_TOKEN = -1

# The vectorized path applies one merge per fragment per iteration, so longer fragments use a heap.
LOCKSTEP_LENGTH = 48


class Merges:
    """BPE merge rules, given as rows of (left, right, merged) token ids in priority order."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(rules[:, 0] << 32 | rules[:, 1])
        self._merged = rules[:, 2]
        self._no_merge = len(rules)

    def apply(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Apply merges within each fragment. ``is_last`` marks the last symbol of a fragment.

        The highest-priority pair is merged first, with ties broken left to right. The merged token
        replaces the left token, and the right token is set to `REMOVED_TOKEN`.
        """
        tokens = symbols.astype(np.int64)
        ends = np.flatnonzero(is_last) + 1
        lengths = np.diff(ends, prepend=0)
        is_short = lengths <= LOCKSTEP_LENGTH
        self._merge_in_lockstep(
            tokens, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for end, length in zip(ends[~is_short], lengths[~is_short]):
            tokens[end - length : end] = self._merge_by_heap(
                tokens[end - length : end].tolist()
            )
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_merge, ranks)

    def _merge_in_lockstep(
        self, tokens: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge ``tokens`` in place, applying one merge per fragment in each vectorized step.

        ``active`` holds the token indices of unfinished fragments, and ``ranks`` holds the rank of
        the pair starting at each of them.
        """
        ranks = self._ranks(tokens[active], np.roll(tokens[active], -1))
        while lengths.size:
            ends = np.cumsum(lengths)
            ranks[ends - 1] = self._no_merge
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            has_merge = best >> 32 != self._no_merge
            pos = best[has_merge] & 0xFFFFFFFF
            tokens[active[pos]] = merged = self._merged[ranks[pos]]
            ranks[pos] = self._ranks(merged, tokens[active.take(pos + 2, mode="clip")])
            has_prev = pos > (ends - lengths)[has_merge]
            ranks[pos[has_prev] - 1] = self._ranks(
                tokens[active[pos[has_prev] - 1]], merged[has_prev]
            )
            tokens[active[pos + 1]] = REMOVED_TOKEN
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        tokens = [*symbols, REMOVED_TOKEN]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens)))
        heap: list[tuple[int, int, int]] = []

        def get_pair_key(pos: int) -> int:
            return tokens[pos] << 32 | tokens[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (pair := get_pair_key(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if get_pair_key(pos) == pair:
                tokens[pos], tokens[next_pos[pos]] = (
                    int(self._merged[rank]),
                    REMOVED_TOKEN,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[:-1]
