"""Byte-pair merging with a hierarchical-bitmap rank queue.

The parts of a pre-token form a doubly linked list over its byte positions. Each adjacent pair that forms a token
is queued in the bucket for that token's rank. Deletion is lazy: a merge never searches a bucket, and the entries
it invalidates are skipped when popped. Nothing is rescanned after a merge, so a million-byte pre-token costs
about as much per byte as a single word.
"""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np

from ledgerloom.llm.arrays import find_runs

NO_RANK = -1

# Each bit in a bitmap level summarises one word of 2 ** 6 bits in the level below.
_WORD_BITS = 6
_BIT_INDEX_MASK = (1 << _WORD_BITS) - 1


class RankQueue:
    """Priority queue with one bucket of positions per rank. A tree of 64-bit words tracks the non-empty buckets."""

    def __init__(self, size: int):
        self._buckets: list[list[int]] = [[] for _ in range(size)]
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + _BIT_INDEX_MASK) >> _WORD_BITS
            self._levels.append([0] * size)
        self._serving = NO_RANK

    def fill(self, rank: int, positions: list[int]) -> None:
        """Bulk-load an empty bucket. ``positions`` must be in ascending order."""
        self._buckets[rank] = positions
        self._mark(rank)

    def push(self, rank: int, position: int) -> None:
        """Add an entry. Safe to call while the queue is being drained."""
        bucket = self._buckets[rank]
        if not bucket:
            self._mark(rank)
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop all entries, always yielding the leftmost position of the lowest rank currently queued."""
        while self._levels[-1][0]:
            self._serving = rank = self._lowest()
            bucket = self._buckets[rank]
            while bucket and self._serving == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._unmark(rank)

    def _lowest(self) -> int:
        index = 0
        for level in reversed(self._levels):
            word = level[index]
            index = index << _WORD_BITS | (word & -word).bit_length() - 1
        return index

    def _mark(self, index: int) -> None:
        if index < self._serving:
            self._serving = NO_RANK
        for level in self._levels:
            level[index >> _WORD_BITS] |= 1 << (index & _BIT_INDEX_MASK)
            index >>= _WORD_BITS

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            level[index >> _WORD_BITS] &= ~(1 << (index & _BIT_INDEX_MASK))
            index >>= _WORD_BITS
            if level[index]:
                break


class BpeMerger:
    """Encodes pre-tokens using ``ranks``, which must include every single byte. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._of_two_bytes = np.full((256, 256), NO_RANK, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._of_two_bytes[token[0], token[1]] = rank

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty pre-tokens concatenated in ``data``. Return the ids and the id count per pre-token.

        All pre-tokens share one queue, since no pair crosses a boundary. Those already in the vocabulary skip merging.
        """
        text = data.tobytes()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        bounds = offsets.tolist()
        pretoken_ranks = np.array(
            [self._ranks.get(text[a:b], NO_RANK) for a, b in zip(bounds, bounds[1:])],
            np.int32,
        )
        skip_merge = np.repeat(pretoken_ranks != NO_RANK, lengths)
        ids = np.where(skip_merge, NO_RANK, self._of_byte[data])
        ids[starts] = np.maximum(ids[starts], pretoken_ranks)

        pair_ranks = np.where(
            skip_merge, NO_RANK, self._of_two_bytes[data, np.roll(data, -1)]
        )
        pair_ranks[offsets[1:] - 1] = NO_RANK
        candidates = np.flatnonzero(pair_ranks != NO_RANK)
        candidates = candidates[np.argsort(pair_ranks[candidates], kind="stable")]
        for start, count in zip(*find_runs(pair_ranks[candidates]), strict=True):
            self._queue.fill(
                int(pair_ranks[candidates[start]]),
                candidates[start : start + count].tolist(),
            )

        next_pos = np.arange(1, len(data) + 1, dtype=np.int32)
        prev_pos = np.arange(-1, len(data), dtype=np.int32)
        prev_pos[offsets] = -1
        self._merge(
            text, *(array.data for array in (ids, pair_ranks, next_pos, prev_pos))
        )
        token_starts = np.flatnonzero(ids != NO_RANK)
        return ids[token_starts], np.diff(np.searchsorted(token_starts, offsets))

    def _merge(
        self,
        text: bytes,
        ids: memoryview,
        pair_ranks: memoryview,
        next_pos: memoryview,
        prev_pos: memoryview,
    ) -> None:
        """Apply the queued merges. Parts are indexed by start offset; ``prev_pos`` is -1 at the start of a pre-token.

        ``pair_ranks`` holds the current rank of each part joined with the next. An entry with any other rank is stale.
        """
        get_rank, push = self._ranks.get, self._queue.push
        for rank, left in self._queue.drain():
            if pair_ranks[left] != rank:
                continue
            right = next_pos[left]
            next_pos[left] = end = next_pos[right]
            ids[left] = rank
            ids[right] = pair_ranks[right] = pair_ranks[left] = NO_RANK
            if prev_pos[end] >= 0:
                prev_pos[end] = left
                if (merged_rank := get_rank(text[left : next_pos[end]])) is not None:
                    pair_ranks[left] = merged_rank
                    push(merged_rank, left)
            if (prev := prev_pos[left]) >= 0:
                pair_ranks[prev] = merged_rank = get_rank(text[prev:end], NO_RANK)
                if merged_rank != NO_RANK:
                    push(merged_rank, prev)
