"""T-occurrence search over one shard's inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from stopflow.llm.arrays import run_start_mask

# The paper's cost of probing a long list relative to merging a short one.
_MU = 0.0085
_BITMAP_WORDS = 32


def merge_skip(
    postings: memoryview,
    list_ranges: list[tuple[int, int]],
    min_count: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted slices of ``postings``, yielding (ID, count) where count >= ``min_count``.

    No ID below the ``min_count``-th smallest list head can qualify, so the cursors skip to it. They
    also skip IDs not set in ``candidate_mask``, whose entries the caller may clear while iterating.
    """
    heap = []
    popped = [(0, start, end) for start, end in list_ranges]
    target = 0
    while (target := candidate_mask.find(1, target)) >= 0:
        while heap and heap[0][0] < target:
            popped.append(heappop(heap))
        for _, cursor, end in popped:
            cursor = bisect_left(postings, target, cursor, end)
            if cursor < end:
                heappush(heap, (postings[cursor], cursor, end))
        if len(heap) < min_count:
            return
        popped = [heappop(heap) for _ in range(min_count)]
        if popped[-1][0] == target:
            while heap and heap[0][0] == target:
                popped.append(heappop(heap))
            yield target, len(popped)
        target = max(popped[-1][0], target + 1)


class SetShard:
    """A shard of token sets with an inverted index over the first ``n_indexed``.

    ``sizes`` holds the full set sizes, while ``tokens`` lists only the tokens that may be shared.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: pa.ListArray,
        n_indexed: int,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._n_indexed = n_indexed
        self._threshold = threshold
        self._tokens = tokens.flatten().to_numpy()
        self._offsets = tokens.offsets.to_numpy()
        self._n_private = sizes - np.diff(self._offsets)
        set_ids = np.repeat(np.arange(len(sizes)), np.diff(self._offsets))

        token_order = self._tokens[: self._offsets[n_indexed]].argsort(kind="stable")
        is_list_start = run_start_mask(self._tokens[token_order])
        self._terms = self._tokens[token_order[is_list_start]]
        self._list_offsets = np.append(
            np.flatnonzero(is_list_start), len(is_list_start)
        )
        self._postings = set_ids[token_order]
        self._posting_keys = (is_list_start.cumsum() - 1) << 32 | self._postings

        self._bitmaps = np.zeros((len(sizes), _BITMAP_WORDS), np.uint64)
        bits = np.uint64(1) << (self._tokens & 63).astype(np.uint64)
        np.bitwise_xor.at(
            self._bitmaps, (set_ids, (self._tokens >> 6) % _BITMAP_WORDS), bits
        )

    def _required_overlaps(self, query: int) -> np.ndarray:
        num, denom = self._threshold.as_integer_ratio()
        return -(
            -num
            * (self._sizes[query] + self._sizes[: self._n_indexed])
            // (num + denom)
        )

    def within_reach(self, query: int) -> np.ndarray:
        """Return a mask of the indexed sets that pass the size and bitmap filters for ``query``.

        Neither filter has false negatives. Each bit that differs between two sets' parity bitmaps
        implies a token that only one of them contains (Sandes, Teodoro and Melo, 2020).
        """
        indexed = slice(self._n_indexed)
        hamming_distance = np.bitwise_count(
            self._bitmaps[indexed] ^ self._bitmaps[query]
        ).sum(1, np.int64)
        min_symmetric_diff = (
            hamming_distance + self._n_private[indexed] + self._n_private[query]
        )
        query_size = self._sizes[query]
        sizes = self._sizes[indexed]
        max_overlap = np.minimum(
            (query_size + sizes - min_symmetric_diff) // 2,
            np.minimum(query_size, sizes),
        )
        return max_overlap >= self._required_overlaps(query)

    def search(
        self, query: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for each indexed candidate that meets the Jaccard threshold."""
        if 1 not in candidate_mask:
            return
        required_overlaps = self._required_overlaps(query)
        min_overlap = int(required_overlaps[np.frombuffer(candidate_mask, bool)].min())
        tokens = self._tokens[self._offsets[query] : self._offsets[query + 1]]
        terms = self._terms.searchsorted(tokens)
        terms = terms[self._terms.take(terms, mode="clip") == tokens]
        if len(terms) < min_overlap:
            return
        starts = self._list_offsets[terms]
        ends = self._list_offsets[terms + 1]
        n_long = min(
            int(min_overlap / (_MU * math.log2((ends - starts).max()) + 1)),
            min_overlap - 1,
        )
        long_lists, short_lists = np.split((starts - ends).argsort(), [n_long])
        list_ranges = list(
            zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        )
        for candidate, n_short in merge_skip(
            self._postings.data, list_ranges, min_overlap - n_long, candidate_mask
        ):
            if n_short + n_long >= required_overlaps[candidate]:
                probe_keys = terms[long_lists] << 32 | candidate
                found_keys = self._posting_keys.take(
                    self._posting_keys.searchsorted(probe_keys), mode="clip"
                )
                overlap = n_short + int(np.count_nonzero(found_keys == probe_keys))
                if overlap >= required_overlaps[candidate]:
                    yield candidate, overlap
