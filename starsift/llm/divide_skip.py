"""DivideSkip T-occurrence search over one bounded partition of an inverted index (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from starsift.llm.words import mix, lengths_to_offsets, expand_run_lengths

# Cost of a binary search probe relative to one heap merge step, as given in the paper.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], min_weight: int
) -> dict[int, int]:
    """Return the total weight of each id that reaches ``min_weight`` across the ascending posting lists.

    When the smallest id is below the threshold, more lists are popped from the heap as long as their combined
    weight stays below it. All popped lists then skip ahead to the smallest id left on the heap.
    """
    heap = [(ids[0], list_id, 0) for list_id, ids in enumerate(posting_lists)]
    heapq.heapify(heap)
    matches = {}
    while heap:
        min_id, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == min_id or weight + weights[heap[0][1]] < min_weight
        ):
            popped.append(heapq.heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= min_weight:
            matches[min_id] = weight
        elif not heap:
            break
        next_id = min_id + 1 if weight >= min_weight else heap[0][0]
        for _, list_id, position in popped:
            ids = posting_lists[list_id]
            position = bisect_left(ids, next_id, position)
            if position < len(ids):
                heapq.heappush(heap, (ids[position], list_id, position))
    return matches


class InvertedIndex:
    """Maps each token to a posting list of the sets that contain it.

    The shingles of a shared passage have identical posting lists, so lists are deduplicated and weighted
    at query time. List ids are assigned in descending order of length.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        """Build the index from the concatenated ``tokens`` of all sets and the length of each set in ``sizes``."""
        order = np.argsort(tokens, kind="stable")
        set_ids = expand_run_lengths(sizes)[0][order]
        self._tokens, starts, lengths = np.unique(
            tokens[order], return_index=True, return_counts=True
        )
        _, first_indices, inverse = np.unique(
            np.add.reduceat(mix(set_ids), starts),
            return_index=True,
            return_inverse=True,
        )
        longest_first = np.argsort(-lengths[first_indices])
        self._list_of_token = np.argsort(longest_first)[inverse]
        unique_lists = first_indices[longest_first]
        list_ids, positions = expand_run_lengths(lengths[unique_lists])
        ids = set_ids[starts[unique_lists][list_ids] + positions]
        self._sets = len(sizes)
        self._postings = list_ids * self._sets + ids
        self._ids = ids.tolist()
        self._offsets = lengths_to_offsets(lengths[unique_lists]).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of the sets that share at least ``min_overlap`` tokens with the query.

        Posting lists are split into long and short. The short lists are merged with the threshold reduced by
        the weight of the long lists, and only the resulting candidates are binary-searched in the long lists.
        """
        token_indices = np.searchsorted(self._tokens, query)
        token_indices = token_indices[
            self._tokens.take(token_indices, mode="clip") == query
        ]
        if len(token_indices) < min_overlap:
            return np.empty(0, int), np.empty(0, int)
        list_ids, weights = np.unique(
            self._list_of_token[token_indices], return_counts=True
        )
        max_length = self._offsets[list_ids[0] + 1] - self._offsets[list_ids[0]]
        max_long_weight = min(
            min_overlap / (_PROBE_COST * math.log2(max_length) + 1), min_overlap - 1
        )
        num_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        short_lists = [
            self._ids[self._offsets[list_id] : self._offsets[list_id + 1]]
            for list_id in list_ids[num_long:].tolist()
        ]
        candidates = merge_skip(
            short_lists,
            weights[num_long:].tolist(),
            min_overlap - int(weights[:num_long].sum()),
        )
        ids = np.fromiter(candidates, int)
        overlaps = np.fromiter(candidates.values(), int)
        probes = list_ids[:num_long, None] * self._sets + ids
        is_present = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        overlaps += weights[:num_long] @ is_present
        return ids[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]
