"""T-occurrence search over the inverted index of one tile of sets.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (ICDE 2008). Near-duplicates share long runs of shingles with identical
posting lists, so each distinct list is stored once with a weight.
"""

from bisect import bisect_left
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from tillhouse.llm.words import mix64

# The paper's coefficient for how many lists are cheaper to probe than to merge.
_MU = 0.0085


def merge_skip(
    posting_lists: list[list[int]],
    weights: list[int],
    threshold: int,
    allowed_ids: list[int],
) -> dict[int, int]:
    """Return the total list weight of each id in ``allowed_ids`` that reaches ``threshold``."""
    heap = [(set_ids[0], list_id) for list_id, set_ids in enumerate(posting_lists)]
    heapify(heap)
    matches = {}
    while heap and heap[0][0] <= allowed_ids[-1]:
        set_id = allowed_ids[bisect_left(allowed_ids, heap[0][0])]
        popped, weight, skip_to = [], 0, set_id
        if heap[0][0] < set_id:
            popped.append(heappop(heap)[1])
        else:
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap)[1])
                weight += weights[popped[-1]]
            if weight >= threshold:
                matches[set_id], skip_to = weight, set_id + 1
            else:
                # No id below the next heap head can reach the threshold from popped lists alone.
                while heap and weight + weights[heap[0][1]] < threshold:
                    popped.append(heappop(heap)[1])
                    weight += weights[popped[-1]]
                if not heap:
                    break
                skip_to = heap[0][0]
        for list_id in popped:
            pos = bisect_left(posting_lists[list_id], skip_to)
            if pos < len(posting_lists[list_id]):
                heappush(heap, (posting_lists[list_id][pos], list_id))
    return matches


class InvertedLists:
    """Inverted index with sorted posting lists of set ids for elements shared by multiple sets."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        """Build the index from the sets' concatenated ``elements`` and their ``sizes``."""
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
        starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
        lengths = np.diff(starts, append=len(elements))
        id_hashes = mix64(np.arange(1, len(sizes) + 1, dtype=np.uint64))
        signatures = np.add.reduceat(id_hashes[set_ids], starts)
        _, distinct, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        longest_first = np.argsort(-lengths[distinct])[
            : np.count_nonzero(lengths[distinct] > 1)
        ]
        selected = distinct[longest_first]

        self.weights = weights[longest_first]
        self.lists = [
            set_ids[pos : pos + n].tolist()
            for pos, n in zip(starts[selected], lengths[selected])
        ]
        self.lists_of = [[] for _ in sizes]
        postings = []
        for list_id, posting_list in enumerate(self.lists):
            for set_id in posting_list:
                self.lists_of[set_id].append(list_id)
                postings.append(list_id * len(sizes) + set_id)
        self.postings = np.array(postings, np.int64)

    def divide_skip(
        self, query_id: int, threshold: int, allowed_ids: list[int]
    ) -> tuple[np.ndarray, ...]:
        """Return ids and overlaps of allowed sets overlapping the query by at least ``threshold``."""
        list_ids = np.array(self.lists_of[query_id], np.int64)
        cumulative_weights = np.cumsum(self.weights[list_ids])
        if not len(list_ids) or cumulative_weights[-1] < threshold:
            return list_ids[:0], list_ids[:0]
        max_probe_weight = threshold / (_MU * log2(len(self.lists[list_ids[0]])) + 1)
        long_lists, short_lists = np.split(
            list_ids, [np.searchsorted(cumulative_weights, max_probe_weight)]
        )
        matches = merge_skip(
            [self.lists[list_id] for list_id in short_lists],
            self.weights[short_lists].tolist(),
            threshold - int(self.weights[long_lists].sum()),
            allowed_ids,
        )
        candidates = np.fromiter(matches, np.int64)
        probes = long_lists[:, None] * len(self.lists_of) + candidates
        nearest = self.postings.take(
            np.searchsorted(self.postings, probes), mode="clip"
        )
        overlaps = np.fromiter(matches.values(), np.int64) + self.weights[
            long_lists
        ] @ (nearest == probes)
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]
