"""No-random-access (NRA) top-k search (Fagin, Lotem and Naor) over one shard's posting lists."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.words import concat_ranges

_INITIAL_READ_DEPTH = 16


class TopKResult(NamedTuple):
    docs: np.ndarray
    scores: np.ndarray
    postings_read: int


@dataclass(frozen=True)
class PostingLists:
    """Posting lists in CSR layout, each sorted by descending impact.

    List i spans `offsets[i]` to `offsets[i + 1]` in `docs` and `impacts`. Documents are numbered
    from 0. `floors` holds the minimum impact each document can have in any list.
    """

    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    floors: np.ndarray

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, count: int, bar: int = 1
    ) -> TopKResult:
        """Return the top `count` documents with a weighted score of at least `bar`, unordered.

        Lists are read sequentially, and the read depth doubles each round. A document's lower
        bound is its accumulated score. Its upper bound adds the next impact of every list in which
        it has not been seen yet. It is pruned once `count` others are guaranteed to outrank it,
        with ties going to the lower document number. The search stops when the bounds of all
        remaining candidates have converged.
        """
        cursors = self.offsets[list_ids]
        ends = self.offsets[list_ids + 1]
        lower = np.zeros(len(self.floors), np.int64)
        is_candidate = np.ones(len(self.floors), bool)
        candidates = np.flatnonzero(is_candidate)
        seen_docs = seen_lists = np.zeros(0, np.int64)
        read_depth = _INITIAL_READ_DEPTH
        while True:
            next_impacts = np.where(
                cursors < ends, self.impacts.take(cursors, mode="clip"), 0
            )
            next_impacts = np.where(
                next_impacts >= self.floors[candidates].min(), next_impacts * weights, 0
            )
            upper = lower + next_impacts.sum()
            np.subtract.at(upper, seen_docs, next_impacts[seen_lists])
            is_candidate[candidates] = keep_mask = _top_k_candidate_mask(
                lower[candidates], upper[candidates], count, bar
            )
            candidates = candidates[keep_mask]
            if (lower[candidates] == upper[candidates]).all():
                return TopKResult(
                    candidates,
                    lower[candidates],
                    int((cursors - self.offsets[list_ids]).sum()),
                )

            is_candidate_posting = is_candidate[seen_docs]
            seen_docs = seen_docs[is_candidate_posting]
            seen_lists = seen_lists[is_candidate_posting]
            is_active_list = (next_impacts > 0) & (
                np.bincount(seen_lists, minlength=len(list_ids)) < len(candidates)
            )
            lengths = np.minimum(ends - cursors, read_depth) * is_active_list
            positions = concat_ranges(cursors, lengths)
            list_indices = np.repeat(np.arange(len(list_ids)), lengths)
            docs = self.docs[positions]
            np.add.at(lower, docs, self.impacts[positions] * weights[list_indices])
            seen_docs = np.append(seen_docs, docs)
            seen_lists = np.append(seen_lists, list_indices)
            cursors = cursors + lengths
            read_depth = 2 * read_depth


def _top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, count: int, bar: int
) -> np.ndarray:
    """Flag the documents that can still reach the top `count`. Input must be in tie-break order."""
    if len(lower) <= count:
        return upper >= bar
    kth_score = np.partition(lower, -count)[-count]
    kth_index = np.flatnonzero(lower == kth_score)[
        count - np.count_nonzero(lower > kth_score) - 1
    ]
    return upper >= np.maximum(kth_score + (np.arange(len(lower)) > kth_index), bar)
