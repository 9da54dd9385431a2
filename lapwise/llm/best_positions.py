"""Top-k search of a shard's posting lists with the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

Scoring a document marks its position in every list as seen. A list's *best position* is the end of its fully seen
prefix, which is often well beyond the last position read sequentially. The sum of the impacts at the best positions is
an upper bound on any unseen document's score. The scan resumes just after them, so no position is visited twice.
"""

from typing import NamedTuple

import numpy as np

from lapwise.llm.arrays import lookup_positions, ranges, start_offsets

_LOOKUP_BATCH_SIZE = 1 << 20


class TopKResult(NamedTuple):
    """A shard's top document indices (``places``) and ``scores``, best first, and the count of documents ``scored``."""

    places: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Posting lists sorted by descending impact, with random access to any document's position in any list.

    Input postings must be grouped by list, with lengths given by ``sizes``, and sorted within each list by the
    shard-local document index (``places``).
    """

    def __init__(self, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        key_prefixes = np.repeat(np.arange(len(sizes)), sizes) << 32
        order = np.argsort(key_prefixes - impacts, kind="stable")
        self._starts = start_offsets(sizes)
        self._sizes = sizes
        self._places = places[order]
        self._impacts = impacts[order]
        self._keys = key_prefixes + places
        self._positions = np.empty_like(order)
        self._positions[order] = np.arange(len(order))

    def top(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        first_step: int = 16,
        floor: int = 1,
    ) -> TopKResult:
        """Return the top ``k`` documents by weighted sum of impacts over the given lists, scoring at least ``floor``.

        Ties are broken by document index. The search terminates early only once the threshold is strictly below the
        ``k``-th score or ``floor``, since an unseen document with an equal score could win the tie. The step size
        doubles on each iteration to keep the vectorised batches large.
        """
        doc_indices = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        seen_buffer = bytearray(len(self._places) + 1)
        is_seen = np.frombuffer(seen_buffer, bool)
        cursors, ends, step = (
            self._starts[list_ids],
            self._starts[list_ids] + self._sizes[list_ids],
            first_step,
        )
        list_ids, weights, cursors, ends = (
            values[cursors < ends] for values in (list_ids, weights, cursors, ends)
        )
        threshold = weights @ self._impacts[cursors]
        min_score = floor
        while len(list_ids) and threshold >= min_score:
            scan_positions = ranges(cursors, np.minimum(ends - cursors, step))
            new_docs = np.unique(self._places[scan_positions[~is_seen[scan_positions]]])
            batches = np.array_split(
                new_docs, len(new_docs) * len(list_ids) // _LOOKUP_BATCH_SIZE + 1
            )
            doc_indices = np.append(doc_indices, new_docs)
            scores = np.concatenate(
                [
                    scores,
                    *(
                        self._score(batch, list_ids, weights, is_seen)
                        for batch in batches
                    ),
                ]
            )
            top_k = np.lexsort((doc_indices, -scores))[:k]
            doc_indices = doc_indices[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(new_docs)
            step = 2 * step

            cursors = np.array(
                [seen_buffer.find(0, position) for position in cursors.tolist()]
            )
            # Drop exhausted lists: they contain no unseen documents, so they need no further lookups either.
            list_ids, weights, cursors, ends = (
                values[cursors < ends] for values in (list_ids, weights, cursors, ends)
            )
            threshold = weights @ self._impacts[cursors - 1]
            min_score = max(floor, scores[-1]) if len(scores) == k else floor
        return TopKResult(
            doc_indices[scores >= floor], scores[scores >= floor], num_scored
        )

    def _score(
        self,
        places: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        is_seen: np.ndarray,
    ) -> np.ndarray:
        posting_indices = lookup_positions(
            self._keys, (list_ids[:, None] << 32) + places
        )
        is_found = posting_indices >= 0
        positions = self._positions[posting_indices[is_found]]
        is_seen[positions] = True
        impacts = np.zeros(posting_indices.shape, np.int64)
        impacts[is_found] = self._impacts[positions]
        return weights @ impacts
