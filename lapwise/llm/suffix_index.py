"""A suffix index built incrementally from batches, using the Bentley-Saxe logarithmic method."""

import numpy as np

from lapwise.llm.arrays import run_bounds

_SCAN_BLOCK_SIZE = 1 << 14


class SuffixIndex:
    """A collection of suffix arrays over one text, sorted by the first ``depth`` bytes of each suffix.

    Each distinct prefix of that length is stored in one of the ``levels``, as the position where it was first added. A
    new level is repeatedly merged with the previous one while that one is in the same or a smaller power-of-two size
    class. As a result there are O(log n) levels, and each suffix takes part in O(log n) merges.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._prefixes = np.ndarray(
            max(len(text) - depth + 1, 0), f"S{depth}", text, strides=(1,)
        )
        self.levels: list[np.ndarray] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return, for each one, the position at which its prefix was first added."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        bounds = run_bounds(prefixes[order])
        unique_idx = order[bounds[:-1]]
        first_positions = positions[unique_idx]
        unmatched = np.arange(len(unique_idx))
        prefixes = prefixes[unique_idx]
        for level in self.levels:
            ranks, is_match = self._merge_scan(level, prefixes)
            first_positions[unmatched[is_match]] = level[ranks[is_match]]
            unmatched = unmatched[~is_match]
            prefixes = prefixes[~is_match]
        if len(unmatched):
            self._push(first_positions[unmatched])
        result = np.empty_like(positions)
        result[order] = np.repeat(first_positions, np.diff(bounds))
        return result

    def _merge(self, level: np.ndarray, older_level: np.ndarray) -> np.ndarray:
        return np.insert(
            older_level, self._merge_scan(older_level, self._prefixes[level])[0], level
        )

    def _push(self, level: np.ndarray) -> None:
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            level = self._merge(level, self.levels.pop())
        self.levels.append(level)

    def _merge_scan(
        self, level: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan a level against sorted prefixes, returning each prefix's insertion index and match flag."""
        ranks = np.full(len(prefixes), len(level))
        is_match = np.zeros(len(prefixes), bool)
        cursor = 0
        for block_start in range(0, len(level), _SCAN_BLOCK_SIZE):
            block = self._prefixes[level[block_start : block_start + _SCAN_BLOCK_SIZE]]
            span = slice(
                cursor, cursor := np.searchsorted(prefixes, block[-1:], "right")[0]
            )
            offsets = np.searchsorted(block, prefixes[span])
            ranks[span], is_match[span] = (
                block_start + offsets,
                block[offsets] == prefixes[span],
            )
        return ranks, is_match
