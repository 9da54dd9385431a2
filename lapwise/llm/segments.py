"""Split texts into segments so that identical byte windows always fall in segments with the same key.

A window's *anchor* is its minimizer: the substring of a fixed, shorter length with the smallest hash. Adjacent windows
usually share an anchor, and a *segment* is a run of such windows, stored once. Partitioning segments by anchor
co-locates all copies of a window while shuffling about 4x the text size, compared with 50x for individual windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from lapwise.llm.arrays import lookup_positions, ranges, splitmix64, text_bytes

MIN_WINDOW_BYTES = 20
# The low bits of an anchor's hash are replaced by those of its position, so it can be recovered from the minimum.
_TAG_BITS = 8
_TAG_MASK = (1 << _TAG_BITS) - 1
# Small enough for the window hashes to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segmenter:
    """Builds and serializes segments for windows of ``window`` bytes.

    Each segment holds the zero-padded ``text`` of its ``count`` windows, the ``doc`` id and ``start`` offset of the
    first window, the offset of their ``anchor``, whether it is known to be ``repeated`` from an earlier document, and
    its destination ``shard``.
    """

    def __init__(self, window: int):
        if window < MIN_WINDOW_BYTES:
            raise ValueError(
                f"a repeated passage must have at least {MIN_WINDOW_BYTES} bytes"
            )
        self.window = window
        self._anchor_bytes = max(2 * window // 5, window - _TAG_MASK // 2)
        self._choices = window - self._anchor_bytes + 1
        self.width = window + self._choices - 1
        self.mean_windows = (self._choices + 1) / 2
        fields = [
            ("doc", np.int64),
            ("start", np.int32),
            ("count", np.uint8),
            ("anchor", np.uint8),
            ("repeated", bool),
        ]
        self.dtype = np.dtype(
            [("text", np.uint8, (self.width,)), *fields, ("shard", np.int32)]
        )

    def cut(
        self,
        batch: pa.RecordBatch,
        hot_anchors: np.ndarray,
        pass_index: int = 0,
        num_passes: int = 1,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield segments and keys for a batch of ``id`` and ``text``. Each anchor belongs to one of ``num_passes``.

        Segments are keyed by anchor. To avoid skew from common lines, each window whose anchor is in the sorted
        ``hot_anchors`` becomes its own segment, keyed by a hash of the whole window.
        """
        data, offsets = text_bytes(batch["text"])
        ids = batch["id"].to_numpy()
        ends = offsets[1:] - self.window + 1
        masks = (
            np.arange(self.width)
            < np.arange(self._choices + 1)[:, None] + self.window - 1
        ).astype(np.uint8)
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
            chunk = data[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + self.window - 1
            ]
            tagged_hashes = self._smallest_hashes(chunk)
            starts, counts = _find_runs(
                tagged_hashes >> _TAG_BITS, np.append(offsets, ends) - chunk_start
            )
            doc_idx = np.searchsorted(offsets, starts + chunk_start, "right") - 1
            anchors = splitmix64(tagged_hashes[starts] >> _TAG_BITS).view(np.int64)
            is_selected = (starts + chunk_start < ends[doc_idx]) & (
                (anchors >> 32) % num_passes == pass_index
            )
            is_hot = lookup_positions(hot_anchors, anchors) >= 0
            step = np.where(is_hot, 1, self._choices)
            segments_per_run = is_selected * -(-counts // step)
            run_idx = np.repeat(np.arange(len(starts)), segments_per_run)
            pos = starts[run_idx] + ranges(0, segments_per_run) * step[run_idx]

            segments = np.zeros(len(run_idx), self.dtype)
            segments["doc"], segments["start"] = (
                ids[doc_idx[run_idx]],
                pos + chunk_start - offsets[doc_idx[run_idx]],
            )
            segments["count"] = np.minimum(
                step[run_idx], (starts + counts)[run_idx] - pos
            )
            segments["anchor"] = (tagged_hashes[pos].view(np.int64) - pos) & _TAG_MASK
            texts = sliding_window_view(
                np.append(chunk, np.zeros(self.width, np.uint8)), self.width
            )
            segments["text"] = texts[pos] * masks[segments["count"]]
            keys = anchors[run_idx]
            hot_idx = np.flatnonzero(is_hot[run_idx])
            keys[hot_idx] = splitmix64(_hash_at(chunk, pos[hot_idx], self.window)).view(
                np.int64
            )
            yield segments, keys

    def anchors(self, segments: np.ndarray) -> np.ndarray:
        """Recompute each segment's anchor hash from its text."""
        positions = np.arange(len(segments)) * self.dtype.itemsize + segments["anchor"]
        return (
            _hash_at(segments.view(np.uint8), positions, self._anchor_bytes)
            >> _TAG_BITS
        )

    def anchor_texts(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment's anchor as a fixed-width string that compares bytewise."""
        data = segments.view(np.uint8)
        length = self._anchor_bytes
        strings = np.ndarray(
            max(len(data) - length + 1, 0), f"S{length}", data, strides=(1,)
        )
        return strings[
            np.arange(len(segments)) * self.dtype.itemsize + segments["anchor"]
        ]

    def keys(
        self, segments: np.ndarray, window_starts: np.ndarray, hot_anchors: np.ndarray
    ) -> np.ndarray:
        """Return the keys :meth:`cut` assigned to the windows at these offsets in the concatenated segment texts."""
        segment_idx, offsets = np.divmod(window_starts, self.width)
        keys = splitmix64(self.anchors(segments)).view(np.int64)[segment_idx]
        hot_idx = np.flatnonzero(lookup_positions(hot_anchors, keys) >= 0)
        positions = segment_idx[hot_idx] * self.dtype.itemsize + offsets[hot_idx]
        keys[hot_idx] = splitmix64(
            _hash_at(segments.view(np.uint8), positions, self.window)
        ).view(np.int64)
        return keys

    def join(self, parts: list[np.ndarray]) -> np.ndarray:
        """Concatenate segment arrays."""
        return np.concatenate([part.view(np.uint8) for part in parts]).view(self.dtype)

    def pack(
        self, groups: list[np.ndarray], compression_level: int = 1
    ) -> dict[str, pa.Array]:
        """Serialize each segment array to a row of compressed ``texts`` and ``places`` (the metadata fields)."""
        compress = zstandard.ZstdCompressor(level=compression_level).compress
        metadata = (
            b"".join(group[name].tobytes() for name in self.dtype.names[1:])
            for group in groups
        )
        return {
            "texts": pa.array(
                [compress(np.ascontiguousarray(group["text"])) for group in groups],
                pa.binary(),
            ),
            "places": pa.array(map(compress, metadata), pa.binary()),
        }

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Deserialize rows produced by :meth:`pack` into a single segment array."""
        decompress = zstandard.ZstdDecompressor().decompress
        groups = [np.empty(0, self.dtype)]
        for texts, metadata in zip(
            packed["texts"].to_pylist(), packed["places"].to_pylist()
        ):
            texts = np.frombuffer(decompress(texts), np.uint8).reshape(-1, self.width)
            metadata = decompress(metadata)
            group = np.empty(len(texts), self.dtype)
            group["text"] = texts
            for name in self.dtype.names[1:]:
                field_dtype, offset = self.dtype.fields[name]
                group[name] = np.frombuffer(
                    metadata,
                    field_dtype,
                    len(group),
                    (offset - self.width) * len(group),
                )
            groups.append(group)
        return self.join(groups)

    def _smallest_hashes(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's minimum tagged hash by repeatedly doubling the span of a sliding minimum."""
        words = _words(chunk).copy()
        num_positions = len(chunk) - self._anchor_bytes + 1
        tagged_hashes = _hash(
            lambda offset: words[offset : offset + num_positions], self._anchor_bytes
        )
        tagged_hashes &= ~np.uint64(_TAG_MASK)
        tagged_hashes |= np.arange(num_positions, dtype=np.uint64) & _TAG_MASK
        span = 1
        while step := min(span, self._choices - span):
            tagged_hashes = np.minimum(tagged_hashes[:-step], tagged_hashes[step:])
            span = span + step
        return tagged_hashes


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian 64-bit word starting at each byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _hash(read_words: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hash strings of ``length`` bytes, given a function that reads the word at an offset in each."""
    hashes = read_words(length - 8) * _HASH_MULTIPLIER
    for offset in range(0, length - 8, 8):
        hashes ^= hashes >> 32
        hashes += read_words(offset)
        hashes *= _HASH_MULTIPLIER
    return hashes


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return _hash(lambda offset: _words(data)[starts + offset], length)


def _find_runs(
    keys: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal keys, also splitting at any in-range ``boundaries``."""
    is_start = np.append(True, keys[1:] != keys[:-1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(keys))]] = True
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(keys))
