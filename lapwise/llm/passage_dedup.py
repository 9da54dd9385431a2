"""Exact substring deduplication with suffix arrays: remove long passages that occur in an earlier document.

The corpus suffixes are partitioned into shards as :mod:`~lapwise.llm.segments`, so that suffixes with a long common
prefix are co-located. Each shard inserts its suffixes in batches, in document order, into a
:class:`~lapwise.llm.suffix_index.SuffixIndex`: each batch is sorted, matched against the existing levels, and then
added as a new level. Hashes are used only for partitioning; every match is verified by byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lapwise.llm.arrays import (
    to_binary_array,
    ranges,
    run_bounds,
    iter_run_slices,
    slice_by_size,
    text_bytes,
    chunk_text_batches,
)
from lapwise.llm.frames import shuffle_to_blocks, select_id_and_text
from lapwise.llm.segments import Segmenter
from lapwise.llm.suffix_index import SuffixIndex
from lapwise.sources.workspace import keeps_only_result, materialize

SPAN_SCHEMA = "id long, start long, end long"
_DEDUPED_TEXT_SCHEMA = (
    "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)
_SEGMENT_BATCH_SIZE = 250_000
_CHUNK_BYTES = 4 << 20
# Split even small shards into this many batches, so they are indexed the same way as large ones.
_MIN_BATCHES = 8
# Hot anchors only affect partitioning, so sampling one in this many documents is enough to detect them.
_HOT_SAMPLE_RATE = 64
# An anchor is hot if its segments would fill this fraction of a shard.
_HOT_SHARE = 0.25
_MAX_HOT_ANCHORS = 1_000_000


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and batching settings. None of them affects the result.

    A shard uses about 25 bytes of memory per suffix. Shards are processed in ``passes`` over the texts. A single pass
    would shuffle about 2.4 times the input bytes at once; multiple passes split that volume between them.
    """

    shard_suffixes: int = 4_000_000
    batch_suffixes: int = 131_072
    passes: int = 2


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries; repeats within a single
    document are preserved. Each output row has the id, ``n_bytes``, the maximal ``removed`` spans as ``start`` and
    ``end`` UTF-8 byte offsets, and the ``kept`` bytes. ``kept`` is binary because a span may split a character.

    Null texts are treated as empty. Rows with a null id are excluded from matching and keep their full text. Each id
    must identify a single text: duplicate rows do not match each other and get the same result. Texts of any length
    are searched in full, other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    spans_df = repeated_spans(texts.dropna(subset="id"), min_bytes, sharding)
    return remove_spans(texts, spans_df).withColumnRenamed("id", id_col)


@keeps_only_result
def repeated_spans(
    texts: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the sorted, maximal ``removed`` spans for each ``id`` whose ``text`` repeats part of an earlier text."""
    segmenter = Segmenter(min_bytes)
    num_suffixes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = num_suffixes // (sharding.shard_suffixes * sharding.passes) + 1
    hot_anchors = find_hot_anchors(texts, segmenter, sharding)

    def run_pass(pass_index: int) -> DataFrame:
        shard_groups = partition_segments(
            texts, segmenter, hot_anchors, num_shards, pass_index, sharding.passes
        )
        return materialize(
            shard_groups.applyInArrow(
                lambda shard: _find_shard_repeats(
                    segmenter.unpack(shard), segmenter, sharding
                ),
                SPAN_SCHEMA,
            )
        )

    return merge_spans(
        reduce(DataFrame.unionByName, map(run_pass, range(sharding.passes)))
    )


def partition_segments(
    texts: DataFrame,
    segmenter: Segmenter,
    hot_anchors: np.ndarray,
    num_shards: int,
    pass_index: int = 0,
    turns: int = 1,
) -> GroupedData:
    """Return the packed segments for pass ``pass_index`` out of ``turns`` passes, grouped by shard."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in segmenter.cut(batch, hot_anchors, pass_index, turns)
        )
        for segments, keys in _buffer_segments(chunks, segmenter):
            yield _pack_segments(
                _assign_shards(segments, keys, num_shards), segmenter, stride
            )

    # The combiner's shard assignment depends on neighbouring segments, so task retries need the same input order.
    sorted_df = texts.sortWithinPartitions("id")
    return shuffle_to_blocks(
        lambda stride: sorted_df.mapInArrow(
            partial(partition_batches, stride=stride),
            "block long, texts binary, places binary",
        ),
        lambda coarse_block, stride: _pack_segments(
            segmenter.unpack(coarse_block), segmenter, stride
        ),
        num_shards,
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each ``id`` and collect them into the sorted array ``removed``."""
    merged_df = (
        spans_df.repartition("id")
        .sortWithinPartitions("id", "start")
        .mapInArrow(_merge_sorted_spans, SPAN_SCHEMA)
    )
    return merged_df.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def remove_spans(texts: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return each text's size, its spans from :func:`merge_spans` and the bytes left after removing them."""
    joined_df = texts.join(spans_df, "id", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return joined_df.mapInArrow(_remove_spans_from_batches, _DEDUPED_TEXT_SCHEMA)


def find_repeated_spans(
    segments: np.ndarray,
    first: int,
    known_duplicates: np.ndarray,
    index: SuffixIndex,
    segmenter: Segmenter,
    sharding: ShardingConfig,
) -> pa.Table:
    """Insert ``segments[first:]``, which must be sorted by document, into an index over the text of all segments.

    Returns the spans of the inserted windows that occur in an earlier document, plus the spans of ``known_duplicates``.
    """
    doc_ids = segments["doc"].copy()
    window_counts = segments["count"][first:].astype(np.int64)
    repeated_positions = [np.empty(0, np.int64)]
    for batch in slice_by_size(
        window_counts,
        min(sharding.batch_suffixes, window_counts.sum() // _MIN_BATCHES + 1),
    ):
        positions = ranges(
            (first + np.arange(batch.start, batch.stop)) * segmenter.width,
            window_counts[batch],
        )
        earliest_doc_ids = doc_ids[index.add(positions) // segmenter.width]
        repeated_positions.append(
            positions[earliest_doc_ids < doc_ids[positions // segmenter.width]]
        )

    positions = np.concatenate(repeated_positions)
    bounds = run_bounds(positions - np.arange(len(positions)))
    segment_indices, offsets = np.divmod(positions[bounds[:-1]], segmenter.width)
    starts = np.append(
        known_duplicates["start"], segments["start"][segment_indices] + offsets
    )
    ends = (
        starts
        + np.append(known_duplicates["count"], np.diff(bounds))
        + segmenter.window
        - 1
    )
    return pa.table(
        {
            "id": np.append(known_duplicates["doc"], doc_ids[segment_indices]),
            "start": starts,
            "end": ends,
        }
    )


def find_hot_anchors(
    texts: DataFrame, segmenter: Segmenter, sharding: ShardingConfig
) -> np.ndarray:
    """Return the sorted anchors that are frequent enough to cause shard skew."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch({"anchor": keys})
                for _, keys in segmenter.cut(batch, np.empty(0, np.int64))
            )

    sample_df = texts.filter(F.pmod(F.xxhash64("id"), F.lit(_HOT_SAMPLE_RATE)) == 0)
    min_count = (
        _HOT_SHARE * sharding.shard_suffixes / segmenter.mean_windows / _HOT_SAMPLE_RATE
    )
    hot_anchors_df = (
        sample_df.mapInArrow(extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
        .filter(F.col("count") >= min_count)
    )
    return np.sort(
        hot_anchors_df.orderBy(F.desc("count"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _buffer_segments(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]], segmenter: Segmenter
) -> Iterator[tuple]:
    """Buffer segments and keys until each shard's payload is large enough to compress well."""
    segments, keys, num_buffered = [], [], 0
    for chunk_segments, chunk_keys in chunks:
        segments.append(chunk_segments)
        keys.append(chunk_keys)
        if (num_buffered := num_buffered + len(chunk_keys)) >= _SEGMENT_BATCH_SIZE:
            yield segmenter.join(segments), np.concatenate(keys)
            segments, keys, num_buffered = [], [], 0
    if num_buffered:
        yield segmenter.join(segments), np.concatenate(keys)


def _assign_shards(
    segments: np.ndarray, keys: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign each segment to a shard.

    This also acts as a map-side combiner. A duplicate of a segment from an earlier document needs no indexing, so its
    text is cleared and it can go to any shard. Even a passage that occurs in a third of all documents is therefore
    sent to its shard only once per buffered batch.
    """
    duplicate_indices = _find_duplicate_segments(segments, keys)
    segments["repeated"][duplicate_indices], segments["text"][duplicate_indices] = (
        True,
        0,
    )
    segments["shard"] = (
        np.where(segments["repeated"], keys ^ segments["doc"], keys) % num_shards
    )
    return segments


def _pack_segments(
    segments: np.ndarray, segmenter: Segmenter, stride: int
) -> pa.RecordBatch:
    """Pack segments into one row per ``stride`` shards, preserving their order so their positions compress best."""
    block_ids = segments["shard"] // stride
    order = np.argsort(
        (block_ids - block_ids.min()).astype(np.min_scalar_type(np.ptp(block_ids))),
        kind="stable",
    )
    groups = [order[run] for run in iter_run_slices(block_ids[order])]
    packed_columns = segmenter.pack([segments.take(group) for group in groups])
    return pa.record_batch(
        {"block": [int(block_ids[group[0]]) for group in groups], **packed_columns}
    )


def _find_duplicate_segments(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return indices of segments in later documents that duplicate one in the earliest document with the same key."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    doc_ids = segments["doc"][order]
    group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    is_later = doc_ids > np.minimum.reduceat(doc_ids, bounds[:-1])[group_ids]
    earliest_indices = np.minimum.reduceat(
        np.where(is_later, len(order), order), bounds[:-1]
    )
    candidates = segments.take(order[is_later])
    originals = segments.take(earliest_indices[group_ids[is_later]])
    return order[is_later][
        (candidates["count"] == originals["count"])
        & (candidates["text"] == originals["text"]).all(axis=1)
    ]


def _find_shard_repeats(
    segments: np.ndarray, segmenter: Segmenter, sharding: ShardingConfig
) -> pa.Table:
    """Return the spans of a shard's windows that also occur in an earlier document."""
    known_duplicates = segments.take(np.flatnonzero(segments["repeated"]))
    candidates = segments.take(_find_candidate_segments(segments, segmenter))
    index = SuffixIndex(
        np.ascontiguousarray(candidates["text"]).ravel(), segmenter.window
    )
    return find_repeated_spans(
        candidates, 0, known_duplicates, index, segmenter, sharding
    )


def _find_candidate_segments(segments: np.ndarray, segmenter: Segmenter) -> np.ndarray:
    """Return the indices of segments that could have a match, sorted by document.

    A segment qualifies only if it is not already flagged as repeated and its anchor occurs in multiple documents.
    """
    unflagged_indices = np.flatnonzero(~segments["repeated"])
    anchors = segmenter.anchors(segments)[unflagged_indices]
    order = np.argsort(anchors)
    bounds = run_bounds(anchors[order])
    doc_ids = segments["doc"][unflagged_indices[order]]
    is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    candidate_positions = np.flatnonzero(np.repeat(is_shared, np.diff(bounds)))
    return unflagged_indices[
        order[candidate_positions[np.argsort(doc_ids[candidate_positions])]]
    ]


def _merge_sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans. Each batch's last span is carried over, as the next batch may extend it."""
    pending_span = np.empty((3, 0), np.int64)
    for batch in batches:
        ids, starts, ends = np.hstack(
            [pending_span, [column.to_numpy() for column in batch.columns]]
        )
        # Offset each document into a disjoint range so a single running maximum works across all documents.
        doc_offsets = np.cumsum(np.append(0, ids[1:] != ids[:-1])) << 32
        group_starts = np.flatnonzero(
            np.append(
                True,
                (starts + doc_offsets)[1:]
                > np.maximum.accumulate(ends + doc_offsets)[:-1],
            )
        )
        merged = np.stack(
            [
                ids[group_starts],
                starts[group_starts],
                np.maximum.reduceat(ends, group_starts),
            ]
        )
        pending_span = merged[:, -1:]
        yield pa.record_batch(list(merged[:, :-1]), names=["id", "start", "end"])
    yield pa.record_batch(list(pending_span), names=["id", "start", "end"])


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        data, offsets = text_bytes(chunk["text"])
        sizes, spans = np.diff(offsets), chunk["removed"].flatten()
        row_indices = np.repeat(
            np.arange(len(chunk)), chunk["removed"].value_lengths().to_numpy()
        )
        starts, ends = (
            np.minimum(spans.field(name).to_numpy(), sizes[row_indices])
            + offsets[row_indices]
            for name in ("start", "end")
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        deduped_bytes = to_binary_array(
            data[keep_mask],
            sizes
            - np.bincount(row_indices, ends - starts, len(chunk)).astype(np.int64),
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_bytes": sizes,
                "removed": chunk["removed"],
                "kept": deduped_bytes,
            }
        )
