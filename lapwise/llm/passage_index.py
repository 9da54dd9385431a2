"""A persistent suffix array index for incremental, batch-by-batch deduplication of a growing corpus.

A *level* is a folder with one sparse suffix array per shard. Each array holds only the suffixes that start at an anchor
(about one in sixteen), sorted bytewise and truncated to their segment: see :mod:`~lapwise.llm.segments`. Identical
windows have identical anchors, so these suffixes are enough to find every long match.

A new batch is partitioned and sorted the same way. Each shard's task then reads its part of every level and merge-scans
it against the batch, so stored data is never shuffled or sorted again. A full suffix array is built only for segments
with a candidate match, to find the exact matches. Segments that contain a new window form a new level, which is
compacted with the most recent levels until the next one is in a larger power-of-two size tier. This keeps the number
of levels logarithmic.

For a static corpus, :func:`~lapwise.llm.passage_dedup.remove_repeated_passages` gives the same result without
persisting an index.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.errors import ConfigurationError, DataCheckError
from lapwise.llm.arrays import ranges, run_bounds
from lapwise.llm.frames import (
    select_id_and_text,
    group_by_block,
    limit_arrow_batch_size,
)
from lapwise.llm.passage_dedup import (
    SPAN_SCHEMA,
    ShardingConfig,
    partition_segments,
    find_hot_anchors,
    merge_spans,
    remove_repeated_passages,
    find_repeated_spans,
    remove_spans,
)
from lapwise.llm.segments import Segmenter
from lapwise.llm.suffix_index import SuffixIndex
from lapwise.sources import files, task_files
from lapwise.sources.workspace import materialize, eager_shuffle_cleanup

# Levels are written once and persisted, so they justify stronger compression than shuffle data.
_COMPRESSION_RATIO = 3


class IndexLevel(NamedTuple):
    """Level metadata: folder name, total bytes of input text and number of shard files."""

    name: str
    size: int
    shards: int


class PassageIndex:
    """A passage index stored in a folder that executors must be able to access through Arrow. Single writer only.

    A batch is committed only when a small version file lists its level, so a failed job leaves the index unchanged.
    After compaction, this instance deletes only the obsolete levels that it wrote itself. The folder's owner may delete
    the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 50,
        sharding: ShardingConfig = ShardingConfig(),
    ):
        self.spark = spark
        self.folder = files.to_absolute_uri(spark, folder)
        self._segmenter = Segmenter(min_bytes)
        self._sharding = sharding
        self._own_folders: dict[IndexLevel, str] = {}
        self._state = {
            "version": 0,
            "min_bytes": min_bytes,
            "levels": [],
            "ids": None,
            "hot_anchors": None,
        }
        if versions := files.list_names(spark, files.join(self.folder, "versions")):
            self._state = json.loads(
                files.read_text(
                    spark, files.join(self.folder, "versions", versions[-1])
                )
            )
        if self._state["min_bytes"] != min_bytes:
            raise ConfigurationError(
                f"the index in {folder} is for passages of {self._state['min_bytes']} bytes"
            )

    @property
    def levels(self) -> list[IndexLevel]:
        """The current levels, oldest and largest first."""
        return [IndexLevel(*level) for level in self._state["levels"]]

    def add(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index a batch and return its rows as ``remove_repeated_passages`` would if run on all batches so far.

        Ids must be greater than all previous ids, except that replaying the last batch is allowed and idempotent.
        Edge cases are handled as in ``remove_repeated_passages``. Hot anchors, which are spread across shards to avoid
        skew, are detected from the first batch only.
        """
        texts = select_id_and_text(documents, id_col, text_col)
        texts_with_id = texts.dropna(subset="id")
        *id_range, size = texts_with_id.agg(
            F.min("id"),
            F.max("id"),
            F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
        ).first()
        if not size:
            return remove_repeated_passages(
                documents, self._segmenter.window, id_col, text_col
            )
        if (
            (previous_range := self._state["ids"])
            and id_range != previous_range
            and id_range[0] <= previous_range[1]
        ):
            raise DataCheckError(
                f"the batch starts at id {id_range[0]}, but the index has reached {previous_range[1]}"
            )
        hot_anchors = self._state["hot_anchors"]
        if hot_anchors is None:
            hot_anchors = find_hot_anchors(
                texts_with_id, self._segmenter, self._sharding
            ).tolist()

        retained_levels, levels_to_merge = self.levels, []
        while (
            retained_levels
            and retained_levels[-1].size.bit_length() <= size.bit_length()
        ):
            levels_to_merge.insert(0, retained_levels.pop())
            size += levels_to_merge[0].size
        total_size = size + sum(level.size for level in retained_levels)
        new_level = IndexLevel(
            uuid.uuid4().hex,
            size,
            1 << (total_size // self._sharding.shard_suffixes).bit_length(),
        )
        spans = self._write_level(
            texts_with_id,
            id_range[0],
            np.array(hot_anchors, np.int64),
            retained_levels,
            levels_to_merge,
            new_level,
        )

        state = self._state | {
            "levels": [*retained_levels, new_level],
            "ids": id_range,
            "hot_anchors": hot_anchors,
        }
        state["version"] += 1
        path = files.join(self.folder, "versions", f"{state['version']:012d}.json")
        files.publish_text(self.spark, path, json.dumps(state))
        self._state = state
        for level in self._own_folders.keys() - self.levels:
            files.remove_folder(self.spark, self._own_folders.pop(level))
        return remove_spans(texts, spans).withColumnRenamed("id", id_col)

    def _write_level(
        self,
        texts: DataFrame,
        first_id: int,
        hot_anchors: np.ndarray,
        retained_levels: Sequence[IndexLevel],
        levels_to_merge: Sequence[IndexLevel],
        new_level: IndexLevel,
    ) -> DataFrame:
        """Write the new level and return the batch's maximal spans that duplicate earlier text."""
        segmenter = self._segmenter
        sharding = self._sharding
        store = _LevelStore(
            self.folder, segmenter, hot_anchors, new_level.shards, first_id
        )

        def index_shard(packed_segments: pa.Table, shard_ids: pa.Table) -> pa.Table:
            shard = shard_ids["block"][0].as_py()
            segments = segmenter.unpack(packed_segments)
            known_duplicates = segments.compress(segments["repeated"])
            unchecked = segments.compress(~segments["repeated"])
            levels = [
                store.read(level, shard)
                for level in (*retained_levels, *levels_to_merge)
            ]
            spans, new_segments = _merge_scan(
                _SparseSuffixArray.sort(unchecked, segmenter),
                levels,
                known_duplicates,
                segmenter,
                sharding,
            )
            store.write(new_level, shard, new_segments, levels[len(retained_levels) :])
            return spans

        self._own_folders[new_level] = files.join(self.folder, new_level.name)
        files.make_folder(self.spark, self._own_folders[new_level])
        # A shard with no rows in this batch must still compact its existing levels into the new one.
        all_shards = group_by_block(
            self.spark.range(new_level.shards).toDF("block"), new_level.shards, "block"
        )
        partitioned = partition_segments(
            texts, segmenter, hot_anchors, new_level.shards
        )
        with eager_shuffle_cleanup(self.spark), limit_arrow_batch_size(self.spark):
            return materialize(
                merge_spans(
                    partitioned.cogroup(all_shards).applyInArrow(
                        index_shard, SPAN_SCHEMA
                    )
                )
            )


class _SparseSuffixArray(NamedTuple):
    """A sparse suffix array: segments sorted by the ``prefixes`` of the suffixes that start at their anchors."""

    segments: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def sort(cls, segments: np.ndarray, segmenter: Segmenter) -> Self:
        """Stable-sort segments by prefix. Runs that are already sorted only need to be merged."""
        prefixes = segmenter.anchor_texts(segments)
        order = np.argsort(prefixes, kind="stable")
        return cls(segments.take(order), prefixes[order])


class _LevelStore(NamedTuple):
    """Reads and writes level files from the tasks of a job with ``shards`` shards.

    A stored segment only needs to identify its batch, so its ``doc`` is set to that batch's ``first_id``.
    """

    folder: str
    segmenter: Segmenter
    hot_anchors: np.ndarray
    shards: int
    first_id: int

    def read(self, level: IndexLevel, shard: int) -> _SparseSuffixArray:
        """Read a shard's suffixes from earlier batches. In older levels, one file may cover several current shards."""
        with task_files.open_file(
            f"{self.folder}/{level.name}/{shard % level.shards}"
        ) as file:
            segments = self.segmenter.unpack(pa.ipc.open_stream(file).read_all())
        keys = self.segmenter.keys(
            segments, np.arange(len(segments)) * self.segmenter.width, self.hot_anchors
        )
        shard_segments = segments.compress(
            (keys % self.shards == shard) & (segments["doc"] < self.first_id)
        )
        return _SparseSuffixArray(
            shard_segments, self.segmenter.anchor_texts(shard_segments)
        )

    def write(
        self,
        level: IndexLevel,
        shard: int,
        new_segments: np.ndarray,
        levels_to_merge: Sequence[_SparseSuffixArray],
    ) -> None:
        """Merge the batch's sorted segments with ``levels_to_merge`` and write the shard file."""
        new_segments["doc"], new_segments["start"] = self.first_id, 0
        segments, _ = _SparseSuffixArray.sort(
            self.segmenter.join(
                [*(old.segments for old in levels_to_merge), new_segments]
            ),
            self.segmenter,
        )
        segments["shard"] = shard
        packed = pa.record_batch(self.segmenter.pack([segments], _COMPRESSION_RATIO))
        task_files.write_file(
            f"{self.folder}/{level.name}/{shard}",
            [packed.schema.serialize(), packed.serialize()],
        )


def _merge_scan(
    batch: _SparseSuffixArray,
    levels: Sequence[_SparseSuffixArray],
    known_duplicates: np.ndarray,
    segmenter: Segmenter,
    sharding: ShardingConfig,
) -> tuple[pa.Table, np.ndarray]:
    """Return the batch's repeated spans, including ``known_duplicates``, and its sorted segments with a new window."""
    bounds = run_bounds(batch.prefixes)
    distinct_prefixes = batch.prefixes[bounds[:-1]]
    has_match = np.diff(bounds) > 1
    stored_matches = []
    for level in levels:
        low, high = (
            np.searchsorted(level.prefixes, distinct_prefixes, side)
            for side in ("left", "right")
        )
        stored_matches.append(level.segments.take(ranges(low, high - low)))
        has_match |= high > low
    is_new = ~np.repeat(has_match, np.diff(bounds))
    candidate_indices = np.flatnonzero(~is_new)
    candidate_indices = candidate_indices[
        np.argsort(batch.segments["doc"][candidate_indices], kind="stable")
    ]

    segments = segmenter.join([*stored_matches, batch.segments.take(candidate_indices)])
    num_stored = sum(map(len, stored_matches))
    # Assign all stored segments to a single earliest document so they are not reported as duplicates of each other.
    segments["doc"][:num_stored] = np.iinfo(np.int64).min
    index = SuffixIndex(
        np.ascontiguousarray(segments["text"]).ravel(), segmenter.window
    )
    spans = find_repeated_spans(
        segments, 0, known_duplicates, index, segmenter, sharding
    )
    for first_positions in index.levels:
        segment_indices = first_positions // segmenter.width - num_stored
        is_new[candidate_indices[segment_indices[segment_indices >= 0]]] = True
    return spans, batch.segments.compress(is_new)
