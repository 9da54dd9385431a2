"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree-structured training batches.

Each node is keyed by a 128-bit hash of the turns leading to it. The key is the XOR of one hash per turn and depth, so
it can be computed in chunks even for a very long conversation. The trie is then partitioned into shards of bounded
size, and :mod:`~lapwise.llm.time_forward` aggregates subtree totals bottom-up within and across shards.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.arrays import text_bytes
from lapwise.llm.time_forward import node_key, subtree_totals
from lapwise.llm.words import word_start_mask
from lapwise.scaling import running
from lapwise.scaling.groups import transform_by_group_size, get_max_group_rows
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import keeps_only_result, materialize

_HASH_LANES = ("low", "high")
_PREVIEW_CHARACTERS = 32
_MIN_SHARD_MEMBERS = 16


@keeps_only_result
def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_members: int = 4096,
    shard_levels: int = 4096,
    queue_items: int = 200_000,
    task_roots: int = 200_000,
) -> DataFrame:
    """Return one row per distinct conversation prefix, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node's members are the conversations that start with its prefix. The root, at ``depth`` 0, contains all of them,
    including any in ``conversations`` that have no turns. ``conv_id`` is the node's smallest member id, which is unique
    within its depth, and ``parent_conv_id`` is the parent's. ``n_convs`` and ``n_children`` count its members and
    children, and ``n_leaves`` counts the leaves of its subtree. ``saved_tokens`` is the number of words in that subtree
    that need not be reprocessed for additional members. ``ends_sha256`` hashes the ids of the members that end at the
    node, sorted ascending and comma-separated.

    A shard has at most ``shard_levels`` levels and ``shard_members`` conversations, or one task's share of them if that
    is smaller. A node with more members gets its own shard. Queues spill to the shared folder above ``queue_items``.
    When aggregating across shards, a group has at most ``task_roots`` shard roots. These limits never affect the result.

    Null roles and texts are treated as empty, and texts are compared in full regardless of length. Null turn numbers
    sort first. Ties are broken by role, the text's first 32 characters and then a digest, so a duplicate row counts as
    a repeated turn. Rows with a null ``conv_id`` are dropped and other columns are ignored. With no conversations, the
    result is empty and has no root.
    """
    paths = _build_paths(turns, conversations)
    convs_per_partition = paths.filter("depth = 0").count() // int(
        turns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    nodes = materialize(
        _build_nodes(
            paths,
            min(shard_members, max(convs_per_partition, _MIN_SHARD_MEMBERS)),
            shard_levels,
        )
    )
    parents = nodes.selectExpr(
        "node AS parent", "shard AS parent_shard", "conv_id AS parent_conv_id"
    )
    nodes_with_parents = join_summary(nodes, parents, "parent", "left")
    totals = subtree_totals(
        nodes_with_parents, ["n_leaves", "saved_tokens"], queue_items, task_roots
    )
    return totals.join(
        _digest_ending_ids(paths.filter("ends").select("node", "conv_id")),
        "node",
        "left",
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs"),
        F.col("children").alias("n_children"),
        *("n_leaves", "saved_tokens"),
        F.coalesce("digest", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """Return non-null ``conv_id``, ``role`` and ``text`` with a 1-based ``depth`` and a last-turn flag ``ends``.

    Also adds the word count ``words`` and a ``digest`` of role and text. The text is shuffled only if it is selected.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", role, text
    ).dropna(subset="conv_id")
    enriched = valid_turns.withColumns(
        {
            "opening": F.substring("text", 1, _PREVIEW_CHARACTERS),
            "digest": F.unhex(
                F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
            ),
            "words": F.arrow_udf(_count_words, "long")("text"),
        }
    )
    count = running.count()
    order_cols = ["turn", "role", "opening", "digest"]
    with_counts = running.add_window_aggregates(
        enriched, ["conv_id"], order_cols, {"before": count}, {"turns": count}
    )
    depth = F.col("before") + 1
    position_cols = depth.alias("depth"), (depth == F.col("turns")).alias("ends")
    return with_counts.select(
        "conv_id", "role", "text", "words", "digest", *position_cols
    )


def _count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = text_bytes(texts)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return pa.array(
        np.diff(
            np.searchsorted(
                np.flatnonzero(word_start_mask(is_word_byte, offsets)), offsets
            )
        )
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and ``node`` on its path."""
    depth = F.col("depth")
    lane_hashes = (
        F.xxhash64(F.lit(lane), depth, "digest").alias(lane) for lane in _HASH_LANES
    )
    hashed_turns = materialize(
        number_turns(turns).select("conv_id", "depth", "ends", "words", *lane_hashes)
    )
    with_prefix_hashes = running.add_window_aggregates(
        hashed_turns,
        ["conv_id"],
        ["depth"],
        {f"{lane}_before": _xor_fold(lane) for lane in _HASH_LANES},
    )
    parent_hashes = [F.col(f"{lane}_before") for lane in _HASH_LANES]
    node = node_key(
        depth,
        *(
            parent_hash.bitwiseXOR(F.col(lane))
            for parent_hash, lane in zip(parent_hashes, _HASH_LANES)
        ),
    )
    parent = node_key(depth - 1, *parent_hashes)
    path_rows = with_prefix_hashes.select(
        "conv_id", "depth", "ends", "words", node.alias("node"), parent.alias("parent")
    )

    members = hashed_turns.filter(depth == 1).select(
        "conv_id", F.lit(False).alias("ends")
    )
    if conversations is not None:
        explicit_members = conversations.select(
            F.col("conv_id").cast("long"), F.lit(True).alias("ends")
        ).dropna()
        members = (
            members.unionByName(explicit_members)
            .groupBy("conv_id")
            .agg(F.bool_and("ends").alias("ends"))
        )
    zero = F.lit(0).cast("long")
    root_rows = members.withColumns(
        {
            "depth": zero,
            "words": zero,
            "node": node_key(zero, *[zero] * len(_HASH_LANES)),
        }
    )
    return materialize(path_rows.unionByName(root_rows, allowMissingColumns=True))


def _xor_fold(lane: str) -> running.MergeableAggregate:
    def combine(acc: Column, value: Column) -> Column:
        return F.coalesce(acc.bitwiseXOR(value), value)

    return running.MergeableAggregate(F.col(lane), F.bit_xor, combine, of_nothing=0)


def _build_nodes(paths: DataFrame, shard_members: int, shard_levels: int) -> DataFrame:
    """Compute per-node metrics and assign each node to a shard.

    Member counts never increase along a path. A shard therefore starts at the first node with at most ``shard_members``
    members and at every multiple of ``shard_levels``, and all its members derive the same boundaries.

    A node's ``strand``, its chain in a randomized path decomposition, is that of the member with the smallest hash. A
    child inherits it with probability equal to its share of the members, so the expected number of strands above any
    node is logarithmic, regardless of the trie's shape.
    """
    hot_nodes = paths.groupBy("node").count().filter(F.col("count") > shard_members)
    flagged_paths = join_summary(
        paths,
        materialize(hot_nodes.select("node", F.lit(True).alias("crowded"))),
        "node",
        "left",
    )
    shard_window = Window.partitionBy(
        "conv_id", "crowded", F.floor(F.col("depth") / shard_levels)
    ).orderBy("depth")
    shard = F.when(F.col("crowded"), F.col("node")).otherwise(
        F.first("node").over(shard_window)
    )
    member_count = F.count("*")
    is_leaf = F.bool_and("ends")
    is_shard_boundary = (member_count > shard_members) | (
        (F.col("depth") + 1) % shard_levels == 0
    )
    return (
        flagged_paths.withColumn("shard", shard)
        .groupBy("node", "parent", "depth", "shard")
        .agg(
            F.min("conv_id").alias("conv_id"),
            member_count.alias("n_convs"),
            is_leaf.cast("long").alias("n_leaves"),
            ((member_count - 1) * F.max("words")).alias("saved_tokens"),
            (is_shard_boundary & ~is_leaf).cast("long").alias("exits"),
            F.when(
                (F.col("node") == F.col("shard")) & ~is_leaf,
                F.min(F.xxhash64("conv_id")),
            ).alias("strand"),
        )
    )


def _digest_ending_ids(terminal_rows: DataFrame) -> DataFrame:
    """Hash each node's sorted ids. Hashing is sequential, so large groups are chunked and then streamed in order."""
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"])
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            digest = sha256()
            for chunk_index, (_, ids) in enumerate(chunks):
                digest.update(b"," * (chunk_index > 0) + ids.as_py().encode())
            yield pa.record_batch({"node": [node], "digest": [digest.hexdigest()]})

    def hash_large_groups(groups: DataFrame) -> DataFrame:
        chunk_id = F.floor(
            F.col("number") / get_max_group_rows(terminal_rows.sparkSession)
        ).alias("piece")
        numbered = running.add_row_number(groups, ["node"], ["conv_id"], "number")
        chunks = numbered.groupBy("node", chunk_id).agg(joined_ids.alias("ids"))
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
        return sorted_chunks.mapInArrow(hash_chunks, "node binary, digest string")

    def hash_small_groups(groups: DataFrame) -> DataFrame:
        return groups.groupBy("node").agg(F.sha2(joined_ids, 256).alias("digest"))

    return transform_by_group_size(
        terminal_rows, ["node"], ordinary=hash_small_groups, crowded=hash_large_groups
    )
