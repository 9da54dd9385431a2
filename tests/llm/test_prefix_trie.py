"""Tests for the prefix trie against an in-memory reference. All conversations are synthetic."""

import heapq
import random
from collections import defaultdict
from collections.abc import Iterable, Mapping
from hashlib import sha256

import pytest

from lapwise.llm import time_forward
from lapwise.llm.prefix_trie import prefix_trie
from lapwise.llm.time_forward import SpillingQueue
from tests.llm.corpus import make_df, generate_text
from tests.support import rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(
    rows: Iterable[tuple],
) -> dict[int, list[tuple[str, str]]]:
    """Map each non-null conversation ID to its (role, text) pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_reference_trie(
    conversations: Mapping[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build the trie in memory and return one row per node.

    Node IDs are assigned in insertion order, so a child always comes after its parent.
    """
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(conversations.items()):
        parent_id = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (parent_id, turn) not in node_ids:
                node_ids[parent_id, turn] = len(nodes)
                nodes.append(
                    defaultdict(
                        int, parent=parent_id, depth=depth, first=conv_id, ends=[]
                    )
                )
            else:
                nodes[node_ids[parent_id, turn]]["saved"] += len(
                    turn[1].encode().split()
                )
            parent_id = node_ids[parent_id, turn]
            nodes[parent_id]["members"] += 1
        nodes[parent_id]["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        parent_node = (
            defaultdict(int, first=None)
            if node["parent"] is None
            else nodes[node["parent"]]
        )
        stats = {
            "children": node["children"],
            "leaves": node["leaves"] or 1,
            "saved": node["saved"],
        }
        for name, value in (stats | {"children": 1}).items():
            parent_node[name] += value
        digest = sha256(",".join(node["ends"]).encode()).hexdigest()
        rows.append(
            (
                node["first"],
                node["depth"],
                parent_node["first"],
                node["members"],
                *stats.values(),
                digest,
            )
        )
    return sorted(rows)


@pytest.mark.parametrize("reachable", [True, False])
def test_spilling_queue_matches_heap_across_multiple_spills(tmp_path, reachable):
    queue = SpillingQueue(1500, f"file:{tmp_path}" if reachable else "unknown://folder")
    heap = []
    rng = random.Random(0)
    for step in range(400):
        expected = [
            heapq.heappop(heap) for _ in range(sum(item[0] == step for item in heap))
        ]
        assert sorted(queue.pop_all(step)) == expected
        for item in [
            (rng.randint(step + 1, 399), rng.random()) for _ in range(40 * (step < 300))
        ]:
            queue.push(item)
            heapq.heappush(heap, item)
    assert (
        not heap
        and queue.spills > 3
        and len(list(tmp_path.iterdir())) == queue.spills * reachable
    )


@pytest.mark.parametrize(
    ("session", "sizes"),
    [
        ("spark", {}),
        ("cluster_spark", {"shard_members": 6, "shard_levels": 3, "queue_items": 2}),
    ],
)
def test_trie_matches_reference_on_edge_cases_regardless_of_sharding(
    request, session, sizes
):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    long_text = generate_text(100_000, 1)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "assistant"]),
            rng.choice(["yes", "yes", "no\x0bthank you"]),
        )
        for conv_id in range(-20, 130)
        for turn in range(rng.randint(1, 8))
    ]
    rows += [
        (conv_id, turn, "user", "the same again")
        for conv_id in range(200, 260)
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", f"step {turn * (turn < conv_id - 200)}")
        for conv_id in (300, 310)
        for turn in range(150)
    ]
    rows += [
        (400, None, None, None),
        (400, 0, "user", long_text),
        (401, 5, "", ""),
        (401, 6, "user", long_text),
    ]
    rows += [
        (402, 5, "", None),
        (402, 6, "user", f"{long_text}."),
        (None, 0, "user", "yes"),
    ]
    rows += [
        (403, 0, "user", "yes"),
        (403, 0, "user", "yes"),
        (403, 0, "assistant", "yes"),
        (404, 0, "use", "ryes"),
    ]
    conv_ids_df = make_df(
        spark, [(-99,), (7,), (1000,), (1000,), (None,)], "conv_id long"
    )
    trie_df = prefix_trie(
        make_df(spark, rows, TURN_SCHEMA).selectExpr("*", "1 AS depth", "2 AS ends"),
        conv_ids_df,
        **sizes,
    )
    assert rows_of(trie_df) == build_reference_trie(
        group_turns_by_conversation(rows) | {-99: [], 1000: []}
    )


def test_shard_roots_exceeding_task_limit_are_split_into_bounded_shards(
    spark, monkeypatch
):
    original_cut = time_forward._cut_along_strands
    shard_sizes = []
    rng = random.Random(2)

    def record_shard_sizes(tree, shard_nodes):
        sharded_df = original_cut(tree, shard_nodes)
        shard_sizes.append(
            [size for (size,) in rows_of(sharded_df.groupBy("shard").count(), "count")]
        )
        return sharded_df

    monkeypatch.setattr(time_forward, "_cut_along_strands", record_shard_sizes)
    # Build a deep chain that conversations branch off in ID order, plus a wide subtree of short conversations.
    rows = [
        (conv_id, turn, "user", "go on" if turn < 3 * conv_id else "stop")
        for conv_id in range(60)
        for turn in range(3 * conv_id + 1)
    ]
    rows += [
        (conv_id, turn, "user", rng.choice(["yes", "no"]))
        for conv_id in range(100, 300)
        for turn in range(7)
    ]
    trie_df = prefix_trie(
        make_df(spark, rows, TURN_SCHEMA),
        shard_members=2,
        shard_levels=50,
        task_roots=12,
    )
    assert rows_of(trie_df) == build_reference_trie(group_turns_by_conversation(rows))
    assert (
        2 <= len(shard_sizes) <= 3
        and sum(shard_sizes[0]) > 200
        and max(map(max, shard_sizes)) == 12
    )


def test_empty_input_returns_no_rows_and_empty_conversations_return_only_root(spark):
    empty_df = make_df(spark, [], TURN_SCHEMA)
    assert prefix_trie(empty_df).collect() == []
    root = (2, 0, None, 2, 0, 1, 0, sha256(b"2,10").hexdigest())
    assert rows_of(
        prefix_trie(empty_df, make_df(spark, [(10,), (2,)], "conv_id long"))
    ) == [root]
