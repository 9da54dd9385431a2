"""Compute subtree totals of a very large tree using time-forward processing (Chiang et al., 1995).

Spark sorts the nodes by descending depth, spilling to disk if needed. A task then scans them in a single pass. Each
node pops its children's totals from a priority queue, adds its own values, and pushes the sum with its parent's key as
the priority. Only the queue is held in memory, and it spills when full.
"""

import heapq
import pickle
import uuid
from collections.abc import Iterator, Sequence
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.scaling import running
from lapwise.scaling.joins import join_summary
from lapwise.sources import task_files
from lapwise.sources.workspace import materialize, create_scratch_folder

_ITEMS_PER_CHUNK = 1024


class SpillingQueue:
    """A priority queue of tuples that spills a sorted run to ``folder`` whenever it buffers ``capacity`` items.

    Only one chunk per run is in memory. If the folder is unreachable, runs stay in memory as serialized bytes.
    """

    def __init__(self, capacity: int, folder: str):
        self.spills = 0
        self._capacity, self._folder = capacity, folder
        self._fresh: list[tuple] = []
        self._heads: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, item: tuple) -> None:
        """Add an item, whose first element is its priority."""
        heapq.heappush(self._fresh, item)
        if len(self._fresh) >= self._capacity:
            run, self._fresh, self.spills = (
                self._spill(sorted(self._fresh)),
                [],
                self.spills + 1,
            )
            heapq.heappush(self._heads, (next(run), self.spills, run))

    def pop_all(self, priority: object) -> Iterator[tuple]:
        """Remove and yield all items with ``priority``. No queued item may have a smaller priority value."""
        while self._fresh and self._fresh[0][0] == priority:
            yield heapq.heappop(self._fresh)
        while self._heads and self._heads[0][0][0] == priority:
            item, run_id, run = heapq.heappop(self._heads)
            if next_item := next(run, None):
                heapq.heappush(self._heads, (next_item, run_id, run))
            yield item

    def _spill(self, items: list[tuple]) -> Iterator[tuple]:
        chunks = [
            pickle.dumps(items[i : i + _ITEMS_PER_CHUNK])
            for i in range(0, len(items), _ITEMS_PER_CHUNK)
        ]
        if task_files.is_reachable(self._folder):
            path = f"{self._folder}/run-{uuid.uuid4().hex}"
            task_files.write_file(path, chunks)
            chunks = self._read_run(path, list(map(len, chunks)))
        return (item for chunk in chunks for item in pickle.loads(chunk))

    @staticmethod
    def _read_run(path: str, sizes: list[int]) -> Iterator[bytes]:
        with task_files.open_file(path) as run_file:
            yield from map(run_file.read, sizes)


def node_key(depth: Column, *name: Column) -> Column:
    """Build a node key from the long columns ``name``. Keys sort by descending depth, so children precede parents."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(part), 16, "0")
                for part in (F.bitwise_not(depth.cast("long")), *name)
            )
        )
    )


def subtree_totals(
    nodes: DataFrame, value_cols: Sequence[str], queue_items: int, task_roots: int
) -> DataFrame:
    """Replace the long columns ``value_cols`` with their sums over each node's subtree, and add a ``children`` count.

    Each row has the :func:`node_key` of its ``node`` and its ``parent`` (null for the root). The tree is partitioned
    into connected shards: ``shard`` and ``parent_shard`` are the roots of the node's shard and its parent's shard, and
    ``exits`` is 1 if the node has children in other shards, else 0. The tree is also decomposed into paths, and
    ``strand`` identifies the path containing each shard root that has children.

    A first pass within each shard resolves every node with no exit in its subtree. A cross-shard pass then covers only
    the roots of shards with exits, and a final pass propagates child shard totals to the exits and their ancestors.

    If there are more than ``task_roots`` such roots, they are processed recursively as a tree sharded along the paths.
    Each recursion resolves the lowest paths, so the recursion is shallow if every node has few paths above it.
    """
    if task_roots < 2:
        raise ValueError("a task must be able to take two shard roots")
    folder = create_scratch_folder(nodes.sparkSession)
    extra_cols = [f"extra_{name}" for name in value_cols]

    def propagate(
        df: DataFrame, names: Sequence[str], parent_col: str, *partition_cols: str
    ) -> DataFrame:
        partitioned = (
            df.repartition(*partition_cols) if partition_cols else df.repartition(1)
        )
        ordered = partitioned.sortWithinPartitions(*partition_cols, "node")
        is_root = F.col("node") == F.col("shard") if partition_cols else F.lit(False)
        routed = ordered.withColumn("addressee", F.when(~is_root, F.col(parent_col)))
        result = routed.mapInArrow(
            lambda batches: _propagate_totals(batches, names, queue_items, folder),
            routed.schema,
        )
        return result.drop("addressee")

    def join_child_totals(
        df: DataFrame, children: DataFrame, parent_col: str
    ) -> DataFrame:
        """Aggregate child totals before joining, so even a node with a billion children matches only one row."""
        sums = (F.sum(name).alias(extra) for name, extra in zip(value_cols, extra_cols))
        child_totals = children.groupBy(F.col(parent_col).alias("node")).agg(
            F.count("*").alias("arrivals"), *sums
        )
        return df.join(child_totals, "node", "left").fillna(
            0, ["arrivals", *extra_cols]
        )

    updates = {
        name: F.col(name) + F.col(extra) for name, extra in zip(value_cols, extra_cols)
    }
    initial = nodes.withColumn("senders", F.lit(0).cast("long"))
    local = materialize(
        propagate(initial, [*value_cols, "exits"], "parent", "shard").withColumn(
            "children", F.col("senders")
        )
    )
    resolved = local.filter("exits = 0")
    pending = local.filter("exits > 0")
    is_root = F.col("node") == F.col("shard")

    shard_tree = join_child_totals(
        pending.filter(is_root), resolved.filter(is_root), "parent_shard"
    ).withColumns(updates)
    if pending.filter(is_root).count() <= task_roots:
        summed = propagate(shard_tree, value_cols, "parent_shard")
    else:
        roots = materialize(
            shard_tree.select(
                "node", F.col("parent_shard").alias("parent"), "strand", *value_cols
            )
        )
        totals = subtree_totals(
            _cut_along_strands(roots, task_roots), value_cols, queue_items, task_roots
        )
        summed = materialize(
            totals.select("node", *value_cols).join(
                pending.select("node", "parent"), "node"
            )
        )
    root_sums = summed.select("parent", *value_cols).unionByName(
        resolved.filter(is_root).select("parent", *value_cols)
    )
    completed = propagate(
        join_child_totals(pending, root_sums, "parent"), extra_cols, "parent", "shard"
    )
    completed = completed.withColumns(
        updates | {"children": F.col("children") + F.col("arrivals")}
    )
    return resolved.unionByName(completed.select(*local.columns)).drop(
        "senders", "exits"
    )


def _cut_along_strands(tree: DataFrame, shard_nodes: int) -> DataFrame:
    """Add ``shard``, ``parent_shard`` and ``exits``. A shard is up to ``shard_nodes`` consecutive nodes on one path."""
    numbered = running.add_row_number(tree, ["strand"], ["node"], "number")
    shard_window = Window.partitionBy("strand", F.ceil(F.col("number") / shard_nodes))
    sharded = materialize(
        numbered.withColumn("shard", F.max("node").over(shard_window)).drop("number")
    )
    exits = sharded.filter("node = shard").select(
        F.col("parent").alias("node"), F.lit(1).cast("long").alias("exits")
    )
    joined = join_summary(
        sharded,
        sharded.selectExpr("node AS parent", "shard AS parent_shard"),
        "parent",
        "left",
    )
    return joined.join(exits.distinct(), "node", "left").fillna(0, "exits")


def _propagate_totals(
    batches: Iterator[pa.RecordBatch],
    names: Sequence[str],
    queue_items: int,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Add incoming child totals to each node's values, and record the number received in ``senders``."""
    queue = SpillingQueue(queue_items, folder)
    for batch in filter(len, batches):
        results = []
        columns = (batch[name].to_pylist() for name in ("node", "addressee", *names))
        for node, parent, *totals in zip(*columns):
            num_children = 0
            for _, child_totals in queue.pop_all(node):
                totals = list(map(add, totals, child_totals))
                num_children = num_children + 1
            if parent is not None:
                queue.push((parent, totals))
            results.append((num_children, *totals))
        for name, column in zip(("senders", *names), zip(*results)):
            field_idx = batch.schema.get_field_index(name)
            batch = batch.set_column(
                field_idx, batch.schema.field(field_idx), pa.array(column, pa.int64())
            )
        yield batch
