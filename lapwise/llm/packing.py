"""Pack tokenized pieces into as few training sequences as possible.

A full-length piece gets its own sequence. The rest are hash-partitioned into pools large enough to provide a good fit
for nearly every piece. Each pool is solved by several :class:`~lapwise.llm.bin_breeding.Island` tasks that receive only
the lengths. The islands use a ring topology: after each epoch, a shuffle migrates each one's best packing to the next.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.errors import DataCheckError
from lapwise.llm.arrays import flatten_binary_array, run_bounds, start_offsets
from lapwise.llm.bin_breeding import Island
from lapwise.llm.frames import (
    group_by_block,
    in_groups,
    limit_arrow_batch_size,
    unique_column_name,
)
from lapwise.sources.workspace import materialize

_POPULATION_SCHEMA = "pool long, island long, lengths binary, packings binary"
_ISLANDS_PER_TASK = 4


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. With any settings, a pool uses no more sequences than best-fit decreasing would."""

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 5
    epochs: int = 3
    generations: int = 20
    seed: int = 0


def pack(
    pieces_df: DataFrame,
    capacity: int,
    length_col: str = "length",
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laying out each sequence contiguously from 0.

    No sequence exceeds ``capacity``. Sequence ids are unique but not consecutive. Each row is a separate piece,
    including duplicates. Pieces with a null or non-positive length get nulls, and a piece longer than ``capacity``
    raises an error. Existing columns with these two names are replaced and all others are preserved. Pieces of equal
    length are interchangeable and are placed in arbitrary order. Empty input produces empty output.
    """
    key_col = unique_column_name(pieces_df, "key")
    length = F.col(length_col)
    # The keys are materialized once and only read afterwards, so task retries cannot change them.
    keyed_df = pieces_df.drop("sequence_id", "offset").withColumn(
        key_col, F.monotonically_increasing_id()
    )
    # This write is usually the action that triggers tokenization.
    with limit_arrow_batch_size(pieces_df.sparkSession):
        materialized_df = materialize(keyed_df)
    needs_packing = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    num_packable, max_length = materialized_df.agg(
        F.count_if(needs_packing), F.max(length)
    ).first()
    if (max_length or 0) > capacity:
        raise DataCheckError(
            f"a piece of length {max_length} does not fit a sequence of {capacity}"
        )
    packable_df = materialized_df.filter(needs_packing)
    assignments_df = _assign_to_sequences(
        packable_df.select(F.col(key_col).alias("key"), length.alias("length")),
        num_packable,
        capacity,
        evolution,
    )
    standalone_cols = {"sequence_id": F.col(key_col), "offset": F.lit(0).cast("long")}
    standalone_df = materialized_df.filter(~needs_packing).withColumns(
        {name: F.when(length > 0, standalone_cols[name]) for name in standalone_cols}
    )
    return standalone_df.unionByName(
        packable_df.join(assignments_df.withColumnRenamed("key", key_col), key_col)
    ).drop(key_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the ``offsets`` of its pieces."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = (
        packed_df.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_parts)
    )
    return sequences_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_to_sequences(
    pieces_df: DataFrame, num_pieces: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    num_pools = num_pieces // evolution.pool_pieces + 1
    num_tasks = -(-num_pools * evolution.islands // _ISLANDS_PER_TASK)
    pieces_df = pieces_df.withColumn(
        "pool", F.pmod(F.xxhash64("key"), F.lit(num_pools))
    )

    def run_epoch(populations_df: DataFrame, epoch: int) -> DataFrame:
        island_groups = in_groups(populations_df, num_tasks, "pool", "island")
        return island_groups.applyInArrow(
            lambda island_table: _evolve_island(
                island_table, epoch, capacity, evolution
            ),
            _POPULATION_SCHEMA,
        )

    populations_df = group_by_block(pieces_df, num_pools, "pool").applyInArrow(
        lambda pool: _init_islands(pool, evolution), _POPULATION_SCHEMA
    )
    for epoch in range(max(evolution.epochs, 1)):
        populations_df = run_epoch(populations_df, epoch)
    return materialize(
        pieces_df.withColumnRenamed("pool", "its_pool")
        .groupBy("its_pool")
        .cogroup(populations_df.groupBy("pool"))
        .applyInArrow(_apply_best_packing, "key long, sequence_id long, offset long")
    )


def _init_islands(pool: pa.Table, evolution: EvolutionConfig) -> pa.Table:
    """Initialize each island of a pool with the piece lengths, sorted by key, and an empty population."""
    lengths = pool.sort_by("key")["length"].to_numpy()
    return _serialize_packings(
        pool["pool"][0].as_py(),
        lengths,
        [(island_id, []) for island_id in range(evolution.islands)],
    )


def _evolve_island(
    island_table: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    """Run one epoch on an island, retaining its population and copying its best packing to the next island."""
    pool_id = island_table["pool"][0].as_py()
    island_id = island_table["island"][0].as_py()
    lengths, population = _deserialize_packings(island_table)
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, pool_id, island_id, epoch]),
    )
    population = population or island.found(evolution.population)
    fittest = island.evolve(population, evolution.population, evolution.generations)
    return _serialize_packings(
        pool_id,
        lengths,
        [(island_id, fittest), ((island_id + 1) % evolution.islands, fittest[:1])],
    )


def _apply_best_packing(pool: pa.Table, bred: pa.Table) -> pa.Table:
    """Apply the best packing across all islands. Each sequence's id is the key of its first piece."""
    lengths, population = _deserialize_packings(bred)
    best_packing = min(population, key=np.max)
    order = np.argsort(best_packing, kind="stable")
    keys = np.sort(pool["key"].to_numpy())[order]
    bounds = run_bounds(best_packing[order])
    first_indices = np.repeat(bounds[:-1], np.diff(bounds))
    offsets = start_offsets(lengths[order])
    return pa.table(
        {
            "key": keys,
            "sequence_id": keys[first_indices],
            "offset": offsets - offsets[first_indices],
        }
    )


def _serialize_packings(
    pool: int, lengths: np.ndarray, island_packings: list[tuple[int, list[np.ndarray]]]
) -> pa.Table:
    common_fields = {"pool": pool, "lengths": lengths.astype(np.int32).tobytes()}
    return pa.Table.from_pylist(
        [
            common_fields
            | {"island": island_id, "packings": np.array(packings, np.int32).tobytes()}
            for island_id, packings in island_packings
        ]
    )


def _deserialize_packings(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the piece lengths and the packings. Packings are sorted so their order is independent of the shuffle."""
    lengths = flatten_binary_array(table["lengths"][:1], np.int32)
    return lengths, list(
        flatten_binary_array(table.sort_by("packings")["packings"], np.int32).reshape(
            -1, len(lengths)
        )
    )
