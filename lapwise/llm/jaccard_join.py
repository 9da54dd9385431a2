"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

Let ``A`` have a row for each distinct shingle set and a column for each shingle. Then ``A @ A.T`` holds all pairwise
overlaps. Most of that product is pruned using bounds derived from the set sizes:

1. Shuffle ``A`` into column blocks and count each column. Drop single-entry columns, which contribute to no overlap.
2. Shuffle the rest into row blocks. A row of ``n`` shingles needs ``threshold * n`` shared shingles to have any link,
   and must share one of its rarest ``(1 - threshold) * n + 1``, its *prefix*, with each row that it links to.
3. Assign the remaining rows to blocks, co-locating similar rows. Multiply two blocks only over the rows that share a
   prefix column with a row of compatible size in the other block.

A large group of near-duplicates would still require multiplying all its blocks pairwise. To avoid this, rows with a
high-frequency prefix column are first compared with one leader, and those that link to it form a cluster (``clan``).
Step 3 then skips pairs within a cluster, which are already connected. Copies that are edited too heavily to link are
pruned by a positional filter: too few shingles follow their common prefix columns to link to a row of that size.

Boilerplate does not create hot keys: the most frequent columns are counted up front and partitioned by row, and they
are the last to enter a prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lapwise.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    lookup_positions,
    ranges,
    start_offsets,
    chunk_text_batches,
)
from lapwise.llm.frames import (
    shuffle_to_blocks,
    select_id_and_text,
    group_by_block,
    in_groups,
    limit_arrow_batch_size,
    anti_join_ids,
)
from lapwise.llm.incidence import (
    TILE_SCHEMA,
    MatrixEntries,
    is_first,
    overlap_counts,
    read_tiles,
)
from lapwise.llm.links import LINK_SCHEMA, build_link_table, find_link_components
from lapwise.llm.shingles import fingerprints, shingle_sets
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import keeps_only_result, materialize

_PROFILE_SCHEMA = "id long, row long, spare_row long, size long, gram long, uses long"
_CANDIDATE_SCHEMA = "row long, id long, size long, copies long, anchor long, grams binary, prefix array<long>"
_CHUNK_BYTES = 4 << 20
# A chunk reports shingles found in at least this many of its rows. Rarer ones add too little to make a column hot.
_LOCAL_FREQUENCY_THRESHOLD = 4
_MAX_HOT_COLUMNS = 500_000
_UNBOUNDED_SIZE = 2**63 - 1


@dataclass(frozen=True)
class BlockSizes:
    """Average data sizes per task. These settings do not affect the result."""

    transposed_entries: int = 1_500_000
    multiplied_entries: int = 262_144
    multiplied_rows: int = 1024
    hot_column_rows: int = 10_000


@keeps_only_result
def similar_documents(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: BlockSizes = BlockSizes(),
    count_links: bool = False,
) -> DataFrame:
    """Link all documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``n_shingles`` and ``component_id``, the smallest id in its connected component.
    The threshold is compared as an exact fraction. Shingles are identified by 64-bit hashes, and shingle sets by
    128-bit hashes. ``count_links`` adds ``n_links``, the number of links to other documents, at a cost that is
    quadratic in the size of a near-duplicate group.

    A text that is null or has no words has no shingles and no links. Duplicate rows count once, and an id with
    different texts gets a row for each. Rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(documents, id_col, text_col).dropna(subset="id")
    with limit_arrow_batch_size(texts.sparkSession):
        profile = materialize(
            texts.mapInArrow(
                lambda batches: _profile_documents(batches, words), _PROFILE_SCHEMA
            )
        )
    keyed_docs, colliding_keys = _assign_row_keys(profile.dropna(subset="id"))
    rows = materialize(
        keyed_docs.filter("size > 0")
        .groupBy("row")
        .agg(
            F.min("id").alias("id"),
            F.min("size").alias("size"),
            F.count("*").alias("copies"),
        )
    )
    n_blocks = (rows.agg(F.sum("size")).first()[0] or 0) // sizes.transposed_entries + 1
    shared_entries = _find_shared_entries(
        _build_column_blocks(
            texts, words, colliding_keys, *_find_hot_columns(profile, sizes), n_blocks
        ),
        n_blocks,
    )
    with limit_arrow_batch_size(texts.sparkSession):
        candidates = materialize(
            _find_candidate_rows(shared_entries, rows, min_jaccard, n_blocks)
        )
    clusters = (
        None if count_links else _cluster_by_leader(candidates, min_jaccard, sizes)
    )
    links = _multiply_blocks(candidates, clusters, min_jaccard, sizes)
    components = rows.join(
        find_link_components(links.unionByName(clusters) if clusters else links),
        "id",
        "left",
    ).select(
        "row",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return join_summary(keyed_docs, components, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        *[F.coalesce("n_links", F.lit(0)).alias("n_links")] * count_links,
    )


def drop_similar_documents(
    documents: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`similar_documents` component, preserving all columns.

    Documents with no words or a null id belong to no component and are kept. Identical rows are deduplicated.
    """
    components = similar_documents(documents, id_col=id_col, **options)
    deduplicated = anti_join_ids(
        documents, components.filter(F.col(id_col) != F.col("component_id")), id_col
    )
    # A full-row distinct is expensive, and unnecessary if every input row has its own component row.
    return (
        deduplicated
        if documents.count() == components.count()
        else deduplicated.distinct()
    )


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    """Bucket counts on a log scale that fits in one byte. Only a count of 1 maps to 0."""
    return np.ceil(4 * np.log2(counts)).astype(np.uint8)


def _profile_documents(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Yield two record types in one scan: each document's ``row`` and ``size``, and frequent shingles' ``uses``."""
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        grams, sizes = shingle_sets(chunk["text"], words)
        row_keys, fallback_keys = fingerprints(grams, sizes)
        grams, counts = np.unique(
            grams[np.repeat(is_first(row_keys), sizes)], return_counts=True
        )
        documents = pa.table(
            {
                "id": chunk["id"],
                "row": row_keys,
                "spare_row": fallback_keys,
                "size": sizes,
            }
        )
        frequent_grams = pa.table({"gram": grams, "uses": counts}).filter(
            counts >= _LOCAL_FREQUENCY_THRESHOLD
        )
        yield from pa.concat_tables(
            [documents, frequent_grams], promote_options="default"
        ).to_batches()


def _assign_row_keys(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return each document's ``row`` key, which is half of its shingle set's hash, and the sorted colliding keys.

    Sets whose keys collide fall back to the other half. About 27,000 collisions are expected in a trillion documents.
    """
    hashed = materialize(documents.select("id", "row", "spare_row", "size").distinct())
    collision_flags = hashed.groupBy("row").agg(
        (F.min("spare_row") < F.max("spare_row")).alias("is_ambiguous")
    )
    colliding_keys = np.sort(
        collision_flags.filter("is_ambiguous").toArrow()["row"].to_numpy()
    )
    row_key = F.when(
        F.col("row").isin(colliding_keys.tolist()), F.col("spare_row")
    ).otherwise(F.col("row"))
    return hashed.select("id", row_key.alias("row"), "size"), colliding_keys


def _find_hot_columns(
    profile: DataFrame, sizes: BlockSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot shingles, sorted by hash, and their frequency classes with a trailing 0 for all other shingles."""
    totals = (
        profile.dropna(subset="gram").groupBy("gram").agg(F.sum("uses").alias("uses"))
    )
    ranked = totals.filter(F.col("uses") >= sizes.hot_column_rows).orderBy(
        F.desc("uses"), "gram"
    )
    hot_columns = ranked.limit(_MAX_HOT_COLUMNS).toArrow().sort_by("gram")
    return hot_columns["gram"].to_numpy(), _frequency_class(
        np.append(hot_columns["uses"].to_numpy(), 1)
    )


def _build_column_blocks(
    texts: DataFrame,
    words: int,
    colliding_keys: np.ndarray,
    hot_grams: np.ndarray,
    hot_frequencies: np.ndarray,
    n_blocks: int,
) -> GroupedData:
    """Group the matrix tiles by column block. Hot columns have precomputed frequencies and are partitioned by row."""

    def to_tiles(entries: MatrixEntries, stride: int) -> pa.RecordBatch:
        return entries.tiles(
            np.where(entries.frequencies > 0, entries.rows, entries.grams),
            n_blocks,
            stride,
        )

    def generate_tiles(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            grams, sizes = shingle_sets(chunk["text"], words)
            row_keys, fallback_keys = fingerprints(grams, sizes)
            row_keys = np.where(
                lookup_positions(colliding_keys, row_keys) < 0, row_keys, fallback_keys
            )
            entries = MatrixEntries(
                np.repeat(row_keys, sizes),
                grams,
                hot_frequencies[lookup_positions(hot_grams, grams)],
            )
            yield to_tiles(entries.take(np.repeat(is_first(row_keys), sizes)), stride)

    return shuffle_to_blocks(
        lambda stride: texts.mapInArrow(
            partial(generate_tiles, stride=stride), TILE_SCHEMA
        ),
        lambda coarse_tiles, stride: to_tiles(
            read_tiles(coarse_tiles, each_row_once=True), stride
        ),
        n_blocks,
    )


def _find_shared_entries(column_blocks: GroupedData, n_blocks: int) -> GroupedData:
    """Step 1: drop single-entry columns, attach frequencies to the remaining entries, and group tiles by row block."""

    def count_frequencies(tiles: pa.Table, stride: int) -> pa.Table:
        entries = read_tiles(tiles, each_row_once=True)
        _, column_indices, counts = np.unique(
            entries.grams, return_inverse=True, return_counts=True
        )
        frequencies = np.where(
            entries.frequencies > 0,
            entries.frequencies,
            _frequency_class(counts)[column_indices],
        )
        return pa.table(
            tile_by_row(
                entries._replace(frequencies=frequencies).take(frequencies > 0), stride
            )
        )

    def tile_by_row(entries: MatrixEntries, stride: int) -> pa.RecordBatch:
        return entries.tiles(entries.rows, n_blocks, stride)

    return shuffle_to_blocks(
        lambda stride: column_blocks.applyInArrow(
            lambda tiles: count_frequencies(tiles, stride), TILE_SCHEMA
        ),
        lambda coarse_tiles, stride: tile_by_row(read_tiles(coarse_tiles), stride),
        n_blocks,
    )


def _find_candidate_rows(
    shared_entries: GroupedData, rows: DataFrame, min_jaccard: Fraction, n_blocks: int
) -> DataFrame:
    """Step 2: return the rows that may have a link, with their shared ``grams`` and their ``prefix``."""

    def build_candidates(tiles: pa.Table, row_metadata: pa.Table) -> pa.Table:
        entries = read_tiles(tiles)
        row_metadata = row_metadata.sort_by("row").select(
            ["row", "id", "size", "copies"]
        )
        row_indices = np.searchsorted(row_metadata["row"].to_numpy(), entries.rows)
        n_shared = np.bincount(row_indices, minlength=len(row_metadata))
        min_overlap = -(
            -row_metadata["size"].to_numpy()
            * min_jaccard.numerator
            // min_jaccard.denominator
        )
        is_candidate = n_shared >= min_overlap
        entries = entries.take(is_candidate[row_indices])
        grams = entries.grams[
            np.lexsort((entries.grams, entries.frequencies, entries.rows))
        ]
        # Unshared shingles are the rarest, so they already occupy the start of the prefix.
        lengths = n_shared[is_candidate]
        prefix_lengths = (n_shared - min_overlap + 1)[is_candidate]
        starts = start_offsets(lengths)
        return (
            row_metadata.filter(is_candidate)
            .append_column("anchor", pa.array(np.minimum.reduceat(grams, starts)))
            .append_column("grams", to_binary_array(grams, lengths))
            .append_column(
                "prefix",
                to_list_array(grams[ranges(starts, prefix_lengths)], prefix_lengths),
            )
        )

    rows_by_block = group_by_block(
        rows.withColumn("block", F.pmod("row", F.lit(n_blocks))), n_blocks, "block"
    )
    return shared_entries.cogroup(rows_by_block).applyInArrow(
        build_candidates, _CANDIDATE_SCHEMA
    )


def _block_fraction(sizes: BlockSizes) -> Column:
    return F.greatest(
        F.col("size") / sizes.multiplied_entries, F.lit(1 / sizes.multiplied_rows)
    )


def _cluster_by_leader(
    candidates: DataFrame, min_jaccard: Fraction, sizes: BlockSizes
) -> DataFrame | None:
    """Return a link for each row that matches its leader (``peer``), or None if no prefix column overflows a block.

    Among the rows sharing such a column, the leader has the fewest unshared shingles, making it the likely original.
    """
    rows = candidates.withColumn("weight", _block_fraction(sizes))
    min_overlap = F.ceil(
        F.col("size") * min_jaccard.numerator / min_jaccard.denominator
    )
    sort_key = F.struct(
        (F.col("size") - min_overlap - F.size("prefix")).alias("own"), "id", "row"
    ).alias("merit")
    postings = rows.select("row", "weight", sort_key, F.explode("prefix").alias("gram"))
    column_stats = postings.groupBy("gram").agg(
        F.sum("weight").alias("load"), F.min("merit").alias("best")
    )
    skewed_columns = materialize(column_stats.filter("load > 1").drop("load"))
    if skewed_columns.isEmpty():
        return None
    assignments = (
        join_summary(postings, skewed_columns, "gram")
        .groupBy("row", "weight")
        .agg(F.min("best").row.alias("leader"))
    )
    followers = materialize(assignments)
    partition_counts = materialize(
        followers.groupBy("leader").agg(F.ceil(F.sum("weight")).alias("parts"))
    )
    salted_followers = join_summary(followers, partition_counts, "leader").selectExpr(
        "row", "leader", "pmod(row, parts) part", "1 block"
    )
    replicated_leaders = partition_counts.selectExpr(
        "leader row", "leader", "explode(sequence(0L, parts - 1)) part", "0 block"
    )
    operands = salted_followers.union(replicated_leaders).join(
        candidates.drop("anchor", "prefix"), "row"
    )

    def link_to_leader(part: pa.Table) -> pa.Table:
        leader_ids, linked_ids = part["id"].to_numpy()[
            _find_linked_pairs(part, 0, 1, min_jaccard)
        ]
        return pa.table(
            {"id": linked_ids, "links": np.zeros_like(linked_ids), "peer": leader_ids}
        )

    n_tasks = partition_counts.agg(F.sum("parts")).first()[0]
    return materialize(
        in_groups(operands, n_tasks, "leader", "part").applyInArrow(
            link_to_leader, LINK_SCHEMA
        )
    )


def _multiply_blocks(
    candidates: DataFrame,
    clusters: DataFrame | None,
    min_jaccard: Fraction,
    sizes: BlockSizes,
) -> DataFrame:
    """Step 3: find links by multiplying blocks, keyed on the min hash (``anchor``) that similar rows usually share."""
    weight = _block_fraction(sizes)
    n_blocks = int(candidates.agg(F.sum(weight)).first()[0] or 0) + 1
    # Salt each anchor, however large, into partitions of half a block.
    partition_counts = candidates.groupBy("anchor").agg(
        F.ceil(2 * F.sum(weight)).alias("parts")
    )
    block_id = F.pmod(
        F.xxhash64("anchor", F.pmod("row", "parts")), F.lit(n_blocks)
    ).alias("block")
    anchor_rows = join_summary(
        candidates.select("row", "id", "size", "anchor", "prefix"),
        partition_counts,
        "anchor",
    )
    postings = _build_prefix_postings(
        materialize(anchor_rows.select("row", "id", "size", "prefix", block_id)),
        clusters,
        min_jaccard,
    )
    # Rows in a column's largest cluster only need to probe the rows outside that cluster.
    probe_flags = F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("in_clan"))))
    target_groups = postings.withColumn("in_clan", probe_flags).groupBy(
        "gram", "in_clan", F.col("block").alias("other")
    )
    target_stats = target_groups.agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("reach").alias("farthest"),
        F.count("*").alias("holders"),
    )
    block_pair_rows = (
        join_summary(postings, target_stats, ["gram", "in_clan"])
        .filter(
            (F.col("block") != F.col("other"))
            | (F.col("holders") > 1)
            | F.col("in_clan")
        )
        .filter(
            _meets_threshold(F.col("largest"), F.col("size"), min_jaccard)
            & _meets_threshold(F.col("size"), F.col("smallest"), min_jaccard)
        )
        .filter(
            (F.col("smallest") <= F.col("reach")) & (F.col("size") <= F.col("farthest"))
        )
        .select(
            "row",
            "block",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .distinct()
    )
    operands = block_pair_rows.join(
        candidates.select("row", "id", "size", "copies", "grams"), "row"
    )
    return in_groups(operands, n_blocks, "low", "high").applyInArrow(
        lambda rows: _link_rows(rows, min_jaccard), LINK_SCHEMA
    )


def _reach(position: Column, min_jaccard: Fraction) -> Column:
    """Return the maximum size of a matching row, given the prefix position of the first column the two rows share.

    Only that column and later ones can overlap, and a link requires an overlap of at least
    ``min_jaccard / (1 + min_jaccard)`` times the sum of both sizes.
    """

    def int_divide(dividend: Column, divisor: int) -> Column:
        return F.call_function("div", dividend, F.lit(divisor))

    min_overlap = int_divide(
        F.col("size") * min_jaccard.numerator + min_jaccard.denominator - 1,
        min_jaccard.denominator,
    )
    max_overlap = min_overlap + F.size("prefix") - 1 - position
    return int_divide(
        max_overlap * (min_jaccard.numerator + min_jaccard.denominator),
        min_jaccard.numerator,
    ) - F.col("size")


def _build_prefix_postings(
    rows: DataFrame, clusters: DataFrame | None, min_jaccard: Fraction
) -> DataFrame:
    """Explode prefixes into one posting per ``gram``, keeping those where the gram's smallest row fits ``reach``.

    ``in_clan`` indicates whether the row belongs to the largest cluster for that column.
    """
    clustered_rows = (
        rows
        if clusters is None
        else rows.join(
            clusters.groupBy("id").agg(F.min("peer").alias("clan")), "id", "left"
        )
    )
    max_match_sizes = F.transform(
        "prefix",
        lambda gram, position: (
            _reach(position, min_jaccard) if min_jaccard else F.lit(_UNBOUNDED_SIZE)
        ),
    )
    entries = F.inline(
        F.arrays_zip(F.col("prefix").alias("gram"), max_match_sizes.alias("reach"))
    )
    postings = clustered_rows.select("*", entries).drop("id", "prefix")
    min_sizes = postings.groupBy("gram").agg(F.min("size").alias("least"))
    postings = materialize(
        join_summary(postings, min_sizes, "gram").filter("least <= reach").drop("least")
    )
    if clusters is None:
        return postings.withColumn("in_clan", F.lit(False))
    cluster_counts = postings.dropna(subset="clan").groupBy("gram", "clan").count()
    largest_clusters = materialize(
        cluster_counts.groupBy("gram").agg(
            F.max(F.struct("count", "clan")).clan.alias("largest")
        )
    )
    in_cluster = F.coalesce(F.col("clan") == F.col("largest"), F.lit(False))
    return (
        join_summary(postings, largest_clusters, "gram", "left")
        .withColumn("in_clan", in_cluster)
        .drop("clan", "largest")
    )


def _meets_threshold(
    part: Column | np.ndarray, total: Column | np.ndarray, min_jaccard: Fraction
) -> Column | np.ndarray:
    return part * min_jaccard.denominator >= total * min_jaccard.numerator


def _link_rows(rows: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Build the link table for a pair of blocks, or for a block paired with itself."""
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    pairs = _find_linked_pairs(
        rows, rows["low"][0].as_py(), rows["high"][0].as_py(), min_jaccard
    )
    return build_link_table(
        ids,
        np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()], len(ids)),
        ids[pairs],
    )


def _find_linked_pairs(
    rows: pa.Table, low: int, high: int, min_jaccard: Fraction
) -> np.ndarray:
    """Return the index pairs of rows in blocks ``low`` and ``high`` that meet the threshold. Each pair appears once."""
    sizes = rows["size"].to_numpy()
    block_ids = rows["block"].to_numpy()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    lengths = pc.binary_length(rows["grams"]).to_numpy() // 8
    column_indices = np.unique(
        flatten_binary_array(rows["grams"], np.int64), return_inverse=True
    )[1]
    starts = start_offsets(lengths)
    overlap = overlap_counts(
        *(
            (column_indices[ranges(starts[side], lengths[side])], lengths[side])
            for side in (left, right)
        )
    )
    union = sizes[left, None] + sizes[right] - overlap
    i, j = np.nonzero(_meets_threshold(overlap, union, min_jaccard))
    pairs = np.stack([left[i], right[j]])
    return pairs[:, (low != high) | (pairs[0] < pairs[1])]
