"""Exact top-k BM25 search, using integer arithmetic so that scores and ties do not depend on summation order.

The inverted index is partitioned by document. Each task indexes the texts it reads into shards of bounded size, so
texts and postings are never shuffled, and a term that occurs in every document causes no skew. Term weights come from
counts over all shards. Queries run in blocks, each shard is searched with :mod:`~lapwise.llm.best_positions`, and only
its top ``k`` documents per query are merged.

Shards are searched in waves of increasing size. A query's current ``k``-th score is the threshold for the next wave,
whose shards stop scanning below it and return no lower scores. The amount of data merged therefore grows
logarithmically with the number of shards, and the result remains exact.
"""

import json
import math
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.errors import MissingInputError
from lapwise.llm.arrays import (
    to_binary_array,
    to_list_array,
    ranges,
    run_bounds,
    iter_run_slices,
    start_offsets,
    text_sizes,
)
from lapwise.llm.best_positions import ImpactLists
from lapwise.llm.frames import select_id_and_text, limit_arrow_batch_size
from lapwise.llm.words import tokenize_words
from lapwise.scaling.joins import join_summary
from lapwise.sources import files
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import materialize

# Each term has `holders` consecutive postings: a document's position in `ids` (`places`) and term frequency (`counts`).
_SHARD_SCHEMA = (
    "ids array<long>, lengths array<long>, terms array<binary>, holders array<int>, places binary, counts binary, "
    "lot long"
)
# A checksum of a shard's ids assigns it to a bucket (`lot`), which determines its wave.
_NUM_SHARD_BUCKETS = 1 << 32
_WAVE_GROWTH = 8
# Spark reads a whole row group at once, and by default Parquet only checks its size after a hundred shards.
_ROW_GROUP_PER_SHARD = {
    f"parquet.page.size.row.check.{bound}": "1" for bound in ("min", "max")
}
_ROW_GROUP_PER_SHARD["parquet.block.size"] = str(1 << 20)
_PLACE, _COUNT = np.uint16, np.uint32
_MERGED_AT_ONCE = 4096
_TOTALS_FILE = "_totals.json"
# The (score, id) threshold for a query that has fewer than k results so far.
_MATCH_ANY_THRESHOLD = 1, np.iinfo(np.int64).max


class Index(NamedTuple):
    """A sharded inverted index. ``documents`` counts documents with any terms, and ``length`` is their total length."""

    shards: DataFrame
    n_shards: int
    documents: int
    length: int


class Bm25(NamedTuple):
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def damping(
        self, lengths: np.ndarray, n_documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization term for the impact denominator, in thousandths."""
        relative_lengths = [
            self.b_percent * length * n_documents // max(total_length, 1)
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


def build_index(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 16 << 20,
) -> Index:
    """Build a reusable index of the full texts. A task holds at most ``shard_bytes`` of text plus one document.

    Texts are tokenized with :func:`~lapwise.llm.words.tokenize_words`. Null or empty texts have no terms, are excluded
    from the statistics and never match. Rows with a null id are dropped. Duplicate rows are indexed separately and may
    each be returned. Other columns are ignored, and empty input produces an empty index.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches, shard_bytes), itemgetter(0)
        ):
            yield _build_shard(
                pa.Table.from_batches([batch for _, batch in shard_batches])
            )
            pa.default_memory_pool().release_unused()

    texts = select_id_and_text(documents, id_col, text_col).dropna(subset="id")
    with limit_arrow_batch_size(documents.sparkSession):
        shards = materialize(
            texts.mapInArrow(build_shards, _SHARD_SCHEMA), **_ROW_GROUP_PER_SHARD
        )
    lengths = shards.select(F.posexplode("lengths").alias("place", "length"))
    totals = lengths.agg(
        F.count_if(F.col("place") == 0),
        F.count_if(F.col("length") > 0),
        F.sum("length"),
    )
    return Index(shards, *totals.fillna(0).first())


def save_index(index: Index, folder: str) -> None:
    """Save an index to a new folder. The totals are written last, so a partially written index cannot be loaded."""
    index.shards.write.options(**_ROW_GROUP_PER_SHARD).parquet(str(folder))
    totals = {name: getattr(index, name) for name in Index._fields[1:]}
    files.publish_text(
        index.shards.sparkSession, files.join(folder, _TOTALS_FILE), json.dumps(totals)
    )


def load_index(spark: SparkSession, folder: str, *more_folders: str) -> Index:
    """Load saved indexes as a single index without reading any shards. Duplicate folders are loaded once.

    Shards store counts rather than scores, so a growing corpus can be indexed incrementally. The combined batches rank
    documents exactly as a single index of the whole corpus would.
    """
    folders = sorted(
        {files.to_absolute_uri(spark, name) for name in (folder, *more_folders)}
    )
    totals = []
    for name in folders:
        if not files.exists(spark, path := files.join(name, _TOTALS_FILE)):
            raise MissingInputError(f"no complete index has been saved in {name}")
        totals.append(json.loads(files.read_text(spark, path)))
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(*folders)
    return Index(
        shards,
        *(
            sum(folder_totals[name] for folder_totals in totals)
            for name in Index._fields[1:]
        ),
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "item_id",
    text_col: str = "text",
    scoring: Bm25 = Bm25(),
    block_terms: int = 250_000,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: query id, 1-based ``rank``, ``doc_id`` and ``score``.

    A document's score is the sum over all query terms, including repeats, of the term's weight in thousandths times its
    impact in millionths, both rounded down. Ties are broken by ascending id. The index is scanned once per block of
    queries. A block has about ``block_terms`` terms and is the only data sent to every task.

    Queries may be of any length. A query that is null or has no indexed terms returns no rows. Duplicate rows count
    once, and different texts with the same id, which may be null, form one query. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    terms = materialize(
        _weight_query_terms(
            index, queries.select(F.col(id_col).alias("query"), F.col(text_col))
        )
    )
    n_blocks = max(math.ceil(terms.count() / block_terms), 1)
    block_id = F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    block_results = (
        _search_block(index, terms.filter(block_id == block), k, scoring)
        for block in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, block_results).select(
        F.col("query").alias(id_col), "rank", "doc_id", "score"
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at shard boundaries. Even empty texts get a minimum size, so document positions cannot overflow."""
    byte_offset = 0
    min_size = shard_bytes // np.iinfo(_PLACE).max + 1
    for batch in batches:
        sizes = text_sizes(batch["text"]).clip(min_size)
        shard_ids = (byte_offset + start_offsets(sizes)) // shard_bytes
        yield from (
            (shard_ids[run.start], batch[run]) for run in iter_run_slices(shard_ids)
        )
        byte_offset += sizes.sum()


def _build_shard(documents: pa.Table) -> pa.RecordBatch:
    ids = documents["id"].to_numpy()
    words = tokenize_words(documents["text"].combine_chunks())
    id_order = np.argsort(ids, kind="stable")
    occurrences = np.sort(
        (words.codes.astype(np.int64) << 16)
        + np.repeat(np.argsort(id_order), words.counts)
    )
    bounds = run_bounds(occurrences)
    postings = occurrences[bounds[:-1]]
    list_columns = {
        "ids": ids[id_order],
        "lengths": words.counts[id_order],
        "terms": words.vocabulary,
        "holders": np.bincount(postings >> 16).astype(np.int32),
    }
    binary_columns = {
        "places": postings.astype(_PLACE),
        "counts": np.diff(bounds).astype(_COUNT),
    }
    return pa.record_batch(
        {
            name: to_list_array(values, np.array([len(values)]))
            for name, values in list_columns.items()
        }
        | {
            name: to_binary_array(values, np.array([len(values)]))
            for name, values in binary_columns.items()
        }
        | {"lot": pa.array([zlib.crc32(ids[id_order].tobytes())], pa.int64())}
    )


def _weight_query_terms(index: Index, queries: DataFrame) -> DataFrame:
    """Compute the ``factor`` of each ``term`` in each ``query``: its query frequency times its corpus-wide IDF."""

    @F.arrow_udf("array<binary>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        return to_list_array(words.vocabulary.take(words.codes), words.counts)

    tokens = (
        queries.toDF("query", "text")
        .distinct()
        .select("query", F.explode(extract_terms("text")).alias("term"))
    )
    query_terms = materialize(
        tokens.groupBy("query", "term").agg(F.count("*").alias("repeats"))
    )
    shard_terms = index.shards.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    doc_freqs = (
        shard_terms.join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
    )
    idf = F.floor(
        1000 * F.log((2.0 * index.documents + 2) / (2.0 * F.col("holders") + 1))
    )
    weighted = join_summary(query_terms, doc_freqs, "term").withColumn(
        "factor", F.col("repeats") * idf
    )
    return weighted.filter("factor > 0").select("query", "term", "factor")


def _search_block(index: Index, terms: DataFrame, k: int, scoring: Bm25) -> DataFrame:
    """Return the ranked results for one block of queries."""
    spark = terms.sparkSession
    block = terms.toArrow().sort_by("query")
    corpus_stats = index.documents, index.length
    query_terms = block["term"].combine_chunks().dictionary_encode()
    query_ids = (
        block["query"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    factors = block["factor"].to_numpy()

    def search_shards(
        thresholds_by_query: dict[object, tuple[int, int]],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator:
        query_slices = list(iter_run_slices(query_ids.indices.to_numpy()))
        term_indices = query_terms.indices.to_numpy().astype(np.int64)
        thresholds = [
            thresholds_by_query.get(query, _MATCH_ANY_THRESHOLD)
            for query in query_ids.dictionary.to_pylist()
        ]
        min_scores, tiebreak_ids = np.array(thresholds, np.int64).reshape(-1, 2).T
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            impacts = _build_impact_lists(
                shard, query_terms.dictionary, scoring, corpus_stats
            )
            top_hits = [
                impacts.top(
                    term_indices[query_slice], factors[query_slice], k, floor=min_score
                )
                for query_slice, min_score in zip(query_slices, min_scores)
            ]
            query_indices = np.repeat(
                np.arange(len(query_slices)), [len(hits.places) for hits in top_hits]
            )
            ids = shard["ids"].values.to_numpy()[
                np.concatenate([hits.places for hits in top_hits])
            ]
            scores = np.concatenate([hits.scores for hits in top_hits])
            rows = pa.record_batch(
                {
                    "query": query_ids.dictionary.take(query_indices),
                    "doc_id": ids,
                    "score": scores,
                }
            )
            yield rows.filter(
                (scores > min_scores[query_indices])
                | (ids <= tiebreak_ids[query_indices])
            )

    schema = f"query {terms.schema['query'].dataType.simpleString()}, doc_id long, score long"
    ranked = create_literal_df(spark, [], f"{schema}, rank int")
    with limit_arrow_batch_size(spark):
        for wave in _split_into_waves(index) if len(block) else ():
            thresholds_by_query = {
                row.query: (row.score, row.doc_id)
                for row in ranked.filter(F.col("rank") == k).collect()
            }
            wave_hits = materialize(
                wave.mapInArrow(partial(search_shards, thresholds_by_query), schema)
            )
            ranked = materialize(
                _merge(wave_hits.unionByName(ranked.drop("rank")), index.n_shards, k)
            )
    return ranked


def _split_into_waves(index: Index) -> list[DataFrame]:
    """Split the shards into geometrically growing waves. The ``lot`` filter lets Parquet skip other waves' shards."""
    steps = int(math.log(max(index.n_shards / 4, 1), _WAVE_GROWTH))
    bounds = [
        0,
        *(_NUM_SHARD_BUCKETS // _WAVE_GROWTH**step for step in range(steps, -1, -1)),
    ]
    return [
        index.shards.filter(F.col("lot").between(low, high - 1))
        for low, high in pairwise(bounds)
    ]


def _build_impact_lists(
    shard: pa.StructScalar,
    terms: pa.Array,
    scoring: Bm25,
    corpus_stats: tuple[int, int],
) -> ImpactLists:
    """Build an impact list for each term. Terms missing from the shard get an empty list."""
    term_indices = pc.fill_null(
        pc.index_in(shard["terms"].values, terms), -1
    ).to_numpy()
    doc_freqs = shard["holders"].values.to_numpy()
    matched = np.flatnonzero(term_indices >= 0)
    starts, sizes = np.zeros((2, len(terms)), np.int64)
    starts[term_indices[matched]], sizes[term_indices[matched]] = (
        start_offsets(doc_freqs)[matched],
        doc_freqs[matched],
    )
    postings = ranges(starts, sizes)
    doc_positions = np.frombuffer(shard["places"].as_buffer(), _PLACE)[postings].astype(
        np.int64
    )
    term_freqs = np.frombuffer(shard["counts"].as_buffer(), _COUNT)[postings].astype(
        np.int64
    )
    length_norms = scoring.damping(shard["lengths"].values.to_numpy(), *corpus_stats)
    return ImpactLists(
        sizes,
        doc_positions,
        10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_positions]),
    )


def _merge(leaders: DataFrame, lists: int, k: int) -> DataFrame:
    """Merge each query's top-k lists by tree reduction, so a task handles results from only a few thousand shards."""

    def select_top_k(*partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("query", *partition_cols).orderBy(
            F.desc("score"), "doc_id"
        )
        return leaders.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )

    while (lists := math.ceil(lists / _MERGED_AT_ONCE)) > 1:
        leaders = select_top_k(F.pmod(F.xxhash64("doc_id"), F.lit(lists)))
    return select_top_k()
