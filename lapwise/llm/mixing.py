"""Mix sources to target weights by Poisson replication.

Each source is assigned the repetition rate needed to reach its target share of the output. The number of copies of each
document is then sampled from a Poisson distribution with that mean. Sampling applies the inverse CDF to a hash of the
document, so it needs no ranking within a source of any size and is deterministic across task retries.

A fraction ``exp(-rate)`` of a source's documents is never sampled: 37% at a rate of 1, and 5% at a rate of 3.
Increase ``epochs`` to improve coverage.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.frames import unique_column_name
from lapwise.scaling.joins import join_null_safe, join_summary
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import materialize

# Counts more than this many standard deviations from the mean are too improbable for a 53-bit sample to resolve.
_TAIL_DEVIATIONS = 10
_COPIES_PER_ARRAY = 4096


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
    other_weight: float = 0.0,
) -> DataFrame:
    """Return the ``size``, target ``weight`` and required repetition ``rate`` for each ``source``.

    A document's size is its character count plus one for the end of the document. The mix is ``epochs`` times the input
    size. ``weights`` are normalized to sum to 1 over the sources present. Unlisted sources get ``other_weight``, which
    excludes them by default. If ``weights`` is omitted, each source is weighted by ``size ** (1 / temperature)``.
    Null is treated as a regular source.
    """
    values_to_validate = (epochs, other_weight, *(weights or {}).values())
    if (
        not all(0 <= value < math.inf for value in values_to_validate)
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature above 0"
        )
    sizes_df = _source_sizes(documents, source_col, text_col)
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_lookup_df = create_literal_df(
            documents.sparkSession,
            list(weights.items()),
            "source string, weight double",
        )
        weighted_df = join_null_safe(
            sizes_df, weight_lookup_df, ["source"], "left"
        ).fillna({"weight": float(other_weight)})
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    target_share = F.col("weight") / (total_weight or 1.0)
    # Round so the result does not depend on the floating-point summation order of the weights.
    rate = F.round(target_share * epochs * (total_size or 0) / F.col("size"), 12)
    return weighted_df.select(
        "source", "size", target_share.alias("weight"), rate.alias("rate")
    )


def replicate(
    documents: DataFrame,
    rates_df: DataFrame,
    seed: int = 0,
    numbered: bool = True,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document by a Poisson-sampled count at the ``rate`` of its ``source``, then shuffle all copies.

    If ``numbered`` is true, add or replace ``copy`` (zero-based) and ``shuffle_key``, which orders the rows within and
    across partitions. Count and order depend only on the seed, the id and the text, which may be null or of any length;
    duplicate rows get the same sample. Sources missing from ``rates_df`` are dropped, and empty input produces empty
    output.
    """
    join_key_col, poisson_col, hash_col, copy_col = (
        unique_column_name(documents, base_name)
        for base_name in ("origin", "table", "lot", "number")
    )
    # Wrap the source in an array to make the join key null-safe.
    cdf_df = rates_df.filter("rate > 0").select(
        F.array("source").alias(join_key_col), _poisson_table("rate").alias(poisson_col)
    )
    keyed_df = documents.withColumns(
        {
            join_key_col: F.array(source_col),
            hash_col: F.xxhash64(F.lit(seed), id_col, text_col),
        }
    )
    joined_df = join_summary(keyed_df, materialize(cdf_df), join_key_col)
    num_copies = F.col(poisson_col).least + F.size(
        F.filter(
            F.col(poisson_col).cumulative,
            lambda prob: prob <= _hash_to_uniform(F.col(hash_col)),
        )
    )
    copies_df = _repeat_rows(
        joined_df.withColumn(poisson_col, num_copies), poisson_col, copy_col
    ).drop(join_key_col, poisson_col)
    mixed_df = _shuffle_rows(
        copies_df.withColumn(
            hash_col, _hash_to_uniform(F.xxhash64(hash_col, copy_col))
        ),
        hash_col,
    )
    return mixed_df.withColumns(
        {"copy": F.col(copy_col), "shuffle_key": F.col(hash_col)} if numbered else {}
    ).drop(hash_col, copy_col)


def add_achieved_shares(
    mixed_df: DataFrame,
    rates_df: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add each source's actual share of the mix to the output of :func:`compute_repetition_rates`.

    ``reached`` is the actual share, for comparison with the target weight. ``unseen`` is the expected fraction of the
    source's documents that are never sampled at its rate.
    """
    sizes_df = _source_sizes(mixed_df, source_col, text_col)
    shares_df = sizes_df.select(
        "source",
        (F.col("size") / sizes_df.agg(F.sum("size")).first()[0]).alias("reached"),
    )
    comparison_df = join_null_safe(rates_df, shares_df, ["source"], "left").fillna(
        {"reached": 0.0}
    )
    return comparison_df.withColumn("unseen", F.exp(-F.col("rate")))


def poisson_cdf(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the cumulative probabilities from that count upward."""
    half_width = _TAIL_DEVIATIONS * (math.sqrt(rate) + 1)
    counts = np.arange(
        max(math.floor(rate - half_width), 0), math.ceil(rate + half_width) + 1
    )
    log_mass = np.append(0.0, np.cumsum(np.log(rate / counts[1:])))
    cumulative_mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    return int(counts[0]), cumulative_mass / cumulative_mass[-1]


def _source_sizes(documents: DataFrame, source_col: str, text_col: str) -> DataFrame:
    size = F.coalesce(F.length(text_col), F.lit(0)) + 1
    return materialize(
        documents.groupBy(F.col(source_col).alias("source")).agg(
            F.sum(size).alias("size")
        )
    )


def _poisson_table(rate_col: str) -> Column:
    @F.arrow_udf("struct<least: long, cumulative: array<double>>")
    def compute_cdfs(rates: pa.Array) -> pa.Array:
        fields = [("least", pa.int64()), ("cumulative", pa.list_(pa.float64()))]
        return pa.array(
            [poisson_cdf(rate) for rate in rates.to_pylist()], pa.struct(fields)
        )

    return compute_cdfs(rate_col)


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _repeat_rows(df: DataFrame, count_col: str, copy_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in two steps to bound the array size for large counts."""
    last_index = F.col(count_col) - 1
    batch_starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(_COPIES_PER_ARRAY).cast("long")
    )
    batches_df = df.withColumn(
        copy_col, F.explode(F.when(last_index >= 0, batch_starts))
    )
    return batches_df.withColumn(
        copy_col,
        F.explode(
            F.sequence(
                copy_col, F.least(F.col(copy_col) + _COPIES_PER_ARRAY - 1, last_index)
            )
        ),
    )


def _shuffle_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Sort by a uniform key. Equal-width ranges give balanced partitions without a global sort's sampling pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        num_partitions, F.floor(F.col(key_col) * num_partitions).cast("int")
    ).sortWithinPartitions(key_col)
