"""Validate, convert and normalize embedding vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert vectors to a matrix of the same dtype, zero-padding or truncating each row to ``dims`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dims).all():
        return values.reshape(len(lengths), dims)
    padded = np.zeros((len(lengths), max(dims, lengths.max())), values.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded[:, :dims]


def normalize_with_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms, in double precision."""
    matrix = matrix.astype(np.float64)
    scale = np.abs(matrix).max(axis=1, keepdims=True, initial=np.finfo(np.float64).tiny)
    matrix /= scale
    scaled_norms = np.linalg.norm(matrix, axis=1, keepdims=True).clip(1)
    return matrix / scaled_norms, (scaled_norms * scale).ravel()


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalized rows."""
    return normalize_with_norms(to_matrix(vectors, dims))[0]
