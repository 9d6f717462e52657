"""Helpers for embeddings stored as Spark columns or NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (is_finite & F.exists(vector, lambda component: component != 0)).eqNullSafe(
        True
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the row-wise dot products of `left[left_idx]` and `right[right_idx]`.

    Components are summed from first to last. Unlike matrix multiplication, this gives bit-identical
    results for a pair in every task, which preserves ties.
    """
    sums = np.zeros(len(left_idx))
    for left_col, right_col in zip(left.T, right.T):
        sums += left_col[left_idx] * right_col[right_idx]
    return sums


def sample_vectors(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Collect a hash-based sample of at most `sample_size` of the `row_count` (id, vector) rows."""
    row_hash = F.xxhash64("id", "vector")
    candidates = df.filter(
        F.pmod(row_hash, F.lit(max(row_count, 1))) < 2 * sample_size + 20
    )
    return (
        candidates.orderBy(row_hash).select("id", "vector").limit(sample_size).toArrow()
    )
