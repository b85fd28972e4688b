"""Matrix utilities for embeddings, and k-means clustering to partition them into cells."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import concat_ranges
from caseflow.operators.batches import Batches

ROWS_PER_BATCH = 1_024
_KMEANS_ITERATIONS = 8


class RecallError(RuntimeError):
    """Raised when an approximate search has insufficient recall even at its maximum search width."""


def is_valid_vector(vector: str) -> Column:
    """Return whether all components of a vector are finite and at least one is nonzero."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def steps(batches: Batches) -> Batches:
    """Split batches into slices small enough for a matrix product with a few thousand other vectors."""
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(offset, ROWS_PER_BATCH)


def as_matrix(
    lists: pa.Array | pa.ChunkedArray,
    width: int,
    dtype: type = np.float64,
    fill: int = 0,
) -> np.ndarray:
    """Convert an Arrow list column to a matrix, right-padding rows shorter than ``width`` with ``fill``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width).astype(dtype)
    matrix = np.full((len(lists), width), fill, dtype)
    matrix.ravel()[concat_ranges(np.arange(len(lists)) * width, lengths)] = values
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, in descending score order."""
    k = min(k, scores.shape[1])
    top_indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_indices,
        np.argsort(-np.take_along_axis(scores, top_indices, 1), axis=1, kind="stable"),
        1,
    )


def sample_by_hash(df: DataFrame, key: str, max_rows: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``key``."""
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(max_rows).toArrow()


def fit_centroids(units: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run spherical k-means on pre-shuffled unit vectors, initialized from the first ``n_clusters`` rows."""
    units = units.astype(np.float32)
    centroids = units[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for offset in range(0, len(units), ROWS_PER_BATCH):
            batch = units[offset : offset + ROWS_PER_BATCH]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
        )
    return centroids
