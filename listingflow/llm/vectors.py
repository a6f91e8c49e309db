"""Validate embeddings and convert them to double-precision matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)


def is_finite_nonzero(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite numbers."""
    min_value = F.array_min(vector_col)
    max_value = F.array_max(vector_col)
    # Spark orders NaN above infinity.
    is_finite = (
        (min_value > -np.inf) & (max_value < np.inf) & ~F.exists(vector_col, F.isnull)
    )
    return F.coalesce(is_finite & ((min_value != 0) | (max_value != 0)), F.lit(False))


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents its norm
    from overflowing.
    """
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents, out=matrix)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return one L2-normalised row per vector, so dot products equal cosine similarities."""
    matrix = to_scaled_matrix(vectors, width)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix
