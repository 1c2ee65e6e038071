"""Helpers for validating embedding columns in Spark and converting them to NumPy within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, forall, lit


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is non-null, non-empty and contains only finite numbers."""
    all_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & (array_size(vector_col) > 0), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Stack vectors as the rows of a matrix. Requires at least one vector, all of the same dimension."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(dtype).reshape(len(vectors), -1)
