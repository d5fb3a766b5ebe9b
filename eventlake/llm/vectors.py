"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.samples import smallest_hashes


def dimension(vectors: DataFrame, column: str = "embedding") -> int:
    """The most frequent length of the column's arrays; 0 if it has none."""
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    return most["length"] if most else 0


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as rows of doubles, and the places they have in the column.

    A vector is usable if it has the given length, holds only finite numbers
    and isn't zero.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    flat = pc.list_flatten(column.filter(fits)).cast(pa.float64())
    matrix = flat.to_numpy(zero_copy_only=False).reshape(-1, length)  # NULL becomes NaN
    usable = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return matrix[usable], np.flatnonzero(fits.to_numpy(zero_copy_only=False))[usable]


def sample_matrix(vectors: DataFrame, length: int, rows: int, key: str = "vec_id",
                  column: str = "embedding") -> np.ndarray:
    """At most `rows` vectors, chosen by a hash of their keys, to fit an index on."""
    chosen = smallest_hashes(vectors.select(key, column), [key], rows)
    return as_matrix(chosen.toArrow().column(column), length)[0]
