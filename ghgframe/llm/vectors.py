"""Vectors of numbers: which rows take part, whole-number forms and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 1024


def is_finite(vector: str) -> Column:
    """True for a vector that is there and holds neither nulls, NaN nor infinities."""
    def bad(c):
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, bad)


def whole_steps(vector: str) -> Column:
    """The components as whole numbers of 1/1024, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers: shorter lists end in zeros, longer ones
    are cut."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    values = np.asarray(lists.flatten())
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.zeros((len(sizes), width), values.dtype)
    rows[row[at < width], at[at < width]] = values[at < width]
    return rows
