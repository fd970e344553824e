"""Columns of numeric vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str | Column) -> Column:
    """Whether a vector has components, all of them finite."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def as_matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """One row for each vector, with zeros after the end of shorter ones."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), values.dtype)
    out[np.arange(size) < lengths[:, None]] = values
    return out
