"""Arrow columns of number lists as numpy matrices, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_width(df: DataFrame, column: str) -> int:
    """The most frequent number of components (of equally frequent ones the largest); 0 without vectors."""
    sizes = df.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("width")).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.orderBy(F.desc("n"), F.desc("width")).first()
    return found.width if found else 0


def usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of the vectors with ``width`` components, all of them finite numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == width)
    values = column.take(pa.array(rows, pa.int64())).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], values[finite]
