"""What vector operators share: which vectors count, and copies stored once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector with finite components, not all of them zero; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def id_and_vector(table: DataFrame, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and more columns of the rows that have an id and a usable vector, each once."""
    return (table.select(F.col(id_col).cast("long").alias("vec_id"),
                         F.col(vector_col).cast("array<double>").alias("vector"), *more)
            .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).distinct())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)
