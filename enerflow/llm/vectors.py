"""Embedding vectors in whole numbers, as the exact vector operators compare them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerflow.llm.frames import saved


def integer_vectors(vectors: DataFrame, vector: str, scale: int, keep: dict[str, str]) -> DataFrame:
    """The columns ``keep`` (by their new names) and ``vector`` with ``floor(scale * x)`` for each component.

    Vectors that are null, or hold null or non-finite components, are left out, and so are those
    whose number of components is not the most frequent one.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(vector).isNotNull() & finite).select(
        *(F.col(old).alias(new) for new, old in keep.items()), whole.alias("vector"))
    rows = saved(rows, "integer_vectors")
    width = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.filter(F.size("vector") == F.lit(width or 0))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length, one in each row."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)
