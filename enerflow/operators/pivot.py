"""Long-to-wide pivots written as conditional aggregates (one shuffle)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_pivot(df: DataFrame, keys: Sequence[str | Column], label: str, value: str,
                      columns: Mapping[str, str],
                      agg: Callable[[Column], Column] = F.max) -> DataFrame:
    """One row per key with one column per label: ``agg(value)`` over the rows
    whose ``label`` equals the mapped label exactly.

    ``columns`` maps output column name to label value. Unlike ``pivot`` this
    needs no pass to discover labels and runs as one partial + final aggregate.
    """
    exprs = [agg(F.when(F.col(label) == lit_value, F.col(value))).alias(out)
             for out, lit_value in columns.items()]
    return df.groupBy(*keys).agg(*exprs)
