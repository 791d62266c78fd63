"""Exact search for the vectors with the largest inner products, by elimination over a table of pivots.

For a query q and a vector v, q*v = (|q|^2 + |v|^2 - d(q, v)^2) / 2, and no pivot p allows a distance
d(q, v) below |d(q, p) - d(v, p)|. The distances to all pivots, computed once, so bound every score from
above. Candidates are scored in the order of their bounds until the bound falls below the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerflow.llm.vectors import integer_vectors, matrix

SCALE = 256
PIVOTS = 64
# Pivots are chosen among so many vectors.
PIVOT_SAMPLE = 1024
# Candidates that one task holds at a time: at most, and at least if there are several.
MOST_ROWS, LEAST_ROWS = 200_000, 2_000
# Candidates scored at once.
STEP = 256


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` rows of ``sample``, each as far as possible from those chosen before."""
    chosen, apart = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]).astype(float) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return sample[chosen]


class PivotTable:
    """Candidates with their distances to all pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.table = np.array([self._distances(vectors, p) for p in pivots], np.float32)
        # Covers the rounding of two distances.
        self.slack = 3e-7 * float(self.table.max())

    @staticmethod
    def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors - point).astype(float) ** 2).sum(axis=1))

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates but ``own``, ties to smaller ids."""
        least = np.zeros(len(self.ids), np.float32)
        for known, distance in zip(self.table, self._distances(self.pivots, query).astype(np.float32)):
            np.maximum(least, np.abs(known - distance), out=least)
        square = float((query.astype(float) ** 2).sum())
        most = (square + self.squares) * (0.5 + 1e-9) - np.maximum(least - self.slack, 0).astype(float) ** 2 / 2
        order = np.argsort(-most)
        order = order[self.ids[order] != own]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(ids) == k and most[order[at]] < scores[-1]:
                break
            rows = order[at:at + STEP]
            ids, scores = np.append(ids, self.ids[rows]), np.append(scores, self.vectors[rows] @ query)
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
        return ids, scores


def _search(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each group for all queries; a group's candidates come before its queries."""
    group, ids, vectors, table = None, [], [], None
    for batch in batches:
        groups, kinds, names = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        rows, found = matrix(batch.column(3)), []
        turns = np.flatnonzero((np.diff(groups) != 0) | (np.diff(kinds) != 0)) + 1
        for start, end in pairwise([0, *turns.tolist(), len(rows)] if len(rows) else []):
            if groups[start] != group:
                group, ids, vectors, table = groups[start], [], [], None
            if not kinds[start]:
                ids.append(names[start:end])
                vectors.append(rows[start:end])
                continue
            if table is None and ids:
                table = PivotTable(np.concatenate(ids), np.concatenate(vectors), pivots)
                ids, vectors = [], []
            for own, query in zip(names[start:end].tolist(), rows[start:end]) if table else ():
                found += [(own, *hit) for hit in zip(*(x.tolist() for x in table.best(own, query, k)))]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["query_id", "id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the ``k`` best candidates of each query.

    Queries are the rows for which ``is_query``, a condition on ``id``, holds; candidates are all rows
    with another id. The score is the inner product of the components times 256, rounded down, and has
    to fit 64 bits. Ties go to smaller ids. Rows without id, vectors that are null or hold null or
    non-finite components and vectors of unusual length take no part. A query without candidates has
    no row, so an empty table gives an empty result.

    Candidates are dealt into groups, each of which answers all queries. Only queries are repeated, once
    for each group.
    """
    rows = integer_vectors(vectors.filter(F.col(id_col).isNotNull()), vector, SCALE, {"id": id_col})
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOT_SAMPLE).collect()
    pivots = choose_pivots(np.array([r.vector for r in sample], np.int64)) if sample else np.empty((0, 0), np.int64)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(-(-count // MOST_ROWS), min(tasks, -(-count // LEAST_ROWS)), 1)
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), F.lit(0).alias("kind"), "id", "vector")
    queries = rows.filter(is_query).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), F.lit(1).alias("kind"), "id", "vector")
    dealt = candidates.unionByName(queries).repartition("group").sortWithinPartitions("group", "kind")
    found = dealt.mapInArrow(lambda batches: _search(batches, pivots, k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
