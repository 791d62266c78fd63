"""Vector codes and vector search against brute force, on small vectors made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from enerflow.llm import jobs, vector_codes, vector_search

COLUMNS = "vec_id long, embedding array<float>, label int, vector string, error string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 24))
    vectors = (centres[draw.integers(0, 6, 300)] + 0.3 * draw.normal(size=(300, 24))).astype(np.float32).tolist()
    found = [(i, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    # Ties, then rows that take no part.
    found += [(300 + i, vectors[i], 1) for i in range(60)] + [(400, None, 1), (450, [], 1), (401, [None] * 24, 2),
              (402, [float("nan")] * 24, None), (403, [float("inf")] + [0.0] * 23, 2), (404, [1.0] * 5, 0)]
    return found


def _table(spark, folder, rows):
    spark.createDataFrame([(*r, "own", "own") for r in rows], COLUMNS).repartition(4).write.parquet(f"{folder}/embeddings.parquet")


def _whole(rows, scale):
    kept = sorted((r[0], r[1], r[2]) for r in rows if r[0] < 400)
    return [k[0] for k in kept], np.floor(np.array([k[1] for k in kept], float) * scale).astype(int), [k[2] for k in kept]


def test_search_equals_scoring_all(spark, scratch, rows):
    _table(spark, scratch, rows)
    ids, vectors, _ = _whole(rows, 256)
    expected = []
    for q in range(0, len(ids), 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(ids[q], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, scratch).collect())) == expected


def test_codes_equal_plain_clustering(spark, scratch, rows):
    _table(spark, scratch, rows)
    ids, vectors, labels = _whole(rows, 4096)
    parts = vectors.reshape(len(ids), 8, -1).transpose(1, 0, 2)
    books = parts[:, :16].copy()
    for last in [False] * 6 + [True]:
        apart = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for part, entry in np.ndindex(8, 16):
            own = parts[part][codes[part] == entry]
            if len(own) and not last:
                books[part, entry] = own.sum(axis=0) // len(own)
    errors = apart.min(axis=2).sum(axis=0)
    total = {label: sum(int(e) for e, x in zip(errors, labels) if x == label) for label in labels}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = [(i, "".join(f"{c:02x}" for c in codes[:, n]), errors[n], total[labels[n]], digest) for n, i in enumerate(ids)]
    assert sorted(map(tuple, jobs.compress_vectors(spark, scratch).collect())) == expected


def test_elimination_keeps_the_nearest_entry_and_the_lower_index():
    draw = np.random.default_rng(5)
    for width in (1, 3, 8, 13):
        parts, entries = draw.integers(-9, 9, (400, width)), draw.integers(-9, 9, (16, width))
        entries[9] = entries[2]
        apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, least = vector_codes.nearest(parts, entries)
        assert (found == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()


def test_search_stops_early_on_clustered_vectors():
    draw = np.random.default_rng(7)
    vectors = np.repeat(draw.integers(-900, 900, (40, 16)), 100, axis=0) + draw.integers(-9, 9, (4000, 16))
    table = vector_search.PivotTable(np.arange(4000), vectors, vector_search.choose_pivots(vectors[::7]))
    scored, table.vectors = [], _Counted(vectors)
    for own in range(0, 4000, 100):
        ids, scores = table.best(own, vectors[own], 5)
        full = vectors @ vectors[own]
        full[own] = full.min()
        assert scores.tolist() == np.sort(full)[:-6:-1].tolist()
        scored.append(table.vectors.rows)
        table.vectors.rows = 0
    assert np.mean(scored) < 2000


class _Counted:
    """Counts the rows that are read."""

    def __init__(self, vectors):
        self.vectors, self.rows = vectors, 0

    def __getitem__(self, rows):
        self.rows += len(rows)
        return self.vectors[rows]


def test_tables_without_usable_vectors(spark):
    empty = spark.createDataFrame([(400, None, 1, "own", "own")], COLUMNS)
    for table in (empty, empty.limit(0)):
        assert vector_codes.compress(table).count() == 0
        assert vector_search.top_products(table, F.col("id") % 2 == 0).count() == 0
