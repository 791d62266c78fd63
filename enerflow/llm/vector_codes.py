"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Nearest entries are found among Walsh-Hadamard coefficients. The transform keeps distances up to a
factor, and as smooth parts have most of their weight in the coefficients of few sign changes, a sum
of squared differences that starts with these soon exceeds the distance to an entry known to be near.
All numbers are whole, so codes and errors are exact and the same on every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerflow.llm.vectors import integer_vectors, matrix

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


def walsh(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for ``width`` numbers and zeros up to the next power of two.

    A column gives one coefficient; they are sorted by their number of sign changes.
    """
    signs = np.ones((1, 1), np.int64)
    while len(signs) < width:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort(np.count_nonzero(np.diff(signs), axis=1))].T[:width]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for each row of ``parts``, the lowest on ties, and the squared distance."""
    signs = walsh(parts.shape[1])
    ours, theirs = parts @ signs, entries @ signs
    sums = (ours[:, :1] - theirs[:, 0]) ** 2
    limit = ((ours - theirs[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for at in range(1, signs.shape[1]):
        sums = sums + (ours[row, at] - theirs[entry, at]) ** 2
        left = sums <= limit[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # At least one entry is left for each row, in ascending order.
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(sums, starts) if len(row) else sums
    hits = np.flatnonzero(sums == least[row])
    first = hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]
    return entry[first], least // signs.shape[1]


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The vectors' parts, by part, row and position. Zeros fill up a last part that is short."""
    width = -(-vectors.shape[1] // parts)
    full = np.pad(vectors, ((0, 0), (0, width * parts - vectors.shape[1])))
    return full.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and position, for ``vectors`` with ``id`` and whole numbers in ``vector``.

    The first codebooks are the parts of the vectors with the ``entries`` least ids. Each round moves
    every entry to the mean, rounded down, of the parts nearest to it; an entry without parts stays.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    books = _cut(np.array([r.vector for r in first], np.int64), parts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for part, rows in enumerate(_cut(matrix(batch.column(0)), parts) if batch.num_rows else ()):
                codes, _ = nearest(rows, books[part])
                np.add.at(sums[part], codes, rows)
                np.add.at(counts[part], codes, 1)
        places = np.arange(books.size)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (places, sums, counts)], ["place", "total", "n"])

    for _ in range(rounds):
        means = vectors.select("vector").mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0")
        books = books.copy()
        for row in means.collect():  # One row for each number in the codebooks.
            books.flat[row.place] = row.total // row.n
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits for each part, and ``error``, its squared distance."""
    names = [c for c in vectors.columns if c != "vector"]
    kept = vectors.select(*names, "vector")
    schema = kept.drop("vector").schema.add("code", "string").add("error", "long")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest(rows, book) for rows, book in zip(_cut(matrix(batch.column(len(names))), len(books)), books)]
            digits = np.array([index for index, _ in found], np.uint8).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([row.tobytes().hex() for row in digits]), pa.array(sum(error for _, error in found))],
                schema.names)

    return kept.mapInArrow(codes, schema)


def compress(vectors: DataFrame, vector: str = "embedding", id_col: str = "vec_id", label: str = "label") -> DataFrame:
    """``id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of each usable vector.

    ``label_error`` adds up the errors of all vectors with the same label; those without a label count
    as one group. The digest is that of all codebook numbers in decimal, joined by commas. Vectors that
    are null or hold null or non-finite components are left out, as are those of unusual length. Rows
    with equal vectors get equal codes. Without vectors the result is empty. Products of two
    components have to fit 64-bit numbers.
    """
    rows = integer_vectors(vectors, vector, SCALE, {"id": id_col, "label": label})
    books = train_codebooks(rows)
    coded = encode(rows, books)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
