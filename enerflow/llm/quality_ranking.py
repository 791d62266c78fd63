"""Document quality from pairwise preferences (Bradley-Terry).

A document's score is linear in features of its text. The weights maximise the
chance that the preferred document of each pair scores higher: a logistic loss
on feature differences, over all pairs of a good and a bad labelled document.
The documents above a quantile of the scores, the share of good ones among the
labelled, are predicted good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from enerflow.llm.frames import saved

# Most steps of the training, and the gain in the loss below which it ends.
STEPS = 40
LEAST_GAIN = 1e-6
RIDGE = 1e-4
# Points between which scores are interpolated when all pairs are summed up.
GRID = 256
# Ranks of quantiles over all rows are off by at most one in so many.
ACCURACY = 10_000
# The score at and above which a document is predicted good.
GOOD = 0.7
KNOTS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)


def measures(text: str) -> list[float]:
    """Shares and lengths that describe a text; all are defined for an empty one."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    chars = max(int(counts.sum()), 1)
    words = text.split()
    lines = text.split("\n")
    n = max(len(words), 1)
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    marks = sum(int(counts[ord(c)]) for c in ".,;:?'\"()-")
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum() - marks
    return [np.log1p(len(words)), sum(map(len, words)) / n, counts[65:91].sum() / chars, counts[48:58].sum() / chars,
            letters / chars, symbols / chars, marks / n, counts[46] / n, len(set(words)) / n,
            len(set(zip(words, words[1:]))) / n, len(set(lines)) / len(lines), np.log1p(chars / len(lines)),
            max(map(len, words), default=0) / n]


@dataclass
class RankingModel:
    """Knots of each measure, weights, and the line that maps scores to the range 0 to 1."""

    knots: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def features(self, values: np.ndarray) -> np.ndarray:
        """Each measure as a sum of ramps between its knots, so that weights can bend."""
        ramps = (values[:, :, None] - self.knots[None]) / self.scale[None]
        return np.clip(ramps, 0, 1).reshape(len(values), -1)

    def score(self, values: np.ndarray) -> np.ndarray:
        raw = self.slope * (self.features(values) @ self.weights - self.threshold) + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def _add_up(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``rows`` of what ``add`` makes of a batch's measures and labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for good, values in _arrays(batches):
            found = add(values, good).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    sums = rows.mapInArrow(run, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    found = sums.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return found["value"].to_numpy()[np.argsort(found["at"].to_numpy())]


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels and measures of each batch that has rows."""
    for batch in batches:
        if batch.num_rows:
            good = batch.column(0).to_numpy(zero_copy_only=False)
            yield good, batch.column(1).flatten().to_numpy().reshape(len(good), -1)


def _compare(model: RankingModel, rows: DataFrame, squares: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a bad document, its gradient and its curvature.

    Documents are summed up by their score, each shared between the two nearest points of a grid,
    so the work grows with the documents and not with their pairs. ``squares`` has the mean
    products of features of bad and of good documents.
    """
    low, high = np.minimum(model.weights, 0).sum(), np.maximum(model.weights, 0).sum()
    grid = np.linspace(low, max(high, low + 1), GRID)

    def by_score(values: np.ndarray, good: np.ndarray) -> np.ndarray:
        features = model.features(values)
        place = np.clip((features @ model.weights - grid[0]) / (grid[1] - grid[0]), 0, GRID - 1)
        shares = np.maximum(1 - np.abs(place[:, None] - np.arange(GRID)), 0)
        features = np.hstack([np.ones((len(features), 1)), features])
        return np.stack([shares[good == kind].T @ features[good == kind] for kind in (False, True)])

    sums = _add_up(rows, by_score).reshape(2, GRID, -1) / counts[:, None, None]
    (bad, bad_sums), (best, best_sums) = ((s[:, 0], s[:, 1:]) for s in sums)
    ahead = grid[:, None] - grid
    wrong = 1 / (1 + np.exp(np.clip(ahead, -50, 50)))
    loss = best @ np.logaddexp(0, -ahead) @ bad + RIDGE / 2 * model.weights @ model.weights
    gradient = (best @ wrong) @ bad_sums - (wrong @ bad) @ best_sums + RIDGE * model.weights
    bend = wrong * (1 - wrong)
    cross = best_sums.T @ bend @ bad_sums
    curvature = RIDGE * np.eye(len(gradient)) - cross - cross.T
    for share, total, weight, square in ((bad, bad_sums, best @ bend, squares[0]), (best, best_sums, bend @ bad, squares[1])):
        means = total / np.maximum(share, 1e-300)[:, None]
        # Around the means at each point, features are taken to vary alike everywhere.
        curvature += (total.T * weight) @ means + (share @ weight) * (square - total.T @ means)
    return loss, gradient, curvature


def _fit(rows: DataFrame) -> RankingModel | None:
    """A model from all ``rows`` of ``good`` and ``values``, the measures; with one kind only, all texts get the same score."""
    places = [F.percentile_approx(F.col("values")[i], [0.0, *KNOTS, 1.0], ACCURACY) for i in range(len(measures("")))]
    n, n_good, *knots = rows.agg(F.count("*"), F.count_if("good"), *places).first()
    if not n:
        return None
    knots = np.array(knots)
    steps = np.maximum(np.diff(knots, axis=1), 1e-6)
    model = RankingModel(knots[:, :-1], steps, np.zeros(steps.size), 0.0, 1.0)
    if n_good in (0, n):
        model.threshold = 0.0 if n_good else 1.0
        return model
    counts = np.array([n - n_good, n_good])

    def products(values: np.ndarray, good: np.ndarray) -> np.ndarray:
        features = model.features(values)
        return np.stack([features[good == kind].T @ features[good == kind] for kind in (False, True)])

    squares = _add_up(rows, products).reshape(2, steps.size, steps.size) / counts[:, None, None]
    best, weights, move = np.inf, model.weights, np.zeros(steps.size)
    for _ in range(STEPS):
        loss, gradient, curvature = _compare(model, rows, squares, counts)
        if loss > best:  # Too far: half the way.
            move = move / 2
        else:
            gain, best, weights = best - loss, loss, model.weights
            if gain < LEAST_GAIN:
                break
            move = -np.linalg.solve(curvature, gradient)
        model.weights = weights + move
    model.weights = weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for good, values in _arrays(batches):
            yield pa.RecordBatch.from_arrays([pa.array(good), pa.array(model.features(values) @ model.weights)], ["good", "score"])

    scores = rows.mapInArrow(score, "good boolean, score double")
    middle = lambda kind: F.percentile_approx(F.when(kind, F.col("score")), 0.5, ACCURACY)
    # The highest score of a document to be predicted bad; half a rank less keeps rounding from passing it.
    limit, bad, good = scores.agg(F.percentile_approx("score", (n - n_good - 0.5) / n, ACCURACY), middle(~F.col("good")), middle(F.col("good"))).first()
    above = scores.filter(F.col("score") > limit).agg(F.min("score")).first()[0]
    model.threshold = limit if above is None else (limit + above) / 2
    model.slope = 4.0 / max(abs(good - bad), 1e-3)
    return model


def train(texts: list[str], good: list[int]) -> RankingModel | None:
    """A model from texts at hand and their labels, 1 for good ones and 0 for bad ones."""
    rows = SparkSession.active().createDataFrame(list(zip(range(len(texts)), texts, good)), "doc_id long, text string, quality int")
    return train_on(rows, rows)


def train_on(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> RankingModel | None:
    """A model from all labelled documents; a null text counts as empty. None without any.

    ``labels`` has ``key`` and ``label``, 1 or 0. Texts are measured where they are read; only the
    measures are joined with the labels, and saved for the steps of the training.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).filter("label in (0, 1)").dropna().dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna(subset=["key"])
    schema = StructType([texts.schema["key"]]).add("values", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measures(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], schema.names)

    measured = texts.mapInArrow(run, schema).join(labels, "key")
    return _fit(saved(measured.select((F.col("label") == 1).alias("good"), "values"), "labelled_measures"))


def rank(docs: DataFrame, model: RankingModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted``: 1 from a score of ``GOOD`` on, else 0.

    Every row gets a score, also with a null or empty text; without a model it is 0. Columns
    with these names are replaced; rows are handled alone, and nothing is shuffled.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)
    schema = StructType([*docs.schema]).add("score", "double").add("predicted", "integer")

    def run(batches):
        for batch in batches:
            texts = batch.column(at).to_pylist()
            scores = np.zeros(len(texts))
            if shared.value is not None and texts:
                scores = shared.value.score(np.array([measures(t or "") for t in texts]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()),
                                              pa.array((scores >= GOOD).astype(np.int32))], schema.names)

    return docs.mapInArrow(run, schema)
