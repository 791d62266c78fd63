"""Language identification with averaged embeddings of hashed character n-grams.

A text's vector is the mean of the embeddings of its n-grams; a linear softmax
on it gives the languages' probabilities. Both are trained by stochastic gradient
descent. As the model is linear after the mean, each n-gram's embedding is folded
with the softmax weights into one score per language before texts are predicted.

A softmax must choose one of its languages, however foreign a text is. So a text is also rejected
if too few of its n-grams are familiar from the training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enerflow.llm.frames import bounded_sample, small_batches

BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 6
RATE = 2.0
# Labelled documents to learn from, about.
SAMPLE = 3000
# Share of right held-out predictions that rejection may cost.
LOST = 0.0005
# Training texts that must have an n-gram for it to be familiar.
FAMILIAR = 3
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
UNKNOWN = "und"
has_letter = regex.compile(r"\p{L}").search
# Ids, numbers and keys, which tell nothing about a text's language.
CODES = regex.compile(r"[^\s\d]*+\d\S*+")


def ngrams(text: str) -> np.ndarray:
    """Bucket numbers of all runs of one to three characters of the whole lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for n, multiplier in enumerate(MULTIPLIERS if len(codes) else ()):
        if len(codes) <= n:
            break
        mixed = (mixed[:len(codes) - n] + codes[n:] + np.uint32(n)) * multiplier
        found.append((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class LanguageModel:
    """Scores of every n-gram bucket for each language, whether it is familiar, and the calibrated scale and limits."""

    languages: list[str]
    scores: np.ndarray
    scale: float = 1.0
    least: float = 0.0
    familiar: np.ndarray | None = None
    least_familiar: float = 0.0

    def judge(self, text: str) -> tuple[np.ndarray, bool]:
        """The languages' probabilities, and whether the likeliest is accepted."""
        found = ngrams(text)
        logits = self.scale * self.scores.take(found, axis=0).mean(axis=0, dtype=np.float64)
        odds = np.exp(logits - logits.max())
        chances = odds / odds.sum()
        return chances, bool(chances.max() >= self.least and (self._knows(found) or self._knows(ngrams(CODES.sub("", text)))))

    def _knows(self, found: np.ndarray) -> bool:
        return self.familiar is None or len(found) > 0 and self.familiar.take(found).mean() >= self.least_familiar


def _familiar_limit(rows: list, fit: np.ndarray, right: np.ndarray, languages: int) -> tuple[np.ndarray, float]:
    """Which buckets are familiar from the rows ``fit``, and the share of them that a text must have.

    At most ``LOST`` of the rightly predicted rows ``right`` have less. Each language is also taken for an
    unknown one, judged by the buckets of the others. If most of its texts have less than the right ones, the
    limit lies halfway between both.
    """
    seen = np.zeros((languages, BUCKETS), np.int32)
    for i in fit:
        buckets, _, label = rows[i]
        seen[label, buckets] += 1
    total = seen.sum(axis=0)
    share = lambda i, known: float(rows[i][1][known[rows[i][0]]].sum() / rows[i][1].sum())
    limit = float(np.quantile([share(i, total >= FAMILIAR) for i in right], LOST))
    if languages > 1:
        others = [total - own >= FAMILIAR for own in seen]
        foreign = float(np.quantile([share(i, others[rows[i][2]]) for i in right], 0.5))
        limit = min(limit, (limit + foreign) / 2)
    return total >= FAMILIAR, limit


def train(texts: list[str], languages: list[str], seed: int = 5) -> LanguageModel:
    """Fits the model on four fifths of the texts; the rest sets the scale of the
    probabilities (least log loss) and the probability below which a text is rejected."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    rows = [(*np.unique(ngrams(t), return_counts=True), names.index(lang)) for t, lang in zip(texts, languages)]
    order = rng.permutation(len(rows))
    held, fit = (order[:len(order) // 5], order[len(order) // 5:]) if len(order) >= 50 else (order, order)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(fit):
            buckets, counts, label = rows[i]
            share = (counts / counts.sum()).astype(np.float32)
            vector = share @ embed[buckets]
            odds = np.exp((logits := vector @ weights) - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            # Buckets that a text uses often move more, as each occurrence counts.
            embed[buckets] -= rate * np.outer(share, weights @ error)
            weights -= rate * np.outer(vector, error)
    model = LanguageModel(names, embed @ weights)
    labels = np.array([rows[i][2] for i in held])
    logits = np.array([model.scores[b].T @ (c / c.sum()) for b, c, _ in (rows[i] for i in held)])

    def chances(scale: float) -> np.ndarray:
        odds = np.exp(scale * (logits - logits.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    right = np.arange(len(labels)), labels
    model.scale = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=lambda s: -np.log(chances(s)[right] + 1e-9).mean())
    given = chances(model.scale)
    found = given.argmax(axis=1) == labels
    if found.any():
        model.least = float(min(np.quantile(given.max(axis=1)[found], LOST), 0.5))
        model.familiar, model.least_familiar = _familiar_limit(rows, fit, held[found], len(names))
    return model


def train_on(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel | None:
    """A model from about ``sample`` rows with a label and a letter; None if there are no such rows."""
    rows = labelled.select(key, F.col(text).alias("text"), F.col(label).alias("label")).dropna(subset=["text", "label"])
    found = [r for r in bounded_sample(rows, F.col(key), sample).collect() if has_letter(r["text"])]
    return train([r["text"] for r in found], [r["label"] for r in found]) if found else None


def _predict(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
    """Language, probability and acceptance of every text."""
    names, scores, accepted = [], [], []
    for text in texts:
        if model is None or not text or not has_letter(text):
            names.append(UNKNOWN)
            scores.append(0.0)
            accepted.append(False)
        else:
            chances, accept = model.judge(text)
            names.append(model.languages[chances.argmax()])
            scores.append(float(chances.max()))
            accepted.append(accept)
    return names, scores, accepted


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score``, and ``accepted``.

    A text that is null or has no letter gets ``und`` and score 0. A prediction below one
    of the model's calibrated limits is given but not accepted. Columns with these names are
    replaced; rows are handled alone, and nothing is shuffled.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)
    schema = StructType([*docs.schema]).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def run(batches):
        for batch in small_batches(batches):
            names, scores, accepted = _predict(shared.value, batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(accepted, pa.bool_())], schema.names)

    return docs.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def run(batches):
        for batch in small_batches(batches):
            yield batch.filter(pa.array(_predict(shared.value, batch.column(at).to_pylist())[2], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
