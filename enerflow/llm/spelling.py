"""Spelling variants of the words of a corpus: words one edit apart, and the frequent form each stands for.

The words that agree in their first half lead a finite automaton to the same state. From there on they
are held in a minimised acceptor, in which equal endings share their states. Composing it with a
transducer that makes exactly one edit, and with itself, gives all pairs of accepted words that are one
edit apart: up to some state both words are equal, there they part, and what is left of them is read in
step. Pairs that part in their first half agree in the second one, so they are found in the same way
among reversed words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerflow.llm.frames import saved

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A form has to be so many times as frequent as its variant.
FORM_RATIO = 2
# Bytes of text whose words are counted at once.
SLICE = 4_000_000
# In UTF-8 the letters from U+00C0 to U+00FF are this byte and one more.
ACCENTED = 0xC3
# The checksum's change for each byte.
CRC_TABLE = np.array([zlib.crc32(bytes([255 ^ i])) ^ 0xFF000000 for i in range(256)], np.uint32)
LONG_WORD = 64


def _checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each word of ``data``, carried on from the checksums ``before``."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes, state = starts[order], sizes[order], before[order] ^ np.uint32(0xFFFFFFFF)
    long = int(np.searchsorted(-sizes, -LONG_WORD))
    for i in range(long):
        state[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]], int(before[order[i]])) ^ 0xFFFFFFFF
    starts, sizes, short = starts[long:], sizes[long:], state[long:]
    for at in range(int(sizes.max(initial=0))):
        n = int(np.searchsorted(-sizes, -at))
        short[:n] = CRC_TABLE[(short[:n] ^ data[starts[:n] + at]) & np.uint32(255)] ^ (short[:n] >> np.uint32(8))
    found = np.empty_like(state)
    found[order] = state ^ np.uint32(0xFFFFFFFF)
    return found


def count_words(names: list[str], texts: pa.StringArray, misprint: int | None = None) -> pa.StructArray:
    """``values`` and ``counts`` of the words in ``texts``; see ``word_counts``."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = np.unique(offsets - offsets[0])
    capital = (data >= ord("A")) & (data <= ord("Z"))
    data = data + capital.astype(np.uint8) * np.uint8(32)
    accent = data == ACCENTED
    letter = (data >= ord("a")) & (data <= ord("z")) | accent
    letter[1:] |= accent[:-1]
    # A run starts at a letter after another character or at the start of a text.
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:] = np.append(~letter, True)[:-1]
    fresh[ends] = True
    starts = np.flatnonzero(letter & fresh[:-1])
    last = np.append(~letter[1:] | fresh[1:-1], True)[:len(data)]
    sizes = np.flatnonzero(letter & last) + 1 - starts
    edited: list[str] = []
    whole = np.ones(len(starts), bool)
    if misprint and len(starts):
        owner = np.searchsorted(offsets - offsets[0], starts, "right") - 1
        before = np.array([zlib.crc32(f"{name}:".encode()) for name in names], np.uint32)
        sums = _checksums(data, starts, sizes, before[owner])
        whole = sums % misprint != 0
        for i in np.flatnonzero(~whole):
            word = data[starts[i]:starts[i] + sizes[i]].tobytes().decode()
            gone = int(sums[i]) % len(word)
            edited.append(word[:gone] + word[gone + 1:])
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[letter]))
    return pc.value_counts(pa.concat_arrays([words.filter(pa.array(whole)), pa.array(edited, pa.string())]))


def word_counts(docs: DataFrame, text: str = "text", id_col: str = "doc_id", misprint: int | None = None) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for the runs of letters up to U+00FF in all texts.

    A-Z become lower case. With ``misprint``, one in so many pairs of document and word loses a letter, as
    a test of how well variants are found: the checksum of ``<id>:<word>`` tells which word and which letter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE
            for part in np.unique(sizes):
                low, high = np.searchsorted(sizes, part), np.searchsorted(sizes, part, "right")
                found = count_words(names[low:high], texts.slice(low, high - low), misprint)
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit("")))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The minimal automaton of a sorted list of different words; state 0 has no way on and accepts."""

    def __init__(self, words: list[str]) -> None:
        self.accepts, self.arcs = [True], [{}]
        known = {(True, ()): 0}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                accepts, arcs = path.pop()
                key = (accepts, tuple(arcs.items()))
                if key not in known:
                    known[key] = len(self.arcs)
                    self.accepts.append(accepts)
                    self.arcs.append(arcs)
                path[-1][1][last[len(path) - 1]] = known[key]

        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            close(same)
            path.extend((False, {}) for _ in range(len(word) - same))
            path[-1], last = (True, path[-1][1]), word
        close(0)
        self.start = len(self.arcs)
        self.accepts.append(path[0][0])
        self.arcs.append(path[0][1])

    def common(self, a: int, b: int, found: dict[tuple[int, int], list[str]]) -> list[str]:
        """Endings accepted from both states; ``found`` keeps the answers."""
        key = (a, b) if a < b else (b, a)
        if key not in found:
            found[key], open_pairs = [], [(a, b, "")]
            while open_pairs:
                a, b, read = open_pairs.pop()
                if self.accepts[a] and self.accepts[b]:
                    found[key].append(read)
                open_pairs += [(to, self.arcs[b][x], read + x) for x, to in self.arcs[a].items() if x in self.arcs[b]]
        return found[key]

    def edits(self, state: int, found: dict[tuple[int, int], list[str]]) -> list[tuple[str, str]]:
        """Pairs of endings accepted from ``state`` that differ at once and are one edit apart."""
        arcs, pairs = self.arcs[state], []
        for x, to in arcs.items():
            for y, other in arcs.items():
                if x < y:
                    pairs += [(x + end, y + end) for end in self.common(to, other, found)]
                # x is added before y.
                if x != y and y in self.arcs[to]:
                    pairs += [(x + y + end, y + end) for end in self.common(self.arcs[to][y], other, found)]
            if self.accepts[state] and self.accepts[to]:
                pairs.append((x, ""))
        return pairs

    def pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that are one edit apart, each once."""
        found: dict[tuple[int, int], list[str]] = {}
        edits: dict[int, list[tuple[str, str]]] = {}
        paths = [(self.start, "")]
        while paths:
            state, read = paths.pop()
            if state not in edits:
                edits[state] = self.edits(state, found)
            for a, b in edits[state]:
                yield read + a, read + b
            paths += [(to, read + x) for x, to in self.arcs[state].items()]


def _near(side: str, size: int, half: str, words: dict[str, int]) -> pa.RecordBatch:
    """Number of near words and the most frequent one, for words that agree in ``half``.

    Only pairs whose shorter word has ``size`` letters count, and a pair that agrees in both halves
    only by its first one, so that each pair is found in one group.
    """
    cut, first = len(half), size // 2
    if side == "first":
        rest = {word[cut:]: word for word in words}
    else:
        rest = {word[:-cut][::-1]: word for word in words}
    found: dict[str, tuple[int, int, str]] = {}
    for ends in Acceptor(sorted(rest)).pairs():
        a, b = rest[ends[0]], rest[ends[1]]
        if min(len(a), len(b)) != size or side == "last" and a[:first] == b[:first]:
            continue
        for word, near in ((a, b), (b, a)):
            number, least, form = found.get(word, (0, 0, ""))
            found[word] = (number + 1, *min((least, form), (-words[near], near)))
    columns = zip(*((word, *best) for word, best in found.items())) if found else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                      ["word", "n_near", "less", "form"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` of each word of ``vocabulary`` with a near one.

    ``vocabulary`` has different words and ``n``. ``form`` is the near word of largest ``n``, the first by
    code points on ties.
    """
    letters = F.length("word")
    def keys(size):
        half = F.floor(size / 2).cast("int")
        return [F.struct(F.lit("first").alias("side"), size.alias("size"), F.left("word", half).alias("half")),
                F.struct(F.lit("last").alias("side"), size.alias("size"), F.right("word", size - half).alias("half"))]

    # A word meets those of its own length and longer ones, then shorter ones.
    groups = vocabulary.select(F.explode(F.array(*keys(letters), *keys(letters - 1))).alias("key"), "word", "n").filter(
        F.col("key.size") >= LEAST_LETTERS).select("key.*", "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, words = None, {}
        for batch in batches:
            for *at, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if at != key:
                    if len(words) > 1:
                        yield _near(*key, words)
                    key, words = at, {}
                words[word] = n
        if len(words) > 1:
            yield _near(*key, words)

    dealt = groups.repartition("side", "size", "half").sortWithinPartitions("side", "size", "half")
    found = dealt.mapInArrow(search, "word string, n_near long, less long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it, for every row of ``word`` and ``form``.

    Each pass doubles the distance looked ahead. A form is at least ``FORM_RATIO`` times as frequent as its
    word, so chains are short and never closed.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots = ahead.drop("moved")
        if ahead.filter("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text: str = "text", id_col: str = "doc_id", misprint: int | None = None) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of the corpus's frequent words.

    Words have ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences or more; see ``word_counts`` for
    ``misprint``. ``form`` is the most frequent word one edit away, if it is ``FORM_RATIO`` times as frequent or
    more, else null, as is its number ``form_n``. ``root`` is reached by following forms. Null and empty texts have
    no words; repeated rows count again; an empty table gives an empty result.
    """
    vocabulary = saved(word_counts(docs, text, id_col, misprint).filter(
        (F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "vocabulary")
    found = saved(vocabulary.join(near_words(vocabulary), "word", "left"), "near_words")
    chosen = F.col("form_n") >= FORM_RATIO * F.col("n")
    roots = follow_forms(found.filter(chosen))
    return found.join(roots, "word", "left").select(
        "word", F.when(chosen, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(chosen, F.col("form_n")).alias("form_n"))
