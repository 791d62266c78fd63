"""Byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of every prefix of a word ends in exactly one token. That token is
found among the vocabulary entries which end at the prefix (an Aho-Corasick
automaton lists them all in one pass) as the one whose pairing with the last
token of the remaining prefix survives the merge rules. Following the stored
tokens back from the end of the word gives the same ids as applying the merges
one by one, in time linear in the word's length.

The vocabulary file is the JSON form used by the ``tokenizers`` library, for a
model with an end-of-word suffix, lower-cased text and byte-level symbols.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerflow.llm.frames import small_batches

# A code point offset that marks a symbol as the last one of its word.
FINAL = 0x1000
CACHED_WORDS = 200_000


class Vocabulary:
    """Tokens, merges and word pattern of one vocabulary file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not suffix or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the vocabulary must be lower-cased BPE with an end-of-word suffix")
        ids = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = {a + b for a, b in merges}
        self.symbols = {i: t if len(t) == 1 else chr(ord(t[0]) + FINAL)
                        for t, i in ids.items() if t not in merged}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.pairs: dict[tuple[int, int], int] = {}
        reachable = set(self.symbols)
        for rank, (a, b) in enumerate(merges):
            left, right, token = ids[a], ids[b], ids[a + b]
            if left not in self.symbols or right not in self.symbols or token in self.parts:
                raise ValueError("merges must be listed in the order in which they build tokens")
            self.symbols[token] = self.symbols[left] + self.symbols[right]
            self.parts[token], self.rank[token], self.pairs[left, right] = (left, right), rank, rank
            if left in reachable and right in reachable and self._stays_apart(left, right, rank):
                reachable.add(token)
        self.automaton = ahocorasick.Automaton()
        for token in reachable:
            self.automaton.add_word(self.symbols[token], (token, len(self.symbols[token])))
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes = _byte_symbols()
        self.compatible = functools.lru_cache(maxsize=200_000)(self._compatible)
        self.cache: dict[str, bytes] = {}

    def _stays_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge joins the end of ``left`` to the start of ``right`` before merge
        ``until``. The merges inside both tokens are undone from the latest back; at each
        step the two tokens that touch must not have had an earlier merge of their own.
        Of equal merges the one further left goes first."""
        none = -1
        while True:
            if self.pairs.get((left, right), until) < until:
                return False
            of_left, of_right = self.rank.get(left, none), self.rank.get(right, none)
            if of_left == of_right == none:
                return True
            if of_left > of_right:
                until, left = of_left, self.parts[left][1]
            else:
                until, right = of_right + 1, self.parts[right][0]

    def _compatible(self, left: int, right: int) -> bool:
        return self._stays_apart(left, right, len(self.rank) + 1)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, as the merges would leave them."""
        raw = word.encode("utf-8", "surrogatepass")
        text = "".join(map(self.bytes.__getitem__, raw[:-1])) + chr(ord(self.bytes[raw[-1]]) + FINAL)
        last: list[tuple[int, int] | None] = [None] * len(text)
        for end, (token, length) in self.automaton.iter(text):
            if last[end] is None:
                before = end - length
                if before < 0 or (last[before] and self.compatible(last[before][0], token)):
                    last[end] = (token, before)
        found, at = [], len(text) - 1
        while at >= 0:
            token, at = last[at]
            found.append(token)
        return found[::-1]

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words, cache = self.words(text), self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = np.array(self.encode_word(word), "<i4").tobytes()
        return b"".join(map(cache.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written in it keep their own ids."""
        if self.specials is None or not self.specials.search(text):
            return np.frombuffer(self._plain(text), "<i4")
        parts = self.specials.split(text)
        return np.frombuffer(b"".join(np.array([self.special[p]], "<i4").tobytes() if i % 2 else self._plain(p)
                                      for i, p in enumerate(parts)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings joined by spaces: the file names no decoder that would join them closer."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable
    Latin-1, else the next code point from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def encode_documents(docs: DataFrame, vocabulary_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                     decode: bool = False) -> DataFrame:
    """``keep`` columns, the token ``ids`` of every whole text and, if asked, the ``decoded`` ids.

    A null text counts as empty and gives no ids. Rows are handled one by one where they
    are read, so repeated rows give repeated results and nothing is shuffled. Other
    columns are neither read nor returned. The vocabulary is read on the driver and sent
    to the executors once; its size does not depend on the documents.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(*keep).schema
    source = docs.select(*keep, F.col(text).alias("body"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "ids array<int>"]
                       + ["decoded string"] * decode)

    def run(batches):
        vocabulary = _vocabulary(content.value)
        for batch in small_batches(batches):
            ids = [vocabulary.encode(t or "") for t in batch.column(batch.num_columns - 1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            columns = [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]
            if decode:
                columns.append(pa.array([vocabulary.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*kept.names, "ids", *["decoded"] * decode])

    return source.mapInArrow(run, schema)
