"""Exact Jaccard join of word n-gram sets that makes use of relations between sets.

Sets that reach the similarity differ in few elements. If the hashes' range is cut into more
parts than that, the two sets agree in all elements of at least one part. An index lists the sets
by the content of each part; all sets of one list meet in the group of the list's least set.
There the overlaps of a set with all others are counted from lists sorted by position, skipping
the blocks at positions that no similar set can have. For a set that is close to one
already answered, the overlaps are derived from the answered ones and the lists of the few
elements in which both differ. Groups return their connected parts, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from enerflow.llm.components import connected_components
from enerflow.llm.frames import free_names, saved, small_batches

WORDS = 3
PERCENT = 90
# Sets to compare are passed on as a bitmap with so many bits for each, and this many at most.
SLOTS_EACH, MOST_SLOTS = 16, 1 << 30
# Sets whose sizes are within this factor are cut into the same number of parts.
CLASS = 1.5
# Elements in one block of a group. Larger groups are compared block by block.
BLOCK = 2_000_000
CACHED_WORDS = 200_000


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, A-Z in lower case.

    A text with fewer words has one element for all of them; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(codes))
    mixed = np.full(len(codes) - width + 1, width, np.uint64)
    for at in range(width):
        mixed = _mix(mixed ^ codes[at:len(codes) - width + 1 + at])
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


class Bitmap:
    """Tells executors which 64-bit keys a table may hold. Keys that share a bit cost time, not correctness.

    The number of bits grows with the table up to ``MOST_SLOTS``, which bounds what is broadcast.
    """

    def __init__(self, slots: int, bits: Broadcast) -> None:
        self.slots, self.bits = slots, bits

    @classmethod
    def of(cls, keys: DataFrame) -> Bitmap:
        """The bitmap of the column ``key``; pages of it are made on the executors."""
        slots, wanted = 1 << 15, min(SLOTS_EACH * keys.count(), MOST_SLOTS)
        while slots < wanted:
            slots *= 2
        place = F.pmod("key", F.lit(slots)) + 1
        pages = keys.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        bits = np.zeros((slots >> 15, 1 << 12), np.uint8)
        for row in pages.collect():
            bits[row.page - 1] = np.frombuffer(row.bits, np.uint8)
        return cls(slots, keys.sparkSession.sparkContext.broadcast(bits.ravel()))

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key's bit is set."""
        place = keys % self.slots
        return (self.bits.value[place >> 3] >> (place & 7) & 1).astype(bool)


def set_key(elements: np.ndarray) -> int:
    """A 64-bit number that stands for the whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).view(np.int64))


def part_keys(elements: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """Keys of the set's parts, and how many of them it has in common with any similar set at least.

    If the smaller of two similar sets has ``s`` elements, ``s * (100 - percent) / percent`` at most are in
    one set only. So many parts can differ; a few more are cut. A part that is empty in both sets says
    little and has no key, unless the set has so many of these that they might be all it agrees in. A set
    also has the keys of every lower size class that a similar, smaller set may be in.
    """
    size = len(elements)
    if not size:
        return np.empty(0, np.int64), 0
    level = int(math.log(size) / math.log(CLASS) + 1e-9)
    found, least = [], size
    for at in range(level, -1, -1):
        top = math.ceil(CLASS ** (at + 1))
        if at < level and percent * size > 100 * top:
            break
        differing = top * (100 - percent) // percent
        parts = differing + differing // 7 + 3
        part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        full = part[starts]
        sums = np.add.reduceat(_mix(elements), starts)
        agree, empty = parts - differing, parts - len(full)
        if empty >= agree:
            gaps = np.setdiff1d(np.arange(parts, dtype=np.uint64), full)
            full, sums = np.concatenate([full, gaps]), np.concatenate([sums, np.zeros(len(gaps), np.uint64)])
        least = min(least, agree if empty >= agree else agree - empty)
        found.append(_mix(sums ^ _mix(full + np.uint64((at + 2) << 32))))
    return np.concatenate(found).view(np.int64), least


def similar_parts(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the number of the connected part it is in; sets are linked if their Jaccard
    similarity is ``percent`` or more. All sets list their elements in one common order."""
    sizes, parts = np.array([len(s) for s in sets]), np.arange(len(sets))
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return parts if 100 * both < percent * (sizes.sum() - both) else np.zeros(2, int)
    owner = np.repeat(parts, sizes)
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    values, element = np.unique(np.concatenate(sets), return_inverse=True)
    width = int(sizes.max()) + 1
    listed = np.argsort(element * width + place)
    index, owners = (element * width + place)[listed], owner[listed]
    # Linked sets differ in at most this share of either; so do the positions of what they share.
    apart = (100 - percent) / percent
    near = 1 / 3
    reach = int(width * (near + apart)) + 1

    def overlaps(which: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of the elements each set has, within reach of their positions."""
        low = np.searchsorted(index, which * width + np.maximum(at - reach, 0))
        high = np.searchsorted(index, which * width + np.minimum(at + reach, width - 1), "right")
        long = high - low
        return np.bincount(owners[np.repeat(high - np.cumsum(long), long) + np.arange(long.sum())], minlength=len(sets))

    where = np.full(len(values), -1)
    answered: np.ndarray | None = None
    counts = np.zeros(len(sets), np.int64)
    for i in np.argsort(sizes, kind="stable"):
        fits = (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes)
        if (parts[fits] == parts[i]).all():
            continue
        own = element[ends[i] - sizes[i]:ends[i]]
        at = np.arange(len(own))
        known = where[own]
        new = known < 0
        if answered is not None and 2 * new.sum() + len(answered) - len(own) <= near * len(answered):
            gone = np.ones(len(answered), bool)
            gone[known[~new]] = False
            shared = counts - overlaps(answered[gone], np.flatnonzero(gone)) + overlaps(own[new], at[new])
        else:
            if answered is not None:
                where[answered] = -1
            where[own], answered = at, own
            shared = counts = overlaps(own, at)
        linked = np.unique(parts[100 * shared >= percent * (sizes[i] + sizes - shared)])
        parts[np.isin(parts, linked)] = linked.min(initial=parts[i])
    return parts


def _link_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each group; rows come sorted by group."""
    def links(keys: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
        parts = similar_parts(sets, percent)
        first: dict[int, int] = {}
        return [(key, root) for part, key in zip(parts.tolist(), keys) if (root := first.setdefault(part, key)) != key]

    def packed(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    group, keys, sets = None, [], []
    for batch in batches:
        found = []
        for *at, key, elements in zip(*(c.to_pylist() for c in batch.columns)):
            if at != group:
                if len(sets) > 1:
                    found += links(keys, sets)
                group, keys, sets = at, [], []
            keys.append(key)
            sets.append(np.frombuffer(elements, np.uint64))
        yield packed(found)
    if len(sets) > 1:
        yield packed(links(keys, sets))


def link_similar(docs: DataFrame, text: str = "text", id_col: str = "doc_id", keep: tuple[str, ...] = (),
                 words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``keep``, ``n_shingles``, ``component_id`` and ``component_key`` of every document.

    Documents are linked if the Jaccard similarity of their sets of ``words``-word runs is
    ``percent`` or more; ``component_id`` is the least id reachable over links. Ids may be null or
    clash, so only ``component_key`` tells components apart. Texts without words, also null ones, are linked with
    nothing and have no key. Equal sets are one node, so copies add no pairs. Rows with the same id
    are separate documents; repeated rows get equal results. An empty table gives an empty result.
    """
    kept = docs.select(id_col, *keep)
    body, key, parts, size, top, least = free_names(kept, "body", "set_key", "parts", "n_shingles", "top", "least")
    source = docs.select(id_col, *keep, F.col(text).alias(body))
    schema = StructType([*kept.schema]).add(size, "long").add(key, "long").add(least, "integer").add(parts, ArrayType(LongType()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sizes, keys, common, lists = [], [], [], [np.empty(0, np.int64)]
            for value in batch.column(batch.num_columns - 1).to_pylist():
                elements = shingles(value, hashes, words)
                sizes.append(len(elements))
                keys.append(set_key(elements))
                own, shared = part_keys(elements, percent)
                lists.append(own)
                common.append(shared)
            ends = pa.array(np.cumsum([*map(len, lists)], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(common, pa.int32()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(lists)))], schema.names)

    sets = saved(source.mapInArrow(describe, schema), "shingle_sets")
    some = sets.filter(F.col(size) > 0)
    entries = some.select(F.explode(parts).alias("part"), F.col(key).alias("set"))
    lists = entries.groupBy("part").agg(F.min("set").alias("leader"), F.max("set").alias("other")).filter("leader < other")
    lists = saved(lists.select("part", "leader"), "shared_parts")
    several = Bitmap.of(lists.select(F.col("part").alias("key")))

    def shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            hits = several.has(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[hits]), *(batch.column(i).take(pa.array(owner[hits])) for i in (0, 1))], ["part", "set", "least"])

    entries = some.select(key, least, parts).mapInArrow(shared_parts, "part long, set long, least int")
    met = saved(entries.join(lists, "part").groupBy("leader", "set").agg(F.count("*").alias("n"), F.max("least").alias("least")), "shingle_groups")
    # A set that has fewer parts in common with others than with a similar one is linked with none.
    near = met.groupBy("set").agg(F.sum("n").alias("n"), F.max("least").alias("least")).filter("n >= least").select("set")
    members = saved(met.select("leader", "set").join(near, "set"), "shingle_groups")
    sizes = some.select(F.col(key).alias("set"), F.col(size).alias("n")).dropDuplicates(["set"])
    totals = members.join(sizes, "set").groupBy("leader").agg(F.sum("n").alias("n"))
    # A list that is short by its nature: one row for each BLOCK elements at most.
    large = F.broadcast(totals.filter(F.col("n") > BLOCK).select("leader", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    placed = members.join(large, "leader", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own, other = F.pmod(F.xxhash64("set"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = placed.select("leader", "set", own.alias("own"), other.alias("other")).select(
        "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set")
    needed = Bitmap.of(members.select(F.col("set").alias("key")).distinct())

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            found = {}
            for value in batch.column(0).to_pylist():
                elements = shingles(value, hashes, words)
                name = set_key(elements)
                if len(elements) and name not in found and needed.has(np.array([name]))[0]:
                    found[name] = elements.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["set", "elements"])

    full = docs.select(text).mapInArrow(contents, "set long, elements binary").dropDuplicates(["set"])
    groups = placed.join(full, "set").select("leader", "low", "high", "set", "elements")
    groups = groups.repartition("leader", "low", "high").sortWithinPartitions("leader", "low", "high")
    edges = groups.mapInArrow(lambda batches: _link_groups(batches, percent), "a long, b long")

    roots = connected_components(edges)
    least = some.groupBy(F.col(key).alias("node")).agg(F.min(id_col).alias("id"))
    linked = least.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "id")
    ids = linked.join(linked.groupBy("root").agg(F.min("id").alias("component_id")), "root").select(
        F.col("node").alias(body), F.col("component_id").alias(parts), F.col("root").alias(top))
    found = sets.drop(parts).join(ids, (F.col(key) == F.col(body)) & (F.col(size) > 0), "left")
    return found.select(id_col, *keep, F.col(size).alias("n_shingles"),
                        F.when(F.col(size) > 0, F.col(parts)).otherwise(F.col(id_col)).alias("component_id"),
                        F.col(top).alias("component_key"))
