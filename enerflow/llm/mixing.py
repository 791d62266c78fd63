"""Mixing sources to target weights by pivotal dependent rounding.

Every document has an expected number of copies. Its whole part is taken as it
is; the fractional parts are rounded so that each source's total stays put: of
two documents with a fraction, one gives words to the other until one of the
two is taken or left entirely, and the other goes on with what remains. Blocks
of documents are reduced so in parallel; the remainder of each block, one
document, moves up a tree until one per source is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerflow.llm.frames import WORD, free_names, saved

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
# Documents or remainders reduced together in one step.
FAN_IN = 256


def word_count(text: str) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source``, ``source_size``, ``rows`` and ``target`` words, one row for each source.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last, take the
    weights in turn. Together the targets are ``share`` times all words; none is above
    ``most`` times its source's words, and what would be is shared among the others by
    weight. The windows run over one row for each source.
    """
    every = Window.partitionBy(F.lit(0))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    rank = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    # Sources reach their limits in the order of limit / weight: level is the words for each unit
    # of weight if this source and all after it stay below theirs.
    order = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - before) / rest
    fits = F.when(level * F.col("weight") <= F.col("limit"), level)
    found = sources.withColumn("fits", fits).withColumn("level", F.min(F.struct(F.col("fits").isNull(), F.col("limit") / F.col("weight"), "fits")).over(every)["fits"])
    return found.select("source", "source_size", "rows",
                        F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def _uniform(*of: Column) -> Column:
    """A number in [0, 1) that depends on ``of`` only."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _pair(state: Column, item: Column) -> Column:
    """Moves words between the open document and ``item`` until one of them is settled."""
    held = state["open"]
    to_held = F.least(held["size"] - held["part"], item["part"])
    to_item = F.least(held["part"], item["size"] - item["part"])
    up = item["chance"] * (to_held + to_item) < to_item
    moved = F.when(up, to_held).otherwise(-to_item)
    # Whichever way the words go, the smaller of the two limits is reached exactly.
    held_settles = F.when(up, held["size"] - held["part"] <= item["part"]).otherwise(held["part"] <= item["size"] - item["part"])
    after_held = held.withField("part", F.when(held_settles, F.when(up, held["size"]).otherwise(F.lit(0.0))).otherwise(held["part"] + moved))
    after_item = item.withField("part", F.when(~held_settles, F.when(up, F.lit(0.0)).otherwise(item["size"])).otherwise(item["part"] - moved))
    return F.when(held.isNull(), F.struct(item.alias("open"), state["done"].alias("done"))).otherwise(F.struct(
        F.when(held_settles, after_item).otherwise(after_held).alias("open"),
        F.array_append(state["done"], F.when(held_settles, after_held).otherwise(after_item)).alias("done")))


def round_copies(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Whole numbers of ``copies`` for documents with an expected number of them.

    ``docs`` has ``key`` (any type that can be sorted), ``source``, ``size`` (words) and
    ``expected`` copies, the same for equal rows. Returns these columns with ``copies``, the
    expected number rounded up or down; each source's words are within one document's size
    of what was expected. Equal rows are handled as one node of the tree. Reruns agree.
    """
    nodes = docs.groupBy("key", "source", "size", "expected").agg(F.count("*").alias("rows"))
    base = F.floor("expected")
    part = (F.col("expected") - base) * F.col("rows")
    nodes = saved(nodes.select("*", base.alias("base"), F.floor(part).alias("more"), (part - F.floor(part)).alias("part")), "mixing_nodes")

    settled = (F.col("part") == 0) | (F.col("size") == 0)
    blocks = nodes.filter(~settled).groupBy("source").count().select(
        F.col("source").alias("of"), F.ceil(F.col("count") / FAN_IN).alias("blocks"))
    levels, widest = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while widest > 1:
        levels, widest = levels + 1, -(-widest // FAN_IN)

    row = F.struct("key", "size", "expected", "rows", "base", "more")
    open_rows = nodes.filter(~settled).join(blocks, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", F.pmod(F.xxhash64(F.lit(seed), "key", "size"), F.col("blocks")).alias("block"), row.alias("row"),
        F.col("size").cast("double").alias("size"), (F.col("part") * F.col("size")).alias("part"))
    done = [nodes.filter(settled).select("source", row.alias("row"), F.lit(0).alias("extra"))]
    for level in range(levels):
        chance = _uniform(F.lit(seed), F.lit(level), F.col("row.key"), F.col("row.size"))
        item = F.struct(chance.alias("chance"), "row", "size", "part")
        item_type = open_rows.select(item.alias("i")).schema["i"].dataType.simpleString()
        start = F.struct(F.lit(None).cast(item_type).alias("open"), F.array().cast(f"array<{item_type}>").alias("done"))
        reduced = saved(open_rows.groupBy("source", "block").agg(F.aggregate(F.sort_array(F.collect_list(item)), start, _pair).alias("state")),
                        f"mixing_level_{level}")
        done.append(reduced.select("source", F.explode("state.done").alias("d")).select(
            "source", "d.row", (F.col("d.part") > 0).cast("int").alias("extra")))
        open_rows = reduced.select("source", F.floor(F.col("block") / FAN_IN).alias("block"), "state.open.row", "state.open.size", "state.open.part")
    last = _uniform(F.lit(seed), F.lit(levels), F.col("row.key"), F.col("row.size"))
    done.append(open_rows.select("source", "row", (last * F.col("size") < F.col("part")).cast("int").alias("extra")))

    decided = reduce(DataFrame.unionByName, done).select("source", "row.*", (F.col("row.more") + F.col("extra")).alias("up"))
    up, down = F.col("base") + 1, F.col("base")
    each = F.concat(F.array_repeat(up, F.col("up").cast("int")), F.array_repeat(down, (F.col("rows") - F.col("up")).cast("int")))
    return decided.select("key", "source", "size", "expected", F.explode(each).alias("copies"))


def mix_sources(docs: DataFrame, key: Column, text: str = "text", source: str = "source", **targets) -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target`` and whole ``copies`` of every document.

    Null texts have no words and are taken as the others are; a source without words has
    target 0 and no copies. Repeated rows share their copies. Only these columns are read.
    """
    sizes = docs.select(key.alias("key"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
    sizes = saved(sizes, "mixing_sizes")
    aims = source_targets(sizes, **targets).withColumnRenamed("source", "of")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    aimed = saved(aims, "mixing_targets")
    joined = sizes.join(aimed, F.col("source").eqNullSafe(F.col("of")))
    copies = round_copies(joined.select("key", "source", "size", expected.alias("expected")))
    return copies.join(aimed, F.col("source").eqNullSafe(F.col("of"))).select("key", "size", "source_size", "target", "copies")
