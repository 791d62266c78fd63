"""Exact duplicates by progressive refinement: length, then a prefix's hash, then the full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerflow.llm.frames import BLANKS, free_names, saved, without

# Keys shared by several texts are passed on as slot numbers. Their count bounds what is broadcast.
SLOTS = 1 << 20
PREFIX = 256


def normalised(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return without(F.coalesce(F.col(text), F.lit("")), BLANKS)


def _slot(*key: Column) -> Column:
    # Not pmod, which might be null: Spark would then test, and so compute, the key once more.
    return F.xxhash64(*key).bitwiseAND(F.lit(SLOTS - 1))


def _shared(rows: DataFrame, *key: Column) -> DataFrame:
    """Slots of the keys that more than one row has: ``SLOTS`` rows at most."""
    keys = rows.select(*(k.alias(f"k{i}") for i, k in enumerate(key)))
    names = [F.col(c) for c in keys.columns]
    return keys.groupBy(*names).count().filter("count > 1").select(_slot(*names).alias("slot")).distinct()


def mark_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``, one row for each input row.

    Texts are equal when they are the same after white space is deleted; null counts as
    empty. Of equal texts the row with the longest original text stays, then the one with
    the smallest id (null ids last); of rows equal in both, exactly one stays. Input
    columns that have one of the three names are replaced. An empty table gives an empty
    result.

    Only rows whose length and then whose prefix occur elsewhere are hashed in full, and
    only these are shuffled; all others are passed through from the scan. The broadcast
    slots merely select rows to look at more closely, so that clashes cost time, not
    correctness.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    own, slot, full, chars, copy, best = free_names(docs, "own", "slot", "full", "chars", "copy", "best")
    norm = normalised(text)
    keys = saved(docs.select(F.length(norm).alias("length"), F.xxhash64(F.left(norm, F.lit(PREFIX))).alias("prefix")), "text_lengths")
    by_length = F.broadcast(_shared(keys.select("length"), F.col("length")))
    alike = keys.join(by_length, _slot(F.col("length")) == by_length["slot"], "left_semi")
    by_prefix = _shared(alike, F.col("length"), F.col("prefix")).withColumnRenamed("slot", slot)

    placed = docs.withColumn(own, _slot(F.length(norm), F.xxhash64(F.left(norm, F.lit(PREFIX)))))
    shared = F.broadcast(by_prefix)
    single = placed.join(shared, F.col(own) == F.col(slot), "left_anti").select(
        *docs.columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))

    several = placed.join(shared, F.col(own) == F.col(slot), "left_semi").select(
        *docs.columns, F.sha2(norm, 256).alias(full), F.coalesce(F.length(text), F.lit(0)).alias(chars))
    order = F.struct((-F.col(chars)).alias("chars"), F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"))
    groups = several.groupBy(full).agg(F.count("*").alias("group_size"), F.min(order).alias(best))
    same = Window.partitionBy(full, id_col, chars).orderBy(chars)
    marked = several.withColumn(copy, F.row_number().over(same)).join(groups, full).select(
        *docs.columns, F.col(best)["id"].alias("keep_id"), "group_size",
        ((F.col(copy) == 1) & (-F.col(chars) == F.col(best)["chars"]) & F.col(id_col).eqNullSafe(F.col(best)["id"])).alias("kept"))
    return single.unionByName(marked)
