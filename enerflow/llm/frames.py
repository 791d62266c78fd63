"""Small helpers shared by the text operators: reading, free column names, saved steps."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerflow.session import scratch_path

# The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted``, each with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` at most, which bounds what a step holds beside its input."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def join_spans(kinds: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, by start and then in the order of ``kinds``, joined by commas."""
    def listed(rank: int, kind: str) -> Column:
        said = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
        return F.transform(kinds[kind], lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), said(s).alias("said")))

    every = F.concat(*(listed(rank, kind) for rank, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.array_sort(every), lambda s: s["said"]), ",")


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, twice as many at most, the same ones on every run.

    Rows are chosen where they lie, by the hash of ``key``, so only the sample travels.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).limit(2 * rows)
