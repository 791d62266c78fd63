"""Codes in the raw feeds that match no reference list, with the listed code they probably stand for."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(code: str) -> Column:
    """The code without spaces at its ends, A to Z in lower case."""
    return F.translate(F.trim(code), ascii_uppercase, ascii_lowercase)


def _deletions(text: str) -> Column:
    """The text, and the text without each one of its characters."""
    return F.array_distinct(F.concat(F.array(text), F.transform(
        F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))


def edits(a: str, b: str) -> Column:
    """0 or 1 edits from text ``a`` to ``b``, NULL if it takes more; swapped neighbours are one edit."""
    cut = lambda text, start, size: F.substring(text, start, size)
    swapped = F.exists(F.when(F.length(a) > 1, F.sequence(F.lit(1), F.length(a) - 1)), lambda i: F.concat(
        cut(a, F.lit(1), i - 1), cut(a, i + 1, F.lit(1)), cut(a, i, F.lit(1)), cut(a, i + 2, F.length(a))) == F.col(b))
    return F.when(F.col(a) == F.col(b), 0).when((F.levenshtein(a, b) == 1) | swapped, 1)


def unlisted_codes(lost: DataFrame, listed: DataFrame) -> DataFrame:
    """``lost`` with ``likely_code``, ``edits`` and ``candidates``, sought in the column ``listed`` of its list.

    Both have a column ``list`` that tells which codes belong together. Codes within one edit are equal, or
    become equal if one character is left out of each, so an index of such shortened codes finds them
    without comparing all.
    """
    keys = lost.select("list", "code", _plain("code").alias("own")).distinct().withColumn("key", F.explode(_deletions("own")))
    index = listed.select("list", "listed", _plain("listed").alias("other")).distinct().withColumn("key", F.explode(_deletions("other")))
    pairs = keys.join(index, ["list", "key"]).select("list", "code", "listed", edits("own", "other").alias("edits")).filter(
        "edits is not null").distinct()
    counted = pairs.groupBy("list", "code", "edits").agg(F.min("listed").alias("likely_code"), F.count("*").alias("candidates"))
    best = counted.groupBy("list", "code").agg(F.min(F.struct("edits", "likely_code", "candidates")).alias("best"))
    return lost.join(best, ["list", "code"], "left").select(
        *lost.columns, F.col("best.likely_code").alias("likely_code"), F.col("best.edits").alias("edits"),
        F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"))


def unlisted_feed_codes(price_quotes: DataFrame, energy_series: DataFrame, indicator_values: DataFrame,
                        instruments: DataFrame, countries: DataFrame) -> DataFrame:
    """Each code of a raw feed that no list has, the rows lost with it, and the first of the most similar listed codes."""
    tickers = instruments.select(F.lit("instruments").alias("list"), F.col("ticker").alias("listed"))
    places = countries.select(F.lit("countries").alias("list"), F.col("eia_code").alias("listed"))
    feeds = [("price_quotes", price_quotes, "ticker", tickers), ("energy_series", energy_series, "country_region_id", places),
             ("indicator_values", indicator_values, "country_code", places)]
    lost = None
    for name, rows, column, known in feeds:
        codes = rows.groupBy(F.col(column).alias("code")).agg(F.count("*").alias("lost_rows"))
        missing = codes.join(known, F.col("code") == F.col("listed"), "left_anti").select(
            F.lit(name).alias("table_name"), F.lit("instruments" if known is tickers else "countries").alias("list"), "code", "lost_rows")
        lost = missing if lost is None else lost.unionByName(missing)
    listed = tickers.unionByName(places).filter("listed is not null")
    return unlisted_codes(lost, listed).select("table_name", "code", "lost_rows", "likely_code", "edits", "candidates")
