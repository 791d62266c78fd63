"""Quality rules: measures of a text, before and after the lines that many documents of its host repeat are removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerflow.llm.frames import BLANKS, free_names, saved, without

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
# A line of a text is boilerplate if more than this share of its host's other texts have it too.
MOST_SHARE = 0.1
# A document that keeps less than this share of its words is rejected, however many these are.
LEAST_LEFT = 0.3
WINDOW = 3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: words inside a three-word window that occurs twice or more, each counted once."""
    hashes, ordered = free_names(df, "hashes", "ordered")
    word = F.col(words)
    window = F.transform(word, lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)))
    df = df.withColumn(hashes, F.slice(window, 1, F.greatest(F.size(word) - (WINDOW - 1), F.lit(0))))
    # Only texts with a repeated window pay for sorting the windows with their places.
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn(ordered, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed))
    again = F.filter(ordered, lambda x, k: x["h"].eqNullSafe(F.get(F.col(ordered), k - 1)["h"])
                     | x["h"].eqNullSafe(F.get(F.col(ordered), k + 1)["h"]))
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda x: x["i"])), F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, i: F.struct((seen["words"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("words"), i.alias("last")))
    return df.withColumn(out, F.coalesce(covered["words"], F.lit(0)).cast("bigint")).drop(hashes, ordered)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    and ``base_failed`` (too few words, or too many of them in repeated windows).

    A null text has no words. Input columns with one of these names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    body, words = free_names(docs, "body", "words")
    df = docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn(words, _words(F.col(body)))
    lines = F.filter(F.split(F.col(body), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = _repeated_words(df, words, "n_repeat_words")
    return df.select(
        *docs.columns, F.size(words).cast("bigint").alias("n_words"),
        F.length(without(F.col(body), BLANKS)).cast("bigint").alias("word_chars"),
        (F.length(body) - F.length(without(F.col(body), SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"), "n_repeat_words",
        ((F.size(words) < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.size(words))).alias("base_failed"))


def _line_key(line: Column) -> Column:
    """Equal for lines that differ in case and white space only."""
    return F.xxhash64(F.lower(without(line, BLANKS)))


def repeated_lines(docs: DataFrame, text: str = "text", host: str = "source", most_share: float = MOST_SHARE) -> DataFrame:
    """``host`` and ``lines``: the keys of the lines that more than ``most_share`` of the host's other
    texts have too, each with the hash of the ``first`` text that has it. Hosts without such lines have no row.

    Copies of a text count once, and so does a line that one text repeats. As each line is in that
    share of the texts, a host's list is no longer than the lines of a few average texts.
    """
    texts = docs.dropna(subset=[text]).select(F.col(host).alias("host"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    lines = texts.select("host", "content", F.explode(F.split("text", "\n")).alias("line")).filter(without(F.col("line"), BLANKS) != "")
    lines = lines.select("host", "content", _line_key(F.col("line")).alias("line")).distinct()
    sizes = texts.select("host", "content").distinct().groupBy(F.col("host").alias("at")).agg(F.count("*").alias("texts"))
    common = lines.groupBy("host", "line").agg(F.count("*").alias("count"), F.min("content").alias("first")).filter("count > 1")
    common = common.join(sizes, F.col("host").eqNullSafe(F.col("at"))).filter(F.col("count") - 1 > most_share * (F.col("texts") - 1))
    return common.groupBy("host").agg(F.collect_list(F.struct("line", "first")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, text: str = "text", host: str = "source", most_share: float = MOST_SHARE,
                          out: str = "clean_text") -> DataFrame:
    """``docs`` with ``out``: the text without the lines that its host repeats, null if it has none of them.

    All occurrences of a line go. The first text with such a line, by hash, keeps it, so of a group
    of near copies, which share all their lines, one text stays whole. Rows without a host form one host.
    """
    docs = docs.drop(out)
    content, of, lines, found = free_names(docs, "content", "of", "lines", "found")
    # Saved, the lists have a known size, and Spark need not shuffle the texts to join short ones.
    common = saved(repeated_lines(docs, text, host, most_share), "repeated_lines").select(
        F.col("host").alias(of), F.col("lines").alias(lines))
    joined = docs.withColumn(content, F.xxhash64(text)).join(common, F.col(host).eqNullSafe(F.col(of)), "left")
    parts = F.split(F.col(text), "\n")
    others = F.transform(F.filter(lines, lambda x: x["first"] != F.col(content)), lambda x: x["line"])
    joined = joined.withColumn(found, F.array_intersect(F.transform(parts, _line_key), others))
    rest = F.filter(parts, lambda line: ~F.array_contains(F.col(found), _line_key(line)))
    return joined.select(*docs.columns, F.when(F.size(found) > 0, F.array_join(rest, "\n")).alias(out))


def apply_rules(docs: DataFrame, text: str = "text", host: str = "source", most_share: float = MOST_SHARE,
                least_left: float = LEAST_LEFT) -> DataFrame:
    """``docs`` with the measures of ``measure_texts``, ``removed_words``, ``clean_text`` and ``kept``.

    ``clean_text`` is the text without its host's boilerplate lines. A document is rejected if its
    own measures fail, if those of the clean text do, or if that has fewer than ``least_left`` of
    the words. Repeated rows get equal results; an empty table gives an empty result.
    """
    docs = remove_repeated_lines(docs.drop("removed_words", "kept"), text, host, most_share)
    measured = measure_texts(docs, text)
    clean = F.col("clean_text")
    # The same measures again, of what is left of the text.
    left = measure_texts(measured.select(F.struct("*").alias("whole"), clean), "clean_text")
    whole = F.col("whole")
    good = ~F.col("base_failed") & (F.col("n_words") >= least_left * whole["n_words"])
    return left.select(
        *(whole[c].alias(c) for c in measured.columns if c != "clean_text"),
        F.when(clean.isNotNull(), whole["n_words"] - F.col("n_words")).otherwise(F.lit(0)).cast("bigint").alias("removed_words"),
        F.coalesce(clean, whole[text]).alias("clean_text"), (~whole["base_failed"] & (clean.isNull() | good)).alias("kept"))
