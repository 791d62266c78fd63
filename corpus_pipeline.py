"""Prepares a training corpus from the ``documents`` table: one stage after the other, each saved.

    python corpus_pipeline.py --raw s3://bucket/raw --out s3://bucket/corpus
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerflow.llm import bpe, exact_dedup, language, mixing, set_join
from enerflow.llm.frames import free_names, read_table, saved
from enerflow.llm.jobs import WORD_VOCABULARY
from enerflow.session import build_session

# Texts are near copies if their sets of runs of so many words are similar to so many percent.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def _decide(docs: DataFrame, decisions: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` joined with ``decisions`` by id and text hash, and the names of three added columns:
    the decision, the number of a row among rows equal in id and text, and how many these are."""
    content, by, of, value, copy, copies = free_names(docs, "content", "by", "of", "value", "copy", "copies")
    rows = docs.withColumn(content, F.xxhash64("text"))
    same = Window.partitionBy("doc_id", content)
    rows = rows.withColumn(copy, F.row_number().over(same.orderBy(content))).withColumn(copies, F.count("*").over(same))
    decisions = decisions.select(F.col("doc_id").alias(of), F.col("content").alias(by), F.col("value").alias(value))
    return rows.join(decisions, F.col("doc_id").eqNullSafe(F.col(of)) & (F.col(content) == F.col(by)), "left"), [value, copy, copies]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those whose language the model can't tell."""
    return language.keep_identified(docs, language.train_on(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with the same text but for white space."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return exact_dedup.mark_duplicates(packed).filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group linked by similar word runs; documents without words all stay."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    linked = saved(set_join.link_similar(keyed, keep=("content",), words=NEAR_WORDS, percent=NEAR_PERCENT), "near_copies").filter("n_shingles > 0")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    best = linked.groupBy("component_key").agg(F.min(first).alias("best"), F.count("*").alias("rows")).filter("rows > 1")
    judged = linked.join(best, "component_key").select(
        "doc_id", "content", (first == F.col("best")).alias("value")).distinct()
    found, (value, copy, _) = _decide(docs, judged)
    return found.filter(F.col(value).isNull() | (F.col(value) & (F.col(copy) == 1))).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that every source reaches its share of the words."""
    key = F.struct("doc_id", F.xxhash64("text").alias("content"))
    mixed = mixing.mix_sources(docs, key).groupBy("key").agg(F.sum("copies").alias("value"))
    found, (value, copy, copies) = _decide(docs, mixed.select("key.*", "value"))
    # Rows equal in id and text share their copies as evenly as whole numbers allow.
    upto = lambda n: F.floor(F.col(value) * n / F.col(copies))
    taken = (upto(F.col(copy)) - upto(F.col(copy) - 1)).cast("int")
    (again,) = free_names(docs, "again")
    return found.filter(taken > 0).select(*docs.columns, F.explode(F.sequence(F.lit(1), taken)).alias(again)).drop(again)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), keep=("doc_id", "source"), decode=True)


STAGES = [("language", keep_known_languages), ("exact_copies", drop_exact_copies), ("near_copies", drop_near_copies),
          ("mix", mix_by_source), ("tokens", encode_tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each reads what the one before it has saved."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("--raw", required=True, help="folder with documents.parquet")
    parser.add_argument("--out", required=True, help="where to write the encoded corpus")
    options = parser.parse_args()
    run(build_session(), options.raw).write.parquet(options.out)
