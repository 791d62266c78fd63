"""Jobs over the tables of a folder, one for each text operator: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerflow.llm import (bpe, exact_dedup, html_text, language, mixing, personal_data, quality_ranking, quality_rules,
                          secret_scan, set_join, spelling, vector_codes, vector_search)
from enerflow.llm.frames import join_spans, read_table

WORD_VOCABULARY = "word_bpe_49k.json"
# Every so many embeddings one is looked up among all others.
QUERY_EVERY = 50
# One in so many words of a document loses a letter before spelling variants are sought.
MISPRINT = 97


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the hash of its text without white space."""
    marked = exact_dedup.mark_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.sha2(exact_dedup.normalised("text"), 256).alias("text_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document, with its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), F.col("doc_id"))
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))


def encode_words(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, ids and decoded text of every document as digests. ``tokenizers`` is the
    folder of vocabulary files, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), path, decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition measures of every document, and whether the rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, cards, phone numbers and added spans of every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    rules = {kind: F.col(kind) for kind in personal_data.KINDS}
    return found.select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in rules),
        F.sha2(join_spans(rules), 256).alias("base_sha256"), join_spans(rules | {"added": F.col("added")}).alias("spans"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by its id's checksum."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and its probability for every document; a third of them is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(3, 1).alias("held_out"))
    model = language.train_on(docs.filter("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction for every document; a quarter of them is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", _held_out(4, 2).alias("held_out"))
    model = quality_ranking.train_on(docs, read_table(spark, folder, "labels").filter(~_held_out(4, 2)))
    return quality_ranking.rank(docs, model).select("doc_id", "held_out", "score", "predicted")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and component of near copies for every document."""
    return set_join.link_similar(read_table(spark, folder, "documents")).drop("component_key")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned secrets, access keys, long hexadecimal strings and added spans of every document."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    rules = {kind: F.col(kind) for kind in secret_scan.KINDS}
    return found.select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in rules),
        F.sha2(join_spans(rules), 256).alias("base_sha256"), join_spans(rules | {"added": F.col("added")}).alias("spans"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its squared error, that of all embeddings of its label and the codebooks' hash."""
    found = vector_codes.compress(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth one."""
    found = vector_search.top_products(read_table(spark, folder, "embeddings"), F.col("id") % QUERY_EVERY == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with its number of near words, the form it is a variant of and that form's root."""
    return spelling.group_variants(read_table(spark, folder, "documents"), misprint=MISPRINT)
