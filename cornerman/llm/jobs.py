"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cornerman.llm import (chat, decontaminate, language_id, mixing, ngram_join, pii, sharding, suffix_tree, vector_codes as codes,
                           vector_dedup, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each document's words that repeat passages of benchmark items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"), "spans")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 40 shards of equal counts."""
    return sharding.shard_documents(_table(spark, folder, "documents"), 40)


def ngram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are 85% alike or more."""
    return ngram_join.ngram_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with target source weights takes each document."""
    return mixing.mix(_table(spark, folder, "documents"))


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of emails, machine addresses, card and phone numbers in every document."""
    return pii.find_identifiers(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vector_dedup.near_vectors(_table(spark, folder, "embeddings"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with a legal order of roles, rendered turn by turn."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every crawled page; letters are learned from the labelled documents."""
    pages = language_id.page_parts(_table(spark, folder, "pages"))
    return language_id.identify(pages, _table(spark, folder, "documents"), id="page_id", declared="declared", host="host", suffix="suffix")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all texts; a seventh of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return suffix_tree.score_texts(_table(spark, folder, "documents"), held_out)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings and what they lose."""
    return codes.compress(_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of all embeddings."""
    return whitening.whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
