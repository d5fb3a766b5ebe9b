"""Runnable jobs over the tables of a folder, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    byte_bpe, decontamination, fill_in_middle, hamming_search, mixing, ngram_join, pivot_index,
    secret_scan, sharding, suffix_dedup, token_counts, toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 5, 2 and 1 in turn and share as many words as there are.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents, mixing.cycled_weights(documents, (5, 2, 1)),
                               mixing.word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 40 and its slot there, in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(documents, 40, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document in a many-language vocabulary, as digests."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks, with_ids=False)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1024."""
    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts.count_tokens(_table(spark, tables_dir, "documents"), file.read(), limit=1024)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return hamming_search.nearest_neighbours(
        _table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0, k=20)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that point nearly the same way."""
    return pivot_index.near_duplicates(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 % of their runs of four words, by component."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets."""
    return secret_scan.find_secrets(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur in several documents."""
    return suffix_dedup.repeated_passages(_table(spark, tables_dir, "documents"), shortest=50)


def reorder_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests."""
    return fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"), with_output=False)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items too, in passages of ten words."""
    found = decontamination.contaminated_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
