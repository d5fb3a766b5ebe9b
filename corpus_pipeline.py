"""Prepare a corpus for training: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. Its result is written as Parquet and read back as the
next one's `docs`, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import byte_bpe, mixing, ngram_join, secret_scan, toxicity
from eventlake.session import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Put a key of id and text in place of doc_id, which rows may share or lack."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("doc_id").alias("own_id"), *COLUMNS[1:])


def _with_own_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("own_id").alias("doc_id"), *COLUMNS[1:])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score below 0.3 for toxicity."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score_documents(docs.select(*COLUMNS), model).where("score < 0.3").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words.

    Of rows with the same doc_id and text, one stays. Texts without words are in no group.
    """
    docs = _with_row_keys(docs)
    groups = written(ngram_join.similar_documents(docs, size=5, percent=80), "near-duplicate-groups")
    kept = docs.join(groups.where("doc_id != component_id"), "doc_id", "left_anti")
    # Few rows repeat, so only their texts are shuffled.
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _with_own_ids(kept.join(repeated, "doc_id", "left_anti").union(once))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    docs = _with_row_keys(docs)
    clean = _with_own_ids(secret_scan.redact(docs, secret_scan.find_secrets(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(docs.select(*COLUMNS), mixing.cycled_weights(docs, (5, 2, 1)),
                               mixing.word_count(F.col("text")))
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
