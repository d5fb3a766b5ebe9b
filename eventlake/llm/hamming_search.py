"""Nearest neighbours by inner product, through an index of binary codes.

A rotation learned from a sample (iterative quantisation) turns each vector
into a code of up to 64 bits, one per rotated axis. Codes are cut into
substrings, and each substring has an index from its value to the rows that
hold it. Two codes within a Hamming radius r differ by at most r // m in one of
their m substrings (pigeonhole), so looking up all values that near to the
query's finds every code within the radius. The rows found are ranked by the
inner products of the original vectors.

The radius is learned with the rotation: it is the distance within which the
given share of the sample's true neighbours lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.vectors import as_matrix, dimension, sample_matrix

SUBSTRING_BITS = 16
QUERIES_AT_A_TIME = 256


@dataclass(frozen=True)
class BinaryCodes:
    """A learned rotation, and the radius to search."""

    axes: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A 64-bit code of each vector; unused bits are 0."""
        bits = vectors @ self.axes > 0
        return bits.astype(np.uint64) @ (np.uint64(1) << np.arange(bits.shape[1], dtype=np.uint64))


def learn_codes(sample: np.ndarray, neighbours: int, share: float, rounds: int = 30) -> BinaryCodes:
    """Fit the rotation to a sample of vectors, and the radius to its neighbours."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, vectors = np.linalg.eigh(unit.T @ unit)
    main = vectors[:, ::-1][:, :64]
    projected = unit @ main
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(rounds):  # the signs nearest to the rotation, then the rotation nearest to the signs
        left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (left @ right).T
    codes = BinaryCodes(main @ rotation, 0)
    queries = np.arange(min(len(sample), 500))
    products = sample[queries] @ sample.T
    products[queries, queries] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :min(neighbours, max(len(sample) - 1, 1))]
    bits = codes.encode(sample)
    distances = np.bitwise_count(bits[queries, None] ^ bits[nearest])
    return BinaryCodes(codes.axes, int(np.quantile(distances, share, method="higher")))


class SubstringIndex:
    """Codes by the value of each of their substrings."""

    def __init__(self, codes: np.ndarray, used_bits: int):
        self.codes = codes
        self.starts = range(0, used_bits, SUBSTRING_BITS)
        self.tables = [np.unique(self._part(codes, start), return_inverse=True) for start in self.starts]

    @staticmethod
    def _part(codes: np.ndarray, start: int) -> np.ndarray:
        return (codes >> np.uint64(start)).astype(np.uint16)

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """For each query and code, whether they are within the radius."""
        found = np.zeros((len(queries), len(self.codes)), bool)
        for start, (values, holder_of) in zip(self.starts, self.tables):
            near = np.bitwise_count(self._part(queries, start)[:, None] ^ values) <= radius // len(self.starts)
            found |= near[:, holder_of]
        return found & (np.bitwise_count(queries[:, None] ^ self.codes) <= radius)


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
             codes: BinaryCodes, k: int) -> list[np.ndarray]:
    """Columns query_id, vec_id and score of each query's best k among the vectors."""
    index = SubstringIndex(codes.encode(vectors), codes.axes.shape[1])
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(queries), QUERIES_AT_A_TIME):
        some, some_ids = queries[start:start + QUERIES_AT_A_TIME], query_ids[start:start + QUERIES_AT_A_TIME]
        asked, others, radius = codes.encode(some), some_ids[:, None] != ids, codes.radius
        found = index.within(asked, radius) & others
        enough = np.minimum(others.sum(axis=1), k)
        while len(few := np.flatnonzero(found.sum(axis=1) < enough)):  # a query far from all others looks wider
            radius += len(index.starts)
            found[few] = index.within(asked[few], radius) & others[few]
        products = np.where(found, some @ vectors.T, -np.inf)
        least = np.partition(products, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(some), -np.inf)
        # A matrix product rounds by position; sums row by row make equal vectors tie.
        slack = 1e-9 * np.linalg.norm(some, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
        query, row = np.nonzero(found & (products >= (least - slack)[:, None]))
        score = (some[query] * vectors[row]).sum(axis=1)
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        out.append((some_ids[query[rank < k]], ids[row[rank < k]], score[rank < k]))
    return [np.concatenate(parts) for parts in zip(*out)]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, recall: float = 0.97,
                       sample_rows: int = 10_000, block_rows: int = 8_192) -> DataFrame:
    """Each query's k nearest other rows by inner product, as (query_id, rank, vec_id, score).

    `vectors` has `vec_id` and `embedding`; the queries are those rows of it that
    `is_query` selects. Queries and rows meet in blocks, of which every pair is
    one task. Ties go to the smaller vec_id. Vectors that are NULL, zero, of an
    unusual length or not finite take no part. Every query gets k rows, or all
    others if they are fewer.
    """
    length = dimension(vectors)
    schema = "query_id long, vec_id long, score double"
    sample = sample_matrix(vectors, length, sample_rows) if length else np.empty((0, 0))
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(sample, k, recall)

    rows = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-total // block_rows) or 1, -(-asking // block_rows) or 1
    own = F.xxhash64("vec_id")
    sides = rows.select(
        "vec_id", "embedding", F.lit(False).alias("asks"), F.pmod(own, F.lit(row_blocks)).alias("row_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    ).union(rows.where("asks").select(
        "vec_id", "embedding", "asks", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))),
        F.pmod(own, F.lit(query_blocks))))

    def search(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        ids = block.column("vec_id").to_numpy()
        matrix, at = as_matrix(block.column("embedding"), length)
        asks, ids = asks[at], ids[at]
        return pa.table(_nearest(ids[asks], matrix[asks], ids[~asks], matrix[~asks], codes, k),
                        ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # k rows a block
    return (sides.groupBy("row_block", "query_block").applyInArrow(search, schema)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
