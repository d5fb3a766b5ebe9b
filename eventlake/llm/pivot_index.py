"""Near-duplicate embeddings, found by the order of their nearest pivots.

Pivots are vectors of a sample that lie far from each other. Each vector is
described by its few nearest pivots, and each pivot lists the vectors that
name it. Vectors that point nearly the same way name mostly the same pivots,
so two vectors of a list are compared when they share enough pivots.

The pivots grow with the square root of the rows. So do the lists, and the pairs
in them grow far more slowly than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.groups import connected_components, local_components, paired_blocks
from eventlake.llm.vectors import as_matrix, dimension, sample_matrix
from eventlake.session import written

FEWEST_PIVOTS = 128
MOST_PIVOTS = 16_384  # what the driver can choose in a minute; beyond it, lists get longer
TILE_PIVOTS = 2_048
TILE_PRODUCTS = 4_000_000


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of the sample, each the farthest from those chosen before it."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen = [0]
    nearest = unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def nearest_pivots(matrix: np.ndarray, axes: np.ndarray, named: int) -> np.ndarray:
    """The pivots nearest to each vector, nearest first."""
    named, rows = min(named, len(axes)), TILE_PRODUCTS // len(axes)
    found = [np.empty((0, named), np.int32)]
    for start in range(0, len(matrix), rows):
        away = -(matrix[start:start + rows] @ axes.T)
        some = np.argpartition(away, named - 1, axis=1)[:, :named]
        order = np.argsort(np.take_along_axis(away, some, 1), axis=1, kind="stable")
        found.append(np.take_along_axis(some, order, 1).astype(np.int32))
    return np.concatenate(found)


def shared_pivots(nearest: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """How many of the counted pivots each two rows both name."""
    row = np.nonzero(counted)[0]
    values, column = np.unique(nearest[counted], return_inverse=True)
    shared = np.zeros((len(nearest), len(nearest)), np.float32)
    for start in range(0, len(values), TILE_PIVOTS):
        inside = (column >= start) & (column < start + TILE_PIVOTS)
        names = np.zeros((len(nearest), min(TILE_PIVOTS, len(values) - start)), np.float32)
        names[row[inside], column[inside] - start] = 1
        shared += names @ names.T
    return shared


def near_duplicates(vectors: DataFrame, threshold: float, pivots: int | None = None, named: int = 8, shared: int = 2,
                    block_rows: int = 2_048) -> DataFrame:
    """Links and components of vectors with equal labels, as (vec_id, n_links, component_id, kept).

    `vectors` has `vec_id`, `embedding` and `label`. Two vectors link when their
    labels are equal and their cosine is at least the threshold. `n_links` counts
    a vector's links, `component_id` is the smallest vec_id it can reach by
    links, and `kept` marks that one. Vectors without a label, and those that are
    NULL, zero, of an unusual length or not finite, link with nothing.

    Equal vectors are compared once and counted as often as they occur. A list of
    any length is cut into blocks that meet in pairs, and a pair of vectors is
    compared only in the list of the first pivot that both name. Unless given, there
    are twice as many pivots as the square root of the rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding", "label")
    length = dimension(vectors)
    if pivots is None:
        pivots = min(max(2 * math.isqrt(vectors.count()), FEWEST_PIVOTS), MOST_PIVOTS)
    sample = sample_matrix(vectors, length, max(5_000, 4 * pivots)) if length else np.empty((0, 0))
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    if not len(sample):
        return vectors.select("vec_id", *alone)
    axes = choose_pivots(sample, pivots)
    shared = min(shared, len(axes))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, at = as_matrix(batch.column("embedding"), length)
            nearest = nearest_pivots(matrix, axes, named)
            taken = batch.select(["label", "node", "copies", "embedding"]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(list(nearest), pa.list_(pa.int32()))],
                ["label", "node", "copies", "embedding", "nearest"])

    distinct = (vectors.where("label is not null and embedding is not null").groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    described = written(distinct.select("label", "node", "copies", "embedding").mapInArrow(
        describe, f"label {vectors.schema['label'].dataType.simpleString()}, node long, copies long, "
                  "embedding array<float>, nearest array<int>"), "pivots")

    def compare(block: pa.Table) -> pa.Table:
        pivot = block.column("pivot")[0].as_py()
        matrix, _ = as_matrix(block.column("embedding"), length)
        nodes, copies = (block.column(name).to_numpy() for name in ("node", "copies"))
        nearest = np.stack(block.column("nearest").to_numpy())
        own = block.column("block").to_numpy()
        same = block.column("first_block")[0] == block.column("second_block")[0]
        meets = ~np.eye(len(own), dtype=bool) if same else own[:, None] != own
        candidates = meets & (shared_pivots(nearest, nearest >= pivot) >= shared)
        candidates &= shared_pivots(nearest, nearest < pivot) == 0
        norms = np.linalg.norm(matrix, axis=1)
        linked = candidates & (matrix @ matrix.T / (norms[:, None] * norms) >= threshold)
        linked |= linked.T
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        return pa.table([nodes[some], linked @ copies[some], nodes[some][local_components(linked)]],
                        ["node", "links", "hub"])

    lists = described.withColumn("pivot", F.explode("nearest"))
    blocks = paired_blocks(lists, ["label", "pivot"], "node", F.ceil(F.count("*") / block_rows))
    found = written(blocks.groupBy("label", "pivot", "first_block", "second_block")
                    .applyInArrow(compare, "node long, links long, hub long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    classes = described.select("label", "embedding", "node", "copies").join(links, "node", "left").join(
        components, "node", "left")
    own = vectors.alias("v").join(classes.alias("c"), ["label", "embedding"], "left")
    component = F.coalesce("c.component", "c.node", "v.vec_id")
    return own.select(
        "v.vec_id", (F.coalesce(F.col("c.copies") - 1, F.lit(0)) + F.coalesce("c.links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("v.vec_id") == component).alias("kept"))
