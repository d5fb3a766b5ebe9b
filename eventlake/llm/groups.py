"""Compare the members of groups of any size, and follow links to components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import shared_root


def paired_blocks(rows: DataFrame, group: list[str], member: str, blocks: Column) -> DataFrame:
    """Cut each group into blocks and pair them, so that any two members meet.

    `blocks` is an aggregate that gives a group's number of blocks. Adds `block`,
    the row's own, and the pair `first_block` <= `second_block` it is a copy for:
    members of different blocks meet in one pair, those of the same block in the
    pair of the block with itself. A group of n blocks has n copies of each row.
    """
    counts = rows.groupBy(*group).agg(F.greatest(blocks.cast("int"), F.lit(1)).alias("_blocks"))
    return (
        rows.join(counts, group)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"first_block": F.least("block", "_other"), "second_block": F.greatest("block", "_other")})
        .drop("_blocks", "_other"))


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest row that each row can reach."""
    lowest = np.arange(len(linked))
    while True:
        near = np.where(linked, lowest, len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(lowest, near)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def connected_components(links: DataFrame) -> DataFrame:
    """Give (node, component) for every node of the links (a, b): the smallest node it can reach.

    Each round ties every node's larger neighbours to its smallest one, then its
    smaller neighbours, until only stars around the components' smallest nodes
    are left. The rounds grow with the logarithm of the longest path. Rounds are
    written to the checkpoint folder, and only their count and a checksum reach
    the driver.
    """
    def towards_smallest(edges: DataFrame, keep: Column) -> DataFrame:
        nearest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return edges.join(nearest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))

    shared_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = towards_smallest(both, F.col("b") > F.col("a")).where("a > b").distinct()
        to_low = large.groupBy("a").agg(F.min("b").alias("b"))
        small = towards_smallest(large, F.col("b") > F.col("low"))
        edges = small.union(to_low).where("a > b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
