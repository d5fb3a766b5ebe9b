"""Shuffle rows into shards whose places can be computed.

Rows are numbered from 0 in the order of given columns. A keyed Feistel
network permutes the numbers: it splits one into two digits and, in turn, adds
a hash of each digit to the other. The digits cover slightly more than the
rows, so a number that falls outside goes through the network again (cycle
walking). Place p is slot p // shards of shard p % shards: shard sizes differ
by one at most, and either way between row number and place takes no table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.words import mix
from eventlake.session import written

ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Permute numbers below `total`; `inverse` undoes it."""
    numbers = np.array(numbers, np.int64)
    high = max(1, math.isqrt(max(total - 1, 0)) + 1)
    low = max(1, -(-total // high))

    def noise(digit: np.ndarray, turn: int, modulus: int) -> np.ndarray:
        key = mix(np.array([seed * ROUNDS + turn + 1], np.int64).astype(np.uint64))
        return (mix(digit.astype(np.uint64) ^ key) % np.uint64(modulus)).astype(np.int64)

    def network(x: np.ndarray) -> np.ndarray:
        a, b = x // low, x % low
        sign = -1 if inverse else 1
        for turn in range(ROUNDS)[::sign]:
            if turn % 2:
                b = (b + sign * noise(a, turn, low)) % low
            else:
                a = (a + sign * noise(b, turn, high)) % high
        return a * low + b

    numbers = network(numbers)
    while len(outside := np.flatnonzero(numbers >= total)):
        numbers[outside] = network(numbers[outside])
    return numbers


def shard_and_slot(number: int, total: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """Where the row of a number lies."""
    place = int(permute(np.array([number]), total, seed)[0])
    return place % shards, place // shards


def row_number_at(shard: int, slot: int, total: int, shards: int, seed: int = 0) -> int:
    """The number of the row at a place."""
    return int(permute(np.array([slot * shards + shard]), total, seed, inverse=True)[0])


def number_rows(rows: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Add `row_number`, from 0 in the order of the columns; also return the count.

    Rows are sorted in ranges, each range is numbered in its own task, and the
    counts of the ranges before it are added: no task sees more than its range.
    Rows equal in `order_by` follow a hash of all their columns, so only equal
    rows can swap places; these are spread over ranges when they are many.
    """
    names = rows.columns
    order = [*order_by, "_hash", "_tie"]
    ranges = written(
        rows.withColumns({"_hash": F.xxhash64(*names), "_tie": F.monotonically_increasing_id()})
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select(*names, F.spark_partition_id().alias("_range"),
                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")), "numbered")
    counts = ranges.groupBy("_range").count()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = counts.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return (ranges.join(offsets, "_range")
            .select(*names, (F.col("_before") + F.col("_at")).alias("row_number")), total)


def shard_rows(rows: DataFrame, shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` to every row, in place of columns so named.

    NULLs sort first. Repeated rows each get a place of their own. An empty
    table gives an empty result; with fewer rows than shards, some stay empty.
    """
    numbered, total = number_rows(rows.drop("row_number", "shard", "slot"), order_by)

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    return (numbered.withColumn("_place", place("row_number"))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.floor(F.col("_place") / shards).cast("long")})
            .drop("_place"))
