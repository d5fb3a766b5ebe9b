"""Samples of a bounded size that are the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, key: list[str], size: int) -> DataFrame:
    """The `size` rows whose keys have the smallest hashes, all rows if they are fewer.

    Far larger hashes are left out before the rows are put in order, so what reaches
    one task depends on `size` and not on how many partitions there are.
    """
    total = rows.count()
    share = min(1.0, (2 * size + 1000) / max(total, 1))
    place = F.xxhash64(*key)
    low = rows.where(place < F.lit(int((share - 0.5) * 2**64))) if share < 1 else rows
    return low.orderBy(place, *key).limit(size)
