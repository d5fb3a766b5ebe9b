"""Mix sources of documents to target weights.

Each source has a weight and may be repeated a limited number of times
(epochs). A source whose share of the mix exceeds its limit is clamped to it,
and the others share the excess by weight, until no target is above its
limit. Every document of a source is then taken the same whole number of
times, and a seeded choice of them once more for the fraction that is left.

The choice hashes a document's key into one of BINS bins and takes whole
bins, so it can be told from the row itself: texts are never shuffled, and a
source with a third of all rows is as cheap as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import written

# A source's mix differs from its target by half a bin or half a document at most.
BINS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(documents: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point with NULL last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (documents.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, weights)), turn + 1)
                    .cast("double").alias("weight")))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: float) -> DataFrame:
    """Each source's share of the summed sizes, as (source, source_size, target).

    `sizes` has (source, source_size), `weights` (source, weight). Going through
    the sources from the one that reaches its limit first, a source is clamped
    if its limit is at most its share by weight of what the clamped ones leave;
    the first that isn't clamped sets the amount per weight for the rest.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    all_sources = Window.partitionBy()  # one row per source
    order = all_sources.orderBy("fills_at", F.col("source").asc_nulls_last())
    weighted = (
        sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                F.sum("source_size").over(all_sources).alias("total"), limit.alias("limit"))
        .withColumn("fills_at", F.when(F.col("weight") > 0, F.try_divide("limit", "weight"))
                    .otherwise(F.lit(float("inf")))))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = (weighted.withColumn("per_weight", F.try_divide(left, F.sum("weight").over(after)))
              .withColumn("clamped", (F.col("weight") > 0) & (F.col("fills_at") <= F.col("per_weight"))))
    level = F.first(F.when(~F.col("clamped"), F.col("per_weight")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.when(F.col("clamped"), F.col("limit")).otherwise(
        F.least("limit", F.col("weight") * F.coalesce(level, F.lit(0.0))))
    return shared.select("source", "source_size", share.alias("target"))


def mix_sources(documents: DataFrame, weights: DataFrame, size: Column,
                max_epochs: float = 3.0, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Every document with the number of times the mix takes it.

    Adds `size`, `source_size`, `target` (its source's) and `copies`, in place of
    any columns of these names. A NULL source is a source; one without a weight
    is not taken. Rows with the same key are taken equally often. An empty table
    gives an empty result. The same rows, weights and seed give the same mix.
    """
    documents = documents.withColumn("size", size).drop("source_size", "target", "copies")
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BINS)).cast("int")
    bins = written(documents.groupBy("source", draw.alias("bin")).agg(F.sum("size").alias("bin_size")), "mix-bins")
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)

    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    upto = Window.partitionBy("source").orderBy("bin")  # BINS rows at most
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    best = F.min(F.struct(F.abs(F.col("upto") - rest), (F.col("bin") + 1).alias("bins")))
    plan = (
        bins.withColumn("upto", F.sum("bin_size").over(upto)).alias("b")
        .join(targets.withColumn("whole", whole).alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .groupBy("t.source", "source_size", "target", "whole")
        .agg(best.alias("best"))
        # No bin at all may come nearer to the rest than any number of them.
        .select(F.col("source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"),
                F.when(F.col("best.col1") < rest, F.col("best.bins")).otherwise(0).alias("_bins")))
    copies = (F.col("_whole") + (draw < F.col("_bins")).cast("int")).cast("int")
    return (documents.join(plan, documents["source"].eqNullSafe(plan["_source"]))
            .withColumn("copies", copies).drop("_source", "_bins", "_whole"))
