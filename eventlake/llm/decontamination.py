"""Find documents that hold passages of benchmark items, by winnowing.

Of every GRAM_WORDS words in a row, a hash is taken, and of all such hashes in a
window, the smallest is the window's fingerprint. It depends on the words alone,
so a window that a document shares with an item has the same fingerprint in
both. Documents and items are joined on fingerprints, each match is extended to
the windows that chose the fingerprint, and those that an item really holds
count. No shared window is lost, however common it is, and none is found by
chance but for collisions of 64-bit hashes.

An item with fewer words than a window is a window of its own length.

Most documents share nothing with any item. A bitmap of the items' fingerprints,
of FILTER_BITS bits however many items there are, keeps nearly all other
fingerprints from leaving the task that reads the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.session import written

GRAM_WORDS = 5
# 4 MB, the most that is sent to the driver and to each executor.
FILTER_BITS = 1 << 25

# A word is a run of digits, letters and characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_FOUND = "struct<gram:long,start:int,size:int,passage:long>"


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest gram hash of every window of a text, by the window's first word."""
    grams = words.shingle_hashes(hashes, min(GRAM_WORDS, window))
    count = len(hashes) - window + 1
    smallest = grams[:count].copy()
    for k in range(1, len(grams) - count + 1):
        np.minimum(smallest, grams[k:k + count], out=smallest)
    return smallest


def _windows(hashes: np.ndarray, sizes: list[int], wanted: np.ndarray | None) -> list[tuple]:
    """(fingerprint, first word, words, hash) of a text's windows, of those with a wanted fingerprint."""
    found = []
    for size in sizes:
        if size <= len(hashes):
            grams = fingerprints(hashes, size)
            start = np.arange(len(grams)) if wanted is None else np.flatnonzero(_marked(wanted, grams))
            if len(start):
                passages = words.shingle_hashes(hashes, size)[start]
                found.append((grams[start], start, np.full(len(start), size), passages))
    return found


def _marked(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bit = grams % np.uint64(FILTER_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bitmap(grams: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, in FILTER_BITS bits."""
    bit = F.pmod("gram", F.lit(FILTER_BITS))
    size = 1 << 15  # bits in one of Spark's bitmaps
    parts = (grams.select(F.floor(bit / size).cast("int").alias("part"), (bit % size).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = np.zeros(FILTER_BITS >> 3, np.uint8)
    for row in parts:
        bitmap[row["part"] * size >> 3:(row["part"] + 1) * size >> 3] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _hashed(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Word hashes of each text of a batch."""
    data, bounds = words.text_bytes(batch.column("text"))
    starts, ends, first = words.word_spans(data, bounds, _IN_WORD)
    hashes = words.word_hashes(data, starts, ends)
    return (hashes[begin:end] for begin, end in zip(first[:-1], first[1:]))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every window of every item, as (item_id, gram, start, size, passage)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            for row, hashes in enumerate(_hashed(batch)):
                for gram, start, size, passage in _windows(hashes, [min(window, len(hashes))], None) if len(hashes) else ():
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item_id").take(pa.array(np.full(len(gram), row))), pa.array(gram.view(np.int64)),
                         pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(passage.view(np.int64))],
                        ["item_id", "gram", "start", "size", "passage"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, gram long, start int, size int, passage long")


def _covered(hits: DataFrame) -> DataFrame:
    """Words that lie in any of a document's windows, as (key, n_hit)."""
    in_order = Window.partitionBy("key").orderBy("start", "end")  # one document's
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0))), F.lit(0))
    return (hits.select("key", "start", (F.col("start") + F.col("size")).alias("end"))
            .withColumn("new", new).groupBy("key").agg(F.sum("new").alias("n_hit")))


def contaminated_documents(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with the items, as (doc_id, n_words, n_hit, item_ids).

    `documents` has doc_id and text, `items` item_id and text. `n_hit` counts a
    document's words inside passages of `window` words that an item holds too,
    `item_ids` lists those items as sorted strings. Words are compared without
    regard to the case of A to Z and to what stands between them. Texts that are
    NULL or have no words share nothing. Every row of `documents` gives one row;
    rows with the same doc_id and text have the same result. Items that share an
    item_id count as one, and one without an id marks words but isn't listed.
    """
    held = written(_item_windows(items, window), "item-windows")
    sizes = [row["size"] for row in held.select("size").distinct().collect()]  # `window` at most
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(held))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            counts, lengths, found = [], [], []
            for hashes in _hashed(batch):
                hits = _windows(hashes, sizes, bitmap.value)
                counts.append(len(hashes))
                lengths.append(sum(len(gram) for gram, *_ in hits))
                found += hits
            gram, start, size, passage = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.uint64)] * 4
            hits = pa.StructArray.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(passage.view(np.int64))], ["gram", "start", "size", "passage"])
            offsets = np.cumsum([0, *lengths]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), hits)], ["doc_id", "digest", "n_words", "hits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = (documents.select("doc_id", F.xxhash64("text").alias("digest"), "text")
               .mapInArrow(scan, f"doc_id {kind}, digest long, n_words long, hits array<{_FOUND}>"))
    # Id and digest tell texts apart where rows share an id, and a struct of them equals itself even if one is NULL.
    scanned = written(scanned.select("doc_id", "n_words", "hits", F.struct("doc_id", "digest").alias("key")), "scanned")

    matches = (scanned.where(F.size("hits") > 0).dropDuplicates(["key"]).select("key", F.inline("hits"))
               .join(held.select("gram").distinct(), "gram", "left_semi"))
    hits = written(matches.join(held.select("passage").distinct(), "passage", "left_semi")
                   .select("key", "start", "size", "passage"), "shared-windows")

    # Copies of a text share their passages, so items are looked up once for all of them.
    sets = hits.groupBy("key").agg(F.array_sort(F.collect_set("passage")).alias("passages"))  # one document's
    sets = written(sets.withColumn("set", F.struct(F.xxhash64("passages"), F.hash("passages"))), "passage-sets")
    items_of = (sets.dropDuplicates(["set"]).select("set", F.explode("passages").alias("passage"))
                .join(held.select("passage", "item_id").distinct(), "passage")
                .groupBy("set").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    found = _covered(hits).join(sets.select("key", "set"), "key").join(items_of, "set")
    return (scanned.select("doc_id", "n_words", "key").join(found, "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
