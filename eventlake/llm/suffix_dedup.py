"""Find passages that repeat across documents, by what suffixes begin with.

A passage repeats where two documents have suffixes that begin with the same
words, as many as the shortest passage sought. All suffixes of a corpus are far
more than the corpus, so those that can't repeat are left out first: in every
window as long as the shortest passage, the smallest hash of ANCHOR_WORDS words
in a row is its anchor. It depends on the words alone, so a window that repeats
has the same anchor in all its copies.

The suffixes whose first window has a repeated anchor are grouped by a hash of
that window. Those that several documents hold are the repeated passages; the
windows of a longer one overlap and become one. No passage is lost, and none is
found by chance but for collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.session import written

ANCHOR_WORDS = 16


def minimisers(hashes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text, each with the first and the end of the windows that choose it.

    Windows have `shortest` words and are numbered by their first word. A long run
    of one word has a single anchor.
    """
    if len(hashes) < shortest:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    size = min(ANCHOR_WORDS, shortest)
    anchors = words.shingle_hashes(hashes, size)
    windows = np.lib.stride_tricks.sliding_window_view(anchors, shortest - size + 1)
    chosen = windows.min(axis=1)
    first = np.flatnonzero(np.insert(chosen[1:] != chosen[:-1], 0, True))
    return first, np.append(first[1:], len(chosen)), chosen[first]


def repeated_passages(documents: DataFrame, shortest: int = 50) -> DataFrame:
    """Passages of at least `shortest` words that another document holds too.

    Gives (doc_id, first_word, end_word, n_words, other_id): the words of a
    document from number `first_word`, counted from 0, to before `end_word`, and
    one of the documents that share part of it. Overlapping passages are one.
    Words are compared without regard to the case of A to Z. NULL and short texts
    have no passages. Rows that share a doc_id count as one document.
    """
    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = [minimisers(hashes, shortest) for hashes in _texts(batch)]
            owners = np.repeat(np.arange(batch.num_rows), [len(first) for first, _, _ in found])
            first, end, anchors = (np.concatenate(parts) for parts in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners)), pa.array(first), pa.array(end),
                 pa.array(anchors.view(np.int64))], ["doc_id", "first", "end", "anchor"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            owners, places, ends, found = [], [], [], []
            for owner, (ranges, hashes) in enumerate(zip(batch.column("ranges"), _texts(batch))):
                if len(hashes) < shortest:
                    continue
                windows = words.shingle_hashes(hashes, shortest)
                chosen = np.zeros(len(windows) + 1, np.int64)
                for name, step in (("first", 1), ("end", -1)):
                    bounds = ranges.values.field(name).to_numpy()
                    # Rows that share a doc_id share their ranges, whatever their lengths.
                    np.add.at(chosen, np.minimum(bounds, len(windows)), step)
                place = np.flatnonzero(np.cumsum(chosen[:-1]))
                own = windows[place]
                # Equal windows in a row, as in a long run of one word, are one entry.
                new = np.append(True, (own[1:] != own[:-1]) | (np.diff(place) > 1))[:len(place)]
                owners.append(np.full(new.sum(), owner))
                places.append(place[new])
                ends.append(place[np.append(new[1:], True)[:len(place)]] + shortest)
                found.append(own[new])
            if owners:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.concatenate(owners))), pa.array(np.concatenate(places)),
                     pa.array(np.concatenate(ends)), pa.array(np.concatenate(found).view(np.int64))],
                    ["doc_id", "first_word", "end_word", "window"])

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    anchors = written(documents.mapInArrow(anchor, "doc_id long, first long, end long, anchor long"), "anchors")
    # As tables of their own, so that a join can split an anchor or a window with very many holders.
    repeated = written(_held_by_several(anchors, "anchor").select("anchor"), "repeated-anchors")
    ranges = (anchors.join(repeated, "anchor", "left_semi").groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "end")).alias("ranges")))  # one document's
    windows = written(documents.join(ranges, "doc_id").mapInArrow(
        cut, "doc_id long, first_word long, end_word long, window long"), "windows")
    shared = written(_held_by_several(windows, "window"), "repeated-windows")
    matches = windows.join(shared, "window").select(
        "doc_id", "first_word", "end_word",
        F.when(F.col("a") == F.col("doc_id"), F.col("b")).otherwise(F.col("a")).alias("other_id"))

    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")  # one document's
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("_starts", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
            .withColumn("_passage", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "_passage")
            .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                 F.min("other_id").alias("other_id"))
            .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"),
                    "other_id"))


def _held_by_several(rows: DataFrame, key: str) -> DataFrame:
    """The keys that more than one document holds, with the smallest (a) and largest (b) doc_id."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Word hashes of each text."""
    data, bounds = words.text_bytes(batch.column("text"))
    starts, ends, first = words.word_spans(data, bounds)
    hashes = words.word_hashes(data, starts, ends)
    return (hashes[begin:end] for begin, end in zip(first[:-1], first[1:]))
