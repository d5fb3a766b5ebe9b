"""Join documents whose sets of word n-grams nearly agree (Jaccard similarity).

The overlaps of all documents are the product of the document by n-gram
incidence matrix with its transpose. It is computed in blocks, and only where
the sizes of the sets leave room for a link:

1. Documents with equal sets form a class and are compared once.
2. A linked pair of sets of about n n-grams shares at least a share t of them,
   so among the n - t * n + k smallest hashes of either, at least k are common
   to both. A class with fewer of these in any other class has no link.
3. The remaining classes are grouped by common n-grams, the rarest of each
   class first: a linked pair has one of the first n - t * n + 1 in common.
4. In each group, blocks of classes are multiplied tile by tile of n-grams.
   Overlaps add up, and a row leaves the product once none of its pairs can
   still reach the bound.

All bounds are exact: no link is lost, and none is found by chance but for
collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.llm.groups import connected_components, local_components, paired_blocks
from eventlake.session import written

# n-grams that a task holds at a time, of many documents or of one block's.
COLUMN_ENTRIES = 1_000_000
BLOCK_ENTRIES = 500_000
BLOCK_ROWS = 750
TILE_COLUMNS = 4_096


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes."""
    data, bounds = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, bounds)
    hashes = words.word_hashes(data, starts, ends)
    for begin, end in zip(first[:-1], first[1:]):
        yield np.unique(words.shingle_hashes(hashes[begin:end], size))


def _digest(ngrams: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(np.sum(words.mix(ngrams), dtype=np.uint64).astype(np.int64))


def _least_overlap(size, percent: int):
    """n-grams that a set of this size shares with any that it links to."""
    return -(-percent * size // 100)


def _spare(size):
    """Common n-grams asked for beyond the first, in step 2; it never falls as sets grow."""
    return size // 12


def _smallest_hashes(documents: DataFrame, size: int, percent: int, columns: int) -> DataFrame:
    """Smallest hashes of a slice's sets, by column block.

    A hash that several sets of the slice hold is known to be common: these
    entries stay together under a negative number of the slice's own, and one
    without a set stands for them elsewhere, so a common n-gram has an entry per
    slice.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(words.slices(batches)):
            hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for ngrams in ngram_sets(batch.column("text"), size):
                owner = _digest(ngrams)
                if len(ngrams) and owner not in seen:
                    seen.add(owner)
                    n = len(ngrams)
                    hashes.append(ngrams[:n - _least_overlap(n, percent) + 1 + _spare(n)])
                    owners.append(np.full(len(hashes[-1]), owner))
            h, owner = np.concatenate(hashes), np.concatenate(owners)
            order = np.argsort(h)
            h, owner = h[order], owner[order]
            again = h[1:] == h[:-1]
            common = np.append(again, False) | np.insert(again, 0, False)[:len(h)]
            stand_ins = h[common & ~np.insert(again, 0, False)[:len(h)]]
            rows = [(-1 - task - number, h[common], owner[common])] if common.any() else []
            h = np.concatenate([h[~common], stand_ins])
            owner = np.concatenate([owner[~common], np.zeros(len(stand_ins), np.int64)])
            column = (h >> np.uint64(32)) * np.uint64(columns) >> np.uint64(32)
            order = np.argsort(column, kind="stable")
            cuts = np.searchsorted(column[order], np.arange(columns + 1))
            rows += [(i, h[part], owner[part]) for i in range(columns) if len(part := order[cuts[i]:cuts[i + 1]])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in rows], pa.int64()),
                 *(pa.array([row[k].tobytes() for row in rows], pa.binary()) for k in (1, 2))],
                ["column", "hashes", "owners"])

    return documents.select("text").mapInArrow(spread, "column long, hashes binary, owners binary")


def _candidates(documents: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The classes that have enough of their smallest hashes in common with others."""
    entries = classes.agg(F.sum(F.col("n_shingles") * (100 - percent) / 100 + F.col("n_shingles") / 12 + 1)).first()[0]
    columns = int((entries or 0) // COLUMN_ENTRIES) + 1

    def count_common(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        h = np.frombuffer(b"".join(block.column("hashes").to_pylist()), np.uint64)
        owner = np.frombuffer(b"".join(block.column("owners").to_pylist()), np.int64)
        if key[0].as_py() >= 0:
            order = np.lexsort((owner, h))
            h, owner = h[order], owner[order]
            # Copies of a set that other slices hold are the same entry.
            new = np.insert((h[1:] != h[:-1]) | (owner[1:] != owner[:-1]) | (owner[1:] == 0), 0, True)
            h, owner = h[new], owner[new]
            again = h[1:] == h[:-1]
            owner = owner[np.append(again, False) | np.insert(again, 0, False)]
            owner = owner[owner != 0]
        return pa.table(np.unique(owner, return_counts=True), ["digest", "common"])

    common = (_smallest_hashes(documents, size, percent, columns)
              .groupBy("column").applyInArrow(count_common, "digest long, common long")
              .groupBy("digest").agg(F.sum("common").alias("common")))
    smallest_partner = F.ceil(F.col("n_shingles") * percent / 100)
    return classes.join(common, "digest").where(F.col("common") >= 1 + F.floor(smallest_partner / 12))


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, group) of the sets that have one of their rarest n-grams in common with another."""
    entries = sets.select("node", "n_shingles", F.explode("ngrams").alias("ngram"))
    # As a table of its own, so that a join can split an n-gram with very many holders.
    holders = written(entries.groupBy("ngram").agg(F.count("*").alias("holders")).where("holders > 1"), "holders")
    # n-grams of one holder come first in the order of rarity, but can't be common.
    first = F.size("common") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1
    rarest = written(
        entries.join(holders, "ngram").groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "ngram"))).alias("common"))  # one document's
        .where(first > 0).select("node", F.explode(F.slice("common", F.lit(1), first)["ngram"]).alias("ngram")),
        "rarest-ngrams")
    hubs = rarest.groupBy("ngram").agg(F.min("node").alias("hub"))
    links = rarest.join(hubs, "ngram").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return connected_components(links).withColumnRenamed("component", "group")


def overlapping(sets: list[np.ndarray], meets: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets, of those marked, have the similarity, as a symmetric matrix."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = holders[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]

    # overlap / (a + b - overlap) >= percent / 100, solved for the overlap
    needed = percent * (sizes[:, None] + sizes) / (100 + percent)
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    left = np.bincount(row, minlength=len(sets))
    live = np.arange(len(sets))
    for start in range(0, int(column.max(initial=-1)) + 1, TILE_COLUMNS):
        possible = overlap[np.ix_(live, live)] + np.minimum(left[live, None], left[live])
        live = live[((possible >= needed[np.ix_(live, live)] - 1e-6) & meets[np.ix_(live, live)]).any(axis=1)]
        if not len(live):
            break
        part = slice(*np.searchsorted(column, [start, start + TILE_COLUMNS]))
        left -= np.bincount(row[part], minlength=len(sets))
        place = np.full(len(sets), -1)
        place[live] = np.arange(len(live))
        kept = place[row[part]] >= 0
        tile = np.zeros((len(live), TILE_COLUMNS), np.float32)
        tile[place[row[part]][kept], column[part][kept] - start] = 1
        overlap[np.ix_(live, live)] += tile @ tile.T
    shared = overlap.astype(np.int64)
    return meets & ((100 + percent) * shared >= percent * (sizes[:, None] + sizes))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's component of links, as (doc_id, n_shingles, component_id).

    `documents` has `doc_id` and `text`. Two documents link when the n-grams that
    both have are at least `percent` of those that either has. `n_shingles` counts
    a document's distinct n-grams, and `component_id` is the smallest doc_id that it
    can reach by links. A text with fewer words than an n-gram has them all as one;
    a text without words, or NULL, has none and links with nothing. Rows that share
    a doc_id count as one document.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = [(len(ngrams), _digest(ngrams)) for ngrams in ngram_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([row[k] for row in found], pa.int64()) for k in (0, 1))],
                ["doc_id", "n_shingles", "digest"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            ngrams = [ngrams.view(np.int64) for ngrams in ngram_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ngrams), pa.int64()), pa.array(ngrams, pa.list_(pa.int64()))],
                ["node", "n_shingles", "ngrams"])

    def compare(block: pa.Table) -> pa.Table:
        node, own = block.column("node").to_numpy(), block.column("block").to_numpy()
        same = block.column("first_block")[0] == block.column("second_block")[0]
        meets = ~np.eye(len(own), dtype=bool) if same else own[:, None] != own
        linked = overlapping(block.column("ngrams").to_numpy(), meets, percent)
        return pa.table([node, node[local_components(linked)]], ["a", "b"])

    documents = documents.select("doc_id", "text")
    measured = written(documents.mapInArrow(measure, "doc_id long, n_shingles long, digest long"), "ngram-sets")
    classes = measured.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node"))
    chosen = written(_candidates(documents, classes, size, percent).select(F.col("node").alias("doc_id")), "candidates")
    sets = written(documents.join(chosen, "doc_id", "left_semi")
                   .mapInArrow(collect, "node long, n_shingles long, ngrams array<long>"), "candidate-sets")
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_ENTRIES), F.ceil(F.count("*") / BLOCK_ROWS))
    pairs = paired_blocks(sets.join(_groups(sets, percent), "node"), ["group"], "node", blocks)
    links = written(pairs.groupBy("group", "first_block", "second_block").applyInArrow(compare, "a long, b long")
                    .where("a != b"), "ngram-links")
    components = connected_components(links)
    return (measured.join(classes, ["digest", "n_shingles"], "left").join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))
