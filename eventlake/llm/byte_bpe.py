"""Encode texts by byte-level byte-pair encoding, and decode the ids.

A rank file gives each token's bytes and its rank, which is also its id. The
split pattern cuts a text into pieces that are encoded alone. A piece that is
itself a token takes its id; any other starts as single bytes, and the
adjacent pair that forms the token of lowest rank, the leftmost of equals, is
merged until no pair forms a token.

Pieces of similar length make the rows of one padded matrix. In each round
every row merges one pair, so all rows shrink by one column together, and rows
without a pair left leave the matrix. Each distinct piece is encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventlake.llm.words import slices

# How the byte-level vocabularies split text: contractions, then letters, digits
# or other signs with at most one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer pieces take a heap, since a matrix row takes time with its length squared.
LONGEST_ROW = 256
MATRIX_CELLS = 1 << 20
# Pieces whose ids a task remembers, about 100 bytes each.
REMEMBERED_PIECES = 500_000

_NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairEncoder:
    """Encodes and decodes by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.size = max(ranks.values()) + 1
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        pairs = {ranks[token[:cut]] * (self.size + 1) + ranks[token[cut:]]: rank
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks}
        self._fill_table(np.fromiter(pairs, np.int64, len(pairs)),
                         np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _fill_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Hash table of pairs; one whose slot is taken goes to the next free one."""
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.pair_keys = np.full(1 << self.bits, -1, np.int64)
        self.pair_ranks = np.full(1 << self.bits, _NO_RANK, np.int32)
        self.longest_probe = 0
        slots = self._slots(keys)
        while len(keys):
            free = self.pair_keys[slots] < 0
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = True
            placed &= free
            self.pair_keys[slots[placed]], self.pair_ranks[slots[placed]] = keys[placed], ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) % (1 << self.bits)
            self.longest_probe += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of ids forms; the largest int32 if none."""
        keys = left.astype(np.int64) * (self.size + 1) + right
        slots = self._slots(keys)
        found = np.where(self.pair_keys[slots] == keys, self.pair_ranks[slots], _NO_RANK)
        open_ = np.flatnonzero((self.pair_keys[slots] != keys) & (self.pair_keys[slots] >= 0))
        for _ in range(1, self.longest_probe):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) % (1 << self.bits)
            there = self.pair_keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.pair_ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return found

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of pieces, merged side by side in a matrix padded to the longest."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.arange(lengths.max()) < lengths[:, None]
        ids = np.full(inside.shape, self.size, np.int32)  # no pair holds this id
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rows, done = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            if ids.shape[1] > 1:
                ranks = self.pair_rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), -1)
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
            else:
                at, best = np.zeros(len(rows), np.int64), np.full(len(rows), _NO_RANK)
            ended = best == _NO_RANK
            for row, merged in zip(rows[ended].tolist(), ids[ended]):
                done[row] = merged[merged < self.size]
            ids, rows, at, best = ids[~ended], rows[~ended], at[~ended], best[~ended]
            if len(rows):
                each = np.arange(len(rows))
                ids[each, at] = best
                stays = np.ones(ids.shape, bool)
                stays[each, at + 1] = False
                ids = ids[stays].reshape(len(rows), -1)
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece, with a heap of its pairs."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        heap = [(rank, at, at + 1) for at, rank in enumerate(self.pair_rank(ids[:-1], ids[1:]).tolist())
                if rank < _NO_RANK]
        heapq.heapify(heap)
        tokens, end = [piece[i:i + 1] for i in range(len(piece))], len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            rank, left, right = heapq.heappop(heap)
            # A pair is stale once either side has been merged with another.
            if tokens[left] is None or after[left] != right or self.ranks.get(tokens[left] + tokens[right]) != rank:
                continue
            tokens[left], tokens[right] = tokens[left] + tokens[right], None
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < end and (new := self.ranks.get(tokens[a] + tokens[b])) is not None:
                    heapq.heappush(heap, (new, a, b))
        return np.array([self.ranks[token] for token in tokens if token is not None], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece."""
        done: list[np.ndarray | None] = [
            None if (rank := self.ranks.get(piece)) is None else np.array([rank], np.int32) for piece in pieces]
        rest = sorted((i for i, ids in enumerate(done) if ids is None), key=lambda i: len(pieces[i]))
        start = 0
        while start < len(rest):
            width = len(pieces[rest[start]])
            if width > LONGEST_ROW:
                done[rest[start]] = self._merge_long(pieces[rest[start]])
                start += 1
                continue
            end = start
            while (end < len(rest) and len(pieces[rest[end]]) <= min(width + width // 4, LONGEST_ROW)
                   and (end - start) * width < MATRIX_CELLS):
                end += 1
            bucket = rest[start:end]
            for i, ids in zip(bucket, self._merge_rows([pieces[i] for i in bucket])):
                done[i] = ids
            start = end
        return done

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        pieces_here = set().union(*split)
        new = list(pieces_here - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = list(pieces_here)
        ids = self.encode_pieces([piece.encode() for piece in new])
        self.known.update(zip(new, (x.astype("<u4").tobytes() for x in ids)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id",
                 with_ids: bool = True) -> DataFrame:
    """Ids of every whole text, with digests that prove the round trip.

    Gives the key, `n_tokens`, `ids` (unless `with_ids` is off), `ids_sha256` of
    the ids as little-endian unsigned 32-bit integers, and `decoded_sha256` of
    the bytes they decode to. A NULL text counts as empty and has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(shared.value)
        for batch in slices(batches):
            ids = encoder.encode_batch([text or "" for text in batch.column("text").to_pylist()])
            columns = [batch.column(key), pa.array(map(len, ids), pa.int64())]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            columns += [pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids])]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [key, "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]
    kind = documents.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, n_tokens long, " + "ids array<int>, " * with_ids
              + "ids_sha256 string, decoded_sha256 string")
    return documents.select(key, "text").mapInArrow(encode, schema)
