"""Words and word shingles of whole texts as numpy arrays.

A word is a run of bytes other than space, tab, LF, VT, FF and CR; `A` to `Z`
count as `a` to `z`. Texts stay in Arrow's buffers: words are found and hashed
for a slice of many texts at once, without a Python object per word. Hashes
have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
# Bytes hashed at a time, since every byte needs several 64-bit numbers meanwhile.
HASHED_BYTES = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C13
# What a byte's key is multiplied with at each of the first places of a word.
_PLACES = 1 << 12
_POWERS = np.cumprod(np.insert(np.full(_PLACES - 1, _STEP, np.uint64), 0, 1), dtype=np.uint64)
_BYTE_KEYS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64)
_BYTE_KEYS[ord("A"):ord("Z") + 1] = _BYTE_KEYS[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
            part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray,
               in_word: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of words before each text.

    `in_word` tells for each of the 256 bytes whether words consist of it.
    """
    inside = np.concatenate([[False], in_word[data], [False]])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    starts[edges] = inside[1:-1][edges]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    ends[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from its bytes and their places in it."""
    total = np.zeros(len(starts), np.uint64)
    for begin in range(0, len(data), HASHED_BYTES):
        end = min(begin + HASHED_BYTES, len(data))
        here = slice(np.searchsorted(ends, begin, "right"), np.searchsorted(starts, end))
        if here.start >= here.stop:
            continue
        first = np.maximum(starts[here], begin)  # a word may begin in an earlier part
        place = np.arange(first[0], end) - np.repeat(starts[here], np.diff(first, append=end))
        keys = _BYTE_KEYS[data[first[0]:end]] * _POWERS[place & (_PLACES - 1)]
        if place.max() >= _PLACES:
            turns = range(place.max() // _PLACES + 1)
            keys *= np.array([pow(_STEP, _PLACES * turn, 2**64) for turn in turns], np.uint64)[place // _PLACES]
        edges = np.stack([first, np.minimum(ends[here], end)], axis=1).ravel() - first[0]
        total[here] += np.add.reduceat(np.append(keys, np.uint64(0)), edges)[::2]
    return mix(total)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of a text's runs of `size` words; of all its words, if it has fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + words[k:len(words) - size + 1 + k]
    return mix(total)
