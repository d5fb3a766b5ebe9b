"""Count the tokens of whole texts as a tokenizer's own library does.

A huge text is encoded in overlapping chunks. Two neighbours are spliced where
both begin a piece at the same character, at some distance from the end of the
left one: a piece's end depends only on the text from its start to shortly
after it, so from a common start on, both chunks hold the pieces of the whole
text. Where an overlap has no common start, such as within a very long word,
it is widened, if need be to the end of the text.

In shorter texts most pieces repeat, so each distinct one is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventlake.llm.byte_bpe import REMEMBERED_PIECES, SPLIT_PATTERN
from eventlake.llm.words import slices

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9


class TokenCounter:
    """Counts the tokens of texts by a byte-level tokenizer, given as JSON."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunk, self.overlap = chunk, overlap
        # Characters at a chunk's end whose pieces may differ in the whole text:
        # a special token may be cut off there, or a contraction.
        self.margin = max(map(len, self.special), default=0) + 4
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, int] = {}

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of a chunk start in the text, and the tokens before each."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        pieces = np.array([-1 if i is None else i for i in encoding.word_ids], np.int64)
        begins = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(pieces))
        # A special token belongs to no piece, or starts the count of pieces anew.
        first = np.flatnonzero(np.concatenate([[True], pieces[1:] != pieces[:-1]])[:len(pieces)])
        return np.append(begins[first] + start, end), np.append(first, len(pieces))

    def count_huge(self, text: str) -> int:
        """Tokens of a text, chunk by chunk."""
        start, end = 0, min(self.chunk, len(text))
        begins, before = self._encode(text, start, end)
        total, splice = 0, 0
        while end < len(text):
            overlap = self.overlap
            while True:
                next_start, next_end = max(splice, end - overlap), min(end - overlap + self.chunk, len(text))
                next_end = max(next_end, min(end + self.chunk // 2, len(text)))
                next_begins, next_before = self._encode(text, next_start, next_end)
                common = np.intersect1d(begins[(begins > splice) & (begins <= end - self.margin)],
                                        next_begins[next_begins > next_start])
                if len(common) or next_start == splice:
                    break
                overlap *= 4
            # Without a common start, the new chunk goes back to the last splice and replaces the left one.
            at = int(common[-1]) if len(common) else splice
            total += int(before[np.searchsorted(begins, at)] - before[np.searchsorted(begins, splice)])
            begins, before, splice, end = next_begins, next_before, at, next_end
        return total + int(before[-1] - before[np.searchsorted(begins, splice)])

    def count_batch(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        plain = [len(text) <= self.chunk and not any(token in text for token in self.special) for text in texts]
        split = [self.split(text) if whole else () for text, whole in zip(texts, plain)]
        pieces_here = set().union(*split)
        new = list(pieces_here - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = list(pieces_here)
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, pieces)) if whole else self.count_huge(text)
                for text, pieces, whole in zip(texts, split, plain)]


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int, key: str = "doc_id") -> DataFrame:
    """Give each text's key, `n_bytes` in UTF-8, `n_tokens`, and `over_limit` if they exceed the limit.

    A NULL text counts as empty and has no tokens. Tokens that the tokenizer
    would add before or after a text don't count; special tokens that a text
    spells out count as the library treats them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = counter.count_batch(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])],
                [key, "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(
        count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
