"""Reorder texts so that a model learns to fill in their middle.

A text is cut at two seeded places into prefix, middle and suffix, and the
middle moves to the end. The places are counted in units, a whole run of ASCII
letters or any other single character, so that no such word is cut. They are
found in an indexable skip list over the text: a node of an express lane tells
how many units and characters it passes over, so a search adds up widths from
the coarsest lane down and looks at the text itself only around the cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.llm.words import slices

# Bytes under a node of the lowest lane, and nodes under one of each further lane.
NODE_BYTES = 256
FAN_OUT = 16
# Bytes whose widths are counted at a time.
SCANNED_BYTES = NODE_BYTES << 12

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _beginnings(text: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of a part of a UTF-8 text begin a unit, and which a character."""
    characters = (text[start:end] & 0xC0) != 0x80
    letters = _LETTER[text[max(start - 1, 0):end]]
    if start == 0:
        letters = np.insert(letters, 0, False)
    return characters & ~(letters[1:] & letters[:-1]), characters


class UnitSkipList:
    """The units of a UTF-8 text, reached by their number."""

    def __init__(self, text: bytes):
        self._text = np.frombuffer(text, np.uint8)
        size = len(text)
        widths = [np.zeros((2, 0), np.int64)]
        for start in range(0, size, SCANNED_BYTES):
            end = min(start + SCANNED_BYTES, size)
            nodes = np.arange(0, end - start, NODE_BYTES)
            widths.append(np.add.reduceat(np.stack(_beginnings(self._text, start, end)), nodes, axis=1, dtype=np.int64))
        # Each lane has the units (row 0) and characters (row 1) that its nodes pass over.
        self._lanes = [np.concatenate(widths, axis=1)]
        while self._lanes[-1].shape[1] > FAN_OUT:
            lane = self._lanes[-1]
            self._lanes.append(np.add.reduceat(lane, np.arange(0, lane.shape[1], FAN_OUT), axis=1))
        self.units, self.characters = self._lanes[-1].sum(axis=1).tolist()

    def cut(self, rank: int) -> tuple[int, int]:
        """Bytes and characters before the unit that `rank` units precede."""
        if rank >= self.units:
            return len(self._text), self.characters
        node = units = characters = 0
        for lane in reversed(self._lanes):
            node *= FAN_OUT
            while units + lane[0, node] <= rank:
                units += int(lane[0, node])
                characters += int(lane[1, node])
                node += 1
        start = node * NODE_BYTES
        unit, character = _beginnings(self._text, start, min(start + NODE_BYTES, len(self._text)))
        place = int(np.flatnonzero(unit)[rank - units])
        return start + place, characters + int(character[:place].sum())


def transform(text: bytes, key: str, plain_percent: int = 10, spm_percent: int = 20,
              seed: int = 1) -> tuple[bytes, int, str, int | None, int | None]:
    """Reorder one text: the output, its units, the form, and characters of prefix and middle.

    The SHA-256 of seed and key decides where the text is cut and which form it
    takes. An empty text, and one that holds a marker itself, stays plain.
    """
    draws = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, kept, order = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
    index = UnitSkipList(text)
    marked = any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or kept % 100 >= 100 - plain_percent:
        return text, index.units, PLAIN, None, None
    (start, before), (end, upto) = (index.cut(rank) for rank in sorted(
        (first % (index.units + 1), second % (index.units + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm_percent:
        return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)), index.units, SPM, before, upto - before
    return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)), index.units, PSM, before, upto - before


def restore(output: bytes, form: str) -> bytes:
    """The text that `transform` gave this output and form for."""
    if form == PLAIN:
        return output
    leading, inner = (PREFIX, SUFFIX) if form == PSM else (SUFFIX, PREFIX)
    first, _, rest = output.removeprefix(leading).partition(inner)
    second, _, middle = rest.partition(MIDDLE)
    return first + middle + second if form == PSM else second + middle + first


def fill_in_middle(documents: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1,
                   with_output: bool = True) -> DataFrame:
    """Every document reordered, as (doc_id, n, form, prefix_chars, middle_chars, output, digests).

    `n` counts a text's units. `form` is `psm` (prefix, suffix, middle), `spm`
    (suffix, prefix, middle) or `plain`, where `prefix_chars` and `middle_chars`
    are NULL. `output_sha256` and `restored_sha256` are digests of the output and of
    the text rebuilt from it; `output` itself is left out unless wanted. A NULL
    text counts as empty, and a NULL doc_id as an empty key. Every row gives one
    row, rows with the same doc_id and text the same one. An empty table gives
    none. Other columns are ignored.
    """
    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                output, *cuts = transform(text, "" if key is None else str(key), plain_percent, spm_percent, seed)
                digests = (hashlib.sha256(part).hexdigest() for part in (output, restore(output, cuts[1])))
                rows.append((*cuts, *digests, *([output.decode()] if with_output else [])))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    names += ["output"] if with_output else []
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        reorder, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
                 "restored_sha256 string" + (", output string" if with_output else ""))
