"""Words of texts of any length, in pieces that fit in memory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stratus.llm.words import text_bytes

PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Piece:
    """Words of several whole texts, or of a part of one long text.

    ``content`` has A-Z in lower case. The first ``repeated`` words were
    already in the piece before; they are there for what follows them.
    """

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # place of each word's text in the batch
    repeated: int = 0


def word_spans(content: np.ndarray, edges: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the maximal runs of word bytes begin and end; no word crosses one of the ``edges``."""
    inside = word_bytes[content]
    edges = np.unique(edges[(edges > 0) & (edges < len(content))])
    parted = edges[inside[edges - 1] & inside[edges]]
    change = np.diff(inside.view(np.int8), prepend=0, append=0)
    return (np.sort(np.concatenate([np.flatnonzero(change == 1), parted])),
            np.sort(np.concatenate([np.flatnonzero(change == -1), parted])))


def word_pieces(texts: pa.Array, word_bytes: np.ndarray, overlap: int, most_bytes: int | None = None) -> Iterator[Piece]:
    """All words of a column of texts (null: none), about ``most_bytes`` of text at a time.

    A longer text is cut between words, and each further piece of it
    begins with the last ``overlap`` words of the one before. Only a
    single word or ``overlap`` words beyond ``most_bytes`` make a piece
    larger.
    """
    most = most_bytes or PIECE_BYTES
    content, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        begin = int(offsets[row])
        last = max(int(np.searchsorted(offsets, begin + most, side="right")) - 1, row + 1)
        if offsets[last] - begin <= most:
            part = _LOWER[content[begin:offsets[last]]]
            starts, ends = word_spans(part, offsets[row:last + 1] - begin, word_bytes)
            text = np.searchsorted(offsets[row:last + 1] - begin, starts, side="right") - 1 + row
            yield Piece(part, starts, ends, text)
        else:
            yield from _parts_of_text(content[begin:offsets[last]], row, word_bytes, overlap, most)
        row = last


def _parts_of_text(content: np.ndarray, row: int, word_bytes: np.ndarray, overlap: int, most: int) -> Iterator[Piece]:
    begin, repeated, size = 0, 0, most
    while begin < len(content):
        part = _LOWER[content[begin:begin + size]]
        starts, ends = word_spans(part, np.zeros(0, dtype=np.int64), word_bytes)
        if begin + size < len(content):
            if len(ends) and ends[-1] == len(part):  # the last word may go on
                starts, ends = starts[:-1], ends[:-1]
            if len(starts) <= max(repeated, overlap):
                size *= 2
                continue
        yield Piece(part, starts, ends, np.full(len(starts), row), repeated)
        if begin + size >= len(content):
            return
        begin, repeated, size = begin + int(starts[-overlap] if overlap else ends[-1]), overlap, most
