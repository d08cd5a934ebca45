"""Words of whole text columns as numpy arrays, straight from Arrow buffers.

A block of texts is cut into words by a table of word bytes and every
word gets a 64-bit hash, without making a Python string of any of them.
All tables work on UTF-8 bytes: bytes from 0x80 up belong to non-ASCII
characters and count as word bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]

# Words between white space: everything but 0x20 and 0x09-0x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words of letters and digits: ASCII alphanumerics and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd base modulo 2^64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): UTF-8 of all texts end to end, and where each begins and ends; null is empty."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if texts.null_count and np.diff(offsets)[~texts.is_valid().to_numpy(zero_copy_only=False)].any():
        return text_bytes(texts.fill_null(""))
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text; a longer text makes a batch of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def byte_sums(content: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any stretch of the bytes."""
    terms = (_FOLDED_CODES if fold_case else _BYTE_CODES)[content]
    terms *= powers(_BASE, len(content))
    sums = np.zeros(len(content) + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end): equal bytes give equal hashes wherever they stand."""
    return scramble((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts]
                    + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block of texts in order: byte spans, hashes, and per text the range of its words."""

    content: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i has the words first[i] .. first[i + 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Words:
    """Cut every text into maximal runs of word bytes; ``fold_case`` hashes A-Z as a-z."""
    content, offsets = text_bytes(texts)
    inside = word_bytes[content]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(byte_sums(content, fold_case), starts, ends)
    return Words(content, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter, non-empty sequence is one shingle of its own."""
    count = min(size, len(words))
    if count == 0:
        return words
    total = np.full(len(words) - count + 1, count, dtype=np.uint64)
    for place in range(count):
        total += words[place:len(words) - count + 1 + place] * np.uint64(pow(_BASE, 3 * place + 1, 1 << 64) | 1)
    return scramble(total)
