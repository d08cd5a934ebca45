"""Finding benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words; an item
shorter than a window is one window. A document contains a window only
if it holds the window's rarest word, so that one word is the window's
join key. Words are ranked by how often they occur in all documents. A
match of the key fixes where the window would have to begin; windows
that would leave the document are dropped, and the rest are compared
word for word.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import ALPHANUMERIC, split_words, text_blocks

WINDOW_WORDS = 10
BLOCK_OF_ITEMS = 32 << 20  # bytes of benchmark text that one scan of the documents looks for
MATCHES_AT_ONCE = 1 << 18


@dataclass
class Windows:
    """Distinct windows of some benchmark items, ready to be looked up by their rarest word."""

    words: np.ndarray      # window x place: word hashes, 0 past a short window's end
    lengths: np.ndarray
    items: list[np.ndarray]  # numbers of the items that hold each window
    item_ids: list[str]
    keys: np.ndarray       # distinct key words, sorted
    first: np.ndarray      # key i has the windows by_key[first[i]:first[i + 1]]
    by_key: np.ndarray
    key_places: np.ndarray  # place of the key in its window


def item_windows(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(window x place word hashes, item of each window)."""
    words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    rows, owners = [np.zeros((0, size), dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for item, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        if end > begin:
            held = words.hashes[begin:end]
            found = (np.lib.stride_tricks.sliding_window_view(held, size) if len(held) >= size
                     else np.pad(held, (0, size - len(held)))[None])
            rows.append(found)
            owners.append(np.full(len(found), item))
    return np.concatenate(rows), np.concatenate(owners)


def lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions of the values that are in the sorted table, their places in the table)."""
    if len(table) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    low_bits = np.zeros(1 << 18, dtype=bool)
    low_bits[table & np.uint64((1 << 18) - 1)] = True
    positions = np.flatnonzero(low_bits[values & np.uint64((1 << 18) - 1)])
    places = np.minimum(np.searchsorted(table, values[positions]), len(table) - 1)
    hit = table[places] == values[positions]
    return positions[hit], places[hit]


def word_frequencies(documents: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often each of the sorted word hashes occurs in all documents."""
    def count(batches):
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in text_blocks(batches):
            _, places = lookup(wanted, split_words(batch.column("text"), ALPHANUMERIC).hashes)
            total += np.bincount(places, minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["place", "n"])

    counted = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(len(wanted), dtype=np.int64)
    for row in counted.collect():  # one row for each word of a bounded block of items, at most
        frequencies[row["place"]] = row["n"]
    return frequencies


def index_windows(documents: DataFrame, item_ids: list[str], texts: list[str | None], size: int) -> Windows:
    rows, owners = item_windows(texts, size)
    distinct, window = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort((owners, window.ravel()))
    items = np.split(owners[order], np.cumsum(np.bincount(window.ravel(), minlength=len(distinct)))[:-1]) if len(rows) else []
    lengths = (distinct != 0).sum(1)
    wanted = np.unique(distinct[distinct != 0])
    frequency = word_frequencies(documents, wanted)
    rarity = np.where(distinct == 0, np.iinfo(np.int64).max, frequency[np.minimum(
        np.searchsorted(wanted, distinct), max(len(wanted) - 1, 0))]) if len(wanted) else np.zeros(distinct.shape)
    places = rarity.argmin(1) if len(distinct) else np.zeros(0, dtype=np.int64)
    key_of = distinct[np.arange(len(distinct)), places]
    by_key = np.argsort(key_of, kind="stable")
    keys, first = np.unique(key_of[by_key], return_index=True)
    return Windows(distinct, lengths, [np.unique(x) for x in items], item_ids, keys,
                   np.append(first, len(by_key)), by_key, places)


def find_windows(hashes: np.ndarray, text: np.ndarray, first: np.ndarray, windows: Windows):
    """Yields (first word, window) of the windows' occurrences in a block of texts, some at a time."""
    positions, keys = lookup(windows.keys, hashes)
    fan_out = np.diff(windows.first)[keys]
    cuts = np.searchsorted(np.cumsum(fan_out), np.arange(0, fan_out.sum(), MATCHES_AT_ONCE), side="right")
    for begin, end in zip(cuts, [*cuts[1:], len(keys)]):
        if end <= begin:
            continue
        fan = fan_out[begin:end]
        within = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
        window = windows.by_key[np.repeat(windows.first[keys[begin:end]], fan) + within]
        at = np.repeat(positions[begin:end], fan)
        start = at - windows.key_places[window]
        fits = (start >= first[text[at]]) & (start + windows.lengths[window] <= first[text[at] + 1])
        start, window = start[fits], window[fits]
        for place in range(windows.words.shape[1]):
            word = windows.words[window, place]
            same = (word == 0) | (hashes[np.minimum(start + place, len(hashes) - 1)] == word)
            start, window = start[same], window[same]
        yield start, window


def scan(batches, windows: Windows):
    """Adds what a block of items hits: ``hits`` (a bit for each word of the text) and ``items``."""
    for batch in text_blocks(batches):
        words = split_words(batch.column("text"), ALPHANUMERIC)
        text = words.text_of_word()
        depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        found = [np.zeros((0, 2), dtype=np.int64)]
        for start, window in find_windows(words.hashes, text, words.first, windows):
            np.add.at(depth, start, 1)
            np.add.at(depth, start + windows.lengths[window], -1)
            found.append(np.unique(np.stack([text[start], window], axis=1), axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        hit = np.cumsum(depth)[:-1] > 0
        hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
        for row in np.unique(found[:, 0]):
            own = hit[words.first[row]:words.first[row + 1]]
            if hits[row]:
                own = own | np.unpackbits(np.frombuffer(hits[row], dtype=np.uint8), count=len(own)).astype(bool)
            hits[row] = np.packbits(own).tobytes()
            numbers = np.unique(np.concatenate([windows.items[w] for w in found[found[:, 0] == row, 1]]))
            items[row] = [*items[row], *(windows.item_ids[i] for i in numbers)]
        columns = {"n_words": pa.array(np.diff(words.first)), "hits": pa.array(hits, pa.binary()),
                   "items": pa.array(items, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([columns.get(name, batch.column(name)) for name in batch.schema.names],
                                         names=batch.schema.names)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` and ``items`` added (columns of these names are replaced).

    ``hits`` has one bit, first word highest, for each word that lies in
    an occurrence of a benchmark window; it is empty without any.
    ``items`` lists the ids, as strings, of the items found. Null and
    empty texts hold nothing and are never found; items without an id
    are left out and repeated items count once. Benchmark text is looked
    for in blocks of bounded size, one after the other within one pass.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(volume // BLOCK_OF_ITEMS + 1)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = documents.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.lit(b""),
                                   "items": F.array().cast("array<string>")})
    for number in range(blocks):
        rows = items.where(block == number).orderBy("item_id", "text").collect()
        windows = index_windows(documents, [row["item_id"] for row in rows], [row["text"] for row in rows], size)
        found = found.mapInArrow(lambda batches, windows=windows: scan(batches, windows), found.schema)
    return found


def digests(batches):
    for batch in batches:
        rows = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())
        summary = [(int.from_bytes(hits, "big").bit_count(), sorted(set(items))) for hits, items in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array([n for n, _ in summary], pa.int64()),
             pa.array([len(items) for _, items in summary], pa.int64()),
             pa.array([hashlib.sha256(",".join(items).encode()).hexdigest() for _, items in summary], pa.string()),
             pa.array([n > 0 for n, _ in summary], pa.bool_())],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it lies in benchmark windows and a digest of the items found."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return found.drop("text").mapInArrow(digests, f"doc_id {kind}, n_words long, n_hit long, n_items long, "
                                                  "items_sha256 string, contaminated boolean")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    own = ["text" if name == "text" else f"_{i}" for i, name in enumerate(documents.columns)]  # no name clashes
    clean = find_benchmark(documents.toDF(*own), benchmark).where(F.size("items") == 0)
    return clean.select(*own).toDF(*documents.columns)
