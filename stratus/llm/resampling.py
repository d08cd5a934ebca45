"""Drawing documents so that their words are spread like those of a target text.

Every word and every pair of neighbouring words is a feature that a
CRC-32 puts into one of a fixed number of buckets. A bucket's gain says
how much more often the target has it than the documents; a document's
weight is the mean gain of its features, and random noise of Gumbel's
distribution turns the highest scores into a draw without replacement in
proportion to the weights.

Most features are frequent ones. Tables of bounded size, sent to every
task, hold the CRC states of frequent words and the buckets of frequent
pairs; all other features go through CRC-32 byte by byte. A table only
answers for a word whose bytes it holds, so the totals are exact
whatever is in the tables, and they may be filled from a sample.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.pieces import Piece, word_pieces
from stratus.llm.shared import settle
from stratus.llm.words import ALPHANUMERIC

BUCKETS = 10_000
SAMPLE_TEXTS = 5_000     # texts, about, from which frequent words and pairs are taken
WORD_SLOTS = 1 << 15
PAIR_SLOTS = 1 << 18
LONGEST_HEAD_WORD = 16   # bytes
LONG_WORD = 64           # bytes; longer words go through CRC-32 one by one

_NEW = np.uint32(0xFFFFFFFF)
_AFTER_BYTE = np.array([~zlib.crc32(bytes([byte]), 0xFFFFFFFF) & 0xFFFFFFFF for byte in range(256)], dtype=np.uint32)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def after_byte(states: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """CRC-32 states one byte later."""
    return _AFTER_BYTE[(states ^ byte) & np.uint32(255)] ^ (states >> np.uint32(8))


def after_words(states: np.ndarray, content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 states after the bytes of one word each."""
    states, lengths = states.copy(), ends - starts
    left = np.arange(len(starts))
    for place in range(LONG_WORD):
        left = left[lengths[left] > place]
        states[left] = after_byte(states[left], content[starts[left] + place])
    for word in left[lengths[left] > LONG_WORD]:
        rest = content[starts[word] + LONG_WORD:ends[word]].tobytes()
        states[word] = ~zlib.crc32(rest, ~int(states[word]) & 0xFFFFFFFF) & 0xFFFFFFFF
    return states


def bucket(states: np.ndarray) -> np.ndarray:
    return (~states % np.uint32(BUCKETS)).astype(np.int64)


def word_keys(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places of the words of up to 16 bytes, their first 8 bytes, their last 8), bytes as numbers."""
    short = np.flatnonzero(piece.ends - piece.starts <= LONGEST_HEAD_WORD)
    padded = np.concatenate([piece.content, np.zeros(LONGEST_HEAD_WORD, dtype=np.uint8)])
    eight = np.ndarray(len(padded) - 7, np.uint64, padded, 0, (1,))
    starts, lengths = piece.starts[short], (piece.ends - piece.starts)[short]
    return (short, eight[starts] & _LOW_BYTES[np.minimum(lengths, 8)],
            eight[starts + 8] & _LOW_BYTES[np.maximum(lengths - 8, 0)])


def slots(first: np.ndarray, second: np.ndarray | int, count: int) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)).astype(np.int64) & (count - 1)


@dataclass
class Vocabulary:
    """Frequent words with their CRC states and frequent pairs with their buckets, each in the slot of its hash."""

    first: np.ndarray
    second: np.ndarray
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Vocabulary:
        """Words in order of frequency, without pairs yet; of two words of one slot the more frequent stays."""
        found = cls(np.zeros(WORD_SLOTS, np.uint64), np.zeros(WORD_SLOTS, np.uint64), np.zeros(WORD_SLOTS, np.uint32),
                    np.full(PAIR_SLOTS, -1, np.int64), np.zeros(PAIR_SLOTS, np.int64))
        for word in reversed(words):
            low, high = (np.array([int.from_bytes(part, "little")], np.uint64) for part in (word[:8], word[8:]))
            slot = slots(low, high, WORD_SLOTS)[0]
            found.first[slot], found.second[slot] = low[0], high[0]
            found.states[slot] = ~zlib.crc32(word) & 0xFFFFFFFF
        return found

    def words(self, piece: Piece) -> np.ndarray:
        """The slot of every word of the piece, -1 for a word that is not in the table."""
        short, first, second = word_keys(piece)
        slot = slots(first, second, WORD_SLOTS)
        number = np.full(len(piece.starts), -1, dtype=np.int64)
        number[short] = np.where((self.first[slot] == first) & (self.second[slot] == second), slot, -1)
        return number


def neighbours(piece: Piece) -> np.ndarray:
    """Places of the words that another word of the same text follows."""
    return np.flatnonzero(piece.text[1:] == piece.text[:-1])


def feature_buckets(piece: Piece, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every feature that is new in the piece."""
    number = known.words(piece)
    states = known.states[number]
    tail = np.flatnonzero(number < 0)
    states[tail] = after_words(np.full(len(tail), _NEW), piece.content, piece.starts[tail], piece.ends[tail])
    left = neighbours(piece)
    left = left[left + 1 >= piece.repeated]
    pair = number[left] * WORD_SLOTS + number[left + 1]
    slot = slots(pair.astype(np.uint64), np.uint64(0), PAIR_SLOTS)
    head = (number[left] >= 0) & (number[left + 1] >= 0) & (known.pairs[slot] == pair)
    pairs = known.pair_buckets[slot]
    direct = left[~head]
    pairs[~head] = bucket(after_words(after_byte(states[direct], np.uint32(32)), piece.content,
                                      piece.starts[direct + 1], piece.ends[direct + 1]))
    return (np.concatenate([piece.text[piece.repeated:], piece.text[left]]),
            np.concatenate([bucket(states[piece.repeated:]), pairs]))


def most_frequent(found: DataFrame, most: int) -> list:
    """At most ``most`` of the distinct rows (a, b), in order of their summed counts ``n``."""
    return found.groupBy("a", "b").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "a", "b").limit(most).collect()


def frequent_features(documents: DataFrame) -> Vocabulary:
    """Frequent words and pairs of a sample of the documents."""
    share = min(1.0, SAMPLE_TEXTS / max(documents.count(), 1))
    sample = documents.select("text").sample(share, seed=1)

    def counted(columns):
        pairs, counts = np.unique(np.stack(columns), axis=1, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(pair.astype(np.int64)) for pair in pairs), pa.array(counts)],
                                          names=["a", "b", "n"])

    def words(batches):
        for batch in batches:
            for piece in word_pieces(batch.column("text"), ALPHANUMERIC, 0):
                yield counted(word_keys(piece)[1:])

    top = most_frequent(sample.mapInArrow(words, "a long, b long, n long"), WORD_SLOTS // 2)
    known = Vocabulary.of([b"".join((row[side] & (1 << 64) - 1).to_bytes(8, "little") for side in ("a", "b")).rstrip(b"\0")
                           for row in top])

    def pairs(batches):
        for batch in batches:
            for piece in word_pieces(batch.column("text"), ALPHANUMERIC, 1):
                number, left = known.words(piece), neighbours(piece)
                left = left[(number[left] >= 0) & (number[left + 1] >= 0)]
                yield counted([number[left], number[left + 1]])

    for row in reversed(most_frequent(sample.mapInArrow(pairs, "a long, b long, n long"), PAIR_SLOTS // 2)):
        pair = row["a"] * WORD_SLOTS + row["b"]
        slot = slots(np.array([pair], np.uint64), np.uint64(0), PAIR_SLOTS)[0]
        second = b"".join(int(part[row["b"]]).to_bytes(8, "little") for part in (known.first, known.second)).rstrip(b"\0")
        state = ~zlib.crc32(b" " + second, ~int(known.states[row["a"]]) & 0xFFFFFFFF) & 0xFFFFFFFF
        known.pairs[slot], known.pair_buckets[slot] = pair, bucket(np.array([state], np.uint32))[0]
    return known


def bucket_totals(texts: DataFrame, known: Vocabulary) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for piece in word_pieces(batch.column("text"), ALPHANUMERIC, 1):
                total += np.bincount(feature_buckets(piece, known)[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of the smoothed target share over the smoothed source share, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(t) + 1) * all_source / ((int(s) + 1) * all_target)))
                     for s, t in zip(source, target)], dtype=np.int64)


def weigh(documents: DataFrame, known: Vocabulary, gains: np.ndarray) -> DataFrame:
    """Per document doc_id, n_words, n_features and weight, the mean gain rounded down (0 without features)."""
    def score(batches):
        for batch in batches:
            features, words, total = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for piece in word_pieces(batch.column("text"), ALPHANUMERIC, 1):
                text, place = feature_buckets(piece, known)
                features += np.bincount(text, minlength=batch.num_rows)
                words += np.bincount(piece.text[piece.repeated:], minlength=batch.num_rows)
                total += np.bincount(text, gains[place], batch.num_rows).astype(np.int64)  # whole numbers far below 2^53
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_rank(rows: DataFrame, *order) -> DataFrame:
    """Adds ``rank``, the place of each row (1, 2, 3...) in an order over the whole table.

    Rows are dealt into ranges of the order, counted there and numbered
    within them, so that no task sees more than one range.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = settle(rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn("_place", place).join(F.broadcast(earlier), "_range").select(  # one row for each range
        *rows.columns, (F.col("_earlier") + F.col("_place")).cast("long").alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20) -> DataFrame:
    """Every document's doc_id, n_words, n_features, weight, score and, if it is drawn, rank.

    ``percent`` of the documents of at least ``least_words`` words are
    drawn, rounded down; further columns of either table play no part.
    Null and empty texts have no features and weigh 0. Noise depends on
    ``seed`` and doc_id alone, so reruns agree; of equal scores the
    smaller doc_id comes first, and rows without an id have no score and
    come last. An empty table gives an empty result, and without any
    target text the weights favour rare features.
    """
    known = frequent_features(documents)
    weighed = weigh(documents, known, bucket_gains(bucket_totals(documents, known), bucket_totals(target, known)))
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_by.cast("double") + 0.5) / 4294967296)))
    scored = settle(weighed.withColumn("score", (F.col("weight") + noise).cast("long")).withColumn(
        "_short", F.col("n_words") < least_words))  # ranking reads them twice
    ranked = with_rank(scored, F.asc("_short"), F.desc_nulls_last("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"))
    ranked = settle(ranked)
    most = ranked.where("not _short").count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).drop("_short")


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts, and every document's weight."""
    drawn = resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
