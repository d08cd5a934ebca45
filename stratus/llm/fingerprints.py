"""SimHash fingerprints of whole texts and an exact join of all that differ in few bits.

Similar fingerprints have similar population counts: every bit in which
two of them differ changes the count of one part of the fingerprint by
one. So fingerprints are dealt into tiles by the population counts of
their four parts, and a tile is compared only with the tiles whose
counts lie within the radius. What is left is compared in full, a block
against a block, by exclusive-or and bit counts. Equal fingerprints are
one throughout, and a comparison returns what it joins, not all pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.pieces import Piece, word_pieces
from stratus.llm.shared import settle
from stratus.llm.words import NOT_SPACE

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 3
PARTS, PART_BITS = 4, 16
TILE_BASE = PART_BITS + 1 + 2 * RADIUS  # room at both ends, so that a step never leads into another row of tiles
BLOCK_FINGERPRINTS = 2048   # of one tile, in one comparison, about
COMPARED_AT_ONCE = 1 << 18


def shingle_digests(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash as 8 bytes) of the shingles that are new in the piece, in order."""
    lengths = piece.ends - piece.starts
    ends = np.cumsum(lengths + 1) - 1  # in the words joined by single spaces
    starts = ends - lengths
    inside = np.zeros(len(piece.content) + 1, dtype=np.int8)
    inside[piece.starts] += 1
    inside[piece.ends] -= 1
    letters = np.ones(int((lengths + 1).sum()), dtype=bool)
    letters[ends] = False
    joined = np.full(len(letters), ord(" "), dtype=np.uint8)
    joined[letters] = piece.content[np.cumsum(inside, dtype=np.int8)[:-1] > 0]
    spaced = joined.tobytes()
    first = np.flatnonzero(np.diff(piece.text, prepend=-1))            # first word of each text
    last = np.append(first[1:], len(piece.text)) - 1
    whole = last - first + 1 < SHINGLE_WORDS                           # texts of fewer words are one shingle
    begin = np.arange(len(starts) - SHINGLE_WORDS + 1) if len(starts) >= SHINGLE_WORDS else np.zeros(0, dtype=np.int64)
    begin = begin[piece.text[begin] == piece.text[begin + SHINGLE_WORDS - 1]]
    text = np.concatenate([piece.text[begin], piece.text[first[whole]]])
    spans = np.concatenate([np.stack([starts[begin], ends[begin + SHINGLE_WORDS - 1]]),
                            np.stack([starts[first[whole]], ends[last[whole]]])], axis=1)
    order = np.argsort(text, kind="stable")
    digests = b"".join([xxhash.xxh64_digest(spaced[a:b], HASH_SEED) for a, b in spans[:, order].T.tolist()])
    return text[order], np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document; 0 without words."""
    def describe(batches):
        for batch in batches:
            ones, shingles = np.zeros((batch.num_rows, 64), dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            for piece in word_pieces(batch.column("text"), NOT_SPACE, SHINGLE_WORDS - 1):
                text, digests = shingle_digests(piece)
                first = np.flatnonzero(np.diff(text, prepend=-1))
                for begin, end in zip(first, np.append(first[1:], len(text))):
                    ones[text[begin]] += np.unpackbits(digests[begin:end], axis=1).sum(0, dtype=np.int64)
                    shingles[text[begin]] += end - begin
            bits = np.packbits(2 * ones > shingles[:, None], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(">i8").ravel().astype(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, fingerprint long")


def tile_steps() -> list[int]:
    """Differences between the numbers of a tile and of the tiles to compare it with, itself first, each pair once."""
    near = [step for step in product(range(-RADIUS, RADIUS + 1), repeat=PARTS) if sum(map(abs, step)) <= RADIUS]
    return [sum(part * TILE_BASE ** place for place, part in enumerate(step)) for step in near if step >= (0,) * PARTS]


def tile_of(fingerprint: Column) -> Column:
    counts = [F.bit_count(F.shiftrightunsigned(fingerprint, place * PART_BITS).bitwiseAND(F.lit((1 << PART_BITS) - 1)))
              for place in range(PARTS)]
    return sum(((count + RADIUS) * TILE_BASE ** place for place, count in enumerate(counts)), F.lit(0)).cast("long")


def join_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give linked places the same label; every label is the smallest place of its group so far."""
    while True:
        a, b = labels[one], labels[other]
        apart = a != b
        if not apart.any():
            return
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def links_between(own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of ``own`` and ``others`` which chains of near pairs across the two join."""
    values = np.concatenate([own, others])
    labels = np.arange(len(values))
    width = min(len(others), 4096) or 1
    height = max(COMPARED_AT_ONCE // width, 1)
    for top in range(0, len(own), height):
        for left in range(0, len(others), width):
            differ = own[top:top + height, None] ^ others[None, left:left + width]
            row, column = np.nonzero(np.bitwise_count(differ.view(np.uint64)) <= RADIUS)
            join_labels(labels, row + top, column + left + len(own))
    moved = np.flatnonzero(values[labels] != values)
    return values[labels[moved]], values[moved]


def near_links(distinct: DataFrame) -> DataFrame:
    """(a, b): links whose components are those of all pairs of the distinct fingerprints within the radius."""
    tiled = settle(distinct.select("fingerprint", tile_of(F.col("fingerprint")).alias("tile")))
    sizes = tiled.groupBy("tile").agg((F.floor(F.count("*") / BLOCK_FINGERPRINTS) + 1).alias("blocks"))
    blocks = tiled.join(F.broadcast(sizes), "tile").groupBy(  # at most 17^4 tiles
        "tile", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")).agg(F.collect_list("fingerprint").alias("held"))
    blocks = settle(blocks)
    around = blocks.select(F.explode(F.array(*(F.lit(step) for step in tile_steps()))).alias("step"), "tile", "block", "held")
    around = around.groupBy((F.col("tile") - F.col("step")).alias("tile"), F.col("block").alias("other")).agg(
        F.flatten(F.collect_list("held")).alias("others"))

    def compare(batches):
        for batch in batches:
            found = [np.zeros((2, 0), dtype=np.int64)]
            for own, others in zip(batch.column("held"), batch.column("others")):
                found.append(np.stack(links_between(own.values.to_numpy(), others.values.to_numpy())))
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(found, axis=1)], names=["a", "b"])

    return blocks.join(around, "tile").select("held", "others").mapInArrow(compare, "a long, b long").distinct()


def fingerprint_components(documents: DataFrame) -> DataFrame:
    """Per document doc_id, fingerprint and component_id, the smallest id reachable by links.

    Documents link when their fingerprints differ in at most RADIUS bits.
    Null and empty texts have the fingerprint 0 and link like any other;
    repeated rows are each returned. A row without an id takes its
    component from the others and is never its smallest. Further columns
    play no part.
    """
    printed = settle(fingerprints(documents))
    distinct = settle(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    joined = connected_components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return printed.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, as hexadecimal digits, and the groups of near duplicates."""
    found = fingerprint_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
