"""Exact Jaccard join of documents on word shingles, by partitioning the universe of shingles.

Two sets of similarity ``t`` or more differ in at most ``H`` elements,
where ``H`` follows from their sizes. A hash deals all shingles into
segments whose number depends on the size band. Segments cost errors to
tell apart: an exact segment needs one differing element, a segment with
its one-deletion neighbourhood two. If the segments' costs add up to
more than ``H``, two similar sets must agree in some segment. Every
point beyond that is a segment that each document may leave out, and it
leaves out its smallest ones: those agree by chance most often. How many
points to buy is decided by cost for every size band.

Sets that share a segment are candidates. A sketch of a few bits per
element bounds their differences from below and drops most of those that
agree by chance; the rest are verified exactly on their whole sets.
Equal sets are one set throughout. Candidates are first linked to the
smallest set of their segment. Sets that this leaves in different
components are then linked to the nearest set outside their own, as long
as that joins components, and only what is still apart is compared in
full. So groups of copies are never expanded into all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.shared import join_large, number_rows, settle, tidy
from stratus.llm.words import scramble, shingle_hashes, split_words, text_blocks

MOST_SPARE = 6
IMPOSSIBLE = 1 << 62
TASK_SIGNATURES = 1_000_000  # that one task sorts in memory, about
BROADCAST_ROWS = 1_000_000  # longer lists of row numbers are joined by a shuffle


@dataclass(frozen=True)
class Threshold:
    """Similarity of at least ``part / whole``, in whole numbers."""

    part: int
    whole: int

    def band(self, size: int) -> int:
        """Size band; similar sets lie in the same band or in neighbouring ones."""
        band, least = 0, 1
        while size >= (least := self.next_band(least)):
            band += 1
        return band

    def next_band(self, least: int) -> int:
        """First size after the band that begins at ``least``."""
        return least * self.whole // self.part + 1

    def bounds(self, band: int) -> tuple[int, int]:
        least = 1
        for _ in range(band):
            least = self.next_band(least)
        return least, self.next_band(least) - 1

    def most_differences(self, size: int) -> int:
        """Most elements in which a set of this size and a similar, not smaller one can differ."""
        other = size * self.whole // self.part
        return (size + other) * (self.whole - self.part) // (self.whole + self.part)


@dataclass(frozen=True)
class Allocation:
    """Segments of a size band: the first ``doubled`` have a one-deletion neighbourhood."""

    segments: int
    doubled: int
    spare: int  # exact segments that a document may leave out

    def signatures(self, size: int) -> float:
        """How many signatures a set of this size has."""
        return self.segments - self.spare + self.doubled * size / self.segments


def allocate(threshold: Threshold, band: int, sets_in_band: int) -> Allocation:
    """The cheapest allocation: signatures of a set plus the sets it would meet by chance."""
    least, most = threshold.bounds(band)
    errors = threshold.most_differences(most)
    best = None
    for spare in range(MOST_SPARE + 1):
        for doubled in range(spare + 1):
            segments = errors + 1 + spare - doubled
            if segments - doubled < spare + 1 or segments < 1:
                continue
            size = (least + most) / 2 / segments
            empty = (segments - doubled) * math.exp(-size)  # expected number of empty exact segments
            unspared = 1 - sum(math.exp(-empty) * empty ** k / math.factorial(k) for k in range(spare + 1))
            cost = segments + doubled * size + max(unspared, 0) ** 2 * sets_in_band
            if best is None or cost < best[0]:
                best = cost, Allocation(segments, doubled, spare)
    return best[1]


def signatures(shingles: np.ndarray, band: int, allocation: Allocation) -> np.ndarray:
    """Signatures of a set (distinct shingle hashes) under a band's allocation."""
    spread = scramble(shingles + np.uint64(band + 1))
    segment = (spread % np.uint64(allocation.segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(scramble(spread[order]))])
    counts = np.bincount(segment, minlength=allocation.segments)
    ends = np.cumsum(counts)
    content = sums[ends] - sums[ends - counts]
    name = np.arange(allocation.segments, dtype=np.uint64) + np.uint64(band * 1_000_003)
    whole = scramble(content + scramble(name * np.uint64(0x9E3779B97F4A7C15) + counts.astype(np.uint64)))
    exact = np.arange(allocation.doubled, allocation.segments)
    kept = exact[np.lexsort((whole[exact], counts[exact]))[allocation.spare:]]
    if not allocation.doubled:
        return whole[kept]
    members = order[:ends[allocation.doubled - 1]]
    own = segment[members]
    without = scramble(content[own] - scramble(spread[members]) + scramble(
        name[own] * np.uint64(0x9E3779B97F4A7C15) + counts[own].astype(np.uint64) - np.uint64(1)))
    return np.concatenate([whole[kept], whole[:allocation.doubled], without])


def shingle_sets(texts: pa.Array, words_per_shingle: int):
    """The sorted distinct shingle hashes of every text."""
    words = split_words(texts)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        yield np.unique(shingle_hashes(words.hashes[begin:end], words_per_shingle))


def set_name(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(scramble(scramble(shingles).sum(keepdims=True) + np.uint64(len(shingles))).astype(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bit i is the parity of the elements that hash to i; there are two to four bits per element, 64 at least."""
    bits = 1 << max(6, len(shingles).bit_length() + 1)
    place = (scramble(shingles ^ np.uint64(0xA5A5A5A5)) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(bool)).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch of fewer bytes for the same set: parities of places that coincide add up."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint8).reshape(-1, size)).view(np.uint64)


def least_differences(threshold: Threshold, size, sizes, sketch: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Least number of elements in which a set differs from each of the others; IMPOSSIBLE if they cannot be similar."""
    total = size + sizes
    differences = np.bitwise_count(sketches ^ sketch).sum(-1, dtype=np.int64)
    possible = ((threshold.whole * np.minimum(size, sizes) >= threshold.part * np.maximum(size, sizes))
                & (differences * (threshold.whole + threshold.part) <= total * (threshold.whole - threshold.part)))
    return np.where(possible, differences, IMPOSSIBLE)


def name_sets(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """Per document its id and its set's size, name and sketch (the last two null for an empty set)."""
    def describe(batches):
        for batch in text_blocks(batches):
            sizes, names, sketches = [], [], []
            for shingles in shingle_sets(batch.column("text"), words_per_shingle):
                sizes.append(len(shingles))
                names.append(set_name(shingles) if len(shingles) else None)
                sketches.append(parity_sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set long, sketch binary")


def sign_sets(documents: DataFrame, words_per_shingle: int, threshold: Threshold, plan: list[Allocation]) -> DataFrame:
    """(signature, set): every set under its own band's allocation and the next lower band's."""
    def sign(batches):
        starts = np.array([threshold.bounds(band)[0] for band in range(len(plan))])
        for batch in text_blocks(batches):
            found, names = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
            seen = set()
            for shingles in shingle_sets(batch.column("text"), words_per_shingle):
                if len(shingles) == 0 or (name := set_name(shingles)) in seen:
                    continue
                seen.add(name)
                own = int(np.searchsorted(starts, len(shingles), side="right")) - 1
                for band in range(max(own - 1, 0), own + 1):
                    found.append(signatures(shingles, band, plan[band]))
                    names.append(np.full(len(found[-1]), name))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.concatenate(names))], names=["signature", "set"])

    return documents.select("text").mapInArrow(tidy(sign), "signature long, set long")


def shared_signatures(signed: DataFrame, expected: float) -> DataFrame:
    """The distinct rows whose signature belongs to two sets or more; about ``expected`` rows are dealt over tasks."""
    def shared(batches):
        parts = [(batch.column("signature").to_numpy(), batch.column("set").to_numpy()) for batch in batches]
        if not parts:
            return
        signature, name = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        del parts
        order = np.argsort(signature)
        signature, name = signature[order], name[order]
        twice = np.zeros(len(signature), dtype=bool)
        twice[1:] = signature[1:] == signature[:-1]
        twice[:-1] |= twice[1:].copy()
        signature, name = signature[twice], name[twice]  # most signatures are gone by now
        order = np.lexsort((name, signature))
        signature, name = signature[order], name[order]
        fresh = np.ones(len(signature), dtype=bool)
        fresh[1:] = (signature[1:] != signature[:-1]) | (name[1:] != name[:-1])
        signature, name = signature[fresh], name[fresh]
        partner = np.zeros(len(signature), dtype=bool)
        partner[1:] = signature[1:] == signature[:-1]
        partner[:-1] |= partner[1:].copy()
        yield pa.RecordBatch.from_arrays([pa.array(signature[partner]), pa.array(name[partner])], names=["signature", "set"])

    tasks = max(int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(expected / TASK_SIGNATURES) + 1)
    return signed.repartition(tasks, "signature").mapInArrow(tidy(shared), "signature long, set long")


def plausible(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) that sizes and sketches allow to be similar."""
    def compare(batches):
        for batch in batches:
            keep = []
            for n_a, n_b, one, other in zip(*(batch.column(name).to_pylist() for name in ("n_a", "n_b", "sketch_a", "sketch_b"))):
                size = min(len(one), len(other))
                keep.append(bool(least_differences(threshold, n_a, n_b, folded(one, size), folded(other, size)) < IMPOSSIBLE))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    other = sets.select(F.col("set").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    return join_large(join_large(pairs, one, "a"), other, "b").select(
        "a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long")


def pairs_across(rows: DataFrame, threshold: Threshold, nearest: bool) -> DataFrame:
    """Plausible pairs (a, b) of sets that share a signature but no component, and in further rows the signatures of such pairs.

    ``rows`` has signature, set, component, n and sketch. Every set
    outside a signature's largest component is compared with the sets of
    all other components; only plausible pairs leave the task, or with
    ``nearest`` only each set's most plausible one. A signature that does
    not come back has none: joining components can only take pairs away.
    """
    def compare(batches):
        batches = list(batches)
        if not sum(batch.num_rows for batch in batches):
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        signature, name, component, size = (table.column(c).to_numpy() for c in ("signature", "set", "component", "n"))
        sketches = table.column("sketch")
        order = np.argsort(signature, kind="stable")
        found, open_signatures = set(), []
        for group in np.split(order, np.flatnonzero(np.diff(signature[order])) + 1):
            labels, own, count = np.unique(component[group], return_inverse=True, return_counts=True)
            if len(labels) < 2:
                continue
            held = [sketches[int(i)].as_py() for i in group]
            least = min(map(len, held))
            bits = np.stack([folded(x, least) for x in held])
            plausible_here = False
            for i in np.flatnonzero(own != count.argmax()):
                apart = np.where(own == own[i], IMPOSSIBLE,
                                 least_differences(threshold, size[group[i]], size[group], bits[i], bits))
                near = apart < IMPOSSIBLE
                plausible_here |= bool(near.any())
                if nearest:
                    near &= np.arange(len(group)) == apart.argmin()
                found.update((min(name[group[i]], other), max(name[group[i]], other)) for other in name[group[near]])
            if plausible_here:
                open_signatures.append(int(signature[group[0]]))
        pairs = sorted(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None] * len(pairs) + open_signatures, pa.int64()),
             *(pa.array([int(pair[side]) for pair in pairs] + [None] * len(open_signatures), pa.int64()) for side in (0, 1))],
            names=["signature", "a", "b"])

    return rows.select("signature", "set", "component", "n", "sketch").repartition("signature").mapInArrow(
        tidy(compare), "signature long, a long, b long").distinct()


def whole_sets(documents: DataFrame, named: DataFrame, words_per_shingle: int, pairs: DataFrame) -> DataFrame:
    """(set, shingles as bytes) of the sets in ``pairs`` (a, b), from the documents that ``named`` lists for them.

    A bitmap of fixed size passes over most other documents unread;
    those that slip through meet no pair.
    """
    bits, part_bits = 1 << 24, 1 << 15
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    rows = join_large(named, wanted, "set", "left_semi").select(place.alias("place")).groupBy(
        F.floor(F.col("place") / part_bits).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % part_bits).alias("bits")).collect()  # 2 MB at most
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in rows:
        begin = row["part"] * part_bits // 8
        bitmap[begin:begin + part_bits // 8] = np.frombuffer(row["bits"], dtype=np.uint8)

    def collect(batches):
        for batch in batches:
            at = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((bitmap[at >> 3] >> (at & 7) & 1).astype(bool)))
            for block in text_blocks([batch]):
                found = {set_name(shingles): shingles.tobytes()
                         for shingles in shingle_sets(block.column("text"), words_per_shingle) if len(shingles)}
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                                                 names=["set", "shingles"])

    found = documents.select(place.alias("place"), "text").mapInArrow(tidy(collect), "set long, shingles binary")
    return join_large(found, wanted, "set", "left_semi").dropDuplicates(["set"])


def similar_links(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) of set names that are similar, verified on their whole sets."""
    def verify(batches):
        for batch in batches:
            similar = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one, other = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, other))
                merged = np.sort(np.concatenate([one, other]), kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                similar.append(threshold.whole * common >= threshold.part * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("set").alias("b"), F.col("shingles").alias("set_b"))
    return join_large(join_large(pairs, one, "a"), other, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        tidy(verify), "a long, b long")


def similar_components(documents: DataFrame, threshold: Threshold, words_per_shingle: int) -> DataFrame:
    """Per document doc_id, n_shingles and component_id, the smallest id reachable by links.

    Documents link when their shingle sets reach the threshold. Empty
    and null texts have an empty set and link with nothing. Repeated
    rows are each returned; a row without an id takes its component from
    the others and is never its smallest.
    """
    named = settle(name_sets(documents, words_per_shingle))
    sets = named.where("set is not null").groupBy("set").agg(
        F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.min("doc_id").alias("smallest"))
    largest = named.agg(F.max("n_shingles")).first()[0] or 1
    bands = threshold.band(largest) + 1
    starts = [threshold.bounds(band)[0] for band in range(bands)]
    band = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("n"))) - 1
    in_band = {row["band"]: row["count"] for row in sets.select(band.alias("band")).groupBy("band").count().collect()}
    plan = [allocate(threshold, number, in_band.get(number, 0)) for number in range(bands)]

    expected = sum(in_band.get(number, 0) * plan[used].signatures(threshold.bounds(number)[1])
                   for number in range(bands) for used in {max(number - 1, 0), number})
    shared = settle(shared_signatures(sign_sets(documents, words_per_shingle, threshold, plan), expected))
    centres = shared.groupBy("signature").agg(F.min("set").alias("a"))
    stars = join_large(shared, centres, "signature").where("a <> set").select("a", F.col("set").alias("b")).distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        return settle(similar_links(pairs, whole_sets(documents, named, words_per_shingle, pairs), threshold))

    links = verified(settle(plausible(stars, sets, threshold)))
    nearest = True
    while True:
        joined = connected_components(links).withColumnRenamed("node", "set")
        labelled = join_large(shared, joined, "set", "left").withColumn("component", F.coalesce("component", "set"))
        split = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
            "low <> high").select("signature")
        apart = join_large(join_large(labelled, split, "signature"), sets.drop("smallest"), "set")
        across = settle(pairs_across(apart, threshold, nearest))
        pairs = across.where("signature is null").select("a", "b")
        if pairs.isEmpty():
            break
        # Most signatures are shared by chance: sketches of their sets need not be compared again.
        shared = settle(join_large(shared, across.where("signature is not null").select("signature"), "signature", "left_semi"))
        found = verified(pairs)
        links = links.union(found)
        if not nearest:
            joined = connected_components(links).withColumnRenamed("node", "set")
            break
        nearest = not found.isEmpty()  # else the nearest sets are all too far; look at the others

    grouped = join_large(sets.select("set", "smallest"), joined, "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return join_large(named, join_large(grouped.select("set", "component"), smallest, "component"), "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, threshold: Threshold, words_per_shingle: int) -> DataFrame:
    """One row of every group of similar documents, the first one read, with all its columns.

    Rows without words are groups of their own. Rows are told apart by a
    number that is written with them, so nulls and repeats in any column
    do no harm.
    """
    placed, row = number_rows(documents)
    grouped = similar_components(placed.select(F.col(row).alias("doc_id"), "text"), threshold, words_per_shingle)
    spare = settle(grouped.where("component_id <> doc_id").select(F.col("doc_id").alias(row)))
    if spare.count() <= BROADCAST_ROWS:
        spare = F.broadcast(spare)
    return placed.join(spare, row, "left_anti").drop(row)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles are similar to 85 percent or more."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return similar_components(documents, Threshold(85, 100), 4)
