"""Removing long byte strings that occur elsewhere, by column-wise sorting of suffixes.

Every window of WINDOW bytes has an anchor: the leftmost of its GRAM-byte
strings with the least hash. Equal windows have equal anchors at equal
offsets, so it is enough to compare the stretches around equal anchors,
laid out with the anchors in one column. From the last column to the
first, each round inserts one symbol of every stretch and updates two
things: the order of the suffixes that begin in this column, which is
the Burrows-Wheeler order of the collection, and the common prefixes of
neighbours in it. A suffix with a neighbour that shares WINDOW bytes
begins a repeated window. A round needs only the columns at hand and the
order of the round before, in sequential passes.

An anchor in a passage that many texts share has too many stretches for
one task. Equal ones become one there, and the windows of the others are
counted by their hashes over all tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import settle
from stratus.llm.words import byte_sums, span_hashes, text_blocks, text_bytes

WINDOW, GRAM = 400, 100
GRAMS = WINDOW - GRAM + 1     # in a window
PLACE_BITS = 31
BROADCAST_BYTES = 48 << 20    # larger lists of spans are joined by a shuffle
FILTER_BITS = 1 << 26
STRETCHES_AT_ONCE = 20_000
MOST_STRETCHES = 1_000        # of one anchor that one task compares
BROADCAST_ROWS = 1_000_000    # longer lists of window hashes are joined by a shuffle


def anchors(sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with the same anchor: (first start, last start, anchor place, anchor hash)."""
    places = np.arange(size - GRAM + 1)
    hashes = span_hashes(sums, places, places + GRAM)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | places.astype(np.uint64)
    width = 1
    while 2 * width <= GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < GRAMS:
        least = np.minimum(least[:width - GRAMS], least[GRAMS - width:])
    anchor = (least & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return first, np.append(first[1:], len(anchor)) - 1, anchor[first], hashes[anchor[first]]


def text_names(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A cryptographic hash of every whole text, as a long: no two texts can be made up to share one."""
    return np.frombuffer(b"".join(hashlib.blake2b(content[begin:end], digest_size=8).digest()
                                  for begin, end in zip(offsets[:-1], offsets[1:])), dtype=np.int64)


def long_texts(batches):
    """(text bytes, running sums, name) of every text with a window, each distinct text once per task."""
    seen = set()
    for batch in text_blocks(batches):
        content, offsets = text_bytes(batch.column("text"))
        for begin, end, name in zip(offsets[:-1], offsets[1:], text_names(content, offsets).tolist()):
            if end - begin >= WINDOW and name not in seen:
                seen.add(name)
                text = content[begin:end]
                yield text, byte_sums(text), name


def repeated_grams(documents: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the anchors that occur twice or more, and a few others by chance."""
    def count(batches):
        for _, sums, _ in long_texts(batches):
            grams, n = np.unique(anchors(sums, len(sums) - 1)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], names=["gram", "n"])

    part_bits = 1 << 15
    place = F.pmod("gram", F.lit(FILTER_BITS))
    rows = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(
        "n > 1").groupBy(F.floor(place / part_bits).alias("part")).agg(F.bitmap_construct_agg(place % part_bits).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():  # FILTER_BITS at most
        begin = row["part"] * part_bits // 8
        bitmap[begin:begin + part_bits // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


def stretches(documents: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The bytes around repeated anchors: gram, text, start, column (anchor minus start), stretch (a hash) and content.

    A stretch that occurs again within its text is known to be repeated:
    its later copies come as rows without content, and so does the first
    one in addition.
    """
    def cut(batches):
        for text, sums, name in long_texts(batches):
            first, last, place, gram = anchors(sums, len(text))
            at = (gram % np.uint64(FILTER_BITS)).astype(np.int64)
            keep = (bitmap[at >> 3] >> (at & 7) & 1).astype(bool)
            first, end, place, gram = first[keep], last[keep] + WINDOW, place[keep], gram[keep]
            if not len(first):
                continue
            named = span_hashes(sums, first, end) + gram
            _, whole, which, count = np.unique(named, return_index=True, return_inverse=True, return_counts=True)
            known = np.flatnonzero(count[which] > 1)
            rows = np.concatenate([whole, known])
            content = [text[first[i]:end[i]].tobytes() for i in whole] + [None] * len(known)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[rows].astype(np.int64)), pa.array(np.full(len(rows), name)), pa.array(first[rows]),
                 pa.array(end[rows]), pa.array(place[rows] - first[rows]),
                 pa.array(named[rows].astype(np.int64)), pa.array(content, pa.binary())],
                names=["gram", "text_name", "start", "stop", "column", "stretch", "content"])

    return documents.select("text").mapInArrow(
        cut, "gram long, text_name long, start long, stop long, column long, stretch long, content binary")


def repeated_starts(columns: np.ndarray, group: np.ndarray) -> np.ndarray:
    """True where a window begins that another row of the same group has in the same column.

    ``columns`` holds a row for each stretch, 0 past its ends and its
    bytes plus 1 within; ``group`` is sorted.
    """
    count, width = columns.shape
    repeated = np.zeros(columns.shape, dtype=bool)
    order = np.arange(count)          # suffixes that begin in the column at hand, sorted within their group
    common = np.zeros(count + 1, dtype=np.int32)  # of neighbours order[i - 1] and order[i]
    for column in range(width - 1, -1, -1):
        symbol = columns[order, column]
        move = np.argsort(symbol, kind="stable")
        move = move[np.argsort(group[order[move]], kind="stable")]
        order, symbol = order[move], symbol[move]
        before, here = move[:-1], move[1:]
        same = (symbol[1:] == symbol[:-1]) & (symbol[1:] > 0) & (group[order[1:]] == group[order[:-1]])
        longest = np.zeros(count + 1, dtype=np.int32)
        near = np.flatnonzero(same & (here == before + 1))
        longest[near + 1] = common[here[near]] + 1
        far = np.flatnonzero(same & (here != before + 1))
        if len(far):
            edges = np.stack([before[far] + 1, here[far] + 1], axis=1).ravel()
            longest[far + 1] = np.minimum.reduceat(common, edges)[::2] + 1
        common = longest
        repeated[order, column] = np.maximum(common[:-1], common[1:]) >= WINDOW
    return repeated


def spans_of_group(gram, name, start, column, content) -> pa.RecordBatch:
    """(text_name, start, stop) of the bytes in repeated windows, for whole groups of equal anchors."""
    left = int(column.max())
    width = left + max(len(x) - c for x, c in zip(content, column))
    columns = np.zeros((len(content), width), dtype=np.uint16)
    for row, (own, at) in enumerate(zip(content, column)):
        columns[row, left - at:left - at + len(own)] = np.frombuffer(own, dtype=np.uint8)
        columns[row, left - at:left - at + len(own)] += 1
    group = np.cumsum(np.append(0, gram[1:] != gram[:-1])).astype(np.uint16 if len(gram) < 1 << 16 else np.int64)
    flags = np.pad(repeated_starts(columns, group), ((0, 0), (1, 1)))
    row, first = np.nonzero(flags[:, 1:] & ~flags[:, :-1])
    last = np.nonzero(flags[:, :-1] & ~flags[:, 1:])[1]
    shift = start[row] + column[row] - left
    return pa.RecordBatch.from_arrays([pa.array(name[row]), pa.array(first + shift), pa.array(last - 1 + shift + WINDOW)],
                                      names=["text_name", "start", "stop"])


def spans_of_common_anchors(cut: DataFrame) -> DataFrame:
    """What ``compare_stretches`` finds, for anchors with any number of stretches."""
    def windows(batches):
        for batch in batches:
            for gram, name, start, content in zip(*(batch.column(c) for c in ("gram", "text_name", "start", "content"))):
                sums = byte_sums(np.frombuffer(content.as_buffer(), dtype=np.uint8))
                begin = np.arange(len(sums) - WINDOW)
                same = lambda value: pa.array(np.full(len(begin), value.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [same(gram), pa.array(span_hashes(sums, begin, begin + WINDOW).astype(np.int64)), same(name), same(start),
                     pa.array(begin)], names=["gram", "window", "text_name", "start", "begin"])

    def join_windows(batches):
        for batch in batches:
            names, starts, stops = [], [], []
            for name, start, begins in zip(*(batch.column(c).to_pylist() for c in ("text_name", "start", "begins"))):
                begins = np.sort(np.array(begins, dtype=np.int64)) + start
                breaks = np.flatnonzero(np.diff(begins) > 1)
                starts += begins[np.append(0, breaks + 1)].tolist()
                stops += (begins[np.append(breaks, len(begins) - 1)] + WINDOW).tolist()
                names += [name] * (len(breaks) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (names, starts, stops)],
                                             names=["text_name", "start", "stop"])

    single = settle(cut.groupBy("gram", "stretch").agg(
        F.count("*").alias("n"), F.min_by(F.struct("text_name", "start", "content"), "text_name").alias("one")).select(
            "gram", "stretch", "n", "one.*"))

    def few(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

    equal = few(single.where("n > 1").select("gram", "stretch"))
    found = single.select("gram", "text_name", "start", "content").mapInArrow(
        windows, "gram long, window long, text_name long, start long, begin long")
    repeated = few(settle(found.groupBy("gram", "window").count().where("count > 1").select("gram", "window")))
    return cut.join(equal, ["gram", "stretch"], "left_semi").select("text_name", "start", "stop").union(
        found.join(repeated, ["gram", "window"], "left_semi").groupBy("text_name", "start").agg(
            F.collect_list("begin").alias("begins")).mapInArrow(join_windows, "text_name long, start long, stop long"))


def find_spans(cut: DataFrame) -> DataFrame:
    """(text_name, start, stop) of all bytes in repeated windows, overlapping and in any order."""
    cut = cut.where("content is not null")
    common = settle(cut.groupBy("gram").count().where(F.col("count") > MOST_STRETCHES).select("gram"))
    if common.isEmpty():
        return compare_stretches(cut)
    common = F.broadcast(common)  # at most one anchor for every MOST_STRETCHES rows
    return compare_stretches(cut.join(common, "gram", "left_anti")).union(
        spans_of_common_anchors(cut.join(common, "gram", "left_semi")))


def compare_stretches(cut: DataFrame) -> DataFrame:
    """(text_name, start, stop) of repeated windows, from all stretches of an anchor in one task."""
    def compare(batches):
        batches = list(batches)
        if not sum(batch.num_rows for batch in batches):
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        gram, name, start, column = (table.column(c).to_numpy() for c in ("gram", "text_name", "start", "column"))
        order = np.argsort(gram, kind="stable")
        edges = np.append(np.flatnonzero(np.append(True, np.diff(gram[order]) != 0)), len(order))
        sizes = np.diff(edges)
        begin = 0
        while begin < len(sizes):  # whole groups, about STRETCHES_AT_ONCE rows of them at a time
            end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + STRETCHES_AT_ONCE, side="right")) - 1)
            rows = order[edges[begin]:edges[end]]
            rows = rows[np.repeat(sizes[begin:end], sizes[begin:end]) > 1]
            if len(rows):
                content = [x.as_py() for x in table.column("content").take(pa.array(rows))]
                yield spans_of_group(gram[rows], name[rows], start[rows], column[rows], content)
            begin = end

    return cut.select("gram", "text_name", "start", "column", "content").repartition("gram").mapInArrow(
        compare, "text_name long, start long, stop long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per row doc_id, n_bytes, spans (pairs of start and stop, sorted and disjoint) and kept (the bytes left).

    A byte goes if it lies in a WINDOW-byte string that also starts
    anywhere else in the texts. Null texts are empty; texts shorter than
    a window stay whole, and longer copies of each other go entirely.
    """
    def name(batches):
        for batch in text_blocks(batches):
            content, offsets = text_bytes(batch.column("text"))
            names = text_names(content, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.diff(offsets))], names=["text_name", "n"])

    copies = documents.select("text").mapInArrow(name, "text_name long, n long").where(F.col("n") >= WINDOW).groupBy(
        "text_name", "n").count().where("count > 1").select("text_name", F.lit(0).cast("long").alias("start"), F.col("n").alias("stop"))
    cut = settle(stretches(documents, repeated_grams(documents)))
    known = cut.where("content is null").select("text_name", "start", "stop")
    pair = F.array("start", "stop")
    spans = settle(find_spans(cut).union(known).union(copies).groupBy("text_name").agg(
        F.sort_array(F.collect_set(pair)).alias("found")).select("text_name", F.aggregate(
            "found", F.array().cast("array<array<bigint>>"), lambda merged, span: F.when(
                (F.size(merged) > 0) & (F.element_at(F.element_at(merged, -1), 2) >= span[0]),
                F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(F.array(
                    F.element_at(F.element_at(merged, -1), 1), F.greatest(F.element_at(F.element_at(merged, -1), 2), span[1]))))
            ).otherwise(F.concat(merged, F.array(span)))).alias("spans")))
    volume = spans.agg(F.sum(24 + 40 * F.size("spans"))).first()[0] or 0
    if volume <= BROADCAST_BYTES:
        spans = F.broadcast(spans)

    def with_name(batches):
        for batch in text_blocks(batches):
            content, offsets = text_bytes(batch.column("text"))
            names = text_names(content, offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names)], names=["doc_id", "text", "text_name"])

    def keep(batches):
        for batch in text_blocks(batches):
            content, offsets = text_bytes(batch.column("text"))
            kept = []
            for begin, end, spans in zip(offsets[:-1], offsets[1:], batch.column("spans").to_pylist()):
                inside = [begin, *(begin + edge for span in spans or () for edge in span), end]
                kept.append(b"".join(content[a:b].tobytes() for a, b in zip(inside[::2], inside[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), batch.column("spans"), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    named = documents.select("doc_id", "text").mapInArrow(with_name, f"doc_id {kind}, text string, text_name long")
    return named.join(spans, "text_name", "left").select("doc_id", "text", "spans").mapInArrow(
        keep, f"doc_id {kind}, n_bytes long, spans array<array<bigint>>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands elsewhere, and a digest of what is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
