"""Mining hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of whole-number vectors. All anchors meet all
rows, in cells of bounded size. Within a cell a spanning tree joins each
anchor to a close one. Its scores cannot differ from those of its parent
by more than the length of their edge times the norm of the candidate,
so every score has bounds before it is computed, and only candidates
whose bounds overlap the window that matters are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.shared import settle

CELL_ROWS = 8192
CELL_ANCHORS = 512


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(anchor, parent, length of their edge) of the shortest spanning tree, parents first; the first is its own parent."""
    nearest, parent = np.full(len(anchors), np.inf), np.zeros(len(anchors), dtype=np.int64)
    left = np.ones(len(anchors), dtype=bool)
    one = 0
    for _ in range(len(anchors)):
        yield one, int(parent[one]), float(nearest[one])
        left[one] = False
        length = np.sqrt(((anchors - anchors[one]) ** 2).sum(1))
        closer = left & (length < nearest)
        nearest[closer], parent[closer] = length[closer], one
        one = int(np.where(left, nearest, np.inf).argmin())


def bounded_scores(anchors: np.ndarray, rows: np.ndarray,
                   overlaps: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (anchor, places of rows, their exact scores) for the rows that ``overlaps`` asks for.

    It is called with an anchor and the lowest and highest score that
    each row can have. Both matrices hold whole numbers.
    """
    norms = np.sqrt((rows ** 2).sum(1))
    low, high = np.empty((len(anchors), len(rows))), np.empty((len(anchors), len(rows)))
    for anchor, parent, length in spanning_tree(anchors):
        if anchor == parent:
            low[anchor] = high[anchor] = rows @ anchors[anchor]
        else:
            reach = norms * (length * (1 + 1e-9)) + 0.5
            np.subtract(low[parent], reach, out=low[anchor])
            np.add(high[parent], reach, out=high[anchor])
        wanted = np.flatnonzero(overlaps(anchor, low[anchor], high[anchor]))
        exact = rows[wanted] @ anchors[anchor]
        low[anchor, wanted] = high[anchor, wanted] = exact
        yield anchor, wanted, exact


def first_scores(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:most]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return filled


def cell(rows: pa.Table, anchors: pa.Table):
    """(ids, labels and vectors of the rows, then of the anchors)."""
    width = max(int(table.column("vector").combine_chunks().value_lengths().to_numpy().max()) for table in (rows, anchors))
    return [part for table in (rows, anchors) for part in (
        table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(table.column("vector"), width))]


def table_of(found: list[tuple], schema: pa.Schema) -> pa.Table:
    """A table from tuples of equally long arrays."""
    return pa.table([np.concatenate(part) for part in zip(*found)] if found else [[]] * len(schema), schema=schema)


def in_cells(rows: DataFrame, anchors: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` for every part of the rows with every part of the anchors; columns _part and _tile deal them out."""
    parts, tiles = (table.agg(F.max(name)).first()[0] or 0 for table, name in ((rows, "_part"), (anchors, "_tile")))
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    left = rows.drop("_tile").withColumn("_tile", every(tiles)).groupBy("_part", "_tile")
    right = anchors.drop("_part").withColumn("_part", every(parts)).groupBy("_part", "_tile")

    def both(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return compare(rows, anchors) if rows.num_rows and anchors.num_rows else compare_nothing

    compare_nothing = pa.table([[]] * len(schema.split(",")), schema=pa.schema(
        [(column.split()[0], pa.int64()) for column in schema.split(",")]))
    return left.cogroup(right).applyInArrow(both, schema)


def find_positives(rows: DataFrame, anchors: DataFrame, most: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): the rows of an anchor's label that score highest with it."""
    schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score")])

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, vectors, anchor_ids, anchor_labels, anchor_vectors = cell(rows, anchors)

        def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
            if same.sum() > most:
                same &= high >= np.partition(low[same], -most)[-most]
            return same

        found = []
        for anchor, places, scores in bounded_scores(anchor_vectors, vectors, overlaps):
            best = first_scores(scores, ids[places], most)
            found.append((np.full(len(best), anchor_ids[anchor]), ids[places[best]], scores[best].astype(np.int64)))
        return table_of(found, schema)

    found = in_cells(rows, anchors, compare, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return found.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def find_negatives(rows: DataFrame, anchors: DataFrame, most: int, low_percent: int, high_percent: int) -> DataFrame:
    """The best rows of other labels within each positive's window; ``anchors`` has a list of ``positives``."""
    schema = pa.schema([(name, pa.int64()) for name in (
        "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")])

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, vectors, anchor_ids, anchor_labels, anchor_vectors = cell(rows, anchors)
        positives = anchors.column("positives").to_pylist()

        def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            inside = np.zeros(len(ids), dtype=bool)
            for positive in positives[anchor]:
                score = positive["positive_score"]
                inside |= (100 * high >= low_percent * score) & (100 * low <= high_percent * score)
            return inside & (labels != anchor_labels[anchor])

        found = []
        for anchor, places, scores in bounded_scores(anchor_vectors, vectors, overlaps):
            for positive in positives[anchor]:
                score = positive["positive_score"]
                inside = np.flatnonzero((100 * scores >= low_percent * score) & (100 * scores <= high_percent * score))
                best = inside[first_scores(scores[inside], ids[places[inside]], most)]
                same = lambda value: np.full(len(best), value, dtype=np.int64)
                found.append((same(anchor_ids[anchor]), same(positive["positive_id"]), same(score), ids[places[best]],
                              scores[best].astype(np.int64)))
        return table_of(found, schema)

    found = in_cells(rows, anchors, compare, "anchor_id long, positive_id long, positive_score long, negative_id long, "
                                             "negative_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label (whole numbers);
    ``is_anchor`` is a condition on them. Components are multiplied by
    ``scale`` and rounded down. An anchor's positives are the other rows
    of its label with the highest scores, its negatives for a positive
    those rows of other labels whose score is highest between
    ``low_percent`` and ``high_percent`` of the positive's; ties go to
    the smaller vec_id. Pairs without such rows are left out. Rows with a
    null id or label and with a null, NaN or infinite component take no
    part, of rows with one id the smallest counts, shorter vectors are
    filled up with zeros, and an empty table gives an empty result.
    Scores are exact while they stay below 2^53.
    """
    component = lambda x: F.floor(x.cast("double") * scale).cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", component).alias("vector"), is_anchor.alias("anchor"))
    rows = settle(whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    sizes = rows.agg(F.count("*"), F.count_if("anchor")).first()
    deal = lambda size, most: F.pmod(F.xxhash64("id"), F.lit(size // most + 1))
    rows = rows.withColumn("_part", deal(sizes[0], CELL_ROWS)).withColumn("_tile", deal(sizes[1], CELL_ANCHORS))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    found = find_positives(rows, anchors, positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    return find_negatives(rows, settle(anchors.join(found, "id")), negatives, low_percent, high_percent).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
