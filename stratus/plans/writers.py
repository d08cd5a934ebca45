"""Keyed writers on top of the warehouse: the write rules of each layer.

* ``append_new_keys`` — raw hours: only keys the table lacks; first write wins.
* ``seed_once``       — app tables: write only into an empty table.
* ``insert_ignore``   — staged days and facts: the existing row wins.
* ``upsert_mart``     — mart: new rows win, untouched keys stay.

Every writer compares against the published table with an anti-join on
the key.  Before that, the incoming keys are used to narrow the
published side (a semi-join, broadcast when the key set's checked size
allows), so a small daily batch never shuffles the whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.operators import mart as mart_ops
from stratus.plans.warehouse import MART_TABLE, Warehouse


def null_safe_match(left: DataFrame, right: DataFrame, key, nullable=None) -> Column:
    """Key equality where null equals null in the ``nullable`` columns (all of them by default).

    Plain equality on never-null columns keeps them usable for dynamic
    partition pruning (a date-partitioned table is pruned at run time to
    the dates the other side holds).
    """
    nullable = key if nullable is None else nullable
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[k]) if k in nullable else left[k] == right[k] for k in key])


def first_per_key(rows: DataFrame, key, order) -> DataFrame:
    """One row per key (null key parts group together), the first by ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def absent_keys(rows: DataFrame, existing: DataFrame, key, settings: Settings = DEFAULT_SETTINGS,
                nullable=None) -> DataFrame:
    """``rows`` whose key does not occur in ``existing``; null equals null in ``nullable`` key columns.

    ``existing`` is first cut down to what ``rows`` can match.  One small
    job counts the incoming keys and, when the key has a ``date``, takes
    their date range: the published side is filtered to that range (its
    date partitions and Parquet row groups outside it are never read),
    then narrowed by a semi-join with the incoming keys, broadcast when
    their count is within the limit.  Otherwise both sides are shuffled
    on the key.
    """
    keys = rows.select(*key).distinct()
    if "date" in key:
        stats = keys.agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        if stats["lo"] is not None:
            existing = existing.filter(F.col("date").between(F.lit(stats["lo"]), F.lit(stats["hi"])))
        n = stats["n"]
    else:
        n = keys.count()
    keys_side = F.broadcast(keys) if n <= settings.broadcast_row_limit else keys
    ex = existing.select(*key).alias("_ex")
    kk = keys_side.alias("_k")
    hits = ex.join(kk, null_safe_match(ex, kk, key, nullable), "left_semi").distinct()
    r = rows.alias("_r")
    h = hits.alias("_h")
    return r.join(h, null_safe_match(r, h, key, nullable), "left_anti")


def append_new_keys(wh: Warehouse, table: str, rows: DataFrame, key, existing: DataFrame | None = None,
                    order=None, settings: Settings = DEFAULT_SETTINGS, nullable=None) -> int:
    """Append rows whose key the table lacks, one per key (first by ``order``).

    ``existing`` defaults to the published table; callers may pass a wider
    view (for example input rows landed before the warehouse existed).
    """
    if order is not None:
        rows = first_per_key(rows, key, order)
    existing = wh.read(table) if existing is None else existing
    return wh.append(table, absent_keys(rows, existing, key, settings, nullable))


def seed_once(wh: Warehouse, table: str, rows: DataFrame) -> int:
    """Write ``rows`` only when the table is empty; otherwise write nothing and return 0."""
    if not wh.is_empty(table):
        return 0
    return wh.append(table, rows)


def insert_ignore(wh: Warehouse, table: str, rows: DataFrame, key, required=None,
                  settings: Settings = DEFAULT_SETTINGS) -> int:
    """Keyed insert where the existing row wins; rows missing a required column are skipped."""
    required = list(required or key)
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    candidates = first_per_key(rows.filter(cond), key, [F.lit(1)])
    nullable = [k for k in key if k not in required]
    return wh.append(table, absent_keys(candidates, wh.read(table), key, settings, nullable))


def current_mart(wh: Warehouse, published: DataFrame | None = None) -> DataFrame:
    """The mart readers see: the latest version, or the given published mart before the first refresh."""
    if wh.is_empty(MART_TABLE) and published is not None:
        return published
    return wh.read(MART_TABLE)


def upsert_mart(wh: Warehouse, new_rows: DataFrame, published: DataFrame | None = None) -> tuple[int, int]:
    """Publish a new mart version: new rows (stamped now) replace theirs, the rest stay.

    Returns (new rows, rows in the published version).
    """
    stamped = mart_ops.stamped(new_rows, "refreshed_at").persist()
    new_count = stamped.count()
    _, total = wh.publish_version(MART_TABLE, mart_ops.upsert(current_mart(wh, published), stamped))
    stamped.unpersist()
    return new_count, total
