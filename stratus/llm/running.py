"""Running totals over large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 20_000  # rows of a group that one window holds, about


def running_total(df: DataFrame, group: str, amount: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows of the same group that come before.

    The order is pseudorandom but fixed by the rows' content, and rows
    with the same content are interchangeable, so reruns agree. Each
    group is dealt into parts by a hash; totals are taken within the
    parts and over the parts' sums. ``df`` is read three times: pass
    settled rows. ``group`` must not be null.
    """
    parts = max(1, -(-df.count() // ROWS_PER_PART))
    order = F.xxhash64(*(column for column in df.columns))
    dealt = df.withColumn("_order", order).withColumn("_part", F.pmod(F.shiftright("_order", 8), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(group, "_part").agg(F.sum(amount).alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(group, "_part").orderBy("_order", *df.columns).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(sums, [group, "_part"])
            .select(*df.columns, (F.col("_earlier") + F.col("_within")).cast("long").alias(name)))
