"""Referential integrity between the layers: every row refers to rows that exist in the layer before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

# What is checked: name, layer, its columns, the layer they refer to and the columns there.
REFERENCES = (
    ("landed city in locations", "hours", ("city",), "locations", ("name",)),
    ("payload location in locations", "payloads", ("location",), "locations", ("name",)),
    ("staged day in landed hours", "stg_weather", ("city", "date"), "hours", ("city", "date")),
    ("fact day in staged weather", "facts", ("city", "date"), "stg_weather", ("city", "date")),
    ("fact category in staged apps", "facts", ("category",), "stg_apps", ("category",)),
    ("mart group in facts", "mart", ("weather_label", "category"), "facts", ("weather_label", "category")),
)


def orphans(rows: DataFrame, columns: tuple, others: DataFrame, other_columns: tuple) -> DataFrame:
    """One row: how many rows there are, and how many of them have values that no row of ``others`` has.

    Rows are counted by value before they meet the other layer, so a
    value that many rows share is one row of the join.  A null occurs
    nowhere.
    """
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    known = others.select(*[F.col(c).alias(name) for c, name in zip(other_columns, columns)]).distinct()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return counted.join(known.withColumn("_known", F.lit(True)), list(columns), "left").agg(
        total(F.col("_rows")).alias("rows_checked"), total(F.when(F.col("_known").isNull(), F.col("_rows"))).alias("orphans"))


def reference_checks(layers: dict[str, DataFrame]) -> DataFrame:
    """The six checks in order; an empty layer passes, and repeated rows of the other layer change nothing."""
    checks = [orphans(layers[layer], columns, layers[other], other_columns).select(
        F.lit(number).alias("check_order"), F.lit(name).alias("check_name"), "rows_checked", "orphans",
        (F.col("orphans") == 0).alias("passed"))
        for number, (name, layer, columns, other, other_columns) in enumerate(REFERENCES, 1)]
    return reduce(DataFrame.unionByName, checks)
