"""Readers for the input tables of the jobs.

Each input is one Parquet dataset named ``<name>.parquet`` under a
directory the caller passes in.  Reads are lazy: projections and
filters applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "locations", "weather_payloads", "hourly_obs", "catalog_rows", "run_log", "published_insights",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names=INPUT_TABLES) -> None:
    """Expose the input tables as temporary views for ``spark.sql``."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
