"""Spark session defaults and the shared folders the jobs write under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs rely on: adaptive execution (runtime
# coalescing and skew splitting of shuffles) and UTC as the zone for
# any timestamp text.  The jobs themselves never depend on the zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.stratus.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("stratus")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` as the session names it.  A job
    cannot run on a cluster without one, so its absence is an error
    there; only a single-machine ``local`` session gets a private folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
        value = tempfile.mkdtemp(prefix="stratus-")
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the layer tables: ``spark.stratus.warehouse.dir`` or a folder under the shared one."""
    return (spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/stratus-warehouse").rstrip("/")


def fresh_warehouse(spark: SparkSession, label: str) -> str:
    """A new, empty warehouse root under the shared folder, for one isolated run."""
    return f"{shared_dir(spark)}/stratus-runs/{label}-{uuid.uuid4().hex[:12]}"
