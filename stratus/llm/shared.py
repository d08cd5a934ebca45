"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside delete their shuffle files as soon as they end.

    Otherwise the files stay until the driver happens to collect garbage,
    and work in many steps piles up those of all its steps. For results
    that are written once: running the same DataFrame again shuffles again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def settle(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``; later steps
    read the files, so losing executors never repeats the work before.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint()  # a query of its own, so that ``df`` keeps its shuffles


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """A join by a shuffle of two sides that both grow with the input.

    A side that is small enough today would be broadcast otherwise: it is
    gathered in the driver and stays there as long as a DataFrame refers
    to it. Work in many steps holds dozens of such sides at once.
    """
    return left.join(right.hint("merge"), on, how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def number_rows(df: DataFrame) -> tuple[DataFrame, str]:
    """The same rows with a number of their own, written once to a new folder below the shared one, and its column's name.

    Numbers follow the order in which the rows were read. They depend on
    how that read was split, so every later step must take rows and
    numbers from the written table, never number the source again.
    """
    folder, row = f"{shared_dir(df.sparkSession)}/rows-{uuid.uuid4().hex[:12]}", free_name(df, "_row")
    df.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder), row


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` on a task's batches, after which the Python worker gives freed memory back.

    Workers live on between tasks. Without this each keeps the most that
    any task has needed, beside the memory of the tasks that follow.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library alone
        if trim is not None:
            trim(0)

    return run
