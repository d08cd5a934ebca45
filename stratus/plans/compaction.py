"""Merging the small files that daily appends leave in a dated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stratus.plans.warehouse import Warehouse

FILE_BYTES = 128 << 20


def files_by_date(wh: Warehouse, table: str) -> dict[str, tuple[int, int]]:
    """Number and bytes of the files that hold each date's rows, from the folder listings alone."""
    found: dict[str, tuple[int, int]] = {}
    for folder in wh.folders(table):
        dated = [folder] if "/" in folder else [
            f"{folder}/{name}" for name in wh._children(f"{wh.path(table)}/{folder}", "date=")]
        for name in dated:
            sizes = [status.getLen() for status in wh._fs.listStatus(wh._p(f"{wh.path(table)}/{name}"))
                     if status.getPath().getName().endswith(".parquet")]
            files, size = found.get(date := name.split("date=")[1], (0, 0))
            found[date] = files + len(sizes), size + sum(sizes)
    return found


def compact(wh: Warehouse, table: str, file_bytes: int = FILE_BYTES) -> dict[str, int]:
    """Rewrite every date that has more files than its bytes need; returns those dates with their new file limit.

    All rows and columns stay as they are, repeats included.  The new
    files of all dates appear with one rename, which also takes the old
    ones out of sight, so readers never see a row twice or miss one, and a
    stop before it changes nothing.  A date's rows are dealt over as many
    tasks as it gets files, so a very large date is no burden to one task.
    """
    files = {date: max(1, -(-size // file_bytes)) for date, (count, size) in files_by_date(wh, table).items()
             if count > max(1, -(-size // file_bytes))}
    if not files:
        return {}
    limits = wh.spark.createDataFrame(list(files.items()), "_day string, _files int")  # one row for each date
    rows = wh.read(table).filter(F.col("date").cast("string").isin(*files))
    dealt = (rows.join(F.broadcast(limits), F.col("date").cast("string") == F.col("_day"))
             .withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.col("_files")))
             .repartition("date", "_file").drop("_day", "_files", "_file"))
    wh.replace(table, dealt.sortWithinPartitions(*[c for c in ("date", "city", "hour") if c in rows.columns]),
               list(files), tasks_fit=True)
    return files


def date_files(rows: DataFrame) -> DataFrame:
    """Per date of a stored table its rows and the data files that hold them."""
    per_file = rows.select("date", F.input_file_name().alias("file")).groupBy("date", "file").count()
    return per_file.groupBy("date").agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("files"))
