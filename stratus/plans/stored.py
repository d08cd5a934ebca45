"""Reports over a refreshed warehouse: each reads only the stored table it needs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from stratus.operators import audit, reports
from stratus.plans.warehouse import MART_TABLE, Warehouse
from stratus.schemas import LAYER_TABLES
from stratus.session import shared_dir

# Report name: (stored table, report over its rows).
STORED_REPORTS = {
    "top_deviations": (MART_TABLE, reports.top_deviations),
    "rainy_winners": (MART_TABLE, reports.rainy_winners),
    "sunny_winners": (MART_TABLE, reports.sunny_winners),
    "top_insights": (MART_TABLE, reports.top_insights),
    "category_heatmap": (MART_TABLE, reports.category_heatmap),
    "weather_distribution": ("stg_weather", reports.weather_distribution),
    "daily_run_trend": ("pipeline_log", reports.daily_run_trend),
    "run_summary": ("pipeline_log", audit.run_summary),
    "stage_reliability": ("pipeline_log", audit.stage_reliability),
    "stage_duration_trend": ("pipeline_log", audit.stage_duration_trend),
}


def stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    """The report as of the last refresh; a table without rows gives an empty report."""
    table, report = STORED_REPORTS[name]
    return report(warehouse.read(table))


def register_layer_views(warehouse: Warehouse) -> None:
    """Expose the layer tables, as published now, as temporary views for ``spark.sql``."""
    for table in LAYER_TABLES:
        warehouse.read(table).createOrReplaceTempView(table)


# The reports of the book, and the columns that say what a row is about; all others but the sentence are measures.
BOOK_REPORTS = ("top_deviations", "rainy_winners", "sunny_winners", "category_heatmap", "weather_distribution",
                "daily_run_trend")
BOOK_KEYS = {"run_date": "date", "city": "string", "weather_label": "string", "category": "string"}


def measures(report: DataFrame) -> DataFrame:
    """The keys of each report row and its figures as an array of (measure, value), in the report's own order."""
    names = [name for name in report.columns if name not in BOOK_KEYS and name != "insight_label"]
    figures = [F.struct(F.lit(name).alias("measure"),
                        F.rtrim(F.col(name).cast("string"), F.lit("%")).cast("double").alias("value")
                        if dict(report.dtypes)[name] == "string" else F.col(name).cast("double").alias("value"))
               for name in names]
    return report.select(*[(F.col(name) if name in report.columns else F.lit(None)).cast(kind).alias(name)
                           for name, kind in BOOK_KEYS.items()], F.array(*figures).alias("figures"))


def report_book(ordered: dict[str, DataFrame]) -> DataFrame:
    """One row per report, report row and numeric column, with the row's place in its report from 1.

    A long report is sorted over many tasks. Its rows are numbered within
    each task and the counts of the tasks before are added, so that no
    report passes through one task as a whole.
    """
    spark = next(iter(ordered.values())).sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))
    rows = reduce(DataFrame.unionByName, [
        measures(report).select(F.lit(name).alias("report"), "*", F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().alias("_id"))
        for name, report in ordered.items()]).checkpoint()
    earlier = Window.partitionBy("report").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("report", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        "report", "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    position = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return rows.join(parts, ["report", "_part"]).select(
        "report", position.alias("position"), *BOOK_KEYS, F.inline("figures"))


def stored_book(warehouse: Warehouse, without_run: str | None = None) -> DataFrame:
    """The six reports as of the last refresh; the run trend leaves out ``without_run`` if given."""
    book = {name: stored_report(warehouse, name) for name in BOOK_REPORTS}
    if without_run is not None:
        log = warehouse.read("pipeline_log").filter(F.col("run_id") != without_run)
        book["daily_run_trend"] = reports.daily_run_trend(log)
    return report_book(book)
