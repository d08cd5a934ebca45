"""Keep the daily run trend current as audit rows arrive.

A stateful streaming aggregate per UTC completion day (rows, rows
processed, successes, failures); Spark keeps the per-day state in its
checkpoint, so a restart resumes without losing or recounting rows.
No watermark is set on purpose: a row that completed days ago still
updates its day, and the state is one small row per calendar day.

Each micro-batch publishes the complete trend as a new snapshot that
names the stream and the batch, so a replayed batch finds its snapshot
and writes nothing; readers take the latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions.numeric import utc_date
from stratus.plans.warehouse import Warehouse
from stratus.streaming.weather_stream import stream_batch_name

TREND_TABLE = "audit_run_trend"
TREND_SCHEMA = ("run_date date, pipeline_runs bigint, total_rows bigint, successful_stages bigint, "
                "failed_stages bigint")


def audit_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def trend_aggregate(log: DataFrame) -> DataFrame:
    """Daily trend aggregate; works on a stream as on a table."""
    return (log.groupBy(utc_date(F.col("completed_at")).alias("run_date"))
            .agg(F.count(F.lit(1)).alias("pipeline_runs"),
                 F.sum("rows_processed").alias("total_rows"),
                 F.count_if(F.col("status") == "success").alias("successful_stages"),
                 F.count_if(F.col("status") == "failed").alias("failed_stages")))


def start_trend(stream: DataFrame, wh: Warehouse, checkpoint_dir: str,
                available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.publish_snapshot(TREND_TABLE, batch.coalesce(1), stream_batch_name(checkpoint_dir, batch_id))

    writer = (trend_aggregate(stream).writeStream.outputMode("complete").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_trend(wh: Warehouse) -> DataFrame:
    snap = wh.read_snapshot(TREND_TABLE, TREND_SCHEMA)
    if snap is None:
        snap = wh.spark.createDataFrame([], TREND_SCHEMA)
    return snap.orderBy(F.col("run_date").desc_nulls_last())
