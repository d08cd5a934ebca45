"""Audit log: per-stage rows of every refresh, and the reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.config import STAGES
from stratus.functions.numeric import utc_date

LOG_COLUMNS = ("run_id", "stage", "status", "rows_processed", "message", "started_at", "completed_at")


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """Rows identical in every column but the log id count once."""
    return log.dropDuplicates(list(LOG_COLUMNS))


def run_summary(log: DataFrame, stages=STAGES) -> DataFrame:
    """One row per run: span, stages logged, rows written and the outcome."""
    failed = F.col("status") == "failed"
    agg = distinct_log_rows(log).groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("completed_at").alias("completed_at"),
        F.count_distinct("stage").alias("stages"),
        F.count_distinct(F.when(failed, F.col("stage"))).alias("failed_stages"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint").alias("rows_processed"),
        F.count_if(failed & (F.col("stage") != "ingest_apps")).alias("_hard_fail"),
        F.count_if(F.col("completed_at").isNull()).alias("_open"),
    )
    outcome = (F.when(F.col("_hard_fail") > 0, F.lit("failed"))
               .when((F.col("stages") < len(stages)) | (F.col("_open") > 0), F.lit("incomplete"))
               .otherwise(F.lit("success")))
    return agg.select("run_id", "started_at", "completed_at", "stages", "failed_stages", "rows_processed",
                      outcome.alias("outcome"))


def run_incidents(log: DataFrame) -> DataFrame:
    """Each spell of consecutive runs that failed or stopped: when it began, why, and when a run succeeded again.

    Runs are numbered by the successes before them, so a spell and the
    success that ends it share a number.  The window over all runs holds
    one row per run.  The cause is the first line of the message of the
    stage that ended the spell's first failed run.
    """
    ordered = Window.orderBy("started_at", "run_id")
    runs = run_summary(log).filter(F.col("started_at").isNotNull())
    success = F.col("outcome") == "success"
    before = F.count_if(success).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - success.cast("int")
    order = F.struct("started_at", "run_id")
    failed = F.when(F.col("outcome") == "failed", order)
    spells = runs.withColumn("_spell", before).groupBy("_spell").agg(
        F.min(F.when(~success, order)).alias("_first"), F.max(F.when(success, F.col("completed_at"))).alias("recovered_at"),
        F.count_if(~success).alias("runs"), F.count_if(F.col("outcome") == "failed").alias("failed_runs"),
        F.min(failed)["run_id"].alias("run_id")).filter("runs > 0")
    causes = log.filter((F.col("status") == "failed") & (F.col("stage") != "ingest_apps")).groupBy("run_id").agg(
        F.min_by(F.struct("stage", F.substring_index("message", "\n", 1).alias("cause")), "log_id").alias("_why"))
    return spells.join(causes, "run_id", "left").select(
        F.col("_first.run_id").alias("first_run_id"), F.col("_first.started_at").alias("started_at"), "recovered_at", "runs",
        "failed_runs", "_why.stage", "_why.cause")


def stage_reliability(log: DataFrame) -> DataFrame:
    """Per stage: runs, failed runs, failure rate and the exact median duration.

    The audit log grows by one row per stage and run, so a stage's
    durations stay small enough for Spark's exact ``median``, which
    combines value counts map-side.
    """
    rows = distinct_log_rows(log)
    seconds = (F.unix_micros("completed_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    agg = rows.groupBy("stage").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == "failed", F.col("run_id"))).alias("failed_runs"),
        F.median(seconds).alias("median_seconds"))
    return agg.select("stage", "runs", "failed_runs",
                      (F.col("failed_runs") / F.col("runs")).alias("failure_rate"), "median_seconds")


def stage_duration_trend(log: DataFrame) -> DataFrame:
    """Per stage and UTC completion day: stage rows, median and longest duration in seconds."""
    rows = distinct_log_rows(log).filter(F.col("completed_at").isNotNull() & F.col("started_at").isNotNull())
    seconds = (F.unix_micros("completed_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return (rows.groupBy("stage", utc_date(F.col("completed_at")).alias("run_date"))
            .agg(F.count(F.lit(1)).alias("stage_rows"), F.median(seconds).alias("median_seconds"),
                 F.max(seconds).alias("max_seconds")))


_DISTINCT_LOG_CTE = """
WITH lg AS (SELECT DISTINCT run_id, stage, status, rows_processed, message, started_at, completed_at FROM run_log)
"""

RUN_SUMMARY_SQL = _DISTINCT_LOG_CTE + """
SELECT run_id, min(started_at) AS started_at, max(completed_at) AS completed_at,
       count(DISTINCT stage) AS stages, count(DISTINCT stage) FILTER (WHERE status = 'failed') AS failed_stages,
       CAST(coalesce(sum(rows_processed), 0) AS BIGINT) AS rows_processed,
       CASE WHEN count(*) FILTER (WHERE status = 'failed' AND stage <> 'ingest_apps') > 0 THEN 'failed'
            WHEN count(DISTINCT stage) < 5 OR count(*) FILTER (WHERE completed_at IS NULL) > 0 THEN 'incomplete'
            ELSE 'success' END AS outcome
FROM lg GROUP BY run_id
"""

STAGE_RELIABILITY_SQL = _DISTINCT_LOG_CTE + """
SELECT stage, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'failed') AS failed_runs,
       (count(DISTINCT run_id) FILTER (WHERE status = 'failed')) / count(DISTINCT run_id) AS failure_rate,
       median((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS median_seconds
FROM lg GROUP BY stage
"""

STAGE_DURATION_TREND_SQL = _DISTINCT_LOG_CTE + """
SELECT stage, CAST(timezone('UTC', completed_at) AS DATE) AS run_date, count(*) AS stage_rows,
       median((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS median_seconds,
       max((epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0) AS max_seconds
FROM lg WHERE completed_at IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2
"""
