"""Diagnostic and audit-log jobs: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import audit, diagnostics, forecasts, reports, weather
from stratus.plans.weather import raw_hours, staged_days
from stratus.sources.tables import read_table


def late_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.late_hours(raw_hours(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.forecast_revisions(read_table(spark, tables_dir, "hourly_obs"))


def hourly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.hourly_completeness(read_table(spark, tables_dir, "hourly_obs"))


def weather_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.range_violations(raw_hours(spark, tables_dir))


def location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.location_conflicts(read_table(spark, tables_dir, "locations"),
                                          read_table(spark, tables_dir, "hourly_obs"))


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_skill(read_table(spark, tables_dir, "hourly_obs"))


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.backfill_windows(read_table(spark, tables_dir, "locations"), read_table(spark, tables_dir, "hourly_obs"))


def label_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_calendar(staged_days(spark, tables_dir))


def run_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.run_incidents(read_table(spark, tables_dir, "run_log"))


def rainy_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.rainy_streaks(staged_days(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.approx_temperature_quantiles(raw_hours(spark, tables_dir))


def approx_hot_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.hot_cities(read_table(spark, tables_dir, "hourly_obs"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.run_summary(read_table(spark, tables_dir, "run_log"))


def stage_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.stage_reliability(read_table(spark, tables_dir, "run_log"))


def daily_run_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_run_trend(read_table(spark, tables_dir, "run_log"))


_RAW = weather._RAW_HOURS_CTE
LATE_HOURS_SQL = _RAW + diagnostics.LATE_HOURS_TAIL
WEATHER_RANGE_CHECK_SQL = _RAW + diagnostics.RANGE_CHECK_TAIL
LABEL_CALENDAR_SQL = weather.STAGED_DAYS_CTE_SQL + reports.LABEL_CALENDAR_TAIL
RAINY_STREAKS_SQL = weather.STAGED_DAYS_CTE_SQL + diagnostics.RAINY_STREAKS_TAIL


def stage_duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.stage_duration_trend(read_table(spark, tables_dir, "run_log"))
