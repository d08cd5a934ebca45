"""Weather jobs over the input tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds the input Parquet tables (``hourly_obs.parquet`` and
friends).  The functions return lazy DataFrames; nothing runs until the
caller acts on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.operators import reports, weather
from stratus.sources.tables import read_table


def raw_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.first_write_hours(read_table(spark, tables_dir, "hourly_obs"))


def staged_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged daily weather as a full staging run over all landed hours writes it."""
    return weather.staged_day_rows(raw_hours(spark, tables_dir))


def first_write_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_hours(spark, tables_dir)


def weather_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.daily_rollup(raw_hours(spark, tables_dir))


def dominant_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.dominant_code(raw_hours(spark, tables_dir))


def weather_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_classify(raw_hours(spark, tables_dir))


def weather_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_distribution(staged_days(spark, tables_dir))


def daily_replay(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2026, 1, 1),
                 last_day: dt.date = dt.date(2026, 3, 31), run_at: dt.time = dt.time(6)) -> DataFrame:
    """Replay the daily run from ``first_day`` to ``last_day``, each at ``run_at`` UTC."""
    hourly = read_table(spark, tables_dir, "hourly_obs")
    first_run, last_run = dt.datetime.combine(first_day, run_at), dt.datetime.combine(last_day, run_at)
    out = weather.replay_daily_runs(hourly, first_run, last_run)
    return out.select("city", "date", "staged_run", "avg_temp_c", "total_precip_mm", "avg_windspeed",
                      "avg_cloudcover", "dominant_code", "weather_label", "is_rainy", "is_sunny")


WEATHER_DISTRIBUTION_SQL = weather.STAGED_DAYS_CTE_SQL + reports.WEATHER_DISTRIBUTION_SQL_TAIL
