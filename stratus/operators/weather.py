"""Hourly weather: first writes, daily roll-up, dominant code and labels.

Landed hours may repeat: a place is fetched many times and every fetch
covers eight days, so one city, date and hour is landed again and again.
Only the first write of a key counts ("first write wins"); later
landings, even revised forecasts, never change a staged day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.functions import weather_codes as wc
from stratus.functions.numeric import decimal_mean, decimal_sum, next_run, round_half_even, utc_timestamp

HOUR_KEY = ("city", "date", "hour")
DAY_KEY = ("city", "date")
# Key parts that may be null (a null hour is one value); city and date never are.
NULLABLE_HOUR_KEY = ("hour",)
LAST_ID = (1 << 63) - 1  # a landing without an id sorts here


def first_writes(rows: DataFrame, order_by=("obs_id",), key=HOUR_KEY) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order_by``.

    Null key parts group together (a null hour is one value).  Planned as
    ``row_number() == 1``, which Spark turns into a partial per-partition
    limit before the shuffle, so repeated landings of a hot key are
    thinned out map-side.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_write_hours(hourly: DataFrame) -> DataFrame:
    """The raw weather every later stage reads: lowest ``obs_id`` per hour key.

    Hours are landed again and again, so this is an aggregate by hash: a
    task holds one entry per hour of its input, where a window would sort
    every landing in memory.
    """
    order = F.coalesce("obs_id", F.lit(LAST_ID))
    return hourly.groupBy(*HOUR_KEY).agg(
        *[F.min_by(c, order).alias(c) for c in hourly.columns if c not in HOUR_KEY]).select(*hourly.columns)


FIRST_WRITE_HOURS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, date, hour ORDER BY obs_id) AS rn
  FROM hourly_obs) WHERE rn = 1
"""

_RAW_HOURS_CTE = """
WITH raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, date, hour ORDER BY obs_id) AS rn
    FROM hourly_obs) WHERE rn = 1)
"""


def daily_aggregates(raw: DataFrame, key=DAY_KEY, further=()) -> DataFrame:
    """Unrounded per city-day means and totals plus the dominant code and any ``further`` aggregates.

    Means and totals are exact decimals, so a day's figures (and how they
    round) never depend on partitioning or summation order.  All
    aggregates are algebraic or map-side combinable (``mode`` keeps a
    per-group code histogram), so the shuffle carries partial results.
    """
    return raw.groupBy(*key).agg(
        decimal_mean(F.col("temperature_c")).alias("avg_temp_raw"),
        decimal_sum(F.col("precipitation_mm")).alias("precip_raw"),
        decimal_mean(F.col("windspeed_kmh")).alias("avg_wind_raw"),
        decimal_mean(F.col("cloudcover_pct")).alias("avg_cloud_raw"),
        F.mode("weathercode", True).alias("dominant_code"),
        *further,
    )


def daily_rollup(raw: DataFrame) -> DataFrame:
    """Per city-day means of temperature, wind and cloud and total precipitation.

    Nulls are ignored; an all-null measure stays null.  Rounded to two
    decimals, halves to even.
    """
    agg = raw.groupBy(*DAY_KEY).agg(
        decimal_mean(F.col("temperature_c")).alias("t"), decimal_sum(F.col("precipitation_mm")).alias("p"),
        decimal_mean(F.col("windspeed_kmh")).alias("w"), decimal_mean(F.col("cloudcover_pct")).alias("c"),
    )
    return agg.select(
        *DAY_KEY,
        round_half_even(F.col("t"), 2).cast("double").alias("avg_temp_c"),
        round_half_even(F.col("p"), 2).cast("double").alias("total_precip_mm"),
        round_half_even(F.col("w"), 2).cast("double").alias("avg_windspeed"),
        round_half_even(F.col("c"), 2).cast("double").alias("avg_cloudcover"),
    )


WEATHER_DAILY_ROLLUP_SQL = _RAW_HOURS_CTE + """
SELECT city, date,
  CAST(round_even(avg(temperature_c::DECIMAL(38,10))::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS avg_temp_c,
  CAST(round_even(sum(precipitation_mm::DECIMAL(38,10))::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS total_precip_mm,
  CAST(round_even(avg(windspeed_kmh::DECIMAL(38,10))::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS avg_windspeed,
  CAST(round_even(avg(cloudcover_pct::DECIMAL(38,10))::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS avg_cloudcover
FROM raw GROUP BY city, date
"""


def dominant_code(raw: DataFrame) -> DataFrame:
    """Most frequent non-null code per city-day; ties to the smallest code."""
    return raw.groupBy(*DAY_KEY).agg(F.mode("weathercode", True).alias("dominant_code"))


DOMINANT_CODE_SQL = _RAW_HOURS_CTE + """,
counts AS (SELECT city, date, weathercode, count(*) AS n FROM raw
           WHERE weathercode IS NOT NULL GROUP BY ALL),
best AS (SELECT city, date, weathercode FROM (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY n DESC, weathercode) AS rn
  FROM counts) WHERE rn = 1)
SELECT d.city, d.date, b.weathercode AS dominant_code
FROM (SELECT DISTINCT city, date FROM raw) d
LEFT JOIN best b ON d.city = b.city AND d.date = b.date
"""


def classify_days(daily: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``weather_label``, ``is_rainy`` and ``is_sunny`` from code and unrounded precipitation."""
    label = wc.classify(F.col("dominant_code"), F.col("precip_raw"), settings.rain_threshold_mm)
    return (daily.withColumn("weather_label", label)
            .withColumn("is_rainy", wc.is_rainy(F.col("weather_label")))
            .withColumn("is_sunny", wc.is_sunny(F.col("weather_label"))))


def weather_classify(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return classify_days(daily_aggregates(raw), settings).select(
        *DAY_KEY, "weather_label", "is_rainy", "is_sunny")


_CLASSIFY_SQL_EXPR = """
  CASE WHEN (first_label IN ('Unknown', 'Partly Cloudy')) AND p IS NOT NULL THEN
    CASE WHEN p > 2.0 THEN 'Rainy' WHEN p = 0 THEN 'Sunny' ELSE 'Cloudy' END
  ELSE first_label END
"""

_FIRST_LABEL_SQL_EXPR = """
  CASE WHEN code = 0 THEN 'Sunny'
       WHEN code BETWEEN 1 AND 3 THEN 'Partly Cloudy'
       WHEN code BETWEEN 45 AND 49 THEN 'Foggy'
       WHEN code BETWEEN 51 AND 67 OR code BETWEEN 80 AND 82 THEN 'Rainy'
       WHEN code BETWEEN 71 AND 77 OR code BETWEEN 85 AND 86 THEN 'Snowy'
       WHEN code BETWEEN 95 AND 99 THEN 'Stormy'
       ELSE 'Unknown' END
"""

_STAGED_DAYS_CTE = _RAW_HOURS_CTE + """,
counts AS (SELECT city, date, weathercode, count(*) AS n FROM raw
           WHERE weathercode IS NOT NULL GROUP BY ALL),
best AS (SELECT city, date, weathercode FROM (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY n DESC, weathercode) AS rn
  FROM counts) WHERE rn = 1),
agg AS (SELECT city, date, avg(temperature_c::DECIMAL(38,10)) AS t, sum(precipitation_mm::DECIMAL(38,10)) AS p,
               avg(windspeed_kmh::DECIMAL(38,10)) AS w, avg(cloudcover_pct::DECIMAL(38,10)) AS c
        FROM raw GROUP BY city, date),
coded AS (SELECT a.*, b.weathercode AS code FROM agg a
          LEFT JOIN best b ON a.city = b.city AND a.date = b.date),
labelled AS (SELECT *, """ + _FIRST_LABEL_SQL_EXPR + """ AS first_label FROM coded),
staged AS (SELECT city, date,
  CAST(round_even(t::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS avg_temp_c, CAST(round_even(p::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS total_precip_mm,
  CAST(round_even(w::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS avg_windspeed, CAST(round_even(c::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS avg_cloudcover,
  code AS dominant_code, """ + _CLASSIFY_SQL_EXPR + """ AS weather_label
  FROM labelled)
"""

STAGED_DAYS_CTE_SQL = _STAGED_DAYS_CTE + """,
stg AS (SELECT *, CASE WHEN weather_label IN ('Rainy', 'Stormy') THEN 1 ELSE 0 END AS is_rainy,
               CASE WHEN weather_label = 'Sunny' THEN 1 ELSE 0 END AS is_sunny FROM staged)
"""

WEATHER_CLASSIFY_SQL = STAGED_DAYS_CTE_SQL + """
SELECT city, date, weather_label, is_rainy, is_sunny FROM stg
"""

STAGE_WEATHER_SQL = STAGED_DAYS_CTE_SQL + """
SELECT city, date, avg_temp_c, total_precip_mm, avg_windspeed, avg_cloudcover,
       dominant_code, weather_label, is_rainy, is_sunny FROM stg
"""


def staged_day_rows(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS, key=DAY_KEY) -> DataFrame:
    """Staged daily weather rows (without the write time) from raw hours.

    One aggregate per city-day feeds both the rounded measures and the
    classification, which reads the unrounded precipitation total.
    """
    return rounded_days(daily_aggregates(raw, key), settings, key)


def rounded_days(aggregates: DataFrame, settings: Settings = DEFAULT_SETTINGS, key=DAY_KEY, keep=()) -> DataFrame:
    """Staged daily rows from :func:`daily_aggregates`, with the columns in ``keep`` as they are."""
    return classify_days(aggregates, settings).select(
        *key,
        round_half_even(F.col("avg_temp_raw"), 2).cast("double").alias("avg_temp_c"),
        round_half_even(F.col("precip_raw"), 2).cast("double").alias("total_precip_mm"),
        round_half_even(F.col("avg_wind_raw"), 2).cast("double").alias("avg_windspeed"),
        round_half_even(F.col("avg_cloud_raw"), 2).cast("double").alias("avg_cloudcover"),
        F.col("dominant_code").cast("int").alias("dominant_code"),
        "weather_label",
        F.col("is_rainy").cast("int").alias("is_rainy"),
        F.col("is_sunny").cast("int").alias("is_sunny"),
        *keep,
    )


def replay_daily_runs(hourly: DataFrame, first_run, last_run, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The staged table as daily runs from ``first_run`` to ``last_run`` leave it.

    A key's first write is its earliest landing (then lowest ``obs_id``).
    Every run stages each city-day that has landed keys and no staged
    row, from the keys landed by then, and never revisits it.  So a day
    is staged by the first run at or after its earliest landing, from the
    keys landed by that run: one windowed aggregate replaces the run loop.
    """
    first, last = utc_timestamp(first_run), utc_timestamp(last_run)
    fw = first_writes(hourly, ("ingested_at", "obs_id"))
    first_landing = F.min("ingested_at").over(Window.partitionBy(*DAY_KEY))
    staged_run = F.greatest(first, next_run(first_landing, first))
    rows = (fw.withColumn("staged_run", staged_run)
            .filter((F.col("staged_run") <= last) & (F.col("ingested_at") <= F.col("staged_run"))))
    return staged_day_rows(rows, settings, key=("city", "date", "staged_run"))


def pending_days(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """City-days with landed hours and no staged row (a staged day is final)."""
    return raw.select(*DAY_KEY).distinct().join(staged.select(*DAY_KEY), list(DAY_KEY), "left_anti")
