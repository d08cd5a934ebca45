"""How good landed forecasts were, and which hours to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.functions.numeric import decimal_mean
from stratus.operators.weather import HOUR_KEY

_HOUR_MICROS = 3_600_000_000


def forecast_skill(hourly: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per place and lead time, how far forecast temperatures were from the value later landed for the same hour.

    A forecast landed before its hour began.  The actual value is the last
    one from a fetch that also covers a later date, for which the hour was
    past; forecasts without one are left out.  Hours without a temperature
    in the plausible range play no part, and copies of a fetched hour count
    once.  Rows are shuffled by fetch, then by hour; both groups are small
    whatever the history.
    """
    last_date = F.max("date").over(Window.partitionBy("fetch_id"))
    copy = F.row_number().over(Window.partitionBy("fetch_id", *HOUR_KEY).orderBy("obs_id"))
    begins = F.unix_date("date") * F.lit(24 * _HOUR_MICROS) + F.col("hour") * F.lit(_HOUR_MICROS)
    seen = (hourly.select("fetch_id", "obs_id", *HOUR_KEY, "temperature_c", "ingested_at", last_date.alias("_last"))
            .filter(F.col("hour").isNotNull()
                    & F.col("temperature_c").between(settings.temp_range_min_c, settings.temp_range_max_c))
            .withColumn("_copy", copy).filter("_copy = 1")
            .withColumn("_ahead", begins - F.unix_micros("ingested_at")))
    actual = F.max_by("temperature_c", F.when(F.col("date") < F.col("_last"), F.col("obs_id"))).over(
        Window.partitionBy(*HOUR_KEY))
    judged = seen.withColumn("_actual", actual).filter((F.col("_ahead") > 0) & F.col("_actual").isNotNull())
    return judged.groupBy("city", F.floor(F.col("_ahead") / _HOUR_MICROS).cast("int").alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        decimal_mean(F.col("temperature_c")).alias("mean_forecast_c"),
        decimal_mean(F.col("_actual")).alias("mean_actual_c"),
        decimal_mean(F.abs(F.col("temperature_c") - F.col("_actual"))).alias("mean_abs_error_c"))


FORECAST_SKILL_SQL = """
WITH last AS (SELECT fetch_id, max(date) AS last_date FROM hourly_obs GROUP BY fetch_id),
seen AS (SELECT DISTINCT ON (fetch_id, city, date, hour) * FROM hourly_obs
         WHERE hour IS NOT NULL AND temperature_c BETWEEN -60 AND 60 ORDER BY fetch_id, city, date, hour, obs_id),
actual AS (SELECT city, date, hour, arg_max(temperature_c, obs_id) AS actual
           FROM seen JOIN last USING (fetch_id) WHERE date < last_date GROUP BY city, date, hour),
ahead AS (SELECT s.*, a.actual,
                 epoch_us(s.date::TIMESTAMP + to_hours(s.hour)) - epoch_us(s.ingested_at) AS micros
          FROM seen s JOIN actual a USING (city, date, hour))
SELECT city, (micros // 3600000000)::INTEGER AS lead_hours, count(*) AS forecasts, avg(temperature_c) AS mean_forecast_c,
       avg(actual) AS mean_actual_c, avg(abs(temperature_c - actual)) AS mean_abs_error_c
FROM ahead WHERE micros > 0 GROUP BY ALL
"""


def backfill_windows(locations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per configured place the longest windows of consecutive dates that lack an hour, within the landed span.

    Complete dates part a place's calendar into windows, so the calendar
    itself is never built: a window reaches from one complete date to the
    next, and its missing hours are those of all its dates less the landed
    ones.  Null hours fill nothing; an hour with null measures is there.
    """
    span = hourly.agg(F.min("date").alias("first"), F.max("date").alias("last"))  # one row
    places = locations.select(F.col("name").alias("city")).distinct().join(F.broadcast(span)).filter("first IS NOT NULL")
    hours = hourly.filter(F.col("hour").between(0, 23)).groupBy("city", "date").agg(F.count_distinct("hour").alias("hours"))
    # A made-up complete date before the span begins each place's first window.
    edges = places.select("city", F.date_sub("first", 1).alias("date"), F.lit(24).cast("long").alias("hours"))
    dates = edges.unionByName(hours.join(places.select("city"), "city", "left_semi"))
    complete = F.col("hours") == 24
    number = F.count_if(complete).over(Window.partitionBy("city").orderBy("date"))
    windows = dates.withColumn("_window", number).groupBy("city", "_window").agg(
        F.date_add(F.min("date"), 1).alias("start_date"), F.sum(F.when(~complete, F.col("hours")).otherwise(0)).alias("landed"))
    following = F.lead("start_date").over(Window.partitionBy("city").orderBy("_window"))
    ended = windows.join(F.broadcast(span)).withColumn("end_date", F.coalesce(F.date_sub(following, 2), F.col("last")))
    return ended.filter("start_date <= end_date").select(
        "city", "start_date", "end_date",
        ((F.date_diff("end_date", "start_date") + 1) * 24 - F.col("landed")).cast("long").alias("missing_hours"))


BACKFILL_WINDOWS_SQL = """
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM hourly_obs),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
calendar AS (SELECT name AS city, date FROM (SELECT DISTINCT name FROM locations) CROSS JOIN days),
missing AS (SELECT c.city, c.date, 24 - count(DISTINCT h.hour) AS hours
            FROM calendar c LEFT JOIN hourly_obs h ON h.city = c.city AND h.date = c.date AND h.hour BETWEEN 0 AND 23
            GROUP BY c.city, c.date HAVING count(DISTINCT h.hour) < 24),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS run FROM missing)
SELECT city, min(date) AS start_date, max(date) AS end_date, sum(hours)::BIGINT AS missing_hours
FROM runs GROUP BY city, run
"""
