"""Diagnostics over the landed weather: late arrivals, revisions, gaps, bounds, skew.

These explain what the daily run saw and missed.  All of them are plain
grouped aggregates (map-side combinable), except the wet-day streaks,
which number each city's staged days with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.functions.numeric import decimal_sum, next_daily_run
from stratus.operators.weather import DAY_KEY, HOUR_KEY


def late_hours(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """City-days whose first-written hours kept landing after the day was staged."""
    w = Window.partitionBy(*DAY_KEY)
    staged_at = next_daily_run(F.min("ingested_at").over(w), settings.daily_run_hour_utc)
    return (raw.select(*DAY_KEY, "ingested_at", staged_at.alias("staged_at"))
            .groupBy(*DAY_KEY, "staged_at")
            .agg(F.count_if(F.col("ingested_at") <= F.col("staged_at")).alias("hours_at_stage"),
                 F.count_if(F.col("ingested_at") > F.col("staged_at")).alias("late_hours"))
            .filter(F.col("late_hours") > 0))


def forecast_revisions(hourly: DataFrame) -> DataFrame:
    """City-hours delivered by two or more fetches, and how their values moved.

    An hour is forecast by a few fetches only, so its distinct values are
    collected in one aggregate; several distinct counts would copy every
    landed row once for each of them before the shuffle.
    """
    def distinct(value):
        return F.size(F.collect_set(value)).cast("bigint")

    return (hourly.filter(F.col("hour").isNotNull()).groupBy(*HOUR_KEY)
            .agg(distinct("fetch_id").alias("fetches"),
                 distinct(F.col("temperature_c") + F.lit(0.0)).alias("temperatures"),  # -0.0 equals 0.0
                 F.min_by("temperature_c", "obs_id").alias("first_temperature_c"),
                 F.max_by("temperature_c", "obs_id").alias("last_temperature_c"),
                 distinct("weathercode").alias("codes"))
            .filter(F.col("fetches") >= 2))


def hourly_completeness(hourly: DataFrame) -> DataFrame:
    """Per city-day: hours present, the missing hours, rows without an hour.

    Present hours are folded into a 24-bit mask with ``bit_or``, an
    algebraic aggregate, so no per-day list of rows is ever collected.
    """
    in_day = F.col("hour").between(0, 23)
    bit = F.pow(F.lit(2), F.when(in_day, F.col("hour"))).try_cast("bigint")
    agg = hourly.groupBy(*DAY_KEY).agg(
        F.coalesce(F.bit_or(bit), F.lit(0)).alias("mask"),
        F.count_if(F.col("hour").isNull()).alias("null_hour_rows"))
    missing = F.filter(F.sequence(F.lit(0), F.lit(23)),
                       lambda h: F.col("mask").bitwiseAND(F.pow(F.lit(2), h).try_cast("bigint")) == 0)
    return agg.select(*DAY_KEY, F.bit_count("mask").cast("bigint").alias("hours_present"),
                      missing.alias("missing_hours"), "null_hour_rows")


def range_violations(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw hours with implausible temperatures and city-days with implausible rain.

    Both rules come from one aggregate per city-day, so the landed hours
    are read once; a day has one row per hour at most.
    """
    def finding(rule, hour, value):
        return F.struct(F.lit(rule).alias("rule"), hour.cast("int").alias("hour"), value.cast("double").alias("value"))

    implausible = ((F.col("temperature_c") < settings.temp_range_min_c)
                   | (F.col("temperature_c") > settings.temp_range_max_c))
    days = raw.groupBy(*DAY_KEY).agg(
        F.collect_list(F.when(implausible, finding("temperature_range", F.col("hour"), F.col("temperature_c")))).alias("hours"),
        decimal_sum(F.col("precipitation_mm")).cast("double").alias("rain"))
    wet = F.filter(F.array(finding("daily_precipitation", F.lit(None), F.col("rain"))),
                   lambda day: day["value"] > settings.precip_max_mm)
    return (days.select(*DAY_KEY, F.inline(F.concat("hours", wet)))
            .select("rule", *DAY_KEY, "hour", "value"))


def location_conflicts(locations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Names known with more than one coordinate pair across config and landed rows."""
    pairs = (locations.select(F.col("name").alias("city"), "latitude", "longitude")
             .unionByName(hourly.select("city", "latitude", "longitude"))
             .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .distinct())
    return (pairs.groupBy("city")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
                 F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"))
            .filter(F.col("pairs") >= 2))


def rainy_streaks(staged: DataFrame) -> DataFrame:
    """Each city's longest run of consecutive wet days (rainy or stormy).

    Gaps and islands: consecutive wet dates share ``date - row_number``.
    The window holds one row per staged wet day of a city, so its size is
    bounded by the calendar, not by the landed volume.
    """
    wet = staged.filter(F.col("is_rainy") == 1).select("city", "date")
    rn = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    islands = (wet.withColumn("island", F.date_sub(F.col("date"), rn))
               .groupBy("city", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("start")))
    best = F.min_by("start", F.struct(-F.col("length"), F.col("start")))
    return islands.groupBy("city").agg(
        F.sum("length").cast("bigint").alias("wet_days"),
        F.max("length").cast("bigint").alias("longest_streak"),
        best.alias("streak_start"))


def approx_temperature_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], accuracy)
    return (raw.filter(F.col("temperature_c").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("hours"), q.alias("_q"))
            .select("city", "hours", F.col("_q")[0].alias("p10_temperature_c"),
                    F.col("_q")[1].alias("p50_temperature_c"), F.col("_q")[2].alias("p90_temperature_c")))


def hot_cities(hourly: DataFrame, share: float = 0.05) -> DataFrame:
    """Places holding at least ``share`` of all landed rows, with their row counts.

    Counts are combined map-side, so a hot place costs one partial count
    per partition; the total is summed from those counts (one scan) and
    joined back as a one-row broadcast.
    """
    counts = hourly.groupBy("city").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("approx_rows") >= F.lit(share) * F.col("_n"))
            .select("city", "approx_rows"))


# ----------------------------------------------------------------------------
# SQL twins (DuckDB).

LATE_HOURS_TAIL = """,
d AS (SELECT city, date, ingested_at, min(ingested_at) OVER (PARTITION BY city, date) AS first_in FROM raw),
s AS (SELECT *, make_timestamp(CAST(ceil((epoch_us(first_in) - 21600000000) / 86400000000.0) AS BIGINT)
                               * 86400000000 + 21600000000) AS staged_at FROM d)
SELECT city, date, staged_at, count(*) FILTER (WHERE ingested_at <= staged_at) AS hours_at_stage,
       count(*) FILTER (WHERE ingested_at > staged_at) AS late_hours
FROM s GROUP BY city, date, staged_at HAVING count(*) FILTER (WHERE ingested_at > staged_at) > 0
"""

FORECAST_REVISIONS_SQL = """
SELECT city, date, hour, count(DISTINCT fetch_id) AS fetches, count(DISTINCT temperature_c) AS temperatures,
       first(temperature_c ORDER BY obs_id) AS first_temperature_c,
       first(temperature_c ORDER BY obs_id DESC) AS last_temperature_c,
       count(DISTINCT weathercode) AS codes
FROM hourly_obs WHERE hour IS NOT NULL GROUP BY city, date, hour HAVING count(DISTINCT fetch_id) >= 2
"""

HOURLY_COMPLETENESS_SQL = """
SELECT city, date, count(DISTINCT hour) FILTER (WHERE hour BETWEEN 0 AND 23) AS hours_present,
       list_filter(range(0, 24), lambda h: NOT list_contains(list(hour) FILTER (WHERE hour IS NOT NULL), h))::INTEGER[]
         AS missing_hours,
       count(*) FILTER (WHERE hour IS NULL) AS null_hour_rows
FROM hourly_obs GROUP BY city, date
"""

RANGE_CHECK_TAIL = """
SELECT 'temperature_range' AS rule, city, date, hour, temperature_c AS value FROM raw
WHERE temperature_c < -60 OR temperature_c > 60
UNION ALL
SELECT 'daily_precipitation', city, date, NULL::INTEGER, sum(precipitation_mm) FROM raw
GROUP BY city, date HAVING sum(precipitation_mm) > 500
"""

LOCATION_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM (
  SELECT name AS city, latitude, longitude FROM locations
  UNION ALL SELECT city, latitude, longitude FROM hourly_obs) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT city, count(*) AS pairs, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM p GROUP BY city HAVING count(*) >= 2
"""

RAINY_STREAKS_TAIL = """,
wet AS (SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS island
        FROM stg WHERE is_rainy = 1),
isl AS (SELECT city, island, count(*) AS length, min(date) AS start FROM wet GROUP BY city, island)
SELECT city, sum(length)::BIGINT AS wet_days, max(length) AS longest_streak,
       arg_min(start, (-length, start)) AS streak_start
FROM isl GROUP BY city
"""
