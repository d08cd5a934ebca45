"""What the newest forecast of each place suggests: its latest day's weather and the categories that stand out under it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.functions.weather_codes import WEATHER_LABELS
from stratus.operators import weather
from stratus.sources import payloads


def newest_hours(places: DataFrame, archive: DataFrame) -> DataFrame:
    """The hours of each place's newest usable payload; ``places`` has one row per ``city``.

    The payload is chosen before its hours are laid out, by a row number
    that Spark limits within each task, so a place that was fetched many
    times does not gather its whole archive in one task.
    """
    known = archive.join(places, archive["location"] == places["city"], "left_semi")
    newest = Window.partitionBy("location").orderBy(F.col("requested_at").desc(), F.col("fetch_id").desc())
    usable = payloads.with_reason(payloads.parsed(known)).filter(F.col("reason").isNull())
    return payloads.flatten_checked(usable.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1"))


def latest_labels(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, date, weather_label) of each place's latest date; an hour given twice counts as first given."""
    last = F.max("date").over(Window.partitionBy("city"))
    latest = hours.withColumn("_last", last).filter(F.col("date") == F.col("_last"))
    return weather.weather_classify(weather.first_writes(latest, ("pos",)), settings).select(
        "city", "date", "weather_label")


def outlook_insights(locations: DataFrame, archive: DataFrame, mart: DataFrame, k: int = 10,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per configured place the k mart rows that do best under the weather its newest fetch gives for the latest day.

    A place that was never fetched, or whose label the mart lacks, keeps
    one row at position 0.
    """
    places = locations.select(F.col("name").alias("city")).distinct()
    best = Window.partitionBy("weather_label").orderBy(F.col("pct_vs_baseline").desc_nulls_last(), F.col("category").asc())
    leaders = (mart.filter(F.col("weather_label").isin(*WEATHER_LABELS))
               .withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
               .select("weather_label", "position", "category", "pct_vs_baseline", "insight_label"))
    labels = latest_labels(newest_hours(places, archive), settings)
    # At most k rows for each of the eight labels.
    return (places.join(labels, "city", "left").join(F.broadcast(leaders), "weather_label", "left")
            .select("city", F.coalesce("position", F.lit(0)).alias("position"), "date", "weather_label", "category",
                    "pct_vs_baseline", "insight_label"))
