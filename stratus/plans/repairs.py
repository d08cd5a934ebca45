"""Corrections of what earlier runs have stored: days, their facts, and whole catalogs.

The daily run never revises a staged day.  These jobs do, on request.
Each one first replaces rows of the staged table and then brings facts
and mart into line with it.  Facts are compared with the staged tables,
not with what this run has changed, so a rerun after a stop finishes the
work, and a rerun without new input writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.operators import apps as apps_ops
from stratus.operators import facts as fact_ops
from stratus.operators import weather as weather_ops
from stratus.plans import refresh
from stratus.plans.warehouse import Warehouse

DAY = list(weather_ops.DAY_KEY)
FACTS = "fct_weather_app_daily"
DAY_VALUES = ("weather_label", "avg_temp_c", "total_precip_mm")
CATEGORY_VALUES = ("category", "category_avg_rating", "category_total_installs", "category_app_count", "install_index")


def replace_days(wh: Warehouse, table: str, days: DataFrame, rows: DataFrame) -> None:
    """Let ``rows`` take the place of all rows that the table has for ``days`` (city, date).

    Tables are stored by date, so the other cities of these dates are
    written again with their old rows.  Both frames must not change while
    this runs.
    """
    dates = [row.date for row in days.select("date").distinct().collect()]  # calendar days, few whatever the data
    if not dates:
        return
    stored = wh.read(table)
    kept = stored.filter(F.col("date").isin(dates)).join(days.select(*DAY), DAY, "left_anti")
    wh.replace(table, kept.select(*stored.columns).unionByName(rows.select(*stored.columns)), dates)


def landed_first_writes(wh: Warehouse, landed_hours: DataFrame | None, days: DataFrame) -> DataFrame:
    """The earliest landing of every hour of the given days, from this warehouse and from before it."""
    columns = [*refresh.RAW_COLUMNS, "ingested_at"]
    hours = wh.read("raw_weather").select(*columns, F.lit(None).cast("long").alias("obs_id"))
    if landed_hours is not None:
        hours = landed_hours.select(*columns, "obs_id").unionByName(hours)
    return weather_ops.first_writes(hours.join(days.select(*DAY), DAY, "left_semi"), ("ingested_at", "obs_id"))


def indexed_categories(wh: Warehouse) -> DataFrame:
    staged = wh.read("stg_apps")
    return fact_ops.with_install_index(fact_ops.category_stats(staged), fact_ops.install_baseline(staged))


def align_facts(wh: Warehouse, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Rebuild the facts of all days whose stored facts differ from the staged day."""
    of_facts = wh.read(FACTS).select(*DAY, *DAY_VALUES).distinct()
    staged = wh.read("stg_weather").select(*DAY, *DAY_VALUES)
    same = reduce(lambda a, b: a & b, [of_facts[c].eqNullSafe(staged[c]) for c in DAY_VALUES])
    differing = of_facts.join(staged, (of_facts.city == staged.city) & (of_facts.date == staged.date) & ~same).select(
        *[staged[c] for c in (*DAY, *DAY_VALUES)]).distinct().persist()
    try:
        rows = fact_ops.fact_rows(differing, indexed_categories(wh), settings).withColumn("created_at", F.current_timestamp())
        replace_days(wh, FACTS, differing, rows)
    finally:
        differing.unpersist()


def restage_days(wh: Warehouse, restaged: DataFrame | None, published_mart: DataFrame | None,
                 settings: Settings = DEFAULT_SETTINGS) -> None:
    """Store restaged days, if any, then rebuild outdated facts and, if all checks pass, refresh the mart."""
    if restaged is not None:
        replace_days(wh, "stg_weather", restaged, restaged.withColumn("transformed_at", F.current_timestamp()))
    align_facts(wh, settings)
    refresh.gate(wh, published_mart, settings)


def restage_late_days(wh: Warehouse, landed_hours: DataFrame | None = None, published_mart: DataFrame | None = None,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stage every day again that has hours landed after it was staged, from all hours it has now.

    Only an hour's earliest landing counts, as in daily staging.  Returns
    one row per repaired day with the number of late hours, the label
    before, the new values and the day's fact rows.  What is returned is
    also kept in the ``day_repairs`` table.
    """
    staged = wh.read("stg_weather").select(*DAY, F.col("transformed_at").alias("staged_at"),
                                           F.col("weather_label").alias("old_label"))
    landings = wh.read("raw_weather").select(*DAY, "ingested_at")
    if landed_hours is not None:
        landings = landings.unionByName(landed_hours.select(*DAY, "ingested_at"))
    touched = landings.groupBy(*DAY).agg(F.max("ingested_at").alias("last")).join(staged, DAY).filter("last > staged_at")
    hours = landed_first_writes(wh, landed_hours, touched).join(staged, DAY)
    late = hours.groupBy(*DAY, "old_label").agg(F.count_if(F.col("ingested_at") > F.col("staged_at")).alias("late_hours"))
    restaged = weather_ops.staged_day_rows(hours, settings).join(late.filter("late_hours > 0"), DAY)
    if not wh.append("day_repairs", restaged):
        restage_days(wh, None, published_mart, settings)  # an earlier run may have stopped before the facts
        return wh.spark.createDataFrame([], f"{REPAIR_COLUMNS}, fact_rows bigint")
    repaired = wh.read_batch("day_repairs", wh.last_batch["day_repairs"])  # written, so it stays as it is from here on
    restage_days(wh, repaired, published_mart, settings)
    return with_fact_rows(wh, repaired).select(*[c.split()[0] for c in REPAIR_COLUMNS.split(", ")], "fact_rows")


REPAIR_COLUMNS = ("city string, date date, late_hours bigint, old_label string, avg_temp_c double, total_precip_mm double, "
                  "dominant_code int, weather_label string")


def with_fact_rows(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Adds how many fact rows each day has now."""
    counted = wh.read(FACTS).groupBy(*DAY).agg(F.count(F.lit(1)).alias("fact_rows"))
    return days.join(counted, DAY, "left").fillna(0, ["fact_rows"])


def settled_hours(hourly: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per city, date and hour with the best known value of every measure, and whether the first landing differs.

    A landing is an observation when its fetch also covers a later date;
    other landings are forecasts or the unfinished day itself.  Every
    measure takes its last value from an observation, or else from any
    landing.  Temperatures outside the plausible range count as missing.
    """
    measures = ("temperature_c", "precipitation_mm", "windspeed_kmh", "cloudcover_pct", "weathercode")
    last_dates = hourly.groupBy("fetch_id").agg(F.max("date").alias("_last"))
    plausible = F.when(F.col("temperature_c").between(settings.temp_range_min_c, settings.temp_range_max_c),
                       F.col("temperature_c"))
    seen = hourly.join(last_dates, "fetch_id").withColumn("_plausible", plausible)
    value = {m: F.col("_plausible" if m == "temperature_c" else m) for m in measures}
    order = F.struct(F.col("date") < F.col("_last"), F.col("obs_id"))
    per_hour = seen.groupBy(*weather_ops.HOUR_KEY).agg(
        *[F.max_by(value[m], F.when(value[m].isNotNull(), order)).alias(m) for m in measures],
        F.min_by(F.struct(*measures), "obs_id").alias("_first"))
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"_first.{m}")) for m in measures])
    return per_hour.withColumn("revised", ~same).drop("_first")


def settle_forecasts(wh: Warehouse, landed_hours: DataFrame, published_mart: DataFrame | None = None,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stage days again from settled values instead of those that happened to land first.

    Returns one row per day with a revised hour: the number of such hours,
    the label before and the new values, unrounded.  Only days whose
    stored values change are written; the landed hours stay as they are.
    """
    days = weather_ops.daily_aggregates(settled_hours(landed_hours, settings),
                                        further=[F.count_if("revised").alias("revised_hours")]).filter("revised_hours > 0")
    old = wh.read("stg_weather")
    exact = [F.col("avg_temp_raw").alias("exact_temp_c"), F.col("precip_raw").alias("exact_precip_mm")]
    rows = weather_ops.rounded_days(days, settings, keep=["revised_hours", *exact]).join(
        old.select(*DAY, F.col("weather_label").alias("old_label")), DAY)
    if not wh.append("day_settlements", rows):
        restage_days(wh, None, published_mart, settings)
        return wh.spark.createDataFrame([], SETTLED_COLUMNS)
    settled = wh.read_batch("day_settlements", wh.last_batch["day_settlements"])
    values = [c for c in old.columns if c not in (*DAY, "transformed_at")]
    changed = settled.select(*DAY, *values).exceptAll(old.select(*DAY, *values)).persist()
    try:
        restage_days(wh, changed, published_mart, settings)
    finally:
        changed.unpersist()
    return settled.select("city", "date", "revised_hours", "old_label", "weather_label", "dominant_code",
                          F.col("exact_temp_c").alias("avg_temp_c"), F.col("exact_precip_mm").alias("total_precip_mm"))


SETTLED_COLUMNS = ("city string, date date, revised_hours bigint, old_label string, weather_label string, "
                   "dominant_code int, avg_temp_c double, total_precip_mm double")


def reload_catalog(wh: Warehouse, catalog_lines: DataFrame, published_mart: DataFrame | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Put a new edition of the catalog in place of the one seeded before, and bring all facts into line with it.

    Every install index depends on all apps, so a new edition changes all
    facts: they are rebuilt whole, one row per staged day and category of
    the new edition.  Returns one row per category of either edition.
    The mart is refreshed if all five checks pass.
    """
    before = indexed_categories(wh).select("category", F.col("app_count").alias("old_app_count"),
                                           F.col("install_index").alias("old_install_index")).persist()
    before.count()
    raw = apps_ops.raw_app_rows(catalog_lines)
    if differ(wh.read("raw_apps").drop("ingested_at"), raw):
        wh.replace("raw_apps", raw.withColumn("ingested_at", F.current_timestamp()))
    staged = apps_ops.staged_app_rows(wh.read("raw_apps"))
    if differ(wh.read("stg_apps").drop("transformed_at"), staged):
        wh.replace("stg_apps", staged.withColumn("transformed_at", F.current_timestamp()))
    now = indexed_categories(wh).persist()
    try:
        wanted = now.select("category", "avg_rating", "total_installs", "app_count", "install_index")
        if differ(wh.read(FACTS).select(*CATEGORY_VALUES).distinct(), wanted.toDF(*CATEGORY_VALUES)):
            rows = fact_ops.fact_rows(wh.read("stg_weather"), now, settings)
            wh.replace(FACTS, rows.withColumn("created_at", F.current_timestamp()))
        refresh.gate(wh, published_mart, settings)
        counted = wh.read(FACTS).groupBy("category").agg(F.count(F.lit(1)).alias("fact_rows"))
        report = before.join(now.select("category", "app_count", "install_index"), "category", "full").join(
            counted, "category", "left").fillna(0, ["fact_rows"])
        return report.select("category", "old_app_count", "app_count", "old_install_index", "install_index", "fact_rows")
    finally:
        now.unpersist()


def differ(stored: DataFrame, new: DataFrame) -> bool:
    """Whether two tables without repeated rows hold different ones."""
    rows = stored.withColumn("_new", F.lit(0)).unionByName(new.select(*stored.columns).withColumn("_new", F.lit(1)))
    return not rows.groupBy(*stored.columns).agg(F.count_distinct("_new").alias("sides")).filter("sides = 1").isEmpty()
