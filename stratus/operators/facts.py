"""Daily weather x app-category facts.

Category statistics are aggregated once from the staged apps and then
paired with every pending staged day.  The statistics hold one row per
category, so they are broadcast after their size is checked; the fact
output is as large as days times categories by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.functions.numeric import one_or, round_half_even, rounded_mean

FACT_KEY = ("city", "date", "category")

FACT_COLUMNS = (
    "city", "date", "category", "weather_label", "avg_temp_c", "total_precip_mm", "category_avg_rating",
    "category_total_installs", "category_app_count", "install_index",
)


def install_baseline(staged_apps: DataFrame) -> DataFrame:
    """One row: mean installs over staged apps with installs, whatever their category; 1.0 if null or 0."""
    return staged_apps.agg(one_or(F.avg("installs")).alias("baseline"))


def category_stats(staged_apps: DataFrame) -> DataFrame:
    """Per category: mean rating (3 dp, halves up), total installs and app count."""
    return (staged_apps.filter(F.col("category").isNotNull() & F.col("installs").isNotNull())
            .groupBy("category")
            .agg(rounded_mean(F.col("rating"), 3).alias("avg_rating"),
                 F.sum("installs").cast("bigint").alias("total_installs"),
                 F.count(F.lit(1)).alias("app_count")))


def with_install_index(stats: DataFrame, baseline: DataFrame) -> DataFrame:
    """Category mean installs over the overall mean, 4 dp, halves to even.

    ``baseline`` is a one-row aggregate, so the join is a broadcast of a
    single row.
    """
    idx = round_half_even(F.try_divide(F.try_divide(F.col("total_installs"), F.col("app_count")),
                                       F.col("baseline")), 4)
    return stats.crossJoin(F.broadcast(baseline)).withColumn("install_index", idx).drop("baseline")


def install_index(stats: DataFrame, baseline: DataFrame) -> DataFrame:
    return with_install_index(stats, baseline).select("category", "install_index")


def checked_broadcast(df: DataFrame, row_limit: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its row count is within ``row_limit``.

    ``df`` is persisted first so that counting it and using it run its
    plan once (callers unpersist it when done).  Returns the frame and
    whether it will be broadcast.
    """
    df = df.persist()
    small = df.count() <= row_limit
    return (F.broadcast(df) if small else df), small


def pair_days_with_categories(days: DataFrame, categories: DataFrame,
                              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every day paired with every category: the fact grain.

    The categories, at most one row more than may be broadcast, are
    computed once and sent to every task, so each pairs its own days and no
    day is shuffled.  Beyond the limit Spark falls back to a partitioned
    Cartesian product.
    """
    held = categories.limit(settings.broadcast_row_limit + 1).collect()
    if len(held) > settings.broadcast_row_limit:
        return days.crossJoin(categories)
    return days.crossJoin(F.broadcast(days.sparkSession.createDataFrame(held, categories.schema)))


def fact_rows(days: DataFrame, indexed_stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fact rows (without the write time) for the given staged days."""
    stats = indexed_stats.select(
        "category", F.col("avg_rating").alias("category_avg_rating"),
        F.col("total_installs").alias("category_total_installs"),
        F.col("app_count").alias("category_app_count"), "install_index")
    paired = pair_days_with_categories(
        days.select("city", "date", "weather_label", "avg_temp_c", "total_precip_mm"), stats, settings)
    return paired.select(*FACT_COLUMNS)


def pending_fact_days(staged_days: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged days with no fact row at all, whatever the category."""
    return (staged_days.join(fact.select("city", "date").distinct(), ["city", "date"], "left_anti")
            .select("city", "date", "weather_label", "avg_temp_c", "total_precip_mm"))


def build_fact_rows(staged_days: DataFrame, staged_apps: DataFrame, existing_fact: DataFrame | None = None,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """New fact rows: pending days x categories, with the category's index.

    A day is pending only when it has no fact row, so categories that
    appear later are never back-filled onto old days.
    """
    days = staged_days if existing_fact is None else pending_fact_days(staged_days, existing_fact)
    indexed = with_install_index(category_stats(staged_apps), install_baseline(staged_apps))
    return fact_rows(days, indexed, settings)


# ----------------------------------------------------------------------------
# SQL twins (DuckDB) over the staged apps as table stg_apps; tails follow the staged weather CTE.

INSTALL_BASELINE_SQL = """
SELECT coalesce(nullif(avg(installs), 0), 1.0)::DOUBLE AS baseline FROM stg_apps WHERE installs IS NOT NULL
"""

CATEGORY_STATS_CTE_TAIL = """,
cstats AS (SELECT category, CAST(round(avg(rating::DECIMAL(38,10))::VARCHAR::DECIMAL(38,18), 3) AS DOUBLE) AS avg_rating, CAST(sum(installs) AS BIGINT) AS total_installs,
                  count(*) AS app_count
           FROM stg_apps WHERE category IS NOT NULL AND installs IS NOT NULL GROUP BY category),
ibase AS (SELECT coalesce(nullif(avg(installs), 0), 1.0)::DOUBLE AS baseline
          FROM stg_apps WHERE installs IS NOT NULL),
cidx AS (SELECT c.*, CAST(round_even(((c.total_installs / c.app_count) / b.baseline)::VARCHAR::DECIMAL(38,18), 4) AS DOUBLE) AS install_index
         FROM cstats c CROSS JOIN ibase b)
"""

CATEGORY_STATS_TAIL = CATEGORY_STATS_CTE_TAIL + """
SELECT category, avg_rating, total_installs, app_count FROM cstats
"""

INSTALL_INDEX_TAIL = CATEGORY_STATS_CTE_TAIL + """
SELECT category, install_index FROM cidx
"""

FACT_CTE_TAIL = CATEGORY_STATS_CTE_TAIL + """,
fact AS (SELECT s.city, s.date, c.category, s.weather_label, s.avg_temp_c, s.total_precip_mm,
                c.avg_rating AS category_avg_rating, c.total_installs AS category_total_installs,
                c.app_count AS category_app_count, c.install_index
         FROM stg s CROSS JOIN cidx c)
"""

BUILD_FACT_TAIL = FACT_CTE_TAIL + """
SELECT * FROM fact
"""

FACT_CROSS_JOIN_TAIL = CATEGORY_STATS_CTE_TAIL + """
SELECT s.city, s.date, c.category, s.weather_label FROM stg s CROSS JOIN cstats c
"""
