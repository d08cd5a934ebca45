"""Fact, mart, quality and mart-report jobs: each takes ``(spark, tables_dir)``.

They start from the input tables as a first full refresh would: staged
weather from all landed hours, staged apps from the whole catalog, an
empty fact table and the published mart as the old version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.operators import facts, mart, quality, reports, weather
from stratus.plans.catalog import staged_apps
from stratus.plans.weather import staged_days
from stratus.sources.tables import read_table


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows a first build writes: every staged day x every category."""
    return facts.build_fact_rows(staged_days(spark, tables_dir), staged_apps(spark, tables_dir))


def new_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.mart_rows(fact_table(spark, tables_dir))


def refreshed_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published mart after an upsert of the newly computed rows."""
    old = read_table(spark, tables_dir, "published_insights")
    return mart.upsert(old, mart.stamped(new_mart(spark, tables_dir), "refreshed_at"))


def install_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.install_baseline(staged_apps(spark, tables_dir))


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.category_stats(staged_apps(spark, tables_dir))


def install_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = staged_apps(spark, tables_dir)
    return facts.install_index(facts.category_stats(s), facts.install_baseline(s))


def fact_cross_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = staged_days(spark, tables_dir).select("city", "date", "weather_label")
    cats = facts.category_stats(staged_apps(spark, tables_dir)).select("category")
    return facts.pair_days_with_categories(days, cats).select("city", "date", "category", "weather_label")


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_table(spark, tables_dir).withColumn("created_at", F.current_timestamp())


def index_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.index_baseline(fact_table(spark, tables_dir))


def pct_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.pct_vs_baseline(mart.mart_groups(fact_table(spark, tables_dir)))


def insight_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.insight_label(mart.mart_groups(fact_table(spark, tables_dir)))


def mart_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.stamped(new_mart(spark, tables_dir), "refreshed_at")


def mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refreshed_mart(spark, tables_dir)


def mart_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.diff(read_table(spark, tables_dir, "published_insights"), new_mart(spark, tables_dir))


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_results(fact_table(spark, tables_dir))


def qc_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.single_check(fact_table(spark, tables_dir), 1)


def qc_label_null_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.single_check(fact_table(spark, tables_dir), 2)


def qc_category_null_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.single_check(fact_table(spark, tables_dir), 3)


def qc_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.single_check(fact_table(spark, tables_dir), 4)


def qc_negative_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.single_check(fact_table(spark, tables_dir), 5)


def top_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_deviations(refreshed_mart(spark, tables_dir))


def rainy_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rainy_winners(refreshed_mart(spark, tables_dir))


def sunny_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sunny_winners(refreshed_mart(spark, tables_dir))


def category_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_heatmap(refreshed_mart(spark, tables_dir))


def top_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_insights(refreshed_mart(spark, tables_dir))


def stale_mart_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published mart groups whose category has no staged apps any more."""
    cats = facts.category_stats(staged_apps(spark, tables_dir))
    return mart.stale_groups(read_table(spark, tables_dir, "published_insights"), cats)


# ----------------------------------------------------------------------------
# SQL twins (DuckDB) over the input tables, the staged apps as table stg_apps and,
# for the reports, the newly computed mart rows as table mart_new.

INSTALL_BASELINE_SQL = facts.INSTALL_BASELINE_SQL
CATEGORY_STATS_SQL = weather.STAGED_DAYS_CTE_SQL + facts.CATEGORY_STATS_TAIL
INSTALL_INDEX_SQL = weather.STAGED_DAYS_CTE_SQL + facts.INSTALL_INDEX_TAIL
FACT_CROSS_JOIN_SQL = weather.STAGED_DAYS_CTE_SQL + facts.FACT_CROSS_JOIN_TAIL
FACT_ROWS_SQL = weather.STAGED_DAYS_CTE_SQL + facts.BUILD_FACT_TAIL
MART_UPSERT_ROWS_SQL = mart.MART_CTE + "\nSELECT * FROM mart"
_CHECKS_CTE = weather.STAGED_DAYS_CTE_SQL + facts.FACT_CTE_TAIL + quality.QUALITY_CHECKS_TAIL
QUALITY_CHECKS_SQL = _CHECKS_CTE + "\nSELECT * FROM checks"


def _single_check_sql(order: int) -> str:
    return _CHECKS_CTE + f"\nSELECT check_name, passed, detail FROM checks WHERE check_order = {order}"


QC_MIN_ROWS_SQL = _single_check_sql(1)
QC_LABEL_NULL_RATE_SQL = _single_check_sql(2)
QC_CATEGORY_NULL_RATE_SQL = _single_check_sql(3)
QC_DUPLICATE_KEYS_SQL = _single_check_sql(4)
QC_NEGATIVE_INDEX_SQL = _single_check_sql(5)

TOP_DEVIATIONS_SQL = mart.MART_CTE + """
SELECT weather_label, category, avg_rating, CAST(round(avg_install_index::VARCHAR::DECIMAL(38,18), 3) AS DOUBLE) AS install_index,
       CASE WHEN pct_vs_baseline IS NOT NULL THEN CAST(pct_vs_baseline + 0.0 AS VARCHAR) || '%' END AS vs_baseline,
       insight_label
FROM mart ORDER BY abs(pct_vs_baseline) DESC NULLS LAST, weather_label, category LIMIT 20
"""

RAINY_WINNERS_SQL = mart.MART_CTE + """
SELECT category, avg_rating, CAST(round(avg_install_index::VARCHAR::DECIMAL(38,18), 3) AS DOUBLE) AS install_index, pct_vs_baseline AS pct_above_baseline
FROM mart WHERE weather_label = 'Rainy' ORDER BY pct_vs_baseline DESC NULLS LAST, category LIMIT 10
"""

SUNNY_WINNERS_SQL = mart.MART_CTE + """
SELECT category, avg_rating, CAST(round(avg_install_index::VARCHAR::DECIMAL(38,18), 3) AS DOUBLE) AS install_index, pct_vs_baseline
FROM mart WHERE weather_label = 'Sunny' ORDER BY pct_vs_baseline DESC NULLS LAST, category LIMIT 10
"""

CATEGORY_HEATMAP_SQL = mart.MART_CTE + """
SELECT category,
  CAST(round(avg(CASE WHEN weather_label = 'Sunny' THEN pct_vs_baseline::DECIMAL(38,10) END)::VARCHAR::DECIMAL(38,18), 1) AS DOUBLE) AS sunny_pct,
  CAST(round(avg(CASE WHEN weather_label = 'Rainy' THEN pct_vs_baseline::DECIMAL(38,10) END)::VARCHAR::DECIMAL(38,18), 1) AS DOUBLE) AS rainy_pct,
  CAST(round(avg(CASE WHEN weather_label = 'Cloudy' THEN pct_vs_baseline::DECIMAL(38,10) END)::VARCHAR::DECIMAL(38,18), 1) AS DOUBLE) AS cloudy_pct,
  CAST(round(avg(CASE WHEN weather_label = 'Snowy' THEN pct_vs_baseline::DECIMAL(38,10) END)::VARCHAR::DECIMAL(38,18), 1) AS DOUBLE) AS snowy_pct,
  CAST(round(avg(CASE WHEN weather_label = 'Stormy' THEN pct_vs_baseline::DECIMAL(38,10) END)::VARCHAR::DECIMAL(38,18), 1) AS DOUBLE) AS stormy_pct
FROM mart GROUP BY category ORDER BY rainy_pct DESC NULLS LAST, category
"""

TOP_INSIGHTS_SQL = mart.MART_CTE + """
SELECT weather_label, category, avg_rating, avg_install_index, pct_vs_baseline, insight_label
FROM mart ORDER BY abs(pct_vs_baseline) DESC NULLS LAST, weather_label, category LIMIT 15
"""

STALE_MART_GROUPS_SQL = weather.STAGED_DAYS_CTE_SQL + facts.CATEGORY_STATS_CTE_TAIL + """,
old1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY weather_label, category) AS rn
                        FROM published_insights) WHERE rn = 1)
SELECT weather_label, category, record_count, pct_vs_baseline, refreshed_at FROM old1
WHERE category NOT IN (SELECT category FROM cstats)
"""
