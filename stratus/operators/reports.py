"""Reports over the staged weather, the insights mart and the audit log.

Top-k reports end their sort with the key columns so ties come out in a
stable order; Spark plans ``orderBy(...).limit(k)`` as a single
``TakeOrderedAndProject``, which keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stratus.functions.numeric import round_half_up, rounded_mean, shortest_decimal_text, utc_date


def weather_distribution(staged: DataFrame) -> DataFrame:
    """Per city and label: staged days, mean temperature and precipitation."""
    return (staged.groupBy("city", "weather_label")
            .agg(F.count(F.lit(1)).alias("days"),
                 rounded_mean(F.col("avg_temp_c"), 1).alias("avg_temp_c"),
                 rounded_mean(F.col("total_precip_mm"), 2).alias("avg_precip_mm"))
            .orderBy(F.col("city").asc(), F.col("days").desc(), F.col("weather_label").asc()))


def top_by_abs_pct(mart: DataFrame, k: int) -> DataFrame:
    return mart.orderBy(F.abs("pct_vs_baseline").desc_nulls_last(),
                        F.col("weather_label").asc(), F.col("category").asc()).limit(k)


def top_deviations(mart: DataFrame, k: int = 20) -> DataFrame:
    """The k mart groups furthest from the baseline, in either direction."""
    return top_by_abs_pct(mart, k).select(
        "weather_label", "category", "avg_rating",
        round_half_up(F.col("avg_install_index"), 3).alias("install_index"),
        F.when(F.col("pct_vs_baseline").isNotNull(),
               F.concat(shortest_decimal_text(F.col("pct_vs_baseline")), F.lit("%"))).alias("vs_baseline"),
        "insight_label",
    )


def label_winners(mart: DataFrame, label: str, pct_name: str, k: int = 10) -> DataFrame:
    """Categories doing best against the baseline under one exact weather label."""
    return (mart.filter(F.col("weather_label") == label)
            .orderBy(F.col("pct_vs_baseline").desc_nulls_last(), F.col("category").asc())
            .limit(k)
            .select("category", "avg_rating",
                    round_half_up(F.col("avg_install_index"), 3).alias("install_index"),
                    F.col("pct_vs_baseline").alias(pct_name)))


def rainy_winners(mart: DataFrame, k: int = 10) -> DataFrame:
    return label_winners(mart, "Rainy", "pct_above_baseline", k)


def sunny_winners(mart: DataFrame, k: int = 10) -> DataFrame:
    return label_winners(mart, "Sunny", "pct_vs_baseline", k)


def top_insights(mart: DataFrame, k: int = 15) -> DataFrame:
    """The k strongest insights, values as stored."""
    return top_by_abs_pct(mart, k).select(
        "weather_label", "category", "avg_rating", "avg_install_index", "pct_vs_baseline", "insight_label")


# Heat-map columns: the weather label each pivoted column averages.
HEATMAP_LABELS = (
    ("sunny_pct", "Sunny"),
    ("rainy_pct", "Rainy"),
    ("cloudy_pct", "Cloudy"),
    ("snowy_pct", "Snowy"),
    ("stormy_pct", "Stormy"),
)


def category_heatmap(mart: DataFrame) -> DataFrame:
    """One row per category: mean percentage under each of five labels.

    Written as conditional averages in one aggregate rather than
    ``pivot``, so categories having only other labels keep an all-null row
    and no extra pass is needed to discover pivot values.
    """
    cols = [rounded_mean(F.when(F.col("weather_label") == label, F.col("pct_vs_baseline")), 1).alias(name)
            for name, label in HEATMAP_LABELS]
    return (mart.groupBy("category").agg(*cols)
            .orderBy(F.col("rainy_pct").desc_nulls_last(), F.col("category").asc()))


def daily_run_trend(log: DataFrame) -> DataFrame:
    """Per UTC completion day: stage rows, rows processed, successes, failures."""
    return (log.groupBy(utc_date(F.col("completed_at")).alias("run_date"))
            .agg(F.count(F.lit(1)).alias("pipeline_runs"),
                 F.sum("rows_processed").alias("total_rows"),
                 F.count_if(F.col("status") == "success").alias("successful_stages"),
                 F.count_if(F.col("status") == "failed").alias("failed_stages"))
            .orderBy(F.col("run_date").desc_nulls_last()))


WEATHER_DISTRIBUTION_SQL_TAIL = """
SELECT city, weather_label, count(*) AS days,
       CAST(round(avg(avg_temp_c::DECIMAL(38,10))::VARCHAR::DECIMAL(38,18), 1) AS DOUBLE) AS avg_temp_c,
       CAST(round(avg(total_precip_mm::DECIMAL(38,10))::VARCHAR::DECIMAL(38,18), 2) AS DOUBLE) AS avg_precip_mm
FROM stg GROUP BY city, weather_label
ORDER BY city, days DESC, weather_label
"""

DAILY_RUN_TREND_SQL = """
SELECT CAST(timezone('UTC', completed_at) AS DATE) AS run_date,
       count(*) AS pipeline_runs,
       CAST(sum(rows_processed) AS BIGINT) AS total_rows,
       count(*) FILTER (WHERE status = 'success') AS successful_stages,
       count(*) FILTER (WHERE status = 'failed') AS failed_stages
FROM run_log GROUP BY 1 ORDER BY run_date DESC NULLS LAST
"""


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def label_calendar(staged: DataFrame) -> DataFrame:
    """Staged labels as a calendar: one row per place and week, from Monday to Sunday, null where no day is staged."""
    monday = F.to_date(F.date_trunc("week", "date"))
    return staged.groupBy("city", monday.alias("week_start")).agg(*[
        F.max(F.when(F.weekday("date") == number, F.col("weather_label"))).alias(name) for number, name in enumerate(WEEKDAYS)])


LABEL_CALENDAR_TAIL = """
SELECT city, CAST(date - (isodow(date) - 1)::INTEGER AS DATE) AS week_start,
""" + ",\n".join(f"  any_value(weather_label) FILTER (WHERE isodow(date) = {number}) AS {name}"
                 for number, name in enumerate(WEEKDAYS, 1)) + """
FROM stg GROUP BY ALL
"""
