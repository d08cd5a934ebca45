"""Data-quality checks on the fact table, all five in one pass.

The fact table is grouped once by its key; every check is then derived
from the per-key partial counts (rows, null labels, null categories,
negative indexes), so the table is scanned and shuffled once instead of
five times.  The results are five small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.operators.facts import FACT_KEY

CHECK_NAMES = (
    "Minimum row count",
    "weather_label null rate",
    "category null rate",
    "No duplicate city+date+category",
    "No negative install_index",
)


def check_totals(fact: DataFrame) -> DataFrame:
    """One row of totals: rows, null labels, null categories, duplicate groups, negative indexes."""
    per_key = fact.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weather_label").isNull()).alias("null_label"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(F.col("install_index").isNotNull() & (F.col("install_index") < 0)).alias("negative"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("null_label"), F.lit(0)).cast("bigint").alias("null_label"),
        F.coalesce(F.sum("null_category"), F.lit(0)).cast("bigint").alias("null_category"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("dup_groups"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("negative"),
    )


def _rate(count_col: str):
    return F.coalesce(F.try_divide(F.lit(100.0) * F.col(count_col), F.col("rows")), F.lit(0.0))


def check_results(fact: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Five rows: ``check_order``, ``check_name``, ``passed``, ``detail``."""
    max_rate = settings.max_null_rate_pct
    min_rows = settings.min_expected_rows
    max_text = f"{float(max_rate)}"

    def rate_check(order, name, count_col):
        rate = _rate(count_col)
        return F.struct(F.lit(order).alias("check_order"), F.lit(name).alias("check_name"),
                        (rate <= max_rate).alias("passed"),
                        F.concat(F.format_string("%.1f", rate), F.lit(f"% null (max: {max_text}%)")).alias("detail"))

    checks = F.array(
        F.struct(F.lit(1).alias("check_order"), F.lit(CHECK_NAMES[0]).alias("check_name"),
                 (F.col("rows") >= min_rows).alias("passed"),
                 F.concat(F.col("rows").cast("string"), F.lit(f" rows (min: {min_rows})")).alias("detail")),
        rate_check(2, CHECK_NAMES[1], "null_label"),
        rate_check(3, CHECK_NAMES[2], "null_category"),
        F.struct(F.lit(4).alias("check_order"), F.lit(CHECK_NAMES[3]).alias("check_name"),
                 (F.col("dup_groups") == 0).alias("passed"),
                 F.concat(F.col("dup_groups").cast("string"), F.lit(" duplicate groups found")).alias("detail")),
        F.struct(F.lit(5).alias("check_order"), F.lit(CHECK_NAMES[4]).alias("check_name"),
                 (F.col("negative") == 0).alias("passed"),
                 F.concat(F.col("negative").cast("string"), F.lit(" negative values found")).alias("detail")),
    )
    return (check_totals(fact).select(F.inline(checks))
            .select(F.col("check_order").cast("int").alias("check_order"), "check_name", "passed", "detail"))


def single_check(fact: DataFrame, order: int, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return check_results(fact, settings).filter(F.col("check_order") == order).select(
        "check_name", "passed", "detail")


def gate_summary(results: DataFrame) -> DataFrame:
    """One row: whether all checks passed and the failed check names in order."""
    failed = F.filter(F.array_sort(F.collect_list(F.struct("check_order", "check_name", "passed"))),
                      lambda s: ~s["passed"])
    return results.agg(F.bool_and("passed").alias("passed"),
                       F.transform(failed, lambda s: s["check_name"]).alias("failed_checks"))


# SQL twin (DuckDB), appended after the fact CTE.
QUALITY_CHECKS_TAIL = """,
t AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE weather_label IS NULL) AS nl,
             count(*) FILTER (WHERE category IS NULL) AS nc,
             count(*) FILTER (WHERE install_index IS NOT NULL AND install_index < 0) AS neg
      FROM fact),
d AS (SELECT count(*) AS dups FROM (SELECT city, date, category FROM fact GROUP BY ALL HAVING count(*) > 1)),
r AS (SELECT n, dups, neg, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * nl / n END AS rl,
             CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * nc / n END AS rc FROM t CROSS JOIN d),
checks AS (
  SELECT 1 AS check_order, 'Minimum row count' AS check_name, n >= 5 AS passed,
         CAST(n AS VARCHAR) || ' rows (min: 5)' AS detail FROM r
  UNION ALL SELECT 2, 'weather_label null rate', rl <= 10.0, printf('%.1f', rl) || '% null (max: 10.0%)' FROM r
  UNION ALL SELECT 3, 'category null rate', rc <= 10.0, printf('%.1f', rc) || '% null (max: 10.0%)' FROM r
  UNION ALL SELECT 4, 'No duplicate city+date+category', dups = 0,
                   CAST(dups AS VARCHAR) || ' duplicate groups found' FROM r
  UNION ALL SELECT 5, 'No negative install_index', neg = 0,
                   CAST(neg AS VARCHAR) || ' negative values found' FROM r)
"""
