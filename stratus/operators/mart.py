"""Insights mart: per weather label and category, against the overall baseline.

The baseline is the mean install index over the whole fact table, also
rows the mart later drops.  It is taken from the sums of all groups, so
the fact table is read once and shuffled once, on the group key and
partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.functions.numeric import decimal_mean, decimal_sum, fixed_one_decimal, one_or, round_half_up

MART_KEY = ("weather_label", "category")
MART_COLUMNS = ("weather_label", "category", "avg_rating", "avg_install_index", "record_count",
                "pct_vs_baseline", "insight_label")


def index_baseline(fact: DataFrame) -> DataFrame:
    """One row: mean non-null install index of all fact rows; 1.0 if none or 0."""
    return fact.agg(one_or(decimal_mean(F.col("install_index")).cast("double")).alias("baseline"))


def mart_groups(fact: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Groups with non-null label, category and index, of at least the minimum size.

    Carries the unrounded mean ``m`` and the baseline ``b``.
    """
    groups = fact.groupBy(*MART_KEY).agg(
        decimal_mean(F.when(F.col("install_index").isNotNull(), F.col("category_avg_rating"))).alias("rating_mean"),
        decimal_mean(F.col("install_index")).alias("m"),
        decimal_sum(F.col("install_index")).alias("index_sum"),
        F.count("install_index").alias("record_count"))
    # One row per label and category is left here: few enough for one task. The order makes the sum repeatable.
    everything = Window.orderBy(*MART_KEY).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total, rows = F.sum("index_sum").over(everything), F.sum("record_count").over(everything)
    return (groups.withColumn("b", one_or(F.when(rows > 0, total / rows)))
            .filter(F.col("weather_label").isNotNull() & F.col("category").isNotNull()
                    & (F.col("record_count") >= max(settings.min_group_rows, 1))))


def _pct(m, b):
    return F.lit(100.0) * (m - b) / b


def pct_vs_baseline(groups: DataFrame) -> DataFrame:
    return groups.select(*MART_KEY, F.col("m").alias("mean_index"),
                         round_half_up(_pct(F.col("m"), F.col("b")), 1).alias("pct_vs_baseline"))


def insight_text(settings: Settings = DEFAULT_SETTINGS):
    """The sentence saying whether a group sits above, below or at the baseline."""
    m, b = F.col("m"), F.col("b")
    whole = fixed_one_decimal(round_half_up(_pct(m, b), 0))
    tail = (F.when(m > b * settings.insight_upper, F.concat(F.lit("+"), whole, F.lit("% "), F.col("category")))
            .when(m < b * settings.insight_lower, F.concat(whole, F.lit("% "), F.col("category")))
            .otherwise(F.concat(F.lit("baseline "), F.col("category"))))
    return F.concat(F.col("weather_label"), F.lit(" days → "), tail)


def insight_label(groups: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return groups.select(*MART_KEY, insight_text(settings).alias("insight_label"))


def mart_rows(fact: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Newly computed mart rows, without the refresh time."""
    g = mart_groups(fact, settings)
    return g.select(
        *MART_KEY,
        round_half_up(F.col("rating_mean"), 2).cast("double").alias("avg_rating"),
        round_half_up(F.col("m"), 4).cast("double").alias("avg_install_index"),
        F.col("record_count").cast("bigint").alias("record_count"),
        round_half_up(_pct(F.col("m"), F.col("b")), 1).alias("pct_vs_baseline"),
        insight_text(settings).alias("insight_label"),
    )


def stamped(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, F.current_timestamp())


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """The mart after a refresh: new rows win, old keys without a new row stay unchanged.

    ``old`` may hold copies of a key; one survives.  Stale keys are kept.
    """
    old_one = old.dropDuplicates(list(MART_KEY))
    kept = old_one.join(new.select(*MART_KEY), list(MART_KEY), "left_anti")
    return new.unionByName(kept.select(*new.columns))


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Key-by-key comparison of the published and the newly computed mart."""
    o = old.dropDuplicates(list(MART_KEY)).select(
        *MART_KEY, F.lit(True).alias("_in_old"), *[F.col(c).alias(f"o_{c}") for c in MART_COLUMNS[2:]])
    n = new.select(*MART_KEY, F.lit(True).alias("_in_new"), *[F.col(c).alias(f"n_{c}") for c in MART_COLUMNS[2:]])
    j = o.join(n, list(MART_KEY), "full_outer")
    same = None
    for c in MART_COLUMNS[2:]:
        eq = F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("stale"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return j.select(*MART_KEY, change.alias("change"), F.col("o_pct_vs_baseline").alias("old_pct"),
                    F.col("n_pct_vs_baseline").alias("new_pct"))


def stale_groups(mart: DataFrame, categories: DataFrame) -> DataFrame:
    """Mart groups whose category no longer has staged apps; the mart keeps them until reviewed."""
    return (mart.dropDuplicates(list(MART_KEY))
            .join(categories.select("category").distinct(), "category", "left_anti")
            .select("weather_label", "category", "record_count", "pct_vs_baseline", "refreshed_at"))


# ----------------------------------------------------------------------------
# SQL twins (DuckDB) over the published mart and the newly computed rows as table mart_new.

MART_CTE = """
WITH old1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY weather_label, category) AS rn
                        FROM published_insights) WHERE rn = 1),
mart AS (SELECT * FROM mart_new
         UNION ALL
         SELECT weather_label, category, avg_rating, avg_install_index, record_count, pct_vs_baseline, insight_label
         FROM old1 o WHERE NOT EXISTS (SELECT 1 FROM mart_new n
                                       WHERE n.weather_label = o.weather_label AND n.category = o.category))
"""

MART_DIFF_SQL = """
WITH old1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY weather_label, category) AS rn
                        FROM published_insights) WHERE rn = 1)
SELECT coalesce(o.weather_label, n.weather_label) AS weather_label, coalesce(o.category, n.category) AS category,
       CASE WHEN o.weather_label IS NULL THEN 'added' WHEN n.weather_label IS NULL THEN 'stale'
            WHEN o.avg_rating IS NOT DISTINCT FROM n.avg_rating
             AND o.avg_install_index IS NOT DISTINCT FROM n.avg_install_index
             AND o.record_count IS NOT DISTINCT FROM n.record_count
             AND o.pct_vs_baseline IS NOT DISTINCT FROM n.pct_vs_baseline
             AND o.insight_label IS NOT DISTINCT FROM n.insight_label THEN 'same' ELSE 'changed' END AS change,
       o.pct_vs_baseline AS old_pct, n.pct_vs_baseline AS new_pct
FROM old1 o FULL OUTER JOIN mart_new n ON o.weather_label = n.weather_label AND o.category = n.category
"""
