import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stratus.operators import facts, mart, quality, reports
from stratus.plans import catalog as cplans
from stratus.plans import facts as fplans
from tests.compare import assert_frames_match, duck

SQL_CASES = [
    ("install_baseline", fplans.install_baseline, fplans.INSTALL_BASELINE_SQL, None),
    ("category_stats", fplans.category_stats, fplans.CATEGORY_STATS_SQL, ["category"]),
    ("install_index", fplans.install_index, fplans.INSTALL_INDEX_SQL, ["category"]),
    ("fact_cross_join", fplans.fact_cross_join, fplans.FACT_CROSS_JOIN_SQL, ["city", "date", "category"]),
    ("fact_rows", fplans.fact_table, fplans.FACT_ROWS_SQL, ["city", "date", "category"]),
    ("mart_diff", fplans.mart_diff, mart.MART_DIFF_SQL, ["weather_label", "category"]),
    ("quality_checks", fplans.quality_checks, fplans.QUALITY_CHECKS_SQL, ["check_order"]),
    ("qc_min_rows", fplans.qc_min_rows, fplans.QC_MIN_ROWS_SQL, None),
    ("qc_duplicate_keys", fplans.qc_duplicate_keys, fplans.QC_DUPLICATE_KEYS_SQL, None),
    ("top_deviations", fplans.top_deviations, fplans.TOP_DEVIATIONS_SQL, "ordered"),
    ("rainy_winners", fplans.rainy_winners, fplans.RAINY_WINNERS_SQL, "ordered"),
    ("sunny_winners", fplans.sunny_winners, fplans.SUNNY_WINNERS_SQL, "ordered"),
    ("category_heatmap", fplans.category_heatmap, fplans.CATEGORY_HEATMAP_SQL, "ordered"),
    ("top_insights", fplans.top_insights, fplans.TOP_INSIGHTS_SQL, "ordered"),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,plan,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_fact_and_mart_queries_match_sql(spark, request, which, name, plan, sql, key):
    d = request.getfixturevalue(which)
    ordered = key == "ordered"
    expected = duck(d, sql, stg_apps=cplans.staged_apps(spark, d), mart_new=fplans.new_mart(spark, d))
    assert_frames_match(plan(spark, d), expected, key=None if ordered else key, ordered=ordered)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_mart_matches_exact_arithmetic_over_the_facts(spark, request, which):
    d = request.getfixturevalue(which)
    mean = lambda values: sum(values) / len(values)
    rounded = lambda value, places: value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
    groups = defaultdict(list)
    for r in fplans.fact_table(spark, d).collect():
        if r.install_index is not None:
            groups[r.weather_label, r.category].append((Decimal(repr(r.install_index)), r.category_avg_rating))
    baseline = mean([index for rows in groups.values() for index, _ in rows])
    assert abs(fplans.index_baseline(spark, d).first().baseline - float(baseline)) < 1e-9

    computed = {(r.weather_label, r.category): r for r in fplans.new_mart(spark, d).collect()}
    percent = {(r.weather_label, r.category): r.pct_vs_baseline for r in fplans.pct_vs_baseline(spark, d).collect()}
    sentence = {(r.weather_label, r.category): r.insight_label for r in fplans.insight_label(spark, d).collect()}
    assert computed.keys() == percent.keys() == sentence.keys() == {
        key for key, rows in groups.items() if len(rows) >= 3 and None not in key}
    for (label, category), got in computed.items():
        rows = groups[label, category]
        index, ratings = mean([i for i, _ in rows]), [Decimal(repr(rating)) for _, rating in rows if rating is not None]
        above = 100 * (index - baseline) / baseline
        assert got.record_count == len(rows) and got.avg_install_index == float(rounded(index, 4))
        assert got.avg_rating == (float(rounded(mean(ratings), 2)) if ratings else None)
        assert got.pct_vs_baseline == percent[label, category] == float(rounded(above, 1))
        part = f"{float(rounded(above, 0)):+.1f}%" if abs(above) > 10 else "baseline"
        assert got.insight_label == sentence[label, category] == f"{label} days → {part} {category}"


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_mart_upsert_keeps_stale_and_replaces_recomputed(spark, request, which):
    d = request.getfixturevalue(which)
    got = fplans.mart_upsert(spark, d)
    cols = [c for c in got.columns if c != "refreshed_at"]
    assert_frames_match(got.select(*cols), duck(d, fplans.MART_UPSERT_ROWS_SQL, mart_new=fplans.new_mart(spark, d)), key=["weather_label", "category"])
    old = spark.read.parquet(f"{d}/published_insights.parquet")
    new_keys = {(r.weather_label, r.category) for r in fplans.new_mart(spark, d).collect()}
    stamps = {(r.weather_label, r.category): r.refreshed_at for r in got.collect()}
    for r in old.collect():
        if (r.weather_label, r.category) not in new_keys:
            assert stamps[(r.weather_label, r.category)] == r.refreshed_at


def _staged_apps(spark, rows):
    return spark.createDataFrame(rows, "app string, category string, rating double, reviews long, installs long, "
                                       "is_free int, price double")


def _staged_days(spark, labels):
    rows = [(f"City{i}", dt.date(2026, 3, 1 + i), lab, 10.0, 1.0) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, "city string, date date, weather_label string, avg_temp_c double, "
                                       "total_precip_mm double")


def test_worked_example(spark):
    apps_df = _staged_apps(spark, [("a", "GAME", 4.0, 1, 1000, 1, 0.0), ("b", "GAME", 5.0, 1, 3000, 1, 0.0),
                                   ("c", "TOOLS", 3.0, 1, 500, 1, 0.0), ("d", "SOCIAL", None, 1, 1250, 1, 0.0)])
    assert facts.install_baseline(apps_df).collect()[0].baseline == 1437.5
    days = _staged_days(spark, ["Rainy", "Rainy", "Rainy", "Sunny", "Sunny"])
    fact = facts.build_fact_rows(days, apps_df)
    assert fact.count() == 15
    assert abs(mart.index_baseline(fact).collect()[0].baseline - 0.869567) < 1e-6
    rows = {(r.weather_label, r.category): r for r in mart.mart_rows(fact).collect()}
    assert set(rows) == {("Rainy", "GAME"), ("Rainy", "SOCIAL"), ("Rainy", "TOOLS")}
    game, social, tools = rows[("Rainy", "GAME")], rows[("Rainy", "SOCIAL")], rows[("Rainy", "TOOLS")]
    assert (game.avg_rating, game.avg_install_index, game.record_count, game.pct_vs_baseline) == (4.5, 1.3913, 3, 60.0)
    assert game.insight_label == "Rainy days → +60.0% GAME"
    assert social.avg_rating is None and social.pct_vs_baseline == 0.0
    assert social.insight_label == "Rainy days → baseline SOCIAL"
    assert (tools.avg_install_index, tools.pct_vs_baseline) == (0.3478, -60.0)
    assert tools.insight_label == "Rainy days → -60.0% TOOLS"


def _fact(spark, n, label="Sunny", index=1.5, category="GAME"):
    rows = [(f"City{i}", dt.date(2026, 3, 1 + i % 28), category, label, 20.0, 0.0, 4.2, 500000, 50, index)
            for i in range(n)]
    return spark.createDataFrame(rows, "city string, date date, category string, weather_label string, "
                                       "avg_temp_c double, total_precip_mm double, category_avg_rating double, "
                                       "category_total_installs long, category_app_count long, install_index double")


def _checks(df):
    return {r.check_order: (r.passed, r.detail) for r in quality.check_results(df).collect()}


def test_checks_pass_on_clean_facts(spark):
    res = _checks(_fact(spark, 20))
    assert all(p for p, _ in res.values())
    assert res[1][1] == "20 rows (min: 5)" and res[2][1] == "0.0% null (max: 10.0%)"
    assert res[4][1] == "0 duplicate groups found" and res[5][1] == "0 negative values found"


def test_checks_fail_as_expected(spark):
    assert not _checks(_fact(spark, 2))[1][0]
    res = _checks(_fact(spark, 10, label=None))
    assert not res[2][0] and res[2][1] == "100.0% null (max: 10.0%)"
    assert not _checks(_fact(spark, 10, index=-0.5))[5][0]
    one_null = _fact(spark, 9).unionByName(_fact(spark, 1, label=None).withColumn("city", F.lit("Other")))
    assert _checks(one_null)[2][0]
    two_null = _fact(spark, 8).unionByName(_fact(spark, 2, label=None).withColumn("city", F.lit("Other")))
    assert not _checks(two_null)[2][0]
    tripled = _fact(spark, 1).unionByName(_fact(spark, 1)).unionByName(_fact(spark, 1))
    assert _checks(tripled)[4] == (False, "1 duplicate groups found")


def test_checks_on_empty_fact(spark):
    res = _checks(_fact(spark, 0))
    assert res[1] == (False, "0 rows (min: 5)")
    assert res[2] == (True, "0.0% null (max: 10.0%)") and res[3] == (True, "0.0% null (max: 10.0%)")
    assert res[4][0] and res[5][0]


def test_gate_summary_lists_failed_checks_in_order(spark):
    summary = quality.gate_summary(quality.check_results(_fact(spark, 2, index=-1.0))).collect()[0]
    assert summary.passed is False
    assert summary.failed_checks == ["Minimum row count", "No negative install_index"]


def test_heatmap_keeps_categories_without_five_labels(spark):
    m = spark.createDataFrame([("Foggy", "X", 1.0), ("Rainy", "Y", 12.25), ("Rainy", "Z", None)],
                              "weather_label string, category string, pct_vs_baseline double")
    rows = reports.category_heatmap(m).collect()
    assert [r.category for r in rows] == ["Y", "X", "Z"]
    assert rows[0].rainy_pct == 12.3 and rows[1].rainy_pct is None


def test_mart_reports_on_label_varying_facts(spark):
    # Facts whose index differs by label, so a wrong label filter would show.
    rows = []
    for j, label in enumerate(["Rainy", "Sunny", "Stormy"]):
        for cat_i, cat in enumerate(["A", "B", "C"]):
            for d in range(3):
                rows.append((f"c{d}", dt.date(2026, 1, 1 + j * 3 + d), cat, label, 1.0, 0.0, 4.0, 10, 1,
                             1.0 + 0.25 * ((cat_i + j) % 3)))
    fact = spark.createDataFrame(rows, "city string, date date, category string, weather_label string, "
                                       "avg_temp_c double, total_precip_mm double, category_avg_rating double, "
                                       "category_total_installs long, category_app_count long, install_index double")
    m = mart.mart_rows(fact)
    rainy = [r.category for r in reports.rainy_winners(m).collect()]
    sunny = [r.category for r in reports.sunny_winners(m).collect()]
    assert rainy == ["C", "B", "A"] and sunny == ["B", "A", "C"]
    top = reports.top_deviations(m).collect()
    assert top[0].vs_baseline.endswith("%") and len(top) == 9


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_stale_mart_groups_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = fplans.stale_mart_groups(spark, d)
    assert_frames_match(got, duck(d, fplans.STALE_MART_GROUPS_SQL, stg_apps=cplans.staged_apps(spark, d)), key=["weather_label", "category"])
    assert got.count() > 0
