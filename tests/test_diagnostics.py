import datetime as dt
import math

import pytest

from stratus.operators import apps, audit, diagnostics, forecasts, reports
from stratus.operators import weather as wops
from stratus.plans import catalog as cplans
from stratus.plans import diagnostics as dplans
from tests.compare import assert_frames_match, duck

SQL_CASES = [
    ("late_hours", dplans.late_hours, dplans.LATE_HOURS_SQL, ["city", "date"]),
    ("forecast_revisions", dplans.forecast_revisions, diagnostics.FORECAST_REVISIONS_SQL, ["city", "date", "hour"]),
    ("hourly_completeness", dplans.hourly_completeness, diagnostics.HOURLY_COMPLETENESS_SQL, ["city", "date"]),
    ("weather_range_check", dplans.weather_range_check, dplans.WEATHER_RANGE_CHECK_SQL,
     ["rule", "city", "date", "hour"]),
    ("location_conflicts", dplans.location_conflicts, diagnostics.LOCATION_CONFLICTS_SQL, ["city"]),
    ("rainy_streaks", dplans.rainy_streaks, dplans.RAINY_STREAKS_SQL, ["city"]),
    ("forecast_skill", dplans.forecast_skill, forecasts.FORECAST_SKILL_SQL, ["city", "lead_hours"]),
    ("backfill_requests", dplans.backfill_requests, forecasts.BACKFILL_WINDOWS_SQL, ["city", "start_date"]),
    ("label_calendar", dplans.label_calendar, dplans.LABEL_CALENDAR_SQL, ["city", "week_start"]),
    ("index_drivers", cplans.index_drivers, apps.INDEX_DRIVERS_SQL, ["category"]),
    ("run_summary", dplans.run_summary, audit.RUN_SUMMARY_SQL, ["run_id"]),
    ("stage_reliability", dplans.stage_reliability, audit.STAGE_RELIABILITY_SQL, ["stage"]),
    ("daily_run_trend", dplans.daily_run_trend, reports.DAILY_RUN_TREND_SQL, "ordered"),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,plan,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_diagnostic_query_matches_sql(spark, request, which, name, plan, sql, key):
    d = request.getfixturevalue(which)
    ordered = key == "ordered"
    expected = duck(d, sql, stg_apps=cplans.staged_apps(spark, d))
    assert_frames_match(plan(spark, d), expected, key=None if ordered else key, ordered=ordered)


def _rank_ok(vals, v, q, n):
    want = math.ceil(q * n)
    lo = vals.index(v) + 1
    hi = n - vals[::-1].index(v)
    tol = max(1, 0.01 * n)
    return lo - tol <= want <= hi + tol


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_temperature_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    raw = duck(d, wops.FIRST_WRITE_HOURS_SQL)
    raw = raw[raw.temperature_c.notna()]
    got = {r.city: r for r in dplans.approx_temperature_quantiles(spark, d).collect()}
    assert set(got) == set(raw.city.unique())
    for city, grp in raw.groupby("city"):
        vals = sorted(float(v) for v in grp.temperature_c)
        n = len(vals)
        r = got[city]
        assert r.hours == n
        for q, v in ((0.1, r.p10_temperature_c), (0.5, r.p50_temperature_c), (0.9, r.p90_temperature_c)):
            assert _rank_ok(vals, v, q, n), (city, q, v)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_hot_cities_report_big_shares_only(spark, request, which):
    d = request.getfixturevalue(which)
    counts = duck(d, "SELECT city, count(*) AS n FROM hourly_obs GROUP BY city")
    total = counts.n.sum()
    got = {r.city: r.approx_rows for r in dplans.approx_hot_cities(spark, d).collect()}
    for city, n in zip(counts.city, counts.n):
        share = n / total
        if share >= 0.06:
            assert city in got
        if share < 0.04:
            assert city not in got
        if city in got:
            assert abs(got[city] - n) <= 0.005 * total


def _staged(spark, rows):
    return spark.createDataFrame(rows, "city string, date date, is_rainy int")


def test_rainy_streaks_break_on_gaps_and_pick_earliest_longest(spark):
    d = lambda k: dt.date(2026, 1, k)
    rows = [("A", d(1), 1), ("A", d(2), 1), ("A", d(3), 0), ("A", d(4), 1), ("A", d(5), 1),
            ("A", d(7), 1), ("B", d(1), 0), ("C", d(9), 1)]
    got = {r.city: (r.wet_days, r.longest_streak, r.streak_start)
           for r in diagnostics.rainy_streaks(_staged(spark, rows)).collect()}
    assert got == {"A": (5, 2, d(1)), "C": (1, 1, d(9))}


def test_late_hours_counts_what_staging_missed(spark):
    ts = lambda day, h: dt.datetime(2026, 1, day, h, 0, 0)
    rows = [("X", dt.date(2026, 1, 1), 0, ts(1, 3)), ("X", dt.date(2026, 1, 1), 1, ts(1, 6)),
            ("X", dt.date(2026, 1, 1), 2, ts(1, 7)), ("Y", dt.date(2026, 1, 1), 0, ts(1, 7))]
    raw = spark.createDataFrame(rows, "city string, date date, hour int, ingested_at timestamp")
    got = {r.city: (r.staged_at, r.hours_at_stage, r.late_hours) for r in diagnostics.late_hours(raw).collect()}
    assert got == {"X": (ts(1, 6), 2, 1)}


def test_hourly_completeness_lists_missing_hours(spark):
    rows = [("X", dt.date(2026, 1, 1), h) for h in range(24) if h not in (5, 17)] + [
        ("X", dt.date(2026, 1, 1), 3), ("X", dt.date(2026, 1, 1), None)]
    df = spark.createDataFrame(rows, "city string, date date, hour int")
    r = diagnostics.hourly_completeness(df).collect()[0]
    assert (r.hours_present, r.missing_hours, r.null_hour_rows) == (22, [5, 17], 1)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_stage_duration_trend_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_frames_match(dplans.stage_duration_trend(spark, d), duck(d, audit.STAGE_DURATION_TREND_SQL),
                        key=["stage", "run_date"])


def test_range_check_names_each_hot_hour_and_each_wet_day(spark):
    day = dt.date(2026, 1, 1)
    raw = spark.createDataFrame(
        [("A", day, 0, 61.5, 500.0), ("A", day, None, -60.5, 0.1), ("A", day, 2, 60.0, None), ("B", day, 0, None, 500.0)],
        "city string, date date, hour int, temperature_c double, precipitation_mm double")
    found = {tuple(row) for row in diagnostics.range_violations(raw).collect()}
    assert found == {("temperature_range", "A", day, 0, 61.5), ("temperature_range", "A", day, None, -60.5),
                     ("daily_precipitation", "A", day, None, 500.1)}


def test_revisions_count_distinct_values(spark):
    day = dt.date(2026, 1, 1)
    hourly = spark.createDataFrame(
        [(1, 7, "A", day, 0, 0.0, 3), (2, 8, "A", day, 0, -0.0, 3), (3, 8, "A", day, 0, None, None), (4, 9, "B", day, 0, 1.0, 1)],
        "obs_id long, fetch_id long, city string, date date, hour int, temperature_c double, weathercode int")
    row, = diagnostics.forecast_revisions(hourly).collect()
    assert (row.city, row.fetches, row.temperatures, row.codes) == ("A", 2, 1, 1)


def test_incidents_match_a_walk_through_the_runs(spark, odd_dir, mid_dir):
    for tables_dir in (mid_dir, odd_dir):
        log = spark.read.parquet(f"{tables_dir}/run_log.parquet")
        rows = sorted(log.collect(), key=lambda r: r.log_id)
        runs = sorted((r for r in audit.run_summary(log).collect() if r.started_at), key=lambda r: (r.started_at, r.run_id))
        expected, spell = {}, []
        for run in [*runs, None]:
            if run and run.outcome != "success":
                spell.append(run)
            elif spell:
                failed = [r.run_id for r in spell if r.outcome == "failed"]
                why = next(((r.stage, r.message and r.message.split("\n")[0]) for r in rows if failed and r.run_id == failed[0]
                            and r.status == "failed" and r.stage != "ingest_apps"), (None, None))
                expected[spell[0].run_id] = (spell[0].started_at, run and run.completed_at, len(spell), len(failed), *why)
                spell = []
        got = {r[0]: tuple(r[1:]) for r in audit.run_incidents(log).collect()}
        assert got == expected and got
