import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratus.operators import weather
from stratus.plans import weather as wplans
from stratus.functions import weather_codes as wc
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_first_write_hours_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = wplans.first_write_hours(spark, d)
    assert_frames_match(got, duck(d, weather.FIRST_WRITE_HOURS_SQL), key=["obs_id"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_rollup_code_and_labels_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_frames_match(wplans.weather_daily_rollup(spark, d), duck(d, weather.WEATHER_DAILY_ROLLUP_SQL),
                        key=["city", "date"])
    assert_frames_match(wplans.dominant_code(spark, d), duck(d, weather.DOMINANT_CODE_SQL), key=["city", "date"])
    assert_frames_match(wplans.weather_classify(spark, d), duck(d, weather.WEATHER_CLASSIFY_SQL),
                        key=["city", "date"])
    assert_frames_match(wplans.staged_days(spark, d), duck(d, weather.STAGE_WEATHER_SQL), key=["city", "date"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_weather_distribution_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_frames_match(wplans.weather_distribution(spark, d), duck(d, wplans.WEATHER_DISTRIBUTION_SQL),
                        ordered=True)


CLASSIFY_CASES = [
    # (code, precipitation) -> label, is_rainy, is_sunny
    (0, 0.0, "Sunny", 0, 1),
    (61, 5.0, "Rainy", 1, 0),
    (95, 10.0, "Stormy", 1, 0),
    (71, 0.0, "Snowy", 0, 0),
    (None, 5.0, "Rainy", 1, 0),
    (None, 0.0, "Sunny", 0, 1),
    (999, None, "Unknown", 0, 0),
    (2, None, "Partly Cloudy", 0, 0),
    (2, 0.0, "Sunny", 0, 1),
    (2, 2.0, "Cloudy", 0, 0),
    (2, 2.01, "Rainy", 1, 0),
    (2, -1.0, "Cloudy", 0, 0),
    (0, 50.0, "Sunny", 0, 1),
    (45, 50.0, "Foggy", 0, 0),
    (2, 0.004, "Cloudy", 0, 0),
] + [(c, None, "Unknown", 0, 0) for c in (4, 44, 50, 68, 70, 78, 83, 87, 94, 100, -1, 250)]


def test_classification_table(spark):
    rows = [(i, c, p) for i, (c, p, *_rest) in enumerate(CLASSIFY_CASES)]
    df = spark.createDataFrame(rows, "i int, code int, p double")
    label = wc.classify(F.col("code"), F.col("p"))
    got = {r.i: (r.l, r.r, r.s) for r in df.select(
        "i", label.alias("l"), wc.is_rainy(label).alias("r"), wc.is_sunny(label).alias("s")).collect()}
    for i, (_c, _p, lab, rainy, sunny) in enumerate(CLASSIFY_CASES):
        assert got[i] == (lab, rainy, sunny), CLASSIFY_CASES[i]


def _hours(spark, rows):
    return spark.createDataFrame(rows, "obs_id long, city string, date date, hour int, temperature_c double, "
                                       "precipitation_mm double, windspeed_kmh double, cloudcover_pct double, "
                                       "weathercode int")


def test_full_sunny_day_gives_one_row(spark):
    d = dt.date(2026, 3, 1)
    rows = [(h, "New York", d, h, 20.0, 0.0, 15.0, 10.0, 0) for h in range(24)]
    out = weather.staged_day_rows(weather.first_write_hours(_hours(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.avg_temp_c, r.total_precip_mm, r.avg_windspeed, r.avg_cloudcover, r.dominant_code, r.weather_label,
            r.is_rainy, r.is_sunny) == (20.0, 0.0, 15.0, 10.0, 0, "Sunny", 0, 1)


def test_dominant_code_ties_to_smallest_and_ignores_nulls(spark):
    d = dt.date(2026, 3, 1)
    codes = [3, 3, 61, 61, None, None, None]
    rows = [(i, "X", d, i, 1.0, 0.0, 1.0, 1.0, c) for i, c in enumerate(codes)]
    out = weather.dominant_code(_hours(spark, rows)).collect()
    assert out[0].dominant_code == 3


def test_first_write_wins_and_null_hours_group(spark):
    d = dt.date(2026, 3, 1)
    rows = [
        (5, "X", d, 1, 10.0, 0.0, 1.0, 1.0, 0),
        (3, "X", d, 1, 99.0, 0.0, 1.0, 1.0, 0),   # first write of hour 1
        (7, "X", d, None, 1.0, None, None, None, None),
        (6, "X", d, None, 2.0, None, None, None, None),  # first write of the null hour
        (8, "x", d, 1, 5.0, 0.0, 1.0, 1.0, 0),   # names compare exactly
    ]
    got = sorted((r.obs_id for r in weather.first_write_hours(_hours(spark, rows)).collect()))
    assert got == [3, 6, 8]


def test_rounding_halves_to_even_and_all_null_stays_null(spark):
    d = dt.date(2026, 3, 1)
    rows = [(1, "X", d, 0, 0.125, None, None, None, None), (2, "Y", d, 0, 2.625, None, None, None, None)]
    out = {r.city: r for r in weather.staged_day_rows(_hours(spark, rows)).collect()}
    assert out["X"].avg_temp_c == 0.12
    assert out["Y"].avg_temp_c == 2.62
    assert out["X"].total_precip_mm is None and out["X"].weather_label == "Unknown"


def test_absurd_measures_count_like_any_other(spark):
    d = dt.date(2026, 3, 1)
    # Made-up corrupt readings: huge, NaN and infinite values next to normal ones.
    rows = [(1, "X", d, 0, 1e30, float("nan"), 5.0, 50.0, 3), (2, "X", d, 1, 10.0, 1.0, float("inf"), 50.0, 3),
            (3, "X", d, 2, 20.0, 2.0, 7.0, 50.0, 3)]
    out = weather.staged_day_rows(_hours(spark, rows)).collect()[0]
    assert out.avg_temp_c == pytest.approx(1e30 / 3) and math.isnan(out.total_precip_mm)
    assert out.avg_windspeed == math.inf and out.avg_cloudcover == 50.0


def test_first_writes_are_whole_rows(spark):
    # Made-up landings: nulls in the first one, a null hour, an id that comes twice and hours without an id.
    rows = [(2, "A", 1, 5.0, 1), (1, "A", 1, None, 2), (3, "A", None, 7.0, None), (4, "A", None, 8.0, 3),
            (5, "B", 1, 1.0, 10), (5, "B", 1, 2.0, 20), (None, "C", 1, 9.0, 30), (None, "C", 1, 4.0, 40), (9, "D", 1, 3.0, 5),
            (None, "D", 1, 6.0, 50)]
    hourly = spark.createDataFrame(rows, "obs_id long, city string, hour int, temperature_c double, weathercode int").withColumn(
        "date", F.lit("2026-01-01").cast("date"))
    found = [tuple(row)[:5] for row in weather.first_write_hours(hourly).collect()]
    assert len(found) == 5 and set(found) <= set(rows)
    assert {rows[1], rows[2], rows[8]} <= set(found)
