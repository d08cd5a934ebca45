"""The closed-form daily replay against a literal run-by-run simulation."""

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from stratus.plans import weather as wplans
from tests.compare import values_match

RANGES = [(0, 0, "Sunny"), (1, 3, "Partly Cloudy"), (45, 49, "Foggy"), (51, 67, "Rainy"), (71, 77, "Snowy"),
          (80, 82, "Rainy"), (85, 86, "Snowy"), (95, 99, "Stormy")]


def label(code, precip):
    first = "Unknown"
    if code is not None:
        for lo, hi, lab in RANGES:
            if lo <= code <= hi:
                first = lab
                break
    if first in ("Unknown", "Partly Cloudy") and precip is not None:
        return "Rainy" if precip > 2.0 else "Sunny" if precip == 0 else "Cloudy"
    return first


def mean(vals):
    vals = [v for v in vals if v is not None and not pd.isna(v)]
    return sum(vals) / len(vals) if vals else None


def simulate(tables_dir):
    h = pd.read_parquet(f"{tables_dir}/hourly_obs.parquet")
    h["ingested_at"] = pd.to_datetime(h["ingested_at"], utc=True).dt.tz_localize(None)
    h["hk"] = h["hour"].astype("Int64").astype(str)
    h = h.sort_values(["ingested_at", "obs_id"]).drop_duplicates(["city", "date", "hk"], keep="first")
    runs = [dt.datetime(2026, 1, 1, 6) + dt.timedelta(days=i) for i in range(90)]
    staged = {}
    for run in runs:
        landed = h[h.ingested_at <= run]
        for (city, date), grp in landed.groupby(["city", "date"]):
            if (city, date) in staged:
                continue
            codes = Counter(int(c) for c in grp.weathercode if not pd.isna(c))
            code = min(codes, key=lambda c: (-codes[c], c)) if codes else None
            p = [v for v in grp.precipitation_mm if not pd.isna(v)]
            precip = sum(p) if p else None
            staged[(city, pd.Timestamp(date).date())] = (
                run, mean(grp.temperature_c), precip, mean(grp.windspeed_kmh), mean(grp.cloudcover_pct), code,
                label(code, precip))
    return staged


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_replay_matches_run_by_run_simulation(spark, request, which):
    d = request.getfixturevalue(which)
    want = simulate(d)
    got = {(r.city, r.date): r for r in wplans.daily_replay(spark, d).collect()}
    assert set(got) == set(want)
    for k, (run, t, p, w, c, code, lab) in want.items():
        r = got[k]
        assert r.staged_run == run, k
        assert r.dominant_code == code and r.weather_label == lab, k
        for x, y in ((r.avg_temp_c, t), (r.total_precip_mm, p), (r.avg_windspeed, w), (r.avg_cloudcover, c)):
            assert (x is None and y is None) or values_match(x, round(y, 2)), (k, x, y)


def test_days_are_staged_at_the_hour_of_the_runs(spark, small_dir):
    got = wplans.daily_replay(spark, small_dir, run_at=dt.time(7)).select("city", "date", "staged_run").toPandas()
    landed = pd.read_parquet(f"{small_dir}/hourly_obs.parquet").groupby(["city", "date"]).ingested_at.min()
    first = pd.Timestamp("2026-01-01 07:00")
    for row in got.itertuples():
        earliest = landed[row.city, row.date].tz_localize(None)
        runs = pd.date_range(first, periods=90)
        assert row.staged_run == runs[runs >= earliest][0]
