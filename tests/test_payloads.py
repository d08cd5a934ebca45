"""Payload parsing checked against a plain-Python reading of every payload."""

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from stratus.sources import payloads as pl

VARS = ("temperature_2m", "precipitation", "windspeed_10m", "cloudcover", "weathercode")
TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(:(\d{2}))?$", re.ASCII)
DEC_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def split_time(t):
    if not isinstance(t, str):
        return None
    m = TIME_RE.match(t)
    if not m:
        return None
    y, mo, d, h, mi = (int(m.group(i)) for i in range(1, 6))
    s = int(m.group(7)) if m.group(7) else 0
    try:
        when = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    return when.date(), when.hour


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        if DEC_RE.match(t):
            f = float(t)
            return f if math.isfinite(f) else None
    return None


def code(v):
    f = number(v)
    if f is None:
        return None
    i = int(f)
    return i if -2**31 <= i < 2**31 else None


def reason(row):
    if row.status_code is None or pd.isna(row.status_code) or int(row.status_code) != 200:
        return "http_error"
    try:
        body = json.loads(row.body) if isinstance(row.body, str) else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "bad_json"
    hourly = body.get("hourly")
    if not isinstance(hourly, dict) or not isinstance(hourly.get("time"), list) or not hourly["time"]:
        return "no_rows"
    times = hourly["time"]
    if any(split_time(t) is None for t in times):
        return "bad_timestamp"
    if len(times) >= 2 and any(not isinstance(hourly.get(v), list) or len(hourly[v]) < len(times) for v in VARS):
        return "short_array"
    return None


def brute_force(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/weather_payloads.parquet").drop_duplicates("fetch_id")
    rejects, rows = {}, []
    for row in df.itertuples(index=False):
        r = reason(row)
        if r:
            rejects[int(row.fetch_id)] = r
            continue
        hourly = json.loads(row.body)["hourly"]
        for i, t in enumerate(hourly["time"]):
            d, h = split_time(t)
            vals = []
            for v in VARS:
                arr = hourly.get(v)
                e = arr[i] if isinstance(arr, list) and i < len(arr) else None
                vals.append(code(e) if v == "weathercode" else number(e))
            rows.append((int(row.fetch_id), i, row.location, row.latitude, row.longitude, d, h, *vals))
    return rejects, rows


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and abs(a - b) <= 1e-12 * max(1, abs(a))
    return a == b


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_rejects_and_flatten_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rejects, rows = brute_force(d)
    payloads = spark.read.parquet(f"{d}/weather_payloads.parquet")
    got_rejects = {r.fetch_id: r.reason for r in pl.rejects(payloads).collect()}
    assert got_rejects == rejects
    got = sorted(tuple(r) for r in pl.flatten(payloads).select(*pl.FLATTEN_COLUMNS).collect())
    want = sorted(rows, key=lambda r: (r[0], r[1]))
    got = sorted(got, key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_coerce_and_time_split_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    df = pd.read_parquet(f"{d}/weather_payloads.parquet").drop_duplicates("fetch_id")
    want_values, want_times = {}, {}
    for row in df.itertuples(index=False):
        try:
            body = json.loads(row.body) if isinstance(row.body, str) else None
        except ValueError:
            body = None
        if not isinstance(body, dict) or not isinstance(body.get("hourly"), dict):
            continue
        hourly = body["hourly"]
        for v in VARS:
            if isinstance(hourly.get(v), list):
                for i, e in enumerate(hourly[v]):
                    want_values[(int(row.fetch_id), v, i)] = (number(e), code(e) if v == "weathercode" else None)
        if isinstance(hourly.get("time"), list):
            for i, t in enumerate(hourly["time"]):
                s = split_time(t)
                want_times[(int(row.fetch_id), i)] = (t if isinstance(t, str) else None,
                                                      s[0] if s else None, s[1] if s else None, s is not None)
    payloads = spark.read.parquet(f"{d}/weather_payloads.parquet")
    got_values = {(r.fetch_id, r.variable, r.pos): (r.value, r.code) for r in pl.coerce(payloads).collect()}
    assert set(got_values) == set(want_values)
    for k, w in want_values.items():
        assert all(_same(x, y) for x, y in zip(got_values[k], w)), (k, got_values[k], w)
    got_times = {(r.fetch_id, r.pos): (r.time_text, r.date, r.hour, r.valid) for r in pl.time_split(payloads).collect()}
    assert got_times == want_times


def test_dirty_payload_cases(spark):
    # Made-up response bodies, each broken in one way.
    good = {"hourly": {"time": ["2026-03-01T00:00", "2026-03-01T01:00"],
                       "temperature_2m": [1.5, "2.5"], "precipitation": [0, None],
                       "windspeed_10m": [3, "x"], "cloudcover": [10, 20], "weathercode": [3.0, "61.7"]}}
    short = json.loads(json.dumps(good)); short["hourly"]["cloudcover"] = [10]
    missing = json.loads(json.dumps(good)); del missing["hourly"]["weathercode"]
    bad_time = json.loads(json.dumps(good)); bad_time["hourly"]["time"][1] = "2026-02-30T25:00"
    single = {"hourly": {"time": ["2026-03-01T05:00"], "temperature_2m": [7]}}
    rows = [
        (1, "A", 1.0, 2.0, 200, json.dumps(good)),
        (2, "B", 1.0, 2.0, 200, json.dumps(short)),
        (3, "C", 1.0, 2.0, 200, json.dumps(missing)),
        (4, "D", 1.0, 2.0, 200, json.dumps(bad_time)),
        (5, "E", 1.0, 2.0, 500, "<html>oops</html>"),
        (6, "F", 1.0, 2.0, None, None),
        (7, "G", 1.0, 2.0, 200, json.dumps(good)[:40]),
        (8, "H", 1.0, 2.0, 200, json.dumps({"latitude": 1})),
        (9, "I", 1.0, 2.0, 200, json.dumps(single)),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, location string, latitude double, longitude double, "
                                     "status_code int, body string")
    df = df.selectExpr("*", "timestamp'2026-03-02 00:00:00' AS requested_at",
                       "timestamp'2026-03-02 00:00:01' AS received_at")
    got = {r.fetch_id: r.reason for r in pl.rejects(df).collect()}
    assert got == {2: "short_array", 3: "short_array", 4: "bad_timestamp", 5: "http_error", 6: "http_error",
                   7: "bad_json", 8: "no_rows"}
    flat = {(r.fetch_id, r.pos): r for r in pl.flatten(df).collect()}
    assert set(flat) == {(1, 0), (1, 1), (9, 0)}
    assert flat[(1, 1)].temperature_c == 2.5 and flat[(1, 1)].windspeed_kmh is None
    assert flat[(1, 0)].weathercode == 3 and flat[(1, 1)].weathercode == 61
    assert flat[(9, 0)].hour == 5 and flat[(9, 0)].precipitation_mm is None
