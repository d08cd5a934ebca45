"""Outlooks from small payloads made up for the tests, and the report book."""

import datetime as dt
import json

from stratus.operators.outlook import outlook_insights
from stratus.plans.stored import report_book

UTC = dt.timezone.utc
PAYLOAD = ("fetch_id long, location string, latitude double, longitude double, start_date date, end_date date, "
           "requested_at timestamp, received_at timestamp, status_code int, body string")


def payload(fetch_id, place, day, times, codes, rain, status=200):
    at = dt.datetime(2026, 1, day, tzinfo=UTC)
    n = len(times)
    hourly = {"time": times, "temperature_2m": [1.0] * n, "precipitation": rain, "windspeed_10m": [1.0] * n,
              "cloudcover": [1.0] * n, "weathercode": codes}
    return (fetch_id, place, 1.0, 1.0, dt.date(2026, 1, 1), dt.date(2026, 1, day), at, at, status,
            json.dumps({"hourly": hourly}))


def outlook(spark, rows, mart, places, k=10):
    locations = spark.createDataFrame([(p,) for p in places], "name string")
    marts = spark.createDataFrame(mart, "weather_label string, category string, pct_vs_baseline double, insight_label string")
    got = outlook_insights(locations, spark.createDataFrame(rows, PAYLOAD), marts, k)
    return sorted([tuple(r) for r in got.collect()], key=lambda r: r[:2])


def test_newest_usable_payload_gives_the_label(spark):
    rows = [
        payload(1, "A", 5, ["2026-01-05T00:00"], [0], [0.0]),
        # The newest: the tie in requested_at goes to the higher fetch, and its second 06:00 does not count.
        payload(2, "A", 6, ["2026-01-05T00:00"], [0], [0.0]),
        payload(3, "A", 6, ["2026-01-05T00:00", "2026-01-06T06:00", "2026-01-06T06:00", "2026-01-06T06:00"],
                [0, 61, 0, 0], [0.0, 3.0, 0.0, 0.0]),
        payload(4, "A", 7, ["2026-01-07T00:00"], [0], [0.0], status=500),
        payload(5, "B", 6, ["2026-01-06T00:00"], [73], [0.0]),
        payload(6, "b", 6, ["2026-01-06T00:00"], [61], [0.0]),
    ]
    mart = [("Rainy", "Z", 5.0, "z"), ("Rainy", "Y", 5.0, "y"), ("Rainy", "N", None, "n"), ("Rainy", "M", -1.0, "m"),
            ("Sunny", "S", 9.0, "s"), ("rainy", "X", 99.0, "x")]
    day = dt.date(2026, 1, 6)
    got = outlook(spark, rows + rows[:3], mart, ["A", "A", "B", "C"])
    assert got == [
        ("A", 1, day, "Rainy", "Y", 5.0, "y"), ("A", 2, day, "Rainy", "Z", 5.0, "z"), ("A", 3, day, "Rainy", "M", -1.0, "m"),
        ("A", 4, day, "Rainy", "N", None, "n"),
        ("B", 0, day, "Snowy", None, None, None), ("C", 0, None, None, None, None, None)]
    assert [r[:2] for r in outlook(spark, rows, mart, ["A"], k=2)] == [("A", 1), ("A", 2)]


def test_book_numbers_rows_in_report_order_over_many_tasks(spark):
    long = spark.range(0, 5000, 1, 7).selectExpr("concat('c', id) AS city", "id * 7 % 5000 AS days", "'x' AS insight_label")
    short = spark.createDataFrame([("K", "-3.5%", None), ("L", None, 2)], "category string, vs_baseline string, n int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = long.orderBy("days")
        assert ordered.rdd.getNumPartitions() > 1
        book = report_book({"long": ordered, "short": short.orderBy("category")}).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    placed = {(r.position, r.city, r.value) for r in book if r.report == "long"}
    assert placed == {(int(i * 7 % 5000) + 1, f"c{i}", float(i * 7 % 5000)) for i in range(5000)}
    assert sorted((r.position, r.category, r.measure, r.value) for r in book if r.report == "short" and r.value is not None) == [
        (1, "K", "vs_baseline", -3.5), (2, "L", "n", 2.0)]
    assert sum(r.report == "short" for r in book) == 4
