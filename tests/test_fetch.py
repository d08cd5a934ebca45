import datetime as dt
import json

from pyspark.sql import functions as F

from stratus.sources import fetch, payloads


def test_fetch_skips_failing_locations_and_lands_parseable_payloads(spark):
    locations = spark.createDataFrame(
        [(1, "Alpha", 1.0, 2.0), (2, "Beta", 3.0, 4.0), (3, "Gamma", None, 5.0), (4, "Delta", 7.0, 8.0)],
        "location_id long, name string, latitude double, longitude double")
    # Made-up forecast bodies served by a fake transport instead of the network.
    body = json.dumps({"hourly": {"time": ["2026-03-01T00:00"], "temperature_2m": [1.0], "precipitation": [0],
                                  "windspeed_10m": [2], "cloudcover": [3], "weathercode": [0]}})

    def transport(request, timeout):
        if "latitude=3.0" in request.url:
            raise OSError("connection refused")
        if "latitude=7.0" in request.url:
            return 500, "<html>server error</html>"
        return 200, body

    req = fetch.fetch_requests(locations, as_of=dt.date(2026, 3, 8))
    r = {x.location: x for x in req.collect()}
    assert set(r) == {"Alpha", "Beta", "Delta"}
    assert "start_date=2026-03-01" in r["Alpha"].url and "end_date=2026-03-08" in r["Alpha"].url
    got = fetch.fetch(req.repartition(2), transport).collect()
    assert [x.location for x in got] == ["Alpha"]
    everything = {x.location: x for x in fetch.fetch(req, transport, keep_failed=True).collect()}
    assert everything["Beta"].status_code is None and "refused" in everything["Beta"].error
    flat = payloads.flatten(fetch.fetch(req, transport)).collect()
    assert len(flat) == 1 and flat[0].city == "Alpha" and flat[0].hour == 0


def test_requests_are_spread_over_tasks(spark):
    locations = spark.range(200).selectExpr(
        "id AS location_id", "concat('Place ', id) AS name", "id / 10D AS latitude", "1D AS longitude").coalesce(1)
    answers = fetch.fetch(fetch.fetch_requests(locations), lambda request, timeout: (200, "{}"))
    assert answers.count() == 200
    assert answers.select(F.spark_partition_id()).distinct().count() > 1
