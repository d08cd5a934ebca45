"""Daily runs that request the weather themselves and read the catalog from CSV files."""

import datetime as dt
import json
import uuid

from stratus.plans import daily, refresh
from stratus.plans.warehouse import Warehouse
from stratus.session import shared_dir
from stratus.sources import fetch


def forecast(request, timeout):
    """A made-up forecast for exactly the requested window; Beta never answers."""
    if request.location == "Beta":
        raise OSError("connection refused")
    hours = [f"{request.start_date + dt.timedelta(days=day)}T{hour:02}:00" for day in range(8) for hour in range(24)]
    values = [float(i % 7) for i in range(len(hours))]
    return 200, json.dumps({"hourly": {"time": hours, "temperature_2m": values, "precipitation": values,
                                       "windspeed_10m": values, "cloudcover": values, "weathercode": [0] * len(hours)}})


def test_each_run_adds_what_is_new(spark, tmp_path):
    (tmp_path / "apps.csv").write_text("App,Category,Rating,Reviews,Installs,Type,Price\n"
                                       "Maps,TOOLS,4.0,10,\"1,000+\",Free,0\nChess,GAME,4.5,7,500+,Paid,$1.99\n")
    places = spark.createDataFrame([(1, "Alpha", 1.0, 2.0), (2, "Beta", 3.0, 4.0), (3, "Gamma", 5.0, 6.0)],
                                   "location_id long, name string, latitude double, longitude double")
    wh = Warehouse(spark, f"{shared_dir(spark)}/daily-{uuid.uuid4().hex[:8]}")
    days = [dt.date(2026, 3, day) for day in (10, 11, 11)]
    runs = daily.run_days(wh, ((day, refresh.RefreshInputs(
        requests=fetch.fetch_requests(places, day), transport=forecast, catalog_csv=str(tmp_path))) for day in days)).collect()
    # Two of three places answer; the second run adds one day for each, the third repeats it.
    assert [tuple(run) for run in runs] == [
        (days[0], 3, 2, 2 * 8 * 24, 16, 2, 32, 2), (days[1], 3, 2, 2 * 24, 2, 0, 4, 2), (days[2], 3, 2, 0, 0, 0, 0, 2)]
    assert wh.read("stg_weather").groupBy("city", "date").count().filter("count > 1").isEmpty()
    log = wh.read("pipeline_log")
    assert log.count() == 15 and log.filter("status <> 'success'").isEmpty()
    assert log.filter("stage = 'ingest_weather' and message = 'rejected: Beta'").count() == 3


def test_later_stages_read_only_new_batches(spark):
    wh = Warehouse(spark, f"{shared_dir(spark)}/unread-{uuid.uuid4().hex[:8]}")
    numbers = spark.range(3)
    assert wh.unread("source", "target") == ([], None)
    wh.append("source", numbers)
    first = wh.last_batch["source"]
    assert wh.unread("source", "target") == ([first], first)
    wh.append("target", numbers, through=first)
    wh.append("target", numbers)  # not derived from the source
    assert wh.unread("source", "target") == ([], first)
    wh.append("source", numbers)
    assert wh.unread("source", "target") == ([wh.last_batch["source"]], wh.last_batch["source"])
