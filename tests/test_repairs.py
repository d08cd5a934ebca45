"""Repairs of stored days and catalogs: new values everywhere, nothing doubled, nothing left to a second run."""

import collections
import datetime as dt
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratus.functions.numeric import utc_timestamp
from stratus.operators import apps, facts, weather
from stratus.plans import jobs, refresh, repairs
from stratus.plans.warehouse import MART_TABLE, Warehouse
from stratus.session import shared_dir

STAGED_AT = dt.datetime(2026, 2, 10, 6)
TABLES = ("stg_weather", "raw_apps", "stg_apps", "fct_weather_app_daily")


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return jobs.refresh_inputs(spark, small_dir)


def stored(spark, inputs, staged):
    wh = Warehouse(spark, f"{shared_dir(spark)}/repairs-{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    wh.append("stg_weather", staged)
    refresh.ingest_apps(wh, inputs)
    refresh.transform_apps(wh, inputs)
    refresh.build_fact(wh)
    return wh


def rows(frame, *without):
    return sorted(map(str, frame.drop("transformed_at", "created_at", "ingested_at", *without).collect()))


def state(wh):
    return {table: wh.batches(table) for table in TABLES} | {MART_TABLE: wh.versions()}


def facts_match(wh):
    expected = facts.build_fact_rows(wh.read("stg_weather"), wh.read("stg_apps"))
    return rows(wh.read("fct_weather_app_daily")) == rows(expected)


@pytest.mark.parametrize("stopped", [False, True])
def test_late_days_are_staged_from_all_their_hours(spark, inputs, monkeypatch, stopped):
    # Made up: the evenings of every third of a month land late.
    evening = (F.dayofmonth("date") == 3) & (F.col("hour") >= 20)
    late_landing = F.greatest("ingested_at", utc_timestamp(STAGED_AT + dt.timedelta(hours=5)))
    hourly = inputs.landed_hours.withColumn("ingested_at", F.when(evening, late_landing).otherwise(F.col("ingested_at")))
    early = weather.first_writes(hourly.filter(F.col("ingested_at") <= utc_timestamp(STAGED_AT)), ("ingested_at", "obs_id"))
    wh = stored(spark, inputs, weather.staged_day_rows(early).withColumn("transformed_at", utc_timestamp(STAGED_AT)))
    old = {(r.city, r.date): r.weather_label for r in wh.read("stg_weather").collect()}
    if stopped:
        with monkeypatch.context() as patch:
            patch.setattr(repairs, "align_facts", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                repairs.restage_late_days(wh, hourly, inputs.published_mart)
        assert repairs.restage_late_days(wh, hourly, inputs.published_mart).isEmpty()
    else:
        got = {(r.city, r.date): r for r in repairs.restage_late_days(wh, hourly, inputs.published_mart).collect()}
        table = hourly.toPandas().sort_values(["ingested_at", "obs_id"])
        first = table.drop_duplicates(["city", "date", "hour"])
        late = collections.Counter((r.city, r.date) for r in first.itertuples()
                                   if r.ingested_at.to_pydatetime() > STAGED_AT and (r.city, r.date) in old)
        assert {day: r.late_hours for day, r in got.items()} == dict(late) and late
        categories = facts.category_stats(wh.read("stg_apps")).count()
        assert all(r.old_label == old[day] and r.fact_rows == categories for day, r in got.items())
    whole = weather.staged_day_rows(weather.first_writes(hourly, ("ingested_at", "obs_id")))
    expected = whole.join(spark.createDataFrame(list(old), "city string, date date"), ["city", "date"], "left_semi")
    assert rows(wh.read("stg_weather")) == rows(expected) and facts_match(wh)
    before = state(wh)
    assert repairs.restage_late_days(wh, hourly, inputs.published_mart).isEmpty() and state(wh) == before


def test_settled_values_replace_forecasts(spark, inputs, small_dir):
    hourly = inputs.landed_hours
    wh = stored(spark, inputs, weather.staged_day_rows(weather.first_write_hours(hourly)).withColumn(
        "transformed_at", F.current_timestamp()))
    got = {(r.city, r.date): r for r in repairs.settle_forecasts(wh, hourly, inputs.published_mart).collect()}
    table = pd.read_parquet(f"{small_dir}/hourly_obs.parquet").sort_values("obs_id")
    last_date = table.groupby("fetch_id").date.max()
    columns = ["temperature_c", "precipitation_mm", "windspeed_kmh", "cloudcover_pct", "weathercode"]
    settled, first = collections.defaultdict(dict), {}
    known = lambda value: None if pd.isna(value) else float(value)
    for row in table.itertuples():
        key = row.city, row.date, known(row.hour)
        first.setdefault(key, [known(getattr(row, column)) for column in columns])
        for column in columns:
            value, observed = known(getattr(row, column)), row.date < last_date[row.fetch_id]
            if column == "temperature_c" and value is not None and not -60 <= value <= 60:
                value = None
            if value is not None and (observed or not settled[key].get(column, (None, False))[1]):
                settled[key][column] = value, observed
    values = {key: [settled[key].get(column, (None,))[0] for column in columns] for key in first}
    revised = collections.Counter(key[:2] for key in first if values[key] != first[key])
    assert {day: r.revised_hours for day, r in got.items()} == dict(revised) and revised
    for day, row in got.items():
        warm = [value[0] for key, value in values.items() if key[:2] == day and value[0] is not None]
        assert (row.avg_temp_c is None and not warm) or abs(row.avg_temp_c - sum(warm) / len(warm)) < 1e-9
    assert facts_match(wh)
    before = state(wh)
    repairs.settle_forecasts(wh, hourly, inputs.published_mart)
    assert state(wh) == before


def test_a_new_catalog_edition_replaces_apps_and_all_facts(spark, inputs):
    days = weather.staged_day_rows(weather.first_write_hours(inputs.landed_hours)).withColumn(
        "transformed_at", F.current_timestamp())
    wh = stored(spark, inputs, days)
    old = {r.category: r.app_count for r in facts.category_stats(wh.read("stg_apps")).collect()}
    lines = inputs.catalog_lines
    gone = sorted(old)[1]
    edition = lines.withColumn("category", F.when(F.upper(F.trim("category")) == gone, "BRAND NEW").otherwise(F.col("category")))
    got = {r.category: r for r in repairs.reload_catalog(wh, edition, inputs.published_mart).collect()}
    assert rows(wh.read("stg_apps")) == rows(apps.staged_app_rows(apps.raw_app_rows(edition))) and facts_match(wh)
    assert (got[gone].old_app_count, got[gone].app_count, got[gone].fact_rows) == (old[gone], None, 0)
    staged_days = wh.read("stg_weather").count()
    assert got["BRAND NEW"].old_app_count is None and got["BRAND NEW"].fact_rows == staged_days
    before = state(wh)
    repairs.reload_catalog(wh, edition, inputs.published_mart)
    assert state(wh) == before


def test_settling_reads_the_landed_hours_once_for_all_figures(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(Warehouse, "append", lambda wh, table, rows, **_: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or 0)
    monkeypatch.setattr(repairs, "restage_days", lambda *_: None)
    wh = Warehouse(spark, f"{shared_dir(spark)}/repairs-{uuid.uuid4().hex[:8]}")
    repairs.settle_forecasts(wh, spark.read.parquet(f"{small_dir}/hourly_obs.parquet"))
    assert plans[0].count("Relation [obs_id") == 2  # the hours, and the last date of each fetch
