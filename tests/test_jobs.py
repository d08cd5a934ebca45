"""Writing jobs return what they wrote; it matches the rules they implement."""

import pandas as pd
import pytest

from stratus.operators import apps, weather
from stratus.plans import catalog as cplans
from stratus.plans import facts as fplans
from stratus.plans import jobs
from tests.compare import assert_frames_match, duck
from tests.test_payloads import brute_force


def test_stage_weather_job_writes_every_landed_day(spark, mid_dir):
    got = jobs.stage_weather(spark, mid_dir)
    assert got.filter("transformed_at IS NULL").count() == 0
    assert_frames_match(got.drop("transformed_at"), duck(mid_dir, weather.STAGE_WEATHER_SQL), key=["city", "date"])


def test_build_fact_job_writes_days_times_categories(spark, mid_dir):
    got = jobs.build_fact(spark, mid_dir)
    assert_frames_match(got.drop("created_at"), duck(mid_dir, fplans.FACT_ROWS_SQL, stg_apps=cplans.staged_apps(spark, mid_dir)), key=["city", "date", "category"])


def test_mart_upsert_job_keeps_groups_that_are_not_recomputed(spark, mid_dir):
    got = jobs.mart_upsert(spark, mid_dir)
    assert_frames_match(got.drop("refreshed_at"), duck(mid_dir, fplans.MART_UPSERT_ROWS_SQL, mart_new=fplans.new_mart(spark, mid_dir)), key=["weather_label", "category"])


def test_mart_insights_rows(spark, mid_dir):
    got = fplans.mart_insights(spark, mid_dir)
    assert got.where("refreshed_at IS NULL").count() == 0
    assert_frames_match(got.drop("refreshed_at"), fplans.new_mart(spark, mid_dir).toPandas(), key=["weather_label", "category"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_ingest_weather_lands_unseen_keys_from_earliest_request(spark, request, which):
    d = request.getfixturevalue(which)
    _, rows = brute_force(d)
    cols = ["fetch_id", "pos", "city", "latitude", "longitude", "date", "hour", "temperature_c",
            "precipitation_mm", "windspeed_kmh", "cloudcover_pct", "weathercode"]
    flat = pd.DataFrame(rows, columns=cols)
    req = pd.read_parquet(f"{d}/weather_payloads.parquet").drop_duplicates("fetch_id")[["fetch_id", "requested_at"]]
    flat = flat.merge(req, on="fetch_id").sort_values(["requested_at", "fetch_id", "pos"])
    flat["hk"] = flat["hour"].astype("Int64").astype(str)
    first = flat.drop_duplicates(["city", "date", "hk"], keep="first")
    landed = pd.read_parquet(f"{d}/hourly_obs.parquet")[["city", "date", "hour"]]
    landed["hk"] = landed["hour"].astype("Int64").astype(str)
    landed["date"] = pd.to_datetime(landed["date"]).dt.date
    known = set(zip(landed.city, landed.date, landed.hk))
    want = first[[(c, dd, h) not in known for c, dd, h in zip(first.city, first.date, first.hk)]]
    got = jobs.ingest_weather(spark, d)
    assert got.filter("ingested_at IS NULL").count() == 0
    exp = want[["city", "latitude", "longitude", "date", "hour", "temperature_c", "precipitation_mm",
                "windspeed_kmh", "cloudcover_pct", "weathercode"]].reset_index(drop=True)
    exp["hour"] = exp["hour"].astype("Int64")
    exp["weathercode"] = exp["weathercode"].astype("Int64")
    assert_frames_match(got.drop("ingested_at"), exp, key=["city", "date", "hour"])


def test_quarantined_catalog_lines_match_sql(spark, odd_dir):
    assert_frames_match(jobs.catalog_rejects(spark, odd_dir), duck(odd_dir, apps.CATALOG_REJECTS_SQL), key=["seq"])


def test_quarantined_payloads_are_those_that_cannot_be_landed(spark, odd_dir):
    reasons, _ = brute_force(odd_dir)
    got = {row.fetch_id: row.reason for row in jobs.payload_rejects(spark, odd_dir).collect()}
    assert got == {fetch: reason for fetch, reason in reasons.items() if reason}


def test_declaring_tables_again_keeps_their_rows(spark, small_dir):
    rows = {row.table: row for row in jobs.layer_tables(spark, small_dir).collect()}
    assert len(rows) == 9 and all(row.created_now and not row.created_again for row in rows.values())
    assert rows["raw_apps"].rows > 0 and rows["stg_apps"].rows == 0
