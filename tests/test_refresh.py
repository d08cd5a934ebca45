"""The audited refresh: idempotent reruns, gate failures, stops and restarts."""

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from stratus.operators import weather
from stratus.plans import jobs, refresh, writers
from stratus.plans.leases import WriterLease
from stratus.plans.warehouse import MART_TABLE, Warehouse
from stratus.session import shared_dir

TABLES = ("raw_weather", "raw_apps", "stg_weather", "stg_apps", "fct_weather_app_daily", "payload_rejects",
          "catalog_rejects")


def _wh(spark, label):
    wh = Warehouse(spark, f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    return wh


def _state(wh):
    """Published batches of every table and the mart versions."""
    return {t: wh.batches(t) for t in TABLES} | {MART_TABLE: wh.versions()}


def _contents(wh):
    out = {}
    for t in ("raw_weather", "stg_weather", "stg_apps", "fct_weather_app_daily"):
        df = wh.read(t)
        cols = [c for c in df.columns if c not in ("ingested_at", "transformed_at", "created_at")]
        out[t] = sorted(tuple(r) for r in df.select(*cols).collect())
    mart = wh.read(MART_TABLE).drop("refreshed_at")
    out[MART_TABLE] = sorted(tuple(r) for r in mart.collect())
    return out


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return jobs.refresh_inputs(spark, small_dir)


@pytest.fixture(scope="module")
def baseline_wh(spark, inputs):
    wh = _wh(spark, "baseline")
    refresh.refresh_all(spark, wh, inputs)
    return wh


def test_rerun_changes_nothing_but_the_audit_log(spark, inputs, baseline_wh):
    before = _state(baseline_wh)
    run_id = refresh.refresh_all(spark, baseline_wh, inputs)
    assert _state(baseline_wh) == before
    rows = baseline_wh.read("pipeline_log").filter(F.col("run_id") == run_id).collect()
    assert sorted(r.stage for r in rows) == sorted(refresh.STAGE_FUNCTIONS)
    assert all(r.rows_processed == 0 for r in rows)
    assert all(r.status == "success" for r in rows)


def test_first_run_audits_every_stage(spark, baseline_wh):
    log = baseline_wh.read("pipeline_log")
    first = log.orderBy("started_at").first().run_id
    rows = {r.stage: r for r in log.filter(F.col("run_id") == first).collect()}
    assert set(rows) == set(refresh.STAGE_FUNCTIONS)
    assert rows["ingest_apps"].rows_processed > 0 and rows["load"].rows_processed == 0
    assert all(r.started_at <= r.completed_at for r in rows.values())
    assert len(first) == 8


@pytest.mark.parametrize("stage,point", [("ingest_weather", "after"), ("transform_apps", "before"),
                                         ("load", "after")])
def test_resume_after_stop_matches_uninterrupted_run(spark, inputs, baseline_wh, stage, point):
    wh = _wh(spark, "resume")

    def stop(s, p):
        if (s, p) == (stage, point):
            raise refresh.StopRequested(f"{p} {s}")

    with pytest.raises(refresh.StopRequested):
        refresh.refresh_all(spark, wh, inputs, interrupt=stop)
    refresh.refresh_all(spark, wh, inputs)
    assert _contents(wh) == _contents(baseline_wh)
    for t, key in (("raw_weather", weather.HOUR_KEY), ("stg_weather", weather.DAY_KEY),
                   ("fct_weather_app_daily", ("city", "date", "category"))):
        assert wh.read(t).groupBy(*key).count().filter("count > 1").count() == 0, t


def test_failed_gate_leaves_mart_untouched(spark, inputs, baseline_wh):
    wh = _wh(spark, "gate")
    refresh.refresh_all(spark, wh, inputs)
    versions = wh.versions()
    files = sorted(os.listdir(wh.path(MART_TABLE).replace("file:", "")))
    # A defective fact row (negative index) written around the writers, as a broken load would.
    bad = wh.read("fct_weather_app_daily").limit(1).withColumn("install_index", F.lit(-1.0)).withColumn(
        "date", F.lit(dt.date(1999, 1, 1)))
    wh.append("fct_weather_app_daily", bad)
    passed, failed, _ = refresh.gate(wh, inputs.published_mart)
    assert not passed and failed == ["No negative install_index"]
    assert wh.versions() == versions
    assert sorted(os.listdir(wh.path(MART_TABLE).replace("file:", ""))) == files
    run_id = refresh.refresh_all(spark, wh, inputs)
    load = wh.read("pipeline_log").filter((F.col("run_id") == run_id) & (F.col("stage") == "load")).first()
    assert load.status == "failed" and "No negative install_index" in load.message


def test_append_in_two_batches_equals_one(spark, small_dir):
    hourly = spark.read.parquet(f"{small_dir}/hourly_obs.parquet")
    wh1, wh2 = _wh(spark, "one"), _wh(spark, "two")
    order = [F.col("obs_id").asc()]
    writers.append_new_keys(wh1, "landed", hourly, weather.HOUR_KEY, existing=hourly.limit(0), order=order)
    first, second = hourly.filter("obs_id % 2 = 0"), hourly.filter("obs_id % 2 = 1")
    writers.append_new_keys(wh2, "landed", first, weather.HOUR_KEY, existing=hourly.limit(0), order=order)
    writers.append_new_keys(wh2, "landed", second, weather.HOUR_KEY, existing=wh2.read("landed"), order=order)
    keys = lambda wh: sorted(tuple(-1 if v is None else v for v in r)
                             for r in wh.read("landed").select(*weather.HOUR_KEY).collect())
    assert keys(wh1) == keys(wh2)
    assert wh2.read("landed").groupBy(*weather.HOUR_KEY).count().filter("count > 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    hourly = spark.read.parquet(f"{mid_dir}/hourly_obs.parquet")
    a = weather.staged_day_rows(weather.first_write_hours(hourly.repartition(1)))
    b = weather.staged_day_rows(weather.first_write_hours(hourly.repartition(13, "obs_id")))
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_second_writer_is_refused(spark):
    wh = _wh(spark, "lease")
    with WriterLease(wh, "aaaa0001"):
        with pytest.raises(RuntimeError):
            with WriterLease(wh, "bbbb0002"):
                pass
    with WriterLease(wh, "cccc0003"):
        pass


def test_of_two_runs_that_see_a_free_warehouse_one_gets_it(spark, monkeypatch):
    wh = _wh(spark, "lease")
    late = WriterLease(wh, "bbbb0002")
    free = late._latest()
    with WriterLease(wh, "aaaa0001"):
        monkeypatch.setattr(late, "_latest", lambda: free)  # it looked before the other run began
        with pytest.raises(RuntimeError):
            late.__enter__()


def test_killed_run_is_followed_soon_and_can_publish_no_more(spark):
    wh = _wh(spark, "lease")
    ttl = dt.timedelta(seconds=4)
    killed = WriterLease(wh, "aaaa0001", ttl).__enter__()
    killed._stop.set()  # renewing ends with the process
    time.sleep(4.5)
    successor = Warehouse(spark, wh.root)
    with WriterLease(successor, "bbbb0002", ttl):
        rows = spark.range(3)
        with pytest.raises(RuntimeError, match="lost its writer lease"):
            wh.append("numbers", rows)
        assert successor.append("numbers", rows) == 3
