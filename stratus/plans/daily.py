"""Several daily runs in a row over one warehouse, as a scheduler or a catch-up after an outage does them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.plans import refresh, writers
from stratus.plans.warehouse import Warehouse

# Table that each count of a run is about.
ADDED_ROWS = {"hours_landed": "raw_weather", "days_staged": "stg_weather", "apps_staged": "stg_apps",
              "fact_rows": "fct_weather_app_daily"}

RUN_SCHEMA = ("run_date date, requests bigint, usable bigint, hours_landed bigint, days_staged bigint, apps_staged bigint, "
              "fact_rows bigint, mart_rows bigint")


def run_day(wh: Warehouse, run_date: dt.date, inputs: refresh.RefreshInputs, settings: Settings = DEFAULT_SETTINGS) -> tuple:
    """One audited refresh; returns what it requested and what it added to each table.

    The counts come from the batches that the run has published, so they
    cost no scan of the tables.
    """
    before = {table: set(wh.batches(table)) for table in (*ADDED_ROWS.values(), "weather_responses")}
    refresh.refresh_all(wh.spark, wh, inputs, settings)
    new = {table: [batch for batch in wh.batches(table) if batch not in known] for table, known in before.items()}
    requests = usable = 0
    if new["weather_responses"]:
        answers = wh.read_folders("weather_responses", new["weather_responses"]).select("fetch_id")
        requests = answers.count()
        usable = requests - answers.join(wh.read("payload_rejects"), "fetch_id", "left_semi").count()
    added = [wh.read_folders(table, new[table]).count() if new[table] else 0 for table in ADDED_ROWS.values()]
    return run_date, requests, usable, *added, writers.current_mart(wh, inputs.published_mart).count()


def run_days(wh: Warehouse, days: Iterable[tuple[dt.date, refresh.RefreshInputs]],
             settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the refresh for one day after another; one row per run with its counts.

    A run that fails is audited as such and the next one goes on from what
    it has published.
    """
    return wh.spark.createDataFrame([run_day(wh, day, inputs, settings) for day, inputs in days], RUN_SCHEMA)
