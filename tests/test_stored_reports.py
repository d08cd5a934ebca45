"""Reports read from a refreshed warehouse."""

import contextlib
import io
import re
import uuid

import pytest

from stratus.__main__ import main
from stratus.operators import mart, reports, weather
from stratus.plans import jobs, refresh
from stratus.plans.stored import BOOK_REPORTS, STORED_REPORTS, register_layer_views, stored_book, stored_report
from stratus.plans.warehouse import Warehouse
from stratus.session import shared_dir
from stratus.sources.tables import read_table


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    wh = Warehouse(spark, f"{shared_dir(spark)}/stored-{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    refresh.refresh_all(spark, wh, jobs.refresh_inputs(spark, small_dir))
    return wh


def test_stored_reports_equal_recomputed_ones(spark, warehouse, small_dir):
    # Groups published earlier stay in the mart unless the refresh computes them anew.
    new_rows = mart.stamped(mart.mart_rows(warehouse.read("fct_weather_app_daily")), "refreshed_at")
    new_mart = mart.upsert(read_table(spark, small_dir, "published_insights"), new_rows)
    # The first refresh stages the hours landed before the warehouse existed, too.
    inherited = weather.first_write_hours(read_table(spark, small_dir, "hourly_obs"))
    days = weather.staged_day_rows(inherited.unionByName(warehouse.read("raw_weather"), allowMissingColumns=True))
    expected = {"weather_distribution": reports.weather_distribution(days)} | {
        name: getattr(reports, name)(new_mart)
        for name in ("top_deviations", "rainy_winners", "sunny_winners", "top_insights", "category_heatmap")}
    for name, report in expected.items():
        assert stored_report(warehouse, name).collect() == report.collect(), name
    assert stored_report(warehouse, "run_summary").first().outcome == "success"


def test_book_holds_every_figure_of_its_reports(warehouse):
    book = stored_book(warehouse).collect()
    keys = {"run_date", "city", "weather_label", "category", "insight_label"}
    for name in BOOK_REPORTS:
        expected = {(place, column, None if value is None else float(str(value).rstrip("%")))
                    for place, row in enumerate(stored_report(warehouse, name).collect(), 1)
                    for column, value in row.asDict().items() if column not in keys}
        assert {(r.position, r.measure, r.value) for r in book if r.report == name} == expected, name
    log = warehouse.read("pipeline_log")
    only_run = log.first().run_id
    assert not any(r.report == "daily_run_trend" for r in stored_book(warehouse, without_run=only_run).collect())


def test_each_report_reads_only_its_table(warehouse):
    for name, (table, _) in STORED_REPORTS.items():
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            stored_report(warehouse, name).explain("formatted")
        locations = re.findall(r"Location: .*", buf.getvalue())
        assert len(locations) == 1 and f"/{table}" in locations[0], name


def test_reports_of_an_empty_warehouse_are_empty(spark):
    empty = Warehouse(spark, f"{shared_dir(spark)}/empty-{uuid.uuid4().hex[:8]}")
    assert all(stored_report(empty, name).count() == 0 for name in STORED_REPORTS)


def test_layer_tables_are_views(spark, warehouse):
    register_layer_views(warehouse)
    assert spark.sql("select count(*) from stg_weather").first()[0] == warehouse.read("stg_weather").count() > 0


def test_command_line_reads_the_warehouse(warehouse):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["report", "weather_distribution", "--warehouse", warehouse.root, "--show", "2"]) == 0
    assert "weather_label" in buf.getvalue()
    with pytest.raises(SystemExit), contextlib.redirect_stderr(io.StringIO()):
        main(["report", "late_hours", "--warehouse", warehouse.root])
