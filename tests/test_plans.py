"""Physical-plan properties the jobs rely on to scale."""

import contextlib
import io
import re

from stratus.operators import weather
from stratus.plans import catalog, diagnostics, facts, jobs, refresh, writers
from stratus.plans import weather as wplans


def plan_text(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def _line(text, pattern):
    for i, line in enumerate(text.splitlines()):
        if re.search(pattern, line):
            return i
    raise AssertionError(f"{pattern!r} not in plan:\n{text}")


def test_first_writes_are_thinned_before_the_shuffle(spark, mid_dir):
    text = plan_text(wplans.first_write_hours(spark, mid_dir))
    assert _line(text, r"HashAggregate\(keys=\[city.*date.*hour.*partial_min_by") > _line(
        text, r"Exchange hashpartitioning\(city.*date.*hour")


def test_first_writes_are_found_without_sorting_all_landings(spark, mid_dir):
    assert not re.search(r"\bSort\b|SortAggregate|WindowGroupLimit", plan_text(wplans.first_write_hours(spark, mid_dir)))


def test_label_distribution_never_sorts_landings(spark, mid_dir):
    assert "WindowGroupLimit" not in plan_text(wplans.weather_distribution(spark, mid_dir))


def test_scan_reads_only_needed_columns(spark, mid_dir):
    text = plan_text(wplans.weather_distribution(spark, mid_dir), "formatted")
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "fetch_id" not in schema and "latitude" not in schema and "ingested_at" not in schema


def test_roll_up_aggregates_partially(spark, mid_dir):
    text = plan_text(wplans.weather_daily_rollup(spark, mid_dir))
    assert re.search(r"partial_\w*avg", text) and re.search(r"partial_\w*sum", text)


def test_top_k_per_category_limits_before_shuffle(spark, mid_dir):
    text = plan_text(catalog.top_apps_per_category(spark, mid_dir))
    assert re.search(r"WindowGroupLimit \[category.*Partial", text)


def test_daily_staging_prunes_days_before_first_writes(spark, mid_dir):
    inputs = jobs.refresh_inputs(spark, mid_dir)
    wh = jobs.new_warehouse(spark, "plans")
    rows, todo, _ = refresh.pending_staged_rows(wh, inputs.landed_hours)
    text = plan_text(rows)
    todo.unpersist()
    # The day filter (a broadcast semi-join) sits below the partial aggregate of first writes, i.e. runs first.
    assert _line(text, r"BroadcastHashJoin .*LeftSemi") > _line(text, r"HashAggregate\(keys=\[city.*date.*hour.*partial_min_by")


def test_landing_narrows_history_with_broadcast_keys(spark, small_dir):
    hourly = spark.read.parquet(f"{small_dir}/hourly_obs.parquet")
    batch = hourly.limit(50)
    text = plan_text(writers.absent_keys(batch, hourly, weather.HOUR_KEY))
    assert re.search(r"BroadcastHashJoin .*LeftSemi", text)


def test_fact_pairs_days_with_broadcast_categories(spark, small_dir):
    from stratus.plans import facts as fplans

    text = plan_text(fplans.fact_table(spark, small_dir))
    assert "BroadcastNestedLoopJoin" in text and "CartesianProduct" not in text


def test_mart_baseline_is_a_one_row_broadcast(spark, small_dir):
    from stratus.plans import facts as fplans

    text = plan_text(fplans.new_mart(spark, small_dir))
    assert re.search(r"BroadcastExchange", text)


def test_landed_table_is_pruned_to_the_batch_date_range(spark, mid_dir):
    from stratus.plans import refresh

    inputs = jobs.refresh_inputs(spark, mid_dir)
    wh = jobs.new_warehouse(spark, "prune")
    refresh.ingest_weather(wh, inputs)
    batch = spark.read.parquet(f"{mid_dir}/hourly_obs.parquet").select(*weather.HOUR_KEY).limit(100)
    rows = writers.absent_keys(batch, refresh.landed_keys(wh, None), weather.HOUR_KEY,
                               nullable=weather.NULLABLE_HOUR_KEY)
    text = plan_text(rows, "formatted")
    assert re.search(r"PartitionFilters: \[[^\]]*date[^\]]*>= ", text), text


def test_mart_reads_the_landed_hours_once(spark, mid_dir):
    text = plan_text(facts.mart_insights(spark, mid_dir), "formatted")
    assert len(re.findall(r"Location: .*hourly_obs", text)) == 1


def test_range_check_reads_the_landed_hours_once(spark, mid_dir):
    text = plan_text(diagnostics.weather_range_check(spark, mid_dir), "formatted")
    assert len(re.findall(r"Location: .*hourly_obs", text)) == 1


def test_revisions_do_not_copy_rows_for_distinct_counts(spark, small_dir):
    text = plan_text(diagnostics.forecast_revisions(spark, small_dir))
    assert "Expand" not in text and len(re.findall(r"Exchange ", text)) == 1, text
