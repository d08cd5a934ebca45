"""Replacing part of a stored table: readers see the old rows or the new ones."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from stratus.plans import compaction
from stratus.plans.warehouse import Warehouse
from stratus.session import shared_dir

DAYS = [dt.date(2026, 1, day) for day in (1, 2, 3)]


@pytest.fixture
def table(spark):
    """Six appends of three dates each to a table of made-up rows."""
    wh = Warehouse(spark, f"{shared_dir(spark)}/replacing-{uuid.uuid4().hex[:8]}")
    for batch in range(6):
        rows = [("Alpha", day, hour, batch) for day in DAYS for hour in (batch, None)]
        frame = spark.createDataFrame(rows, "city string, date date, hour int, batch_no int")
        wh.replace("hours", frame, dates=[])
    return wh


def content(rows):
    return sorted(map(str, rows.collect()))


def test_dates_are_replaced_whole_and_others_stay(spark, table):
    before, reading = content(table.read("hours")), table.read("hours")
    new = spark.createDataFrame([("Beta", DAYS[1], 5, 9)], "city string, date date, hour int, batch_no int")
    assert table.replace("hours", new, [DAYS[1]]) == 1
    now = table.read("hours")
    assert now.filter(F.col("date") == DAYS[1]).collect() == new.select(now.columns).collect()
    assert now.filter(F.col("date") != DAYS[1]).count() == 24
    assert content(reading) == before  # a reader that began earlier goes on with the old files
    assert table.replace("hours", new.limit(0), [DAYS[1]]) == 0
    assert table.read("hours").count() == 24 and table.replace("hours", new) == 1
    assert table.read("hours").count() == 1


def test_a_stop_before_publishing_leaves_the_old_rows(table, monkeypatch):
    before, folders = content(table.read("hours")), table.folders("hours")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact(table, "hours")
    assert table.folders("hours") == folders and content(table.read("hours")) == before


def test_compaction_keeps_every_row_in_fewer_files(table):
    before = table.read("hours")
    files = {row.date: row.files for row in compaction.date_files(before).collect()}
    assert compaction.compact(table, "hours") == {str(day): 1 for day in DAYS}
    after = table.read("hours")
    assert content(after) == content(before)
    assert set(files.values()) == {6} and {row.files for row in compaction.date_files(after).collect()} == {1}
    assert compaction.compact(table, "hours") == {}


def test_large_dates_are_dealt_over_several_files(table):
    before = table.read("hours")
    size = max(size for _, size in compaction.files_by_date(table, "hours").values())
    limits = compaction.compact(table, "hours", file_bytes=size // 3)
    after = table.read("hours")
    assert min(limits.values()) > 1 and content(after) == content(before)
    assert all(row.files <= limits[str(row.date)] for row in compaction.date_files(after).collect())


def test_a_new_stream_goes_on_from_the_latest_snapshot(spark, table):
    first, second = spark.range(1), spark.range(2)
    assert table.publish_snapshot("trend", first, "stream-a-0")
    assert not table.publish_snapshot("trend", second, "stream-a-0")  # a replayed batch
    assert table.publish_snapshot("trend", second, "stream-b-0")
    assert table.read_snapshot("trend").count() == 2
