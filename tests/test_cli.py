import contextlib
import io

from stratus.__main__ import reports


def test_every_listed_report_is_a_table_job():
    found = reports()
    assert {"top_deviations", "weather_distribution", "refresh_all", "late_hours"} <= set(found)
    assert "refresh_inputs" not in found and "catalog_lines" in found


def test_report_command_shows_rows(spark, small_dir):
    from stratus.__main__ import main

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["report", "top_insights", "--tables", small_dir, "--show", "3"]) == 0
    assert "insight_label" in buf.getvalue()
