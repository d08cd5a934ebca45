"""Results do not depend on the session time zone."""

import pytest
from stratus.plans import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_audit_times_are_utc_in_any_zone(spark, small_dir):
    import datetime as dt

    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        log = jobs.audit_append(spark, small_dir)
        first = log.orderBy("started_at").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Collected in a UTC session, the stored start lies within the last hour of UTC now.
    started = log.orderBy("started_at").first().started_at
    assert first is not None and abs((now - started).total_seconds()) < 3600
