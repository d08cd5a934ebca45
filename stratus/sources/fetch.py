"""Forecast fetching as a distributed source.

Requests are built per configured location with DataFrame expressions
(UTC today minus the lookback through today).  Fetching runs in
``mapInPandas`` on the executors: requests are spread over
``spark.sql.shuffle.partitions`` tasks, each calling the transport for
its own ones in turn, and a failing location is skipped without touching
the others.  The result has the shape of the payload archive and should be
landed (written) before it is parsed, so task retries never re-request.

The transport is a plain callable ``(request, timeout) -> (status, body)``
where ``request`` has the columns of its row, ``url`` among them; the
default speaks HTTP.  Another one can use further columns, for example to
answer from an archive that has been joined to the requests.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.parse
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stratus.config import DEFAULT_SETTINGS, Settings
from stratus.functions.numeric import utc_date

Transport = Callable[[tuple, float], tuple]

FETCH_SCHEMA = ("fetch_id bigint, location string, latitude double, longitude double, start_date date, "
                "end_date date, requested_at timestamp, received_at timestamp, status_code int, error string, "
                "body string")


def http_transport(request: tuple, timeout: float) -> tuple:
    """GET the request's ``url``; returns (status, body text)."""
    with urllib.request.urlopen(request.url, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8", errors="replace")


def fetch_requests(locations: DataFrame, as_of: dt.date | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One request per configured location with coordinates, for ``as_of - lookback .. as_of``."""
    end = F.lit(as_of) if as_of is not None else utc_date(F.current_timestamp())
    start = F.date_sub(end, settings.lookback_days)
    query = F.concat(
        F.lit(settings.forecast_endpoint + "?latitude="), F.col("latitude").cast("string"),
        F.lit("&longitude="), F.col("longitude").cast("string"),
        F.lit("&hourly=" + urllib.parse.quote(",".join(settings.hourly_variables))),
        F.lit("&start_date="), start.cast("string"), F.lit("&end_date="), end.cast("string"),
        F.lit("&timezone=UTC&temperature_unit=celsius&windspeed_unit=kmh"))
    return (locations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(F.xxhash64("location_id", end).alias("fetch_id"), F.col("name").alias("location"),
                    "latitude", "longitude", start.alias("start_date"), end.alias("end_date"),
                    query.alias("url")))


def _fetch_partition(transport: Transport, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                requested = pd.Timestamp.now(tz="UTC")
                try:
                    status, body = transport(row, timeout)
                    error = None
                except urllib.error.HTTPError as exc:
                    status, body, error = exc.code, None, str(exc)
                except (http.client.HTTPException, OSError, ValueError) as exc:
                    status, body, error = None, None, str(exc)
                received = pd.Timestamp.now(tz="UTC")
                out.append((row.fetch_id, row.location, row.latitude, row.longitude, row.start_date,
                            row.end_date, requested, received, status, error, body))
            yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in FETCH_SCHEMA.split(", ")])
    return run


def fetch(requests: DataFrame, transport: Transport = http_transport,
          settings: Settings = DEFAULT_SETTINGS, keep_failed: bool = False) -> DataFrame:
    """Call the transport for every request; failed locations are skipped (or kept, for auditing)."""
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = requests.repartition(tasks, "fetch_id").mapInPandas(_fetch_partition(transport, settings.fetch_timeout_s), FETCH_SCHEMA)
    if keep_failed:
        return out
    return out.filter((F.col("status_code") == 200) & F.col("body").isNotNull())
