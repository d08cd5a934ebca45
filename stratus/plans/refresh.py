"""The daily refresh: five audited stages from raw inputs to a gated mart.

Stages, in order (a failure in ``ingest_apps`` does not stop the run; a
failure anywhere else ends it):

1. ``ingest_weather``    flatten the payload batch and land hourly keys not yet landed
2. ``ingest_apps``       seed the raw app table from the catalog once
3. ``transform_weather`` stage every landed city-day not staged yet
4. ``transform_apps``    stage the apps once
5. ``load``              add facts for new days, run the five checks and,
                         only when all pass, publish a new mart version

Each stage publishes its output whole or not at all (see
:mod:`stratus.plans.warehouse`) and is idempotent, so a rerun after a
stop finishes the work and a further rerun writes nothing.  One audit
row is appended after every executed stage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.config import DEFAULT_SETTINGS, STAGES, Settings
from stratus.operators import apps as apps_ops
from stratus.operators import facts as fact_ops
from stratus.operators import mart as mart_ops
from stratus.operators import quality as quality_ops
from stratus.operators import weather as weather_ops
from stratus.plans import writers
from stratus.plans.leases import WriterLease
from stratus.plans.warehouse import MART_TABLE, Warehouse
from stratus.sources import fetch, payloads as payload_ops
from stratus.sources.catalog_csv import read_catalog_csv

RAW_COLUMNS = ("city", "latitude", "longitude", "date", "hour", "temperature_c", "precipitation_mm",
               "windspeed_kmh", "cloudcover_pct", "weathercode")


class StopRequested(Exception):
    """Raised by an interrupt hook to stop a refresh the way a killed process would."""


@dataclass
class RefreshInputs:
    """What one refresh reads.

    ``landed_hours`` holds hours landed before this warehouse took over
    (read-only, with ``obs_id``; the first write per key wins there);
    ``published_mart`` is the mart as last published elsewhere, used
    until the warehouse holds a version of its own.

    Weather comes from ``payloads`` that have arrived, or from ``requests``
    (see :func:`stratus.sources.fetch.fetch_requests`) that the refresh
    sends itself with ``transport``.  The catalog comes as ``catalog_lines``
    or as CSV files under ``catalog_csv``.
    """

    payloads: DataFrame | None = None
    catalog_lines: DataFrame | None = None
    landed_hours: DataFrame | None = None
    published_mart: DataFrame | None = None
    requests: DataFrame | None = None
    transport: fetch.Transport = fetch.http_transport
    catalog_csv: str | None = None


@dataclass
class StageResult:
    rows: int
    message: str = ""
    ok: bool = True


def _now() -> dt.datetime:
    """The current time, zone-aware in UTC, so Spark stores it right in any session zone."""
    return dt.datetime.now(dt.timezone.utc)


# -- landed hours ---------------------------------------------------------------

def landed_keys(wh: Warehouse, landed_hours: DataFrame | None) -> DataFrame:
    keys = wh.read("raw_weather").select(*weather_ops.HOUR_KEY)
    if landed_hours is not None:
        keys = landed_hours.select(*weather_ops.HOUR_KEY).unionByName(keys)
    return keys


# -- stages ---------------------------------------------------------------------

def arrived_payloads(wh: Warehouse, inputs: RefreshInputs, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The given payloads, or the responses to all requests.

    Responses are stored before anything parses them, failed ones too, so
    that neither a retried task nor a later step requests a place again.
    """
    if inputs.requests is None:
        return inputs.payloads
    answers = fetch.fetch(inputs.requests, inputs.transport, settings, keep_failed=True)
    if not wh.append("weather_responses", answers):
        return wh.spark.createDataFrame([], fetch.FETCH_SCHEMA)
    return wh.read_batch("weather_responses", wh.last_batch["weather_responses"])


def ingest_weather(wh: Warehouse, inputs: RefreshInputs, settings: Settings = DEFAULT_SETTINGS) -> StageResult:
    """Land the payload batch: new hour keys go to the raw table, unusable payloads to quarantine.

    The batch is parsed once and kept in memory for the three uses below;
    a daily batch is small next to the landed history.
    """
    checked = payload_ops.with_reason(payload_ops.parsed(arrived_payloads(wh, inputs, settings), keep_body=True)).persist()
    cand = None
    try:
        flat = payload_ops.flatten_checked(checked)
        # One candidate per hour key, kept for the key count and the anti-join that both read it.
        cand = writers.first_per_key(flat, weather_ops.HOUR_KEY,
                                     [F.col("requested_at").asc(), F.col("fetch_id").asc(),
                                      F.col("pos").asc()]).persist()
        rows = writers.absent_keys(cand, landed_keys(wh, inputs.landed_hours), weather_ops.HOUR_KEY, settings,
                                   weather_ops.NULLABLE_HOUR_KEY)
        n = wh.append("raw_weather", rows.select(*RAW_COLUMNS).withColumn("ingested_at", F.current_timestamp()))
        rejected = (checked.filter(F.col("reason").isNotNull())
                    .select("fetch_id", "location", "requested_at", "reason", "body")
                    .withColumn("quarantined_at", F.current_timestamp()))
        writers.insert_ignore(wh, "payload_rejects", rejected, ["fetch_id"], settings=settings)
        # Rejected places are bounded by the configured locations; they go into the audit message.
        names = sorted(r.location for r in rejected.select("location").distinct().collect()
                       if r.location is not None)
    finally:
        checked.unpersist()
        if cand is not None:
            cand.unpersist()
    return StageResult(n, f"rejected: {', '.join(names)}" if names else "")


def ingest_apps(wh: Warehouse, inputs: RefreshInputs, settings: Settings = DEFAULT_SETTINGS) -> StageResult:
    if not wh.is_empty("raw_apps"):
        return StageResult(0)
    if inputs.catalog_csv is None:
        return seed_apps(wh, inputs.catalog_lines)
    lines = read_catalog_csv(wh.spark, inputs.catalog_csv).persist()  # one task parses a file, so parse it once
    try:
        return seed_apps(wh, lines)
    finally:
        lines.unpersist()


def seed_apps(wh: Warehouse, lines: DataFrame) -> StageResult:
    rejects = apps_ops.catalog_rejects(lines).withColumn("quarantined_at", F.current_timestamp())
    writers.seed_once(wh, "catalog_rejects", rejects)
    raw = apps_ops.raw_app_rows(lines).withColumn("ingested_at", F.current_timestamp())
    return StageResult(writers.seed_once(wh, "raw_apps", raw))


def pending_staged_rows(wh: Warehouse, landed_hours: DataFrame | None, settings: Settings = DEFAULT_SETTINGS):
    """Staged rows for the city-days that have landed hours and no staged row.

    Returns (rows, the persisted pending days, the newest landed batch).
    Each staging run takes all days that have hours by then, so only
    batches landed since the last one can hold hours of unstaged days: a
    daily run reads what is new, never the whole history.  Hours inherited
    from before this warehouse count as landed before the first staging.
    Of the new rows only those of pending days (a semi-join whose day side
    is broadcast after a size check) are de-duplicated and rolled up.
    """
    key = list(weather_ops.DAY_KEY)
    folders, newest = wh.unread("raw_weather", "stg_weather")
    hours = wh.read_folders("raw_weather", folders).select(*RAW_COLUMNS, "ingested_at")
    inherited = landed_hours if wh.is_empty("stg_weather") else None
    days = hours.select(*key)
    if inherited is not None:
        days = inherited.select(*key).unionByName(days)
    todo = days.distinct().join(wh.read("stg_weather").select(*key), key, "left_anti")
    side, _ = fact_ops.checked_broadcast(todo, settings.broadcast_row_limit)
    hours = hours.join(side, key, "left_semi")
    if inherited is not None:
        first = weather_ops.first_write_hours(inherited.join(side, key, "left_semi"))
        hours = first.select(*hours.columns).unionByName(hours)
    return weather_ops.staged_day_rows(hours, settings), todo, newest


def transform_weather(wh: Warehouse, inputs: RefreshInputs, settings: Settings = DEFAULT_SETTINGS) -> StageResult:
    """Stage every landed city-day that has no staged row yet; staged days are never revised.

    Pending days exclude staged keys by construction and only one refresh
    writes at a time, so the rows are appended without a second key check.
    """
    rows, todo, newest = pending_staged_rows(wh, inputs.landed_hours, settings)
    try:
        if todo.isEmpty():
            return StageResult(0)
        return StageResult(wh.append("stg_weather", rows.withColumn("transformed_at", F.current_timestamp()), through=newest))
    finally:
        todo.unpersist()


def transform_apps(wh: Warehouse, inputs: RefreshInputs, settings: Settings = DEFAULT_SETTINGS) -> StageResult:
    if not wh.is_empty("stg_apps"):
        return StageResult(0)
    rows = apps_ops.staged_app_rows(wh.read("raw_apps")).withColumn("transformed_at", F.current_timestamp())
    return StageResult(writers.seed_once(wh, "stg_apps", rows))


def build_fact(wh: Warehouse, settings: Settings = DEFAULT_SETTINGS) -> int:
    """Add fact rows for staged days that have none; categories are never back-filled.

    Only days staged since facts were last built can lack them; of the
    facts, only those of the same dates are looked at.
    """
    folders, newest = wh.unread("stg_weather", "fct_weather_app_daily")
    staged = wh.read_folders("stg_weather", folders)
    span = staged.agg(F.min("date"), F.max("date")).first()
    if span[0] is None:
        return 0
    existing = wh.read("fct_weather_app_daily").filter(F.col("date").between(*map(F.lit, span)))
    days = fact_ops.pending_fact_days(staged, existing).persist()
    try:
        if days.isEmpty():
            return 0
        stg_apps = wh.read("stg_apps")
        indexed = fact_ops.with_install_index(fact_ops.category_stats(stg_apps), fact_ops.install_baseline(stg_apps))
        rows = fact_ops.fact_rows(days, indexed, settings).withColumn("created_at", F.current_timestamp())
        return wh.append("fct_weather_app_daily", rows, through=newest)
    finally:
        days.unpersist()


def gate(wh: Warehouse, published: DataFrame | None, settings: Settings = DEFAULT_SETTINGS):
    """Run the five checks over the whole fact table; refresh the mart only if all pass.

    A new mart version is published only when the recomputed groups
    differ from the current mart (values, not refresh times), so a rerun
    without new input leaves the mart as it is.  Returns (passed, failed
    check names, mart rows afterwards).
    """
    fact = wh.read("fct_weather_app_daily")
    results = sorted(quality_ops.check_results(fact, settings).collect(), key=lambda r: r.check_order)
    failed = [r.check_name for r in results if not r.passed]
    current = writers.current_mart(wh, published)
    if failed:
        return False, failed, current.count()
    new_rows = mart_ops.mart_rows(fact, settings).persist()
    try:
        changes = mart_ops.diff(current, new_rows).filter(F.col("change").isin("added", "changed")).count()
        if changes == 0 and not wh.is_empty(MART_TABLE):
            return True, failed, current.count()
        _, total = writers.upsert_mart(wh, new_rows, published)
    finally:
        new_rows.unpersist()
    return True, failed, total


def load(wh: Warehouse, inputs: RefreshInputs, settings: Settings = DEFAULT_SETTINGS) -> StageResult:
    build_fact(wh, settings)
    passed, failed, _ = gate(wh, inputs.published_mart, settings)
    return StageResult(0, "" if passed else "failed checks: " + "; ".join(failed), ok=passed)


STAGE_FUNCTIONS: dict[str, Callable] = {
    "ingest_weather": ingest_weather,
    "ingest_apps": ingest_apps,
    "transform_weather": transform_weather,
    "transform_apps": transform_apps,
    "load": load,
}

# A failure in these stages does not end the run.
NON_FATAL_STAGES = ("ingest_apps",)


def audit_row(spark: SparkSession, run_id: str, stage: str, status: str, rows: int, message: str,
              started_at: dt.datetime, completed_at: dt.datetime) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, stage, status, int(rows), message, started_at, completed_at)],
        "run_id string, stage string, status string, rows_processed bigint, message string, "
        "started_at timestamp, completed_at timestamp")


def new_run_id() -> str:
    return uuid.uuid4().hex[:8]


def refresh_all(spark: SparkSession, wh: Warehouse, inputs: RefreshInputs, settings: Settings = DEFAULT_SETTINGS,
                run_id: str | None = None, interrupt: Callable[[str, str], None] | None = None) -> str:
    """Run the five stages under one writer lease; returns the run id.

    ``interrupt(stage, point)`` is called before and after each stage's
    work; raising :class:`StopRequested` there stops the run without an
    audit row, as a killed process would.
    """
    run_id = run_id or new_run_id()
    wh.create_tables()
    with WriterLease(wh, run_id):
        for stage in STAGES:
            started = _now()
            if interrupt:
                interrupt(stage, "before")
            try:
                res = STAGE_FUNCTIONS[stage](wh, inputs, settings)
            except StopRequested:
                raise
            except Exception as exc:  # a failed stage is audited, then ends the run unless non-fatal
                wh.append("pipeline_log", audit_row(spark, run_id, stage, "failed", 0, str(exc),
                                                    started, _now()), known_rows=1)
                if stage in NON_FATAL_STAGES:
                    continue
                return run_id
            if interrupt:
                interrupt(stage, "after")
            status = "success" if res.ok else "failed"
            wh.append("pipeline_log", audit_row(spark, run_id, stage, status, res.rows, res.message,
                                                started, _now()), known_rows=1)
            if not res.ok and stage not in NON_FATAL_STAGES:
                return run_id
    return run_id
