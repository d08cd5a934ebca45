"""Writing jobs as queries: each takes ``(spark, tables_dir)``.

Every job runs against a new, empty warehouse under the session's
shared folder (``spark.checkpoint.dir``), performs its writes there and
returns what it wrote, read back from the published tables.  The input
tables stay untouched: hours landed before the warehouse existed are
read in place as the inherited landed table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.config import DEFAULT_SETTINGS, STAGES
from stratus.operators import apps as apps_ops
from stratus.operators import mart as mart_ops
from stratus.operators import references as reference_ops
from stratus.plans import refresh, stored, writers
from stratus.plans.warehouse import MART_TABLE, Warehouse
from stratus.session import fresh_warehouse
from stratus.sources import payloads
from stratus.sources.tables import read_table

RAW_APP_COLUMNS = ("app", "seq", "category", "rating", "reviews", "installs", "type", "price", "content_rating",
                   "genres")
STG_APP_COLUMNS = ("app", "category", "rating", "reviews", "installs", "is_free", "price")


def refresh_inputs(spark: SparkSession, tables_dir: str) -> refresh.RefreshInputs:
    return refresh.RefreshInputs(
        payloads=read_table(spark, tables_dir, "weather_payloads"),
        catalog_lines=read_table(spark, tables_dir, "catalog_rows"),
        landed_hours=read_table(spark, tables_dir, "hourly_obs"),
        published_mart=read_table(spark, tables_dir, "published_insights"),
    )


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    wh = Warehouse(spark, fresh_warehouse(spark, label))
    wh.create_tables()
    return wh


def run_stage(spark: SparkSession, wh: Warehouse, inputs: refresh.RefreshInputs, stage: str,
              run_id: str) -> refresh.StageResult:
    """Run one stage on its own and append its audit row."""
    started = refresh._now()
    res = refresh.STAGE_FUNCTIONS[stage](wh, inputs, DEFAULT_SETTINGS)
    done = refresh._now()
    wh.append("pipeline_log", refresh.audit_row(spark, run_id, stage, "success" if res.ok else "failed",
                                                 res.rows, res.message, started, done), known_rows=1)
    return res


def layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the layer and quarantine tables, seed the catalog, and declare them again.

    One row per table with its rows; the second declaration creates
    nothing and leaves what was landed in between.
    """
    wh = Warehouse(spark, fresh_warehouse(spark, "layers"))
    first = wh.create_tables()
    refresh.ingest_apps(wh, refresh_inputs(spark, tables_dir))
    again = wh.create_tables()
    held = reduce(DataFrame.unionByName, [
        wh.read(table).agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(table)) for table in first])
    return (wh.describe().withColumn("created_now", F.col("table").isin(first))
            .withColumn("created_again", F.col("table").isin(again)).join(held, "table"))


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the payloads that cannot be landed, bodies included, and list them with their reason."""
    wh = new_warehouse(spark, "payload-rejects")
    rejected = payloads.rejects_with_body(read_table(spark, tables_dir, "weather_payloads"))
    wh.append("payload_rejects", rejected.withColumn("quarantined_at", F.current_timestamp()))
    return wh.read("payload_rejects").select("fetch_id", "location", "requested_at", "reason")


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the catalog lines that are not staged and list them with their reason."""
    wh = new_warehouse(spark, "catalog-rejects")
    rejected = apps_ops.catalog_rejects(read_table(spark, tables_dir, "catalog_rows"))
    wh.append("catalog_rejects", rejected.withColumn("quarantined_at", F.current_timestamp()))
    return wh.read("catalog_rejects").select("seq", "app", "reason")


def ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "ingest-weather")
    run_stage(spark, wh, refresh_inputs(spark, tables_dir), "ingest_weather", refresh.new_run_id())
    return wh.read("raw_weather")


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "ingest-catalog")
    run_stage(spark, wh, refresh_inputs(spark, tables_dir), "ingest_apps", refresh.new_run_id())
    return wh.read("raw_apps").select(*RAW_APP_COLUMNS)


def stage_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every landed city-day into an empty staged table."""
    wh = new_warehouse(spark, "stage-weather")
    run_stage(spark, wh, refresh_inputs(spark, tables_dir), "transform_weather", refresh.new_run_id())
    return wh.read("stg_weather")


def stage_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "stage-apps")
    inputs = refresh_inputs(spark, tables_dir)
    run_id = refresh.new_run_id()
    run_stage(spark, wh, inputs, "ingest_apps", run_id)
    run_stage(spark, wh, inputs, "transform_apps", run_id)
    return wh.read("stg_apps").select(*STG_APP_COLUMNS)


def _through_staging(spark: SparkSession, tables_dir: str, label: str):
    """A warehouse with staged weather (from the landed hours) and staged apps."""
    wh = new_warehouse(spark, label)
    inputs = refresh_inputs(spark, tables_dir)
    run_id = refresh.new_run_id()
    for stage in ("ingest_apps", "transform_weather", "transform_apps"):
        run_stage(spark, wh, inputs, stage, run_id)
    return wh, inputs, run_id


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _, _ = _through_staging(spark, tables_dir, "build-fact")
    refresh.build_fact(wh)
    return wh.read("fct_weather_app_daily")


def mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the newly computed mart over the published one as a new version."""
    wh, inputs, _ = _through_staging(spark, tables_dir, "mart-upsert")
    refresh.build_fact(wh)
    writers.upsert_mart(wh, mart_ops.mart_rows(wh.read("fct_weather_app_daily")), inputs.published_mart)
    return wh.read(MART_TABLE)


def reference_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every layer up to the mart, then count rows that refer to nothing in the layer before."""
    wh, inputs, _ = _through_staging(spark, tables_dir, "references")
    refresh.build_fact(wh)
    writers.upsert_mart(wh, mart_ops.mart_rows(wh.read("fct_weather_app_daily")), inputs.published_mart)
    return reference_ops.reference_checks({
        "locations": read_table(spark, tables_dir, "locations"), "hours": inputs.landed_hours,
        "payloads": inputs.payloads.dropDuplicates(["fetch_id"]), "stg_weather": wh.read("stg_weather"),
        "stg_apps": wh.read("stg_apps"), "facts": wh.read("fct_weather_app_daily"), "mart": wh.read(MART_TABLE)})


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate the mart refresh on the five checks; one row with the verdict."""
    wh, inputs, run_id = _through_staging(spark, tables_dir, "quality-gate")
    started = refresh._now()
    refresh.build_fact(wh)
    passed, failed, mart_rows = refresh.gate(wh, inputs.published_mart)
    wh.append("pipeline_log", refresh.audit_row(
        spark, run_id, "load", "success" if passed else "failed", 0,
        "" if passed else "failed checks: " + "; ".join(failed), started,
        refresh._now()), known_rows=1)
    return spark.createDataFrame([(passed, failed, mart_rows)],
                                 "passed boolean, failed_checks array<string>, mart_rows bigint")


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "refresh-all")
    refresh.refresh_all(spark, wh, refresh_inputs(spark, tables_dir))
    return wh.read(MART_TABLE) if not wh.is_empty(MART_TABLE) else read_table(spark, tables_dir,
                                                                              "published_insights")


def audit_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "audit")
    refresh.refresh_all(spark, wh, refresh_inputs(spark, tables_dir))
    return wh.read("pipeline_log")


def warehouse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a warehouse that holds the audit log so far, then answer six reports from its stored tables.

    If the checks hold the mart back, the published one is stored and
    reported. The run trend is that of the log before this refresh.
    """
    wh = new_warehouse(spark, "warehouse-reports")
    inputs = refresh_inputs(spark, tables_dir)
    wh.append("pipeline_log", read_table(spark, tables_dir, "run_log"))
    run_id = refresh.refresh_all(spark, wh, inputs)
    if wh.is_empty(MART_TABLE):
        wh.publish_version(MART_TABLE, inputs.published_mart)
    return stored.stored_book(wh, without_run=run_id)


def resume_after_stop(spark: SparkSession, tables_dir: str, stop_stage: str = "transform_weather",
                      stop_point: str = "after") -> DataFrame:
    """Recovery drill: stop a refresh mid-way, rerun it, then rerun once more.

    Returns the audit rows of the last run, which must all report zero rows.
    """
    wh = new_warehouse(spark, "resume")
    inputs = refresh_inputs(spark, tables_dir)

    def stop(stage, point):
        if stage == stop_stage and point == stop_point:
            raise refresh.StopRequested(f"stopped {point} {stage}")

    try:
        refresh.refresh_all(spark, wh, inputs, interrupt=stop)
    except refresh.StopRequested:
        pass
    refresh.refresh_all(spark, wh, inputs)
    last = refresh.refresh_all(spark, wh, inputs)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    return (wh.read("pipeline_log").filter(F.col("run_id") == last).orderBy(order)
            .select("stage", "status", "rows_processed"))
