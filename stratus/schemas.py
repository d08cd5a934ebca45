"""Typed schemas of the seven layer tables and of the quarantine tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_DATE, _TS, _B = T.DateType(), T.TimestampType(), T.BooleanType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_WEATHER = _struct(
    ("city", _S), ("latitude", _D), ("longitude", _D), ("date", _DATE), ("hour", _I),
    ("temperature_c", _D), ("precipitation_mm", _D), ("windspeed_kmh", _D),
    ("cloudcover_pct", _D), ("weathercode", _I), ("ingested_at", _TS),
)

RAW_APPS = _struct(
    ("app", _S), ("seq", _L), ("category", _S), ("rating", _D), ("reviews", _L), ("installs", _L),
    ("type", _S), ("price", _D), ("content_rating", _S), ("genres", _S), ("ingested_at", _TS),
)

STG_WEATHER = _struct(
    ("city", _S), ("date", _DATE), ("avg_temp_c", _D), ("total_precip_mm", _D),
    ("avg_windspeed", _D), ("avg_cloudcover", _D), ("dominant_code", _I),
    ("weather_label", _S), ("is_rainy", _I), ("is_sunny", _I), ("transformed_at", _TS),
)

STG_APPS = _struct(
    ("app", _S), ("category", _S), ("rating", _D), ("reviews", _L), ("installs", _L),
    ("is_free", _I), ("price", _D), ("transformed_at", _TS),
)

FACT = _struct(
    ("city", _S), ("date", _DATE), ("category", _S), ("weather_label", _S), ("avg_temp_c", _D),
    ("total_precip_mm", _D), ("category_avg_rating", _D), ("category_total_installs", _L),
    ("category_app_count", _L), ("install_index", _D), ("created_at", _TS),
)

MART = _struct(
    ("weather_label", _S), ("category", _S), ("avg_rating", _D), ("avg_install_index", _D),
    ("record_count", _L), ("pct_vs_baseline", _D), ("insight_label", _S), ("refreshed_at", _TS),
)

AUDIT = _struct(
    ("run_id", _S), ("stage", _S), ("status", _S), ("rows_processed", _L), ("message", _S),
    ("started_at", _TS), ("completed_at", _TS),
)

PAYLOAD_REJECTS = _struct(
    ("fetch_id", _L), ("location", _S), ("requested_at", _TS), ("reason", _S), ("body", _S),
    ("quarantined_at", _TS),
)

CATALOG_REJECTS = _struct(
    ("seq", _L), ("app", _S), ("reason", _S), ("quarantined_at", _TS),
)

CHECK_RESULT = _struct(("check_order", _I), ("check_name", _S), ("passed", _B), ("detail", _S))

# Layer tables by name, with the key each writer upholds and the column
# the table is partitioned by (None: unpartitioned).
LAYER_TABLES = {
    "raw_weather": (RAW_WEATHER, ("city", "date", "hour"), "date"),
    "raw_apps": (RAW_APPS, ("app",), None),
    "stg_weather": (STG_WEATHER, ("city", "date"), "date"),
    "stg_apps": (STG_APPS, ("app",), None),
    "fct_weather_app_daily": (FACT, ("city", "date", "category"), "date"),
    "mart_weather_app_insights": (MART, ("weather_label", "category"), None),
    "pipeline_log": (AUDIT, (), None),
}

QUARANTINE_TABLES = {
    "payload_rejects": PAYLOAD_REJECTS,
    "catalog_rejects": CATALOG_REJECTS,
}
