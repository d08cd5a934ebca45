"""Weather payloads: parse, validate, type and flatten the hourly arrays.

A payload is the JSON body of one forecast response: an ``hourly``
object of parallel arrays, where element i of every variable belongs
to ``hourly.time[i]``.  Bodies are parsed once into Spark's VARIANT
type, which keeps each element's JSON type, so a JSON number, numeric
text, a boolean and a null stay distinguishable without a Python UDF.

Flattening builds, per payload, one array of small per-position structs
and explodes only that, so the parsed body is never copied onto every
output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stratus.config import HOURLY_VARIABLES
from stratus.functions.text import DECIMAL_PATTERN, strip
from stratus.functions.numeric import utc_date

VARIABLES = tuple(v for v, _ in HOURLY_VARIABLES)
COLUMN_OF = dict(HOURLY_VARIABLES)
MEASURES = tuple(v for v in VARIABLES if v != "weathercode")

# YYYY-MM-DDTHH:MM with optional :SS.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

REJECT_REASONS = ("http_error", "bad_json", "no_rows", "bad_timestamp", "short_array")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; repeated rows of a fetch are identical copies.

    Bodies are shuffled once, by ``fetch_id``, which also brings copies
    together.  The partition count is explicit, so adaptive execution
    keeps it: parsing is CPU-heavy per byte, so a few MB of bodies must
    still use every core instead of being merged into one task.
    """
    n = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return payloads.repartition(n, "fetch_id").dropDuplicates(["fetch_id"])


def element_text(e: Column) -> Column:
    """The element as text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string"))


def element_number(e: Column) -> Column:
    """The element as a double: a JSON number, or text holding a decimal number.

    The element's text form is checked against the decimal pattern: JSON
    numbers always pass, booleans, objects, arrays and other text fail.
    """
    text = strip(F.try_variant_get(e, "$", "string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def integer_part(value: Column) -> Column:
    """Integer part (towards zero) of a double; null when out of the int range."""
    return value.try_cast("int")


def _part(text: Column, start: int, length: int) -> Column:
    # try_cast: Spark may evaluate a field before the pattern check that guards it.
    return F.substring(text, start, length).try_cast("int")


def time_is_valid(text: Column) -> Column:
    """True when ``text`` is a real UTC date and hour written YYYY-MM-DDTHH:MM[:SS].

    The pattern fixes every field's position, so the fields are read with
    substrings; a real calendar date and time is left to
    ``try_make_timestamp_ntz``.
    """
    sec = F.when(F.length(text) == 19, _part(text, 18, 2)).otherwise(F.lit(0))
    real = F.try_make_timestamp_ntz(_part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
                                    _part(text, 12, 2), _part(text, 15, 2), sec).isNotNull()
    return F.coalesce(text.rlike(TIME_PATTERN) & (_part(text, 1, 4) >= 1) & (sec < 60) & real, F.lit(False))


def time_date(text: Column) -> Column:
    return F.when(time_is_valid(text), valid_time_date(text))


def time_hour(text: Column) -> Column:
    return F.when(time_is_valid(text), _part(text, 12, 2))


def valid_time_date(text: Column) -> Column:
    """Date of a time text already known to be valid."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def valid_time_hour(text: Column) -> Column:
    return _part(text, 12, 2)


def parsed(payloads: DataFrame, keep_body: bool = False) -> DataFrame:
    """Distinct payloads with the body parsed and the hourly arrays pulled out.

    Adds ``is_object`` (body is a JSON object), ``has_hourly``, ``time``
    (``array<variant>`` or null), ``n`` and one ``array<variant>`` column
    per variable.  The body text itself is dropped unless ``keep_body``.
    """
    v = F.try_parse_json(F.col("body"))
    top = F.try_variant_get(v, "$", "struct<hourly:variant>")
    hourly = F.try_variant_get(v, "$.hourly", "map<string,variant>")
    df = distinct_payloads(payloads).select(
        "fetch_id", "location", "latitude", "longitude", "requested_at", "received_at", "status_code",
        *(["body"] if keep_body else []),
        top.isNotNull().alias("is_object"),
        hourly.isNotNull().alias("has_hourly"),
        F.try_variant_get(v, "$.hourly.time", "array<variant>").alias("time"),
        *[F.try_variant_get(v, f"$.hourly.{var}", "array<variant>").alias(f"a_{var}") for var in VARIABLES],
    )
    return df.withColumn("n", F.coalesce(F.size("time"), F.lit(0)))


def with_reason(p: DataFrame) -> DataFrame:
    """Add ``reason``: the first reason that keeps a payload from landing, or null."""
    times_ok = F.forall("time", lambda e: time_is_valid(F.try_variant_get(e, "$", "string")))
    short = None
    for var in VARIABLES:
        arr = F.col(f"a_{var}")
        bad = arr.isNull() | (F.size(arr) < F.col("n"))
        short = bad if short is None else short | bad
    reason = (F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("http_error"))
              .when(~F.col("is_object"), F.lit("bad_json"))
              .when(~F.col("has_hourly") | F.col("time").isNull() | (F.col("n") == 0), F.lit("no_rows"))
              .when(~times_ok, F.lit("bad_timestamp"))
              .when((F.col("n") >= 2) & short, F.lit("short_array")))
    return p.withColumn("reason", reason)


def rejects(payloads: DataFrame) -> DataFrame:
    """Every payload that cannot be landed, with its first failing reason."""
    return (with_reason(parsed(payloads)).filter(F.col("reason").isNotNull())
            .select("fetch_id", "location", "requested_at", "reason"))


def rejects_with_body(payloads: DataFrame) -> DataFrame:
    """Rejected payloads with their raw body, as the quarantine keeps them."""
    return (with_reason(parsed(payloads, keep_body=True)).filter(F.col("reason").isNotNull())
            .select("fetch_id", "location", "requested_at", "reason", "body"))


def flatten(payloads: DataFrame) -> DataFrame:
    """One typed row per usable payload and position of ``hourly.time``."""
    return flatten_checked(with_reason(parsed(payloads)))


def flatten_checked(checked: DataFrame) -> DataFrame:
    """Flatten payloads that already carry their ``reason`` (see :func:`with_reason`)."""
    p = checked.filter(F.col("reason").isNull())
    # Missing arrays (allowed for a single timestamp) become empty, so the zip pads them with nulls;
    # positions past the end of ``time`` are dropped.
    arrays = p.select("fetch_id", F.col("location").alias("city"), "latitude", "longitude", "requested_at",
                      "received_at", "n", "time",
                      *[F.coalesce(F.col(f"a_{var}"), F.array().cast("array<variant>")).alias(var)
                        for var in VARIABLES])
    exploded = (arrays.select("fetch_id", "city", "latitude", "longitude", "requested_at", "received_at", "n",
                              F.posexplode(F.arrays_zip("time", *VARIABLES)).alias("pos", "z"))
                .filter(F.col("pos") < F.col("n")))
    t = F.try_variant_get(F.col("z.time"), "$", "string")
    return exploded.select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "city", "latitude", "longitude",
        valid_time_date(t).alias("date"), valid_time_hour(t).alias("hour"),
        *[element_number(F.col(f"z.{var}")).alias(COLUMN_OF[var]) for var in MEASURES],
        integer_part(element_number(F.col("z.weathercode"))).alias("weathercode"),
        "requested_at", "received_at",
    )


FLATTEN_COLUMNS = ("fetch_id", "pos", "city", "latitude", "longitude", "date", "hour", "temperature_c",
                   "precipitation_mm", "windspeed_kmh", "cloudcover_pct", "weathercode")


def coerce(payloads: DataFrame) -> DataFrame:
    """Every element of the five variable arrays of parseable payloads, typed."""
    p = parsed(payloads).filter(F.col("is_object") & F.col("has_hourly"))

    def tagged(var):
        return F.transform(F.coalesce(F.col(f"a_{var}"), F.array().cast("array<variant>")),
                           lambda e, i: F.struct(F.lit(var).alias("variable"), i.alias("pos"), e.alias("e")))

    parts = [tagged(var) for var in VARIABLES]
    exploded = p.select("fetch_id", F.inline(F.concat(*parts)))
    value = element_number(F.col("e"))
    return exploded.select(
        "fetch_id", "variable", F.col("pos").cast("int").alias("pos"), value.alias("value"),
        F.when(F.col("variable") == "weathercode", integer_part(value)).alias("code"))


def time_split(payloads: DataFrame) -> DataFrame:
    """Each ``hourly.time`` element split into a UTC date and hour, with validity."""
    p = parsed(payloads).filter(F.col("is_object") & F.col("time").isNotNull())
    exploded = p.select("fetch_id", F.posexplode("time").alias("pos", "e"))
    text = element_text(F.col("e"))
    return exploded.select("fetch_id", F.col("pos").cast("int").alias("pos"), text.alias("time_text"),
                           time_date(text).alias("date"), time_hour(text).alias("hour"),
                           time_is_valid(text).alias("valid"))


def reject_trend(payloads: DataFrame) -> DataFrame:
    """Rejected payloads per UTC request day and reason, with the places affected."""
    return (rejects(payloads)
            .groupBy(utc_date(F.col("requested_at")).alias("request_date"), "reason")
            .agg(F.count(F.lit(1)).alias("payloads"), F.count_distinct("location").alias("locations")))
