"""Rounding and scalar helpers shared by the jobs.

Two rounding rules occur: the daily roll-up and the install index round
halves to even, every report rounds halves away from zero.  Both are
applied to the decimal form of the double, so a value whose binary form
sits next to a midpoint rounds as its printed form suggests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def round_half_even(c: Column, scale: int) -> Column:
    return F.bround(c, scale)


def round_half_up(c: Column, scale: int) -> Column:
    """Round halves away from zero (SQL ``ROUND``)."""
    return F.round(c, scale)


def decimal_mean(c: Column) -> Column:
    """Mean of values that are short decimals (measurements, rounded figures), as a double.

    The values are summed as decimals, so the result does not depend on
    summation order or partitioning. A group with a value or a sum beyond
    the decimal range (|x| >= 1e28, infinite, NaN) is averaged as doubles.
    """
    return _exact_if_decimal(c, F.try_avg, F.avg)


def decimal_sum(c: Column) -> Column:
    """Total of short decimals, summed like :func:`decimal_mean`; null when every input is null."""
    return _exact_if_decimal(c, F.try_sum, F.sum)


def _exact_if_decimal(c: Column, exact, plain) -> Column:
    value = c.cast("double")
    as_decimal = c.try_cast("decimal(38,10)")
    return F.when(F.count(as_decimal) == F.count(c), F.coalesce(exact(as_decimal).cast("double"), plain(value))).otherwise(
        plain(value))


def rounded_mean(c: Column, scale: int) -> Column:
    """Mean of short decimals rounded to ``scale`` places, halves away from zero."""
    return F.round(decimal_mean(c), scale).cast("double")


def one_or(c: Column) -> Column:
    """A baseline that falls back to 1.0 when it is null or zero."""
    return F.coalesce(F.when(c != 0, c), F.lit(1.0)).cast("double")


def fixed_one_decimal(c: Column) -> Column:
    """Text of ``c`` with exactly one decimal, halves away from zero, no grouping."""
    return F.format_string("%.1f", F.round(c, 1))


def shortest_decimal_text(c: Column) -> Column:
    """Shortest text that reads back as ``c``, with at least one decimal digit.

    Spark casts doubles to their shortest round-trip form; scientific
    notation is expanded so ``60.0`` and ``-5.3`` print as written.
    """
    as_text = c.cast("string")
    plain = F.when(
        as_text.rlike("[eE]"),
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1"),
    ).otherwise(as_text)
    return F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).when(
        plain.contains("."), plain
    ).otherwise(F.concat(plain, F.lit(".0")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    return F.floor(micros_of_day / F.lit(3_600_000_000)).cast("int")


_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_timestamp(value) -> Column:
    """A timestamp literal taken as UTC, whatever the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def next_daily_run(ts: Column, run_hour_utc: int = 6) -> Column:
    """The first daily run time (at ``run_hour_utc`` UTC) at or after ``ts``."""
    return next_run(ts, F.timestamp_micros(F.lit(run_hour_utc * _HOUR_MICROS)))


def next_run(ts: Column, run: Column) -> Column:
    """The first time at or after ``ts`` that is a whole number of days from ``run``."""
    days = F.ceil((F.unix_micros(ts) - F.unix_micros(run)) / F.lit(_DAY_MICROS))
    return F.timestamp_micros(F.unix_micros(run) + days * F.lit(_DAY_MICROS))
