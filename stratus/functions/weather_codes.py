"""WMO weather-code classification as a single ``CASE`` expression."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# WMO weather-code ranges (inclusive) and the label each range gets.
# Codes outside every range, and null codes, are "Unknown".
WMO_CODE_LABELS = (
    (0, 0, "Sunny"),
    (1, 3, "Partly Cloudy"),
    (45, 49, "Foggy"),
    (51, 67, "Rainy"),
    (71, 77, "Snowy"),
    (80, 82, "Rainy"),
    (85, 86, "Snowy"),
    (95, 99, "Stormy"),
)

# Every label a classified day can carry, in alphabetical order.
WEATHER_LABELS = (
    "Cloudy", "Foggy", "Partly Cloudy", "Rainy", "Snowy", "Stormy", "Sunny", "Unknown",
)

# Labels that count as a wet (rainy) day and as a sunny day.
WET_LABELS = ("Rainy", "Stormy")
SUNNY_LABELS = ("Sunny",)


def code_label(code: Column) -> Column:
    """First label of a day from its dominant code alone."""
    expr = None
    for low, high, label in WMO_CODE_LABELS:
        cond = code.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Unknown"))


def classify(code: Column, precip_mm: Column, rain_threshold_mm: float = 2.0) -> Column:
    """Final label: an Unknown or Partly Cloudy day falls back on precipitation.

    Only when the day's (unrounded) precipitation total is known: above
    the threshold is Rainy, exactly zero is Sunny, anything else Cloudy.
    """
    first = code_label(code)
    fallback = (
        F.when(precip_mm > rain_threshold_mm, F.lit("Rainy"))
        .when(precip_mm == 0, F.lit("Sunny"))
        .otherwise(F.lit("Cloudy"))
    )
    return F.when(first.isin("Unknown", "Partly Cloudy") & precip_mm.isNotNull(), fallback).otherwise(first)


def is_rainy(label: Column) -> Column:
    return F.when(label.isin(*WET_LABELS), 1).otherwise(0)


def is_sunny(label: Column) -> Column:
    return F.when(label.isin(*SUNNY_LABELS), 1).otherwise(0)
