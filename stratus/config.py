"""Tunable settings of the jobs, with the defaults the daily run uses."""

from __future__ import annotations

from dataclasses import dataclass, field


# The five hourly variables requested from the forecast endpoint, in
# request order, and the landed column each one becomes.
HOURLY_VARIABLES = (
    ("temperature_2m", "temperature_c"),
    ("precipitation", "precipitation_mm"),
    ("windspeed_10m", "windspeed_kmh"),
    ("cloudcover", "cloudcover_pct"),
    ("weathercode", "weathercode"),
)

# Audit stages of one refresh, in the order they run.
STAGES = ("ingest_weather", "ingest_apps", "transform_weather", "transform_apps", "load")


@dataclass(frozen=True)
class Settings:
    """Thresholds and knobs shared by the jobs.

    The defaults are those of the daily weather x catalog run.
    """

    # Data-quality gate.
    max_null_rate_pct: float = 10.0
    min_expected_rows: int = 5
    # Plausibility bounds for landed weather.
    temp_range_min_c: float = -60.0
    temp_range_max_c: float = 60.0
    precip_max_mm: float = 500.0
    # Daily precipitation above this many millimetres makes an ambiguous day rainy.
    rain_threshold_mm: float = 2.0
    # Insight band around the baseline and minimum rows per mart group.
    insight_upper: float = 1.1
    insight_lower: float = 0.9
    min_group_rows: int = 3
    # Fetch window: UTC today minus this many days through today.
    lookback_days: int = 7
    fetch_timeout_s: float = 15.0
    # Daily run time (UTC) used to replay and date late arrivals.
    daily_run_hour_utc: int = 6
    # Largest number of rows a side may have to be broadcast in a join.
    broadcast_row_limit: int = 200_000
    forecast_endpoint: str = "https://api.open-meteo.com/v1/forecast"
    hourly_variables: tuple = field(default=tuple(v for v, _ in HOURLY_VARIABLES))


DEFAULT_SETTINGS = Settings()
