"""stratus: daily weather x app-catalog reporting jobs on Spark.

Hourly weather payloads and an app-store catalog are landed, cleaned,
rolled up into classified city-days, crossed with per-category app
statistics into a fact table, gated by data-quality checks and
published as an insights mart with reports on top.  Every job is a
DataFrame plan; only the writers in :mod:`stratus.plans` have side
effects.
"""

from stratus.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
