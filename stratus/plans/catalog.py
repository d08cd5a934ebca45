"""Catalog jobs over the input tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import apps
from stratus.sources.tables import read_table


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_rows")


def raw_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw app table as a first seed from the whole catalog writes it."""
    return apps.raw_app_rows(catalog_lines(spark, tables_dir))


def staged_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged app table as a first staging run writes it."""
    return apps.staged_app_rows(raw_apps(spark, tables_dir))


def apps_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.csv_scan(catalog_lines(spark, tables_dir))


def apps_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.normalize(catalog_lines(spark, tables_dir))


def apps_parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.parse_counts(catalog_lines(spark, tables_dir))


def apps_parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.parse_prices(catalog_lines(spark, tables_dir))


def apps_parse_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.parse_ratings(catalog_lines(spark, tables_dir))


def apps_dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.dedup_first(catalog_lines(spark, tables_dir))


def apps_dedup_max_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.catalog_max_installs(catalog_lines(spark, tables_dir))


def apps_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.clean(raw_apps(spark, tables_dir))


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.catalog_rejects(catalog_lines(spark, tables_dir))


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.category_variants(catalog_lines(spark, tables_dir))


def catalog_duplicate_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.duplicate_apps(catalog_lines(spark, tables_dir))


def top_apps_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.top_apps_per_category(staged_apps(spark, tables_dir))


def approx_distinct_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.approx_distinct_apps(catalog_lines(spark, tables_dir))


def approx_install_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.approx_install_quantiles(staged_apps(spark, tables_dir))


def category_price_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.category_price_mix(staged_apps(spark, tables_dir))


def index_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps.index_drivers(staged_apps(spark, tables_dir))
