"""The project's tables, read from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.sources.action_log import scan_action_log
from clicktrail.sources.tables import read_table


def actions(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered action table (user_actions)."""
    return read_table(spark, folder, "user_actions")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log as (line_id, file_name, line) rows."""
    return read_table(spark, folder, "log_lines")


def log_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log lines as action rows, with seq = line_id."""
    scanned = scan_action_log(log_lines(spark, folder))
    return scanned.withColumnRenamed("line_id", "seq")


def areas(spark: SparkSession, folder: str) -> DataFrame:
    """City to sales area (city_areas)."""
    return read_table(spark, folder, "city_areas")


def products(spark: SparkSession, folder: str) -> DataFrame:
    """The product listing (products)."""
    return read_table(spark, folder, "products")


def funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Page paths to measure (funnels)."""
    return read_table(spark, folder, "funnels")


def chart_table(spark: SparkSession, folder: str) -> DataFrame:
    """Regional box office rows for the bar chart (movie_area)."""
    return read_table(spark, folder, "movie_area")
