"""Validation and profile reports of the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import quality
from clicktrail.plans import inputs


def action_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per log date and raw action type."""
    return quality.action_type_counts(inputs.actions(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date: rows, late rows, rows without time, largest lag."""
    return quality.late_arrivals(inputs.actions(spark, folder))


def redelivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date: rows, distinct input positions, extra copies."""
    return quality.redelivered_rows(inputs.actions(spark, folder))


def top_search_keywords(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most searched keywords after folding case, spacing and Unicode form."""
    return quality.top_search_keywords(inputs.actions(spark, folder), k)


def traffic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with far more or fewer actions of a type than usual."""
    return quality.traffic_alerts(inputs.actions(spark, folder))


def lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Cities and products whose clicks the hot products report loses or multiplies."""
    return quality.lookup_gaps(inputs.actions(spark, folder), inputs.areas(spark, folder), inputs.products(spark, folder))
