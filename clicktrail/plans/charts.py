"""The box-office chart: label and value rows to chart JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.series import chart_payload, chart_series, label_value_rows
from clicktrail.plans import inputs


def label_values(spark: SparkSession, folder: str) -> DataFrame:
    """The chart table's label and value columns as text, with the id order."""
    return label_value_rows(inputs.chart_table(spark, folder))


def box_office_series(spark: SparkSession, folder: str) -> DataFrame:
    """The chart table as aligned label and value arrays."""
    return chart_series(label_values(spark, folder))


def box_office_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The chart series with its compact JSON payload."""
    return chart_payload(box_office_series(spark, folder))
