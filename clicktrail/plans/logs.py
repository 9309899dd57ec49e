"""Reports over the raw tab-separated log and its validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.config import scratch_path
from clicktrail.sources import action_log
from clicktrail.plans import inputs


def action_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log lines as typed rows with line_id and file_name."""
    return action_log.scan_action_log(inputs.log_lines(spark, folder))


def action_log_rejects(spark: SparkSession, folder: str,
                       quarantine: str | None = None) -> DataFrame:
    """Rejected log lines with the first reason each failed, stored in a quarantine.

    The rows are appended as Parquet to ``quarantine`` (a fresh folder under
    the checkpoint root when not given) and read back from there.
    """
    target = quarantine or scratch_path(spark, "quarantine")
    action_log.write_quarantine(action_log.reject_lines(inputs.log_lines(spark, folder)), target)
    return spark.read.parquet(target)


def bad_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per log file and outcome."""
    return action_log.bad_line_summary(inputs.log_lines(spark, folder))
