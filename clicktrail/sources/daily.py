"""A stored table that is loaded by log day.

Every load writes to a folder of its own; when all its rows are there, one small
file lists the log days that it holds. Readers take each log day from the latest
finished load of it. So a day can be loaded again, in any order and after a
stopped attempt, and nothing is deleted or rewritten. The rows may be partitioned
by another date, such as the day an action happened: late rows then lie beside
those that earlier loads wrote there.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOAD = "load_id"


def store_log_days(rows: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``rows`` below ``root`` as all there is of the log days in their ``date``.

    Every task writes a file for each value of ``partition_by`` among its rows, so
    rows should come dealt out by these columns.
    """
    spark, load = rows.sparkSession, f"load-{uuid.uuid4().hex}"
    path = f"{root}/rows/{_LOAD}={load}"
    rows.write.partitionBy(*partition_by).parquet(path)
    days = spark.read.schema(rows.schema).parquet(path).select("date").distinct()
    (days.select("date", F.lit(load).alias(_LOAD), F.lit(time.time_ns()).alias("loaded_at"))
     .coalesce(1).write.mode("append").parquet(f"{root}/loads"))


def stored_log_days(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows below ``root``, each log day from its latest finished load.

    ``schema`` holds all stored columns, also those that partition them.
    """
    latest = (spark.read.schema(f"date date, {_LOAD} string, loaded_at bigint").parquet(f"{root}/loads")
              .groupBy("date").agg(F.max_by(_LOAD, "loaded_at").alias(_LOAD)))
    rows = spark.read.schema(f"{schema}, {_LOAD} string").parquet(f"{root}/rows")
    return rows.join(latest, ["date", _LOAD], "left_semi").drop(_LOAD)
