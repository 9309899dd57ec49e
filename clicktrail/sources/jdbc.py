"""Database tables over JDBC: whole-table reads, ranged parallel reads, appends.

Credentials never appear in code: ``connection_properties`` reads user and
password from Spark settings (``spark.clicktrail.jdbc.user`` and
``spark.clicktrail.jdbc.password``) when they are set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_KEY = "spark.clicktrail.jdbc.user"
PASSWORD_KEY = "spark.clicktrail.jdbc.password"
DRIVER_KEY = "spark.clicktrail.jdbc.driver"


def connection_properties(spark: SparkSession, **extra: str) -> dict[str, str]:
    """JDBC properties from the session's settings, plus ``extra``."""
    props: dict[str, str] = {}
    for key, prop in ((USER_KEY, "user"), (PASSWORD_KEY, "password"),
                      (DRIVER_KEY, "driver")):
        value = spark.conf.get(key, None)
        if value:
            props[prop] = value
    props.update(extra)
    return props


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              push_down_predicate: bool = True) -> DataFrame:
    """Load a whole table; optionally as ``num_partitions`` parallel range reads.

    With a partition column, Spark issues one query per stride between the
    bounds; the first and last ranges are open, so rows outside the bounds
    and NULL keys are still read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties if properties is not None
                 else connection_properties(spark)).items():
        reader = reader.option(k, v)
    if not push_down_predicate:
        reader = reader.option("pushDownPredicate", "false")
    if partition_column:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("ranged reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None,
               num_partitions: int | None = None) -> None:
    """Insert rows into a table; append by default, so reruns add rows again.

    ``num_partitions`` caps concurrent connections to the database.
    """
    props = properties if properties is not None else connection_properties(
        df.sparkSession)
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode=mode, properties=props)
