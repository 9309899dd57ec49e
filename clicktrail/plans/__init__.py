"""End-to-end jobs. Each ``f(spark, folder)`` reads the project's Parquet
tables below ``folder`` and returns its report as a lazy DataFrame."""
