"""The hot products report in Spark SQL over named views.

Some teams keep their reports as SQL text. ``register_views`` names any
DataFrames (catalog tables, JDBC tables, Parquet folders) as temporary views,
and ``HOT_PRODUCTS_SPARK_SQL`` states the report over them; Catalyst plans it
exactly like the DataFrame version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clicktrail.functions.labels import DEFAULT_TIERS, OTHER_TIER
from clicktrail.plans import inputs

# The report in Spark SQL over the views that ``hot_products_by_sql`` names; {k} is
# the number of products kept per area and {tier} the CASE over area names.
# Actions are counted per city and product before they meet the other tables.
HOT_PRODUCTS_SPARK_SQL = """
WITH counted AS (
  SELECT city_id, click_product_id, count(*) AS n FROM clicktrail_actions
  WHERE city_id IS NOT NULL AND click_product_id IS NOT NULL
  GROUP BY city_id, click_product_id),
clicks AS (
  SELECT c.area_name, p.product_name, p.extend_info, sum(a.n) AS click_num
  FROM counted a
  JOIN clicktrail_areas c ON a.city_id = c.city_id
  JOIN clicktrail_products p ON a.click_product_id = p.product_id
  GROUP BY c.area_name, p.product_name, p.extend_info),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY click_num DESC,
           product_name ASC NULLS LAST, extend_info ASC NULLS LAST) AS product_rank
  FROM clicks)
SELECT {tier} AS area_level,
       area_name, product_name, click_num,
       CASE WHEN coalesce(trim(extend_info) RLIKE '^\\\\+?0*1(\\\\.0*)?\\\\z', false)
            THEN '自营' ELSE '第三方' END AS seller_type,
       product_rank
FROM ranked WHERE product_rank <= {k}
ORDER BY area_level, area_name DESC NULLS LAST, click_num DESC, product_name NULLS LAST,
         seller_type
"""


def register_views(spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
    """Name each DataFrame as a temporary view of this session."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def _tier_case() -> str:
    cases = " ".join(f"WHEN '{area}' THEN '{tier}'" for area, tier in DEFAULT_TIERS.items())
    return f"CASE area_name {cases} ELSE '{OTHER_TIER}' END"


def hot_products_by_sql(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The hot products report run as Spark SQL over views of the folder's tables."""
    register_views(spark, {"clicktrail_actions": inputs.actions(spark, folder),
                           "clicktrail_areas": inputs.areas(spark, folder),
                           "clicktrail_products": inputs.products(spark, folder)})
    return spark.sql(HOT_PRODUCTS_SPARK_SQL.format(k=int(k), tier=_tier_case()))
