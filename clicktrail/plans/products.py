"""Product click reports over the action table and its two dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.labels import DEFAULT_TIERS, area_level, seller_type
from clicktrail.operators import products as ops
from clicktrail.operators.series import chart_series
from clicktrail.plans import inputs


def area_tiers(spark: SparkSession, folder: str,
               tiers: Mapping[str, str] = DEFAULT_TIERS) -> DataFrame:
    """Every distinct area name (NULL once) with its tier letter."""
    names = inputs.areas(spark, folder).select("area_name").distinct()
    return names.select("area_name", area_level("area_name", tiers).alias("area_level"))


def seller_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every product listing with its seller type label."""
    return inputs.products(spark, folder).select(
        "product_id", "product_name", "extend_info",
        seller_type("extend_info").alias("seller_type"))


def clicks_with_area(spark: SparkSession, folder: str) -> DataFrame:
    """Every action paired with the area rows of its city."""
    return ops.clicks_with_area(inputs.actions(spark, folder), inputs.areas(spark, folder))


def clicks_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Area-tagged actions paired with the listings of the clicked product."""
    return ops.clicks_with_product(inputs.actions(spark, folder),
                                   inputs.areas(spark, folder),
                                   inputs.products(spark, folder))


def area_product_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts per area, product name and raw seller flag."""
    return ops.area_product_clicks(inputs.actions(spark, folder),
                                   inputs.areas(spark, folder),
                                   inputs.products(spark, folder))


def product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every area/product group numbered by clicks within its area."""
    return ops.product_rank(area_product_clicks(spark, folder))


def top_products_per_area(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best area/product groups of every area (k = 10 here)."""
    return ops.top_products(area_product_clicks(spark, folder), k)


def hot_products(spark: SparkSession, folder: str, k: int = 3,
                 tiers: Mapping[str, str] = DEFAULT_TIERS) -> DataFrame:
    """The hot products report from the Parquet action table."""
    return ops.hot_products(inputs.actions(spark, folder), inputs.areas(spark, folder),
                            inputs.products(spark, folder), k, tiers)


def hot_products_from_log(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The hot products report over the accepted lines of the raw text log."""
    return ops.hot_products(inputs.log_actions(spark, folder), inputs.areas(spark, folder),
                            inputs.products(spark, folder), k)


def hot_products_per_date(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The hot products report for each log date on its own."""
    return ops.hot_products_per_date(inputs.actions(spark, folder),
                                     inputs.areas(spark, folder),
                                     inputs.products(spark, folder), k)


def hot_products_chart(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per area: its tier, hot product names and their clicks as text, in rank order."""
    report = hot_products(spark, folder, k)
    series = chart_series(report.withColumn("_clicks", F.col("click_num").cast("string")),
                          label="product_name", value="_clicks",
                          order_by=("product_rank",), group_by=("area_level", "area_name"))
    return series.select("area_level", "area_name", "data1", "data2")


def area_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Product clicks per area with its tier."""
    return ops.area_clicks(inputs.actions(spark, folder), inputs.areas(spark, folder),
                           inputs.products(spark, folder))


def seller_type_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per area and seller type, with the share of the area."""
    return ops.seller_type_clicks(inputs.actions(spark, folder),
                                  inputs.areas(spark, folder),
                                  inputs.products(spark, folder))


def tier_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct areas per area tier."""
    return ops.tier_clicks(inputs.actions(spark, folder), inputs.areas(spark, folder),
                           inputs.products(spark, folder))


def product_name_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per product name and raw flag over all cities."""
    return ops.product_name_clicks(inputs.actions(spark, folder),
                                   inputs.products(spark, folder))


def product_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, orders and payments per product id."""
    return ops.product_action_counts(inputs.actions(spark, folder))


def synthetic_hot_products(spark: SparkSession, folder: str, actions_per_session: int = 200,
                           seed: int = 42) -> DataFrame:
    """The hot products report over a generated action table.

    The generator draws products and cities over the id ranges of the given
    product and area tables and makes one session per product listing, so
    the generated table grows with the dimensions.
    """
    from clicktrail.sources.synthetic import synthetic_actions

    area_rows, product_rows = inputs.areas(spark, folder), inputs.products(spark, folder)
    max_city = area_rows.agg(F.max("city_id")).first()[0] or 1
    n_products, max_product = product_rows.agg(F.count(F.lit(1)), F.max("product_id")).first()
    generated = synthetic_actions(spark, sessions=max(int(n_products), 1),
                                  actions=actions_per_session, seed=seed,
                                  products=int(max_product or 1), cities=int(max_city))
    return ops.hot_products(generated, area_rows, product_rows)


def approx_users_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users clicking listed products per area."""
    from clicktrail.operators.sketches import approx_users_per_area as estimate
    return estimate(inputs.actions(spark, folder), inputs.areas(spark, folder),
                    inputs.products(spark, folder))
