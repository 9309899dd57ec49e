"""Hot products: clicks per sales area and product, ranked and labelled.

The counting rule is that of a plain inner join: every action row pairs with
every area row of its city and every product row of its clicked product id,
so duplicate dimension rows multiply counts and NULL or unknown ids drop out.
There is no action-type filter; non-click rows simply have no product id.

For the report itself the action table is first reduced to one row per
(city_id, click_product_id) with its row count. The joins then touch at most
cities x products rows instead of every action, and hot product ids no longer
skew the join; multiplying through the joins keeps the pair count exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import checkpointed
from clicktrail.functions.labels import DEFAULT_TIERS, area_level, seller_type
from clicktrail.functions.numbers import parse_bigint
from clicktrail.operators.ordered import ordered_row_number

REPORT_COLUMNS = ["area_level", "area_name", "product_name", "click_num",
                  "seller_type", "product_rank"]


def clicks_with_area(actions: DataFrame, areas: DataFrame) -> DataFrame:
    """Every action paired with every area row of its city (inner join)."""
    return (actions.select("seq", "city_id", "click_product_id")
            .join(areas.select("city_id", "area_name"), "city_id")
            .select("seq", "city_id", "click_product_id", "area_name"))


def clicks_with_product(actions: DataFrame, areas: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Area-tagged actions paired with every listing of the clicked product."""
    tagged = clicks_with_area(actions, areas)
    listing = products.select("product_id", "product_name", "extend_info")
    return (tagged.join(listing, tagged["click_product_id"] == listing["product_id"])
            .select("seq", "area_name", "product_id", "product_name", "extend_info"))


def city_product_clicks(actions: DataFrame) -> DataFrame:
    """Action rows per (city_id, click_product_id), both set: the pre-aggregate."""
    return (actions.where(F.col("city_id").isNotNull()
                          & F.col("click_product_id").isNotNull())
            .groupBy("city_id", "click_product_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def _paired(actions: DataFrame, areas: DataFrame, products: DataFrame,
            keys: list[str]) -> DataFrame:
    """Pre-aggregated clicks joined to both dimensions, summed per keys."""
    return clicks_from_counts(city_product_clicks(actions), areas, products, keys)


def clicks_from_counts(counts: DataFrame, areas: DataFrame, products: DataFrame,
                       keys: list[str]) -> DataFrame:
    """(city_id, click_product_id, rows) counts joined to both dimensions and
    summed per ``keys`` as click_num."""
    listing = products.select("product_id", "product_name", "extend_info")
    joined = (counts.join(areas.select("city_id", "area_name"), "city_id")
              .join(listing, F.col("click_product_id") == F.col("product_id")))
    return joined.groupBy(*keys).agg(F.sum("rows").cast("long").alias("click_num"))


def area_product_clicks(actions: DataFrame, areas: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Pair counts per (area_name, product_name, extend_info); NULL is a value."""
    return _paired(actions, areas, products,
                   ["area_name", "product_name", "extend_info"])


def _rank_order():
    return [F.col("click_num").desc(), F.col("product_name").asc_nulls_last(),
            F.col("extend_info").asc_nulls_last()]


def product_rank(clicks: DataFrame, partition: tuple[str, ...] = ("area_name",)) -> DataFrame:
    """Number every group within its area: clicks desc, name, raw flag, NULLs last.

    Ranks are unique (1, 2, 3, ... without ties). An area is ranked in parts of
    equal clicks and first letters, so no task sorts a whole dominant area. The
    counts are stored, as sizing the parts reads them too.
    """
    clicks = checkpointed(clicks)
    parts = {"_clicks": (F.col("click_num"), F.col("_clicks").desc()),
             "_letters": (F.substring("product_name", 1, 2), F.col("_letters").asc_nulls_last())}
    return ordered_row_number(clicks, list(partition), _rank_order(), parts, name="product_rank")


def top_products(clicks: DataFrame, k: int = 3,
                 partition: tuple[str, ...] = ("area_name",)) -> DataFrame:
    """The k best groups of every area by the product_rank order.

    A row_number filter: Spark inserts a partial per-partition limit before
    the shuffle, so each task sends at most k rows per area however skewed.
    """
    w = Window.partitionBy(*partition).orderBy(*_rank_order())
    return (clicks.withColumn("product_rank", F.row_number().over(w))
            .where(F.col("product_rank") <= k))


def label_report(top: DataFrame, tiers: Mapping[str, str] = DEFAULT_TIERS,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach tier and seller type to ranked rows and order the report.

    Labels come after ranking, so flags 0 and 2 stay separate rows that both
    read third party.
    """
    out = top.select(*extra,
                     area_level("area_name", tiers).alias("area_level"),
                     "area_name", "product_name", "click_num",
                     seller_type("extend_info").alias("seller_type"),
                     "product_rank")
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in extra],
                       F.col("area_level").asc_nulls_last(),
                       F.col("area_name").desc_nulls_last(),
                       F.col("click_num").desc(),
                       F.col("product_name").asc_nulls_last(),
                       F.col("seller_type").asc_nulls_last())


def hot_products(actions: DataFrame, areas: DataFrame, products: DataFrame,
                 k: int = 3, tiers: Mapping[str, str] = DEFAULT_TIERS) -> DataFrame:
    """The k most-clicked products of every area with tier and seller type."""
    clicks = area_product_clicks(actions, areas, products)
    return label_report(top_products(clicks, k), tiers)


def hot_products_per_date(actions: DataFrame, areas: DataFrame, products: DataFrame,
                          k: int = 3,
                          tiers: Mapping[str, str] = DEFAULT_TIERS) -> DataFrame:
    """The hot products report for each log date on its own rows."""
    counts = (actions.where(F.col("city_id").isNotNull()
                            & F.col("click_product_id").isNotNull())
              .groupBy("date", "city_id", "click_product_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    listing = products.select("product_id", "product_name", "extend_info")
    clicks = (counts.join(areas.select("city_id", "area_name"), "city_id")
              .join(listing, F.col("click_product_id") == F.col("product_id"))
              .groupBy("date", "area_name", "product_name", "extend_info")
              .agg(F.sum("rows").cast("long").alias("click_num")))
    top = top_products(clicks, k, partition=("date", "area_name"))
    return label_report(top, tiers, extra=("date",))


def area_clicks(actions: DataFrame, areas: DataFrame, products: DataFrame,
                tiers: Mapping[str, str] = DEFAULT_TIERS) -> DataFrame:
    """Total product clicks per area, with its tier."""
    per_area = _paired(actions, areas, products, ["area_name"])
    return per_area.select("area_name", area_level("area_name", tiers).alias("area_level"),
                           F.col("click_num").alias("clicks"))


def seller_type_clicks(actions: DataFrame, areas: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Clicks per area and seller type, with the share of the area's clicks."""
    per_flag = _paired(actions, areas, products, ["area_name", "extend_info"])
    labelled = (per_flag.withColumn("seller_type", seller_type("extend_info"))
                .groupBy("area_name", "seller_type")
                .agg(F.sum("click_num").cast("long").alias("clicks")))
    total = F.sum("clicks").over(Window.partitionBy("area_name"))
    return labelled.select("area_name", "seller_type", "clicks",
                           (F.col("clicks") / total).cast("double").alias("share"))


def tier_clicks(actions: DataFrame, areas: DataFrame, products: DataFrame,
                tiers: Mapping[str, str] = DEFAULT_TIERS) -> DataFrame:
    """Clicks per area tier, with the number of distinct areas (NULL counts once)."""
    per_area = _paired(actions, areas, products, ["area_name"])
    return (per_area.withColumn("area_level", area_level("area_name", tiers))
            .groupBy("area_level")
            .agg(F.sum("click_num").cast("long").alias("clicks"),
                 F.count(F.lit(1)).alias("areas")))


def product_name_clicks(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per product name and raw flag over all cities, with distinct ids."""
    counts = (actions.where(F.col("click_product_id").isNotNull())
              .groupBy("click_product_id").agg(F.count(F.lit(1)).alias("rows")))
    listing = products.select("product_id", "product_name", "extend_info")
    joined = counts.join(listing, F.col("click_product_id") == F.col("product_id"))
    return (joined.groupBy("product_name", "extend_info")
            .agg(F.sum("rows").cast("long").alias("clicks"),
                 F.count_distinct("product_id").alias("products"))
            .select("product_name", "extend_info",
                    seller_type("extend_info").alias("seller_type"),
                    "clicks", "products"))


def product_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per product id from the action variants.

    Order and pay columns hold comma-separated ids; each element is trimmed
    and read as an integer, unreadable elements are ignored.
    """
    def listed(column: str, kind: str) -> Column:
        return F.transform(F.coalesce(F.split(column, ",", -1), F.array().cast("array<string>")),
                           lambda x: F.struct(parse_bigint(F.trim(x)).alias("product_id"),
                                              F.lit(kind).alias("kind")))

    clicked = F.array(F.struct(F.col("click_product_id").alias("product_id"),
                               F.lit("click").alias("kind")))
    return (actions.select(F.inline(F.concat(clicked, listed("order_product_ids", "order"),
                                             listed("pay_product_ids", "pay"))))
            .where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(*[F.count_if(F.col("kind") == kind).alias(f"{kind}s")
                   for kind in ("click", "order", "pay")]))
