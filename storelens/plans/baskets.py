"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.sources.landed import read_landed

#: Orders that must hold both products of a pair.
MIN_ORDERS = 2


def order_baskets(orders: DataFrame) -> DataFrame:
    """``basket`` (the distinct SKUs of an order's latest document, sorted) and the number of orders with exactly these SKUs.

    Only the SKUs are carried through the choice of the latest document, and
    orders that hold the same products are one row from here on.
    """
    skus = F.filter(F.transform("line_items", lambda line: line["sku"]), lambda sku: sku.isNotNull() & (sku != ""))
    slim = orders.select("order_gid", "updated_at", "record_id", F.array_sort(F.array_distinct(skus)).alias("basket"))
    latest = latest_per_key(slim, ["order_gid"], ["updated_at", "record_id"], columns=["basket"])
    return latest.where(F.size("basket") > 0).groupBy("basket").agg(F.count(F.lit(1)).alias("n"))


def market_basket(orders: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Ordered pairs of products that at least ``min_orders`` orders hold together.

    ``combination`` is the share of the first product's orders that also hold the
    second. A pair can only be frequent if both products are, so products sold
    in fewer orders are taken out before any pair is made; each remaining pair
    of a basket is made once and mirrored after counting.
    """
    baskets = order_baskets(orders)
    held = baskets.select(F.explode("basket").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("held")).where(F.col("held") >= min_orders)
    first = baskets.where(F.size("basket") > 1).select("n", "basket", F.posexplode("basket").alias("at", "sku")).join(
        held.select("sku"), "sku", "left_semi")
    rest = F.slice("basket", F.col("at") + 2, F.size("basket"))
    second = first.select("n", F.col("sku").alias("a"), F.explode(rest).alias("sku")).join(held.select("sku"), "sku", "left_semi")
    counted = second.groupBy("a", F.col("sku").alias("b")).agg(F.sum("n").alias("orders")).where(F.col("orders") >= min_orders)
    both = counted.select("orders", F.inline(F.array(
        F.struct(F.col("a").alias("sku"), F.col("b").alias("with_sku")), F.struct(F.col("b").alias("sku"), F.col("a").alias("with_sku")))))
    # one partition holds a product's partners, which the catalogue bounds
    place = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("orders"), "with_sku"))
    return both.join(held, "sku").select("sku", "with_sku", "orders", (F.col("orders") / F.col("held")).alias("combination"), place.alias("pair_rank"))


def market_basket_job(spark: SparkSession, landing: str) -> DataFrame:
    """Product pairs of the landed storefront orders."""
    return market_basket(read_landed(spark, landing, "storefront_orders"))


MARKET_BASKET_SQL = """
WITH latest AS (
  SELECT order_gid, line_items FROM storefront_orders
  QUALIFY row_number() OVER (PARTITION BY order_gid ORDER BY updated_at DESC, record_id DESC) = 1
),
items AS (SELECT DISTINCT order_gid, li.sku AS sku FROM (SELECT order_gid, unnest(line_items) AS li FROM latest) WHERE li.sku <> ''),
held AS (SELECT sku, count(*) AS held FROM items GROUP BY sku),
pairs AS (
  SELECT a.sku, b.sku AS with_sku, count(*) AS orders
  FROM items a JOIN items b ON a.order_gid = b.order_gid AND a.sku <> b.sku GROUP BY ALL HAVING count(*) >= 2
)
SELECT sku, with_sku, orders, orders::DOUBLE / held AS combination,
  row_number() OVER (PARTITION BY sku ORDER BY orders DESC, with_sku) AS pair_rank
FROM pairs JOIN held USING (sku)
"""
