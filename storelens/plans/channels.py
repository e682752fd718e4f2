"""Ad spend beside the sales of the shop that the ads sell for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.values import MONEY, monday_of
from storelens.plans import ads, orders
from storelens.sources.landed import read_landed

#: Shop that each ad platform sells for.
AD_CHANNELS = {"google": "shopify", "meta": "shopify", "amazon": "amazon", "tiktok": "tiktok"}


def weekly_channel_review(facts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per Monday week and shop: ad spend and revenue, orders, units, sales and the share of sales spent on ads.

    ``facts`` are campaign-days, ``totals`` orders with their units and sales.
    Both sides are stacked and summed once, so a week with only one of them
    shows 0 for the other. Currencies are not converted.
    """
    channel = F.create_map(*[F.lit(x) for pair in AD_CHANNELS.items() for x in pair])
    spent = facts.select(monday_of(F.col("date")).alias("week_start"), channel[F.col("platform")].alias("channel"),
                         "spend", F.col("revenue").alias("ad_revenue"))
    sold = totals.select(monday_of(F.col("order_date")).alias("week_start"), F.col("platform").alias("channel"),
                         "order_id", F.col("quantity").alias("units"), F.col("total").alias("sales"))
    stacked = spent.unionByName(sold, allowMissingColumns=True).where(F.col("week_start").isNotNull())

    def money(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY).alias(column)

    summed = stacked.groupBy("week_start", "channel").agg(
        money("spend"), money("ad_revenue"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"), money("sales"))
    share = F.when(F.col("sales") != 0, F.col("spend").cast("double") / F.col("sales").cast("double"))
    return summed.withColumn("spend_share", share)


def weekly_channel_review_job(spark: SparkSession, landing: str) -> DataFrame:
    """Weekly review over all landed ad and order feeds."""
    facts = ads.ad_metrics(read_landed(spark, landing, "ad_report_rows"), columns=["spend", "revenue"])
    totals = orders.order_totals(read_landed(spark, landing, "storefront_orders"), read_landed(spark, landing, "marketplace_orders"))
    return weekly_channel_review(facts, totals)


WEEKLY_CHANNEL_REVIEW_SQL = f"""
WITH a AS (
  SELECT date_trunc('week', date)::DATE AS week_start, CASE WHEN platform IN ('google', 'meta') THEN 'shopify' ELSE platform END AS channel,
    sum(spend) AS spend, sum(revenue) AS ad_revenue FROM ({ads.AD_METRICS_SQL}) WHERE date IS NOT NULL GROUP BY ALL
),
lines AS (
  SELECT platform, order_id, order_date, quantity, total FROM ({orders.STOREFRONT_ORDER_LINES_SQL})
  UNION ALL SELECT platform, order_id, order_date, quantity, total FROM ({orders.TIKTOK_ORDER_LINES_SQL})
  UNION ALL SELECT platform, order_id, order_date, quantity, total FROM ({orders.AMAZON_ORDERS_SQL})
),
o AS (
  SELECT date_trunc('week', order_date)::DATE AS week_start, platform AS channel, count(DISTINCT order_id) AS orders,
    sum(quantity) AS units, sum(total) AS sales FROM lines WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT week_start, channel, coalesce(spend, 0) AS spend, coalesce(ad_revenue, 0) AS ad_revenue, coalesce(orders, 0) AS orders,
  coalesce(units, 0) AS units, coalesce(sales, 0) AS sales, coalesce(spend, 0)::DOUBLE / nullif(sales, 0)::DOUBLE AS spend_share
FROM a FULL JOIN o USING (week_start, channel)
"""
