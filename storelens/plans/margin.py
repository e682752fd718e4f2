"""Weekly contribution margin per product of the short-video shop, from the
landed orders, payout statements and ad reports.

* GMV and units come from the shop's order lines (cancelled orders excluded;
  sample orders count their units but bring no GMV).
* Platform fees and commissions, and customer refunds, come from the payout
  statements per order and are spread over the order's SKUs by line revenue
  (by units when the order's lines total 0).
* The shop's ad spend is reported per campaign-day, not per product, so each
  day's spend is spread over the products sold that day by their GMV share,
  within one currency. Spend on a day without sales stays unallocated
  (product NULL).
* Cost of goods needs the merchant's unit costs (``product_id``,
  ``unit_cost``); without them the margin before cost of goods is still
  reported.

Every step is an aggregate or an equi-join on small keys (order, day); the
only windows are over one order's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.values import MONEY, monday_of
from storelens.plans import ads, orders, settlements
from storelens.plans.affiliate import margin_columns
from storelens.sources.landed import read_landed

#: Order status that brings no sale.
CANCELLED = "CANCELLED"


def order_charges(order_amounts: DataFrame) -> DataFrame:
    """Per order: fees and commissions, and refunds, as positive costs."""
    fees = sum(F.coalesce(F.col(f), F.lit(0)) for f in settlements.FEE_FIELDS)
    return order_amounts.groupBy("order_id").agg(
        (-F.sum(fees)).cast(MONEY).alias("fees"),
        (-F.sum(F.coalesce(F.col("customer_refund_amount"), F.lit(0)))).cast(MONEY).alias("refunds"),
        F.min("order_create_time").alias("order_time"),
    )


def product_weeks(lines: DataFrame, order_amounts: DataFrame) -> DataFrame:
    """Week × product × currency: GMV, units, fees and refunds.

    Charges of orders without landed lines stay under a NULL product in the
    week of the order's creation.
    """
    sold = lines.where(F.coalesce(F.col("status"), F.lit("")) != CANCELLED).select(
        "order_id", F.col("sku").alias("product_id"), "order_date", "currency", "quantity",
        F.when(F.coalesce(F.col("is_sample"), F.lit(False)), F.lit(0)).otherwise(F.col("total")).cast(MONEY).alias("gmv"),
    )
    charges = order_charges(order_amounts)
    per_order = Window.partitionBy("order_id")
    gmv = F.col("gmv").cast("double")
    order_gmv = F.sum(gmv).over(per_order)
    share = F.when(order_gmv != 0, gmv / order_gmv).otherwise(F.col("quantity") / F.sum("quantity").over(per_order))
    lined = sold.join(charges.select("order_id", "fees", "refunds"), "order_id", "left").select(
        "product_id", "order_date", "currency", "quantity", "gmv",
        (F.coalesce(F.col("fees").cast("double"), F.lit(0.0)) * share).cast(MONEY).alias("fees"),
        (F.coalesce(F.col("refunds").cast("double"), F.lit(0.0)) * share).cast(MONEY).alias("refunds"),
    )
    orphan = charges.join(sold.select("order_id").distinct(), "order_id", "left_anti").select(
        F.lit(None).cast("string").alias("product_id"), F.to_date("order_time").alias("order_date"),
        F.lit(None).cast("string").alias("currency"), F.lit(0).cast("bigint").alias("quantity"),
        F.lit(0).cast(MONEY).alias("gmv"), "fees", "refunds",
    )
    both = lined.unionByName(orphan)
    return both.groupBy(monday_of("order_date").alias("week_start"), "product_id", "currency").agg(
        F.sum("gmv").cast(MONEY).alias("gmv"), F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("fees").cast(MONEY).alias("commission"), F.sum("refunds").cast(MONEY).alias("refunds"),
    )


def ad_cost_by_product(ad_facts: DataFrame, lines: DataFrame, platform: str = "tiktok") -> DataFrame:
    """The platform's daily ad spend spread over that day's products by GMV share.

    Spend and sales meet on (day, currency): both sides are aggregated to that
    grain first, so the day-level spend table has one row per day and
    currency.
    """
    spend = ad_facts.where(F.col("platform") == platform).groupBy("date", "currency").agg(
        F.sum("spend").cast("double").alias("spend"))
    sold = lines.where(F.coalesce(F.col("status"), F.lit("")) != CANCELLED) \
        .where(~F.coalesce(F.col("is_sample"), F.lit(False))) \
        .groupBy(F.col("order_date").alias("date"), F.col("sku").alias("product_id"), "currency") \
        .agg(F.sum("total").cast("double").alias("gmv")).where(F.col("gmv") > 0)
    day_gmv = sold.groupBy("date", "currency").agg(F.sum("gmv").alias("day_gmv"))
    shares = sold.join(day_gmv, ["date", "currency"])
    allocated = shares.join(spend, ["date", "currency"]).select(
        "product_id", "date", "currency", (F.col("spend") * F.col("gmv") / F.col("day_gmv")).cast(MONEY).alias("cost"))
    unallocated = spend.join(day_gmv, ["date", "currency"], "left_anti").select(
        F.lit(None).cast("string").alias("product_id"), "date", "currency", F.col("spend").cast(MONEY).alias("cost"))
    return allocated.unionByName(unallocated)


def shop_contribution_margin(
    marketplace_orders: DataFrame, statements: DataFrame, transactions: DataFrame, ad_rows: DataFrame,
    costs: DataFrame | None = None, platform: str = "tiktok",
) -> DataFrame:
    """The margin in one lineage: order lines are derived once and carried
    through the charge split, the ad allocation and the weekly fold.

    Lines meet the per-order charges in a full join (charges of orders without
    lines keep a NULL product), shares are windows over one order, product-day
    GMV shares are windows over one day and currency, and the day's spend
    meets them in a full join on (day, currency) so spend on a day without
    sales stays as an unallocated row. The result equals
    :func:`storelens.plans.affiliate.contribution_margin` over
    :func:`product_weeks` and :func:`ad_cost_by_product`.
    """
    lines = orders.tiktok_order_lines(marketplace_orders)
    charges = order_charges(settlements.settlement_orders(statements, transactions))
    spend = ads.ad_metrics(ad_rows, columns=["currency", "spend"], platform=platform).groupBy("date", "currency").agg(
        F.sum("spend").cast("double").alias("spend"))

    sample = F.coalesce(F.col("is_sample"), F.lit(False))
    sold = lines.where(F.coalesce(F.col("status"), F.lit("")) != CANCELLED).select(
        "order_id", F.col("sku").alias("product_id"), "order_date", "currency", "quantity",
        F.when(sample, F.lit(0)).otherwise(F.col("total")).cast(MONEY).alias("gmv"),
        F.lit(True).alias("_line"),
    )
    j = sold.join(charges, "order_id", "full")
    per_order = Window.partitionBy("order_id")
    gmv = F.col("gmv").cast("double")
    order_gmv = F.sum(gmv).over(per_order)
    share = F.when(F.col("_line").isNull(), F.lit(1.0)).when(order_gmv != 0, gmv / order_gmv) \
        .otherwise(F.col("quantity") / F.sum("quantity").over(per_order))
    rows = j.select(
        "product_id",
        F.coalesce(F.col("order_date"), F.to_date("order_time")).alias("date"),
        "currency",
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.col("gmv"), F.lit(0).cast(MONEY)).alias("gmv"),
        # each order's share is rounded once, so the sums below are exact and order-independent
        (F.coalesce(F.col("fees").cast("double"), F.lit(0.0)) * share).cast(MONEY).alias("fees"),
        (F.coalesce(F.col("refunds").cast("double"), F.lit(0.0)) * share).cast(MONEY).alias("refunds"),
    )
    days = rows.groupBy("date", "product_id", "currency").agg(
        F.sum("gmv").alias("gmv"), F.sum("quantity").alias("units"),
        F.sum("fees").alias("fees"), F.sum("refunds").alias("refunds"),
    )
    ad_gmv = F.when(F.col("product_id").isNotNull() & (F.col("gmv") > 0), F.col("gmv").cast("double"))
    days = days.select("*", ad_gmv.alias("_ad_gmv"),
                       F.sum(ad_gmv).over(Window.partitionBy("date", "currency")).alias("_day_gmv"))
    s = spend.select(F.col("date").alias("_s_date"), F.col("currency").alias("_s_cur"), "spend")
    on = (days["date"] == s["_s_date"]) & (days["currency"] == s["_s_cur"]) & (days["_day_gmv"] > 0)
    allocated = days.join(s, on, "full").select(
        F.when(F.col("_s_date").isNotNull() & F.col("_day_gmv").isNull(), F.lit(None).cast("string"))
        .otherwise(F.col("product_id")).alias("product_id"),
        F.coalesce(F.col("date"), F.col("_s_date")).alias("date"),
        F.coalesce(F.col("currency"), F.col("_s_cur")).alias("currency"),
        F.coalesce(F.col("gmv"), F.lit(0).cast(MONEY)).alias("gmv"),
        F.coalesce(F.col("units"), F.lit(0)).alias("units"),
        F.coalesce(F.col("fees"), F.lit(0).cast(MONEY)).alias("fees"),
        F.coalesce(F.col("refunds"), F.lit(0).cast(MONEY)).alias("refunds"),
        F.when(F.col("_day_gmv").isNull(), F.coalesce(F.col("spend"), F.lit(0.0)))
        .otherwise(F.coalesce(F.col("spend") * F.col("_ad_gmv") / F.col("_day_gmv"), F.lit(0.0)))
        .cast(MONEY).alias("ad_cost"),
    )
    key = ["week_start", "product_id", "currency"]
    weeks = allocated.groupBy(monday_of("date").alias("week_start"), "product_id", "currency").agg(
        F.sum("gmv").cast(MONEY).alias("gmv"), F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("fees").cast(MONEY).alias("commission"), F.sum("refunds").cast(MONEY).alias("refunds"),
        F.sum("ad_cost").cast(MONEY).alias("ad_cost"),
    )
    return margin_columns(weeks, key, costs)


def contribution_margin_job(spark: SparkSession, landing: str, costs_path: str | None = None) -> DataFrame:
    """Weekly contribution margin per product over a landing folder.

    ``costs_path`` names a Parquet table of unit costs (``product_id``,
    ``unit_cost``) when the merchant has one.
    """
    costs = spark.read.parquet(costs_path) if costs_path else None
    return shop_contribution_margin(
        read_landed(spark, landing, "marketplace_orders"), read_landed(spark, landing, "settlement_statements"),
        read_landed(spark, landing, "settlement_transactions"), read_landed(spark, landing, "ad_report_rows"), costs,
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the job.

CONTRIBUTION_MARGIN_SQL = f"""
WITH lines AS ({orders.TIKTOK_ORDER_LINES_SQL}),
amounts AS ({settlements.SETTLEMENT_ORDERS_SQL}),
facts AS ({ads.AD_METRICS_SQL}),
charges AS (
  SELECT order_id,
    -sum({" + ".join(f"coalesce({f}, 0)" for f in settlements.FEE_FIELDS)})::DOUBLE AS fees,
    -sum(coalesce(customer_refund_amount, 0))::DOUBLE AS refunds,
    min(order_create_time) AS order_time
  FROM amounts GROUP BY order_id
),
sold AS (
  SELECT order_id, sku AS product_id, order_date, currency, quantity,
    CASE WHEN coalesce(is_sample, false) THEN 0 ELSE total END::DOUBLE AS gmv
  FROM lines WHERE coalesce(status, '') <> 'CANCELLED'
),
shared AS (
  SELECT s.*, c.fees, c.refunds,
    CASE WHEN sum(gmv) OVER (PARTITION BY s.order_id) <> 0 THEN gmv / sum(gmv) OVER (PARTITION BY s.order_id)
         ELSE quantity / sum(quantity) OVER (PARTITION BY s.order_id) END AS share
  FROM sold s LEFT JOIN charges c USING (order_id)
),
pw_rows AS (
  SELECT product_id, order_date, currency, quantity, gmv,
    (coalesce(fees, 0) * share)::DECIMAL(20,6) AS fees, (coalesce(refunds, 0) * share)::DECIMAL(20,6) AS refunds
  FROM shared
  UNION ALL
  SELECT NULL, order_time::DATE, NULL, 0, 0, fees::DECIMAL(20,6), refunds::DECIMAL(20,6) FROM charges
  WHERE order_id NOT IN (SELECT order_id FROM sold)
),
pw AS (
  SELECT date_trunc('week', order_date)::DATE AS week_start, product_id, currency,
    sum(gmv)::DECIMAL(20,6) AS gmv, sum(quantity)::BIGINT AS units_sold,
    sum(fees)::DECIMAL(20,6) AS commission, sum(refunds)::DECIMAL(20,6) AS refunds
  FROM pw_rows GROUP BY ALL
),
spend AS (
  SELECT date, currency, sum(spend)::DOUBLE AS spend FROM facts WHERE platform = 'tiktok' GROUP BY ALL
),
prod_day AS (
  SELECT order_date AS date, sku AS product_id, currency, sum(total)::DOUBLE AS gmv FROM lines
  WHERE coalesce(status, '') <> 'CANCELLED' AND NOT coalesce(is_sample, false)
  GROUP BY ALL HAVING sum(total) > 0
),
day_gmv AS (SELECT date, currency, sum(gmv) AS day_gmv FROM prod_day GROUP BY ALL),
ad_days AS (
  SELECT p.product_id, p.date, p.currency, (s.spend * p.gmv / d.day_gmv)::DECIMAL(20,6) AS cost
  FROM prod_day p JOIN day_gmv d USING (date, currency) JOIN spend s USING (date, currency)
  UNION ALL
  SELECT NULL, s.date, s.currency, s.spend::DECIMAL(20,6) FROM spend s
  WHERE NOT EXISTS (SELECT 1 FROM day_gmv d WHERE d.date = s.date AND d.currency = s.currency)
),
ads_w AS (
  SELECT date_trunc('week', date)::DATE AS week_start, product_id, currency, sum(cost)::DECIMAL(20,6) AS ad_cost
  FROM ad_days GROUP BY ALL
),
j AS (
  SELECT coalesce(p.week_start, a.week_start) AS week_start, coalesce(p.product_id, a.product_id) AS product_id,
    coalesce(p.currency, a.currency) AS currency,
    coalesce(p.gmv, 0) AS gmv, coalesce(p.units_sold, 0) AS units_sold, coalesce(p.commission, 0) AS commission,
    coalesce(p.refunds, 0) AS refunds, coalesce(a.ad_cost, 0) AS ad_cost
  FROM pw p FULL JOIN ads_w a
    ON p.week_start IS NOT DISTINCT FROM a.week_start AND p.product_id IS NOT DISTINCT FROM a.product_id
    AND p.currency IS NOT DISTINCT FROM a.currency
)
SELECT week_start, product_id, currency, gmv::DECIMAL(20,6) AS gmv, units_sold, NULL::DECIMAL(20,6) AS cost_of_goods,
  commission, ad_cost, refunds,
  (gmv - commission - ad_cost - refunds)::DECIMAL(20,6) AS margin_before_cogs,
  NULL::DECIMAL(20,6) AS contribution_margin, NULL::DOUBLE AS margin_rate
FROM j
"""
