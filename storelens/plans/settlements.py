"""Marketplace payout statements, their fee components and per-order amounts.

Amounts arrive as text, negative for charges. A statement's fee amount says
whether it carries fees at all; its transactions split that into components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.values import MONEY, epoch_seconds, money_or_zero, month_start, safe_ratio, sum_money, to_money
from storelens.plans.orders import latest_marketplace_orders
from storelens.sources.landed import read_landed

STATEMENT_AMOUNTS = [
    "revenue_amount", "net_sales_amount", "fee_amount", "shipping_cost_amount", "adjustment_amount",
    "settlement_amount",
]

#: Transaction fields that reduce the seller's take, with readable labels.
FEE_FIELDS = {
    "platform_commission_amount": "Platform commission",
    "referral_fee_amount": "Referral fee",
    "transaction_fee_amount": "Transaction fee",
    "affiliate_commission_amount": "Affiliate creator commission",
    "affiliate_ads_commission_amount": "Affiliate ads commission",
    "shipping_fee_amount": "Shipping fee",
}
#: Transaction fields kept for reconciliation that are not fees.
NON_FEE_FIELDS = {
    "tax_amount": "Tax (pass-through, not a fee)",
    "customer_refund_amount": "Customer refund",
    "adjustment_amount": "Adjustment",
}

#: Per-order amount columns, in output order.
ORDER_AMOUNTS = ["revenue_amount", "gross_sales_amount", *FEE_FIELDS, *NON_FEE_FIELDS]


def settlements(statements: DataFrame) -> DataFrame:
    """Statements with UTC times and decimal amounts."""
    return statements.select(
        F.col("statement_id").alias("id"),
        epoch_seconds("statement_time").alias("statement_time"),
        epoch_seconds("payment_time").alias("payment_time"),
        "payment_status",
        "currency",
        *[to_money(c).alias(c) for c in STATEMENT_AMOUNTS],
    )


def take_rate(statements: DataFrame) -> DataFrame:
    """Share of revenue taken as fees per currency: abs(Σ fees) / Σ revenue, 0 without revenue."""
    sums = settlements(statements).groupBy("currency").agg(
        sum_money("revenue_amount").alias("revenue"), sum_money("fee_amount").alias("fees")
    )
    return sums.withColumn("take_rate", safe_ratio(F.abs(F.col("fees")), F.col("revenue")))


def fee_statements(statements: DataFrame) -> DataFrame:
    """Ids of statements whose fee amount is non-zero."""
    return statements.where(F.coalesce(to_money("fee_amount"), F.lit(0)) != 0).select("statement_id")


def settlement_components(statements: DataFrame, transactions: DataFrame) -> DataFrame:
    """Fee and non-fee components summed per fee-carrying statement, in long form.

    Transactions are first reduced to one row per statement (nine sums and
    nine "some value is non-zero" flags, all partial aggregates); only then
    are the nine fields unpivoted, so the shuffle carries one row per
    statement and task.
    """
    fields = {**FEE_FIELDS, **NON_FEE_FIELDS}
    per_statement = transactions.join(fee_statements(statements), "statement_id", "left_semi").groupBy(
        "statement_id"
    ).agg(
        *[sum_money(money_or_zero(f)).alias(f"s_{f}") for f in fields],
        *[F.max((F.coalesce(to_money(f), F.lit(0)) != 0).cast("int")).alias(f"n_{f}") for f in fields],
    )
    stacked = per_statement.select(
        "statement_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.lit(label).alias("label"),
                        F.lit(f in FEE_FIELDS).alias("is_fee"),
                        F.col(f"s_{f}").alias("amount"),
                        F.col(f"n_{f}").alias("nonzero"),
                    )
                    for f, label in fields.items()
                ]
            )
        ).alias("c"),
    )
    return stacked.where(F.col("c.nonzero") == 1).select(
        "statement_id", "c.field", "c.label", "c.is_fee", F.col("c.amount").cast(MONEY).alias("amount")
    )


def settlement_orders(statements: DataFrame, transactions: DataFrame) -> DataFrame:
    """Amounts per fee-carrying statement and order; transactions without an order are left out."""
    txns = transactions.where(F.col("order_id").isNotNull()).join(
        fee_statements(statements), "statement_id", "left_semi"
    )
    grouped = txns.groupBy("statement_id", "order_id").agg(
        F.min("order_create_time").alias("_t"),
        F.min("currency").alias("currency"),
        *[sum_money(money_or_zero(c)).alias(c) for c in ORDER_AMOUNTS],
    )
    return grouped.select(
        "statement_id", "order_id", epoch_seconds("_t").alias("order_create_time"), "currency", *ORDER_AMOUNTS
    )


def fees_per_sku(order_amounts: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order fees spread over SKUs in proportion to line revenue.

    Orders whose lines total 0 split by quantity; orders without line rows
    keep the whole fee under a NULL SKU. Shares are computed inside each
    order's lines (a window over one order), never across orders.
    """
    fees = order_amounts.groupBy("order_id").agg(
        F.sum(sum(F.col(f) for f in FEE_FIELDS)).cast("double").alias("order_fees")
    )
    lines = order_lines.select("order_id", "sku", F.col("total").cast("double").alias("total"), "quantity")
    joined = fees.join(lines, "order_id", "left")
    per_order = Window.partitionBy("order_id")
    order_total = F.sum("total").over(per_order)
    order_qty = F.sum("quantity").over(per_order)
    share = (
        F.when(F.col("sku").isNull() & F.col("total").isNull(), F.lit(1.0))
        .when(order_total != 0, F.col("total") / order_total)
        .otherwise(F.col("quantity") / order_qty)
    )
    shared = joined.withColumn("fee_share", F.col("order_fees") * share)
    return shared.groupBy("sku").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.sum("fee_share").alias("fees"),
        F.sum("total").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Jobs over a landing folder


def settlements_job(spark: SparkSession, landing: str) -> DataFrame:
    return settlements(read_landed(spark, landing, "settlement_statements"))


def settlement_take_rate_job(spark: SparkSession, landing: str) -> DataFrame:
    return take_rate(read_landed(spark, landing, "settlement_statements"))


def settlement_components_job(spark: SparkSession, landing: str) -> DataFrame:
    return settlement_components(
        read_landed(spark, landing, "settlement_statements"), read_landed(spark, landing, "settlement_transactions")
    )


def settlement_orders_job(spark: SparkSession, landing: str) -> DataFrame:
    return settlement_orders(
        read_landed(spark, landing, "settlement_statements"), read_landed(spark, landing, "settlement_transactions")
    )


def fees_per_sku_job(spark: SparkSession, landing: str) -> DataFrame:
    from storelens.plans.orders import tiktok_order_lines

    lines = tiktok_order_lines(read_landed(spark, landing, "marketplace_orders"))
    return fees_per_sku(settlement_orders_job(spark, landing), lines)


def settlement_coverage(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per month and currency: short-video shop orders without samples, how many appear in payout statements, and the open total.

    ``orders`` are the marketplace's landed pulls. An order is settled if any
    transaction carries its id. Each order is one row with its total before the
    statements are looked up, so several transactions count it once.
    """
    latest = latest_marketplace_orders(orders, "tiktok", ["create_time", "currency", "is_sample_order", "line_items"])
    total = F.aggregate(F.coalesce("line_items", F.array()), F.lit(0).cast(MONEY),
                        lambda acc, item: (acc + money_or_zero(item["sale_price"])).cast(MONEY))
    sold = latest.where(~F.coalesce("is_sample_order", F.lit(False))).select(
        "order_id", month_start(F.to_date(epoch_seconds("create_time"))).alias("month"), "currency", total.alias("total"))
    settled = transactions.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("settled", F.lit(True))
    is_open = F.col("settled").isNull()
    return sold.join(settled, "order_id", "left").groupBy("month", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.count("settled").alias("settled_orders"), F.sum("total").cast(MONEY).alias("total"),
        F.sum(F.when(is_open, F.col("total")).otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias("open_total"))


def settlement_coverage_job(spark: SparkSession, landing: str) -> DataFrame:
    """Coverage of all landed short-video shop orders."""
    return settlement_coverage(read_landed(spark, landing, "marketplace_orders"), read_landed(spark, landing, "settlement_transactions"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.


def _dec(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DECIMAL(20,6))"


SETTLEMENTS_SQL = f"""
SELECT statement_id AS id, make_timestamp(statement_time * 1000000) AS statement_time,
  make_timestamp(payment_time * 1000000) AS payment_time, payment_status, currency,
  {", ".join(f"{_dec(c)} AS {c}" for c in STATEMENT_AMOUNTS)}
FROM settlement_statements
"""

SETTLEMENT_TAKE_RATE_SQL = f"""
SELECT currency, sum(revenue_amount)::DECIMAL(20,6) AS revenue, sum(fee_amount)::DECIMAL(20,6) AS fees,
  CASE WHEN coalesce(sum(revenue_amount), 0) = 0 THEN 0.0
       ELSE abs(sum(fee_amount))::DOUBLE / sum(revenue_amount)::DOUBLE END AS take_rate
FROM ({SETTLEMENTS_SQL}) GROUP BY currency
"""

_FEE_STATEMENTS_SQL = f"SELECT statement_id FROM settlement_statements WHERE coalesce({_dec('fee_amount')}, 0) <> 0"

SETTLEMENT_COMPONENTS_SQL = " UNION ALL ".join(
    f"""
SELECT statement_id, '{f}' AS field, '{label.replace("'", "''")}' AS label, {str(f in FEE_FIELDS).lower()} AS is_fee,
  sum(coalesce({_dec(f)}, 0))::DECIMAL(20,6) AS amount
FROM settlement_transactions WHERE statement_id IN ({_FEE_STATEMENTS_SQL})
GROUP BY statement_id HAVING bool_or(coalesce({_dec(f)}, 0) <> 0)
"""
    for f, label in {**FEE_FIELDS, **NON_FEE_FIELDS}.items()
)

SETTLEMENT_ORDERS_SQL = f"""
SELECT statement_id, order_id, make_timestamp(min(order_create_time) * 1000000) AS order_create_time,
  min(currency) AS currency,
  {", ".join(f"sum(coalesce({_dec(c)}, 0))::DECIMAL(20,6) AS {c}" for c in ORDER_AMOUNTS)}
FROM settlement_transactions
WHERE order_id IS NOT NULL AND statement_id IN ({_FEE_STATEMENTS_SQL})
GROUP BY statement_id, order_id
"""


def fees_per_sku_sql() -> str:
    from storelens.plans.orders import TIKTOK_ORDER_LINES_SQL

    fee_sum = " + ".join(FEE_FIELDS)
    return f"""
WITH so AS ({SETTLEMENT_ORDERS_SQL}),
f AS (SELECT order_id, sum({fee_sum})::DOUBLE AS order_fees FROM so GROUP BY order_id),
l AS (SELECT order_id, sku, total::DOUBLE AS total, quantity FROM ({TIKTOK_ORDER_LINES_SQL})),
j AS (
  SELECT f.order_id, l.sku, l.total, l.quantity, f.order_fees,
    sum(l.total) OVER (PARTITION BY f.order_id) AS ot,
    sum(l.quantity) OVER (PARTITION BY f.order_id) AS oq
  FROM f LEFT JOIN l USING (order_id)
)
SELECT sku, count(DISTINCT order_id)::BIGINT AS orders,
  sum(CASE WHEN sku IS NULL AND total IS NULL THEN order_fees
           WHEN ot <> 0 THEN order_fees * total / ot
           ELSE order_fees * quantity / oq END) AS fees,
  sum(total) AS revenue
FROM j GROUP BY sku
"""


FEES_PER_SKU_SQL = fees_per_sku_sql()


def settlement_coverage_sql() -> str:
    from storelens.plans.orders import TIKTOK_ORDER_LINES_SQL

    return f"""
WITH o AS (
  SELECT order_id, date_trunc('month', min(order_date))::DATE AS month, min(currency) AS currency, sum(total) AS total
  FROM ({TIKTOK_ORDER_LINES_SQL}) WHERE NOT is_sample GROUP BY order_id
),
s AS (SELECT *, order_id IN (SELECT order_id FROM settlement_transactions WHERE order_id IS NOT NULL) AS settled FROM o)
SELECT month, currency, count(*) AS orders, count(*) FILTER (settled) AS settled_orders, sum(total) AS total,
  coalesce(sum(total) FILTER (NOT settled), 0) AS open_total
FROM s GROUP BY ALL
"""


SETTLEMENT_COVERAGE_SQL = settlement_coverage_sql()
