"""Order-line facts from the storefront and the two marketplaces, and order reports.

The shared ``orders`` fact has one row per platform, order and SKU, with
quantity, discounted total and list total in the order's currency. Storefront
orders arrive as documents with nested lines and discount allocations and are
re-sent when they change; the latest document per order wins. Marketplace
orders come in two vendor shapes: TikTok sends one item per unit sold, Amazon
sends an order-level total only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.functions.values import (
    MONEY,
    epoch_seconds,
    iso_date,
    month_start,
    money_or_zero,
    numeric_tail,
    round_double,
    round_money,
    sum_money,
    to_money,
    utc_date,
)
from storelens.sources.landed import read_landed

ORDER_KEY = ["platform", "order_id", "sku"]

ORDER_COLUMNS = [
    "platform", "order_id", "sku", "order_date", "status", "product_name", "quantity", "total",
    "original_total", "currency",
]

#: Storefront discount application type → discount kind.
DISCOUNT_KINDS = {
    "DiscountCodeApplication": "code",
    "AutomaticDiscountApplication": "automatic",
    "ManualDiscountApplication": "manual",
    "ScriptDiscountApplication": "script",
}
OTHER_DISCOUNT_KIND = "other"
UNNAMED_DISCOUNT = "(unnamed)"

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-06-30"


def _text_or(*cols):
    """First non-empty text, like a chain of ``or`` over optional fields."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


# ---------------------------------------------------------------------------
# Storefront


def latest_storefront_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest document per order (greatest ``updated_at``, then ``record_id``), carrying ``columns`` (default all)."""
    return latest_per_key(orders, ["order_gid"], ["updated_at", "record_id"], columns=columns)


def _storefront_lines(latest: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per line, with its position in the order."""
    return latest.select(
        "order_name", "created_at", "financial_status", "currency", *carry,
        F.posexplode(F.coalesce("line_items", F.array())).alias("pos", "line"),
    ).withColumn("sku", F.coalesce(_text_or(F.col("line.sku")), F.lit("")))


def storefront_order_lines(latest: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Fold each order's lines to one row per order name and SKU.

    Quantities and totals are summed; the list total is NULL only when every
    line of the SKU lacks it; the product name is the SKU's first line title.
    Orders without lines give no rows. ``carry`` names order-level columns
    (constant within an order) kept beside the line facts.
    """
    lines = _storefront_lines(latest, carry)
    folded = lines.groupBy("order_name", "sku", *carry).agg(
        F.min_by(
            F.struct(
                utc_date("created_at").alias("order_date"),
                F.col("financial_status").alias("status"),
                F.col("line.title").alias("product_name"),
                "currency",
            ),
            "pos",
        ).alias("_first"),
        F.sum(F.coalesce("line.quantity", F.lit(0))).cast("bigint").alias("quantity"),
        F.sum(money_or_zero("line.discounted_total")).cast(MONEY).alias("total"),
        F.sum(to_money("line.original_total")).cast(MONEY).alias("original_total"),
    )
    return folded.select(
        F.lit("shopify").alias("platform"),
        F.col("order_name").alias("order_id"),
        "sku",
        "_first.order_date",
        "_first.status",
        "_first.product_name",
        "quantity",
        "total",
        "original_total",
        "_first.currency",
        *carry,
    )


def known_customer_lines(latest: DataFrame) -> DataFrame:
    """Order lines of orders placed by a known customer, with the numeric customer id.

    Guest checkouts are left out. The customer comes from the same order
    document as its lines, so lines and customers come from one pass over
    the orders, with no join.
    """
    known = latest.withColumn("customer_id", numeric_tail("customer_gid")).where(F.col("customer_id").isNotNull())
    return storefront_order_lines(known, carry=["customer_id"])


def discount_kind(type_name):
    kind = F.lit(OTHER_DISCOUNT_KIND)
    for name, label in reversed(list(DISCOUNT_KINDS.items())):
        kind = F.when(type_name == name, F.lit(label)).otherwise(kind)
    return kind


def storefront_discounts(latest: DataFrame) -> DataFrame:
    """Discount allocations summed per order, SKU, discount kind and code.

    The code falls back to the allocation's title, then ``(unnamed)``, and is
    kept exactly as given. Method and target come from the first allocation
    in line order.
    """
    lines = _storefront_lines(latest)
    allocs = lines.select(
        "order_name", "created_at", "sku", "pos",
        F.posexplode(F.coalesce("line.discount_allocations", F.array())).alias("apos", "a"),
    )
    shaped = allocs.select(
        "order_name", "sku",
        utc_date("created_at").alias("order_date"),
        discount_kind(F.col("a.type_name")).alias("kind"),
        F.coalesce(_text_or(F.col("a.code"), F.col("a.title")), F.lit(UNNAMED_DISCOUNT)).alias("code"),
        F.struct("pos", "apos").alias("_at"),
        F.struct(F.col("a.allocation_method").alias("m"), F.col("a.target_selection").alias("t")).alias("_mt"),
        money_or_zero("a.amount").alias("amount"),
    )
    grouped = shaped.groupBy("order_name", "sku", "kind", "code").agg(
        F.min_by(F.struct("order_date", "_mt"), "_at").alias("_first"),
        sum_money("amount").alias("amount"),
    )
    return grouped.select(
        F.col("order_name").alias("order_id"),
        "sku",
        "_first.order_date",
        "kind",
        "code",
        F.col("_first._mt.m").alias("allocation_method"),
        F.col("_first._mt.t").alias("target_selection"),
        "amount",
    )


def _allocations(line: Column) -> Column:
    """A line's discount allocations as (kind, code, amount), named as in the discount table."""
    return F.transform(F.coalesce(line["discount_allocations"], F.array()), lambda a: F.struct(
        discount_kind(a["type_name"]).alias("kind"),
        F.coalesce(_text_or(a["code"], a["title"]), F.lit(UNNAMED_DISCOUNT)).alias("code"),
        money_or_zero(a["amount"]).alias("amount"),
    ))


def discounted_lines(latest: DataFrame) -> DataFrame:
    """Order-SKU facts together with their discount allocations, from one pass over the documents.

    Totals follow :func:`storefront_order_lines`; ``allocations`` lists every
    allocation of the SKU's lines in the order, shaped as in
    :func:`storefront_discounts`. The list is no longer than one order's
    allocations.
    """
    lines = _storefront_lines(latest)
    folded = lines.groupBy("order_name", "sku").agg(
        F.min_by(F.struct(utc_date("created_at").alias("order_date"), "currency"), "pos").alias("_first"),
        F.sum(to_money("line.original_total")).cast(MONEY).alias("original_total"),
        F.sum(money_or_zero("line.discounted_total")).cast(MONEY).alias("total"),
        F.flatten(F.collect_list(_allocations(F.col("line")))).alias("allocations"),
    )
    return folded.select(
        F.col("order_name").alias("order_id"), "sku", "_first.order_date", "_first.currency",
        "original_total", "total", "allocations",
    )


def storefront_order_customers(latest: DataFrame) -> DataFrame:
    """One row per order with the numeric customer id; guest checkouts keep NULL."""
    return latest.select(
        F.col("order_name").alias("order_id"),
        numeric_tail("customer_gid").alias("customer_id"),
        utc_date("created_at").alias("order_date"),
    )


# ---------------------------------------------------------------------------
# Marketplaces


#: Order fields each marketplace's fold uses; buyer identity is never carried.
TIKTOK_ORDER_FIELDS = ["create_time", "status", "currency", "is_sample_order", "creator_handle", "line_items"]
AMAZON_ORDER_FIELDS = ["purchase_date", "status", "items_shipped", "items_unshipped", "order_total", "currency"]


def latest_marketplace_orders(orders: DataFrame, platform: str, columns: list[str] | None = None) -> DataFrame:
    """The latest pull of each order of one marketplace, carrying ``columns`` (default all)."""
    mine = orders.where(F.col("platform") == platform)
    return latest_per_key(mine, ["order_id"], ["update_time", "record_id"], columns=columns)


def tiktok_order_lines(orders: DataFrame) -> DataFrame:
    """One row per TikTok order and SKU; every item is one unit.

    The SKU is the seller SKU, else the platform SKU id, else ``''``. An order
    without items still counts as one unit with a zero total. Buyer identity
    is dropped; the creator handle is kept on sample orders only.
    """
    latest = latest_marketplace_orders(orders, "tiktok", TIKTOK_ORDER_FIELDS)
    items = latest.select(
        "order_id", "create_time", "status", "currency", "is_sample_order", "creator_handle",
        F.posexplode_outer(F.coalesce("line_items", F.array())).alias("pos", "item"),
    )
    shaped = items.select(
        "order_id",
        F.coalesce(_text_or(F.col("item.seller_sku"), F.col("item.sku_id")), F.lit("")).alias("sku"),
        F.coalesce("pos", F.lit(0)).alias("pos"),
        F.struct(
            F.to_date(epoch_seconds("create_time")).alias("order_date"),
            "status",
            F.col("item.product_name").alias("product_name"),
            "currency",
            F.coalesce("is_sample_order", F.lit(False)).alias("is_sample"),
            F.when(F.coalesce("is_sample_order", F.lit(False)), F.col("creator_handle")).alias("creator"),
        ).alias("_o"),
        money_or_zero("item.sale_price").alias("sale"),
        money_or_zero("item.original_price").alias("orig"),
    )
    folded = shaped.groupBy("order_id", "sku").agg(
        F.min_by("_o", "pos").alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("quantity"),
        sum_money("sale").alias("total"),
        sum_money("orig").alias("original_total"),
    )
    return folded.select(
        F.lit("tiktok").alias("platform"),
        "order_id", "sku", "_first.order_date", "_first.status", "_first.product_name",
        "quantity", "total", "original_total", "_first.currency", "_first.is_sample", "_first.creator",
    )


def amazon_order_rows(orders: DataFrame) -> DataFrame:
    """One order-level row per Amazon order, SKU ``''``; units are shipped plus unshipped."""
    latest = latest_marketplace_orders(orders, "amazon", AMAZON_ORDER_FIELDS)
    return latest.select(
        F.lit("amazon").alias("platform"),
        "order_id",
        F.lit("").alias("sku"),
        iso_date("purchase_date").alias("order_date"),
        "status",
        F.lit(None).cast("string").alias("product_name"),
        (F.coalesce("items_shipped", F.lit(0)) + F.coalesce("items_unshipped", F.lit(0))).cast("bigint").alias(
            "quantity"
        ),
        money_or_zero("order_total").alias("total"),
        F.lit(None).cast(MONEY).alias("original_total"),
        "currency",
    )


def order_totals(storefront: DataFrame, marketplace: DataFrame) -> DataFrame:
    """Units and sales per order of every feed, summed inside each latest document.

    The same totals as folding lines first (:func:`all_order_lines`) and
    adding them up per order, but without exploding a single item: array
    sums run inside each document's row. Both marketplaces are picked from
    one scan of their shared table. A storefront order without lines has no
    line facts and is left out; a short-video shop order without items counts
    one unit with no sales.
    """
    shop = latest_storefront_orders(storefront).where(F.size(F.coalesce("line_items", F.array())) > 0).select(
        F.lit("shopify").alias("platform"), F.col("order_name").alias("order_id"),
        utc_date("created_at").alias("order_date"),
        F.aggregate("line_items", F.lit(0).cast("bigint"),
                    lambda acc, li: acc + F.coalesce(li["quantity"], F.lit(0)).cast("bigint")).alias("quantity"),
        F.aggregate("line_items", F.lit(0).cast(MONEY),
                    lambda acc, li: (acc + money_or_zero(li["discounted_total"])).cast(MONEY)).alias("total"),
    )
    fields = sorted(set(TIKTOK_ORDER_FIELDS) | set(AMAZON_ORDER_FIELDS))
    market = latest_per_key(marketplace.where(F.col("platform").isin("tiktok", "amazon")),
                            ["platform", "order_id"], ["update_time", "record_id"], columns=fields)
    items = F.coalesce(F.col("line_items"), F.array())
    tiktok = F.col("platform") == "tiktok"
    units = F.when(tiktok, F.greatest(F.size(items), F.lit(1)).cast("bigint")).otherwise(
        (F.coalesce("items_shipped", F.lit(0)) + F.coalesce("items_unshipped", F.lit(0))).cast("bigint"))
    sales = F.when(tiktok, F.aggregate(items, F.lit(0).cast(MONEY),
                                       lambda acc, it: (acc + money_or_zero(it["sale_price"])).cast(MONEY))) \
        .otherwise(money_or_zero("order_total"))
    day = F.when(tiktok, F.to_date(epoch_seconds("create_time"))).otherwise(iso_date("purchase_date"))
    return shop.unionByName(market.select(
        "platform", "order_id", day.alias("order_date"), units.alias("quantity"), sales.cast(MONEY).alias("total")))


def all_order_lines(storefront: DataFrame, marketplace: DataFrame) -> DataFrame:
    """The shared ``orders`` fact: every feed's rows, columns a feed lacks NULL."""
    shop = storefront_order_lines(latest_storefront_orders(storefront))
    return (
        shop.unionByName(tiktok_order_lines(marketplace), allowMissingColumns=True)
        .unionByName(amazon_order_rows(marketplace), allowMissingColumns=True)
    )


def sales_summary(orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per platform, dates inclusive: distinct orders, units and sales.

    Cancelled, refunded and sample orders count. Currencies are not converted.
    Distinct orders are counted after a partial aggregate on (platform, order),
    so an order with many lines is shuffled once per task, not once per line.
    """
    in_range = orders.where(
        F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    per_order = in_range.groupBy("platform", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("total").alias("sales")
    )
    per_platform = per_order.groupBy("platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sales").alias("_sales"),
    )
    return per_platform.select("platform", "orders", "units", round_money("_sales").alias("sales")).orderBy(
        F.col("sales").desc()
    )


# ---------------------------------------------------------------------------
# Storefront analyses


def net_line_revenue(lines: DataFrame, discounts: DataFrame | None = None) -> DataFrame:
    """Line list total net of every discount allocation, per order and SKU.

    With ``discounts`` they are summed per line before the join, so the join
    is one-to-one. Without it ``lines`` are :func:`discounted_lines`, which
    carry their allocations, and no join is needed.
    """
    if discounts is None:
        summed = F.aggregate("allocations", F.lit(0).cast(MONEY), lambda acc, a: (acc + a["amount"]).cast(MONEY))
        joined = lines.withColumn("discounts", summed)
    else:
        per_line = discounts.groupBy("order_id", "sku").agg(sum_money("amount").alias("discounts"))
        joined = lines.join(per_line, ["order_id", "sku"], "left")
    discounts_col = F.coalesce("discounts", F.lit(0).cast(MONEY))
    return joined.select(
        "order_id", "sku", "currency", "original_total", "total",
        discounts_col.alias("discounts"),
        (F.col("original_total") - discounts_col).cast(MONEY).alias("net_revenue"),
    )


def promotion_summary(lines: DataFrame, discounts: DataFrame | None = None) -> DataFrame:
    """Discount amount and depth per month, kind, code and currency.

    The gross of a group counts each order-SKU line once even when several
    allocations of the group hit it: allocations are first reduced to one row
    per (line, kind, code). Without ``discounts``, ``lines`` are
    :func:`discounted_lines`; the reduction then runs on rows already
    partitioned by order and SKU, with no join.
    """
    if discounts is None:
        allocs = lines.select("order_id", "sku", "order_date", "currency", "original_total",
                              F.explode("allocations").alias("a"))
        joined = allocs.groupBy("order_id", "sku", F.col("a.kind").alias("kind"), F.col("a.code").alias("code")).agg(
            sum_money("a.amount").alias("amount"), F.max("order_date").alias("order_date"),
            F.max("currency").alias("currency"), F.max("original_total").alias("original_total"),
        )
    else:
        line_facts = lines.select("order_id", "sku", "order_date", "currency", "original_total")
        per_line = discounts.groupBy("order_id", "sku", "kind", "code").agg(sum_money("amount").alias("amount"))
        joined = per_line.join(line_facts, ["order_id", "sku"])
    grouped = joined.groupBy(month_start("order_date").alias("month"), "kind", "code", "currency").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        sum_money("amount").alias("amount"),
        sum_money("original_total").alias("gross"),
    )
    depth = F.when(F.col("gross").isNotNull() & (F.col("gross") != 0), F.col("amount") / F.col("gross"))
    return grouped.withColumn("depth", depth.cast("double"))


def _known_customer_lines(lines: DataFrame, links: DataFrame) -> DataFrame:
    known = links.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return lines.join(known, "order_id")


def customer_value(lines: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Lifetime orders, units, revenue and repeat status per customer and currency.

    ``lines`` either carry ``customer_id`` (see :func:`known_customer_lines`)
    or are linked to customers through ``links``.
    """
    joined = _known_customer_lines(lines, links) if links is not None else lines
    per_order = joined.groupBy("customer_id", "currency", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("total").alias("revenue"), F.min("order_date").alias("d")
    )
    value = per_order.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"),
        F.min("d").alias("first_order_date"),
        F.max("d").alias("last_order_date"),
    )
    return value.withColumn("is_repeat", F.col("orders") >= 2)


def cohort_retention(lines: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Monthly first-order cohorts and the share of each ordering again k months later.

    Each customer's active months are collected in one aggregate (a set no
    larger than the months of history, reduced per task before the shuffle),
    so the cohort month is the set's minimum and no join back is needed. A
    cohort's size is its activity at offset 0, read with a window over the
    small cohort × offset table.
    """
    joined = _known_customer_lines(lines, links) if links is not None else lines
    months = joined.groupBy("customer_id").agg(F.collect_set(month_start("order_date")).alias("months"))
    tagged = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = tagged.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("active"))
    size = F.sum(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    out = counts.select("cohort_month", "month_offset", size.cast("bigint").alias("cohort_size"), "active")
    return out.select("*", (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_customer_share(latest: DataFrame) -> DataFrame:
    """New, returning and guest orders per sales channel and month.

    An order is ``new`` when it is its customer's first order (earliest
    creation time, then order name), ``returning`` when the customer ordered
    before, and ``unclassified`` for guest checkouts. A customer's first
    order is a ``min_by`` aggregate, reduced per task before the shuffle, and
    meets the orders in an equi-join on the customer id. Guests have a key of
    their own there, so they spread over all tasks and match nothing. Shares
    divide by the channel-month's orders.
    """
    orders = latest.select(
        F.col("order_name").alias("order_id"), numeric_tail("customer_gid").alias("customer_id"),
        "created_at", F.coalesce(F.col("source_name"), F.lit("(none)")).alias("channel"),
    )
    firsts = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by("order_id", F.struct("created_at", "order_id")).alias("first_order_id")
    )
    kind = (
        F.when(F.col("customer_id").isNull(), F.lit("unclassified"))
        .when(F.col("order_id") == F.col("first_order_id"), F.lit("new"))
        .otherwise(F.lit("returning"))
    )
    buyer = F.coalesce("customer_id", F.concat(F.lit("guest "), "order_id"))
    tagged = orders.withColumn("buyer", buyer).join(firsts.withColumnRenamed("customer_id", "buyer"), "buyer", "left").select(
        month_start(utc_date("created_at")).alias("month"), "channel", kind.alias("kind")
    )

    def n(k):
        return F.sum(F.when(F.col("kind") == k, 1).otherwise(0)).cast("bigint").alias(f"{k}_orders")

    counts = tagged.groupBy("month", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), n("new"), n("returning"), n("unclassified")
    )
    return counts.select(
        "*", *[round_double(F.col(f"{k}_orders") / F.col("orders"), 4).alias(f"{k}_share")
               for k in ["new", "returning", "unclassified"]],
    )


# ---------------------------------------------------------------------------
# Jobs over a landing folder


def _latest_shop(spark: SparkSession, landing: str, columns: Sequence[str] | None = None) -> DataFrame:
    return latest_storefront_orders(read_landed(spark, landing, "storefront_orders"), columns)


def storefront_order_lines_job(spark: SparkSession, landing: str) -> DataFrame:
    return storefront_order_lines(_latest_shop(spark, landing))


def storefront_discounts_job(spark: SparkSession, landing: str) -> DataFrame:
    return storefront_discounts(_latest_shop(spark, landing))


def storefront_order_customers_job(spark: SparkSession, landing: str) -> DataFrame:
    return storefront_order_customers(_latest_shop(spark, landing, ["order_name", "customer_gid", "created_at"]))


def tiktok_order_lines_job(spark: SparkSession, landing: str) -> DataFrame:
    return tiktok_order_lines(read_landed(spark, landing, "marketplace_orders"))


def amazon_orders_job(spark: SparkSession, landing: str) -> DataFrame:
    return amazon_order_rows(read_landed(spark, landing, "marketplace_orders"))


def sales_summary_job(spark: SparkSession, landing: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    totals = order_totals(read_landed(spark, landing, "storefront_orders"), read_landed(spark, landing, "marketplace_orders"))
    return sales_summary(totals, start, end)


def net_line_revenue_job(spark: SparkSession, landing: str) -> DataFrame:
    return net_line_revenue(discounted_lines(_latest_shop(spark, landing)))


def promotion_summary_job(spark: SparkSession, landing: str) -> DataFrame:
    return promotion_summary(discounted_lines(_latest_shop(spark, landing)))


def customer_value_job(spark: SparkSession, landing: str) -> DataFrame:
    return customer_value(known_customer_lines(_latest_shop(spark, landing)))


def new_customer_share_job(spark: SparkSession, landing: str) -> DataFrame:
    return new_customer_share(_latest_shop(spark, landing, ["order_name", "customer_gid", "created_at", "source_name"]))


def cohort_retention_job(spark: SparkSession, landing: str) -> DataFrame:
    return cohort_retention(known_customer_lines(_latest_shop(spark, landing)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.

LATEST_STOREFRONT_SQL = """
SELECT * FROM storefront_orders
QUALIFY row_number() OVER (PARTITION BY order_gid ORDER BY updated_at DESC, record_id DESC) = 1
"""

_STOREFRONT_LINE_ROWS_SQL = f"""
WITH latest AS ({LATEST_STOREFRONT_SQL}),
numbered AS (SELECT *, unnest(range(1, len(line_items) + 1)) AS pos FROM latest)
SELECT order_name, created_at, financial_status, currency, pos, line_items[pos] AS l,
  coalesce(nullif(line_items[pos].sku, ''), '') AS sku
FROM numbered
"""

STOREFRONT_ORDER_LINES_SQL = f"""
WITH lines AS ({_STOREFRONT_LINE_ROWS_SQL})
SELECT 'shopify' AS platform, order_name AS order_id, sku,
  arg_min((created_at AT TIME ZONE 'UTC')::DATE, pos) AS order_date,
  arg_min(financial_status, pos) AS status,
  arg_min(l.title, pos) AS product_name,
  sum(coalesce(l.quantity, 0))::BIGINT AS quantity,
  sum(coalesce(TRY_CAST(trim(l.discounted_total) AS DECIMAL(20,6)), 0))::DECIMAL(20,6) AS total,
  sum(TRY_CAST(trim(l.original_total) AS DECIMAL(20,6)))::DECIMAL(20,6) AS original_total,
  arg_min(currency, pos) AS currency
FROM lines GROUP BY order_name, sku
"""

STOREFRONT_DISCOUNTS_SQL = f"""
WITH lines AS ({_STOREFRONT_LINE_ROWS_SQL}),
a AS (
  SELECT order_name, sku, (created_at AT TIME ZONE 'UTC')::DATE AS order_date, pos,
    unnest(range(1, len(l.discount_allocations) + 1)) AS apos, l.discount_allocations AS allocs
  FROM lines
), s AS (
  SELECT order_name, sku, order_date, pos, apos, allocs[apos] AS x FROM a
)
SELECT order_name AS order_id, sku, arg_min(order_date, (pos, apos)) AS order_date,
  CASE x.type_name WHEN 'DiscountCodeApplication' THEN 'code'
    WHEN 'AutomaticDiscountApplication' THEN 'automatic'
    WHEN 'ManualDiscountApplication' THEN 'manual'
    WHEN 'ScriptDiscountApplication' THEN 'script' ELSE 'other' END AS kind,
  coalesce(nullif(x.code, ''), nullif(x.title, ''), '(unnamed)') AS code,
  arg_min(x.allocation_method, (pos, apos)) AS allocation_method,
  arg_min(x.target_selection, (pos, apos)) AS target_selection,
  sum(coalesce(TRY_CAST(trim(x.amount) AS DECIMAL(20,6)), 0))::DECIMAL(20,6) AS amount
FROM s GROUP BY order_name, sku, kind, code
"""

STOREFRONT_ORDER_CUSTOMERS_SQL = f"""
WITH latest AS ({LATEST_STOREFRONT_SQL})
SELECT order_name AS order_id,
  CASE WHEN regexp_full_match(split_part(customer_gid, '/', -1), '[0-9]+')
       THEN split_part(customer_gid, '/', -1) END AS customer_id,
  (created_at AT TIME ZONE 'UTC')::DATE AS order_date
FROM latest
"""

TIKTOK_ORDER_LINES_SQL = """
WITH latest AS (
  SELECT * FROM marketplace_orders WHERE platform = 'tiktok'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, record_id DESC) = 1
), items AS (
  SELECT *, unnest(CASE WHEN len(line_items) = 0 THEN [0] ELSE range(1, len(line_items) + 1) END) AS pos
  FROM latest
), shaped AS (
  SELECT order_id, pos, CASE WHEN pos = 0 THEN NULL ELSE line_items[pos] END AS it,
    make_timestamp(create_time * 1000000)::DATE AS order_date, status, currency,
    coalesce(is_sample_order, false) AS is_sample,
    CASE WHEN coalesce(is_sample_order, false) THEN creator_handle END AS creator
  FROM items
)
SELECT 'tiktok' AS platform, order_id,
  coalesce(nullif(it.seller_sku, ''), nullif(it.sku_id, ''), '') AS sku,
  arg_min(order_date, pos) AS order_date, arg_min(status, pos) AS status,
  arg_min(it.product_name, pos) AS product_name,
  count(*)::BIGINT AS quantity,
  sum(coalesce(TRY_CAST(trim(it.sale_price) AS DECIMAL(20,6)), 0))::DECIMAL(20,6) AS total,
  sum(coalesce(TRY_CAST(trim(it.original_price) AS DECIMAL(20,6)), 0))::DECIMAL(20,6) AS original_total,
  arg_min(currency, pos) AS currency, arg_min(is_sample, pos) AS is_sample, arg_min(creator, pos) AS creator
FROM shaped GROUP BY order_id, sku
"""

AMAZON_ORDERS_SQL = """
SELECT 'amazon' AS platform, order_id, '' AS sku,
  TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS order_date, status,
  NULL::VARCHAR AS product_name,
  (coalesce(items_shipped, 0) + coalesce(items_unshipped, 0))::BIGINT AS quantity,
  coalesce(TRY_CAST(trim(order_total) AS DECIMAL(20,6)), 0)::DECIMAL(20,6) AS total,
  NULL::DECIMAL(20,6) AS original_total, currency
FROM marketplace_orders WHERE platform = 'amazon'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, record_id DESC) = 1
"""

SALES_SUMMARY_SQL = f"""
WITH o AS (
  SELECT platform, order_id, order_date, quantity, total FROM ({STOREFRONT_ORDER_LINES_SQL})
  UNION ALL SELECT platform, order_id, order_date, quantity, total FROM ({TIKTOK_ORDER_LINES_SQL})
  UNION ALL SELECT platform, order_id, order_date, quantity, total FROM ({AMAZON_ORDERS_SQL})
)
SELECT platform, count(DISTINCT order_id)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
  round(sum(total), 2)::DECIMAL(20,6) AS sales
FROM o WHERE order_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
GROUP BY platform
"""

NET_LINE_REVENUE_SQL = f"""
WITH lines AS ({STOREFRONT_ORDER_LINES_SQL}), d AS ({STOREFRONT_DISCOUNTS_SQL}),
per AS (SELECT order_id, sku, sum(amount) AS discounts FROM d GROUP BY ALL)
SELECT l.order_id, l.sku, l.currency, l.original_total, l.total,
  coalesce(per.discounts, 0)::DECIMAL(20,6) AS discounts,
  (l.original_total - coalesce(per.discounts, 0))::DECIMAL(20,6) AS net_revenue
FROM lines l LEFT JOIN per USING (order_id, sku)
"""

PROMOTION_SUMMARY_SQL = f"""
WITH lines AS ({STOREFRONT_ORDER_LINES_SQL}), d AS ({STOREFRONT_DISCOUNTS_SQL}),
j AS (
  SELECT date_trunc('month', l.order_date)::DATE AS month, d.kind, d.code, l.currency,
    d.order_id, d.sku, d.amount, l.original_total
  FROM d JOIN lines l USING (order_id, sku)
), line_once AS (
  SELECT month, kind, code, currency, order_id, sku, any_value(original_total) AS original_total
  FROM j GROUP BY ALL
), g AS (SELECT month, kind, code, currency, sum(original_total) AS gross FROM line_once GROUP BY ALL)
SELECT month, kind, code, currency, count(DISTINCT order_id)::BIGINT AS orders,
  sum(amount)::DECIMAL(20,6) AS amount, any_value(g.gross)::DECIMAL(20,6) AS gross,
  CASE WHEN any_value(g.gross) IS NULL OR any_value(g.gross) = 0 THEN NULL
       ELSE sum(amount)::DOUBLE / any_value(g.gross)::DOUBLE END AS depth
FROM j JOIN g USING (month, kind, code, currency)
GROUP BY month, kind, code, currency
"""

_KNOWN_CUSTOMER_LINES_SQL = f"""
SELECT l.*, c.customer_id FROM ({STOREFRONT_ORDER_LINES_SQL}) l
JOIN ({STOREFRONT_ORDER_CUSTOMERS_SQL}) c USING (order_id)
WHERE c.customer_id IS NOT NULL
"""

CUSTOMER_VALUE_SQL = f"""
SELECT customer_id, currency, count(DISTINCT order_id)::BIGINT AS orders,
  sum(quantity)::BIGINT AS units, sum(total)::DECIMAL(20,6) AS revenue,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_id) >= 2 AS is_repeat
FROM ({_KNOWN_CUSTOMER_LINES_SQL}) GROUP BY customer_id, currency
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM ({_KNOWN_CUSTOMER_LINES_SQL})
), c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY ALL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_month,
  ((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month))::INTEGER AS month_offset,
  any_value(sz.cohort_size)::BIGINT AS cohort_size, count(DISTINCT m.customer_id)::BIGINT AS active,
  count(DISTINCT m.customer_id)::DOUBLE / any_value(sz.cohort_size) AS retention
FROM m JOIN c USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2
"""

NEW_CUSTOMER_SHARE_SQL = f"""
WITH latest AS ({LATEST_STOREFRONT_SQL}),
o AS (
  SELECT order_name AS order_id,
    CASE WHEN regexp_full_match(split_part(customer_gid, '/', -1), '[0-9]+')
         THEN split_part(customer_gid, '/', -1) END AS customer_id,
    created_at, coalesce(source_name, '(none)') AS channel
  FROM latest
),
f AS (
  SELECT customer_id, arg_min(order_id, (created_at, order_id)) AS first_order_id
  FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id
),
t AS (
  SELECT date_trunc('month', (created_at AT TIME ZONE 'UTC')::DATE)::DATE AS month, channel,
    CASE WHEN o.customer_id IS NULL THEN 'unclassified' WHEN o.order_id = f.first_order_id THEN 'new'
         ELSE 'returning' END AS kind
  FROM o LEFT JOIN f ON o.customer_id = f.customer_id
)
SELECT month, channel, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE kind = 'new')::BIGINT AS new_orders,
  count(*) FILTER (WHERE kind = 'returning')::BIGINT AS returning_orders,
  count(*) FILTER (WHERE kind = 'unclassified')::BIGINT AS unclassified_orders,
  round(count(*) FILTER (WHERE kind = 'new') / count(*), 4) AS new_share,
  round(count(*) FILTER (WHERE kind = 'returning') / count(*), 4) AS returning_share,
  round(count(*) FILTER (WHERE kind = 'unclassified') / count(*), 4) AS unclassified_share
FROM t GROUP BY month, channel
"""


def load_orders(spark: SparkSession, landing: str, warehouse: str, synced_at) -> DataFrame:
    """Absorb the landed order feeds into the stored ``orders`` fact and log the run.

    Every feed's rows are folded (storefront lines, short-video shop lines,
    marketplace orders), upserted by platform, order and SKU into the table
    partitioned by order month, and one ledger row per platform is appended.
    A re-dated order leaves its old month.
    """
    from storelens.operators.storage import upsert_partitioned
    from storelens.plans.runs import append_ledger, ledger_rows_for_batch

    batch = all_order_lines(read_landed(spark, landing, "storefront_orders"),
                            read_landed(spark, landing, "marketplace_orders"))
    batch = batch.withColumn("month", F.trunc("order_date", "month"))
    merged = upsert_partitioned(spark, f"{warehouse.rstrip('/')}/orders", batch, ORDER_KEY, "month", synced_at)
    # the ads of two platforms are logged under the platform's own name
    feed = F.concat("platform", F.lit("_orders")).alias("platform")
    counts = batch.groupBy(feed).agg(F.count(F.lit(1)).alias("rows_written"))
    append_ledger(spark, warehouse, ledger_rows_for_batch(counts, synced_at, feed=1))
    return merged
