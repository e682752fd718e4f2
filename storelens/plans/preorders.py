"""Pre-order bookings, their lines and storefront exports, waitlists with
daily per-variant allocation, and the demand and sell-through analyses.

Money is in each booking's own currency with no exchange rate, so every sum
here is per currency. Lines cancel on their own, so demand filters at line
grain, and refunds are netted against totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.functions.cleaning import ensure_columns
from storelens.functions.values import MONEY, round_double, safe_ratio
from storelens.operators.maintenance import add_snapshot
from storelens.sources.landed import read_landed

#: Waitlist states whose allocation can still move, so they are snapshotted daily.
SNAPSHOT_STATES = ["live", "scheduled"]

_LINE_T = (
    "array<struct<id:string,sku:string,product_id:string,variant_id:string,name:string,quantity:bigint,"
    "unit_price:string,total_discount:string,total:string,cancelled:boolean,cancelled_at:string,"
    "earliest_ship_date:string,latest_ship_date:string,waitlist_id:string,shopify_line_item_id:string>>"
)
_EXPORT_T = "array<struct<id:string,order_number:string,type:string,created_at:string,line_items:array<string>>>"


#: Payload schemas to read bookings and waitlists with (omitted fields read as NULL).
PREORDER_SCHEMA = (
    "id string, order_number string, created_at string, placed_at string, cancelled_at string, cancel_reason string, "
    "currency string, subtotal_price string, total_discounts string, total_tax string, total_price string, "
    f"total_refunded string, line_items {_LINE_T}, exported_orders {_EXPORT_T}"
)
WAITLIST_SCHEMA = (
    "id string, created_at string, updated_at string, state string, launch_date string, "
    "availability struct<product:struct<product_id:string,buy_size:bigint,committed:bigint,available:bigint>,"
    "variants:array<struct<variant_id:string,sku:string,buy_size:bigint,committed:bigint,available:bigint>>>"
)


def _money(c):
    return F.col(c).cast("string").try_cast(MONEY)


def preorders(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bookings with counts and first export; lines and exports with their position.

    Lines and exports without an id are dropped from their tables but still
    counted in the booking's header.
    """
    rows = ensure_columns(rows, {
        "order_number": "string", "created_at": "string", "placed_at": "string", "cancelled_at": "string",
        "cancel_reason": "string", "currency": "string", "subtotal_price": "string", "total_discounts": "string",
        "total_tax": "string", "total_price": "string", "total_refunded": "string", "line_items": _LINE_T,
        "exported_orders": _EXPORT_T,
    })
    items = F.coalesce(F.col("line_items"), F.array())
    exports = F.coalesce(F.col("exported_orders"), F.array())
    first = F.get(exports, 0)
    bookings = rows.select(
        F.col("id").cast("string").alias("preorder_id"), "order_number", "created_at", "placed_at", "cancelled_at",
        "cancel_reason", "currency",
        *[_money(c).alias(c) for c in ["subtotal_price", "total_discounts", "total_tax", "total_price", "total_refunded"]],
        F.size(items).alias("n_lines"),
        F.aggregate(items, F.lit(0).cast("bigint"), lambda a, li: a + F.coalesce(li["quantity"].cast("bigint"), F.lit(0).cast("bigint")))
        .alias("n_units"),
        first["id"].cast("string").alias("shopify_order_id"), first["order_number"].alias("shopify_order_number"),
        first["created_at"].alias("exported_at"), F.size(exports).alias("n_exported"),
    )
    lines = rows.select(F.col("id").cast("string").alias("preorder_id"), F.posexplode(items).alias("line_no", "li")) \
        .where(F.coalesce(F.col("li.id").cast("string"), F.lit("")) != "").select(
        "preorder_id", F.col("li.id").cast("string").alias("line_id"), "line_no", "li.sku", "li.product_id",
        "li.variant_id", "li.name", F.coalesce(F.col("li.quantity").cast("bigint"), F.lit(0)).alias("quantity"),
        _money("li.unit_price").alias("unit_price"), _money("li.total_discount").alias("total_discount"),
        _money("li.total").alias("total"), F.coalesce(F.col("li.cancelled"), F.lit(False)).alias("cancelled"),
        "li.cancelled_at", "li.earliest_ship_date", "li.latest_ship_date", "li.waitlist_id",
    )
    exported = rows.select(F.col("id").cast("string").alias("preorder_id"), F.posexplode(exports).alias("export_no", "ex")) \
        .where(F.col("ex.id").isNotNull()).select(
        "preorder_id", F.col("ex.id").cast("string").alias("shopify_order_id"), "export_no",
        F.col("ex.order_number").alias("shopify_order_number"), F.col("ex.type").alias("export_type"),
        F.col("ex.created_at").alias("exported_at"), F.coalesce(F.size("ex.line_items"), F.lit(0)).alias("n_lines"),
    )
    return bookings, lines, exported


def waitlists(rows: DataFrame, day, all_states: bool = False) -> tuple[DataFrame, DataFrame]:
    """Current state of every waitlist, and a dated per-variant allocation snapshot.

    Only waitlists whose state (ignoring case) can still move are snapshotted,
    unless ``all_states``; variants without an id are left out.
    """
    rows = ensure_columns(rows, {
        "created_at": "string", "updated_at": "string", "state": "string", "launch_date": "string",
        "availability": "struct<product:struct<product_id:string,buy_size:bigint,committed:bigint,available:bigint>,"
                        "variants:array<struct<variant_id:string,sku:string,buy_size:bigint,committed:bigint,available:bigint>>>",
    })
    state = rows.select(
        F.col("id").cast("string").alias("waitlist_id"), "created_at", "updated_at", "state", "launch_date",
        F.col("availability.product.product_id").alias("product_id"),
        F.col("availability.product.buy_size").cast("bigint").alias("buy_size"),
        F.col("availability.product.committed").cast("bigint").alias("committed"),
        F.col("availability.product.available").cast("bigint").alias("available"),
        F.coalesce(F.size("availability.variants"), F.lit(0)).alias("n_variants"),
    )
    live = rows if all_states else rows.where(F.lower(F.col("state")).isin(*SNAPSHOT_STATES))
    variants = live.select(F.col("id").cast("string").alias("waitlist_id"), "state",
                           F.inline("availability.variants")).where(F.col("variant_id").isNotNull()).select(
        "waitlist_id", F.col("variant_id").cast("string").alias("variant_id"), "sku", "state",
        F.col("buy_size").cast("bigint").alias("buy_size"), F.col("committed").cast("bigint").alias("committed"),
        F.col("available").cast("bigint").alias("available"),
    )
    return state, add_snapshot(None, variants, ["waitlist_id", "variant_id"], day)


def preorder_demand(bookings: DataFrame, lines: DataFrame, exports: DataFrame | None = None) -> DataFrame:
    """Per currency: uncancelled line demand, revenue net of refunds and booking-to-export lag.

    Demand counts lines that are not cancelled, on bookings that are not
    cancelled. Revenue is the bookings' total price minus refunds. The lag is
    days from booking to its first export (median, 90th percentile) over
    exported bookings, and the exported share of bookings.
    """
    live_b = bookings.where(F.col("cancelled_at").isNull())
    cur = live_b.select("preorder_id", "currency")
    demand = lines.where(~F.col("cancelled")).join(cur, "preorder_id").groupBy("currency").agg(
        F.sum("quantity").alias("units"), F.sum(F.coalesce("total", F.lit(0))).cast(MONEY).alias("line_total"),
        F.count_distinct("preorder_id").alias("bookings_with_demand"),
    )
    booked = F.to_timestamp("created_at")
    exported = F.to_timestamp("exported_at")
    lag = F.when(exported.isNotNull(), (F.unix_timestamp(exported) - F.unix_timestamp(booked)) / 86400.0)
    money = live_b.groupBy("currency").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.coalesce("total_price", F.lit(0))).cast(MONEY).alias("revenue"),
        F.sum(F.coalesce("total_refunded", F.lit(0))).cast(MONEY).alias("refunded"),
        F.sum(F.when(F.col("n_exported") > 0, 1).otherwise(0)).alias("exported"),
        F.percentile_approx(lag, 0.5, 10000).alias("median_lag_days"),
        F.percentile_approx(lag, 0.9, 10000).alias("p90_lag_days"),
    )
    return money.join(demand, "currency", "left").select(
        "currency", "bookings", F.coalesce("bookings_with_demand", F.lit(0)).alias("bookings_with_demand"),
        F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("line_total", F.lit(0).cast(MONEY)).alias("line_total"),
        "revenue", "refunded", (F.col("revenue") - F.col("refunded")).cast(MONEY).alias("net_revenue"),
        round_double(safe_ratio("exported", "bookings"), 4).alias("exported_share"),
        round_double(F.col("median_lag_days"), 2).alias("median_lag_days"),
        round_double(F.col("p90_lag_days"), 2).alias("p90_lag_days"),
    )


def sell_through(allocation: DataFrame) -> DataFrame:
    """Committed over offered units per waitlist variant and snapshot, and its change
    since the variant's previous snapshot.

    The window is per (waitlist, variant): each holds one row per snapshot day,
    so a partition stays as small as the number of days observed.
    """
    rate = safe_ratio("committed", "buy_size", None)
    w = Window.partitionBy("waitlist_id", "variant_id").orderBy("snapshot_date")
    s = allocation.select("snapshot_date", "waitlist_id", "variant_id", "sku", "buy_size", "committed", "available",
                          round_double(rate, 4).alias("sell_through"))
    prev = F.lag("sell_through").over(w)
    return s.select("*", prev.alias("previous_sell_through"),
                    round_double(F.col("sell_through") - prev, 4).alias("change"),
                    (F.col("committed") - F.lag("committed").over(w)).alias("committed_change"))


def landed_preorders(rows: DataFrame) -> DataFrame:
    """The latest state of every landed booking, in the form that :func:`preorders` reads.

    Exports come in any order; they are put in the order of their time, so that
    the first one is the earliest.
    """
    latest = latest_per_key(rows, ["preorder_id"], ["updated_at", "record_id"])

    def line(x):
        missing = {"product_id": "string", "variant_id": "string", "name": "string", "unit_price": "string", "total_discount": "string",
                   "cancelled_at": "string", "earliest_ship_date": "string", "latest_ship_date": "string"}
        return F.struct(x["line_id"].alias("id"), x["sku"].alias("sku"), x["waitlist_id"].alias("waitlist_id"), x["quantity"].alias("quantity"),
                        x["total"].alias("total"), x["cancelled"].alias("cancelled"), *(F.lit(None).cast(t).alias(n) for n, t in missing.items()))

    def export(x):
        return F.struct(x["order_id"].alias("id"), F.lit(None).cast("string").alias("order_number"), F.lit(None).cast("string").alias("type"),
                        x["exported_at"].alias("created_at"), F.array().cast("array<string>").alias("line_items"))

    in_time = F.array_sort(F.transform("exports", lambda x: F.struct(x["exported_at"].alias("exported_at"), x["order_id"].alias("order_id"))))
    return latest.select(F.col("preorder_id").alias("id"), "created_at", "cancelled_at", "currency", "total_price", "total_refunded",
                         F.transform("line_items", line).alias("line_items"), F.transform(in_time, export).alias("exported_orders"))


def preorders_job(spark: SparkSession, landing: str) -> DataFrame:
    """One row per pre-order booking: its money, lines, units and first export."""
    bookings, _, _ = preorders(landed_preorders(read_landed(spark, landing, "preorder_records")))
    return bookings.select("preorder_id", "created_at", "cancelled_at", "currency", "total_price", "total_refunded", "n_lines", "n_units",
                           "shopify_order_id", "exported_at", "n_exported")


def preorder_demand_job(spark: SparkSession, landing: str) -> DataFrame:
    """Open pre-order demand, net revenue and export lag per currency."""
    bookings, lines, _ = preorders(landed_preorders(read_landed(spark, landing, "preorder_records")))
    return preorder_demand(bookings, lines)


def waitlist_allocation(rows: DataFrame) -> DataFrame:
    """Offered and committed units per day, waitlist and variant, from each day's last fetch."""
    latest = latest_per_key(rows, ["snapshot_date", "waitlist_id"], ["fetched_at", "record_id"])
    return latest.select("snapshot_date", "waitlist_id", "state", F.inline("variants")).where(F.col("variant_id").isNotNull())


def waitlist_allocation_job(spark: SparkSession, landing: str) -> DataFrame:
    """Daily allocation of every waitlist variant."""
    return waitlist_allocation(read_landed(spark, landing, "waitlist_snapshots"))


def sell_through_job(spark: SparkSession, landing: str) -> DataFrame:
    """Committed share of every waitlist variant's offered units, and its change between snapshots."""
    return sell_through(waitlist_allocation_job(spark, landing))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.

PREORDERS_SQL = """
SELECT preorder_id, created_at, cancelled_at, currency, total_price::DECIMAL(18, 2) AS total_price,
  total_refunded::DECIMAL(18, 2) AS total_refunded, coalesce(len(line_items), 0) AS n_lines,
  coalesce(list_sum([x.quantity FOR x IN line_items]), 0)::BIGINT AS n_units,
  list_sort([{'at': x.exported_at, 'id': x.order_id} FOR x IN exports], 'ASC', 'NULLS FIRST')[1].id AS shopify_order_id,
  list_sort([{'at': x.exported_at, 'id': x.order_id} FOR x IN exports], 'ASC', 'NULLS FIRST')[1].at AS exported_at,
  coalesce(len(exports), 0) AS n_exported
FROM preorder_records
QUALIFY row_number() OVER (PARTITION BY preorder_id ORDER BY updated_at DESC, record_id DESC) = 1
"""
SELL_THROUGH_SQL = """
WITH latest AS (
  SELECT * FROM waitlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, waitlist_id ORDER BY fetched_at DESC, record_id DESC) = 1
), allocation AS (
  SELECT snapshot_date, waitlist_id, v.variant_id, v.sku, v.buy_size, v.committed, v.available
  FROM latest, unnest(variants) AS u(v) WHERE v.variant_id IS NOT NULL
), rates AS (
  SELECT *, CASE WHEN buy_size <> 0 THEN round(committed / buy_size, 4) END AS sell_through FROM allocation
)
SELECT *, lag(sell_through) OVER w AS previous_sell_through, round(sell_through - lag(sell_through) OVER w, 4) AS change,
  committed - lag(committed) OVER w AS committed_change
FROM rates WINDOW w AS (PARTITION BY waitlist_id, variant_id ORDER BY snapshot_date)
"""
