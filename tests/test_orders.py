import pytest

from storelens.plans import orders
from tests.oracle import assert_matches

CASES = [
    ("storefront_order_lines", orders.storefront_order_lines_job, orders.STOREFRONT_ORDER_LINES_SQL, orders.ORDER_KEY),
    ("storefront_discounts", orders.storefront_discounts_job, orders.STOREFRONT_DISCOUNTS_SQL,
     ["order_id", "sku", "kind", "code"]),
    ("storefront_order_customers", orders.storefront_order_customers_job, orders.STOREFRONT_ORDER_CUSTOMERS_SQL,
     ["order_id"]),
    ("tiktok_order_lines", orders.tiktok_order_lines_job, orders.TIKTOK_ORDER_LINES_SQL, orders.ORDER_KEY),
    ("amazon_orders", orders.amazon_orders_job, orders.AMAZON_ORDERS_SQL, orders.ORDER_KEY),
    ("sales_summary", orders.sales_summary_job, orders.SALES_SUMMARY_SQL, ["platform"]),
    ("net_line_revenue", orders.net_line_revenue_job, orders.NET_LINE_REVENUE_SQL, ["order_id", "sku"]),
    ("promotion_summary", orders.promotion_summary_job, orders.PROMOTION_SUMMARY_SQL,
     ["month", "kind", "code", "currency"]),
    ("customer_value", orders.customer_value_job, orders.CUSTOMER_VALUE_SQL, ["customer_id", "currency"]),
    ("cohort_retention", orders.cohort_retention_job, orders.COHORT_RETENTION_SQL, ["cohort_month", "month_offset"]),
    ("new_customer_share", orders.new_customer_share_job, orders.NEW_CUSTOMER_SHARE_SQL, ["month", "channel"]),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, name, job, sql, key):
    folder = request.getfixturevalue(folder_name)
    assert_matches(job(spark, folder), folder, sql, key)


def _order(spark, lines):
    return spark.createDataFrame(
        [(1, "gid://shop/Order/1", "#1", "2025-03-01 10:00:00", "2025-03-01 10:00:00", "PAID", None, "USD", lines)],
        "record_id long, order_gid string, order_name string, created_at string, updated_at string, "
        "financial_status string, customer_gid string, currency string, "
        "line_items array<struct<sku:string,title:string,quantity:bigint,discounted_total:string,"
        "original_total:string,discount_allocations:array<struct<amount:string,type_name:string,"
        "allocation_method:string,target_selection:string,code:string,title:string>>>>",
    ).selectExpr("*", "cast(created_at as timestamp) as created", "cast(updated_at as timestamp) as updated") \
        .drop("created_at", "updated_at").withColumnRenamed("created", "created_at") \
        .withColumnRenamed("updated", "updated_at")


def test_two_lines_of_one_sku_fold(spark):
    alloc = lambda amount: [(amount, "DiscountCodeApplication", "ACROSS", "ALL", "SAVE", None)]
    df = _order(spark, [("A", "first", 1, "8", None, alloc("1")), ("A", "second", 2, "12", "15", alloc("2"))])
    line = orders.storefront_order_lines(df).collect()[0]
    assert (line.quantity, float(line.total), float(line.original_total), line.product_name) == (3, 20.0, 15.0, "first")
    disc = orders.storefront_discounts(df).collect()[0]
    assert (disc.kind, disc.code, float(disc.amount)) == ("code", "SAVE", 3.0)
    link = orders.storefront_order_customers(df).collect()[0]
    assert link.customer_id is None


def test_order_without_lines_still_links_customer(spark):
    df = _order(spark, [])
    assert orders.storefront_order_lines(df).count() == 0
    assert orders.storefront_order_customers(df).count() == 1


def test_new_customer_share_classifies_first_orders_and_guests(spark):
    import datetime as dt

    # made-up storefront documents: one customer ordering twice, a guest, a second customer
    t = dt.datetime(2025, 3, 1, 12, 0, 0)
    latest = spark.createDataFrame(
        [("#1", "gid://shopify/Customer/7", t, "web"), ("#2", "gid://shopify/Customer/7", t + dt.timedelta(days=3), "web"),
         ("#3", None, t, "web"), ("#4", "gid://shopify/Customer/8", t, None), ("#0", "gid://shopify/Customer/8", t, None)],
        "order_name string, customer_gid string, created_at timestamp, source_name string")
    got = {r.channel: (r.orders, r.new_orders, r.returning_orders, r.unclassified_orders, r.new_share)
           for r in orders.new_customer_share(latest).collect()}
    assert got == {"web": (3, 1, 1, 1, 0.3333), "(none)": (2, 1, 1, 0, 0.5)}


def test_order_totals_equal_folded_lines(spark, odd):
    from pyspark.sql import functions as F

    from tests.test_streaming import _same

    shop = spark.read.parquet(f"{odd}/storefront_orders.parquet")
    market = spark.read.parquet(f"{odd}/marketplace_orders.parquet")

    def per_order(df):
        return df.groupBy("platform", "order_id").agg(F.min("order_date").alias("d"), F.sum("quantity").alias("q"),
                                                      F.sum("total").alias("t"))

    assert _same(per_order(orders.order_totals(shop, market)), per_order(orders.all_order_lines(shop, market)))


@pytest.mark.parametrize("job", [orders.storefront_order_customers_job, orders.new_customer_share_job])
def test_customer_reports_do_not_read_line_items(spark, data_root, job):
    plan = job(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "customer_gid" in plan and "line_items" not in plan
