"""Plan properties the jobs rely on at scale."""

import re

from storelens.functions.choose import latest_per_key
from storelens.plans import ads, margin, orders, search_terms, short_video


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _scans(plan, table):
    return len(re.findall(rf"/{table}\.parquet[,\]]", plan))


def test_top_n_keeps_n_per_task_before_the_shuffle(spark):
    rows = spark.range(0, 1000).selectExpr("date_add(date'2025-03-01', cast(id % 3 as int)) as date",
                                           "cast(id as string) as product_id", "cast(id % 97 as double) as gmv")
    plan = _plan(short_video.top_sellers_per_day(rows, k=5))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_per_key_reduces_before_the_shuffle(spark):
    rows = spark.range(0, 1000).selectExpr("id % 3 as k", "id as t", "cast(id as string) as v")
    plan = _plan(latest_per_key(rows, ["k"], ["t"]))
    assert re.search(r"partial_max_by", plan), plan


def test_audit_reads_only_the_columns_it_uses(spark, sf001):
    df = search_terms.search_term_audit_job(spark, sf001)
    schema = re.search(r"ReadSchema: struct<([^\n]*)>", _formatted(spark, df))
    fields = schema.group(1)
    for unused in ["campaign_name", "ad_group_name", "conversions_value", "organic_impressions", "status"]:
        assert f"{unused}:" not in fields, fields


def test_margin_scans_each_landed_table_once(spark, sf001):
    plan = _plan(margin.contribution_margin_job(spark, sf001))
    for table in ["marketplace_orders", "settlement_transactions", "settlement_statements", "ad_report_rows"]:
        assert _scans(plan, table) == 1, table


def test_order_reports_read_the_documents_once(spark, sf001):
    latest = orders.latest_storefront_orders(spark.read.parquet(f"{sf001}/storefront_orders.parquet"))
    for df in [orders.cohort_retention(orders.known_customer_lines(latest)),
               orders.customer_value(orders.known_customer_lines(latest)),
               orders.net_line_revenue(orders.discounted_lines(latest)),
               orders.promotion_summary(orders.discounted_lines(latest))]:
        assert _scans(_plan(df), "storefront_orders") == 1


def test_date_range_reaches_the_scan(spark, sf001):
    plan = _formatted(spark, ads.spend_summary_job(spark, sf001, "2025-02-01", "2025-02-28"))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", plan)
    assert any("report_date" in p for p in pushed), pushed
