import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.plans import margin
from tests.oracle import assert_matches

KEY = ["week_start", "product_id", "currency"]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_contribution_margin_matches_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches(margin.contribution_margin_job(spark, folder), folder, margin.CONTRIBUTION_MARGIN_SQL, KEY)


def test_contribution_margin_keys_are_unique_and_spend_is_kept(spark, sf001):
    out = margin.contribution_margin_job(spark, sf001)
    assert out.count() == out.select(*KEY).distinct().count()
    facts = spark.read.parquet(f"{sf001}/ad_report_rows.parquet")
    from storelens.plans import ads
    spend = ads.ad_metrics(facts).where(F.col("platform") == "tiktok").agg(F.sum("spend")).collect()[0][0]
    allocated = out.agg(F.sum("ad_cost")).collect()[0][0]
    assert float(allocated) == pytest.approx(float(spend), abs=0.01)


def test_margin_with_unit_costs(spark, scratch):
    D = dt.date(2025, 3, 3)
    lines = spark.createDataFrame(
        [("o1", "A", D, "COMPLETED", 2, 30.0, "USD", False), ("o1", "B", D, "COMPLETED", 1, 10.0, "USD", False),
         ("o2", "A", D, "CANCELLED", 1, 15.0, "USD", False), ("o3", "A", D, "COMPLETED", 1, 0.0, "USD", True)],
        "order_id string, sku string, order_date date, status string, quantity long, total double, currency string, "
        "is_sample boolean")
    amounts = spark.createDataFrame(
        [("o1", dt.datetime(2025, 3, 3), -4.0, 0.0, 0.0, 0.0, 0.0, 0.0, -8.0),
         ("o9", dt.datetime(2025, 3, 4), -1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
        "order_id string, order_create_time timestamp, platform_commission_amount double, referral_fee_amount double, "
        "transaction_fee_amount double, affiliate_commission_amount double, affiliate_ads_commission_amount double, "
        "shipping_fee_amount double, customer_refund_amount double")
    pw = {(r.product_id): (float(r.gmv), r.units_sold, float(r.commission), float(r.refunds))
          for r in margin.product_weeks(lines, amounts).collect()}
    assert pw == {"A": (30.0, 3, 3.0, 6.0), "B": (10.0, 1, 1.0, 2.0), None: (0.0, 0, 1.0, 0.0)}
    facts = spark.createDataFrame([("tiktok", D, "USD", 8.0), ("tiktok", D + dt.timedelta(1), "USD", 2.0),
                                   ("meta", D, "USD", 99.0)], "platform string, date date, currency string, spend double")
    ad = {(r.product_id, r.date): float(r.cost) for r in margin.ad_cost_by_product(facts, lines).collect()}
    assert ad == {("A", D): 6.0, ("B", D): 2.0, (None, D + dt.timedelta(1)): 2.0}
    costs = spark.createDataFrame([("A", 5.0)], "product_id string, unit_cost double")
    from storelens.plans.affiliate import contribution_margin
    got = {(r.product_id, r.currency): (r.contribution_margin and float(r.contribution_margin), float(r.margin_before_cogs))
           for r in contribution_margin(margin.product_weeks(lines, amounts), margin.ad_cost_by_product(facts, lines),
                                        costs).collect()}
    assert got == {("A", "USD"): (0.0, 15.0), ("B", "USD"): (None, 5.0), (None, None): (None, -1.0),
                   (None, "USD"): (None, -2.0)}


def test_margin_survives_repartitioning(spark, sf001):
    from tests.test_streaming import _same

    def read(t):
        return spark.read.parquet(f"{sf001}/{t}.parquet")

    base = margin.shop_contribution_margin(read("marketplace_orders"), read("settlement_statements"),
                                           read("settlement_transactions"), read("ad_report_rows"))
    shuffled = margin.shop_contribution_margin(read("marketplace_orders").repartition(7),
                                               read("settlement_statements").repartition(3),
                                               read("settlement_transactions").repartition(5),
                                               read("ad_report_rows").repartition(11))
    assert _same(base, shuffled)


def test_single_lineage_equals_the_two_input_form(spark, sf001):
    from storelens.plans import ads, orders, settlements
    from storelens.plans.affiliate import contribution_margin
    from tests.test_streaming import _same

    def read(t):
        return spark.read.parquet(f"{sf001}/{t}.parquet")

    lines = orders.tiktok_order_lines(read("marketplace_orders"))
    amounts = settlements.settlement_orders(read("settlement_statements"), read("settlement_transactions"))
    two = contribution_margin(margin.product_weeks(lines, amounts),
                              margin.ad_cost_by_product(ads.ad_metrics(read("ad_report_rows")), lines))
    one = margin.shop_contribution_margin(read("marketplace_orders"), read("settlement_statements"),
                                          read("settlement_transactions"), read("ad_report_rows"))
    assert _same(one, two)
