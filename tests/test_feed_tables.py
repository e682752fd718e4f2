"""Feed shaping functions not covered elsewhere, on rows built here (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.plans import affiliate as R
from storelens.plans import google_ads as G
from storelens.plans import product_feed as P
from storelens.streaming import incremental

D = dt.date(2025, 3, 3)


def test_shopping_products_and_splits(spark):
    rows = spark.createDataFrame([("a", "2025-03-03", "c1", "C", "SKU1", "Tee", 10, 2, 2_000_000, 1.0, 30.0)],
                                 "account_id string, date string, campaign_id string, campaign_name string, "
                                 "product_item_id string, product_title string, impressions long, clicks long, "
                                 "cost_micros long, conversions double, conversions_value double")
    r = G.shopping_products(rows).collect()[0]
    assert (r.product_item_id, r.product_title, float(r.spend), float(r.revenue)) == ("SKU1", "Tee", 2.0, 30.0)
    actions = spark.createDataFrame([("a", "2025-03-03", "c1", "C", "Purchase", "PURCHASE", 2.0, 50.0, 3.0, None)],
                                    "account_id string, date string, campaign_id string, campaign_name string, "
                                    "conversion_action string, conversion_category string, conversions double, "
                                    "conversions_value double, all_conversions double, all_conversions_value double")
    a = G.campaign_splits(actions, "conversion_action").collect()[0]
    assert (a.conversion_action, float(a.all_conversions), float(a.all_conversions_value)) == ("Purchase", 3.0, 0.0)
    devices = spark.createDataFrame([("a", "2025-03-03", "c1", "C", "SEARCH", "MOBILE", 5, 1, None, None, None)],
                                    "account_id string, date string, campaign_id string, campaign_name string, "
                                    "campaign_type string, device string, impressions long, clicks long, "
                                    "cost_micros long, conversions double, conversions_value double")
    d = G.campaign_splits(devices, "device").collect()[0]
    assert (d.device, float(d.spend), d.date) == ("MOBILE", 0.0, D)


def test_asset_groups_and_conversion_actions(spark):
    groups = spark.createDataFrame([("a", "c1", "g1", "Spring", "ENABLED", "LIMITED", ["ASSET_GROUP_LIMITED"], "POOR"),
                                    ("a", "c1", "g2", "Fall", "ENABLED", "ELIGIBLE", [], "GOOD")],
                                   "account_id string, campaign_id string, asset_group_id string, asset_group_name string, "
                                   "status string, primary_status string, primary_status_reasons array<string>, "
                                   "ad_strength string")
    got = {r.asset_group_id: r.primary_status_reasons for r in G.asset_groups(groups).collect()}
    assert got == {"g1": "ASSET_GROUP_LIMITED", "g2": None}
    actions = spark.createDataFrame([("a", "1", "Purchase", "ENABLED", "PURCHASE", "WEBPAGE", "DATA_DRIVEN", None)],
                                    "account_id string, conversion_action_id string, name string, status string, "
                                    "category string, type string, attribution_model string, primary_for_goal boolean")
    r = G.conversion_actions(actions).collect()[0]
    assert (r.action_type, r.primary_for_goal) == ("WEBPAGE", False)


def test_account_performance_and_visibility(spark):
    acct = spark.createDataFrame([("2025-03-03", "2025-03-03", "12", "300", "0.04")],
                                 "date string, week string, clicks string, impressions string, click_through_rate string")
    a = P.account_performance(acct).collect()[0]
    assert (a.date, a.week_start, a.clicks, a.impressions, a.click_through_rate) == (D, D, 12, 300, 0.04)
    vis = spark.createDataFrame([("2025-03-03", "US", 123, "ADS", "rival.com", True, "2", "0.5", "1.2"),
                                 ("2025-03-03", None, 123, None, None, None, None, None, None)],
                                "date string, report_country_code string, report_category_id long, traffic_source string, "
                                "domain string, is_your_domain boolean, rank string, ads_organic_ratio string, "
                                "relative_visibility string")
    rows = sorted((r.traffic_source, r.domain, r.is_your_domain, r.rank) for r in P.visibility(vis).collect())
    assert rows == [("", "", False, None), ("ADS", "rival.com", True, 2)]


def test_creator_and_sample_tables(spark):
    weeks = spark.createDataFrame([("2025-03-03", "ann", "40", 2, [("p1", "30", 2), ("p2", "10", 1)]),
                                   ("2025-03-03", "bob", "0", 0, [])],
                                  "week_start string, creator_handle string, total_video_gmv string, total_units_sold long, "
                                  "products array<struct<product_id:string, video_gmv:string, units_sold:long>>")
    totals, per_product = R.creator_product_weeks(weeks)
    assert {r.creator_handle: r.product_count for r in totals.collect()} == {"ann": 2, "bob": 0}
    assert sorted((r.product_id, r.video_gmv, r.units_sold) for r in per_product.collect()) == [("p1", 30.0, 2), ("p2", 10.0, 1)]
    assert {r.creator_handle: r.total_video_gmv for r in totals.collect()} == {"ann": 40.0, "bob": 0.0}
    profiles = spark.createDataFrame([("ann", "2025-03-01", 0, "old bio"), ("ann", "2025-03-02", 1, "new bio")],
                                     "creator_handle string, updated_at string, position long, bio string")
    weekly = spark.createDataFrame([("2025-03-03", "ann", "5", "1", 1, 1), ("2025-03-03", "bob", "0", "0", 0, 0)],
                                   "week_start string, creator_handle string, gmv string, est_commission string, "
                                   "order_count long, units_sold long")
    current, earners = R.creator_tables(profiles, weekly, min_gmv=1)
    assert [r.bio for r in current.collect()] == ["new bio"]
    assert [r.creator_handle for r in earners.collect()] == ["ann"]
    assert R.creator_tables(profiles, weekly)[1].count() == 2
    requests = spark.createDataFrame([("ann", "p1", "Tee", "APPROVED", "2025-03-03", "2025-03-04"),
                                      ("bob", "p1", "Tee", "PENDING", "2025-03-03", "2025-03-05")],
                                     "creator_handle string, product_id string, product_title string, status string, "
                                     "week_start string, updated_at string")
    by_product = spark.createDataFrame([("2025-03-03", "p1", "2", "1", "1", "12.5")],
                                       "week_start string, product_id string, total_requests string, "
                                       "approved string, videos_from_samples string, sample_gmv string")
    current_req, weekly_req, products = R.sample_tables(requests, by_product)
    assert "email" not in current_req.columns
    assert sorted((r.status, r.requests) for r in weekly_req.collect()) == [("APPROVED", 1), ("PENDING", 1)]
    assert [(r.total_requests, r.approved, r.sample_gmv) for r in products.collect()] == [(2, 1, 12.5)]


def test_coverage_marks_done_and_retries_skipped(spark):
    wanted = spark.createDataFrame([(D, "A"), (D, "B"), (D, "C")], "week_start date, item string")
    t0 = dt.datetime(2025, 3, 10)
    coverage = incremental.record_coverage(None, spark.createDataFrame(
        [(D, "A", "done", t0), (D, "B", "skipped", t0), (D, "C", "done", t0), (D, "C", "skipped", t0 + dt.timedelta(1))],
        "week_start date, item string, status string, attempted_at timestamp"), ["week_start", "item"])
    pending = sorted(r.item for r in incremental.pending_coverage(wanted, coverage, ["week_start", "item"]).collect())
    assert pending == ["B", "C"]
    assert incremental.pending_coverage(wanted, coverage, ["week_start", "item"], refresh=True).count() == 3
    assert coverage.where(F.col("item") == "C").collect()[0].status == "skipped"
