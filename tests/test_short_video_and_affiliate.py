"""Short-video shop and affiliate programme shaping over rows built here (all made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from storelens.plans import affiliate as R
from storelens.plans import short_video as T

D = dt.date(2025, 3, 3)


def _json_rows(spark, rows):
    return spark.read.json(spark.sparkContext.parallelize([json.dumps(r) for r in rows]))


def test_shop_performance_four_rows_per_day(spark):
    iv = _json_rows(spark, [{
        "start_date": "2025-03-03", "gmv": {"amount": "100", "currency": "USD"}, "buyers": 9, "orders": 10,
        "units_sold": 12, "refunds": {"amount": "5"},
        "gmv_breakdowns": [{"type": "LIVE", "amount": "60"}, {"type": "VIDEO", "amount": "30"}],
        "buyer_breakdowns": [{"type": "LIVE", "amount": 5}],
    }])
    perf = {r.content_type: r for r in T.shop_performance(iv).collect()}
    assert set(perf) == {"LIVE", "VIDEO", "PRODUCT_CARD", "TOTAL"}
    assert (perf["LIVE"].gmv, perf["LIVE"].buyers, perf["LIVE"].orders) == (60.0, 5, None)
    assert (perf["PRODUCT_CARD"].gmv, perf["TOTAL"].gmv, perf["TOTAL"].orders, perf["TOTAL"].refunds) == (None, 100.0, 10, 5.0)
    mix = {r.content_type: (r.gmv, r.share_pct) for r in T.sales_source_mix(T.shop_performance(iv)).collect()}
    assert mix == {"LIVE": (60.0, 66.7), "VIDEO": (30.0, 33.3), "PRODUCT_CARD": (0.0, 0.0)}


def test_videos_first_product(spark):
    rows = _json_rows(spark, [
        {"id": "v1", "account_type": "OFFICIAL", "gmv": {"amount": "10", "currency": "USD"},
         "products": [{"id": "p1", "name": "Tee"}, {"id": "p2", "name": "Hat"}]},
        {"id": "v2", "account_type": "OFFICIAL", "gmv": {"amount": "0"}, "products": []},
    ])
    got = {r.video_id: (r.product_id, r.product_count) for r in T.videos(rows, "2025-03-01", "2025-03-08").collect()}
    assert got == {"v1": ("p1", 2), "v2": (None, 0)}
    assert T.videos(rows, "2025-03-01", "2025-03-08", positive_only=True).count() == 1


def test_top_sellers_and_live_products(spark):
    sellers = spark.createDataFrame([(D, "p1", 5.0), (D, "p2", 9.0), (D, "p3", 0.0), (D, "p4", 1.0)],
                                    "date date, product_id string, gmv double")
    top = T.top_sellers_per_day(sellers, k=2)
    assert sorted(r.product_id for r in top.collect()) == ["p1", "p2"]
    details = _json_rows(spark, [
        {"product_id": "p1", "date": "2025-03-03", "intervals": [{
            "impression_breakdowns": [{"type": "LIVE", "amount": "10"}],
            "gmv_breakdowns": [{"type": "VIDEO", "amount": "3", "currency": "USD"},
                               {"type": "LIVE", "amount": "4.567", "currency": "USD"}]}]},
        {"product_id": "p2", "date": "2025-03-03", "intervals": [{"gmv_breakdowns": [{"type": "VIDEO", "amount": "1"}]}]},
        {"product_id": "p4", "date": "2025-03-03", "intervals": [{"gmv_breakdowns": [{"type": "LIVE", "amount": "1"}]}]},
    ]).withColumn("date", F.col("date").cast("date"))
    got = [(r.product_id, r.live_impressions, r.live_gmv, r.currency) for r in T.live_products(details, top).collect()]
    assert got == [("p1", 10, 4.57, "USD")]


def test_reconcile_live(spark):
    lives = spark.createDataFrame(
        [("l1", "OFFICIAL_ACCOUNTS", 1741003200, 100.0, "2025-03-03 10:00:00"),
         ("l1", "OFFICIAL_ACCOUNTS", 1741003200, 120.0, "2025-03-04 10:00:00"),
         ("l2", "AFFILIATE", 1741003200, 999.0, "2025-03-04 10:00:00"),
         ("l3", "OFFICIAL_ACCOUNTS", 1741089600, 50.0, "2025-03-04 10:00:00"),
         ("l4", "OFFICIAL_ACCOUNTS", None, 50.0, "2025-03-04 10:00:00")],
        "live_id string, account_type string, start_time long, gmv double, synced_at string")
    products = spark.createDataFrame([(D, "p1", 110.0), (D + dt.timedelta(1), "p1", 20.0)],
                                     "date date, product_id string, live_gmv double")
    got = {r.date: (r.product_gmv, r.session_gmv, r.needs_check) for r in
           T.reconcile_live(lives, products, "2025-03-01", "2025-03-10").collect()}
    assert got == {D: (110.0, 120.0, False), D + dt.timedelta(1): (20.0, 50.0, True)}
    days = sorted(r.date for r in T.own_live_days(lives, "2025-03-01", "2025-03-10").collect())
    assert days == [D, D + dt.timedelta(1)]


def test_creators_last_wins_per_source(spark):
    apps = _json_rows(spark, [
        {"position": 0, "creator": {"username": "ann", "nickname": "A", "user_id": 1, "follower_count": "10",
                                     "gmv": {"amount": "1.5"}}},
        {"position": 1, "creator": {"username": "ann", "nickname": "Ann", "user_id": 1}},
        {"position": 2, "creator": {"username": "", "nickname": "x"}},
    ])
    roster = spark.createDataFrame([("f.csv", 3, "ann", "Ann R", "1"), ("f.csv", 4, "bob", "Bob", "2")],
                                   "source_file string, line_no int, handle string, display_name string, creator_id string")
    got = sorted((r.handle, r.source, r.display_name) for r in T.creators(apps, roster).collect())
    assert got == [("ann", "api", "Ann"), ("ann", "file", "Ann R"), ("bob", "file", "Bob")]


def test_metrics_and_health(spark):
    pages = _json_rows(spark, [{"data": {"gmv": [{"date": "2025-03-03", "value": "12.5"}],
                                         "aov": [{"date": "2025-03-03", "value": 30}]}}])
    got = {r.metric: (r.value, r.is_ratio) for r in R.metrics(pages).collect()}
    assert got == {"gmv": (12.5, False), "aov": (30.0, True)}
    health = _json_rows(spark, [{"series": [{"date": "2025-03-03", "sps_score": "4.1", "dimensions": [
        {"name": "Product Satisfaction Rate", "score": 90}, {"name": "Fulfillment", "score": 80},
        {"name": "fulfillment speed", "score": 70}]}]}])
    r = R.shop_health(health).collect()[0]
    assert (r.sps_score, r.product_satisfaction, r.fulfillment_logistics, r.customer_service) == (4.1, 90.0, 70.0, None)


def test_product_weeks_activity_and_margin(spark):
    rows = spark.createDataFrame(
        [("2025-03-03", "p1", "Tee", 100.0, 10.0, 4, 0, None), ("2025-03-03", "p2", "Hat", 0.0, 0.0, 0, 0, None)],
        "week_start string, product_id string, product_name string, gmv double, est_commission double, units_sold long, "
        "refund_units long, sc_clicks long")
    assert [r.product_id for r in R.product_weeks(rows).collect()] == ["p1"]
    pw = spark.createDataFrame([(D, "p1", 100.0, 4, 10.0, 5.0)],
                               "week_start date, product_id string, gmv double, units_sold long, commission double, refunds double")
    ads = spark.createDataFrame([("p1", D + dt.timedelta(2), 7.0), ("p1", D + dt.timedelta(6), 3.0), ("p9", D, 2.0)],
                                "product_id string, date date, cost double")
    costs = spark.createDataFrame([("p1", 6.5)], "product_id string, unit_cost double")
    got = {r.product_id: (float(r.margin_before_cogs), r.cost_of_goods and float(r.cost_of_goods),
                          r.contribution_margin and float(r.contribution_margin))
           for r in R.contribution_margin(pw, ads, costs).collect()}
    assert got == {"p1": (75.0, 26.0, 49.0), "p9": (-2.0, None, None)}


def test_collab_split(spark):
    w = spark.createDataFrame([(D, 10, 4, 2, 8), (D + dt.timedelta(1), 1, 2, 0, 0), (D + dt.timedelta(7), 0, 0, 0, 0)],
                              "week_start date, sample_request long, accepted_tc_count long, tc_invites long, "
                              "tc_invites_creator_count long")
    got = {r.period_start: (r.open_collab_requests, r.acceptance_rate) for r in R.collab_split(w).collect()}
    assert got == {D: (5, 0.75), D + dt.timedelta(7): (0, None)}


def test_samples_lead_to_the_next_video(spark):
    orders = spark.createDataFrame([("o1", D, "@Ann", "1"), ("o2", D, None, "2"), ("o3", D, None, "9"), ("o4", dt.date(2025, 3, 6), "ann", "1"),
                                    ("o5", dt.date(2025, 3, 7), "ann", "1"), ("o6", None, "ann", "1"), ("o7", D, "ANN", "1")],
                                   "order_id string, order_date date, creator_handle string, user_id string")
    cmap = spark.createDataFrame([("bob", "2"), ("ann", "1")], "handle string, creator_id string")
    vids = spark.createDataFrame([("v1", "ann", 5.0, "2025-03-05 00:00:00"), ("v2", "ANN", 1.0, "2025-03-06 09:00:00"),
                                  ("v1", "ann", 5.0, "2025-03-05 00:00:00"), ("v0", "ann", 9.0, "2025-03-02 23:59:59"), ("v9", "ann", 9.0, None)],
                                 "video_id string, username string, gmv double, video_post_time string")
    got = {r.order_id: (r.creator_handle, r.video_id, r.days_to_video) for r in R.sample_to_video(orders, cmap, vids).collect()}
    assert got == {"o1": ("ann", "v1", 2), "o7": ("ann", "v1", 2), "o2": ("bob", None, None), "o3": (None, None, None),
                   "o4": ("ann", "v2", 0), "o5": ("ann", None, None), "o6": ("ann", None, None)}


def test_automation_products_and_outreach(spark):
    autos = spark.createDataFrame([(1, "Spring TC", "Target Collab"), (2, "Open", "Open Collab")],
                                  "automation_id long, automation_name string, automation_type string")
    autos = autos.withColumn("status", F.lit("ACTIVE")).withColumn("created_at", F.lit(None).cast("string")) \
        .withColumn("completed_at", F.lit(None).cast("string")).withColumn("sample_request", F.lit(3)) \
        .withColumn("accepted_tc_count", F.lit(1))
    details = _json_rows(spark, [{"automation_id": 1, "details": {"target_collab": {
        "offer_free_samples": True, "auto_approve_samples": False, "valid_until": "2025-04-01",
        "products": [{"product_id": "p1", "product_name": "Tee", "commission_rate": 10, "shop_ads_commission_rate": 5},
                     {"product_name": "none"}]}}},
        {"automation_id": 2, "details": {"target_collab": {"products": [{"product_id": "p2"}]}}}])
    got = [(r.automation_id, r.product_id, r.offer_free_samples) for r in R.automation_products(autos, details).collect()]
    assert got == [(1, "p1", True)]
    agg = spark.createDataFrame([(D, 0, 0), (D + dt.timedelta(7), 2, 1)], "week_start date, sample_request long, accepted_tc_count long")
    state, weekly = R.outreach_tables(autos, agg)
    assert [r.week_start for r in weekly.collect()] == [D + dt.timedelta(7)] and state.count() == 2


def test_video_creative_nulls_bad_dates(spark):
    rows = _json_rows(spark, [
        {"week_start": "2025-03-03", "video_id": "a", "posted_date": "1970-01-01", "video_gmv": 5},
        {"week_start": "2025-03-03", "video_id": "b", "posted_date": "2025-03-04", "video_gmv": 9,
         "creative": {"analyzed": True, "hook": {"text": "look", "classification": "q"}, "sell_points": ["soft"],
                      "product_niche": "tees", "shot_style": []}},
        {"week_start": "2025-03-03", "video_id": "c", "posted_date": "2025-03-04", "video_gmv": 1},
    ])
    got = [(r.video_id, r.rank, r.posted_date, r.sell_points) for r in
           R.video_creative(rows, k=2, as_of="2025-03-10").orderBy("rank").collect()]
    assert got == [("b", 1, dt.date(2025, 3, 4), '["soft"]'), ("a", 2, None, None)]


def test_creator_roster_file(spark, scratch):
    import os

    # made-up roster export with a preamble, a total row and no region column
    with open(os.path.join(scratch, "roster.csv"), "w", encoding="utf-8") as fh:
        fh.write("Affiliate export\n\nCreator Username,Creator Nickname,Followers,Total GMV\n"
                 "@ann,Ann,\"12,000\",\"$1,200.00\"\nbob,Bob,n/a,5\nTotal,,,\"$1,205.00\"\n")
    rows, problems = T.read_creator_roster(spark, scratch)
    got = sorted((r.handle, r.display_name, r.followers, r.gmv, r.region) for r in rows.collect())
    assert got == [("ann", "Ann", 12000.0, 1200.0, None), ("bob", "Bob", None, 5.0, None)]
    assert problems.count() == 0
    merged = {r.handle: r.followers for r in T.creators(None, rows.withColumn("creator_id", F.lit(None).cast("string"))).collect()}
    assert merged == {"ann": 12000, "bob": None}


def test_shop_gmv_and_ad_campaign_tables(spark):
    pages = _json_rows(spark, [{"currency_code": "USD", "series": [
        {"date": "2025-03-03", "gmv": "100.5", "orders": 4, "channels": {
            "video": {"gmv": 60, "affiliate": 40, "seller": 20}, "live": {"gmv": 30, "affiliate": None, "seller": 30},
            "product_card": {"gmv": 10.5, "shop_tab": 8, "search": 2.5}},
         "traffic": {"product_impressions": 1000, "product_clicks": 50}}]}])
    r = R.shop_gmv(pages).collect()[0]
    assert (r.gmv, r.video_gmv, r.video_affiliate_gmv, r.live_affiliate_gmv, r.product_card_search_gmv, r.product_clicks) == \
        (100.5, 60.0, 40.0, None, 2.5, 50)
    camps = spark.createDataFrame([(1, "GMV max", "ENABLED", "USD", "50", "3.5")],
                                  "campaign_id long, campaign_name string, status string, currency string, budget string, "
                                  "roas_bid string")
    days = spark.createDataFrame([(1, "2025-03-03", "12.5", "40", 2, "USD"), (1, "2025-03-04", None, None, None, "USD")],
                                 "campaign_id long, date string, spend string, gross_revenue string, orders long, currency string")
    prods = spark.createDataFrame([(None, "g9", 1, "2025-03-03", "2", "5", 1, "USD"), ("p1", None, 1, None, "1", "1", 1, "USD")],
                                  "product_id string, item_group_id string, campaign_id long, date string, cost string, "
                                  "gross_revenue string, orders long, currency string")
    state, camp_days, product_days = R.gmv_max_tables(camps, days, prods)
    assert [(r.campaign_id, r.budget, r.shopping_ads_type) for r in state.collect()] == [("1", 50.0, None)]
    assert sorted((str(r.date), r.spend, r.gross_revenue, r.orders) for r in camp_days.collect()) == \
        [("2025-03-03", 12.5, 40.0, 2), ("2025-03-04", 0.0, 0.0, 0)]
    assert [(r.product_id, r.cost) for r in product_days.collect()] == [("g9", 2.0)]


def test_lives_unpack_engagement_and_money(spark):
    rows = spark.createDataFrame(
        [("l1", "OFFICIAL_ACCOUNTS", "Drop", "shop", 1741003200, 1741006800,
          ("100", "80", "2.10%", "5", "1"), ({"amount": "99.5", "currency": "USD"}, "3", "12.5%"))],
        "id string, account_type string, title string, username string, start_time long, end_time long, "
        "interaction_performance struct<views:string, viewers:string, click_through_rate:string, likes:string, "
        "shares:string>, sales_performance struct<gmv:map<string,string>, items_sold:string, click_to_order_rate:string>")
    rows = rows.withColumn("sales_performance", F.struct(
        F.struct(F.col("sales_performance.gmv")["amount"].alias("amount"),
                 F.col("sales_performance.gmv")["currency"].alias("currency")).alias("gmv"),
        F.col("sales_performance.items_sold").alias("items_sold"),
        F.col("sales_performance.click_to_order_rate").alias("click_to_order_rate")))
    r = T.lives(rows, "2025-03-01", "2025-03-08").collect()[0]
    assert (r.views, r.click_through_rate, r.likes, r.comments, r.gmv, r.currency, r.items_sold, r.click_to_order_rate,
            r.live_gmv_24h) == (100, 2.1, 5, 0, 99.5, "USD", 3, 12.5, 0.0)
