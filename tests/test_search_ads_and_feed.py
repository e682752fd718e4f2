"""Search ad detail, web analytics and product feed shaping over rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.plans import google_ads as G
from storelens.plans import product_feed as P
from storelens.plans import web_analytics as W

D = dt.date(2025, 3, 3)


def test_keywords_drop_removed_and_unscored(spark):
    rows = spark.createDataFrame(
        [("a", "c1", "C", "g1", "G", "k1", "2025-03-03", "shirt", "EXACT", "ENABLED", 0, 10, 2, 1_500_000, 1.0, 20.0),
         ("a", "c1", "C", "g1", "G", "k2", "2025-03-03", "tee", "BROAD", "REMOVED", 7, 1, 1, 1, 0.0, 0.0),
         ("a", "c1", "C", "g1", "G", "k3", "2025-03-03", "top", "PHRASE", "PAUSED", 6, None, None, None, None, None)],
        "account_id string, campaign_id string, campaign_name string, ad_group_id string, ad_group_name string, "
        "criterion_id string, date string, "
        "keyword_text string, match_type string, status string, quality_score int, impressions long, clicks long, "
        "cost_micros long, conversions double, conversions_value double")
    got = {r.criterion_id: (r.quality_score, float(r.spend), r.impressions) for r in G.keywords(rows).collect()}
    assert got == {"k1": (None, 1.5, 10), "k3": (6, 0.0, 0)}


def test_campaign_settings_targets(spark):
    rows = spark.createDataFrame(
        [("a", "c1", "Brand", "ENABLED", "SERVING", "ELIGIBLE", ["BUDGET_LIMITED", "X"], "PERFORMANCE_MAX", "", "MCV",
          0.0, 4.5, 0, 12_000_000, 0, "STANDARD", True),
         ("a", "c2", "Old", "REMOVED", "", "", [], "SEARCH", "", "", 1.0, 0.0, 1, 1, 1, "", False),
         ("a", "c3", "Gen", "PAUSED", "", "", [], "SEARCH", "", "TCPA", 0.0, 0.0, 0, 5_000_000, 50_000_000, "", None)],
        "account_id string, campaign_id string, campaign_name string, status string, serving_status string, "
        "primary_status string, primary_status_reasons array<string>, channel_type string, channel_sub_type string, "
        "bidding_strategy string, max_conversion_value_target_roas double, target_roas double, target_cpa_micros long, "
        "max_conversions_target_cpa_micros long, budget_amount_micros long, budget_delivery string, budget_shared boolean")
    got = {r.campaign_id: (r.target_roas, r.target_cpa and float(r.target_cpa), r.budget_amount and float(r.budget_amount),
                           r.primary_status_reasons, r.budget_shared)
           for r in G.campaign_settings(rows).collect()}
    assert got == {"c1": (4.5, 12.0, None, "BUDGET_LIMITED, X", 1), "c3": (None, 5.0, 50.0, None, 0)}


def test_search_themes_only_enabled_pmax(spark):
    camps = spark.createDataFrame([("c1", "PERFORMANCE_MAX", "ENABLED"), ("c2", "PERFORMANCE_MAX", "PAUSED"),
                                   ("c3", "SEARCH", "ENABLED")], "campaign_id string, channel_type string, status string")
    rows = spark.createDataFrame([("a", "c1", "i1", " ", 5, 1, 0.0, 0.0), ("a", "c1", "i2", "linen", 3, 0, 1.0, 9.0),
                                  ("a", "c2", "i3", "x", 1, 1, 0.0, 0.0), ("a", "c3", "i4", "y", 1, 1, 0.0, 0.0)],
                                 "account_id string, campaign_id string, insight_id string, theme string, impressions long, "
                                 "clicks long, conversions double, conversions_value double")
    got = sorted((str(r.window_start), r.campaign_id, r.search_theme)
                 for r in G.search_themes(rows, camps, "2025-02-01", "2025-02-28").collect())
    assert got == [("2025-02-01", "c1", "(other)"), ("2025-02-01", "c1", "linen")]


def test_listing_filters_first_dimension_and_parent(spark):
    rows = spark.createDataFrame(
        [("a", "c", "g", 10, None, "SUBDIVISION", None, None, None, None),
         ("a", "c", "g", 11, "customers/1/assetGroupListingGroupFilters/5~10", "UNIT_INCLUDED", "", "SKU1", "Shirts", None),
         ("a", "c", "g", 12, "customers/1/assetGroupListingGroupFilters/5~10", "UNIT_INCLUDED", "Acme's", None, None, None)],
        "account_id string, campaign_id string, asset_group_id string, filter_id long, parent_filter string, "
        "filter_type string, product_brand string, product_item_id string, product_type string, "
        "product_custom_attribute string")
    got = {r.filter_id: (r.parent_filter_id, r.case_dimension, r.case_value) for r in G.listing_filters(rows).collect()}
    assert got == {"10": (None, None, None), "11": ("10", "product_item_id", "SKU1"), "12": ("10", "product_brand", "Acme's")}
    products = spark.createDataFrame([("Acmes", "SKU1", "Shirts")], "brand string, item_id string, product_type string")
    dead = [(r.case_dimension, r.case_value) for r in G.filters_matching_nothing(G.listing_filters(rows), products).collect()]
    assert dead == [("product_brand", "Acme's")]


def test_assets_below_minimum_counts_missing_types(spark):
    assets = spark.createDataFrame(
        [("a", "c", "g1", "HEADLINE", "ENABLED"), ("a", "c", "g1", "HEADLINE", "ENABLED"), ("a", "c", "g1", "HEADLINE", "REMOVED"),
         ("a", "c", "g1", "DESCRIPTION", "ENABLED"), ("a", "c", "g1", "DESCRIPTION", "ENABLED"),
         ("a", "c", "g1", "LOGO", "REMOVED")],
        "account_id string, campaign_id string, asset_group_id string, field_type string, status string")
    counts = G.asset_counts(assets)
    low = {r.field_type: (r.enabled_assets, r.minimum) for r in G.assets_below_minimum(counts).collect()}
    assert low == {"HEADLINE": (2, 3), "LOGO": (0, 1), "BUSINESS_NAME": (0, 1), "MARKETING_IMAGE": (0, 1),
                   "SQUARE_MARKETING_IMAGE": (0, 1)}
    filters = spark.createDataFrame([("a", "c", "g1", "UNIT_INCLUDED", "product_type", "Hats")],
                                    "account_id string, campaign_id string, asset_group_id string, filter_type string, "
                                    "case_dimension string, case_value string")
    audit = G.campaign_config_audit(counts, filters, spark.createDataFrame([("Shirts",)], "product_type string"))
    assert audit.where(F.col("problem") == "filter_matches_no_product").count() == 1


def test_conversion_audit(spark):
    facts = spark.createDataFrame(
        [("google", "a", "c1", D, 3.0, 5.0), ("google", "a", "c2", D, 2.0, 2.0), ("meta", "a", "m", D, 9.0, None)],
        "platform string, account_id string, campaign_id string, date date, conversions double, "
        "all_conversions double")
    splits = spark.createDataFrame(
        [("a", "c1", D, "p", 2.0, 2.0), ("a", "c1", D, "q", 1.0, 3.0), ("a", "c2", D, "p", 1.0, 1.0),
         ("a", "c9", D, "p", 1.0, 1.0)],
        "account_id string, campaign_id string, date date, action string, conversions double, "
        "all_conversions double")
    got = {r.campaign_id: (r.adds_up, r.actions, r.split_difference, r.all_minus_conversions and float(r.all_minus_conversions))
           for r in G.conversion_audit(facts, splits).collect()}
    assert got == {"c1": (True, 2, 0.0, 2.0), "c2": (False, 1, -1.0, 0.0), "c9": (False, 1, None, None)}


def _ga(spark, rows):
    return spark.createDataFrame(rows, "property_id string, dimension_values array<string>, metric_values array<string>")


def test_web_analytics_positional_and_filters(spark):
    ch = W.channel_metrics(_ga(spark, [("p", ["20250303", "Paid Search"], ["10.9", "", "3", "4", "1.5", "1", "0", "99.5"])]))
    r = ch.collect()[0]
    assert (r.date, r.channel, r.sessions, r.users, r.conversions, r.revenue) == (D, "Paid Search", 10, 0, 1.5, 99.5)
    items = W.products(_ga(spark, [("p", ["20250303", "i1", "A"], ["0", "0", "0", "0"]),
                                   ("p", ["20250303", "i2", "B"], ["1", "0", "0", "0"]),
                                   ("p", ["20250303", "i3", "C"], ["0", "0", "1", "5"])]), min_views=0)
    assert sorted(r.item_id for r in items.collect()) == ["i2", "i3"]
    pages = W.landing_pages(_ga(spark, [("p", ["20250303", "/a"], ["4", "1", "0", "0", "0"]),
                                        ("p", ["20250303", "/b"], ["5", "1", "0", "0", "0"])]), min_sessions=4)
    assert [r.landing_page for r in pages.collect()] == ["/b"]


def test_new_visitor_share(spark):
    rows = _ga(spark, [("p", ["20250303", "(not set)", "new"], ["1", "9", "9", "0", "0", "0"]),
                       ("p", ["20250303", "Brand", "new"], ["1", "6", "6", "0", "0", "0"]),
                       ("p", ["20250303", "Brand", "returning"], ["1", "3", "0", "0", "0", "0"]),
                       ("p", ["20250303", "Brand", "(not set)"], ["1", "1", "0", "0", "0", "0"])])
    visitors = W.campaign_visitors(rows)
    assert visitors.where(F.col("campaign_name") == "(not set)").count() == 0
    r = W.new_visitor_share(visitors).collect()[0]
    assert (r.campaign_name, r.new_share, r.returning_share, r.unclassified_share) == ("Brand", 0.6, 0.3, 0.1)


def test_replace_observed_day_facts(spark):
    old = spark.createDataFrame([("p", D, "Email"), ("p", D, "Paid"), ("p", D + dt.timedelta(1), "Paid")],
                                "property_id string, date date, channel string")
    new = spark.createDataFrame([("p", D, "Paid")], "property_id string, date date, channel string")
    got = sorted((r.date, r.channel) for r in W.load_day_facts(old, new).collect())
    assert got == [(D, "Paid"), (D + dt.timedelta(1), "Paid")]


def test_feed_performance_and_split(spark):
    rows = spark.createDataFrame(
        [("2025-03-03", "ORGANIC", "US", "shopify_US_1_2", "T", "", "5", "50", "0.1", "0"),
         ("2025-03-03", "ADS", "US", "shopify_US_1_2", "T", "B", "2", "20", None, "1"),
         ("2025-03-03", "ADS", None, "other", None, None, "x", None, None, None)],
        "date string, marketing_method string, customer_country_code string, offer_id string, title string, "
        "brand string, clicks string, impressions string, click_through_rate string, conversions string")
    perf = P.performance(rows)
    split = {(r.offer_id, r.customer_country_code): (r.organic_clicks, r.ads_clicks, r.product_id)
             for r in P.organic_vs_paid(perf).collect()}
    assert split == {("shopify_US_1_2", "US"): (5, 2, "1"), ("other", ""): (0, None, None)}


def test_feed_status_issues_last_wins(spark):
    rows = spark.createDataFrame(
        [("g1", "o1", "T", "ELIGIBLE", [("price", "WARN", "a"), (None, "ERR", "b"), ("price", "ERR", "c")]),
         ("g2", "o2", None, "DISAPPROVED", None)],
        "gmc_id string, offer_id string, title string, eligibility string, "
        "item_issues array<struct<code:string,severity:string,resolution:string>>")
    products, issues = P.status(rows)
    assert {r.gmc_id: (r.n_issues, r.aggregated_status) for r in products.collect()} == {"g1": (3, "ELIGIBLE"), "g2": (0, "DISAPPROVED")}
    assert sorted((r.issue_code, r.severity, r.resolution) for r in issues.collect()) == [("price", "ERR", "c"), ("unknown", "ERR", "b")]


def test_prices_and_gap(spark):
    rows = spark.createDataFrame(
        [("g1", "shopify_US_1_2", "T", "B", "US", (25_000_000, "USD"), (20_000_000, "USD")),
         ("g2", "o2", "T", "B", "CA", (25_000_000, "CAD"), (20_000_000, "USD")),
         ("g3", "o3", "T", "B", "US", (10_000_000, "USD"), None)],
        "id string, offer_id string, title string, brand string, report_country_code string, "
        "price struct<amount_micros:long,currency_code:string>, benchmark_price struct<amount_micros:long,currency_code:string>")
    snap = P.prices(rows, "2025-03-03")
    gap = {r.gmc_id: (r.gap and float(r.gap), r.gap_ratio) for r in P.price_gap(snap).collect()}
    assert gap == {"g1": (5.0, 0.25), "g2": (None, None), "g3": (None, None)}


def test_best_sellers_reasons(spark):
    rows = spark.createDataFrame(
        [("2025-03-03", "WEEKLY", "US", 1, str(i), None, "t", "b", "HIGH", "FLAT",
          "IN_STOCK" if i == 7 else "NOT_IN_INVENTORY") for i in range(1, 10)]
        + [("2025-03-03", "WEEKLY", "US", 1, "8", None, "t", "b", "HIGH", "RISER", "NOT_IN_INVENTORY"),
           ("2025-03-03", "WEEKLY", "US", 1, None, None, "t", "b", "HIGH", "RISER", "IN_STOCK")],
        "report_date string, report_granularity string, report_country_code string, report_category_id int, rank string, "
        "previous_rank string, title string, brand string, relative_demand string, relative_demand_change string, "
        "inventory_status string")
    got = {r.rank: r.pull_reason for r in P.best_sellers(rows, top_n=3).collect()}
    assert got == {1: "top_n", 2: "top_n", 3: "top_n", 7: "stocked", 8: "riser"}
    brands = spark.createDataFrame(
        [("2025-03-03", "WEEKLY", "US", 1, str(i), None, f"Brand{i}", "HIGH", "FLAT") for i in range(1, 6)],
        "report_date string, report_granularity string, report_country_code string, report_category_id int, rank string, "
        "previous_rank string, brand string, relative_demand string, relative_demand_change string")
    got = {r.rank: (r.pull_reason, r.is_tracked_brand) for r in P.best_brands(brands, [" brand5 ", "Brand1"], top_n=2).collect()}
    assert got == {1: ("tracked_brand", True), 2: ("top_n", False), 5: ("tracked_brand", True)}


def test_best_sellers_read_date_parts(spark):
    rows = spark.createDataFrame(
        [((2025, 3, 2), "WEEKLY", "US", 1, "1", None, "t", "b", "HIGH", "FLAT", "IN_STOCK"),
         ((2025, 3, 2), "WEEKLY", "US", 1, "1", None, "t", "b", "HIGH", "FLAT", "IN_STOCK")],
        "report_date struct<year:int,month:int,day:int>, report_granularity string, report_country_code string, "
        "report_category_id int, rank string, previous_rank string, title string, brand string, relative_demand string, "
        "relative_demand_change string, inventory_status string")
    got = [(r.report_date, r.rank, r.pull_reason) for r in P.best_sellers(rows).collect()]
    assert got == [(dt.date(2025, 3, 2), 1, "stocked")]
