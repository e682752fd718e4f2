"""Marketplace report shaping over rows and files built here (contents made up for the tests)."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from storelens.plans import marketplace as Z
from storelens.sources import files as S


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_ad_detail_defaults(spark):
    rows = spark.createDataFrame(
        [("2025-03-03", 1, "C", 2, None, "SKU", None, 3, 1.25, None, 10.0, None)],
        "date string, campaignId long, campaignName string, adGroupId long, advertisedAsin string, advertisedSku string, "
        "impressions long, clicks long, cost double, purchases14d double, sales14d double, unitsSoldClicks14d long")
    r = Z.ad_detail(rows, "product", account_id="acct").collect()[0]
    assert (r.asin, r.impressions, r.clicks, float(r.spend), r.purchases, float(r.sales), r.units, r.campaign_id) == \
        ("", 0, 3, 1.25, 0.0, 10.0, 0, "1")


def test_sales_rank_lowest_for_marketplace(spark):
    items = spark.createDataFrame(
        [("A1", [("M1", [(50, "Clothing"), (40, "Shoes")], [(3, "Tees"), (3, "Tops")]),
                 ("M2", [(1, "Other")], [(1, "Other")]),
                 (None, [(45, "Any")], [])]),
         ("A2", [])],
        "asin string, salesRanks array<struct<marketplaceId:string, displayGroupRanks:array<struct<rank:long,title:string>>, "
        "classificationRanks:array<struct<rank:long,title:string>>>>")
    got = {r.asin: (r.display_rank, r.display_title, r.category_rank, r.category_title)
           for r in Z.sales_rank(items, "M1", "2025-03-03").collect()}
    assert got == {"A1": (40, "Shoes", 3, "Tees"), "A2": (None, None, None, None)}


def test_tab_reports(spark, scratch):
    ret = os.path.join(scratch, "ret")
    os.makedirs(ret)
    _write(ret, "r.txt", "return-date\torder-id\tsku\tquantity\tlicense-plate-number\treason\n"
                         "2025-03-01T10:00:00+00:00\t111-2-3\tS1\t1\t\tSMALL\n2025-03-01\t\tS2\t1\tLP\tX\n"
                         "2025-03-02\t111-2-3\tS1\t--\tLP9\tSMALL\n")
    got = sorted((r.order_id, r.sku, r.quantity, r.license_plate_number) for r in Z.returns(S.read_flat_report(spark, ret)).collect())
    assert got == [("111-2-3", "S1", 0, "LP9"), ("111-2-3", "S1", 1, "")]
    fees = os.path.join(scratch, "fees")
    os.makedirs(fees)
    _write(fees, "f.txt", "sku\tyour-price\testimated-fee-total\tcurrency\nS1\t$1,020.50\t4.1\t\n\t1\t1\tUSD\n")
    r = Z.fee_report(S.read_flat_report(spark, fees), "fee_preview", "2025-03-03").collect()
    assert [(x.sku, x.your_price, x.estimated_fee_total, x.currency, str(x.snapshot_date)) for x in r] == \
        [("S1", 1020.5, 4.1, "USD", "2025-03-03")]


def test_shipments_match_storefront_orders(spark, scratch):
    _write(scratch, "s.txt", '\ufeff"amazon-order-id"\tshipment-item-id\tmerchant-order-id\tsku\tquantity-shipped\titem-price\n'
                             "A-1\ti1\tShopify #1001 5550001\tS1\t2\t30\n\t\t\t\t\t\nA-2\ti2\t1002\tS2\t1\t10\n")
    shipped = Z.shipments(S.read_flat_report(spark, scratch))
    orders = spark.createDataFrame([("#1001", "S1", dt.date(2025, 3, 1), 30.0, "USD"), ("#1001", "S9", dt.date(2025, 3, 1), 5.0, "USD")],
                                   "order_id string, sku string, order_date date, total double, currency string")
    got = [(r.shopify_order_name, r.amazon_order_id, float(r.order_total)) for r in
           Z.cross_channel_fulfilment(shipped, orders).collect()]
    assert got == [("#1001", "A-1", 35.0)]


def test_weekly_economics(spark):
    fee_obj = json.dumps({"charge": {"aggregatedDetail": {"totalAmount": {"amount": "-3.5"}},
                                     "components": [{"name": "Referral"}, {"name": "FBA"}]}})
    fee_list = json.dumps([{"charge": {"aggregatedDetail": {"totalAmount": {"amount": "-1.5"}},
                                       "components": [{"name": "Referral"}, {"name": "Storage"}]}}])
    ads = json.dumps([{"charge": {"totalAmount": {"amount": "-2"}}}])
    rows = [
        {"date": "2025-03-03", "childAsin": "C1", "parentAsin": "P1", "msku": "", "fnsku": "F1", "marketplaceId": "M",
         "sales": {"orderedProductSales": {"amount": "30", "currencyCode": "USD"}, "netProductSales": {"amount": "28"},
                   "netUnitsSold": 2, "unitsOrdered": 3, "unitsRefunded": 1},
         "netProceeds": {"total": {"amount": "20"}}, "cost": {"costOfGoodsSold": {"amount": "9"}}, "fees": fee_obj, "ads": ads},
        {"date": "2025-03-09", "childAsin": "C1", "parentAsin": None, "msku": "M1", "fnsku": "F1", "marketplaceId": "M",
         "sales": {"orderedProductSales": {"amount": "10", "currencyCode": "USD"}, "unitsOrdered": 1},
         "netProceeds": None, "cost": None, "fees": fee_list, "ads": None},
        {"date": "2025-03-10", "childAsin": "C1", "sales": {"unitsOrdered": 0}, "fees": None, "ads": None},
        {"date": "2025-03-04", "childAsin": "", "sales": {"unitsOrdered": 5}},
    ]
    df = spark.createDataFrame([json.dumps(r) for r in rows], "string").select(
        F.from_json("value", Z.ECONOMICS_SCHEMA).alias("j")).select("j.*")
    got = {str(r.week_start): r for r in Z.weekly_economics(df).collect()}
    w = got["2025-03-03"]
    assert (w.asin, w.parent_asin, w.msku, w.ordered_product_sales, w.units_ordered, w.total_fees, w.ads_charge) == \
        ("C1", "P1", "M1", 40.0, 4, -5.0, -2.0)
    assert (w.avg_selling_price, w.net_proceeds_per_unit, w.cogs, w.fee_components, w.currency) == \
        (10.0, 5.0, 9.0, '["FBA","Referral","Storage"]', "USD")
    assert (got["2025-03-10"].units_ordered, got["2025-03-10"].avg_selling_price) == (0, 0.0)
    assert set(got) == {"2025-03-03", "2025-03-10"}


def test_traffic_month_empty_report_gives_zeros(spark):
    rows = spark.createDataFrame(
        [(dt.date(2025, 3, 1), [("2025-03-01", (5, 9), (2, (20.0,), 3)), ("2025-03-02", (1, 1), (0, None, 0))]),
         (dt.date(2025, 4, 1), [])],
        "month date, salesAndTrafficByDate array<struct<date:string, trafficByDate:struct<sessions:long,pageViews:long>, "
        "salesByDate:struct<unitsOrdered:long, orderedProductSales:struct<amount:double>, totalOrderItems:long>>>")
    got = {str(r.month): (r.sessions, r.page_views, r.units_ordered, float(r.ordered_sales), r.total_orders)
           for r in Z.traffic_month(rows).collect()}
    assert got == {"2025-03-01": (6, 10, 2, 20.0, 3), "2025-04-01": (0, 0, 0, 0.0, 0)}
    days = Z.traffic_by_date(rows).collect()
    assert len(days) == 2


def test_query_performance_needs_asin_and_query(spark):
    recs = spark.createDataFrame(
        [("A1", ("linen shirt", 10, 500), ("A1", 1000, 50, 5.0), (100, 10, None), (5, 1), (2, 1, 50.0)),
         (None, ("x", 1, 1), (None, 1, 1, 1.0), (1, 1, 1.0), (1, 1), (1, 1, 1.0)),
         ("A2", (None, 1, 1), ("A2", 1, 1, 1.0), (1, 1, 1.0), (1, 1), (1, 1, 1.0))],
        "asin string, searchQueryData struct<searchQuery:string, searchQueryScore:long, searchQueryVolume:long>, "
        "impressionData struct<asin:string, totalQueryImpressionCount:long, asinImpressionCount:long, asinImpressionShare:double>, "
        "clickData struct<totalClickCount:long, asinClickCount:long, asinClickShare:double>, "
        "cartAddData struct<totalCartAddCount:long, asinCartAddCount:long>, "
        "purchaseData struct<totalPurchaseCount:long, asinPurchaseCount:long, asinPurchaseShare:double>")
    rows = Z.query_performance(recs, "2025-03-03").collect()
    assert [(r.asin, r.search_query, r.click_share, r.purchase_share) for r in rows] == [("A1", "linen shirt", 0.0, 50.0)]


def test_market_search_terms_reasons(spark):
    rows = spark.createDataFrame(
        [("Apparel", "linen shirt", 9000, "OURS1", 1), ("Apparel", "linen shirt", 9000, "B0X", 2),
         ("Apparel", "acme tee", 8000, "B0Y", 1), ("Apparel", "acmeish tee", 7000, "B0Y", 1),
         ("Apparel", "socks", 10, "B0Z", 1), ("Apparel", "hat", 3000, "B0Z", 1), ("Apparel", "", 1, "OURS1", 1),
         ("Home", "linen shirt", 9000, "B0Q", 1)],
        "departmentName string, searchTerm string, searchFrequencyRank long, clickedAsin string, clickShareRank long")
    own = spark.createDataFrame([("OURS1",)], "asin string")
    got = sorted((r.department, r.search_term, r.clicked_asin, r.match_reason)
                 for r in Z.market_search_terms(rows, own, ["Acme", "big brand"], "2025-03-02", rank_max=2500).collect())
    assert got == [("Apparel", "acme tee", "B0Y", "brand"), ("Apparel", "linen shirt", "B0X", "ours"),
                   ("Apparel", "linen shirt", "OURS1", "ours"), ("Apparel", "socks", "B0Z", "rank")]


def test_market_basket_and_repeat(spark):
    own = spark.createDataFrame([("A2",)], "asin string")
    rows = spark.createDataFrame([("A1", "A2", 1, 5.5), ("A1", "X9", 2, 1.0)],
                                 "asin string, purchasedWithAsin string, purchasedWithRank long, combinationPct double")
    got = sorted((r.purchased_with_asin, r.is_ours) for r in Z.market_basket(rows, own, "2025-03-02").collect())
    assert got == [("A2", True), ("X9", False)]
    rep = spark.createDataFrame([("A1", "10", "8", 0.25, (12.5,))],
                                "asin string, orders string, uniqueCustomers string, repeatCustomersPctTotal double, "
                                "repeatPurchaseRevenue struct<amount:double>")
    r = Z.repeat_purchase(rep, "2025-03-01").collect()[0]
    assert (r.orders, r.unique_customers, r.repeat_customers_pct, r.repeat_revenue, r.period_type) == (10, 8, 25.0, 12.5, "MONTH")


def test_customer_voice_from_drifting_exports(spark, scratch):
    _write(scratch, "v1.csv", "SKU,ASIN,NCX Rate,NCX Orders,Total Orders\nS1,B1,2.5%,3,120\n,B2,n/a,--,10\n,,1,1,1\n")
    _write(scratch, "v2.csv", "Seller SKU;Child ASIN;NCX Rate Percentage\nS3;B3;1,0\n")
    rows = S.read_drifting_csv(spark, scratch)
    got = sorted((r.sku, r.asin, r.ncx_rate, r.ncx_orders, r.total_orders)
                 for r in Z.customer_voice(rows, "2025-03-03").collect())
    assert got == [("B2", "B2", None, None, 10), ("S1", "B1", 2.5, 3, 120), ("S3", "B3", 10.0, None, None)]


def test_target_items(spark):
    shipped = spark.createDataFrame([("B",), ("A",), (" ",), ("A",)], "sku string")
    assert [r.item for r in Z.target_items(None, shipped, cap=0).collect()] == ["A", "B"]
    assert [r.item for r in Z.target_items(None, shipped, cap=1).collect()] == ["A"]
    pri = spark.createDataFrame([("Z", 1), ("Y", 2)], "item string, priority int")
    assert [r.item for r in Z.target_items(pri, shipped).collect()] == ["Z", "Y"]


def test_watch_list_matches_whole_words_with_accents(spark):
    rows = spark.createDataFrame([("Apparel", "café tee", 9000), ("Apparel", "cafés tee", 9000), ("Apparel", "le café", 9000)],
                                 "departmentName string, searchTerm string, searchFrequencyRank long")
    rows = rows.withColumn("clickedAsin", F.lit("X"))
    own = spark.createDataFrame([("OURS",)], "asin string")
    got = sorted(r.search_term for r in Z.market_search_terms(rows, own, ["Café"], "2025-03-02").collect())
    assert got == ["café tee", "le café"]


def test_weekly_economics_accepts_parsed_charges(spark):
    from pyspark.sql import types as T

    charges = T.ArrayType(T.StructType([T.StructField("charge", T.StructType([
        T.StructField("aggregatedDetail", T.StructType([T.StructField("totalAmount", T.StructType([
            T.StructField("amount", T.StringType())]))])),
        T.StructField("components", T.ArrayType(T.StructType([T.StructField("name", T.StringType())])))]))]))
    schema = T.StructType([f if f.name != "fees" else T.StructField("fees", charges) for f in Z.ECONOMICS_SCHEMA.fields])
    rows = [{"date": "2025-03-03", "childAsin": "C1", "sales": {"unitsOrdered": 2, "orderedProductSales": {"amount": "20"}},
             "fees": [{"charge": {"aggregatedDetail": {"totalAmount": {"amount": "-4"}}, "components": [{"name": "FBA"}]}}]}]
    df = spark.read.schema(schema).json(spark.sparkContext.parallelize([json.dumps(r) for r in rows]))
    r = Z.weekly_economics(df).collect()[0]
    assert (r.total_fees, r.fee_components, r.ads_charge, r.avg_selling_price) == (-4.0, '["FBA"]', 0.0, 10.0)


def test_search_catalog_blocks_and_rates(spark):
    schema = ("asin string, impressionData struct<impressionCount:long, impressionMedianPrice:struct<amount:double>>, "
              "clickData struct<clickCount:long, clickRate:double>, cartAddData struct<count:long>, "
              "purchaseData struct<purchaseCount:long, searchTrafficSales:struct<amount:double>, conversionRate:double>")
    rows = spark.createDataFrame([("A1", (100, (20.0,)), (10, 0.10), (3,), (2, (40.0,), 0.2)),
                                  (None, (1, None), (1, None), (1,), (1, None, None))], schema)
    r = Z.search_catalog(rows, "2025-03-02").collect()
    assert len(r) == 1
    r = r[0]
    assert (r.impressions, r.impression_median_price, r.click_rate_pct, r.cart_adds, r.search_sales,
            r.conversion_rate_pct) == (100, 20.0, 10.0, 3, 40.0, 20.0)


def test_market_shares_and_basket_percent(spark):
    rows = spark.createDataFrame([("Apparel", "linen", 999999, "OURS", 1, 0.5, 0.25), ("Apparel", "wool", 5, "X", 1, 0.1, None),
                                  ("Apparel", "silk", 999999, "X", 1, 0.1, None)],
                                 "departmentName string, searchTerm string, searchFrequencyRank long, clickedAsin string, "
                                 "clickShareRank long, clickShare double, conversionShare double")
    own = spark.createDataFrame([("OURS",)], "asin string")
    got = sorted((r.search_term, r.match_reason, r.click_share_pct, r.conversion_share_pct)
                 for r in Z.market_search_terms(rows, own, [], "2025-03-02").collect())
    assert got == [("linen", "ours", 50.0, 25.0), ("wool", "rank", 10.0, None)]
    basket = spark.createDataFrame([("A1", "OURS", 2, 0.5)], "asin string, purchasedWithAsin string, rank long, combination double")
    b = Z.market_basket(basket, own, "2025-03-02").collect()[0]
    assert (b.purchased_with_rank, b.combination_pct, b.is_ours) == (2, 50.0, True)


def test_traffic_by_asin_period_from_value_or_column(spark):
    rows = spark.createDataFrame(
        [("2025-03-03", [("P1", "C1", (10, 20, 95.5), (2, (30.0,), 3)), ("P1", None, (1, 1, 1.0), (0, None, 0))])],
        "week string, salesAndTrafficByAsin array<struct<parentAsin:string, childAsin:string, "
        "trafficByAsin:struct<sessions:long, pageViews:long, buyBoxPercentage:double>, "
        "salesByAsin:struct<unitsOrdered:long, orderedProductSales:struct<amount:double>, totalOrderItems:long>>>")
    by_value = Z.traffic_by_asin(rows, "2025-03-03").collect()
    by_column = Z.traffic_by_asin(rows, "week").collect()
    assert by_value == by_column
    r = by_value[0]
    assert (r.asin, r.sessions, r.units_ordered, r.ordered_sales, r.week_start) == ("C1", 10, 2, 30.0, dt.date(2025, 3, 3))
