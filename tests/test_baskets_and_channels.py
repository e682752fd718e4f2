"""Baskets, settlement coverage, the weekly channel review and live broadcasts (small rows are made up for the tests)."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.plans import baskets, channels, settlements, short_video
from tests.oracle import assert_matches

ORDERS = "order_gid string, updated_at timestamp, record_id long, line_items array<struct<sku:string,title:string>>"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_equal_the_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches(baskets.market_basket_job(spark, folder), folder, baskets.MARKET_BASKET_SQL, ["sku", "with_sku"])
    assert_matches(settlements.settlement_coverage_job(spark, folder), folder, settlements.SETTLEMENT_COVERAGE_SQL, ["month", "currency"])
    assert_matches(channels.weekly_channel_review_job(spark, folder), folder, channels.WEEKLY_CHANNEL_REVIEW_SQL, ["week_start", "channel"])


@pytest.mark.parametrize("min_orders", [1, 3])
def test_baskets_equal_brute_force_with_one_product_in_most_orders(spark, min_orders):
    rng = random.Random(1)
    day = dt.datetime(2025, 1, 1)
    held = [({"hot"} if k % 3 else set()) | set(rng.choices("abcdefgh", k=rng.choice([0, 1, 2, 5]))) for k in range(200)]
    rows = [(f"o{k}", day, 2 * k, [(sku, "") for sku in skus] * 2 + [(None, ""), ("", "")]) for k, skus in enumerate(held)]
    rows += [("o1", day - dt.timedelta(1), 999, [("stale", "")]), ("none", day, 1000, None)]
    single, pairs = Counter(s for skus in held for s in skus), Counter((a, b) for skus in held for a in skus for b in skus if a != b)
    want = {}
    for sku in single:
        partners = sorted((-n, b) for (a, b), n in pairs.items() if a == sku and n >= min_orders)
        want |= {(sku, b): (-n, -n / single[sku], rank) for rank, (n, b) in enumerate(partners, 1)}
    found = baskets.market_basket(spark.createDataFrame(rows, ORDERS), min_orders).collect()
    assert {(r.sku, r.with_sku): (r.orders, r.combination, r.pair_rank) for r in found} == want and len(found) == len(want)


def test_sales_become_broadcasts(spark):
    # clocks in New York go forward at 07:00 UTC on 9 March 2025
    sales = [("2025-03-09 04:50:10", 5), ("2025-03-09 05:10:00", 7), ("2025-03-09 05:39:59", 1), ("2025-03-09 06:10:30", 2), (None, 9),
             ("2025-03-10 03:59:00", 3), ("2025-03-10 04:01:00", 4)]
    rows = spark.createDataFrame([("own", t, a) for t, a in sales], "account_type string, sold_at string, amount int")
    found = short_video.live_sessions(rows.withColumn("sold_at", F.col("sold_at").cast("timestamp")), 30, "America/New_York")
    starts = found.select(F.timestamp_seconds("start_time").cast("string").alias("t"), "gmv", "sales").orderBy("t").collect()
    assert [tuple(r) for r in starts] == [
        ("2025-03-09 04:50:10", 5, 1), ("2025-03-09 05:10:00", 8, 2), ("2025-03-09 06:10:30", 2, 1), ("2025-03-10 03:59:00", 3, 1),
        ("2025-03-10 04:01:00", 4, 1)]


def test_days_outside_the_band_are_flagged_and_unreadable_starts_skipped(spark):
    noon = [int(dt.datetime(2025, 3, d, 17, tzinfo=dt.timezone.utc).timestamp()) for d in (3, 4, 5, 6)]
    starts = [str(noon[0]), f"{noon[1]}.0", str(noon[2]), str(noon[3]), "soon", "nan", "9" * 30, None]
    own = short_video.OWN_ACCOUNT_TYPE
    lives = spark.createDataFrame([(f"l{k}", own, 100.0, s, "2025-04-01") for k, s in enumerate(starts)],
                                  "live_id string, account_type string, gmv double, start_time string, synced_at string")
    products = spark.createDataFrame([(dt.date(2025, 3, d), g) for d, g in ((3, 70.0), (4, 69.0), (5, 121.0))], "date date, live_gmv double")
    days = short_video.reconcile_live(lives, products, "2025-03-01", "2025-04-01").orderBy("date").collect()
    assert [(r.date.day, r.ratio, r.needs_check) for r in days] == [(3, 0.7, False), (4, 0.69, True), (5, 1.21, True), (6, 0.0, True)]
    assert short_video.own_live_days(lives, "2025-03-01", "2025-04-01").count() == 4
