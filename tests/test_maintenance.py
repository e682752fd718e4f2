import datetime as dt

from pyspark.sql import functions as F

from storelens.operators import maintenance as m
from storelens.plans import ads, runs


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    target = _df(spark, [("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], "k string, v int, note string")
    batch = _df(spark, [("a", 10, 1), ("a", 11, 2), (None, 30, 1)], "k string, v int, seq int")
    out = {(r.k, r.v, r.note) for r in m.upsert(target, batch.drop("seq").withColumn("seq", F.lit(1)), ["k"], order=["v"]).collect()}
    assert out == {("a", 11, None), ("b", 2, "y"), (None, 30, None)}


def test_upsert_with_empty_batch_changes_nothing(spark):
    target = _df(spark, [("a", 1)], "k string, v int")
    empty = _df(spark, [], "k string, v int")
    assert m.upsert(target, empty, ["k"]).collect() == target.collect()


def test_replace_scope_empties_requested_scope(spark):
    target = _df(spark, [("2025-01-06", "a"), ("2025-01-13", "b")], "week string, item string")
    scope = _df(spark, [("2025-01-06",)], "week string")
    empty = _df(spark, [], "week string, item string")
    assert [tuple(r) for r in m.replace_scope(target, empty, scope).collect()] == [("2025-01-13", "b")]


def test_replace_observed_keeps_unreported_days(spark):
    target = _df(spark, [("p", "d1", "web"), ("p", "d1", "(other)"), ("p", "d2", "web")],
                 "property_id string, date string, channel string")
    batch = _df(spark, [("p", "d1", "web")], "property_id string, date string, channel string")
    got = sorted(tuple(r) for r in m.replace_observed(target, batch, ["property_id", "date"]).collect())
    assert got == [("p", "d1", "web"), ("p", "d2", "web")]


def test_replace_children_clears_childless_parents(spark):
    target = _df(spark, [(1, "a"), (1, "b"), (2, "c")], "parent int, child string")
    parents = _df(spark, [(1,)], "parent int")
    children = _df(spark, [], "parent int, child string")
    assert [tuple(r) for r in m.replace_children(target, parents, children, "parent").collect()] == [(2, "c")]


def test_add_snapshot_same_day_replaces(spark):
    first = _df(spark, [("s1", 5)], "sku string, qty int")
    day1 = m.add_snapshot(None, first, ["sku"], "2025-01-01")
    again = m.add_snapshot(day1, _df(spark, [("s1", 7)], "sku string, qty int"), ["sku"], "2025-01-01")
    nextday = m.add_snapshot(again, _df(spark, [("s1", 9)], "sku string, qty int"), ["sku"], "2025-01-02")
    got = sorted((str(r.snapshot_date), r.qty) for r in nextday.collect())
    assert got == [("2025-01-01", 7), ("2025-01-02", 9)]


def test_load_ad_metrics_twice_is_idempotent(spark, sf001, scratch):
    when = dt.datetime(2025, 7, 1, 12, 0, 0)
    ads.load_ad_metrics(spark, sf001, f"{scratch}/wh", when)
    first_count = spark.read.parquet(f"{scratch}/wh/ad_metrics").count()
    ads.load_ad_metrics(spark, sf001, f"{scratch}/wh", when)
    second = spark.read.parquet(f"{scratch}/wh/ad_metrics").drop("synced_at", "month")
    want = ads.ad_metrics_job(spark, sf001)
    assert second.count() == want.count() == first_count
    assert second.select(*ads.AD_METRICS_COLUMNS).exceptAll(want).count() == 0
    ledger = spark.read.parquet(f"{scratch}/wh/sync_log")
    assert ledger.count() == ledger.select("platform").distinct().count() == 4
    assert set(runs.LEDGER_COLUMNS) <= set(ledger.columns)


def test_mirror_deletes_unseen_only_after_complete_pass(spark):
    target = _df(spark, [("a", 1), ("b", 2)], "k string, v int")
    batch = _df(spark, [("a", 5)], "k string, v int")
    partial = sorted(tuple(r) for r in m.mirror(target, batch, ["k"], complete=False).collect())
    assert partial == [("a", 5), ("b", 2)]
    assert [tuple(r) for r in m.mirror(target, batch, ["k"], complete=True).collect()] == [("a", 5)]


def test_replace_or_merge_by_source(spark):
    target = _df(spark, [("api", "h1", "A"), ("api", "h2", "B"), ("file", "h1", "F")], "source string, handle string, name string")
    batch = _df(spark, [("h1", "A2")], "handle string, name string")
    full = sorted(tuple(r) for r in m.replace_or_merge(target, batch, "source", "api", True, ["source", "handle"]).collect())
    assert full == [("api", "h1", "A2"), ("file", "h1", "F")]
    part = sorted(tuple(r) for r in m.replace_or_merge(target, batch, "source", "api", False, ["source", "handle"]).collect())
    assert part == [("api", "h1", "A2"), ("api", "h2", "B"), ("file", "h1", "F")]
    empty = _df(spark, [], "handle string, name string")
    same = sorted(tuple(r) for r in m.replace_or_merge(target, empty, "source", "api", True, ["source", "handle"]).collect())
    assert same == sorted(tuple(r) for r in target.collect())


def test_upsert_keep_preserves_first_seen(spark):
    target = _df(spark, [("c1", "old", "2025-01-01"), ("c2", "x", "2025-01-02")], "handle string, bio string, first_seen_at string")
    batch = _df(spark, [("c1", "new", "2025-03-01"), ("c3", "y", "2025-03-01")], "handle string, bio string, first_seen_at string")
    got = sorted(tuple(r) for r in m.upsert_keep(target, batch, ["handle"]).collect())
    assert got == [("c1", "new", "2025-01-01"), ("c2", "x", "2025-01-02"), ("c3", "y", "2025-03-01")]


def test_rollup_metrics_by_kind(spark):
    import datetime as dt

    import pytest as _pytest

    from storelens.operators.rollup import overlapping_windows, rollup_metrics

    d = dt.date(2025, 3, 3)
    df = _df(spark, [("c1", d, "USD", 10, 0.5), ("c1", d + dt.timedelta(1), "USD", 5, None),
                     ("c1", d + dt.timedelta(7), "USD", 1, 0.2), ("c1", d, "CAD", 3, 0.1)],
             "campaign string, date date, currency string, clicks long, share double")
    got = {(r.currency, r.period_start): (r.rows, r.clicks, r.share) for r in
           rollup_metrics(df, {"clicks": "sum", "share": "ratio"}, ["campaign", "currency"]).collect()}
    assert got == {("USD", d): (2, 15, 0.5), ("USD", d + dt.timedelta(7)): (1, 1, 0.2), ("CAD", d): (1, 3, 0.1)}
    with _pytest.raises(ValueError):
        rollup_metrics(df, {"clicks": "sum"}, ["campaign"])
    with _pytest.raises(ValueError):
        rollup_metrics(df, {"clicks": "distinct"}, ["campaign", "currency"])
    win = _df(spark, [("a", d, d + dt.timedelta(6)), ("a", d + dt.timedelta(5), d + dt.timedelta(11)),
                      ("a", d + dt.timedelta(12), d + dt.timedelta(18))],
              "k string, window_start date, window_end date")
    assert [r.window_start for r in overlapping_windows(win, ["k"]).collect()] == [d + dt.timedelta(5)]
    covers = spark.createDataFrame([("a", d, d + dt.timedelta(20), 1), ("a", d + dt.timedelta(2), d + dt.timedelta(3), 1),
                                    ("a", d + dt.timedelta(9), d + dt.timedelta(10), 1)], "k string, window_start date, window_end date, n long")
    assert overlapping_windows(covers, ["k"]).count() == 2
    with _pytest.raises(ValueError, match="overlap"):
        rollup_metrics(covers, {"n": "sum"}, ["k"], "window_start", windows=("window_start", "window_end"))


def test_feed_write_rules(spark):
    import datetime as _dt

    from storelens.plans import affiliate, marketplace, product_feed, short_video

    stored = _df(spark, [("g1", "ok"), ("g2", "ok")], "gmc_id string, eligibility string")
    seen = _df(spark, [("g1", "bad")], "gmc_id string, eligibility string")
    assert sorted(tuple(r) for r in product_feed.load_status(stored, seen, complete=False).collect()) == [("g1", "bad"), ("g2", "ok")]
    assert [tuple(r) for r in product_feed.load_status(stored, seen, complete=True).collect()] == [("g1", "bad")]

    w1, w2 = _dt.date(2025, 3, 2), _dt.date(2025, 3, 9)
    weeks = _df(spark, [(w1, "a"), (w1, "b"), (w2, "c")], "week date, search_term string")
    empty = _df(spark, [], "week date, search_term string")
    assert [r.search_term for r in marketplace.load_week(weeks, empty, "2025-03-02").collect()] == ["c"]

    creators = _df(spark, [("api", "ann", "A"), ("file", "ann", "F")], "source string, handle string, name string")
    pulled = _df(spark, [("bob", "B")], "handle string, name string")
    full = sorted(tuple(r) for r in short_video.load_creators(creators, pulled, "api", complete=True).collect())
    assert full == [("api", "bob", "B"), ("file", "ann", "F")]

    reqs = _df(spark, [("ann", "p1", "PENDING")], "creator_handle string, product_id string, status string")
    first = affiliate.load_sample_requests(None, reqs, "2025-03-01 00:00:00")
    again = affiliate.load_sample_requests(first, reqs.withColumn("status", F.lit("SHIPPED")), "2025-03-08 00:00:00")
    r = again.collect()[0]
    assert (r.status, r.first_seen_at) == ("SHIPPED", _dt.datetime(2025, 3, 1))


def test_partitioned_upsert_moves_redated_keys(spark, scratch):
    import datetime as _dt

    from storelens.operators.storage import upsert_partitioned

    path = f"{scratch}/facts"
    jan, feb, mar = _dt.date(2025, 1, 1), _dt.date(2025, 2, 1), _dt.date(2025, 3, 1)
    first = _df(spark, [("o1", jan, 1), ("o2", jan, 2), ("o3", feb, 3)], "order_id string, month date, v int")
    upsert_partitioned(spark, path, first, ["order_id"], "month")
    # o1 is re-dated from January to March; o3 keeps its month
    again = _df(spark, [("o1", mar, 10), ("o3", feb, 30)], "order_id string, month date, v int")
    got = sorted((r.order_id, r.month, r.v) for r in upsert_partitioned(spark, path, again, ["order_id"], "month").collect())
    assert got == [("o1", mar, 10), ("o2", jan, 2), ("o3", feb, 30)]


def test_load_orders_twice_is_idempotent(spark, sf001, scratch):
    from storelens.plans import orders

    when = dt.datetime(2025, 7, 1, 12, 0, 0)
    orders.load_orders(spark, sf001, f"{scratch}/wh", when)
    orders.load_orders(spark, sf001, f"{scratch}/wh", when)
    stored = spark.read.parquet(f"{scratch}/wh/orders")
    want = orders.all_order_lines(spark.read.parquet(f"{sf001}/storefront_orders.parquet"),
                                  spark.read.parquet(f"{sf001}/marketplace_orders.parquet"))
    assert stored.count() == want.count()
    assert stored.select(*want.columns).exceptAll(want).count() == 0
    ledger = spark.read.parquet(f"{scratch}/wh/sync_log")
    assert sorted(r.platform for r in ledger.collect()) == ["amazon_orders", "shopify_orders", "tiktok_orders"]


def test_partitioned_upsert_empties_a_month_left_without_rows(spark, scratch):
    import datetime as _dt

    from storelens.operators.storage import upsert_partitioned

    path = f"{scratch}/facts"
    jan, mar = _dt.date(2025, 1, 1), _dt.date(2025, 3, 1)
    upsert_partitioned(spark, path, _df(spark, [("o1", jan, 1), ("o2", mar, 2)], "order_id string, month date, v int"),
                       ["order_id"], "month")
    moved = _df(spark, [("o1", mar, 10)], "order_id string, month date, v int")
    upsert_partitioned(spark, path, moved, ["order_id"], "month")
    got = sorted((r.order_id, r.month, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("o1", mar, 10), ("o2", mar, 2)]


def test_load_command_runs_every_feed_and_logs_failures(spark, sf001, scratch):
    from storelens import load

    when = dt.datetime(2025, 7, 1, 12, 0, 0)
    outcome = load.run(spark, sf001, f"{scratch}/wh", started_at=when)
    assert outcome == {feed: "ok" for feed in load.FEEDS}
    for table in ["ad_metrics", "orders", "shopify_customers", "shopify_customer_flag_history", "sync_log"]:
        assert spark.read.parquet(f"{scratch}/wh/{table}").count() > 0, table
    broken = load.run(spark, f"{scratch}/no-such-landing", f"{scratch}/wh", feeds=["orders"], started_at=when)
    assert broken["orders"] != "ok"
    errors = spark.read.parquet(f"{scratch}/wh/sync_log").where(F.col("status") == "error").collect()
    assert [r.platform for r in errors] == ["orders"] and errors[0].message


def test_load_orders_keeps_one_row_per_key_on_odd_rows(spark, odd, scratch):
    from storelens.plans import orders

    stored = orders.load_orders(spark, odd, f"{scratch}/wh", dt.datetime(2025, 7, 1))
    keys = stored.select(*orders.ORDER_KEY)
    assert stored.count() == keys.distinct().count() > 0


def test_load_command_line(spark, sf001, scratch):
    from storelens import load

    outcome = load.main(["--landing", sf001, "--warehouse", f"{scratch}/wh", "--checkpoint-dir", f"{scratch}/ckpt",
                         "--only", "ads"])
    assert outcome == {"ads": "ok"}
    assert spark.read.parquet(f"{scratch}/wh/ad_metrics").count() > 0
