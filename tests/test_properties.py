"""Properties of the table maintenance rules and of the order analyses."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.operators import maintenance as m
from storelens.plans import orders
from tests.test_streaming import _same

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["d1", "d2", "d3"]),
                          st.integers(0, 9)), max_size=12)
SCHEMA = "k string, day string, v int"
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SLOW
@given(ROWS, ROWS)
def test_upsert_twice_equals_once(spark, stored, batch):
    target = spark.createDataFrame(stored, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    once = m.upsert(target, b, ["k", "day"], order=["v"])
    twice = m.upsert(once, b, ["k", "day"], order=["v"])
    assert _rows(once) == _rows(twice)
    if len(stored) == len({(k, d) for k, d, _ in stored}):
        # with unique stored keys, the result holds every key once
        keys = [(r.k, r.day) for r in once.collect()]
        assert len(keys) == len(set(keys))


@SLOW
@given(ROWS, ROWS)
def test_scoped_and_observed_replacement_are_idempotent(spark, stored, batch):
    target = spark.createDataFrame(stored, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    scope = spark.createDataFrame([("d1",)], "day string")
    once = m.replace_scope(target, b.where(F.col("day") == "d1"), scope)
    assert _rows(once) == _rows(m.replace_scope(once, b.where(F.col("day") == "d1"), scope))
    seen = m.replace_observed(target, b, ["day"])
    assert _rows(seen) == _rows(m.replace_observed(seen, b, ["day"]))
    kept = {r for r in stored if r[1] not in {x[1] for x in batch}}
    assert kept <= set(_rows(seen))


@SLOW
@given(ROWS, ROWS, st.booleans())
def test_mirror_is_idempotent(spark, stored, batch, complete):
    target = spark.createDataFrame(stored, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    once = m.mirror(target, b, ["k", "day"], complete, order=["v"])
    assert _rows(once) == _rows(m.mirror(once, b, ["k", "day"], complete, order=["v"]))


def test_order_analyses_survive_repartitioning(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/storefront_orders.parquet")
    for shuffled in [docs.repartition(7), docs.repartition(3, "order_name")]:
        a, b = orders.latest_storefront_orders(docs), orders.latest_storefront_orders(shuffled)
        assert _same(orders.customer_value(orders.known_customer_lines(a)),
                     orders.customer_value(orders.known_customer_lines(b)))
        assert _same(orders.cohort_retention(orders.known_customer_lines(a)),
                     orders.cohort_retention(orders.known_customer_lines(b)))
        assert _same(orders.new_customer_share(a), orders.new_customer_share(b))
        assert _same(orders.net_line_revenue(orders.discounted_lines(a)),
                     orders.net_line_revenue(orders.discounted_lines(b)))


PULLS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3), st.integers(0, 3),
                           st.integers(0, 99)), max_size=15)


@SLOW
@given(PULLS)
def test_latest_per_key_matches_a_python_model(spark, rows):
    from storelens.functions.choose import latest_per_key

    df = spark.createDataFrame(rows, "k string, pulled int, seq int, v int")
    got = sorted(((r.k, r.v) for r in latest_per_key(df, ["k"], ["pulled", "seq"]).collect()), key=repr)
    best = {}
    for k, pulled, seq, v in rows:
        if k not in best or (pulled, seq) > best[k][0]:
            best[k] = ((pulled, seq), v)
        elif (pulled, seq) == best[k][0]:
            best[k] = (best[k][0], None)  # a full tie has no defined winner
    want = sorted(((k, v) for k, (_, v) in best.items()), key=repr)
    assert [k for k, _ in got] == [k for k, _ in want]
    for (gk, gv), (wk, wv) in zip(got, want):
        assert wv is None or gv == wv, (gk, gv, wv)


def test_spread_fees_add_up_to_the_order_fees(spark, sf001):
    from storelens.plans import settlements

    amounts = settlements.settlement_orders_job(spark, sf001)
    total = amounts.agg(F.sum(sum(F.col(c) for c in settlements.FEE_FIELDS)).cast("double")).collect()[0][0]
    spread = settlements.fees_per_sku_job(spark, sf001).agg(F.sum("fees")).collect()[0][0]
    assert abs(total - spread) < 1e-6


def test_margin_parts_add_up_to_their_sources(spark, sf001):
    from storelens.plans import margin, settlements

    out = margin.contribution_margin_job(spark, sf001).agg(
        *[F.sum(c).cast("double").alias(c) for c in ["gmv", "commission", "refunds"]]).collect()[0]
    lines = orders.tiktok_order_lines(spark.read.parquet(f"{sf001}/marketplace_orders.parquet"))
    gmv = lines.where((F.coalesce("status", F.lit("")) != "CANCELLED") & ~F.coalesce("is_sample", F.lit(False))) \
        .agg(F.sum("total").cast("double")).collect()[0][0]
    amounts = settlements.settlement_orders_job(spark, sf001)
    fees = amounts.agg((-F.sum(sum(F.col(c) for c in settlements.FEE_FIELDS))).cast("double")).collect()[0][0]
    refunds = amounts.agg((-F.sum("customer_refund_amount")).cast("double")).collect()[0][0]
    assert abs(out.gmv - gmv) < 1e-6
    assert abs(out.commission - fees) < 1e-3 and abs(out.refunds - refunds) < 1e-3


def test_cohorts_cover_every_known_customer_once(spark, sf001):
    latest = orders.latest_storefront_orders(spark.read.parquet(f"{sf001}/storefront_orders.parquet"))
    lines = orders.known_customer_lines(latest)
    cohorts = orders.cohort_retention(lines)
    first = cohorts.where(F.col("month_offset") == 0).collect()
    assert all(r.active == r.cohort_size and r.retention == 1.0 for r in first)
    assert sum(r.cohort_size for r in first) == lines.select("customer_id").distinct().count()
    assert cohorts.where(F.col("retention") > 1).count() == 0


def test_each_known_customer_is_new_once(spark, sf001):
    latest = orders.latest_storefront_orders(spark.read.parquet(f"{sf001}/storefront_orders.parquet"))
    share = orders.new_customer_share(latest).collect()
    customers = orders.storefront_order_customers(latest).where(F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct().count()
    assert sum(r.new_orders for r in share) == customers
    assert all(abs(r.new_share + r.returning_share + r.unclassified_share - 1) < 2e-4 for r in share)
    assert sum(r.orders for r in share) == latest.count()
