import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storelens.plans import ads, orders
from storelens.streaming import incremental, ingest
from tests.oracle import assert_matches


def _landing_parts(spark, src, table, scratch, parts, key):
    """Copy a landed table into several files so the stream sees several batches."""
    rows = spark.read.parquet(f"{src}/{table}.parquet")
    out = f"{scratch}/landing/{table}.parquet"
    rows.repartition(parts, key).write.mode("overwrite").parquet(out)
    return f"{scratch}/landing"


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)

    return rows(a) == rows(b)


def test_ad_stream_equals_batch_load(spark, sf001, scratch):
    landing = _landing_parts(spark, sf001, "ad_report_rows", scratch, 5, "record_id")
    got = ingest.ad_metrics_stream_job(spark, landing)
    assert _same(got, ads.ad_metrics_job(spark, sf001))


def test_ad_stream_resumes_and_replays_without_change(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/ad_report_rows.parquet")
    table = f"{scratch}/landing/ad_report_rows.parquet"
    # The later pulls land first, so older restatements arrive after newer ones.
    late = rows.where(F.col("pull_id") % 2 == 0)
    early = rows.where(F.col("pull_id") % 2 == 1)
    late.repartition(2).write.mode("append").parquet(table)
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    stream = ingest.stream_landed_table(spark, f"{scratch}/landing", "ad_report_rows", 1)
    ingest.run_ingest(stream, ingest.shape_ad_batch, log, ckpt)
    early.repartition(2).write.mode("append").parquet(table)
    stream = ingest.stream_landed_table(spark, f"{scratch}/landing", "ad_report_rows", 1)
    ingest.run_ingest(stream, ingest.shape_ad_batch, log, ckpt)
    want = ads.ad_metrics_job(spark, sf001)
    assert _same(ingest.read_ad_metrics_log(spark, log), want)
    # Forget the last commit, as after a crash between the write and the commit.
    commits = sorted(Path(ckpt, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    os.remove(commits[-1])
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        os.remove(crc)
    stream = ingest.stream_landed_table(spark, f"{scratch}/landing", "ad_report_rows", 1)
    ingest.run_ingest(stream, ingest.shape_ad_batch, log, ckpt)
    assert _same(ingest.read_ad_metrics_log(spark, log), want)


def test_storefront_stream_equals_batch_fold(spark, sf001, scratch):
    landing = _landing_parts(spark, sf001, "storefront_orders", scratch, 4, "record_id")
    got = ingest.storefront_orders_stream_job(spark, landing)
    assert _same(got, orders.storefront_order_lines_job(spark, sf001))


def test_later_empty_document_hides_older_lines(spark, scratch):
    lines_t = ("array<struct<sku:string,title:string,quantity:bigint,discounted_total:string,original_total:string,"
               "discount_allocations:array<struct<amount:string,type_name:string,allocation_method:string,"
               "target_selection:string,code:string,title:string>>>>")
    schema = (f"record_id long, order_gid string, order_name string, created_at timestamp, updated_at timestamp, "
              f"financial_status string, source_name string, customer_gid string, currency string, line_items {lines_t}")
    first = spark.createDataFrame(
        [(1, "g1", "#1", None, None, "PAID", "web", None, "USD", [("A", "t", 1, "5", "5", [])])], schema
    ).withColumn("created_at", F.lit("2025-01-01 00:00:00").cast("timestamp")).withColumn(
        "updated_at", F.lit("2025-01-01 00:00:00").cast("timestamp"))
    second = first.withColumn("record_id", F.lit(2).cast("long")).withColumn(
        "updated_at", F.lit("2025-01-02 00:00:00").cast("timestamp")).withColumn(
        "line_items", F.array().cast(lines_t))
    table = f"{scratch}/landing/storefront_orders.parquet"
    second.write.mode("append").parquet(table)
    first.write.mode("append").parquet(table)
    got = ingest.storefront_orders_stream_job(spark, f"{scratch}/landing")
    assert got.count() == 0


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_orders_changed_since(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches(incremental.orders_changed_since_job(spark, folder), folder,
                   incremental.ORDERS_CHANGED_SINCE_SQL, ["order_gid"])


def test_change_window_first_run(spark):
    start, end = incremental.change_window(None, "2025-07-01T00:00:00Z")
    assert (end - start).days == 7
    start, end = incremental.change_window("2025-06-01T00:00:00Z", "2025-07-01T00:00:00Z")
    assert str(start).startswith("2025-05-30")


def test_pending_coverage_retries_skipped(spark):
    wanted = spark.createDataFrame([("w1", "a"), ("w1", "b"), ("w1", "c"), ("w2", "a")], "week string, item string")
    coverage = spark.createDataFrame(
        [("w1", "a", "done", "2025-01-01 00:00:00"), ("w1", "b", "skipped", "2025-01-01 00:00:00"),
         ("w1", "c", "done", "2025-01-01 00:00:00"), ("w1", "c", "skipped", "2025-01-02 00:00:00")],
        "week string, item string, status string, attempted_at string",
    ).withColumn("attempted_at", F.col("attempted_at").cast("timestamp"))
    got = sorted(tuple(r) for r in incremental.pending_coverage(wanted, coverage, ["week", "item"]).collect())
    assert got == [("w1", "b"), ("w1", "c"), ("w2", "a")]
    assert incremental.pending_coverage(wanted, coverage, ["week", "item"], refresh=True).count() == 4


def test_order_discovery_stream_dedupes_within_watermark(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2025, 6, 1, 0, 0, 0)
    events = spark.createDataFrame([(1, t0), (1, t0 + dt.timedelta(hours=1)), (2, t0), (None, t0)],
                                   "order_id long, event_time timestamp")
    path = f"{scratch}/ev"
    events.write.parquet(path)
    stored = spark.createDataFrame([(2, "5.00")], "order_id long, cost string")
    stream = spark.readStream.schema(events.schema).parquet(path)
    ingest.discover_orders_stream(stream, stored, f"{scratch}/log", f"{scratch}/ckpt", dedupe_within="2 days")
    got = [(r.order_id,) for r in ingest.read_discovered(spark, f"{scratch}/log").collect()]
    assert got == [(1,)]
