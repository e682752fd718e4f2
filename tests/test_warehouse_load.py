"""One run loads every stored table; a second run over the same input changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from storelens import load
from storelens.operators.maintenance import read_table
from storelens.plans import  orders


def test_an_order_that_loses_its_discounts_keeps_none(spark, data_root, scratch):
    landing = str(data_root / "sf0.001")
    orders_path = f"{scratch}/landing/storefront_orders.parquet"
    source = spark.read.parquet(f"{landing}/storefront_orders.parquet")
    source.write.parquet(orders_path)
    load.load_children(spark, f"{scratch}/landing", scratch, "shopify_order_discounts", dt.datetime(2025, 7, 1))
    assert spark.read.parquet(f"{scratch}/shopify_order_discounts").count() > 0
    bare = F.transform("line_items", lambda line: line.withField("discount_allocations", F.filter(line["discount_allocations"], lambda a: F.lit(False))))
    source.withColumn("line_items", bare).write.parquet(f"{scratch}/later/storefront_orders.parquet")
    load.load_children(spark, f"{scratch}/later", scratch, "shopify_order_discounts", dt.datetime(2025, 7, 2))
    left = read_table(spark, f"{scratch}/shopify_order_discounts")
    assert left is None or left.isEmpty()
