"""Dated marketplace stock snapshots and stock per fulfilment pool.

The marketplace only reports current stock, so a daily copy makes the
history. Alias SKUs can share one fulfilment pool (``fn_sku``); the pool's
units must then be counted once, never summed over its aliases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.sources.landed import read_landed

#: Output quantity → path inside the stock summary.
QUANTITIES = {
    "fulfillable": "inventory_details.fulfillable_quantity",
    "inbound_working": "inventory_details.inbound_working_quantity",
    "inbound_shipped": "inventory_details.inbound_shipped_quantity",
    "inbound_receiving": "inventory_details.inbound_receiving_quantity",
    "reserved_orders": "inventory_details.reserved_quantity.pending_customer_order_quantity",
    "reserved_transfer": "inventory_details.reserved_quantity.pending_transshipment_quantity",
    "reserved_processing": "inventory_details.reserved_quantity.fc_processing_quantity",
    "unfulfillable": "inventory_details.unfulfillable_quantity.total_unfulfillable_quantity",
    "researching": "inventory_details.researching_quantity.total_researching_quantity",
    "total": "total_quantity",
}


def inventory_snapshot(rows: DataFrame) -> DataFrame:
    """One row per snapshot day and SKU from the latest fetch; missing counts are 0."""
    latest = latest_per_key(
        rows.withColumnRenamed("seller_sku", "sku"), ["snapshot_date", "sku"], ["fetched_at", "record_id"]
    )
    return latest.select(
        "snapshot_date", "sku", "asin", "fn_sku", "condition",
        *[F.coalesce(F.col(path), F.lit(0)).cast("bigint").alias(name) for name, path in QUANTITIES.items()],
    )


def stock_by_pool(snapshot: DataFrame) -> DataFrame:
    """Per snapshot and pool: distinct SKUs, and the pool's stock counted once (max over aliases)."""
    return snapshot.groupBy("snapshot_date", "fn_sku").agg(
        F.countDistinct("sku").cast("bigint").alias("skus"),
        F.max("fulfillable").alias("fulfillable"),
        F.max("unfulfillable").alias("unfulfillable"),
        F.max("total").alias("total"),
    )


def inventory_snapshot_job(spark: SparkSession, landing: str) -> DataFrame:
    return inventory_snapshot(read_landed(spark, landing, "inventory_snapshots"))


def stock_by_pool_job(spark: SparkSession, landing: str) -> DataFrame:
    return stock_by_pool(inventory_snapshot_job(spark, landing))


INVENTORY_SNAPSHOT_SQL = f"""
SELECT snapshot_date, seller_sku AS sku, asin, fn_sku, condition,
  {", ".join(f"coalesce({path}, 0)::BIGINT AS {name}" for name, path in QUANTITIES.items())}
FROM inventory_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_date, seller_sku ORDER BY fetched_at DESC, record_id DESC) = 1
"""

STOCK_BY_POOL_SQL = f"""
SELECT snapshot_date, fn_sku, count(DISTINCT sku)::BIGINT AS skus, max(fulfillable) AS fulfillable,
  max(unfulfillable) AS unfulfillable, max(total) AS total
FROM ({INVENTORY_SNAPSHOT_SQL}) GROUP BY snapshot_date, fn_sku
"""
