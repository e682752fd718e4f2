"""Landed vendor tables.

Vendor payloads are landed as Parquet, one dataset per feed, under a landing
folder: ``<landing>/<table>.parquet`` (a file or a folder of part files).
Reading goes through ``spark.read.parquet`` so that column pruning, nested
field pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The vendor feeds landed by the ingest side, by table name.
LANDED_TABLES = (
    "ad_report_rows",
    "query_report_rows",
    "storefront_orders",
    "marketplace_orders",
    "customer_export_lines",
    "fulfilment_orders",
    "inventory_snapshots",
    "settlement_statements",
    "settlement_transactions",
    "email_message_stats",
    "sync_runs",
    "market_search_terms",
    "query_coverage",
    "web_analytics_rows",
    "preorder_records",
    "waitlist_snapshots",
)


def landed_path(landing: str, table: str) -> str:
    return f"{landing.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read one landed table from a landing folder."""
    return spark.read.parquet(landed_path(landing, table))
