"""Load a landing folder into the stored warehouse tables.

    python -m storelens.load --landing /data/landing --warehouse /data/warehouse \
        --checkpoint-dir /data/checkpoints [--only ads --only orders --only customers]

Each feed is loaded in turn: campaign-day ad facts, the unified orders fact,
and the customer exports in date order (each export logs its changes before
the dimension is replaced). A feed that fails is logged as an ``error`` run
in the ledger with its message, and the other feeds still load. The run's
start time is read once here and passed to every load, so the loads
themselves never read the clock.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.maintenance import read_table, replace_children, upsert
from storelens.operators.storage import save_merged, work_path
from storelens.plans import ads, customers, email, fulfilment, inventory, orders, search_terms, settlements
from storelens.plans.runs import LEDGER_COLUMNS, MESSAGE_LIMIT, append_ledger, ledger_rows_for_batch
from storelens.session import build_session
from storelens.sources.landed import read_landed

FEEDS = ["ads", "orders", "customers", "search", "fulfilment", "stock", "settlements", "email"]
#: Tables that take a job's rows as they are: feed, job and the key that the rows replace.
TABLES = {
    "shopify_order_customers": ("orders", orders.storefront_order_customers_job, ["order_id"]),
    "google_search_terms": ("search", search_terms.search_terms_job, search_terms.TERM_KEY),
    "google_paid_organic": ("search", search_terms.paid_organic_job, search_terms.TERM_KEY),
    "flexport_order_costs": ("fulfilment", fulfilment.fulfilment_costs_job, ["order_id"]),
    "amazon_inventory": ("stock", inventory.inventory_snapshot_job, ["snapshot_date", "sku"]),
    "tiktok_settlements": ("settlements", settlements.settlements_job, ["id"]),
    "tiktok_settlement_components": ("settlements", settlements.settlement_components_job, ["statement_id"]),
    "tiktok_settlement_orders": ("settlements", settlements.settlement_orders_job, ["statement_id", "order_id"]),
    "klaviyo_campaigns": ("email", email.email_campaigns_job, ["campaign_id", "channel"]),
    "klaviyo_flows": ("email", email.email_flows_job, ["flow_id", "channel", "month_start"]),
}

#: Tables whose rows belong to a landed record: feed, job, the record's key in the table, and where the records are landed.
CHILD_TABLES = {
    "shopify_order_discounts": ("orders", orders.storefront_discounts_job, "order_id", "storefront_orders", "order_name"),
    "flexport_order_packages": ("fulfilment", fulfilment.fulfilment_packages_job, "order_id", "fulfilment_orders", "order_id"),
}


def load_table(spark: SparkSession, landing: str, warehouse: str, table: str, synced_at: dt.datetime) -> None:
    """Upsert a job's rows into their stored table and log the run."""
    _, job, key = TABLES[table]
    path = f"{warehouse.rstrip('/')}/{table}"
    log_load(spark, warehouse, table, save_merged(spark, upsert(read_table(spark, path), job(spark, landing), key, synced_at=synced_at), path), synced_at)


def load_children(spark: SparkSession, landing: str, warehouse: str, table: str, synced_at: dt.datetime) -> None:
    """Replace the rows of every landed record, those of records left without any included."""
    _, job, key, records, landed_key = CHILD_TABLES[table]
    path = f"{warehouse.rstrip('/')}/{table}"
    landed = read_landed(spark, landing, records).select(F.col(landed_key).alias(key))
    rows = replace_children(read_table(spark, path), landed, job(spark, landing), key, synced_at)
    log_load(spark, warehouse, table, save_merged(spark, rows, path), synced_at)


def log_load(spark: SparkSession, warehouse: str, table: str, rows: DataFrame, synced_at: dt.datetime) -> None:
    """Add one ledger row for a stored table."""
    # the first ids of a run belong to the ad and order platforms
    place = 2 + sorted([*TABLES, *CHILD_TABLES, "shopify_customers"]).index(table)
    counts = rows.groupBy(F.lit(table).alias("platform")).agg(F.count("*").alias("rows_written"))
    append_ledger(spark, warehouse, ledger_rows_for_batch(counts, synced_at, feed=place))


def load_customers(spark: SparkSession, landing: str, warehouse: str, synced_at: dt.datetime) -> int:
    """Absorb every landed customer export, oldest first; returns the number of exports."""
    lines = read_landed(spark, landing, "customer_export_lines")
    days = [r.export_date for r in lines.select("export_date").distinct().orderBy("export_date").collect()]
    for day in days:  # one export per date: a short list of dates, each loaded as a Spark job
        customers.load_customer_export(spark, lines.where(F.col("export_date") == F.lit(day)), warehouse, day, synced_at)
    log_load(spark, warehouse, "shopify_customers", spark.read.parquet(f"{warehouse.rstrip('/')}/shopify_customers"), synced_at)
    return len(days)


def failed_run(spark: SparkSession, feed: str, started_at: dt.datetime, error: Exception):
    """A ledger row for a feed whose load raised."""
    message = f"{type(error).__name__}: {error}"[:MESSAGE_LIMIT]
    # ids of a run's successful loads are its start time plus a small rank; failures sit above them
    run_id = int(started_at.timestamp() * 1_000_000) + 1000 + FEEDS.index(feed)
    row = [(run_id, feed, started_at, dt.datetime.now(dt.timezone.utc),
            "error", 0, message)]
    return spark.createDataFrame(row, "id long, platform string, started_at timestamp, finished_at timestamp, "
                                      "status string, rows_written long, message string").select(*LEDGER_COLUMNS)


def run(spark: SparkSession, landing: str, warehouse: str, feeds=FEEDS, started_at: dt.datetime | None = None) -> dict:
    """Load the chosen feeds; returns each feed's outcome (``ok`` or the error text)."""
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    steps = {
        "ads": lambda: ads.load_ad_metrics(spark, landing, warehouse, started_at),
        "orders": lambda: orders.load_orders(spark, landing, warehouse, started_at),
        "customers": lambda: load_customers(spark, landing, warehouse, started_at),
    }

    def load_feed(feed: str) -> None:
        if feed in steps:
            steps[feed]()
        for table, (of, *_) in TABLES.items():
            if of == feed:
                load_table(spark, landing, warehouse, table, started_at)
        for table, (of, *_) in CHILD_TABLES.items():
            if of == feed:
                load_children(spark, landing, warehouse, table, started_at)

    outcome = {}
    for feed in feeds:
        try:
            load_feed(feed)
            outcome[feed] = "ok"
        except Exception as err:  # one feed's failure is logged and does not stop the others
            append_ledger(spark, warehouse, failed_run(spark, feed, started_at, err))
            outcome[feed] = str(err).splitlines()[0] if str(err) else type(err).__name__
    return outcome


#: Feed of every stored table.
TABLE_FEEDS = {
    "ad_metrics": "ads", "orders": "orders", "shopify_customers": "customers", "shopify_customer_metafields": "customers",
    "shopify_customer_flag_history": "customers", **{table: feed for table, (feed, *_) in (TABLES | CHILD_TABLES).items()},
}


def warehouse_load_job(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """Load every feed and report each stored table's row count and outcome.

    Without a ``warehouse`` the tables go to a new folder under the shared checkpoint folder.
    """
    warehouse = warehouse or work_path(spark, "warehouse")
    outcome = run(spark, landing, warehouse)
    held = None
    for table, feed in TABLE_FEEDS.items():
        stored = read_table(spark, f"{warehouse.rstrip('/')}/{table}")
        ok = stored is not None and outcome[feed] == "ok"
        rows = stored.agg(F.count("*").alias("rows")) if stored is not None else spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        one = rows.select(F.lit(table).alias("table_name"), "rows", F.lit("ok" if ok else "error").alias("status"))
        held = one if held is None else held.unionAll(one)
    return held


def main(argv=None) -> dict:
    parser = argparse.ArgumentParser(description="Load landed vendor tables into the warehouse tables.")
    parser.add_argument("--landing", required=True, help="folder holding <table>.parquet landed tables")
    parser.add_argument("--warehouse", required=True, help="folder of the stored tables")
    parser.add_argument("--checkpoint-dir", help="shared folder for work tables when the session names none")
    parser.add_argument("--master", help="Spark master; leave unset on a cluster")
    parser.add_argument("--only", action="append", choices=FEEDS, help="load only these feeds")
    args = parser.parse_args(argv)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session("storelens-load", master=args.master, extra=extra)
    outcome = run(spark, args.landing, args.warehouse, args.only or FEEDS)
    for feed, result in outcome.items():
        print(f"{feed}: {result}")
    return outcome


if __name__ == "__main__":
    main()
