"""Restartable streaming loads of landed vendor files into keyed fact tables.

Landed files are read with Structured Streaming. Each micro-batch is shaped,
reduced to its winner per key and written to a change log partitioned by
batch id. Writing a batch replaces only its own partition (dynamic partition
overwrite), and Spark records the batch in the checkpoint only after the
write returns, so:

* data is committed before the stream position;
* a batch replayed after a crash rewrites the same partition, so replays
  change nothing;
* a restart resumes from the checkpoint without loss or duplicates.

The current table is the latest version per key over the whole log, chosen
by the vendor's own ordering (pull time, landing id), never by batch order,
so a restatement arriving late still overwrites its key. Restatements can be
weeks late, which is why no watermark drops old keys. :func:`compact`
rewrites the log as one batch when it grows long.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.session import checkpoint_root
from storelens.sources.landed import landed_path

BATCH_COL = "_batch"


def stream_landed_table(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None):
    """A streaming read of a landed table (one file, or a folder receiving new files)."""
    path = landed_path(landing, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(landing)
    return reader.parquet(path)


def batch_writer(log_path: str, shape: Callable[[DataFrame], DataFrame]):
    """The ``foreachBatch`` function: shape a batch and replace its log partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        shaped = shape(batch).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        shaped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(log_path)

    return write


def run_ingest(
    stream: DataFrame,
    shape: Callable[[DataFrame], DataFrame],
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the load; with ``available_now`` it drains what has landed and stops."""
    writer = stream.writeStream.foreachBatch(batch_writer(log_path, shape)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query


def read_log_latest(
    spark: SparkSession, log_path: str, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """The current table: the latest version of every key over the whole change log."""
    log = spark.read.parquet(log_path)
    latest = latest_per_key(log, list(key), list(order), columns=[*columns, *order])
    return latest.select(*columns)


def compact(spark: SparkSession, log_path: str, key, order, columns, out_path: str) -> DataFrame:
    """Write the log's current state as a single batch to ``out_path``."""
    current = latest_per_key(spark.read.parquet(log_path), list(key), list(order), columns=[*columns, *order])
    current.withColumn(BATCH_COL, F.lit(0).cast("bigint")).write.mode("overwrite").partitionBy(BATCH_COL).parquet(
        out_path
    )
    return spark.read.parquet(out_path)


def stream_locations(spark: SparkSession, name: str, state: str | None = None) -> tuple[str, str]:
    """Log and checkpoint folders of a load.

    A load given the same ``state`` folder again goes on where it stopped and
    reads only new files; without one it starts afresh under the shared
    checkpoint folder.
    """
    base = state.rstrip("/") if state else f"{checkpoint_root(spark)}/streams/{name}/{uuid.uuid4().hex}"
    return f"{base}/log", f"{base}/checkpoint"


# ---------------------------------------------------------------------------
# Campaign-day ad facts


def shape_ad_batch(batch: DataFrame) -> DataFrame:
    """Shape a batch of ad report rows and keep its latest pull per key, with the ordering."""
    from storelens.plans.ads import AD_KEY, AD_METRICS_COLUMNS, drop_idle_tiktok, shape_ad_rows

    shaped = drop_idle_tiktok(shape_ad_rows(batch))
    return latest_per_key(shaped, AD_KEY, ["pulled_at", "record_id"]).select(
        *AD_METRICS_COLUMNS, "pulled_at", "record_id"
    )


def read_ad_metrics_log(spark: SparkSession, log_path: str) -> DataFrame:
    from storelens.plans.ads import AD_KEY, AD_METRICS_COLUMNS

    return read_log_latest(spark, log_path, AD_KEY, ["pulled_at", "record_id"], AD_METRICS_COLUMNS)


def ad_metrics_stream_job(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, state: str | None = None
) -> DataFrame:
    """Load ad report rows as a restartable stream and return the resulting fact table."""
    log_path, checkpoint = stream_locations(spark, "ad_metrics", state)
    stream = stream_landed_table(spark, landing, "ad_report_rows", max_files_per_trigger)
    run_ingest(stream, shape_ad_batch, log_path, checkpoint)
    return read_ad_metrics_log(spark, log_path)


# ---------------------------------------------------------------------------
# Storefront order lines

def shape_storefront_batch(batch: DataFrame) -> DataFrame:
    """Fold a batch's latest document per order into lines tagged with the document version.

    An order whose document has no lines leaves one marker row, so that a
    newer empty document still hides the lines of an older one.
    """
    from storelens.plans.orders import latest_storefront_orders, storefront_order_lines

    latest = latest_storefront_orders(batch)
    versions = latest.select(
        "order_gid", "order_name", F.struct("updated_at", "record_id").alias("_version")
    )
    lines = storefront_order_lines(latest)
    tagged = versions.join(lines, versions["order_name"] == lines["order_id"], "left")
    return tagged.select(
        "order_gid", "_version", F.col("order_id").isNull().alias("_empty"),
        *[F.col(c) for c in lines.columns],
    )


def read_storefront_lines_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Current order lines: only rows of each order's newest document version survive."""
    from storelens.plans.orders import ORDER_COLUMNS

    log = spark.read.parquet(log_path)
    newest = log.groupBy("order_gid").agg(F.max("_version").alias("_version"))
    current = log.join(newest, ["order_gid", "_version"], "left_semi")
    current = current.dropDuplicates(["order_gid", "_version", "sku", "_empty"])
    return current.where(~F.col("_empty")).select(*ORDER_COLUMNS)


def storefront_orders_stream_job(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, state: str | None = None
) -> DataFrame:
    """Load storefront order documents as a restartable stream into order-line facts."""
    log_path, checkpoint = stream_locations(spark, "storefront_order_lines", state)
    stream = stream_landed_table(spark, landing, "storefront_orders", max_files_per_trigger)
    run_ingest(stream, shape_storefront_batch, log_path, checkpoint)
    return read_storefront_lines_log(spark, log_path)


# ---------------------------------------------------------------------------
# Warehouse order discovery from shipment events


def discover_orders_stream(
    events: DataFrame,
    stored: DataFrame,
    log_path: str,
    checkpoint_path: str,
    requeue_missing_cost: bool = False,
    dedupe_within: str | None = None,
    available_now: bool = True,
):
    """Run order discovery over a stream of shipment events (``order_id``, ``event_time``).

    Each micro-batch writes the order ids it found that are not stored yet,
    with their latest event time, to its own log partition; replays rewrite
    the same partition. With ``dedupe_within`` (for example ``"2 days"``) an
    order seen again within that delay is dropped in the stream itself, using
    an event-time watermark, so a busy order does not flood the work list;
    the state this keeps is bounded by the delay.
    """
    from storelens.plans.fulfilment import discover_orders

    ids = events.where(F.col("order_id").isNotNull())
    if dedupe_within:
        ids = ids.withWatermark("event_time", dedupe_within).dropDuplicatesWithinWatermark(["order_id"])

    def shape(batch: DataFrame) -> DataFrame:
        return discover_orders(batch, stored, requeue_missing_cost)

    return run_ingest(ids, shape, log_path, checkpoint_path, available_now=available_now)


def read_discovered(spark: SparkSession, log_path: str, stored: DataFrame | None = None,
                    requeue_missing_cost: bool = False) -> DataFrame:
    """The work list: each discovered order once, with its latest event time.

    Orders stored since they were discovered are dropped again when ``stored``
    is given.
    """
    found = spark.read.parquet(log_path).groupBy("order_id").agg(F.max("last_event_at").alias("last_event_at"))
    if stored is None:
        return found
    done = stored.where(F.col("cost").isNotNull()) if requeue_missing_cost else stored
    return found.join(done.select("order_id"), "order_id", "left_anti")


def fulfilment_discovery_stream_job(
    spark: SparkSession, landing: str, stored_before: str = "2025-06-01", max_files_per_trigger: int | None = None,
    state: str | None = None,
) -> DataFrame:
    """Order discovery run as a restartable stream over the landed warehouse pulls.

    As in the batch job, pulls before ``stored_before`` stand for the stored
    orders and later pulls are the shipment events; the events are consumed as
    a stream and the work list is read back from the discovery log.
    """
    from storelens.operators.storage import work_path
    from storelens.sources.landed import read_landed

    cut = F.lit(stored_before).cast("timestamp")
    rows = read_landed(spark, landing, "fulfilment_orders")
    # every micro-batch looks at the stored ids, so they are gathered once
    known = work_path(spark, "stored-orders")
    rows.where(F.col("updated_at") < cut).select("order_id").distinct().write.parquet(known)
    stored = spark.read.parquet(known)
    events = stream_landed_table(spark, landing, "fulfilment_orders", max_files_per_trigger) \
        .where(F.col("updated_at") >= cut).select("order_id", F.col("updated_at").alias("event_time"))
    log_path, checkpoint = stream_locations(spark, "fulfilment_discovery", state)
    discover_orders_stream(events, stored, log_path, checkpoint)
    return read_discovered(spark, log_path, stored)
