"""The run ledger: one row per feed run, and the latest status per platform."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.landed import read_landed

#: Messages are cut to this many characters in the ledger.
MESSAGE_LIMIT = 500

LEDGER_COLUMNS = ["id", "platform", "started_at", "finished_at", "status", "rows_written", "message"]


def run_status(steps_failed, rows_written, zero_rows_error: bool = False):
    """``ok`` without failures; ``degraded`` with failures but rows; else ``error``.

    With ``zero_rows_error`` a run that wrote nothing is an ``error`` even
    without failed steps (for feeds that always have data).
    """
    status = F.when(steps_failed == 0, "ok")
    if zero_rows_error:
        status = F.when((steps_failed == 0) & (F.coalesce(rows_written, F.lit(0)) == 0), "error").when(
            steps_failed == 0, "ok")
    return status.when((steps_failed > 0) & (rows_written > 0), "degraded").otherwise("error")


#: Ledger ids that one feed of a run can use.
PLATFORMS_PER_FEED = 20


def run_ledger(runs: DataFrame, zero_rows_error: bool = False) -> DataFrame:
    """One ledger row per feed run with its outcome derived from step results."""
    return runs.select(
        F.col("run_id").alias("id"),
        "platform",
        "started_at",
        "finished_at",
        run_status(F.col("steps_failed"), F.col("rows_written"), zero_rows_error).alias("status"),
        F.col("rows_written").cast("bigint").alias("rows_written"),
        F.substring("message", 1, MESSAGE_LIMIT).alias("message"),
    )


def last_sync_status(ledger: DataFrame) -> DataFrame:
    """Latest run per platform by start time, then id; ``last_run`` is its finish time.

    A max-by aggregate: one candidate per platform and task is shuffled.
    """
    latest = ledger.groupBy("platform").agg(
        F.max_by(
            F.struct("finished_at", "status", "rows_written", "message"),
            F.struct("started_at", "id"),
        ).alias("_w")
    )
    return latest.select(
        "platform",
        F.col("_w.finished_at").alias("last_run"),
        F.col("_w.status").alias("status"),
        F.col("_w.rows_written").alias("rows_written"),
        F.col("_w.message").alias("message"),
    )


def ledger_rows_for_batch(counts: DataFrame, started_at: dt.datetime, finished_at=None, feed: int = 0) -> DataFrame:
    """Ledger rows for a load: one per platform with the rows it wrote.

    The id orders runs; it is the start time in microseconds plus the
    platform's rank, so reruns of the same load replace rather than duplicate.
    ``feed`` keeps the ids of feeds apart that were loaded in the same run.
    """
    finished_at = finished_at or started_at
    rank = F.dense_rank().over(Window.orderBy("platform"))
    base = F.lit(int(started_at.timestamp() * 1_000_000) + PLATFORMS_PER_FEED * feed)
    return counts.select(
        (base + rank).cast("bigint").alias("id"),
        "platform",
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
        run_status(F.lit(0), F.col("rows_written")).alias("status"),
        F.col("rows_written").cast("bigint").alias("rows_written"),
        F.lit(None).cast("string").alias("message"),
    )


def append_ledger(spark: SparkSession, warehouse: str, rows: DataFrame) -> None:
    """Add ledger rows to the stored ``sync_log`` table; a rerun with the same ids replaces them.

    The table is partitioned by the day a run started, so only that day's
    partition is read and rewritten.
    """
    from storelens.operators.maintenance import read_table, upsert
    from storelens.operators.storage import save_merged

    path = f"{warehouse.rstrip('/')}/sync_log"
    new = rows.select(*LEDGER_COLUMNS).withColumn("run_day", F.to_date("started_at"))
    stored = read_table(spark, path)
    if stored is not None:
        stored = stored.join(F.broadcast(new.select("run_day").distinct()), "run_day", "left_semi")
    save_merged(spark, upsert(stored, new, ["id"]), path, partition_by=["run_day"])


def run_ledger_job(spark: SparkSession, landing: str) -> DataFrame:
    return run_ledger(read_landed(spark, landing, "sync_runs"))


def last_sync_status_job(spark: SparkSession, landing: str) -> DataFrame:
    return last_sync_status(run_ledger_job(spark, landing))


# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.

RUN_LEDGER_SQL = """
SELECT run_id AS id, platform, started_at, finished_at,
  CASE WHEN steps_failed = 0 THEN 'ok'
       WHEN steps_failed > 0 AND rows_written > 0 THEN 'degraded'
       ELSE 'error' END AS status,
  rows_written::BIGINT AS rows_written,
  substr(message, 1, 500) AS message
FROM sync_runs
"""

LAST_SYNC_STATUS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT platform, finished_at AS last_run, status, rows_written, message
FROM ledger
QUALIFY row_number() OVER (PARTITION BY platform ORDER BY started_at DESC, id DESC) = 1
"""
