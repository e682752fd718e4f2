"""Incremental pull rules: change windows, coverage of requested work, settled data.

These decide what a load still has to read. Each is a pushed-down filter or
an anti-join against small bookkeeping tables, never a scan of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.sources.landed import read_landed

#: Hours re-read before the high-water mark, for records updated while the
#: previous run was reading.
DEFAULT_OVERLAP_HOURS = 48

#: Days read on a first run, when there is no mark yet.
FIRST_RUN_DAYS = 7

#: Coverage status meaning a (period, item) pair needs no further request.
DONE = "done"

#: Ledger status of a request for a pair.
WANTED = "wanted"


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def change_window(mark, as_of, overlap_h: int = DEFAULT_OVERLAP_HOURS) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` of the next pull: the mark minus the overlap (or a first-run span) up to ``as_of``."""
    end = _ts(as_of)
    start = _ts(mark) - dt.timedelta(hours=overlap_h) if mark is not None else end - dt.timedelta(days=FIRST_RUN_DAYS)
    return start, end


def changed_since(
    rows: DataFrame,
    key: str,
    updated_col: str,
    order: list[str],
    mark,
    as_of,
    overlap_h: int = DEFAULT_OVERLAP_HOURS,
) -> DataFrame:
    """Latest record per key among those updated inside the change window.

    The window bounds are literals, so the filter reaches the Parquet scan and
    row groups outside the window are skipped. ``next_mark`` is ``as_of``: the
    caller stores it only after the load has committed.
    """
    start, end = change_window(mark, as_of, overlap_h)
    recent = rows.where(
        (F.col(updated_col) >= F.lit(start).cast("timestamp")) & (F.col(updated_col) < F.lit(end).cast("timestamp"))
    )
    latest = latest_per_key(recent, [key], order, columns=[c for c in order if c != key])
    return latest.withColumn("next_mark", F.lit(end).cast("timestamp"))


def orders_changed_since_job(
    spark: SparkSession,
    landing: str,
    mark="2025-06-01T00:00:00Z",
    as_of="2025-07-01T00:00:00Z",
    overlap_h: int = DEFAULT_OVERLAP_HOURS,
) -> DataFrame:
    rows = read_landed(spark, landing, "storefront_orders")
    out = changed_since(rows, "order_gid", "updated_at", ["updated_at", "record_id"], mark, as_of, overlap_h)
    return out.select("order_gid", "record_id", "updated_at", "next_mark")


def pending_coverage(wanted: DataFrame, coverage: DataFrame, keys: list[str], refresh: bool = False) -> DataFrame:
    """Requested (period, item) pairs not yet marked done.

    ``coverage`` holds one status per attempted pair (its latest attempt wins);
    an empty answer is recorded as done, while ``skipped`` and failures are
    retried. Absence of fact rows is never used as the marker. With
    ``refresh`` every wanted pair is pending again.
    """
    wanted = wanted.select(*keys).distinct()
    if refresh:
        return wanted
    latest = latest_per_key(coverage, keys, ["attempted_at"], columns=["status"])
    done = latest.where(F.col("status") == DONE).select(*keys)
    return wanted.join(done, keys, "left_anti")


def query_coverage_pending_job(spark: SparkSession, landing: str) -> DataFrame:
    """Requested week and item pairs of the query report that still have to be fetched.

    Of several attempts at the same time, the one entered last counts.
    """
    entries = read_landed(spark, landing, "query_coverage")
    keys = ["week_start", "asin"]
    tried = latest_per_key(entries.where(F.col("status") != WANTED), keys, ["noted_at", "entry_id"], columns=["status", "noted_at"])
    return pending_coverage(entries.where(F.col("status") == WANTED), tried.withColumnRenamed("noted_at", "attempted_at"), keys)


def record_coverage(coverage: DataFrame | None, attempts: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert the statuses of new attempts into the coverage table."""
    from storelens.operators.maintenance import upsert

    return upsert(coverage, attempts, keys, order=["attempted_at"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.

ORDERS_CHANGED_SINCE_SQL = """
SELECT order_gid, record_id, updated_at, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS next_mark
FROM storefront_orders
WHERE updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 48 HOUR
  AND updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY order_gid ORDER BY updated_at DESC, record_id DESC) = 1
"""

QUERY_COVERAGE_PENDING_SQL = """
WITH tried AS (
  SELECT week_start, asin, arg_max(status, (noted_at, entry_id)) AS status
  FROM query_coverage WHERE status <> 'wanted' GROUP BY ALL
)
SELECT DISTINCT week_start, asin FROM query_coverage WHERE status = 'wanted'
EXCEPT SELECT week_start, asin FROM tried WHERE status = 'done'
"""
