"""Read-only SQL access to the tables: catalog listing, guarded ad-hoc queries,
column restrictions and de-duplicated views.

These are guard rails for analysts querying through Spark SQL, not a security
boundary: anyone who can run SQL can still read files by path.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.sources.landed import LANDED_TABLES, landed_path, read_landed

#: Ad-hoc queries return at most this many rows, with a flag when cut.
DEFAULT_MAX_ROWS = 1000
#: Ad-hoc queries are cancelled after this many seconds.
DEFAULT_TIMEOUT_S = 45

_READ_ONLY_START = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)


class QueryRejected(ValueError):
    """The text is not a single read-only query."""


def register_landed(spark: SparkSession, landing: str, tables: Iterable[str] = LANDED_TABLES) -> list[str]:
    """Register every landed table as a temporary view under its own name."""
    names = []
    for table in tables:
        read_landed(spark, landing, table).createOrReplaceTempView(table)
        names.append(table)
    return names


def list_tables(spark: SparkSession, pattern: str | None = None, columns: bool = True) -> DataFrame:
    """Tables and views with their columns; ``pattern`` ignores case, ``%`` and ``_`` are wildcards.

    Without ``%`` the pattern matches anywhere in the name.
    """
    rows = []
    for t in spark.catalog.listTables():
        cols = [(c.name, c.dataType) for c in spark.catalog.listColumns(t.name)] if columns else []
        rows.append((t.name, t.tableType, [f"{n} {d}" for n, d in cols]))
    df = spark.createDataFrame(rows, "name string, table_type string, columns array<string>")
    if pattern:
        like = pattern if "%" in pattern else f"%{pattern}%"
        df = df.where(F.col("name").ilike(like))
    return df.orderBy("name")


def check_read_only(spark: SparkSession, query: str) -> str:
    """Accept a single ``SELECT`` or ``WITH`` query; anything else is rejected.

    The text is analysed wrapped as a subquery, which also rejects statements
    such as ``WITH … INSERT`` that pass a prefix check.
    """
    text = query.strip().rstrip(";")
    if ";" in text or not _READ_ONLY_START.match(text):
        raise QueryRejected("only a single SELECT or WITH query is allowed")
    try:
        spark.sql(f"SELECT * FROM ({text}) AS q").schema
    except Exception as err:
        raise QueryRejected(str(err).splitlines()[0]) from err
    return text


def run_sql(
    spark: SparkSession, query: str, max_rows: int = DEFAULT_MAX_ROWS, timeout_s: float = DEFAULT_TIMEOUT_S
) -> tuple[list, list[str], bool]:
    """Run a read-only query with a row cap and a time limit.

    Returns ``(rows, column names, truncated)``. One row beyond the cap is
    fetched to tell a cut result from one that is exactly at the cap; the cap
    is pushed into the plan, so only ``max_rows + 1`` rows reach the driver.
    The job is cancelled when the time limit passes.
    """
    text = check_read_only(spark, query)
    df = spark.sql(f"SELECT * FROM ({text}) AS q").limit(max_rows + 1)
    group = f"adhoc-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    sc.setJobGroup(group, "ad-hoc query", interruptOnCancel=True)
    timer = threading.Timer(timeout_s, sc.cancelJobGroup, args=(group,))
    timer.start()
    try:
        rows = df.collect()
    finally:
        timer.cancel()
        sc.setJobGroup(None, None)
    return rows[:max_rows], df.columns, len(rows) > max_rows


def restricted_session(
    spark: SparkSession, tables: Mapping[str, str], denied: Iterable[tuple[str, str]]
) -> SparkSession:
    """A session whose views (table name → Parquet path) omit the denied (table, column) pairs.

    The columns do not exist in the views, so no alias, CTE or subquery can
    read them, while the other columns aggregate as usual. The views live in
    a new session, so the caller's session keeps its own views.
    """
    denied_by_table: dict[str, set[str]] = {}
    for table, column in denied:
        denied_by_table.setdefault(table.lower(), set()).add(column.lower())
    session = spark.newSession()
    # without this, SQL could read a table's files by their path, denied columns included
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, path in tables.items():
        df = session.read.parquet(path)
        hidden = denied_by_table.get(name.lower(), set())
        df.select(*[c for c in df.columns if c.lower() not in hidden]).createOrReplaceTempView(name)
    return session


def dedup_view(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Register one row per key (greatest ``order``) as a view: a safe join target."""
    out = latest_per_key(df, list(key), list(order))
    out.createOrReplaceTempView(name)
    return out


#: Personal or contact fields hidden from ad-hoc queries by default.
DEFAULT_DENIED = (
    ("storefront_orders", "customer_gid"),
    ("marketplace_orders", "buyer_nickname"),
    ("marketplace_orders", "user_id"),
    ("customer_export_lines", "line"),
)

#: The report run through the restricted session by the job below.
RESTRICTED_ORDER_REPORT_SQL = """
SELECT o.platform, o.status, o.currency, count(*) AS records, count(DISTINCT o.order_id) AS orders
FROM marketplace_orders AS o
GROUP BY o.platform, o.status, o.currency
"""


def restricted_column_access_job(spark: SparkSession, landing: str) -> DataFrame:
    """Order counts per platform, status and currency, run in a session that hides buyer fields.

    The query reads the landed tables through views without the denied
    columns; it returns a plan over the whole table, not a collected result.
    """
    tables = {t: landed_path(landing, t) for t in LANDED_TABLES}
    session = restricted_session(spark, tables, DEFAULT_DENIED)
    text = check_read_only(session, RESTRICTED_ORDER_REPORT_SQL)
    return session.sql(text)
