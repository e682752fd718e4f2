"""Short-video shop analytics: daily performance by content type, videos,
live broadcasts, top sellers, live product days, the creator map, and the
check of live broadcast sales against live product sales.

Inputs are the vendor's JSON records (as read by
:func:`storelens.sources.files.read_pages`), with snake-case field names and
money as ``struct<amount, currency>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.cleaning import ensure_columns, percent_text
from storelens.functions.choose import latest_per_key
from storelens.functions.values import round_double

#: Content types the shop reports sales for, besides the day total.
CONTENT_TYPES = ["LIVE", "VIDEO", "PRODUCT_CARD"]

#: Account type of the shop's own live broadcasts.
OWN_ACCOUNT_TYPE = "OFFICIAL_ACCOUNTS"

#: Longest pause within a broadcast.
LIVE_GAP_MINUTES = 30
#: Last second of the year 9999.
LAST_SECOND = 253_402_300_799

#: Product live sales over session sales outside this band need a look.
RECONCILE_LOW, RECONCILE_HIGH = 0.70, 1.20

#: Products kept per day when listing top sellers.
DEFAULT_TOP_SELLERS = None

#: Breakdown arrays of a performance interval, by output column.
BREAKDOWNS = {
    "gmv": "gmv_breakdowns", "buyers": "buyer_breakdowns", "product_impressions": "product_impression_breakdowns",
    "product_page_views": "product_page_view_breakdowns", "avg_product_page_visitors": "avg_product_page_visitor_breakdowns",
}


def _amount(c: Column) -> Column:
    return c.getField("amount").cast("string").try_cast("double")


def _slice(arr: Column, content_type: str, field: str = "amount") -> Column:
    """The value of one content type in a breakdown array; NULL when absent."""
    return F.get(F.filter(arr, lambda b: b["type"] == content_type), 0)[field].cast("string").try_cast("double")


def shop_performance(intervals: DataFrame) -> DataFrame:
    """Four rows per day: LIVE, VIDEO and PRODUCT_CARD from the breakdowns, and TOTAL.

    Only TOTAL carries orders, units and refunds; a type missing from a
    breakdown is NULL.
    """
    present = set(intervals.columns)

    def arr(name):
        return F.col(name) if name in present else F.lit(None).cast("array<struct<type:string,amount:string>>")

    per_type = [
        F.struct(
            F.lit(t).alias("content_type"),
            *[_slice(arr(src), t).alias(col) for col, src in BREAKDOWNS.items()],
            *[F.lit(None).cast(k).alias(n) for n, k in
              [("orders", "bigint"), ("sku_orders", "bigint"), ("units_sold", "bigint"),
               ("avg_order_value", "double"), ("refunds", "double"), ("cancellations_and_returns", "bigint")]],
        )
        for t in CONTENT_TYPES
    ]
    def opt(name, kind):
        return F.col(name).cast(kind) if name in present else F.lit(None).cast(kind)

    def money(name):
        return _amount(F.col(name)) if name in present else F.lit(None).cast("double")

    total = F.struct(
        F.lit("TOTAL").alias("content_type"), money("gmv").alias("gmv"),
        *[opt(c, "double").alias(c) for c in list(BREAKDOWNS)[1:]],
        *[opt(c, "bigint").alias(c) for c in ["orders", "sku_orders", "units_sold"]],
        money("avg_order_value").alias("avg_order_value"), money("refunds").alias("refunds"),
        opt("cancellations_and_returns", "bigint").alias("cancellations_and_returns"),
    )
    rows = intervals.select(
        F.col("start_date").cast("date").alias("date"), F.col("gmv.currency").alias("currency"),
        F.inline(F.array(*per_type, total)),
    )
    return rows.select(
        "date", "content_type", "gmv", *[F.col(c).cast("bigint").alias(c) for c in list(BREAKDOWNS)[1:]],
        "orders", "sku_orders", "units_sold", "avg_order_value", "refunds", "cancellations_and_returns", "currency",
    )


def sales_source_mix(performance: DataFrame) -> DataFrame:
    """GMV and percent share of LIVE, VIDEO and PRODUCT_CARD over the whole input.

    TOTAL is excluded; a type with no sales shows 0. The three sums come from
    one aggregate, so there is no join.
    """
    sums = performance.where(F.col("content_type").isin(*CONTENT_TYPES)).agg(
        *[F.coalesce(F.sum(F.when(F.col("content_type") == t, F.col("gmv"))), F.lit(0.0)).alias(t)
          for t in CONTENT_TYPES]
    )
    total = sum((F.col(t) for t in CONTENT_TYPES), F.lit(0.0))
    mix = F.array(*[
        F.struct(F.lit(t).alias("content_type"), F.col(t).alias("gmv"),
                 round_double(F.when(total > 0, F.col(t) / total * 100).otherwise(F.lit(0.0)), 1).alias("share_pct"))
        for t in CONTENT_TYPES
    ])
    return sums.select(F.inline(mix))


def videos(rows: DataFrame, window_start, window_end, positive_only: bool = False) -> DataFrame:
    """Video × account type × window with the first tagged product and the product count."""
    rows = ensure_columns(rows, {
        "account_type": "string", "title": "string", "username": "string", "sku_orders": "bigint",
        "units_sold": "bigint", "views": "bigint", "click_through_rate": "double", "video_post_time": "string",
        "products": "array<struct<id:string,name:string>>", "gmv": "struct<amount:string,currency:string>",
    })
    gmv = F.coalesce(_amount(F.col("gmv")), F.lit(0.0))
    first = F.get(F.col("products"), 0)
    out = rows.select(
        F.col("id").alias("video_id"), "account_type", "title", "username", gmv.alias("gmv"),
        F.col("gmv.currency").alias("currency"),
        *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in ["sku_orders", "units_sold", "views"]],
        F.coalesce(F.col("click_through_rate").cast("double"), F.lit(0.0)).alias("click_through_rate"),
        "video_post_time", first["id"].alias("product_id"), first["name"].alias("product_name"),
        F.coalesce(F.size("products"), F.lit(0)).alias("product_count"),
        F.lit(window_start).cast("date").alias("window_start"), F.lit(window_end).cast("date").alias("window_end"),
    )
    return out.where(F.col("gmv") > 0) if positive_only else out


def lives(rows: DataFrame, window_start, window_end) -> DataFrame:
    """Live broadcast engagement and sales; percent texts and money objects unpacked."""
    interaction = set(rows.schema["interaction_performance"].dataType.fieldNames())
    sales = set(rows.schema["sales_performance"].dataType.fieldNames())

    def n(path, kind="bigint"):
        block, field = path.split(".")
        if field not in (interaction if block == "interaction_performance" else sales):
            return F.lit(0).cast(kind)
        return F.coalesce(F.col(path).cast("string").try_cast("double"), F.lit(0.0)).cast(kind)

    def money(field):
        if field not in sales:
            return F.lit(0.0)
        return F.coalesce(_amount(F.col(f"sales_performance.{field}")), F.lit(0.0))

    return rows.select(
        F.col("id").alias("live_id"), "account_type", "title", "username",
        F.col("start_time").cast("bigint").alias("start_time"), F.col("end_time").cast("bigint").alias("end_time"),
        n("interaction_performance.views").alias("views"), n("interaction_performance.viewers").alias("viewers"),
        n("interaction_performance.avg_viewing_duration", "double").alias("avg_viewing_duration"),
        n("interaction_performance.product_impressions").alias("product_impressions"),
        n("interaction_performance.product_clicks").alias("product_clicks"),
        percent_text(F.col("interaction_performance.click_through_rate")).alias("click_through_rate"),
        *[n(f"interaction_performance.{c}").alias(c) for c in ["likes", "comments", "shares", "new_followers"]],
        money("gmv").alias("gmv"), F.col("sales_performance.gmv.currency").alias("currency"),
        money("24h_live_gmv").alias("live_gmv_24h"),
        *[n(f"sales_performance.{c}").alias(c) for c in ["items_sold", "sku_orders", "created_sku_orders", "customers",
                                                        "different_products_sold"]],
        money("avg_price").alias("avg_price"),
        percent_text(F.col("sales_performance.click_to_order_rate")).alias("click_to_order_rate"),
        F.lit(window_start).cast("date").alias("window_start"), F.lit(window_end).cast("date").alias("window_end"),
        F.col("synced_at").cast("timestamp").alias("synced_at") if "synced_at" in rows.columns
        else F.current_timestamp().alias("synced_at"),
    )


def top_sellers_per_day(rows: DataFrame, k: int | None = DEFAULT_TOP_SELLERS) -> DataFrame:
    """Per day, products with positive GMV, highest first; the first ``k`` where it is given.

    The ``row_number() <= k`` filter is planned as a window group limit: each
    task keeps its own top ``k`` per day before the shuffle, so a busy day is
    never sorted whole in one task.
    """
    is_money = rows.schema["gmv"].dataType.typeName() == "struct"
    gmv = _amount(F.col("gmv")) if is_money else F.col("gmv").cast("string").try_cast("double")
    shaped = rows.select(F.col("date").cast("date").alias("date"), "product_id", gmv.alias("gmv")) \
        .where(F.col("gmv") > 0)
    w = Window.partitionBy("date").orderBy(F.col("gmv").desc(), F.col("product_id"))
    ranked = shaped.withColumn("seller_rank", F.row_number().over(w))
    return ranked.where(F.col("seller_rank") <= k) if k else ranked


def live_products(details: DataFrame, sellers: DataFrame) -> DataFrame:
    """LIVE slice of the first interval per product-day, for the day's top sellers.

    Product-days with no live impressions, clicks, units or GMV are dropped.
    """
    iv_col = F.get(F.col("intervals"), 0)
    have = set(details.schema["intervals"].dataType.elementType.fieldNames())
    empty = F.lit(None).cast("array<struct<type:string,amount:string,currency:string>>")

    class _Interval:
        def __getitem__(self, name):
            return iv_col[name] if name in have else empty

    iv = _Interval()
    d = details.join(sellers.select("date", "product_id"), ["date", "product_id"], "left_semi").select(
        "product_id", F.col("date").cast("date").alias("date"),
        F.coalesce(_slice(iv["impression_breakdowns"], "LIVE"), F.lit(0.0)).cast("bigint").alias("live_impressions"),
        F.coalesce(_slice(iv["page_view_breakdowns"], "LIVE"), F.lit(0.0)).cast("bigint").alias("live_clicks"),
        F.coalesce(_slice(iv["unit_sold_breakdowns"], "LIVE"), F.lit(0.0)).cast("bigint").alias("live_units"),
        F.coalesce(_slice(iv["gmv_breakdowns"], "LIVE"), F.lit(0.0)).alias("_gmv"),
        F.get(F.filter(iv["gmv_breakdowns"], lambda b: b["type"] == "LIVE"), 0)["currency"].alias("currency"),
        F.coalesce(_slice(iv["avg_page_visitor_breakdowns"], "LIVE"), F.lit(0.0)).cast("bigint")
        .alias("live_avg_visitors"),
    )
    active = (F.col("live_impressions") != 0) | (F.col("live_clicks") != 0) | (F.col("live_units") != 0) | \
        (F.col("_gmv") != 0)
    return d.where(active).select(
        "product_id", "date", "live_impressions", "live_clicks", "live_units",
        round_double(F.col("_gmv"), 2).alias("live_gmv"), "currency", "live_avg_visitors",
    )


def live_sessions(sales: DataFrame, gap_minutes: int = LIVE_GAP_MINUTES, tz: str = "UTC") -> DataFrame:
    """Broadcasts from the sales made during them: sales of one account with no longer pause than ``gap_minutes``.

    ``sales`` has ``account_type``, ``sold_at`` and ``amount``. A broadcast also
    ends at shop-local midnight, as product sales are reported per day. Sales
    are first summed per minute, so an account with most of them fills no task:
    what is left to order per account and day is at most one row per minute.
    """
    minutes = sales.where(F.col("sold_at").isNotNull()).groupBy(
        "account_type", F.to_date(F.from_utc_timestamp("sold_at", tz)).alias("day"), F.date_trunc("minute", "sold_at").alias("minute"),
    ).agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last"), F.sum("amount").alias("gmv"), F.count(F.lit(1)).alias("sales"))
    open_for = F.make_interval(secs=F.unix_micros("last") / 1e6 - F.unix_micros("first") / 1e6 + 60 * gap_minutes)
    found = minutes.groupBy("account_type", "day", F.session_window("first", open_for)).agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.sum("gmv").alias("gmv"), F.sum("sales").alias("sales"))
    return found.select(
        F.concat_ws("-", "account_type", F.unix_micros("start")).alias("live_id"), "account_type",
        F.unix_seconds("start").alias("start_time"), F.unix_seconds("end").alias("end_time"), "gmv", "sales")


def _local_day(start_time: Column, tz: str) -> Column:
    """Shop-local day of a time in epoch seconds; NULL when it cannot be read."""
    seconds = start_time.cast("string").try_cast("double")
    readable = F.when(seconds.between(0, LAST_SECOND), F.floor(seconds))
    return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(readable), tz))


def own_live_days(live_rows: DataFrame, start, end, tz: str = "UTC",
                  own_account_type: str = OWN_ACCOUNT_TYPE) -> DataFrame:
    """Distinct shop-local days in ``[start, end)`` with an own-account broadcast.

    Broadcasts with a missing or unreadable start time are skipped.
    """
    local = _local_day(F.col("start_time"), tz)
    return live_rows.where(F.col("account_type") == own_account_type).select(local.alias("date")).where(
        F.col("date").isNotNull() & (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    ).distinct()


def reconcile_live(live_rows: DataFrame, products: DataFrame, start, end, tz: str = "UTC",
                   own_account_type: str = OWN_ACCOUNT_TYPE) -> DataFrame:
    """Own live broadcast GMV per shop-local day against live product GMV.

    The latest sync of each own broadcast counts once; one with a missing or
    unreadable start time is skipped. Days in ``[start, end)``
    with session GMV above 0 get a ratio and a flag when it falls outside
    0.70-1.20; product GMV missing for a day is 0.
    """
    own = latest_per_key(
        live_rows.where((F.col("account_type") == own_account_type) & F.col("start_time").isNotNull()),
        ["live_id"], ["synced_at"], columns=["gmv", "start_time"],
    )
    local = _local_day(F.col("start_time"), tz)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    sessions = own.select(local.alias("date"), F.coalesce(F.col("gmv").cast("double"), F.lit(0.0)).alias("gmv")) \
        .where(F.col("date").isNotNull() & (F.col("date") >= lo) & (F.col("date") < hi)) \
        .groupBy("date").agg(F.sum("gmv").alias("session_gmv"))
    prod = products.where((F.col("date") >= lo) & (F.col("date") < hi)).groupBy("date").agg(
        F.sum("live_gmv").alias("product_gmv"))
    j = sessions.join(prod, "date", "left").where(F.col("session_gmv") > 0)
    ratio = F.coalesce(F.col("product_gmv"), F.lit(0.0)) / F.col("session_gmv")
    return j.select(
        "date", round_double(F.coalesce(F.col("product_gmv"), F.lit(0.0)), 2).alias("product_gmv"),
        round_double(F.col("session_gmv"), 2).alias("session_gmv"), round_double(ratio, 4).alias("ratio"),
        ((ratio < RECONCILE_LOW) | (ratio > RECONCILE_HIGH)).alias("needs_check"),
    )


#: Column spellings of creator rosters, by field (compared lower-cased and trimmed).
ROSTER_ALIASES = {
    "handle": ["creator username", "username", "handle", "creator handle", "tiktok handle"],
    "display_name": ["creator name", "creator nickname", "nickname", "display name", "name"],
    "creator_id": ["creator id", "user id", "creator_id", "uid", "user_id"],
    "followers": ["followers", "follower count", "fans", "follower"],
    "engagement_rate": ["engagement rate", "engagement", "engagement %", "avg engagement"],
    "gmv": ["gmv", "revenue", "sales", "total gmv"],
    "units": ["units", "units sold", "items sold", "orders"],
    "videos": ["videos", "video count", "posts", "content", "video posts"],
    "category": ["category", "niche", "content category"],
    "region": ["region", "country", "market"],
}
#: Roster fields read as numbers (``$``, commas and ``%`` stripped).
ROSTER_NUMERIC = ["followers", "engagement_rate", "gmv", "units", "videos"]


def read_creator_roster(spark, path: str, glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Creator rosters (CSV with a preamble) as typed rows, and the files without a header.

    See :func:`storelens.sources.files.read_roster`; numeric fields use the
    roster number rule, so ``$1,200.00`` is 1200 and junk is NULL.
    """
    from storelens.functions.cleaning import clean_number
    from storelens.sources.files import read_roster

    rows, problems = read_roster(spark, path, ROSTER_ALIASES, glob=glob)
    typed = rows.select(
        "source_file", "line_no", *[c for c in ROSTER_ALIASES if c not in ROSTER_NUMERIC],
        *[clean_number(c, "roster").alias(c) for c in ROSTER_NUMERIC],
    )
    return typed, problems


def creators(applications: DataFrame | None, roster: DataFrame | None) -> DataFrame:
    """Creator handle ↔ name ↔ id map, one row per handle and source; the last record wins.

    ``applications`` are sample applications from the shop (``creator`` struct
    with ``username``, ``nickname``, ``user_id``, ``follower_count``, ``gmv``)
    in record order ``position``; ``roster`` is
    :func:`storelens.sources.files.read_roster` output with ``handle``,
    ``display_name``, ``creator_id`` and the file and line it came from.
    """
    parts = []
    if applications is not None:
        api = applications.where(F.coalesce(F.col("creator.username"), F.lit("")) != "").select(
            F.col("creator.username").alias("handle"), F.col("creator.nickname").alias("display_name"),
            F.col("creator.user_id").cast("string").alias("creator_id"),
            F.col("creator.follower_count").cast("string").try_cast("bigint").alias("followers"),
            _amount(F.col("creator.gmv")).alias("gmv"), F.lit("api").alias("source"),
            F.struct(F.lit("").alias("f"), F.col("position").cast("bigint").alias("n")).alias("_seq"),
        )
        parts.append(api)
    if roster is not None:
        files = roster.where(F.coalesce(F.col("handle"), F.lit("")) != "").select(
            "handle", "display_name", F.col("creator_id").cast("string").alias("creator_id"),
            (F.col("followers") if "followers" in roster.columns else F.lit(None)).cast("string").try_cast("double")
            .cast("bigint").alias("followers"),
            F.lit(None).cast("double").alias("gmv"), F.lit("file").alias("source"),
            F.struct(F.col("source_file").alias("f"), F.col("line_no").cast("bigint").alias("n")).alias("_seq"),
        )
        parts.append(files)
    if not parts:
        raise ValueError("creators needs applications, a roster, or both")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(rows, ["handle", "source"], ["_seq"], columns=["display_name", "creator_id", "followers", "gmv"])



def load_creators(stored: DataFrame | None, batch: DataFrame, source: str, complete: bool, synced_at=None) -> DataFrame:
    """Merge one source's creator rows into the creator map.

    A complete pull replaces that source's rows, a partial pull merges by
    handle, an empty pull changes nothing; other sources stay as they are.
    """
    from storelens.operators.maintenance import replace_or_merge

    return replace_or_merge(stored, batch.drop("source"), "source", source, complete, ["source", "handle"],
                            synced_at=synced_at)
