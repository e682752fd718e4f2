"""Affiliate programme: metric time series, shop GMV by channel, ad campaigns
and their product costs, creators, samples, automations, outreach, video
creatives and shop health, plus the analyses built on them (contribution
margin per product-week, open versus invited collaborations, and sample
recipients linked to their videos).

Inputs are the programme's JSON records (see
:func:`storelens.sources.files.read_pages`) with snake-case field names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.cleaning import ensure_columns, json_text, null_bad_date
from storelens.functions.choose import latest_per_key
from storelens.operators.asof import next_event
from storelens.functions.values import MONEY, monday_of, round_double, safe_ratio

#: Metrics pulled from the programme's time series; the ratios are averaged, never summed.
METRICS = [
    "gmv", "total_gmv", "live_gmv", "orders", "units_sold",
    "creators", "videos_posted", "video_views", "gmv_driving_videos", "new_creators_posting",
    "sample_requests", "samples_approved",
    "creators_reached", "creators_messaged", "tc_invites_sent", "accepted_tc_count", "open_collabs",
    "emails_sent", "dm_responses",
    "gmv_per_video", "gmv_per_sample", "aov", "ctr", "conversion_rate", "reply_rate",
]
RATIO_METRICS = ["gmv_per_video", "gmv_per_sample", "aov", "ctr", "conversion_rate", "reply_rate"]

#: Product-week fields; a product-week with all of them zero or missing had no activity.
ACTIVITY_FIELDS = [
    "gmv", "est_commission", "units_sold", "refund_units", "video_count", "sample_count", "live_count",
    "sc_total_gmv", "sc_orders", "sc_units_sold", "sc_impressions", "sc_clicks", "sc_add_to_cart",
]

#: Shop-health dimension name prefixes (lower case) and their columns.
HEALTH_DIMENSIONS = {
    "product satisfaction": "product_satisfaction",
    "fulfillment": "fulfillment_logistics",
    "customer service": "customer_service",
}

#: Weekly earnings under this are not kept (0 keeps every creator-week).
DEFAULT_MIN_GMV = 0

#: Videos kept per week in the creative report.
DEFAULT_CREATIVE_TOP = None


def _n(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string").try_cast("double")


def _i(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string").try_cast("double"), F.lit(0.0)).cast("bigint")


def _struct_fields(df: DataFrame, array_col: str) -> set:
    """Field names of the structs in an array column (empty when it is absent)."""
    if array_col not in df.columns:
        return set()
    return set(df.schema[array_col].dataType.elementType.fieldNames())


def metrics(pages: DataFrame) -> DataFrame:
    """Metric → points maps become (date, metric, value) rows, with a ratio flag."""
    data = F.col("data")
    if pages.schema["data"].dataType.typeName() == "struct":
        # read without a schema, the metric names became struct fields
        data = F.from_json(F.to_json(data), "map<string, array<struct<date:string, value:string>>>")
    points = pages.select(F.explode(data).alias("metric", "points")).select("metric", F.inline("points"))
    return points.select(
        F.col("date").cast("date").alias("date"), "metric", _n("value").alias("value"),
        F.col("metric").isin(*RATIO_METRICS).alias("is_ratio"),
    )


def shop_gmv(pages: DataFrame) -> DataFrame:
    """Daily GMV by channel, and by affiliate versus seller; missing values stay NULL."""
    rows = ensure_columns(pages.select("currency_code", F.inline("series")),
                          {"gmv": "string", "orders": "string", "items_sold": "string", "customers": "string",
                           "aov": "string"})
    return rows.select(
        F.col("date").cast("date").alias("date"), F.col("currency_code").alias("currency"),
        _n("gmv").alias("gmv"), _n("orders").cast("bigint").alias("orders"),
        _n("items_sold").cast("bigint").alias("items_sold"), _n("customers").cast("bigint").alias("customers"),
        _n("aov").alias("aov"),
        *[_n(F.col(f"channels.{ch}.{f}")).alias(f"{ch}_gmv" if f == "gmv" else f"{ch}_{f}_gmv")
          for ch, fs in [("video", ["gmv", "affiliate", "seller"]), ("live", ["gmv", "affiliate", "seller"]),
                         ("product_card", ["gmv", "shop_tab", "search"])] for f in fs],
        _n("traffic.product_impressions").cast("bigint").alias("product_impressions"),
        _n("traffic.product_clicks").cast("bigint").alias("product_clicks"),
    )


def gmv_max_tables(campaigns: DataFrame, days: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ad campaign state, every campaign-day, and product-day ad cost.

    A product-day is keyed by its product id, else its item group id, and
    needs a date.
    """
    campaigns = ensure_columns(campaigns, {"shopping_ads_type": "string"})
    state = campaigns.select(
        F.col("campaign_id").cast("string").alias("campaign_id"), "campaign_name", "status", "shopping_ads_type",
        "currency", _n("budget").alias("budget"), _n("roas_bid").alias("roas_bid"),
    )
    days = ensure_columns(days, {c: "string" for c in ["impressions", "clicks", "cpc", "cpm", "ctr", "roas", "ad_roi"]})
    camp_days = days.select(
        F.col("campaign_id").cast("string").alias("campaign_id"), F.col("date").cast("date").alias("date"), "currency",
        _i("impressions").alias("impressions"), _i("clicks").alias("clicks"), _i("orders").alias("orders"),
        F.coalesce(_n("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(_n("gross_revenue"), F.lit(0.0)).alias("gross_revenue"),
        *[_n(c).alias(c) for c in ["cpc", "cpm", "ctr", "roas", "ad_roi"]],
    )
    prod = products.select(
        F.coalesce(F.col("product_id").cast("string"), F.col("item_group_id").cast("string")).alias("product_id"),
        F.col("campaign_id").cast("string").alias("campaign_id"), F.col("date").cast("date").alias("date"),
        F.coalesce(_n("cost"), F.lit(0.0)).alias("cost"), F.coalesce(_n("gross_revenue"), F.lit(0.0)).alias("revenue"),
        _i("orders").alias("orders"), "currency",
    ).where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
    return state, camp_days, prod


def creator_product_weeks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Creator-week totals with the raw product count, and creator × product × week."""
    week = F.col("week_start").cast("date")
    rows = ensure_columns(rows, {"total_units_sold": "bigint", "qualifying_video_count": "bigint"})
    totals = rows.select(
        week.alias("week_start"), "creator_handle", _i("total_units_sold").alias("total_units_sold"),
        _i("qualifying_video_count").alias("qualifying_video_count"),
        F.coalesce(F.size("products"), F.lit(0)).alias("product_count"),
        F.coalesce(_n("total_video_gmv"), F.lit(0.0)).alias("total_video_gmv"),
    )
    products = F.transform(F.coalesce("products", F.array()), lambda p: F.struct(
        p["product_id"].cast("string").alias("product_id"), p.getField("product_name").alias("product_name")
        if "product_name" in _struct_fields(rows, "products") else F.lit(None).cast("string").alias("product_name"),
        p["units_sold"].alias("units_sold"),
        p.getField("video_count").alias("video_count") if "video_count" in _struct_fields(rows, "products")
        else F.lit(None).cast("bigint").alias("video_count"),
        p["video_gmv"].alias("video_gmv")))
    per_product = rows.select(week.alias("week_start"), "creator_handle", F.inline(products)).select(
        "week_start", "creator_handle", "product_id", "product_name", _i("units_sold").alias("units_sold"),
        _i("video_count").alias("video_count"), F.coalesce(_n("video_gmv"), F.lit(0.0)).alias("video_gmv"),
    )
    return totals, per_product


def creator_tables(profiles: DataFrame, weeks: DataFrame, min_gmv: float = DEFAULT_MIN_GMV) -> tuple[DataFrame, DataFrame]:
    """Current profile per handle (latest record), and weekly earnings, from ``min_gmv`` up."""
    current = latest_per_key(profiles, ["creator_handle"], ["updated_at", "position"],
                             columns=[c for c in profiles.columns if c not in ("creator_handle",)])
    weekly = weeks.select(
        F.col("week_start").cast("date").alias("week_start"), "creator_handle",
        F.coalesce(_n("gmv"), F.lit(0.0)).alias("gmv"), F.coalesce(_n("est_commission"), F.lit(0.0)).alias("commission"),
        _i("order_count").alias("orders"), _i("units_sold").alias("units_sold"),
    )
    if min_gmv:
        weekly = weekly.where(F.col("gmv") >= min_gmv)
    return current, weekly


def product_weeks(rows: DataFrame) -> DataFrame:
    """Product-week economics, kept when any activity field is non-zero."""
    present = [f for f in ACTIVITY_FIELDS if f in rows.columns]
    active = F.exists(F.array(*[F.coalesce(_n(f), F.lit(0.0)) for f in present]), lambda x: x != 0)
    return rows.where(active).select(
        F.col("week_start").cast("date").alias("week_start"), F.col("product_id").cast("string").alias("product_id"),
        "product_name", *[F.coalesce(_n(f), F.lit(0.0)).alias(f) for f in present],
    )


def sample_tables(requests: DataFrame, by_product: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current sample requests without contact fields, requests per requested
    week, and product-week sample results.

    Request rows carry no creation date, so a request is dated by the week it
    was requested for (``week_start`` from the page it came on).
    """
    current = requests.select(
        "creator_handle", F.col("product_id").cast("string").alias("product_id"), F.col("product_title").alias("product_name"), "status",
        F.col("week_start").cast("date").alias("requested_week"), "updated_at",
    )
    weekly = current.groupBy("requested_week", "status").agg(F.count(F.lit(1)).alias("requests"))
    by_product = ensure_columns(by_product, {"product_name": "string"})
    products = by_product.select(
        F.col("week_start").cast("date").alias("week_start"), F.col("product_id").cast("string").alias("product_id"),
        "product_name", _i("total_requests").alias("total_requests"), _i("approved").alias("approved"),
        _i("videos_from_samples").alias("videos_from_samples"), F.coalesce(_n("sample_gmv"), F.lit(0.0)).alias("sample_gmv"),
    )
    return current, weekly, products


def automation_products(automations: DataFrame, details: DataFrame) -> DataFrame:
    """Products offered by Target Collab automations (type mentions ``Target Collab`` or ``TC``)."""
    tc = automations.where(
        F.col("automation_id").isNotNull()
        & (F.coalesce(F.col("automation_type"), F.lit("")).contains("Target Collab")
           | F.coalesce(F.col("automation_type"), F.lit("")).contains("TC"))
    )
    d = details.select(
        "automation_id", F.col("details.target_collab").alias("tc"),
    ).select("automation_id", "tc.valid_until", "tc.offer_free_samples", "tc.auto_approve_samples",
             F.inline_outer("tc.products"))
    return tc.join(d, "automation_id").where(F.coalesce(F.col("product_id").cast("string"), F.lit("")) != "").select(
        F.col("automation_id").cast("bigint").alias("automation_id"), F.col("product_id").cast("string").alias("product_id"),
        "product_name", _n("commission_rate").alias("commission_rate"),
        _n("shop_ads_commission_rate").alias("shop_ads_commission_rate"), "automation_name", "automation_type",
        F.col("status").alias("automation_status"), "created_at", "completed_at", "valid_until",
        F.coalesce(F.col("offer_free_samples").cast("boolean"), F.lit(False)).alias("offer_free_samples"),
        F.coalesce(F.col("auto_approve_samples").cast("boolean"), F.lit(False)).alias("auto_approve_samples"),
    )


#: Shop-wide outreach counters per week.
OUTREACH_FIELDS = [
    "sample_request", "sample_approved", "accepted_tc_count", "tc_invites", "tc_invites_creator_count", "creators_reached",
    "creators_messaged", "emails_sent", "videos_posted", "videos_converted", "spark_codes", "added_showcase_affiliates",
    "tc_showcase_creator_count", "tc_content_creator_count",
]


def outreach_tables(automations: DataFrame, aggregates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State per automation, and shop-wide weekly outreach, skipping empty weeks.

    The weekly aggregate is the programme's own shop-wide total; it is not the
    sum of the automation rows (idle automations age out of those).
    """
    state = automations.select(
        F.col("automation_id").cast("bigint").alias("automation_id"), "automation_name", "automation_type", "status",
        "created_at", "completed_at", *[_i(f).alias(f) for f in ["sample_request", "accepted_tc_count"]],
    )
    present = [f for f in OUTREACH_FIELDS if f in aggregates.columns]
    rate = ensure_columns(aggregates, {"tc_acceptance_rate": "double"})
    weekly = rate.select(F.col("week_start").cast("date").alias("week_start"), *[_i(f).alias(f) for f in present],
                         _n("tc_acceptance_rate").alias("tc_acceptance_rate"))
    nonempty = F.exists(F.array(*[F.col(f) for f in present]), lambda x: x != 0)
    return state, weekly.where(nonempty)


def video_creative(rows: DataFrame, k: int | None = DEFAULT_CREATIVE_TOP, as_of=None) -> DataFrame:
    """Weekly videos by GMV, the top ``k`` where it is given, with flattened creative attributes.

    Post dates from 1970 or after tomorrow are NULL (the row is kept).
    """
    as_of = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    rows = ensure_columns(rows, {
        "title": "string", "creator_handle": "string", "views": "bigint", "order_count": "bigint",
        "creative": "struct<analyzed:boolean,hook:struct<text:string,classification:string>,"
                    "sell_points:array<string>,product_niche:string,shot_style:array<string>>",
    })
    shaped = rows.where(F.col("video_id").isNotNull()).select(
        F.col("week_start").cast("date").alias("week_start"), F.col("video_id").cast("string").alias("video_id"),
        "title", "creator_handle", null_bad_date(F.col("posted_date"), as_of).alias("posted_date"),
        F.coalesce(_n("video_gmv"), F.lit(0.0)).alias("video_gmv"), _i("views").alias("views"),
        _i("order_count").alias("order_count"),
        F.coalesce(F.col("creative.analyzed").cast("boolean"), F.lit(False)).alias("analyzed"),
        F.col("creative.hook.text").alias("hook_text"),
        F.col("creative.hook.classification").alias("hook_classification"),
        json_text(F.col("creative.sell_points")).alias("sell_points"),
        F.col("creative.product_niche").alias("product_niche"),
        json_text(F.col("creative.shot_style")).alias("shot_style"),
    )
    w = Window.partitionBy("week_start").orderBy(F.col("video_gmv").desc(), F.col("video_id"))
    ranked = shaped.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k else ranked


def shop_health(pages: DataFrame) -> DataFrame:
    """Daily shop score with three named dimensions picked by name prefix.

    Names are compared lower-cased; when several dimensions match one prefix
    the last one wins. The raw dimension list is kept as JSON.
    """
    rows = ensure_columns(pages.select(F.inline("series")), {
        "sps_score": "double", "sps_tier": "string", "peer_percentile": "double",
        "dimensions": "array<struct<name:string,score:double>>",
    })

    def dim(prefix):
        hits = F.filter(F.coalesce(F.col("dimensions"), F.array()),
                        lambda d: F.lower(F.coalesce(d["name"], F.lit(""))).startswith(prefix))
        return _n(F.try_element_at(hits, F.lit(-1))["score"])

    return rows.select(
        F.col("date").cast("date").alias("date"), _n("sps_score").alias("sps_score"), "sps_tier",
        _n("peer_percentile").alias("peer_percentile"),
        *[dim(p).alias(c) for p, c in HEALTH_DIMENSIONS.items()],
        json_text(F.col("dimensions")).alias("dimensions_json"),
    )


# ---------------------------------------------------------------------------
# Analyses


def contribution_margin(product_weeks_df: DataFrame, ad_days: DataFrame, costs: DataFrame | None = None) -> DataFrame:
    """Per product-week: GMV − cost of goods − commission − ad cost − refunds.

    ``product_weeks_df`` has ``week_start``, ``product_id``, ``gmv``,
    ``units_sold``, ``commission`` and ``refunds``; ``ad_days`` has
    ``product_id``, ``date`` and ``cost``; ``costs`` has ``product_id`` and
    ``unit_cost``. Ad days are folded to Monday weeks before the join, so each
    side is one row per product-week. When both inputs carry ``currency`` it
    is part of the key, so amounts in different currencies never meet.
    Without a unit cost the cost of goods
    and the margin are NULL and ``margin_before_cogs`` still shows the rest.
    """
    key = ["week_start", "product_id"]
    if "currency" in product_weeks_df.columns and "currency" in ad_days.columns:
        key.append("currency")
    pw = product_weeks_df.groupBy(*key).agg(
        F.sum(F.coalesce(F.col("gmv"), F.lit(0))).cast(MONEY).alias("gmv"),
        F.sum(F.coalesce(F.col("units_sold"), F.lit(0))).cast("bigint").alias("units_sold"),
        F.sum(F.coalesce(F.col("commission"), F.lit(0))).cast(MONEY).alias("commission"),
        F.sum(F.coalesce(F.col("refunds"), F.lit(0))).cast(MONEY).alias("refunds"),
    )
    ads = ad_days.select(monday_of(F.col("date")).alias("week_start"), *key[1:], "cost") \
        .groupBy(*key).agg(F.sum("cost").cast(MONEY).alias("ad_cost"))
    # unallocated rows carry a NULL product, so the keys are compared null-safely
    ads = ads.select(*[F.col(k).alias(f"_a_{k}") for k in key], "ad_cost")
    on = None
    for k in key:
        part = pw[k].eqNullSafe(ads[f"_a_{k}"])
        on = part if on is None else on & part
    j = pw.join(ads, on, "full").select(
        *[F.coalesce(F.col(k), F.col(f"_a_{k}")).alias(k) for k in key],
        *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in
          [("gmv", MONEY), ("units_sold", "bigint"), ("commission", MONEY), ("refunds", MONEY), ("ad_cost", MONEY)]],
    )
    return margin_columns(j, key, costs)


def margin_columns(weeks: DataFrame, key: list[str], costs: DataFrame | None = None) -> DataFrame:
    """Margin columns over product-weeks that already carry GMV, units, commission, ad cost and refunds."""
    j = weeks
    if costs is not None:
        unit = costs.groupBy("product_id").agg(F.max("unit_cost").cast(MONEY).alias("unit_cost"))
        j = j.join(unit, "product_id", "left")
    else:
        j = j.withColumn("unit_cost", F.lit(None).cast(MONEY))
    before = (F.col("gmv") - F.col("commission") - F.col("ad_cost") - F.col("refunds")).cast(MONEY)
    cogs = (F.col("unit_cost") * F.col("units_sold")).cast(MONEY)
    return j.select(
        *key, "gmv", "units_sold", cogs.alias("cost_of_goods"), "commission", "ad_cost", "refunds",
        before.alias("margin_before_cogs"), (before - cogs).cast(MONEY).alias("contribution_margin"),
        round_double(F.when(F.col("gmv") != 0, ((before - cogs) / F.col("gmv")).cast("double")), 4).alias("margin_rate"),
    )


def collab_split(outreach_weekly: DataFrame, grain: str = "week") -> DataFrame:
    """Open-collaboration requests and the acceptance rate of invited creators.

    Accepted Target Collab invites are sample requests too, so open requests
    are ``sample_request − accepted_tc_count``. The acceptance rate divides by
    creators invited, never by invitation batches. Days can disagree, so the
    counters are summed to weeks (or months) first.
    """
    period = monday_of(F.col("week_start")) if grain == "week" else F.trunc(F.col("week_start"), "month")
    sums = outreach_weekly.groupBy(period.alias("period_start")).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
          for c in ["sample_request", "accepted_tc_count", "tc_invites", "tc_invites_creator_count"]]
    )
    return sums.select(
        "period_start", "sample_request", "accepted_tc_count",
        (F.col("sample_request") - F.col("accepted_tc_count")).alias("open_collab_requests"),
        "tc_invites", "tc_invites_creator_count",
        round_double(safe_ratio("accepted_tc_count", "tc_invites_creator_count", None), 4).alias("acceptance_rate"),
    )


def sample_to_video(sample_orders: DataFrame, creators_map: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Sample order recipients linked to the next video that they posted.

    ``sample_orders`` has ``order_id``, ``order_date``, ``creator_handle`` and
    ``user_id``; ``creators_map`` has ``handle`` and ``creator_id`` (one row per
    handle is taken, so conflicting rows cannot multiply orders);
    ``videos_df`` has ``video_id``, ``username``, ``gmv`` and
    ``video_post_time``. The recipient's handle is the order's own handle,
    else the handle mapped from its user id. Videos posted before the day of
    the order never count.
    """
    handles = latest_per_key(
        creators_map.where(F.col("creator_id").isNotNull()).select("creator_id", "handle"),
        ["creator_id"], ["handle"], columns=["handle"],
    ).select(F.col("creator_id").alias("user_id"), F.col("handle").alias("_mapped"))
    linked = sample_orders.join(handles, "user_id", "left").select(
        "order_id", "order_date", "user_id",
        F.lower(F.regexp_replace(F.coalesce(F.nullif(F.trim("creator_handle"), F.lit("")), F.col("_mapped")), "^@", ""))
        .alias("creator_handle"),
    )
    posts = videos_df.select(
        F.lower(F.regexp_replace(F.trim("username"), "^@", "")).alias("creator_handle"),
        F.col("video_post_time").cast("timestamp").alias("posted_at"), "video_id",
        round_double(F.coalesce(F.col("gmv").cast("double"), F.lit(0.0)), 2).alias("video_gmv"),
    )
    found = next_event(linked, posts, "creator_handle", "order_date", "posted_at", ["video_id", "video_gmv"])
    return found.select(
        "order_id", "order_date", "user_id", "creator_handle", "video_id", "posted_at",
        F.date_diff(F.to_date("posted_at"), "order_date").alias("days_to_video"), "video_gmv",
        F.col("video_id").isNotNull().alias("posted_video"),
    )


def load_sample_requests(stored: DataFrame | None, current: DataFrame, seen_at, synced_at=None) -> DataFrame:
    """Merge current sample requests by creator and product, keeping when each was first seen.

    Request rows carry no creation date, so ``first_seen_at`` (the pull time of
    the first pull that returned the request) is the only age a request has,
    and later pulls must not move it.
    """
    from storelens.operators.maintenance import upsert_keep

    batch = current.withColumn("first_seen_at", F.lit(seen_at).cast("timestamp"))
    return upsert_keep(stored, batch, ["creator_handle", "product_id"], keep=["first_seen_at"], synced_at=synced_at)
