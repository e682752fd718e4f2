"""Campaign-day ad facts from four ad platforms, and the reports over them.

``ad_report_rows`` holds one campaign-day record per report pull, for Google,
Meta, Amazon and TikTok ads in one shape. Each platform reports different
fields; :func:`shape_ad_rows` maps them onto the shared ``ad_metrics`` fact,
and :func:`ad_metrics` keeps, per platform, account, campaign and day, the
record of the latest pull. All reports read that fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.functions.values import (
    MONEY,
    double_to_money,
    iso_date,
    micros_to_money,
    monday_of,
    money_or_zero,
    null_ratio,
    round_money,
    to_money,
    zero_as_null,
)
from storelens.sources.landed import read_landed

AD_KEY = ["platform", "account_id", "campaign_id", "date"]

#: Output columns of the campaign-day fact, in order.
AD_METRICS_COLUMNS = [
    "platform", "account_id", "campaign_id", "campaign_name", "date", "campaign_type", "currency",
    "impressions", "clicks", "spend", "conversions", "revenue", "all_conversions", "add_to_carts",
    "checkouts", "search_impression_share", "search_budget_lost_impression_share",
    "search_rank_lost_impression_share",
]

#: Meta reports each event under three overlapping action types: the
#: cross-surface total, the plain event and the pixel event. The first one
#: present is the value; they are never added.
META_PURCHASE_TYPES = ("omni_purchase", "purchase", "offsite_conversion.fb_pixel_purchase")
META_CART_TYPES = ("omni_add_to_cart", "add_to_cart", "offsite_conversion.fb_pixel_add_to_cart")
META_CHECKOUT_TYPES = (
    "omni_initiated_checkout", "initiate_checkout", "offsite_conversion.fb_pixel_initiate_checkout",
)

#: Amazon Sponsored Products reports purchases and sales over a 14-day window
#: in their own fields; the other ad products use the plain fields.
AMAZON_14D_PRODUCT = "sponsoredProducts"

#: Currency assumed when TikTok sends none.
TIKTOK_DEFAULT_CURRENCY = "USD"

#: The reporting half year of the landed data, used as the default range.
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-06-30"


def _type_is(action_type: str):
    return lambda a: a["action_type"] == F.lit(action_type)


def first_present_action(actions: Column | str, types: tuple[str, ...]) -> Column:
    """Value of the first action type present; a repeated type keeps its last value.

    None present gives ``'0'``. Pure array functions: no explode, no shuffle.
    """
    arr = F.coalesce(F.col(actions) if isinstance(actions, str) else actions, F.array())
    result = F.lit("0")
    for t in reversed(types):
        hits = F.filter(arr, _type_is(t))
        result = F.when(F.size(hits) > 0, F.try_element_at(hits, F.lit(-1))["value"]).otherwise(result)
    return result


def shape_ad_rows(rows: DataFrame) -> DataFrame:
    """Map each platform's report fields onto the shared campaign-day shape.

    Keeps ``pulled_at`` and ``record_id`` so a later step can pick the latest
    pull. Counts and measures a platform reports read NULL as 0; fields a
    platform lacks stay NULL. Text is kept as given.
    """
    p = F.col("platform")
    is_google, is_meta = p == "google", p == "meta"
    is_amazon, is_tiktok = p == "amazon", p == "tiktok"
    sp14 = F.col("campaign_type") == AMAZON_14D_PRODUCT

    spend = F.when(is_google, F.coalesce(micros_to_money("cost_micros"), F.lit(0).cast(MONEY))).otherwise(
        money_or_zero("spend")
    )
    conversions = (
        F.when(is_google, double_to_money("conversions"))
        .when(is_meta, to_money(first_present_action("actions", META_PURCHASE_TYPES)))
        .when(is_amazon & sp14, double_to_money("purchases_14d"))
        .when(is_amazon, double_to_money("purchases"))
        .when(is_tiktok, double_to_money("orders"))
    )
    revenue = (
        F.when(is_google, double_to_money("conversions_value"))
        .when(is_meta, to_money(first_present_action("action_values", META_PURCHASE_TYPES)))
        .when(is_amazon & sp14, double_to_money("sales_14d"))
        .when(is_amazon, double_to_money("sales"))
        .when(is_tiktok, to_money("gross_revenue"))
    )
    zero = F.lit(0).cast(MONEY)
    currency = (
        F.when(is_google, F.lit(None).cast("string"))
        .when(is_tiktok, F.coalesce(F.col("currency"), F.lit(TIKTOK_DEFAULT_CURRENCY)))
        .otherwise(F.col("currency"))
    )
    return rows.select(
        "platform",
        "account_id",
        "campaign_id",
        "campaign_name",
        iso_date("report_date").alias("date"),
        "campaign_type",
        currency.alias("currency"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        spend.alias("spend"),
        F.coalesce(conversions, zero).alias("conversions"),
        F.coalesce(revenue, zero).alias("revenue"),
        F.when(is_google, F.coalesce(double_to_money("all_conversions"), zero)).alias("all_conversions"),
        F.when(is_meta, F.coalesce(to_money(first_present_action("actions", META_CART_TYPES)), zero)).alias(
            "add_to_carts"
        ),
        F.when(is_meta, F.coalesce(to_money(first_present_action("actions", META_CHECKOUT_TYPES)), zero)).alias(
            "checkouts"
        ),
        F.when(is_google, zero_as_null("search_impression_share")).alias("search_impression_share"),
        F.when(is_google, zero_as_null("search_budget_lost_impression_share")).alias(
            "search_budget_lost_impression_share"
        ),
        F.when(is_google, zero_as_null("search_rank_lost_impression_share")).alias(
            "search_rank_lost_impression_share"
        ),
        "pulled_at",
        "record_id",
    )


def drop_idle_tiktok(shaped: DataFrame) -> DataFrame:
    """TikTok mirrors only campaign-days that spent or earned something."""
    idle = (F.col("platform") == "tiktok") & (F.col("spend") == 0) & (F.col("revenue") == 0)
    return shaped.where(~idle)


def report_dates_between(rows: DataFrame, start, end) -> DataFrame:
    """Keep report rows dated in ``[start, end]``, as a filter the Parquet scan can use.

    ``report_date`` is ISO text, which sorts like the date it holds, so a text
    range on the raw column selects the same rows as the parsed date would
    while letting row-group statistics skip data.
    """
    if start is not None:
        rows = rows.where(F.col("report_date") >= F.lit(str(start)))
    if end is not None:
        next_day = (dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)).isoformat()
        rows = rows.where(F.col("report_date") < F.lit(next_day))
    return rows


def ad_metrics(rows: DataFrame, start=None, end=None, columns: list[str] | None = None,
               platform: str | None = None) -> DataFrame:
    """The campaign-day fact: latest pull per platform, account, campaign and day.

    Ties on pull time go to the higher landing id. One partial aggregate picks
    the winner, so a restated key never needs a full sort. With ``start`` and
    ``end`` only those days are built; since the day is part of the key this
    equals filtering the full fact, but the filter reaches the scan. The same
    holds for ``platform``. ``columns`` limits the fact to the key and those
    measures, so a report reads and shuffles only the fields it uses.
    """
    rows = report_dates_between(rows, start, end)
    if platform is not None:
        rows = rows.where(F.col("platform") == platform)
    shaped = drop_idle_tiktok(shape_ad_rows(rows))
    if start is not None or end is not None:
        shaped = _in_range(shaped, start or "0001-01-01", end or "9999-12-31")
    payload = None if columns is None else [c for c in columns if c not in AD_KEY]
    latest = latest_per_key(shaped, AD_KEY, ["pulled_at", "record_id"], columns=payload)
    return latest.select(*(AD_METRICS_COLUMNS if columns is None else [*AD_KEY, *payload]))


def _in_range(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def spend_summary(ads: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per platform, dates inclusive: spend, revenue, clicks, impressions, conversions, ROAS.

    ROAS is summed revenue over summed spend (NULL at zero spend); ratios are
    recomputed from sums, never added. Currencies are not converted.
    """
    sums = _in_range(ads, start, end).groupBy("platform").agg(
        F.sum("spend").alias("_spend"),
        F.sum("revenue").alias("_revenue"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("conversions").alias("_conversions"),
    )
    roas = F.when(F.col("_spend") != 0, F.col("_revenue") / F.col("_spend"))
    return sums.select(
        "platform",
        round_money("_spend").alias("spend"),
        round_money("_revenue").alias("revenue"),
        "clicks",
        "impressions",
        round_money("_conversions").alias("conversions"),
        round_money(roas).alias("roas"),
    ).orderBy(F.col("spend").desc())


def top_campaigns(ads: DataFrame, start=DEFAULT_START, end=DEFAULT_END, limit: int = 15) -> DataFrame:
    """The ``limit`` campaigns (by platform and id) with the highest spend in range.

    The name is the one carried by the campaign's latest day. ``orderBy +
    limit`` plans as a top-k, so only ``limit`` rows per task reach the final
    step.
    """
    grouped = _in_range(ads, start, end).groupBy("platform", "campaign_id").agg(
        F.max_by("campaign_name", "date").alias("campaign_name"),
        F.sum("spend").alias("_spend"),
        F.sum("revenue").alias("_revenue"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )
    return (
        grouped.orderBy(F.col("_spend").desc(), "platform", "campaign_id")
        .limit(limit)
        .select(
            "platform", "campaign_id", "campaign_name",
            round_money("_spend").alias("spend"), round_money("_revenue").alias("revenue"), "clicks",
        )
    )


def auction_diagnostics(ads: DataFrame) -> DataFrame:
    """Per Google campaign: mean daily impression share and losses to budget and rank.

    Shares are averaged over the days that report them, never summed.
    """
    g = ads.where(F.col("platform") == "google")
    agg = g.groupBy("account_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("search_impression_share").alias("avg_impression_share"),
        F.avg("search_budget_lost_impression_share").alias("avg_budget_lost"),
        F.avg("search_rank_lost_impression_share").alias("avg_rank_lost"),
    ).where(
        F.col("avg_impression_share").isNotNull()
        | F.col("avg_budget_lost").isNotNull()
        | F.col("avg_rank_lost").isNotNull()
    )
    b, r = F.col("avg_budget_lost"), F.col("avg_rank_lost")
    dominant = F.when(b > r, "budget").when(b < r, "rank").when(b == r, "tie")
    total = F.col("avg_impression_share") + b + r
    return agg.select(
        "account_id", "campaign_id", "days", "avg_impression_share", "avg_budget_lost", "avg_rank_lost",
        dominant.alias("dominant_loss"),
        total.alias("share_total"),
        (F.abs(total - 1) <= 0.05).alias("near_one"),
    )


def ad_weekly_rollup(ads: DataFrame) -> DataFrame:
    """Campaign-days to Monday weeks by measure kind.

    Additive measures are summed, the impression share is averaged over the
    days reporting it, ROAS is recomputed from the sums. Currency is part of
    the key so amounts in different currencies are never added.
    """
    from storelens.operators.rollup import rollup_metrics

    measures = {"impressions": "sum", "clicks": "sum", "spend": "sum", "conversions": "sum", "revenue": "sum",
                "search_impression_share": "ratio"}
    weekly = rollup_metrics(ads, measures, ["platform", "account_id", "campaign_id", "currency"], "date", "week")
    return weekly.select(
        "platform", "account_id", "campaign_id", "currency", F.col("period_start").alias("week_start"),
        F.col("rows").alias("days"),
        F.col("impressions").cast("bigint").alias("impressions"), F.col("clicks").cast("bigint").alias("clicks"),
        *[F.col(c).cast(MONEY).alias(c) for c in ["spend", "conversions", "revenue"]],
        "search_impression_share",
    ).withColumn("roas", null_ratio("revenue", "spend"))


def ad_missing_windows(rows: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Gap report: every calendar-month window of the range per platform, with row counts.

    A window's count is its distinct campaign-day keys, so repeated pulls count
    once; a window without rows is flagged empty. Windows come from exploding
    a date sequence per platform, not from a cross join.
    """
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    keys = (
        rows.select("platform", "account_id", "campaign_id", iso_date("report_date").alias("date"))
        .where(F.col("date").between(start_d, end_d))
        .distinct()
    )
    counts = keys.groupBy("platform", F.trunc("date", "month").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    months = F.sequence(F.trunc(start_d, "month"), F.trunc(end_d, "month"), F.expr("INTERVAL 1 MONTH"))
    windows = (
        rows.select("platform").distinct()
        .select("platform", F.explode(months).alias("window_start"))
        .select(
            "platform",
            F.greatest("window_start", start_d).alias("window_start_clipped"),
            "window_start",
            F.least(F.last_day("window_start"), end_d).alias("window_end"),
        )
    )
    out = windows.join(counts, ["platform", "window_start"], "left")
    return out.select(
        "platform",
        F.col("window_start_clipped").alias("window_start"),
        "window_end",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("rows", F.lit(0)) == 0).alias("is_empty"),
    )


def ad_latest_available_week(rows: DataFrame, wanted="2025-06-30", max_back: int = 4) -> DataFrame:
    """Per platform, the latest Monday week within ``max_back`` weeks before ``wanted`` that has data."""
    wanted_d = F.lit(wanted).cast("date")
    earliest = F.date_sub(wanted_d, 7 * max_back)
    week = monday_of(iso_date("report_date"))
    chosen = rows.groupBy("platform").agg(
        F.max(F.when(week.between(earliest, wanted_d), week)).alias("chosen_week")
    )
    return chosen.select(
        "platform",
        wanted_d.alias("wanted_week"),
        "chosen_week",
        (F.datediff(wanted_d, F.col("chosen_week")) / 7).cast("int").alias("weeks_back"),
    )


def ad_settled_days(rows: DataFrame, lag_days: int = 4) -> DataFrame:
    """Campaign-day facts on or before each platform's settled cutoff.

    The cutoff is the platform's latest pull date minus the publishing lag;
    later days may still be restated and are left out. The per-platform
    cutoff table has one row per platform, so it is broadcast.
    """
    cutoffs = rows.groupBy("platform").agg(
        F.date_sub(F.to_date(F.max("pulled_at")), lag_days).alias("cutoff")
    )
    facts = ad_metrics(rows)
    return facts.join(F.broadcast(cutoffs), "platform").where(F.col("date") <= F.col("cutoff")).select(
        *AD_METRICS_COLUMNS, "cutoff"
    )


# ---------------------------------------------------------------------------
# Jobs over a landing folder


def ad_metrics_job(spark: SparkSession, landing: str) -> DataFrame:
    return ad_metrics(read_landed(spark, landing, "ad_report_rows"))


#: Fact columns each report uses besides the key.
SPEND_SUMMARY_FIELDS = ["spend", "revenue", "clicks", "impressions", "conversions"]
TOP_CAMPAIGN_FIELDS = ["campaign_name", "spend", "revenue", "clicks"]
AUCTION_FIELDS = ["search_impression_share", "search_budget_lost_impression_share", "search_rank_lost_impression_share"]
ROLLUP_FIELDS = ["currency", "impressions", "clicks", "spend", "conversions", "revenue", "search_impression_share"]


def spend_summary_job(spark: SparkSession, landing: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    rows = read_landed(spark, landing, "ad_report_rows")
    return spend_summary(ad_metrics(rows, start, end, columns=SPEND_SUMMARY_FIELDS), start, end)


def top_campaigns_job(
    spark: SparkSession, landing: str, start=DEFAULT_START, end=DEFAULT_END, limit: int = 15
) -> DataFrame:
    rows = read_landed(spark, landing, "ad_report_rows")
    return top_campaigns(ad_metrics(rows, start, end, columns=TOP_CAMPAIGN_FIELDS), start, end, limit)


def auction_diagnostics_job(spark: SparkSession, landing: str) -> DataFrame:
    rows = read_landed(spark, landing, "ad_report_rows")
    return auction_diagnostics(ad_metrics(rows, columns=AUCTION_FIELDS, platform="google"))


def ad_weekly_rollup_job(spark: SparkSession, landing: str) -> DataFrame:
    return ad_weekly_rollup(ad_metrics(read_landed(spark, landing, "ad_report_rows"), columns=ROLLUP_FIELDS))


def ad_missing_windows_job(spark: SparkSession, landing: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return ad_missing_windows(read_landed(spark, landing, "ad_report_rows"), start, end)


def ad_latest_available_week_job(
    spark: SparkSession, landing: str, wanted="2025-06-30", max_back: int = 4
) -> DataFrame:
    return ad_latest_available_week(read_landed(spark, landing, "ad_report_rows"), wanted, max_back)


def ad_settled_days_job(spark: SparkSession, landing: str, lag_days: int = 4) -> DataFrame:
    return ad_settled_days(read_landed(spark, landing, "ad_report_rows"), lag_days)


def load_ad_metrics(
    spark: SparkSession, landing: str, warehouse: str, synced_at: dt.datetime
) -> DataFrame:
    """Absorb a landed batch into the stored ``ad_metrics`` table and log the run.

    The stored table is partitioned by month of ``date``; only months touched
    by the batch are rewritten. One ledger row per platform is appended.
    """
    from storelens.plans.runs import append_ledger, ledger_rows_for_batch
    from storelens.operators.maintenance import read_table, upsert
    from storelens.operators.storage import save_merged

    batch = ad_metrics_job(spark, landing).withColumn("month", F.trunc("date", "month"))
    path = f"{warehouse.rstrip('/')}/ad_metrics"
    stored = read_table(spark, path)
    touched = batch.select("month").distinct()
    if stored is not None:
        stored = stored.join(F.broadcast(touched), "month", "left_semi")
    merged = upsert(stored, batch, AD_KEY, synced_at=synced_at)
    saved = save_merged(spark, merged, path, partition_by=["month"])
    counts = batch.groupBy("platform").agg(F.count(F.lit(1)).alias("rows_written"))
    append_ledger(spark, warehouse, ledger_rows_for_batch(counts, synced_at))
    return saved


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.


def _sql_first_present(col: str, types: tuple[str, ...]) -> str:
    branches = " ".join(
        f"WHEN len(list_filter({col}, lambda a: a.action_type = '{t}')) > 0 "
        f"THEN list_filter({col}, lambda a: a.action_type = '{t}')[-1]['value']"
        for t in types
    )
    return f"CASE {branches} ELSE '0' END"


AD_METRICS_SQL = f"""
WITH shaped AS (
  SELECT platform, account_id, campaign_id, campaign_name,
    TRY_CAST(substr(report_date, 1, 10) AS DATE) AS date,
    campaign_type,
    CASE WHEN platform = 'google' THEN NULL
         WHEN platform = 'tiktok' THEN coalesce(currency, 'USD')
         ELSE currency END AS currency,
    coalesce(impressions, 0)::BIGINT AS impressions,
    coalesce(clicks, 0)::BIGINT AS clicks,
    CASE WHEN platform = 'google' THEN coalesce((cost_micros / 1000000.0)::DECIMAL(20,6), 0)
         ELSE coalesce(TRY_CAST(trim(spend) AS DECIMAL(20,6)), 0) END::DECIMAL(20,6) AS spend,
    coalesce(CASE platform
      WHEN 'google' THEN conversions::DECIMAL(20,6)
      WHEN 'meta' THEN TRY_CAST(trim({_sql_first_present('actions', META_PURCHASE_TYPES)}) AS DECIMAL(20,6))
      WHEN 'amazon' THEN (CASE WHEN campaign_type = 'sponsoredProducts' THEN purchases_14d ELSE purchases END)::DECIMAL(20,6)
      WHEN 'tiktok' THEN orders::DECIMAL(20,6) END, 0)::DECIMAL(20,6) AS conversions,
    coalesce(CASE platform
      WHEN 'google' THEN conversions_value::DECIMAL(20,6)
      WHEN 'meta' THEN TRY_CAST(trim({_sql_first_present('action_values', META_PURCHASE_TYPES)}) AS DECIMAL(20,6))
      WHEN 'amazon' THEN (CASE WHEN campaign_type = 'sponsoredProducts' THEN sales_14d ELSE sales END)::DECIMAL(20,6)
      WHEN 'tiktok' THEN TRY_CAST(trim(gross_revenue) AS DECIMAL(20,6)) END, 0)::DECIMAL(20,6) AS revenue,
    CASE WHEN platform = 'google' THEN coalesce(all_conversions::DECIMAL(20,6), 0) END::DECIMAL(20,6) AS all_conversions,
    CASE WHEN platform = 'meta' THEN coalesce(TRY_CAST(trim({_sql_first_present('actions', META_CART_TYPES)}) AS DECIMAL(20,6)), 0) END::DECIMAL(20,6) AS add_to_carts,
    CASE WHEN platform = 'meta' THEN coalesce(TRY_CAST(trim({_sql_first_present('actions', META_CHECKOUT_TYPES)}) AS DECIMAL(20,6)), 0) END::DECIMAL(20,6) AS checkouts,
    CASE WHEN platform = 'google' THEN nullif(search_impression_share, 0) END AS search_impression_share,
    CASE WHEN platform = 'google' THEN nullif(search_budget_lost_impression_share, 0) END AS search_budget_lost_impression_share,
    CASE WHEN platform = 'google' THEN nullif(search_rank_lost_impression_share, 0) END AS search_rank_lost_impression_share,
    pulled_at, record_id
  FROM ad_report_rows
)
SELECT * EXCLUDE (pulled_at, record_id) FROM shaped
WHERE NOT (platform = 'tiktok' AND spend = 0 AND revenue = 0)
QUALIFY row_number() OVER (PARTITION BY platform, account_id, campaign_id, date
                           ORDER BY pulled_at DESC, record_id DESC) = 1
"""

SPEND_SUMMARY_SQL = f"""
WITH ad_metrics AS ({AD_METRICS_SQL})
SELECT platform,
  round(sum(spend), 2)::DECIMAL(20,6) AS spend,
  round(sum(revenue), 2)::DECIMAL(20,6) AS revenue,
  sum(clicks)::BIGINT AS clicks,
  sum(impressions)::BIGINT AS impressions,
  round(sum(conversions), 2)::DECIMAL(20,6) AS conversions,
  CASE WHEN sum(spend) = 0 THEN NULL ELSE round(sum(revenue) / sum(spend), 2) END::DECIMAL(20,6) AS roas
FROM ad_metrics
WHERE date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
GROUP BY platform
"""

TOP_CAMPAIGNS_SQL = f"""
WITH ad_metrics AS ({AD_METRICS_SQL})
SELECT platform, campaign_id, any_value(campaign_name) AS campaign_name,
  round(sum(spend), 2)::DECIMAL(20,6) AS spend,
  round(sum(revenue), 2)::DECIMAL(20,6) AS revenue,
  sum(clicks)::BIGINT AS clicks
FROM ad_metrics
WHERE date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
GROUP BY platform, campaign_id
ORDER BY sum(spend) DESC, platform, campaign_id
LIMIT 15
"""

AUCTION_DIAGNOSTICS_SQL = f"""
WITH ad_metrics AS ({AD_METRICS_SQL}),
a AS (
  SELECT account_id, campaign_id, count(*)::BIGINT AS days,
    avg(search_impression_share) AS avg_impression_share,
    avg(search_budget_lost_impression_share) AS avg_budget_lost,
    avg(search_rank_lost_impression_share) AS avg_rank_lost
  FROM ad_metrics WHERE platform = 'google'
  GROUP BY account_id, campaign_id
  HAVING count(search_impression_share) + count(search_budget_lost_impression_share)
       + count(search_rank_lost_impression_share) > 0
)
SELECT *,
  CASE WHEN avg_budget_lost > avg_rank_lost THEN 'budget'
       WHEN avg_budget_lost < avg_rank_lost THEN 'rank'
       WHEN avg_budget_lost = avg_rank_lost THEN 'tie' END AS dominant_loss,
  avg_impression_share + avg_budget_lost + avg_rank_lost AS share_total,
  abs(avg_impression_share + avg_budget_lost + avg_rank_lost - 1) <= 0.05 AS near_one
FROM a
"""

AD_WEEKLY_ROLLUP_SQL = f"""
WITH ad_metrics AS ({AD_METRICS_SQL})
SELECT platform, account_id, campaign_id, currency, date_trunc('week', date)::DATE AS week_start,
  count(*)::BIGINT AS days,
  sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
  sum(spend)::DECIMAL(20,6) AS spend, sum(conversions)::DECIMAL(20,6) AS conversions,
  sum(revenue)::DECIMAL(20,6) AS revenue,
  avg(search_impression_share) AS search_impression_share,
  CASE WHEN sum(spend) = 0 THEN NULL ELSE sum(revenue)::DOUBLE / sum(spend)::DOUBLE END AS roas
FROM ad_metrics
GROUP BY ALL
"""

AD_MISSING_WINDOWS_SQL = f"""
WITH months AS (
  SELECT unnest(generate_series(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 MONTH))::DATE AS m
), windows AS (
  SELECT p.platform, greatest(m, DATE '{DEFAULT_START}') AS window_start,
         least(last_day(m), DATE '{DEFAULT_END}') AS window_end
  FROM (SELECT DISTINCT platform FROM ad_report_rows) p, months
), keys AS (
  SELECT DISTINCT platform, account_id, campaign_id, TRY_CAST(substr(report_date, 1, 10) AS DATE) AS d
  FROM ad_report_rows
)
SELECT w.platform, w.window_start, w.window_end, count(k.d)::BIGINT AS rows, count(k.d) = 0 AS is_empty
FROM windows w LEFT JOIN keys k
  ON k.platform = w.platform AND k.d BETWEEN w.window_start AND w.window_end
GROUP BY ALL
"""

AD_LATEST_AVAILABLE_WEEK_SQL = """
WITH weeks AS (
  SELECT platform, date_trunc('week', TRY_CAST(substr(report_date, 1, 10) AS DATE))::DATE AS w
  FROM ad_report_rows
)
SELECT platform, DATE '2025-06-30' AS wanted_week,
  max(w) FILTER (WHERE w BETWEEN DATE '2025-06-30' - INTERVAL 28 DAY AND DATE '2025-06-30')::DATE AS chosen_week,
  ((DATE '2025-06-30' - max(w) FILTER (WHERE w BETWEEN DATE '2025-06-30' - INTERVAL 28 DAY
                                          AND DATE '2025-06-30')) // 7)::INTEGER AS weeks_back
FROM weeks GROUP BY platform
"""

AD_SETTLED_DAYS_SQL = f"""
WITH ad_metrics AS ({AD_METRICS_SQL}),
cut AS (
  SELECT platform, (max(pulled_at AT TIME ZONE 'UTC')::DATE - 4) AS cutoff
  FROM ad_report_rows GROUP BY platform
)
SELECT a.*, c.cutoff FROM ad_metrics a JOIN cut c USING (platform) WHERE a.date <= c.cutoff
"""
