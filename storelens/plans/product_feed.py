"""Product feed: performance by marketing method, eligibility and issues,
price benchmarks, market best sellers and brands, and competitor visibility.

Inputs are report rows with snake-case field names. Offer ids of storefront
products (``shopify_<locale>_<product>_<variant>``) are split into product and
variant ids so the rows join to the order facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.cleaning import (
    clean_number, date_from, date_from_parts, ensure_columns, money_currency, offer_product_variant,
)
from storelens.functions.values import round_double
from storelens.operators.maintenance import add_snapshot, mirror

#: Rows kept per (date, country, granularity, category) by rank alone.
DEFAULT_TOP_N = None

#: Why a best-seller row was kept, strongest first.
REASON_PRIORITY = {"stocked": 3, "tracked_brand": 3, "riser": 2, "top_n": 1}

#: Inventory status of a best seller the shop does not carry.
NOT_IN_INVENTORY = "NOT_IN_INVENTORY"


def _text_or_null(c: str):
    return F.nullif(F.trim(F.col(c)), F.lit(""))


def performance(rows: DataFrame) -> DataFrame:
    """Clicks and impressions per offer, country, day and marketing method (organic or ads)."""
    pid, vid = offer_product_variant("offer_id")
    return rows.select(
        date_from("date").alias("date"), "marketing_method",
        F.coalesce(F.col("customer_country_code"), F.lit("")).alias("customer_country_code"),
        F.coalesce(F.col("offer_id"), F.lit("")).alias("offer_id"),
        pid.alias("product_id"), vid.alias("variant_id"),
        _text_or_null("title").alias("title"), _text_or_null("brand").alias("brand"),
        clean_number("clicks", integer=True).alias("clicks"),
        clean_number("impressions", integer=True).alias("impressions"),
        clean_number("click_through_rate").alias("click_through_rate"),
        clean_number("conversions").alias("conversions"),
    )


def organic_vs_paid(perf: DataFrame) -> DataFrame:
    """Per offer, country and day: organic clicks beside paid clicks (methods never mixed)."""
    m = F.upper(F.col("marketing_method"))

    def part(name, c):
        return F.sum(F.when(m == name, F.col(c)).otherwise(F.lit(0))).alias(f"{name.lower()}_{c}")

    return perf.groupBy("date", "customer_country_code", "offer_id", "product_id", "variant_id").agg(
        part("ORGANIC", "clicks"), part("ADS", "clicks"), part("ORGANIC", "impressions"), part("ADS", "impressions"),
    )


def account_performance(rows: DataFrame) -> DataFrame:
    """Account-level days for surfaces that map to no single product."""
    return rows.select(
        date_from("date").alias("date"), date_from("week").alias("week_start"),
        clean_number("clicks", integer=True).alias("clicks"),
        clean_number("impressions", integer=True).alias("impressions"),
        clean_number("click_through_rate").alias("click_through_rate"),
    )


def status(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eligibility per product with its raw issue count, and one row per issue code.

    ``rows`` carry ``gmc_id``, ``offer_id``, destination statuses and an
    ``item_issues`` array of ``struct<code, severity, resolution>``. A missing
    code is ``unknown``; a code repeated on one product keeps its last entry.
    """
    rows = ensure_columns(rows, {"feed_label": "string", "brand": "string", "availability": "string",
                                 "price": "struct<amount_micros:bigint,currency_code:string>"})
    pid, vid = offer_product_variant("offer_id")
    products = rows.select(
        "gmc_id", "offer_id", "feed_label", pid.alias("product_id"), vid.alias("variant_id"),
        _text_or_null("title").alias("title"), _text_or_null("brand").alias("brand"),
        F.col("price.currency_code").alias("price_currency"), "availability",
        F.col("eligibility").alias("aggregated_status"),
        F.col("price.amount_micros").cast("bigint").alias("price_micros"),
        F.coalesce(F.size("item_issues"), F.lit(0)).alias("n_issues"),
    )
    issues = rows.select("gmc_id", "offer_id", F.posexplode("item_issues").alias("pos", "i")).select(
        "gmc_id", "offer_id", "pos",
        F.coalesce(F.nullif(F.col("i.code"), F.lit("")), F.lit("unknown")).alias("issue_code"),
        F.col("i.severity").alias("severity"), F.col("i.resolution").alias("resolution"),
    )
    last = issues.groupBy("gmc_id", "issue_code").agg(
        F.max_by(F.struct("offer_id", "severity", "resolution"), "pos").alias("_w")
    ).select("gmc_id", "issue_code", "_w.offer_id", "_w.severity", "_w.resolution")
    return products, last


def prices(rows: DataFrame, day) -> DataFrame:
    """Own and benchmark price in micros, each with its currency, stamped with the snapshot day."""
    pid, vid = offer_product_variant("offer_id")

    def micros(c):
        return F.col(c).getField("amount_micros").cast("string").try_cast("bigint")

    snap = rows.select(
        F.coalesce(F.col("id"), F.lit("")).alias("gmc_id"), "offer_id",
        pid.alias("product_id"), vid.alias("variant_id"),
        _text_or_null("title").alias("title"), _text_or_null("brand").alias("brand"),
        F.coalesce(F.col("report_country_code"), F.lit("")).alias("report_country_code"),
        micros("price").alias("price_micros"), money_currency("price", "currency_code").alias("price_currency"),
        micros("benchmark_price").alias("benchmark_micros"),
        money_currency("benchmark_price", "currency_code").alias("benchmark_currency"),
    )
    return add_snapshot(None, snap, ["gmc_id", "report_country_code"], day)


def price_gap(price_rows: DataFrame) -> DataFrame:
    """Own price against the benchmark, compared only in the same currency.

    ``gap`` is own minus benchmark and ``gap_ratio`` own over benchmark minus
    one; both stay NULL without a benchmark or when the currencies differ.
    """
    same = (
        F.col("benchmark_micros").isNotNull() & F.col("price_micros").isNotNull()
        & (F.col("price_currency") == F.col("benchmark_currency"))
    )
    own = F.col("price_micros").cast("decimal(26,0)") / F.lit(1_000_000)
    bench = F.col("benchmark_micros").cast("decimal(26,0)") / F.lit(1_000_000)
    return price_rows.select(
        "snapshot_date", "gmc_id", "offer_id", "product_id", "variant_id", "report_country_code",
        own.cast("decimal(20,6)").alias("price"), F.col("price_currency").alias("currency"),
        F.when(same, bench).cast("decimal(20,6)").alias("benchmark_price"),
        F.when(same, own - bench).cast("decimal(20,6)").alias("gap"),
        F.when(same & (F.col("benchmark_micros") != 0),
               round_double(own.cast("double") / bench.cast("double") - 1, 6)).alias("gap_ratio"),
    )


def _report_date(rows: DataFrame):
    """The report date: ISO text, or a ``{year, month, day}`` object as the report sends it."""
    if isinstance(rows.schema["report_date"].dataType, T.StructType):
        d = F.col("report_date")
        return date_from_parts(d.getField("year"), d.getField("month"), d.getField("day"))
    return date_from("report_date")


def _with_reason(rows: DataFrame, group: Sequence[str], top_n: int | None, extra: dict) -> DataFrame:
    """Keep top-N by rank (all without an N) plus rows matching any ``extra`` reason; strongest reason wins.

    ``row_number() <= top_n`` is planned as a window group limit, so each task
    keeps only its own top N per group before the shuffle.
    """
    ranked = rows.where(F.col("rank").isNotNull())
    w = Window.partitionBy(*group).orderBy(F.col("rank").asc())
    top = ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top_n).drop("_rn") if top_n else ranked
    parts = [top.withColumn("pull_reason", F.lit("top_n"))]
    for reason, cond in extra.items():
        parts.append(ranked.where(cond).withColumn("pull_reason", F.lit(reason)))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    prio = F.create_map(*[x for k, v in REASON_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    payload = [c for c in allrows.columns if c not in (*group, "rank")]
    best = allrows.groupBy(*group, "rank").agg(
        F.max_by(F.struct(*payload), F.element_at(prio, F.col("pull_reason"))).alias("_w")
    )
    return best.select(*group, "rank", *[F.col(f"_w.{c}").alias(c) for c in payload])


def best_sellers(rows: DataFrame, top_n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """Market best sellers per date, country, granularity and category: the top
    N by rank, plus every product the shop stocks, plus every riser.

    One row per rank; reason priority is stocked > riser > top_n; NULL ranks
    are dropped.
    """
    group = ["report_date", "report_granularity", "report_country_code", "report_category_id"]
    shaped = rows.select(
        _report_date(rows).alias("report_date"), "report_granularity", "report_country_code",
        F.col("report_category_id").cast("string").alias("report_category_id"),
        clean_number("rank", integer=True).alias("rank"),
        clean_number("previous_rank", integer=True).alias("previous_rank"),
        _text_or_null("title").alias("title"), _text_or_null("brand").alias("brand"),
        "relative_demand", "relative_demand_change", "inventory_status",
    )
    return _with_reason(shaped, group, top_n, {
        "stocked": F.coalesce(F.col("inventory_status") != NOT_IN_INVENTORY, F.lit(False)),
        "riser": F.coalesce(F.col("relative_demand_change") == "RISER", F.lit(False)),
    })


def best_brands(rows: DataFrame, tracked: Sequence[str], top_n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """Top N brands plus tracked brands at any rank; ``is_tracked_brand`` is an exact
    match ignoring case. The tracked list is a short watch list."""
    group = ["report_date", "report_granularity", "report_country_code", "report_category_id"]
    names = [t.strip().lower() for t in tracked if t and t.strip()]
    shaped = rows.select(
        _report_date(rows).alias("report_date"), "report_granularity", "report_country_code",
        F.col("report_category_id").cast("string").alias("report_category_id"),
        clean_number("rank", integer=True).alias("rank"),
        clean_number("previous_rank", integer=True).alias("previous_rank"),
        "brand", "relative_demand", "relative_demand_change",
        F.lower(F.trim(F.col("brand"))).isin(*names).alias("is_tracked_brand") if names
        else F.lit(False).alias("is_tracked_brand"),
    )
    return _with_reason(shaped, group, top_n, {"tracked_brand": F.col("is_tracked_brand")})


def visibility(rows: DataFrame) -> DataFrame:
    """Competitor rank per day, country, category, traffic source and domain.

    Traffic sources stay separate rows; they are never summed together.
    """
    return rows.select(
        date_from("date").alias("date"),
        F.coalesce(F.col("report_country_code"), F.lit("")).alias("report_country_code"),
        F.col("report_category_id").cast("string").alias("report_category_id"),
        F.coalesce(F.col("traffic_source"), F.lit("")).alias("traffic_source"),
        F.coalesce(F.col("domain"), F.lit("")).alias("domain"),
        F.coalesce(F.col("is_your_domain").cast("boolean"), F.lit(False)).alias("is_your_domain"),
        clean_number("rank", integer=True).alias("rank"),
        clean_number("ads_organic_ratio").alias("ads_organic_ratio"),
        clean_number("relative_visibility").alias("relative_visibility"),
    )



def load_status(stored: DataFrame | None, products: DataFrame, complete: bool, synced_at=None) -> DataFrame:
    """Merge a status pass: upsert by product, and drop unseen products only after a complete pass.

    A pass cut short by paging must not delete products it did not reach.
    """
    return mirror(stored, products, ["gmc_id"], complete, synced_at=synced_at)
