"""Search ad platform detail and structure: keywords, shopping products,
campaign splits, search themes, campaign settings, asset groups, asset counts,
listing-filter trees and conversion actions, plus two audits over them.

Inputs are report rows with the platform's field paths flattened to snake
case (``campaign_id``, ``ad_group_criterion_status``, ``metrics_cost_micros``
become ``campaign_id``, ``status``, ``cost_micros`` here). Money arrives in
micro-units and is kept exact as ``decimal(20,6)``. Structure tables are daily
snapshots (see :func:`storelens.operators.maintenance.add_snapshot`), so a
change to a campaign's settings shows up as a difference between two days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.cleaning import after_last, joined_or_null
from storelens.functions.values import MONEY, micros_to_money, round_double, safe_ratio

#: Minimum enabled assets an asset group needs per field type to serve well.
ASSET_MINIMUMS = [
    ("BUSINESS_NAME", 1),
    ("LOGO", 1),
    ("MARKETING_IMAGE", 1),
    ("SQUARE_MARKETING_IMAGE", 1),
    ("HEADLINE", 3),
    ("DESCRIPTION", 2),
]

#: Listing-filter case dimensions, in the order the first filled one is taken.
CASE_DIMENSIONS = ["product_brand", "product_item_id", "product_type", "product_custom_attribute"]

#: Conversion split totals are compared with this tolerance (fractional conversions).
SPLIT_TOLERANCE = 0.01


def _day(c: str = "date"):
    return F.col(c).cast("date")


def _measures():
    return [
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        micros_to_money(F.coalesce(F.col("cost_micros"), F.lit(0))).alias("spend"),
        F.coalesce(F.col("conversions"), F.lit(0.0)).cast(MONEY).alias("conversions"),
        F.coalesce(F.col("conversions_value"), F.lit(0.0)).cast(MONEY).alias("revenue"),
    ]


def keywords(rows: DataFrame) -> DataFrame:
    """Keyword × day facts without removed criteria; a quality score of 0 means unscored (NULL)."""
    return rows.where(F.coalesce(F.col("status"), F.lit("")) != "REMOVED").select(
        "account_id", _day().alias("date"), "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
        "criterion_id", F.col("keyword_text").alias("keyword"), "match_type", "status",
        F.when(F.col("quality_score") != 0, F.col("quality_score").cast("int")).alias("quality_score"),
        *_measures(),
    )


def shopping_products(rows: DataFrame) -> DataFrame:
    """Product × campaign × day facts with the product title."""
    return rows.select(
        "account_id", _day().alias("date"), "campaign_id", "campaign_name", "product_item_id", "product_title",
        *_measures(),
    )


def campaign_splits(rows: DataFrame, by: str) -> DataFrame:
    """Campaign-day facts split by ``conversion_action`` or by ``device``."""
    if by == "conversion_action":
        return rows.select(
            "account_id", _day().alias("date"), "campaign_id", "campaign_name", "conversion_action",
            "conversion_category",
            F.coalesce(F.col("conversions"), F.lit(0.0)).cast(MONEY).alias("conversions"),
            F.coalesce(F.col("conversions_value"), F.lit(0.0)).cast(MONEY).alias("conversions_value"),
            F.coalesce(F.col("all_conversions"), F.lit(0.0)).cast(MONEY).alias("all_conversions"),
            F.coalesce(F.col("all_conversions_value"), F.lit(0.0)).cast(MONEY).alias("all_conversions_value"),
        )
    if by == "device":
        return rows.select("account_id", _day().alias("date"), "campaign_id", "campaign_name", "campaign_type",
                           "device", *_measures())
    raise ValueError(f"unknown split {by!r}")


def search_themes(rows: DataFrame, campaigns: DataFrame, window_start, window_end) -> DataFrame:
    """Search themes of enabled Performance Max campaigns, keyed by the reporting window.

    ``campaigns`` is the campaign settings snapshot; it is reduced to the ids of
    enabled Performance Max campaigns before the semi-join. A blank theme label
    is ``(other)``.
    """
    enabled = campaigns.where(
        (F.col("channel_type") == "PERFORMANCE_MAX") & (F.col("status") == "ENABLED")
    ).select("campaign_id").distinct()
    label = F.trim(F.col("theme"))
    return rows.join(enabled, "campaign_id", "left_semi").select(
        "account_id", F.lit(window_start).cast("date").alias("window_start"),
        F.lit(window_end).cast("date").alias("window_end"), "campaign_id", "insight_id",
        F.when(label.isNull() | (label == ""), F.lit("(other)")).otherwise(label).alias("search_theme"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.col("conversions"), F.lit(0.0)).cast(MONEY).alias("conversions"),
        F.coalesce(F.col("conversions_value"), F.lit(0.0)).cast(MONEY).alias("revenue"),
    )


def _nonzero(c):
    return F.when(F.col(c) != 0, F.col(c))


def campaign_settings(rows: DataFrame) -> DataFrame:
    """Settings of campaigns that are not removed.

    Target ROAS and target CPA are each the first non-zero of the two fields a
    bidding strategy may use; zero targets and budgets are NULL.
    """
    return rows.where(F.col("status") != "REMOVED").select(
        "account_id", "campaign_id", "campaign_name", "status", "serving_status", "primary_status",
        joined_or_null("primary_status_reasons").alias("primary_status_reasons"),
        "channel_type", "channel_sub_type", "bidding_strategy",
        F.coalesce(_nonzero("max_conversion_value_target_roas"), _nonzero("target_roas")).cast("double")
        .alias("target_roas"),
        micros_to_money(F.coalesce(_nonzero("target_cpa_micros"), _nonzero("max_conversions_target_cpa_micros")))
        .alias("target_cpa"),
        micros_to_money(_nonzero("budget_amount_micros")).alias("budget_amount"),
        "budget_delivery",
        F.coalesce(F.col("budget_shared").cast("int"), F.lit(0)).alias("budget_shared"),
    )


def asset_groups(rows: DataFrame) -> DataFrame:
    """Asset-group status with the reasons it is limited."""
    return rows.select(
        "account_id", "campaign_id", "asset_group_id", "asset_group_name", "status", "primary_status",
        joined_or_null("primary_status_reasons").alias("primary_status_reasons"), "ad_strength",
    )


def conversion_actions(rows: DataFrame) -> DataFrame:
    """Conversion-action settings, snapshotted so a change in what is counted shows up."""
    return rows.select(
        "account_id", "conversion_action_id", "name", "status", "category", F.col("type").alias("action_type"),
        "attribution_model",
        F.coalesce(F.col("primary_for_goal").cast("boolean"), F.lit(False)).alias("primary_for_goal"),
    )


def asset_counts(rows: DataFrame) -> DataFrame:
    """Assets per campaign, asset group, field type and status (one row per asset in)."""
    return rows.groupBy("account_id", "campaign_id", "asset_group_id", "field_type", "status").agg(
        F.count(F.lit(1)).alias("n_assets")
    )


def listing_filters(rows: DataFrame) -> DataFrame:
    """Listing-filter tree nodes with parent id and the first filled case dimension."""
    present = [d for d in CASE_DIMENSIONS if d in rows.columns]
    filled = F.filter(
        F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in present
        ]),
        lambda s: s["value"].isNotNull() & (s["value"] != ""),
    )
    first = F.get(filled, 0)
    return rows.select(
        "account_id", "campaign_id", "asset_group_id", F.col("filter_id").cast("string").alias("filter_id"),
        after_last(F.concat(F.lit("~"), F.col("parent_filter").cast("string")), "~").alias("parent_filter_id"),
        F.col("filter_type"),
        first["dimension"].alias("case_dimension"), first["value"].alias("case_value"),
    )


# ---------------------------------------------------------------------------
# Audits


def conversion_audit(facts: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Per search campaign-day: do conversion-action splits add up to the total,
    and how far do all-conversions exceed conversions?

    ``facts`` is the campaign-day ad fact table (google rows are used);
    ``splits`` is :func:`campaign_splits` by conversion action. Both sides are
    aggregated to the campaign-day before they meet, so the join is one row
    against one row. Campaign-days on only one side are kept, with the missing
    side's sums NULL; ``adds_up`` is false for them. Without a split report
    (``splits`` is None) the split columns and ``adds_up`` are NULL and the
    all-conversions comparison stands alone.
    """
    key = ["account_id", "campaign_id", "date"]
    totals = facts.where(F.col("platform") == "google").groupBy(*key).agg(
        F.sum("conversions").alias("conversions"), F.sum("all_conversions").alias("all_conversions")
    )
    if splits is None:
        return totals.select(
            *key, "conversions", F.lit(None).cast(MONEY).alias("split_conversions"), F.lit(0).alias("actions"),
            F.lit(None).cast("double").alias("split_difference"), F.lit(None).cast("boolean").alias("adds_up"),
            "all_conversions",
            (F.col("all_conversions") - F.col("conversions")).cast(MONEY).alias("all_minus_conversions"),
            round_double(safe_ratio(F.col("all_conversions"), F.col("conversions"), None), 6).alias("all_to_conversions"),
        )
    parts = splits.groupBy(*key).agg(
        F.sum("conversions").alias("split_conversions"),
        F.sum("all_conversions").alias("split_all_conversions"),
        F.count(F.lit(1)).alias("actions"),
    )
    j = totals.join(parts, key, "full")
    diff = (F.col("split_conversions") - F.col("conversions")).cast("double")
    return j.select(
        *key, "conversions", "split_conversions", F.coalesce("actions", F.lit(0)).alias("actions"),
        round_double(diff, 6).alias("split_difference"),
        F.coalesce(F.abs(diff) <= SPLIT_TOLERANCE, F.lit(False)).alias("adds_up"),
        "all_conversions",
        (F.col("all_conversions") - F.col("conversions")).cast(MONEY).alias("all_minus_conversions"),
        round_double(safe_ratio(F.col("all_conversions"), F.col("conversions"), None), 6).alias("all_to_conversions"),
    )


def conversion_audit_job(spark: SparkSession, landing: str) -> DataFrame:
    """The audit over the landed campaign-day ad reports (no split report is landed)."""
    from storelens.plans import ads

    from storelens.sources.landed import read_landed

    rows = read_landed(spark, landing, "ad_report_rows")
    return conversion_audit(ads.ad_metrics(rows, columns=["conversions", "all_conversions"], platform="google"))


def assets_below_minimum(counts: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Asset groups with fewer enabled assets of a field type than its minimum.

    Every asset group (from ``groups``, else those present in ``counts``) is
    checked against every minimum, so a field type with no enabled asset at
    all is reported with 0. Each group is expanded by the fixed minimums list
    in place, so no join partner grows with the data.
    """
    ids = ["account_id", "campaign_id", "asset_group_id"]
    base = (groups if groups is not None else counts).select(*ids).distinct()
    enabled = counts.where(F.col("status") == "ENABLED").groupBy(*ids, "field_type").agg(
        F.sum("n_assets").alias("enabled_assets")
    )
    mins = F.array(*[F.struct(F.lit(t).alias("field_type"), F.lit(n).alias("minimum")) for t, n in ASSET_MINIMUMS])
    checks = base.select(*ids, F.inline(mins))
    return (
        checks.join(enabled, [*ids, "field_type"], "left")
        .select(*ids, "field_type", "minimum", F.coalesce("enabled_assets", F.lit(0)).cast("bigint").alias("enabled_assets"))
        .where(F.col("enabled_assets") < F.col("minimum"))
    )


def filters_matching_nothing(filters: DataFrame, products: DataFrame) -> DataFrame:
    """Included listing filters whose value matches no feed product exactly.

    ``products`` carries ``brand``, ``item_id``, ``product_type`` and
    ``custom_attribute`` columns (any missing ones never match). Matching is
    exact, punctuation and case included, because that is how ads are served.
    """
    dims = {
        "product_brand": "brand", "product_item_id": "item_id",
        "product_type": "product_type", "product_custom_attribute": "custom_attribute",
    }
    values = None
    for dim, col in dims.items():
        if col not in products.columns:
            continue
        part = products.select(F.lit(dim).alias("case_dimension"), F.col(col).cast("string").alias("case_value"))
        values = part if values is None else values.unionByName(part)
    included = filters.where((F.col("filter_type") == "UNIT_INCLUDED") & F.col("case_value").isNotNull())
    if values is None:
        return included
    values = values.where(F.col("case_value").isNotNull()).distinct()
    return included.join(values, ["case_dimension", "case_value"], "left_anti")


def campaign_config_audit(counts: DataFrame, filters: DataFrame, products: DataFrame,
                          groups: DataFrame | None = None) -> DataFrame:
    """Both configuration problems in one long table: ``problem``, the asset group, and detail."""
    ids = ["account_id", "campaign_id", "asset_group_id"]
    low = assets_below_minimum(counts, groups).select(
        F.lit("assets_below_minimum").alias("problem"), *ids,
        F.col("field_type").alias("detail"),
        F.concat_ws(" of ", F.col("enabled_assets").cast("string"), F.col("minimum").cast("string")).alias("value"),
    )
    dead = filters_matching_nothing(filters, products).select(
        F.lit("filter_matches_no_product").alias("problem"), *ids,
        F.col("case_dimension").alias("detail"), F.col("case_value").alias("value"),
    )
    return low.unionByName(dead)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the job.


def _conversion_audit_sql() -> str:
    from storelens.plans.ads import AD_METRICS_SQL

    return f"""
WITH t AS (
  SELECT account_id, campaign_id, date, sum(conversions) AS conversions, sum(all_conversions) AS all_conversions
  FROM ({AD_METRICS_SQL}) WHERE platform = 'google' GROUP BY ALL
)
SELECT account_id, campaign_id, date, conversions, NULL::DECIMAL(20,6) AS split_conversions, 0 AS actions,
  NULL::DOUBLE AS split_difference, NULL::BOOLEAN AS adds_up, all_conversions,
  (all_conversions - conversions)::DECIMAL(20,6) AS all_minus_conversions,
  round(CASE WHEN coalesce(conversions, 0) = 0 THEN NULL ELSE all_conversions::DOUBLE / conversions::DOUBLE END, 6)
    AS all_to_conversions
FROM t
"""


CONVERSION_AUDIT_SQL = _conversion_audit_sql()
