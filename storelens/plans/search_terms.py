"""Search query facts: query × ad group × day with paid and organic counts.

Days are restated by later pulls, so each key keeps the row of the latest
pull. The search term is part of the key exactly as the vendor sent it; the
audit normalises case and spacing only when it groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.choose import latest_per_key
from storelens.functions.values import MONEY, collapse_spaces, double_to_money, micros_to_money, sum_money
from storelens.sources.landed import read_landed

TERM_KEY = ["account_id", "date", "campaign_id", "ad_group_id", "search_term"]


#: Columns each job carries through the latest-pull pick.
TERM_COLUMNS = ["campaign_name", "ad_group_name", "status", "impressions", "clicks", "cost_micros", "conversions",
                "conversions_value"]
PAID_ORGANIC_COLUMNS = ["campaign_name", "impressions", "clicks", "organic_impressions", "organic_clicks"]
AUDIT_COLUMNS = ["clicks", "cost_micros", "conversions", "organic_clicks"]


def latest_query_rows(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest pull of every account, day, campaign, ad group and exact term.

    The brand query can hold a large share of all rows, but its rows spread
    over many days and ad groups, and the partial aggregate keeps one row per
    key and task before the shuffle. ``columns`` limits the carried payload,
    so the scan reads and the shuffle moves only what the caller uses.
    """
    keyed = rows.withColumnRenamed("report_date", "date")
    return latest_per_key(keyed, TERM_KEY, ["pulled_at", "row_id"], columns=columns)


def search_terms(latest: DataFrame) -> DataFrame:
    return latest.select(
        "account_id", "date", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "search_term",
        "status", "impressions", "clicks",
        micros_to_money("cost_micros").alias("spend"),
        double_to_money("conversions").alias("conversions"),
        double_to_money("conversions_value").alias("revenue"),
    )


def paid_organic(latest: DataFrame) -> DataFrame:
    """Paid beside organic impressions and clicks; organic stays NULL when not reported."""
    return latest.select(
        "account_id", "date", "campaign_id", "campaign_name", "ad_group_id", "search_term",
        F.col("impressions").alias("paid_impressions"),
        F.col("clicks").alias("paid_clicks"),
        "organic_impressions",
        "organic_clicks",
    )


def search_term_audit(latest: DataFrame) -> DataFrame:
    """Per normalised query: spend, wasted spend (no conversions) and organic share of clicks."""
    rows = latest.select(
        collapse_spaces("search_term").alias("search_term"),
        micros_to_money("cost_micros").alias("spend"),
        "clicks",
        double_to_money("conversions").alias("conversions"),
        "organic_clicks",
    ).where(F.col("search_term") != "")
    reported = F.col("organic_clicks").isNotNull()
    grouped = rows.groupBy("search_term").agg(
        sum_money("spend").alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        sum_money("conversions").alias("conversions"),
        F.coalesce(sum_money(F.when(F.col("conversions") == 0, F.col("spend"))), F.lit(0).cast(MONEY)).alias(
            "wasted_spend"
        ),
        F.sum(F.when(reported, F.col("organic_clicks"))).alias("_org"),
        F.sum(F.when(reported, F.col("clicks"))).alias("_paid"),
    )
    den = F.col("_org") + F.col("_paid")
    share = F.when(den.isNotNull() & (den != 0), F.col("_org") / den)
    return grouped.select("search_term", "spend", "clicks", "conversions", "wasted_spend", share.alias("organic_share"))


def _latest(spark: SparkSession, landing: str, columns: list[str]) -> DataFrame:
    return latest_query_rows(read_landed(spark, landing, "query_report_rows"), columns)


def search_terms_job(spark: SparkSession, landing: str) -> DataFrame:
    return search_terms(_latest(spark, landing, TERM_COLUMNS))


def paid_organic_job(spark: SparkSession, landing: str) -> DataFrame:
    return paid_organic(_latest(spark, landing, PAID_ORGANIC_COLUMNS))


def search_term_audit_job(spark: SparkSession, landing: str) -> DataFrame:
    return search_term_audit(_latest(spark, landing, AUDIT_COLUMNS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.

_LATEST_QUERY_ROWS_SQL = """
SELECT * RENAME (report_date AS date) FROM query_report_rows
QUALIFY row_number() OVER (PARTITION BY account_id, report_date, campaign_id, ad_group_id, search_term
                           ORDER BY pulled_at DESC, row_id DESC) = 1
"""

SEARCH_TERMS_SQL = f"""
SELECT account_id, date, campaign_id, campaign_name, ad_group_id, ad_group_name, search_term, status,
  impressions, clicks, (cost_micros::DECIMAL(38,6) / 1000000)::DECIMAL(20,6) AS spend,
  conversions::DECIMAL(20,6) AS conversions, conversions_value::DECIMAL(20,6) AS revenue
FROM ({_LATEST_QUERY_ROWS_SQL})
"""

PAID_ORGANIC_SQL = f"""
SELECT account_id, date, campaign_id, campaign_name, ad_group_id, search_term,
  impressions AS paid_impressions, clicks AS paid_clicks, organic_impressions, organic_clicks
FROM ({_LATEST_QUERY_ROWS_SQL})
"""

SEARCH_TERM_AUDIT_SQL = f"""
WITH r AS (
  SELECT lower(trim(regexp_replace(search_term, '[\\s\\x{{0B}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'))) AS term,
    (cost_micros::DECIMAL(38,6) / 1000000)::DECIMAL(20,6) AS spend, clicks,
    conversions::DECIMAL(20,6) AS conversions, organic_clicks
  FROM ({_LATEST_QUERY_ROWS_SQL})
)
SELECT term AS search_term, sum(spend)::DECIMAL(20,6) AS spend, sum(clicks)::BIGINT AS clicks,
  sum(conversions)::DECIMAL(20,6) AS conversions,
  coalesce(sum(spend) FILTER (WHERE conversions = 0), 0)::DECIMAL(20,6) AS wasted_spend,
  CASE WHEN sum(organic_clicks) FILTER (WHERE organic_clicks IS NOT NULL)
          + sum(clicks) FILTER (WHERE organic_clicks IS NOT NULL) <> 0
       THEN (sum(organic_clicks) FILTER (WHERE organic_clicks IS NOT NULL))::DOUBLE
          / (sum(organic_clicks) FILTER (WHERE organic_clicks IS NOT NULL)
             + sum(clicks) FILTER (WHERE organic_clicks IS NOT NULL)) END AS organic_share
FROM r WHERE term <> '' GROUP BY term
"""
