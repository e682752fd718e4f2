"""Web analytics day facts: channels, products, landing pages and new versus
returning visitors per ad campaign.

Report rows carry positional ``dimension_values`` and ``metric_values`` text
arrays in the order the report asked for them. They are turned into named,
typed columns with array access (no Python per row). A re-pulled day replaces
only the (property, day) pairs present in the new batch, so a channel that
vanished from a restated day disappears while unreported days survive
(:func:`storelens.operators.maintenance.replace_observed`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.cleaning import date_from
from storelens.functions.choose import latest_per_key
from storelens.functions.values import round_double, safe_ratio
from storelens.operators.maintenance import replace_observed
from storelens.sources.landed import read_landed

#: The campaign a session without an ad campaign is reported under.
NOT_SET = "(not set)"

#: Report layouts: dimensions, then metrics; ``int`` metrics are counts.
CHANNELS = (["date", "channel"],
            [("sessions", "int"), ("users", "int"), ("new_users", "int"), ("engaged_sessions", "int"),
             ("conversions", "double"), ("purchases", "int"), ("first_time_purchasers", "int"), ("revenue", "double")])
PRODUCTS = (["date", "item_id", "item_name"],
            [("items_viewed", "int"), ("items_added_to_cart", "int"), ("items_purchased", "int"),
             ("item_revenue", "double")])
LANDING_PAGES = (["date", "landing_page"],
                 [("sessions", "int"), ("engaged_sessions", "int"), ("conversions", "double"),
                  ("purchases", "int"), ("revenue", "double")])
CAMPAIGN_VISITORS = (["date", "campaign_name", "visitor_type"],
                     [("sessions", "int"), ("users", "int"), ("new_users", "int"), ("transactions", "int"),
                      ("purchase_revenue", "double"), ("first_time_purchasers", "int")])

#: Items need more views than this on a day (or a purchase) to be kept.
ITEM_MIN_VIEWS = -1
#: Landing pages need strictly more sessions than this on a day to be kept.
LANDING_PAGE_MIN_SESSIONS = -1


def positional(rows: DataFrame, dimensions: Sequence[str], metrics: Sequence[tuple[str, str]]) -> DataFrame:
    """Named columns from positional value arrays.

    The ``date`` dimension (``yyyyMMdd``) becomes a date. Metrics parse as
    doubles with blanks read as 0; count metrics then truncate to integers,
    as the report's own numbers are floats for every metric.
    """
    dims = []
    for i, name in enumerate(dimensions):
        v = F.get(F.col("dimension_values"), i)
        dims.append((date_from(v, "yyyymmdd") if name == "date" else v).alias(name))
    mets = []
    for i, (name, kind) in enumerate(metrics):
        v = F.coalesce(F.trim(F.get(F.col("metric_values"), i)).try_cast("double"), F.lit(0.0))
        mets.append((v.cast("bigint") if kind == "int" else v).alias(name))
    return rows.select("property_id", *dims, *mets)


def channel_metrics(rows: DataFrame) -> DataFrame:
    """Day × channel-group facts."""
    return positional(rows, *CHANNELS)


def products(rows: DataFrame, min_views: int = ITEM_MIN_VIEWS) -> DataFrame:
    """Item-days that sold, or had more than ``min_views`` views."""
    out = positional(rows, *PRODUCTS)
    return out.where((F.col("items_purchased") > 0) | (F.col("items_viewed") > min_views))


def landing_pages(rows: DataFrame, min_sessions: int = LANDING_PAGE_MIN_SESSIONS) -> DataFrame:
    """Landing-page days with strictly more than ``min_sessions`` sessions."""
    return positional(rows, *LANDING_PAGES).where(F.col("sessions") > min_sessions)


def campaign_visitors(rows: DataFrame) -> DataFrame:
    """Ad campaign × visitor type × day; the ``(not set)`` campaign is dropped,
    a ``(not set)`` visitor type is kept (it is a real, unclassified slice)."""
    return positional(rows, *CAMPAIGN_VISITORS).where(F.col("campaign_name") != NOT_SET)


def load_day_facts(target: DataFrame | None, batch: DataFrame, synced_at=None) -> DataFrame:
    """Merge a batch of day facts, replacing the (property, day) pairs it reports."""
    return replace_observed(target, batch, ["property_id", "date"], synced_at)


def new_visitor_share(visitors: DataFrame) -> DataFrame:
    """Share of users that are new, returning and unclassified, per campaign.

    Visitor types other than ``new`` and ``returning`` count as unclassified.
    Shares divide by the campaign's total users (0 when there are none).
    """
    vt = F.lower(F.trim(F.col("visitor_type")))
    users = F.coalesce(F.col("users"), F.lit(0))

    def part(cond):
        return F.sum(F.when(cond, users).otherwise(F.lit(0)))

    agg = visitors.groupBy("property_id", "campaign_name").agg(
        part(vt == "new").alias("new_users"),
        part(vt == "returning").alias("returning_users"),
        part(vt.isNull() | ~vt.isin("new", "returning")).alias("unclassified_users"),
        F.sum(users).alias("users"),
        F.sum(F.coalesce(F.col("sessions"), F.lit(0))).alias("sessions"),
    )
    return agg.select(
        "*",
        *[round_double(safe_ratio(c, "users"), 6).alias(c.replace("_users", "_share"))
          for c in ["new_users", "returning_users", "unclassified_users"]],
    )


#: Count measures of the landed day reports; revenue is the only other one.
COUNTS = ["sessions", "users", "new_users", "engaged_sessions", "first_time_purchasers", "items_viewed",
          "items_added_to_cart", "purchases"]


def observed_days(rows: DataFrame) -> DataFrame:
    """Typed facts of landed day reports, from the latest pull of each report, property and day.

    A day that is pulled again may list other channels, items, pages or
    campaigns, so the new pull replaces the earlier one as a whole. Counts may
    arrive as ``12.0``; a blank is 0, and a measure that a report lacks stays
    NULL.
    """
    scope = ["report", "property_id", "day"]
    pulls = rows.groupBy(*scope).agg(F.max("pulled_at").alias("pulled_at"))
    latest = latest_per_key(rows.join(pulls, [*scope, "pulled_at"], "left_semi"), [*scope, "dimension", "visitor_type"], ["row_id"])

    def number(name: str):
        text = F.trim(name)
        return F.when(text == "", F.lit(0.0)).otherwise(text.try_cast("double"))

    return latest.select("report", "property_id", date_from("day", "yyyymmdd").alias("date"), "dimension", "visitor_type",
                         *(number(c).cast("bigint").alias(c) for c in COUNTS), number("revenue").alias("revenue"))


def web_analytics_job(spark: SparkSession, landing: str) -> DataFrame:
    """Channel, product, landing-page and campaign visitor facts per day."""
    return observed_days(read_landed(spark, landing, "web_analytics_rows"))


def new_visitor_share_job(spark: SparkSession, landing: str) -> DataFrame:
    """Share of new, returning and unclassified visitors of every ad campaign."""
    rows = read_landed(spark, landing, "web_analytics_rows").where(F.col("report") == "campaign_visitor")
    campaigns = observed_days(rows).withColumnRenamed("dimension", "campaign_name")
    return new_visitor_share(campaigns.where(F.col("campaign_name") != NOT_SET))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.

_NUMBER = "CASE WHEN trim({0}) = '' THEN 0 ELSE try_cast(trim({0}) AS DOUBLE) END"
WEB_ANALYTICS_SQL = f"""
SELECT report, property_id, strptime(day, '%Y%m%d')::DATE AS date, dimension, visitor_type,
  {", ".join(f"trunc({_NUMBER.format(c)})::BIGINT AS {c}" for c in COUNTS)}, {_NUMBER.format("revenue")} AS revenue
FROM web_analytics_rows
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY report, property_id, day)
  AND row_number() OVER (PARTITION BY report, property_id, day, dimension, visitor_type, pulled_at ORDER BY row_id DESC) = 1
"""
NEW_VISITOR_SHARE_SQL = f"""
WITH facts AS ({WEB_ANALYTICS_SQL}), sums AS (
  SELECT property_id, dimension AS campaign_name,
    coalesce(sum(users) FILTER (visitor_type = 'new'), 0) AS new_users,
    coalesce(sum(users) FILTER (visitor_type = 'returning'), 0) AS returning_users,
    coalesce(sum(users) FILTER (visitor_type IS NULL OR visitor_type NOT IN ('new', 'returning')), 0) AS unclassified_users,
    coalesce(sum(users), 0) AS users, coalesce(sum(sessions), 0) AS sessions
  FROM facts WHERE report = 'campaign_visitor' AND dimension <> '(not set)' GROUP BY ALL
)
SELECT *, {", ".join(f"CASE WHEN users = 0 THEN 0 ELSE round({c}_users / users, 6) END AS {c}_share" for c in ("new", "returning", "unclassified"))}
FROM sums
"""
