"""Email and SMS results per campaign and per automated flow.

Results arrive per message variant (campaigns) or per flow, channel and month.
Counts are summed over variants first and every rate is derived from the
sums; rates are never averaged or added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.values import round_double, safe_ratio
from storelens.sources.landed import read_landed

COUNTS = [
    "recipients", "delivered", "opens_unique", "clicks_unique", "conversions", "conversion_uniques",
    "unsubscribes", "bounced", "spam_complaints",
]
FLOW_COUNTS = COUNTS[:6]


def _sums(counts):
    return [F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in counts] + [
        F.sum(F.coalesce("conversion_value", F.lit(0.0))).cast("double").alias("revenue")
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Rates from summed counts; a zero denominator gives 0."""
    def r6(n, d):
        return round_double(safe_ratio(n, d), 6)

    return df.select(
        "*",
        r6("opens_unique", "delivered").alias("open_rate"),
        r6("clicks_unique", "delivered").alias("click_rate"),
        r6("conversion_uniques", "delivered").alias("conversion_rate"),
        r6("revenue", "recipients").alias("revenue_per_recipient"),
        round_double(safe_ratio("revenue", "conversions"), 4).alias("average_order_value"),
        r6("clicks_unique", "opens_unique").alias("click_to_open_rate"),
    )


def email_campaigns(stats: DataFrame) -> DataFrame:
    """One row per campaign, summed over its message variants."""
    rows = stats.where(F.col("object_type") == "campaign")
    grouped = rows.groupBy(F.col("object_id").alias("campaign_id")).agg(
        F.min_by(F.struct(F.col("object_name").alias("name"), F.col("send_channel").alias("channel"), "send_time"),
                 "stat_id").alias("_m"),
        *_sums(COUNTS),
    )
    return with_rates(grouped.select("campaign_id", "_m.name", "_m.channel", "_m.send_time", *COUNTS, "revenue"))


def email_flows(stats: DataFrame) -> DataFrame:
    """One row per flow, channel and month, summed over the group's rows."""
    rows = stats.where(F.col("object_type") == "flow")
    grouped = rows.groupBy(
        F.col("object_id").alias("flow_id"), F.col("send_channel").alias("channel"), "month_start"
    ).agg(F.min_by("object_name", "stat_id").alias("name"), *_sums(FLOW_COUNTS))
    return with_rates(grouped)


def _at(arr: str, i):
    """Element ``i`` (0-based) of a parallel series; a short or missing series reads as NULL."""
    return F.try_element_at(F.col(arr), i + 1)


def audience_growth(series: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Segment-month rows from parallel monthly series.

    ``series`` has ``segment_id``, ``date_times`` and the four member series
    (``total_members``, ``members_added``, ``members_removed``,
    ``net_members_changed``). Months where all four are zero or missing are
    dropped (the segment did not exist yet). ``names`` maps ids to names.
    """
    counts = ["total_members", "members_added", "members_removed", "net_members_changed"]
    rows = series.where(F.coalesce(F.col("segment_id"), F.lit("")) != "").select(
        "segment_id", F.posexplode("date_times").alias("i", "dt"), *counts
    )
    out = rows.select(
        "segment_id", F.to_date(F.concat(F.substring("dt", 1, 7), F.lit("-01"))).alias("month_start"),
        *[F.expr(f"try_element_at({c}, i + 1)").cast("bigint").alias(c) for c in counts],
    ).where(F.exists(F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in counts]), lambda x: x != 0))
    if names is not None:
        out = out.join(names.select("segment_id", "name"), "segment_id", "left")
    else:
        out = out.withColumn("name", F.lit(None).cast("string"))
    return out.select(F.col("segment_id").alias("audience_id"), F.lit("segment").alias("audience_type"), "name",
                      "month_start", *counts)


def channel_name(c) -> Column:
    """``$email_channel`` → ``email``; a blank channel is ``unattributed``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit("unattributed")).otherwise(
        F.regexp_replace(F.regexp_replace(c, "^[$]+", ""), "_channel", ""))


def attributed_groups(responses: DataFrame) -> DataFrame:
    """Aggregate responses (``dates`` and ``data`` of dimension groups) as one row per group.

    A group's id is its first dimension value; a group without one is ``''``.
    """
    groups = responses.select("dates", F.inline("data"))
    return groups.select(
        F.coalesce(F.get(F.col("dimensions"), 0), F.lit("")).alias("dimension_id"), "dates",
        F.col("measurements.count").alias("count"), F.col("measurements.unique").alias("unique"),
        F.col("measurements.sum_value").alias("sum_value"),
    )


def attributed_daily(groups: DataFrame, dimension_type: str, flows: DataFrame | None = None) -> DataFrame:
    """Day × channel (or × flow) conversions, unique conversions and revenue.

    ``groups`` has ``dates`` and, per dimension value, ``dimension_id`` with
    parallel ``count``, ``unique`` and ``sum_value`` series. A short series
    reads as 0; cells where all three are 0 are dropped. Channels get a clean
    name; a blank flow id is attributed to campaigns (``campaign/unattributed``).
    """
    rows = groups.select(
        F.coalesce(F.col("dimension_id"), F.lit("")).alias("dimension_id"),
        F.posexplode("dates").alias("i", "d"), "count", "unique", "sum_value",
    ).select(
        F.to_date(F.substring("d", 1, 10)).alias("date"), "dimension_id",
        F.coalesce(F.expr("try_element_at(`count`, i + 1)"), F.lit(0)).cast("bigint").alias("conversions"),
        F.coalesce(F.expr("try_element_at(`unique`, i + 1)"), F.lit(0)).cast("bigint").alias("conversion_uniques"),
        round_double(F.coalesce(F.expr("try_element_at(sum_value, i + 1)"), F.lit(0.0)).cast("double"), 4).alias("revenue"),
    ).where((F.col("conversions") != 0) | (F.col("conversion_uniques") != 0) | (F.col("revenue") != 0))
    if dimension_type == "channel":
        named = rows.withColumn("dimension_name", channel_name("dimension_id"))
    elif dimension_type == "flow":
        names = flows.select(F.col("flow_id").alias("dimension_id"), F.col("name").alias("_n")) \
            if flows is not None else None
        named = rows.join(names, "dimension_id", "left") if names is not None else rows.withColumn("_n", F.lit(None))
        named = named.withColumn(
            "dimension_name",
            F.when(F.col("dimension_id") == "", F.lit("campaign/unattributed")).otherwise(F.col("_n").cast("string")),
        ).drop("_n")
    else:
        raise ValueError(f"unknown dimension {dimension_type!r}")
    return named.select("date", F.lit(dimension_type).alias("dimension_type"), "dimension_id", "dimension_name",
                        "conversions", "conversion_uniques", "revenue")


def email_campaigns_job(spark: SparkSession, landing: str) -> DataFrame:
    return email_campaigns(read_landed(spark, landing, "email_message_stats"))


def email_flows_job(spark: SparkSession, landing: str) -> DataFrame:
    return email_flows(read_landed(spark, landing, "email_message_stats"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.


def _rates_sql() -> str:
    def r(n, d, places=6):
        return f"round(CASE WHEN coalesce({d}, 0) = 0 THEN 0.0 ELSE {n}::DOUBLE / {d} END, {places})"

    return ", ".join(
        [
            f"{r('opens_unique', 'delivered')} AS open_rate",
            f"{r('clicks_unique', 'delivered')} AS click_rate",
            f"{r('conversion_uniques', 'delivered')} AS conversion_rate",
            f"{r('revenue', 'recipients')} AS revenue_per_recipient",
            f"{r('revenue', 'conversions', 4)} AS average_order_value",
            f"{r('clicks_unique', 'opens_unique')} AS click_to_open_rate",
        ]
    )


EMAIL_CAMPAIGNS_SQL = f"""
WITH g AS (
  SELECT object_id AS campaign_id, arg_min(object_name, stat_id) AS name,
    arg_min(send_channel, stat_id) AS channel, arg_min(send_time, stat_id) AS send_time,
    {", ".join(f"sum(coalesce({c}, 0))::BIGINT AS {c}" for c in COUNTS)},
    sum(coalesce(conversion_value, 0))::DOUBLE AS revenue
  FROM email_message_stats WHERE object_type = 'campaign' GROUP BY object_id
)
SELECT *, {_rates_sql()} FROM g
"""

EMAIL_FLOWS_SQL = f"""
WITH g AS (
  SELECT object_id AS flow_id, send_channel AS channel, month_start, arg_min(object_name, stat_id) AS name,
    {", ".join(f"sum(coalesce({c}, 0))::BIGINT AS {c}" for c in FLOW_COUNTS)},
    sum(coalesce(conversion_value, 0))::DOUBLE AS revenue
  FROM email_message_stats WHERE object_type = 'flow' GROUP BY object_id, send_channel, month_start
)
SELECT *, {_rates_sql()} FROM g
"""
