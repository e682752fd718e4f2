"""As-of join: the next event of the same key on or after a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event(rows: DataFrame, events: DataFrame, key: str, day: str, at: str, carry: Sequence[str]) -> DataFrame:
    """``rows`` with ``at`` and ``carry`` of the first event of their ``key`` on or after their ``day``; NULL without one.

    Equal times go to the smaller ``carry``. Events are first cut to the first
    of each key and day, and the days asked for are looked up once each. So the
    window over a key holds at most two rows per calendar day, however many
    events or rows the key has.
    """
    firsts = events.where(F.col(at).isNotNull()).groupBy(key, F.to_date(at).alias("_day")).agg(
        F.min(F.struct(at, *carry)).alias("_event"))
    asked = rows.select(key, F.col(day).alias("_day")).where(F.col(key).isNotNull() & F.col("_day").isNotNull()).distinct()
    days = firsts.unionByName(asked.withColumn("_event", F.lit(None).cast(firsts.schema["_event"].dataType)))
    ahead = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = days.withColumn("_next", F.min("_event").over(ahead)).where(F.col("_event").isNull()).select(key, F.col("_day").alias(day), "_next")
    return rows.join(found, [key, day], "left").select(*rows.columns, "_next.*")
