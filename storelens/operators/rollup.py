"""Re-aggregating facts to coarser periods by the kind of each measure.

Counts and money add up; ratios and shares do not, so they are averaged over
the rows that report them (or recomputed from sums by the caller); distinct
counts cannot be re-aggregated at all. Amounts in different currencies are
never added, and period facts whose windows overlap would count the overlap
twice. The rollup refuses those cases instead of returning a wrong number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.cleaning import assign_periods

#: Measure kinds and how each re-aggregates.
KINDS = {
    "sum": "added",
    "ratio": "averaged over the rows that report it",
    "max": "largest value",
    "min": "smallest value",
    "distinct": "cannot be re-aggregated",
}


def rollup_metrics(
    df: DataFrame,
    measures: Mapping[str, str],
    by: Sequence[str],
    date_col: str = "date",
    grain: str = "week",
    currency_col: str | None = "currency",
    windows: tuple[str, str] | None = None,
) -> DataFrame:
    """Facts re-aggregated to ``grain`` periods (``week``, ``sunday_week``, ``month``).

    ``measures`` maps each measure column to its kind (see :data:`KINDS`).
    The output holds ``by``, ``period_start``, ``period_end``, a row count and
    one column per measure. A ``distinct`` measure, or a currency column that
    is not part of ``by``, raises ``ValueError``. Facts that cover a period instead of
    a day name its first and last day in ``windows``; periods of one group that
    overlap raise it, too.
    """
    bad = [m for m, k in measures.items() if k not in KINDS]
    if bad:
        raise ValueError(f"unknown measure kinds for {bad}")
    distinct = [m for m, k in measures.items() if k == "distinct"]
    if distinct:
        raise ValueError(f"distinct counts cannot be re-aggregated: {distinct}")
    if currency_col and currency_col in df.columns and currency_col not in by:
        raise ValueError(f"group by {currency_col!r}: amounts in different currencies cannot be added")
    if windows and not overlapping_windows(df, by, *windows).isEmpty():
        raise ValueError("periods of the same group overlap, so their sums would count days twice")
    labelled = assign_periods(df, date_col, grain)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m, kind in measures.items():
        if kind == "sum":
            aggs.append(F.sum(m).alias(m))
        elif kind == "ratio":
            aggs.append(F.avg(m).alias(m))
        elif kind == "max":
            aggs.append(F.max(m).alias(m))
        elif kind == "min":
            aggs.append(F.min(m).alias(m))
    return labelled.groupBy(*by, "period_start", "period_end").agg(*aggs)


def overlapping_windows(df: DataFrame, key: Sequence[str], start_col: str = "window_start",
                        end_col: str = "window_end") -> DataFrame:
    """Period facts whose window starts before an earlier window of the same key ended.

    Such rows must not be summed together. The window is per key, ordered by
    start, so each partition holds one key's periods.
    """
    earlier = Window.partitionBy(*key).orderBy(F.col(start_col), F.col(end_col)).rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(end_col).over(earlier)
    return df.select("*", prev_end.alias("previous_end")).where(F.col(start_col) <= F.col("previous_end"))
