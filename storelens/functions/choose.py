"""Picking one winning record per key.

Vendors restate history, so the same key arrives many times. The winner is
chosen by an explicit ordering (for example pull time, then landing id) and
never by input order. ``latest_per_key`` is an aggregate, not a window: Spark
runs it as a partial hash aggregate on the map side (one candidate per key
and task leaves the task), so a hot key holding a third of the rows is
reduced before the shuffle rather than sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right (NULLs sort first, so a NULL never
    beats a value). ``columns`` limits the carried payload; by default every
    column is kept. NULL key values form their own group.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    payload = [c for c in columns if c not in key]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))])
    picked = (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_win"))
    )
    return picked.select(*key, *[F.col(f"_win.{c}").alias(c) for c in payload])
