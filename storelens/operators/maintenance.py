"""Table maintenance: how a stored table absorbs a re-pulled batch.

Each rule is a pure ``(target, batch) -> DataFrame`` plan; saving it is an
ordinary Parquet write of the partitions it touches (see :func:`save_table`).
Parquet has no ``MERGE``, so merges are anti-joins plus unions. Keys are
compared null-safely, because vendors leave key parts empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.choose import latest_per_key


def _null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def _stamp(df: DataFrame, synced_at: dt.datetime | str | None) -> DataFrame:
    if synced_at is None:
        return df
    return df.withColumn("synced_at", F.lit(synced_at).cast("timestamp"))


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column] | None = None,
    synced_at: dt.datetime | str | None = None,
) -> DataFrame:
    """Whole-row replace by key; the batch's winner per key replaces the stored row.

    Within the batch the row with the greatest ``order`` wins (a batch must
    carry an explicit order when it may repeat a key). Columns the batch
    lacks are reset to NULL, and columns that only the batch has are added. An empty batch leaves the target as it is.
    """
    batch = _stamp(batch, synced_at)
    if order is not None:
        batch = latest_per_key(batch, key, order)
    if target is None:
        return batch
    keys = batch.select(*key).distinct()
    kept = target.join(keys, _null_safe_on(target, keys, key), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def replace_scope(
    target: DataFrame | None, batch: DataFrame, scope: DataFrame, synced_at=None
) -> DataFrame:
    """Delete every target row inside the requested scope, then insert the batch.

    ``scope`` lists the requested scope values (weeks, months, days or source
    files) in columns named like the target's; an empty batch therefore
    empties its scope. The scope is a list of requested periods or files, so
    it is small.
    """
    batch = _stamp(batch, synced_at)
    if target is None:
        return batch
    cols = scope.columns
    kept = target.join(F.broadcast(scope.distinct()), _null_safe_on(target, scope, cols), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def replace_observed(
    target: DataFrame | None, batch: DataFrame, scope_cols: Sequence[str], synced_at=None
) -> DataFrame:
    """Replace only the scope values present in the batch.

    Withdrawn dimension values of a re-loaded day vanish, while days the batch
    does not report survive.
    """
    batch = _stamp(batch, synced_at)
    if target is None:
        return batch
    seen = batch.select(*scope_cols).distinct()
    kept = target.join(seen, _null_safe_on(target, seen, scope_cols), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def replace_children(
    target: DataFrame | None, parents: DataFrame, children: DataFrame, fk: str, synced_at=None
) -> DataFrame:
    """Replace all child rows of every incoming parent, including parents now childless."""
    children = _stamp(children, synced_at)
    if target is None:
        return children
    ids = parents.select(F.col(fk)).distinct()
    kept = target.join(ids, on=fk, how="left_anti")
    return kept.unionByName(children, allowMissingColumns=True)


def add_snapshot(
    target: DataFrame | None, batch: DataFrame, key: Sequence[str], day: str | dt.date,
    day_col: str = "snapshot_date",
) -> DataFrame:
    """Stamp current state with a day; a same-day rerun replaces, other days accumulate."""
    dated = batch.withColumn(day_col, F.lit(day).cast("date"))
    return upsert(target, dated, [day_col, *[k for k in key if k != day_col]])


def mirror(
    target: DataFrame | None, batch: DataFrame, key: Sequence[str], complete: bool,
    order: Sequence[str | Column] | None = None, synced_at=None,
) -> DataFrame:
    """Upsert, and after a complete pass also drop stored rows the pass did not see.

    A partial pass (interrupted paging) must not delete anything, so it only
    upserts. After a complete pass the batch is the whole current state.
    """
    if complete:
        batch = _stamp(batch, synced_at)
        return latest_per_key(batch, key, order) if order is not None else batch
    return upsert(target, batch, key, order, synced_at)


def replace_or_merge(
    target: DataFrame | None, batch: DataFrame, source_col: str, source: str, complete: bool,
    key: Sequence[str], order: Sequence[str | Column] | None = None, synced_at=None,
) -> DataFrame:
    """Load one source's rows of a table that several sources feed.

    A complete pull replaces that source's rows, a partial pull merges into
    them by ``key``, and an empty pull changes nothing (an empty answer is not
    taken as "everything was removed"). Other sources' rows are untouched.
    """
    batch = batch.withColumn(source_col, F.lit(source))
    if target is None:
        return upsert(None, batch, key, order, synced_at)
    if complete:
        has_rows = batch.select(F.lit(1).alias("_one")).limit(1)
        scope = has_rows.select(F.lit(source).alias(source_col))
        batch = _stamp(batch, synced_at)
        if order is not None:
            batch = latest_per_key(batch, key, order)
        return replace_scope(target, batch, scope)
    return upsert(target, batch, key, order, synced_at)


def upsert_keep(
    target: DataFrame | None, batch: DataFrame, key: Sequence[str], keep: Sequence[str] = ("first_seen_at",),
    order: Sequence[str | Column] | None = None, synced_at=None,
) -> DataFrame:
    """Upsert that updates every column except ``keep``, which keeps its stored value.

    New keys take ``keep`` from the batch (for ``first_seen_at``, the time the
    row was first seen).
    """
    batch = _stamp(batch, synced_at)
    if order is not None:
        batch = latest_per_key(batch, key, order)
    if target is None:
        return batch
    old = target.select(*[F.col(k).alias(f"_k_{k}") for k in key], *[F.col(c).alias(f"_old_{c}") for c in keep])
    on = None
    for k in key:
        part = batch[k].eqNullSafe(old[f"_k_{k}"])
        on = part if on is None else on & part
    merged = batch.join(old, on, "left").select(
        *[F.coalesce(F.col(f"_old_{c}"), F.col(c)).alias(c) if c in keep else F.col(c) for c in batch.columns]
    )
    keys = batch.select(*key).distinct()
    kept = target.join(keys, _null_safe_on(target, keys, key), "left_anti")
    return kept.unionByName(merged, allowMissingColumns=True).select(*target.columns)


def capture_changes(
    previous: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    day: str | dt.date,
) -> DataFrame:
    """Rows for keys seen for the first time or whose tracked fields moved.

    NULL equals NULL. Rows without a key are skipped. ``previous`` must be read
    before the stored snapshot is overwritten.
    """
    current = current.where(F.col(key).isNotNull())
    out_cols = [key, *tracked]
    if previous is None:
        changed = current
    else:
        prev = previous.select(
            F.col(key).alias("_pk"), *[F.col(c).alias(f"_p_{c}") for c in tracked], F.lit(True).alias("_seen")
        )
        joined = current.join(prev, current[key] == prev["_pk"], "left")
        moved = None
        for c in tracked:
            diff = ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
            moved = diff if moved is None else moved | diff
        changed = joined.where(F.col("_seen").isNull() | moved)
    return changed.select(*out_cols, F.lit(day).cast("date").alias("observed_date"))


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Bring old or partial rows to the current schema, by column name.

    Columns are matched ignoring case. Missing columns are added with their
    default (NULL unless given), present ones keep their values cast to the
    declared type, extra columns are dropped and the column order follows the
    schema.
    """
    defaults = defaults or {}
    have = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write a maintained table; with partitions only the touched ones are replaced.

    The session runs dynamic partition overwrite, so partitions absent from
    ``df`` keep their files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a maintained table, or ``None`` when it was never written or has no rows left."""
    try:
        return spark.read.parquet(path)
    except Exception as err:  # the path does not exist yet, or holds no file
        if any(reason in str(err) for reason in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise
