"""Saving merged tables.

A merge reads the stored table it replaces, and Spark refuses to overwrite a
path it is reading. The merged plan is therefore written once to a work table
in the shared checkpoint folder (which also cuts the lineage, so a lost
executor recomputes from that table rather than from the sources), then
copied over the touched partitions of the stored table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storelens.session import checkpoint_root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a work table under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex}"


def save_merged(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` over ``path`` (touched partitions only) via a work table.

    ``scope`` lists the partition values ``df`` replaces. Dynamic partition
    overwrite only replaces partitions that receive rows, so when a scoped
    partition ends up with none, the table is rewritten whole from the
    untouched partitions and the staged merge instead (a rare case: a key
    that moved out of a partition it was alone in).
    """
    from pyspark.sql import functions as F

    from storelens.operators.maintenance import read_table

    staging = work_path(spark, "merge")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)  # a merge without rows leaves no file to tell it
    emptied = False
    if scope is not None and partition_by:
        cols = list(partition_by)
        # one row per scoped partition value at most, so this is a small list
        emptied = scope.select(*cols).distinct().join(staged.select(*cols).distinct(), cols, "left_anti").limit(1) \
            .count() > 0
    if emptied:
        current = spark.read.parquet(path)
        kept = current.join(F.broadcast(scope.select(*partition_by).distinct()), list(partition_by), "left_anti")
        whole = work_path(spark, "rewrite")
        kept.unionByName(staged, allowMissingColumns=True).write.mode("overwrite").partitionBy(*partition_by) \
            .parquet(whole)
        spark.read.parquet(whole).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(*partition_by).parquet(path)
        return spark.read.parquet(path)
    out = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)
    stored = read_table(spark, path)
    return spark.createDataFrame([], df.schema) if stored is None else stored


def upsert_partitioned(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    partition_col: str,
    synced_at=None,
) -> DataFrame:
    """Upsert ``batch`` into the table at ``path`` partitioned by ``partition_col``.

    A key whose partition value changed (an order re-dated into another
    month) must leave its old partition, so the partitions rewritten are
    those the batch writes to plus those currently holding any of the
    batch's keys. The second set is found with a semi-join that reads only
    the key and partition columns; every other partition is left untouched.
    """
    from pyspark.sql import functions as F

    from storelens.operators.maintenance import read_table, upsert

    stored = read_table(spark, path)
    if stored is None:
        return save_merged(spark, upsert(None, batch, key, synced_at=synced_at), path, partition_by=[partition_col])
    keys = batch.select(*key).distinct()
    holding = stored.select(*key, partition_col).join(keys, list(key), "left_semi").select(partition_col)
    touched = batch.select(partition_col).union(holding).distinct()
    scope = stored.join(F.broadcast(touched), partition_col, "left_semi")
    merged = upsert(scope, batch, key, synced_at=synced_at)
    return save_merged(spark, merged, path, partition_by=[partition_col], scope=touched)
