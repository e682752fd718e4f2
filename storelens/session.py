"""Spark session settings the jobs rely on, and the shared checkpoint folder.

Every job is a lazy DataFrame plan; nothing here starts work. The settings
pin what the results depend on: UTC as the session zone (dates are taken in
UTC), ANSI mode (bad casts fail loudly unless a ``try_`` function is used)
and adaptive execution (runtime coalescing of small shuffle partitions and
splitting of skewed join partitions).
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

#: Settings every session running these jobs should carry.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # rows go to Python a few megabytes at a time; the default counts rows, however long their texts are
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # lets text decoding use the JVM's Windows-1252 charset, which vendor exports made on Windows are in
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(
    app_name: str = "storelens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of
    shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Where neither is set, a session that runs in one process gets a temporary
    folder. On a cluster such a folder would not survive the loss of an
    executor, so there a missing setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\[\]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running stateful jobs"
        )
    return root.rstrip("/")
