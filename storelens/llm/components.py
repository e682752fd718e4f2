"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.shared_files import remove_folder
from storelens.llm.texts import work_folder


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    With ``larger_only``, all neighbours are looked at and the larger ones
    relinked; otherwise only smaller neighbours count, and the node itself
    moves with them.
    """
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("least"))
    if larger_only:
        smallest = smallest.select("a", F.least("a", "least").alias("least"))
        return around.filter(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    others = around.join(smallest, "a").filter(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionAll(smallest.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``(a, b)``.

    Nodes are relinked to ever smaller neighbours until each hangs on the
    smallest of its component; the number of passes grows with the logarithm
    of a component's size. No node's neighbours are gathered in one place. The
    edges of a pass are deleted once the next ones are written.
    """
    spark = edges.sparkSession

    def written(rows: DataFrame) -> tuple[DataFrame, str]:
        path = work_folder(spark, "edges")
        rows.distinct().write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path), path

    edges, path = written(edges.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        last = path
        edges, path = written(_towards_smallest(_towards_smallest(edges, True).distinct(), False))
        remove_folder(last)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        before = now
