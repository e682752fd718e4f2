"""How the filters of a corpus interact: what each one removes in every order they could run in.

A filter that runs late removes less than it would alone, so its worth depends
on the order. This audit answers for all orders at once without filtering a
single time:

1. Each document gets a bit mask of the filters it fails. Documents of a part
   of the corpus with the same mask fall into one cell, so at most 2 to the
   power of the number of filters remain of each part.
2. A cell is folded over the array of all orders: walking along an order, its
   documents are removed by the first filter they fail, are redundant for the
   later ones they fail, and are kept by the rest. That makes one struct of
   counts per order and step.
3. The structs of a part's cells are added element by element.

Defined results: a null text is an empty one. Documents without a language
form the part with the empty name. A document is a copy if the same text
stands under a smaller id; one without an id comes after all others, and rows
that repeat both id and text are equals, none the other's copy. Labels of a
document may repeat; it counts as good or toxic if any of them says so. Each
row of the documents counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import NO_ID, read_table

#: White space between words, as a class of a regular expression.
_SPACE = "[ \\\\x09-\\\\x0D]"
#: Failure condition of each filter on a text's figures; the letter is the filter's name in an order.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}
#: Counts in each struct of the fold.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_figures(docs: DataFrame) -> DataFrame:
    """``id``, ``part``, a digest of the text and the figures that the filters judge."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_capitals"),
        text.rlike("[#$%&*|]").alias("has_symbol"),
        F.expr(f"filter(split(coalesce(text, ''), '{_SPACE}+'), w -> w != '')").alias("words"),
    ).select("*", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct")).drop("words")


def mark_copies(figures: DataFrame) -> DataFrame:
    """Add ``is_copy``: whether a smaller id holds the same text.

    The join is on text and id together, so the rows of a text that very many
    documents share stay spread over the cluster.
    """
    first = figures.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    return figures.join(first, ["digest", "id"], "left").withColumn("is_copy", F.col("is_first").isNull()).drop("is_first", "digest")


def mask_cells(figures: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """Documents per part and mask of failed filters: all, good ones and toxic ones."""
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    mask = sum((F.when(F.expr(fails), 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    masked = figures.select("id", "part", mask.alias("mask")).join(marks, "id", "left")
    return masked.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).fillna(0, ["good", "toxic"])


def _fold(orders: Column, n_filters: int) -> Column:
    """One struct of counts per order and step for a cell, from its mask and weights."""
    zero = F.lit(0).cast("long")

    def along(order: Column) -> Column:
        def step(state: Column, bit: Column) -> Column:
            fails, gone = F.col("mask").bitwiseAND(bit) != 0, state["gone"]
            here = fails & ~gone
            counts = F.struct(
                F.when(fails | gone, zero).otherwise(F.col("n")).alias("kept"),
                F.when(here, F.col("n")).otherwise(zero).alias("removed"),
                F.when(fails & gone, F.col("n")).otherwise(zero).alias("redundant"),
                F.when(F.col("mask") == bit, F.col("n")).otherwise(zero).alias("unique_fails"),
                F.when(here, F.col("good")).otherwise(zero).alias("good_lost"),
                F.when(here, F.col("toxic")).otherwise(zero).alias("toxic_lost"),
            )
            return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

        none = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
        return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda state: state["steps"])

    return F.flatten(F.transform(orders, along))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """Counts per part of the corpus, order of the filters and step of that order.

    ``shapley`` is what the step's filter removes, summed over all orders.
    """
    orders = list(permutations(range(len(filters))))
    bits = F.array(*[F.array(*[F.lit(1 << k) for k in order]) for order in orders])
    folded = mask_cells(mark_copies(text_figures(docs)), labels, filters).select("part", _fold(bits, len(filters)).alias("steps"))

    def added(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS]))

    # a part has one cell per mask, so the list is short
    cells = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    summed = cells.select("part", F.aggregate(F.slice("cells", F.lit(2), F.size("cells")), F.col("cells")[0], added).alias("steps"))
    names = F.array(*[F.lit("".join(list(filters)[k] for k in order)) for order in orders])
    place, size = F.col("place"), len(filters)
    rows = summed.select("part", F.posexplode("steps").alias("place", "counts")).select(
        "part", names[F.expr(f"place div {size}").cast("int")].alias("filter_order"), (place % size + 1).cast("int").alias("step"), "counts.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    worth = rows.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return rows.withColumn("letter", letter).join(F.broadcast(worth), ["part", "letter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the five filters over the corpus, per language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
