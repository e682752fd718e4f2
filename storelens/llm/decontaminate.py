"""Find and remove benchmark passages in training texts.

Words are runs of letters and digits; A-Z count as a-z. A benchmark item is
the set of its windows of ``WINDOW`` consecutive words; a shorter item is one
window. Hashes of these windows form a set that every task holds while it
scans the windows of its documents. A hash that matches is verified by
comparing the words. Documents with a match can be dropped, or lose just the
words that lie in one.

The benchmark side is broadcast only up to ``BROADCAST_WINDOWS`` windows
(about 200 bytes each); a larger one is joined by hash instead.

Defined results: a null text, or one without words, has no hits; null
benchmark texts are ignored. Items that repeat an id count as one item. Rows
that repeat both id and text of a document share one row of findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import document_keys, read_table

WINDOW = 10
BROADCAST_WINDOWS = 1_000_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The same characters as ``SEPARATORS``, for regular expressions.
NO_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: All ASCII characters but letters and digits.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: Column) -> Column:
    """A text's words with A-Z as small letters."""
    # one pass of translate and a split at single spaces take half as long as a regular expression
    spaced = F.translate(text, CAPITALS + SEPARATORS, CAPITALS.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def _window_hash(words: str, start: Column | int, size: int) -> Column:
    """Hash of the ``size`` words from ``start`` on; places beyond the end count for nothing."""
    return F.xxhash64(*(F.get(words, start + k) for k in range(size)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``size``, ``hash``, words and items of every distinct benchmark window."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    windows = items.select("item", "size", "words", starts.alias("at")).select("item", "size", F.expr("slice(words, at, size)").alias("window"))
    return windows.groupBy("size", "window").agg(F.collect_set("item").alias("items"))


def _covered(hits: Column) -> Column:
    """Number of words in the union of some spans, given in order of their start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen: Column, hit: Column) -> Column:
        end = hit["start"] + hit["size"]
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], hit["start"]))).alias("n"))

    return F.aggregate(hits, start, add, lambda seen: seen["n"]).cast("long")


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: number of words, spans of words that lie in benchmark windows, and the items found.

    ``id`` and ``tag`` identify the document, see ``texts.document_keys``.
    """
    windows = benchmark_windows(benchmark).persist()
    counts = {row["size"]: row["count"] for row in windows.groupBy("size").count().collect()}
    worded = document_keys(docs).select("doc_id", "id", "tag", words_of(F.col("text")).alias("words"))
    found = None
    for size in sorted(counts) or [WINDOW]:
        known = windows.filter(F.col("size") == size).select("window", "items", _window_hash("window", F.lit(0), size).alias("hash"))
        if counts.get(size, 0) <= BROADCAST_WINDOWS:
            known = F.broadcast(known)
        scanned = worded.select("doc_id", "id", "tag", "words", F.posexplode_outer("words").alias("start", "word"))
        scanned = scanned.withColumn("scanned", _window_hash("words", F.col("start"), size))
        # the words are compared after the join, and only where a hash matched
        matched = scanned.join(known, F.col("scanned") == F.col("hash"), "left").filter(F.col("hash").isNotNull() | (F.coalesce("start", F.lit(0)) == 0))
        same = F.col("hash").isNotNull() & (F.slice("words", F.col("start") + 1, size) == F.col("window"))
        part = matched.select("doc_id", "id", "tag", F.size("words").alias("n_words"),
                              F.when(same, F.struct("start", F.lit(size).alias("size"))).alias("span"), F.when(same, F.col("items")).alias("items"))
        found = part if found is None else found.unionAll(part)
    per_document = found.groupBy("doc_id", "id", "tag").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return per_document.withColumn("n_hit", _covered(F.col("spans")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, unchanged."""
    hit = find_benchmark_words(docs, benchmark).filter(F.col("n_hit") > 0).select("id", "tag")
    return _with_findings(docs, hit, "left_anti").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def remove_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, without the words that lie in a benchmark window and what stands before each."""
    found = find_benchmark_words(docs, benchmark).filter(F.col("n_hit") > 0).select("id", "tag", "spans")
    joined = _with_findings(docs, found, "left")
    parts = F.regexp_extract_all(F.col("row.text"), F.lit(f"[{NO_WORD}]*[^{NO_WORD}]+|[{NO_WORD}]+$"), F.lit(0))
    inside = lambda at: F.exists("spans", lambda s: (at >= s["start"]) & (at < s["start"] + s["size"]))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(parts, lambda part, at: ~inside(at)), ""))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _with_findings(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Whole documents in a struct ``row``, joined with what was found in them."""
    packed = document_keys(docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), "row")
    return packed.join(found, ["id", "tag"], how)


def decontaminate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_benchmark_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
