"""Quality rules whose limits follow the corpus: documents far from their language and source go.

Each text gets a few counts (words, symbols, repeated lines, repeated
three-word runs). Two fixed rules reject texts that are too short or mostly
repetition. The others are judged together: per language and source, a
minimum-covariance-determinant estimate describes the bulk of the documents,
and a document whose transformed statistics lie too far from it, by
Mahalanobis distance, is rejected. Where a language has too few documents from
a source, they are compared with the whole language, and where the language is
too small as well, with the whole corpus.

The estimate starts from medians and absolute deviations and is then refined
by concentration steps: keep the ``SUPPORT`` share nearest to the current
centre, take its mean and covariance, repeat. Each step is a grouped aggregate
over three small rows per document, one for each of its groups, so a group may
hold any share of the corpus; only a mean and a covariance matrix per group pass
through Python.

Defined results: a null or empty text has no words and fails the length rule.
Null languages and sources form groups of their own. The corpus has an estimate
however small it is, so every document that passes the fixed rules has a
distance. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import as_bytes, read_table, slices, stored, word_block

#: Share of a group that the estimate rests on.
SUPPORT = 0.75
#: Concentration steps; the kept share hardly changes after a few.
STEPS = 3
#: Documents that a language, or its part from one source, needs for an estimate of its own.
SMALLEST_GROUP = 50
#: Squared distance beyond which a document is rejected.
CUTOFF = 60.0
#: Least variance of each transformed statistic, so that a constant one cannot reject tiny differences.
LEAST_VARIANCE = 0.04
FEATURES = ["word_length", "symbol_rate", "line_repeats", "word_repeats"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"

_SYMBOL = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SYMBOLS, np.uint8))
_CHAR_START = (np.arange(256) & 0xC0) != 0x80


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_texts(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The five counts of each text."""
    n = len(texts)
    out = {name: np.zeros(n, np.int64) for name in COUNTS}
    out["n_dup_lines"][:] = [_repeated_lines(t or b"") for t in texts]
    for low, high in slices(texts):
        block = word_block(texts[low:high])
        size = high - low
        span = slice(low, high)
        out["n_words"][span] = np.bincount(block.text, minlength=size)
        for name, marks in (("word_chars", _CHAR_START), ("n_symbols", _SYMBOL)):
            sums = np.concatenate([[0], np.cumsum(marks[block.data])])
            counted = sums[block.end] - sums[block.start]
            out[name][span] = np.bincount(block.text, weights=counted, minlength=size).astype(np.int64)
        first, hashes = block.windows(3)
        if not len(first):
            continue
        keys = hashes ^ (block.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, which, found = np.unique(keys, return_inverse=True, return_counts=True)
        covered = np.zeros(len(block.text) + 1, bool)
        for k in range(3):
            covered[first[found[which] > 1] + k] = True
        out["n_repeat_words"][span] = np.bincount(block.text[covered[:-1]], minlength=size)
    return out


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of every document with its counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_texts(as_bytes(batch.column(3)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(counts[c]) for c in COUNTS)], [*batch.schema.names[:3], *COUNTS])

    kept = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return kept.mapInArrow(count, schema)


def _features() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [
        F.log1p(F.col("word_chars") / words).alias("word_length"),
        F.log1p(20 * F.col("n_symbols") / words).alias("symbol_rate"),
        F.log1p(F.col("n_dup_lines").cast("double")).alias("line_repeats"),
        F.sqrt(F.col("n_repeat_words") / words).alias("word_repeats"),
    ]


def _moments() -> list[Column]:
    """Count, sums and sums of products, from which a mean and a covariance follow."""
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    return [F.count("*").alias("n"), F.array(*(F.sum(f) for f in FEATURES)).alias("sums"),
            F.array(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).alias("products")]


def _shape(n: float, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and inverse covariance of one group from its moments."""
    size = len(sums)
    centre = sums / n
    second = np.zeros((size, size))
    second[np.triu_indices(size)] = products
    second = second + np.triu(second, 1).T
    spread = second / n - np.outer(centre, centre)
    return centre, np.linalg.inv(spread + LEAST_VARIANCE * np.eye(size))


def _shapes(moments: DataFrame) -> DataFrame:
    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_shape(n, np.asarray(s), np.asarray(p)) for n, s, p in zip(frame.n, frame.sums, frame.products)]
            yield pd.DataFrame({"group": frame.group, "centre": [c for c, _ in found], "inverse": [m.ravel() for _, m in found]})

    return moments.mapInPandas(solve, "group string, centre array<double>, inverse array<double>")


def _groups() -> list[Column]:
    """Names of a document's groups, the narrowest first: its language and source, its language, the corpus."""
    groups = {"source": ["lang", "source"], "language": ["lang"], "corpus": []}
    return [F.to_json(F.struct(F.lit(name).alias("group"), *columns)) for name, columns in groups.items()]


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    away = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    size = len(FEATURES)
    return sum((away[i] * away[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def robust_shapes(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance per group, from the most concentrated share."""
    members = rows.select(F.explode(F.array(*_groups())).alias("group"), *FEATURES)
    middle = members.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(f, 0.5).alias(f"m_{f}") for f in FEATURES))
    middle = middle.filter((F.col("n") >= SMALLEST_GROUP) | (F.col("group") == _groups()[-1]))
    size = len(FEATURES)
    identity = F.array(*(F.lit(float(i == j)) for i in range(size) for j in range(size)))
    shapes = stored(middle.select("group", F.array(*(F.col(f"m_{f}") for f in FEATURES)).alias("centre"), identity.alias("inverse")), "group-shapes")
    for _ in range(STEPS):
        measured = members.join(shapes, "group").select("group", _distance().alias("distance"))
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", SUPPORT, 10_000).alias("limit"))
        # stored, the few limits are known to be small and go to the members, which stay where they are
        limited = stored(shapes.join(limits, "group"), "group-limits")
        inner = members.join(limited, "group").filter(_distance() <= F.col("limit"))
        shapes = stored(_shapes(inner.groupBy("group").agg(*_moments())), "group-shapes")
    return shapes


def _measured(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """``rows`` with their distance from the narrowest of their groups that has an estimate."""
    names = [f"group_{k}" for k in range(len(_groups()))]
    found = rows.select("*", *(group.alias(name) for group, name in zip(_groups(), names)))
    for name in names:
        found = found.join(shapes.select(F.col("group").alias(name), F.struct("centre", "inverse").alias(f"{name}_shape")), name, "left")
    shape = F.coalesce(*(F.col(f"{name}_shape") for name in names))
    return found.select(*rows.columns, shape["centre"].alias("centre"), shape["inverse"].alias("inverse")).withColumn("distance", _distance())


def judge_documents(docs: DataFrame) -> DataFrame:
    """Each document's counts, whether the fixed rules fail it, its distance, and the verdict ``kept``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(with_counts(docs).withColumn("base_failed", failed).select("*", *_features()), "document-counts")
    judged = _measured(rows, robust_shapes(rows.filter(~F.col("base_failed"))))
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance", "lang", "source")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every document of the corpus."""
    return judge_documents(read_table(spark, folder, "documents"))
