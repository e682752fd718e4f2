"""Score text quality by the labels of the most similar labelled texts.

A text becomes counts of hashed byte triples, once as they stand and once with
letters and digits folded to their kind, which describes layout and symbols in
any language, and of words and lines that it repeats. A singular value
decomposition of the labelled texts turns the counts into latent-semantic
vectors of ``DIMENSIONS`` numbers.

The labelled vectors are broadcast (``SAMPLE_PER_LABEL`` texts of each label at
most, 2 MB). Each task multiplies its documents with all of them, a block at a
time, and lets the ``NEIGHBOURS`` nearest vote, each weighted by its cosine
similarity and by how many labelled texts of its label the sample left out.

Defined results: a null or empty text resembles nothing and scores 0. Labelled
rows without a label or a document are not learned from; with no labelled
text at all, every document scores 0.5. Rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.outlier_rules import count_texts
from storelens.llm.texts import as_bytes, held_out, read_table, slices

#: Labelled texts to learn from, per label.
SAMPLE_PER_LABEL = 2500
#: Texts among which the sample is picked, for each text in it; hashes spread so evenly that 1.2 does not fall short.
MARGIN = 1.2
DIMENSIONS = 48
NEIGHBOURS = 15
#: Hashed places for byte triples as they stand, and for those of folded texts.
PLACES = 1024
#: Score from which a text counts as good.
GOOD = 0.3


def _folded() -> np.ndarray:
    """Each byte's kind: small letter, capital, digit, part of a letter beyond ASCII, or itself."""
    kinds = np.arange(256, dtype=np.uint8)
    for low, high in (("a", "z"), ("A", "Z"), ("0", "9"), ("\x80", "\xff")):
        kinds[ord(low):ord(high) + 1] = ord(low)
    return kinds


_KIND = _folded()


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row of unit length per text; zeros for a text without words."""
    counts = count_texts(texts)
    out = np.zeros((len(texts), 2 * PLACES + 2), np.float32)
    for low, high in slices(texts):
        own = [t or b"" for t in texts[low:high]]
        data = np.frombuffer(b"".join(own), np.uint8)
        owner = np.repeat(np.arange(len(own)), [len(t) for t in own])
        if len(data) < 3:
            continue
        inside = owner[2:] == owner[:-2]
        for half, values in enumerate((data, _KIND[data])):
            v = values.astype(np.uint32)
            place = ((v[:-2] * np.uint32(65599) + v[1:-1]) * np.uint32(65599) + v[2:]) * np.uint32(2654435761) >> np.uint32(22)
            cells = np.bincount(owner[2:][inside] * PLACES + place[inside], minlength=len(own) * PLACES)
            out[low:high, half * PLACES:(half + 1) * PLACES] = np.sqrt(cells.reshape(len(own), PLACES))
    words = np.maximum(counts["n_words"], 1)
    length = np.maximum(np.linalg.norm(out, axis=1), 1e-9)
    out /= length[:, None]
    out[:, -2] = np.minimum(counts["n_repeat_words"] / words, 1)
    out[:, -1] = np.minimum(counts["n_dup_lines"] / 5, 1)
    out[counts["n_words"] == 0] = 0
    return out


@dataclass
class Neighbours:
    """Labelled texts as latent-semantic vectors of unit length."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Neighbours:
        centre = features.mean(axis=0)
        away = features - centre
        _, axes = np.linalg.eigh(away.T @ away)
        axes = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS], np.float32)
        return cls(centre, axes, _unit(away @ axes), labels.astype(np.float32), weights.astype(np.float32))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among each text's nearest neighbours."""
        likeness = _unit((features - self.centre) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, near, 1), 1e-6) * self.weights[near]
        return (votes * self.labels[near]).sum(1) / votes.sum(1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_neighbours(docs: DataFrame, labels: DataFrame) -> Neighbours | None:
    """Learn from labelled documents that are not held out; None if there are none."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    totals = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    # a hash's place among all hashes leaves little more than the sample for the exact cut, however many texts have a label
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    share = F.element_at(F.create_map(*(F.lit(x) for item in totals.items() for x in (item[0], MARGIN * SAMPLE_PER_LABEL / item[1]))), F.col("label"))
    near = known.filter(place < share) if totals else known
    sample = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE_PER_LABEL).drop("rank")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(as_bytes(batch.column(1))).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])

    # the sample is bounded, so it can be broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    rows = texts.mapInArrow(describe, "label int, features binary").toArrow()
    if not rows.num_rows:
        return None
    found = rows.column("label").to_numpy()
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float16).reshape(len(found), -1).astype(np.float32)
    weights = np.array([totals[x] for x in found]) / np.bincount(found)[found]
    return Neighbours.fit(features, found, weights / weights.max())


def score_quality(docs: DataFrame, model: Neighbours | None) -> DataFrame:
    """``doc_id`` and quality ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for low in range(0, len(texts), 1000):
                own = texts[low:low + 1000]
                if shared.value is None:
                    scores = np.full(len(own), 0.5)
                else:
                    features = text_features(own)
                    scores = np.where(features.any(axis=1), shared.value.scores(features), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, 1000), pa.array(np.clip(scores, 0, 1), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, fit_neighbours(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
