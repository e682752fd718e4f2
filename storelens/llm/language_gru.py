"""Tell a text's language with a two-way gated recurrent network over its bytes.

The network reads segments of ``SEGMENT`` bytes forwards and backwards, gives
every byte a probability per language, and averages them over the whole text.
It learns from up to ``SAMPLE_PER_LANGUAGE`` documents of each language, by
backpropagation through time in numpy; the weights (about 60 kB) are broadcast.

Defined results: a null text and one without a letter get ``und`` with score
0, and so does everything if no document names its language. Rows are
labelled one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.texts import as_bytes, free_name, held_out, read_table, slices

#: Label of texts in no language.
UNDETERMINED = "und"
#: Documents to learn from, per language, and random segments taken from each.
SAMPLE_PER_LANGUAGE = 400
SEGMENTS_PER_DOCUMENT = 6
#: Pattern of a letter in any script.
LETTER = r"\p{L}"
#: Bytes that the network reads at a stretch.
SEGMENT = 64
#: Numbers that the network carries along in each direction.
STATE = 8
#: Segments that the network reads side by side.
WIDTH = 1024
#: Training steps, segments per step and step size.
STEPS, BATCH, RATE = 350, 192, 0.02


def _soften(x: np.ndarray, scratch: np.ndarray) -> None:
    """Squash ``x`` in place to between -1 and 1, by a function that is cheap to compute."""
    np.abs(x, out=scratch)
    scratch += 1
    x /= scratch


class Direction:
    """One gated recurrent layer; ``inputs`` holds each byte's share of the three gates."""

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.3, (256, 3 * STATE)).astype(np.float32)
        self.inputs[:, :STATE] += 1
        self.states = rng.normal(0, 0.3, (STATE, 3 * STATE)).astype(np.float32)

    def run(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, as steps by states by segments; ``data`` is steps by segments.

        Every step works in place on arrays that fit the processor's cache.
        """
        steps, width = data.shape
        by_gate, across = np.ascontiguousarray(self.inputs.T), np.ascontiguousarray(self.states.T)
        given, carried = (np.empty((3 * STATE, width), np.float32) for _ in range(2))
        gates, new = given[:2 * STATE], given[2 * STATE:]
        scratch = np.empty((2 * STATE, width), np.float32)
        out = np.empty((steps, STATE, width), np.float32)
        state = np.zeros((STATE, width), np.float32)
        for t in range(steps):
            np.take(by_gate, data[t], axis=1, out=given, mode="clip")
            np.matmul(across, state, out=carried)
            gates += carried[:2 * STATE]
            _soften(gates, scratch)
            gates *= 0.5
            gates += 0.5
            candidate = carried[2 * STATE:]
            if trace is not None:
                trace.append([state, gates.copy(), candidate.copy()])
            candidate *= gates[STATE:]
            new += candidate
            _soften(new, scratch[:STATE])
            if trace is not None:
                trace[-1].append(new.copy())
            np.subtract(state, new, out=out[t])
            out[t] *= gates[:STATE]
            out[t] += new
            state = out[t]
        return out

    def gradients(self, data: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the layer's weights, back through time from those of its states."""
        by_step = np.empty((len(data), 3 * STATE, data.shape[1]), np.float32)
        of_states = np.zeros_like(self.states)
        later = np.zeros((STATE, data.shape[1]), np.float32)
        for t in range(len(data) - 1, -1, -1):
            state, gates, carried, new = trace[t]
            keep, reset = gates[:STATE], gates[STATE:]
            total = wanted[t] + later
            of_new = total * (1 - keep) * (1 - np.abs(new)) ** 2
            of_keep = total * (state - new) * 0.5 * (1 - np.abs(2 * keep - 1)) ** 2
            of_reset = of_new * carried * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
            by_step[t] = np.concatenate([of_keep, of_reset, of_new])
            of_carried = np.concatenate([of_keep, of_reset, of_new * reset])
            of_states += state @ of_carried.T
            later = total * keep + self.states @ of_carried
        of_inputs = np.zeros_like(self.inputs)
        order = np.argsort(data, axis=None, kind="stable")
        values, starts = np.unique(data.ravel()[order], return_index=True)
        of_inputs[values] = np.add.reduceat(by_step.transpose(0, 2, 1).reshape(-1, 3 * STATE)[order], starts)
        return [of_inputs, of_states]


class LanguageNetwork:
    """Two directions and one output layer over their states."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.output = rng.normal(0, 0.3, (2 * STATE, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def probabilities(self, data: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every byte (steps by languages by segments), and the states they come from."""
        ahead, back = traces or (None, None)
        states = np.concatenate([self.ahead.run(data, ahead), self.back.run(data[::-1], back)[::-1]], axis=1)
        odds = self.output.T @ states
        odds += self.bias[:, None]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds, states

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        traces: tuple = ([], [])
        found, states = self.probabilities(data, traces)
        found[:, labels, np.arange(len(labels))] -= 1
        found *= (data != 0)[:, None]
        found /= max(1, np.count_nonzero(data))
        of_states = self.output @ found
        return [*self.ahead.gradients(data, traces[0], of_states[:, :STATE]),
                *self.back.gradients(data[::-1], traces[1], of_states[::-1, STATE:]),
                np.einsum("tsb,tlb->sl", states, found, optimize=True), found.sum(axis=(0, 2))]

    def train(self, segments: np.ndarray, labels: np.ndarray) -> None:
        """Adam over random batches of labelled segments."""
        rng = np.random.default_rng(11)
        weights = [self.ahead.inputs, self.ahead.states, self.back.inputs, self.back.states, self.output, self.bias]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(labels), BATCH)
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for w, g, m, s in zip(weights, self.gradients(segments[pick].T, labels[pick]), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def label(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Most probable language and its mean probability over all bytes, per text."""
        totals = np.zeros((len(texts), len(self.languages)))
        for low, high in slices(texts, 1 << 19):
            own = [t or b"" for t in texts[low:high]]
            counts = np.array([-(-len(t) // SEGMENT) for t in own])
            data = np.frombuffer(b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(own, counts)), np.uint8)
            owner = np.repeat(np.arange(low, high), counts)
            for k in range(0, len(owner), WIDTH):
                part = np.ascontiguousarray(data[k * SEGMENT:(k + WIDTH) * SEGMENT].reshape(-1, SEGMENT).T)
                found, _ = self.probabilities(part)
                found *= (part != 0)[:, None]
                np.add.at(totals, owner[k:k + WIDTH], found.sum(axis=0).T)
        best = totals.argmax(axis=1)
        return best, totals[np.arange(len(texts)), best] / np.maximum(totals.sum(axis=1), 1e-9)


def fit_network(docs: DataFrame) -> LanguageNetwork | None:
    """Train on documents that name their language and are not held out; None if there are none.

    Only texts with a letter are picked. Segments of short ones are padded with zero bytes, which count for nothing.
    """
    known = docs.filter(F.col("text").rlike(LETTER) & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = known.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE_PER_LANGUAGE)
    sample = sample.select("doc_id", F.col("lang").alias("label")).dropDuplicates(["doc_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
                starts = np.random.default_rng(abs(doc)).integers(0, max(1, len(text or b"") - SEGMENT), SEGMENTS_PER_DOCUMENT)
                out += [{"doc_id": doc, "label": label, "segment": (text or b"")[s:s + SEGMENT]} for s in starts.tolist()]
            yield from pa.Table.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("label", pa.string()), ("segment", pa.binary())])).to_batches()

    # the sample is bounded per language, so it can be broadcast
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    rows = texts.mapInArrow(cut, "doc_id long, label string, segment binary").toArrow().to_pylist()
    rows = sorted((r["doc_id"], r["label"], r["segment"].ljust(SEGMENT, b"\0")) for r in rows if r["segment"])
    if not rows:
        return None
    languages = sorted({label for _, label, _ in rows})
    network = LanguageNetwork(languages)
    segments = np.frombuffer(b"".join(segment for *_, segment in rows), np.uint8).reshape(-1, SEGMENT)
    network.train(segments, np.array([languages.index(label) for _, label, _ in rows]))
    return network


def label_languages(docs: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in a struct ``language`` (``free_name`` if ``docs`` has such a column)."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, letters in batches:
            has_letters = letters.to_numpy(zero_copy_only=False).astype(bool)
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if shared.value is not None and has_letters.any():
                best, found = shared.value.label(as_bytes(texts))
                names = np.where(has_letters, np.array(shared.value.languages, object)[best], UNDETERMINED)
                scores = np.where(has_letters, found, 0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    predict = F.arrow_udf(label, "lang_pred string, score double")
    return docs.withColumn(free_name(docs, "language"), predict("text", F.coalesce(F.col("text").rlike(LETTER), F.lit(False))))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and how sure the network is."""
    docs = read_table(spark, folder, "documents")
    labelled = label_languages(docs.select("doc_id", "text"), fit_network(docs))
    return labelled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")
