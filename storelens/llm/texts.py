"""Helpers that the corpus operators share: reading texts, word hashes and files in the shared folder.

Words are hashed a block of texts at a time with numpy: a block's bytes become
prefix sums of a polynomial hash, so the hash of every word, and of every run
of consecutive words, costs a few vector operations.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import checkpoint_root

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Place of a document without an id in every order of documents: after all others.
NO_ID = 2**63 - 1

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, a Parquet file or folder of parts."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_keys(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text`` and the key ``(id, tag)`` by which results find their document again.

    A missing id counts as the largest one. ``tag`` hashes the text, so rows
    that repeat an id with another text stay apart, and rows that repeat both
    share one result instead of multiplying in a join. ``others`` are kept, too.
    """
    return docs.select(
        "doc_id", "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias("tag"), *others,
    )


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or with underscores after it where ``docs`` already has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate files, in the folder that all executors share."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back, which also ends their lineage."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    """The powers of ``base`` modulo 2**64 that a piece of text needs."""
    steps = np.full(PIECE + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


#: Bytes of text whose hash sums are held at once.
PIECE = 1 << 16
_INVERSE = pow(int(_MULTIPLIER), -1, 2**64)
_UP, _DOWN = _powers(int(_MULTIPLIER)), _powers(_INVERSE)
_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(WHITE_SPACE, np.uint8))


@dataclass
class WordBlock:
    """Words of several texts, in order: byte span in ``data``, number of their text, and hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        weights = _mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(2 * seed + 3)) | np.uint64(1)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += self.hash[k:k + n] * weights[k]
        first = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        return first, _mixed(total[first])


def word_block(texts: Iterable[bytes | None], lower: bool = False) -> WordBlock:
    """Words (runs of anything but white space) of some texts; ``lower`` folds A-Z only."""
    joined = [t or b"" for t in texts]
    lengths = np.fromiter((len(t) + 1 for t in joined), np.int64, len(joined))
    whole = b" ".join(joined) + b" "
    data = np.frombuffer(whole.lower() if lower else whole, np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edges[0::2], edges[1::2]
    sums, shift = _sums_at(data, edges)
    hashes = _mixed((sums[1::2] - sums[0::2]) * shift[0::2])
    return WordBlock(data, start, end, np.searchsorted(np.cumsum(lengths), start, side="right"), hashes)


def _sums_at(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The polynomial hash of all bytes before each place, and what moves a difference of two such sums to the front.

    Works through the bytes a piece at a time, so a very long text or word needs no more memory than its words do.
    """
    sums, shift = np.empty(len(places), np.uint64), np.empty(len(places), np.uint64)
    bounds = np.searchsorted(places, np.arange(0, len(data) + PIECE, PIECE))
    before, inner = 0, np.zeros(PIECE + 1, np.uint64)
    for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        piece = data[k * PIECE:(k + 1) * PIECE]
        up, down = (np.uint64(pow(base, k * PIECE, 2**64)) for base in (int(_MULTIPLIER), _INVERSE))
        np.cumsum(_BYTE_VALUES[piece] * _UP[:len(piece)], out=inner[1:len(piece) + 1])
        at = places[low:high] - k * PIECE
        sums[low:high] = inner[at] * up + np.uint64(before)
        shift[low:high] = _DOWN[at] * down
        before = (before + int(inner[len(piece)]) * int(up)) % 2**64
    return sums, shift


def slices(texts: list[bytes | None], limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes; a longer text stands alone."""
    low = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > low and size + n > limit:
            yield low, i
            low, size = i, 0
        size += n
    if low < len(texts):
        yield low, len(texts)
