"""Drop lines that many documents share, by looking them up in perfect-hash arrays.

Lines of at least ``MIN_CHARS`` characters that occur in at least
``MIN_DOCUMENTS`` documents are boilerplate: they stay only in the document
with the largest id that holds them. Lines are compared without surrounding
white space and without the case of A-Z.

1. Each task counts its own lines first; Spark then adds up the counts per
   128-bit line hash. A line in a third of all documents arrives as one row
   per task.
2. The repeated line hashes are split over shards. A shard gets a minimal
   perfect hash, which numbers its lines from 0 without storing them, and
   three arrays in that order: fingerprint, document count and the id of the
   document that keeps the line. Shards are files in the shared folder.
3. Documents look their lines up in the arrays. A task opens one shard at a
   time and lets go of it, so its memory does not depend on their number. The
   text is never shuffled and no line is joined.

Defined results: a null or empty text is one empty line. Every row counts as a
document, also where ids repeat; rows with the largest id all keep the line. A
document without an id sorts after all others.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.shared_files import open_folder, publish
from storelens.llm.texts import NO_ID, WHITE_SPACE, as_bytes, free_name, read_table, stored, work_folder

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Repeated lines that one shard holds on average, about 30 MB of arrays.
SHARD_LINES = 1_000_000
#: Lines that a task counts before it passes the counts on.
COUNTED_LINES = 400_000
#: Bits per line in each level of the perfect hash.
SPACE = 2


def line_digest(line: bytes) -> bytes | None:
    """Hash of what makes two lines equal, or None for a line too short to matter."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < MIN_CHARS or (len(key) < 4 * MIN_CHARS and len(key.decode("utf-8", "replace")) < MIN_CHARS):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and largest document id per line hash, counted within the task."""
    found: dict[bytes, list[int]] = {}

    def counted() -> pa.RecordBatch:
        keys, prints = _halves(list(found))
        numbers = np.array(list(found.values()), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (keys.view(np.int64), prints.view(np.int64), numbers[:, 0], numbers[:, 1])],
            ["line", "print", "n", "keeper"])

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            for digest in {line_digest(line) for line in (text or b"").split(b"\n")} - {None}:
                have = found.get(digest)
                if have is None:
                    found[digest] = [1, doc]
                else:
                    have[0] += 1
                    have[1] = max(have[1], doc)
            if len(found) > COUNTED_LINES:
                yield counted()
                found.clear()
    yield counted()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Hash, document count and keeping document of every line that enough documents share."""
    counted = docs.select(_known_id().alias("id"), "text").mapInArrow(_count_lines, "line long, print long, n long, keeper long")
    totals = counted.groupBy("line", "print").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))
    return totals.filter(F.col("n") >= MIN_DOCUMENTS)


def _known_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First and second 64 bits of line hashes: the key and the fingerprint."""
    pairs = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each key among ``size`` places; every level deals anew."""
    x = (keys ^ np.uint64((level * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers a set of distinct 64-bit keys from 0 up, in about four bits a key.

    Each level deals the keys that are left over a bit array. Keys alone in
    their place are settled there, the others go on to the next level. A key's
    number is the count of settled places before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        settled = np.concatenate([[0], *(level.astype(np.int64) for level in levels)])
        self.before = np.cumsum(settled)
        self.offsets = np.cumsum([0, *(len(level) for level in levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = SPACE * len(keys) + 1
            slots = _slots(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; a key outside the set gets any number, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, offset) in enumerate(zip(self.levels, self.offsets)):
            slots = _slots(keys[left], level, len(bits))
            hit = bits[slots]
            out[left[hit]] = self.before[offset + slots[hit]]
            left = left[~hit]
        return out


def build_shards(lines: DataFrame, folder: str) -> int:
    """Write each shard's perfect hash and arrays as one file; returns the number of shards."""
    lines = stored(lines, "repeated-lines")
    shards = lines.count() // SHARD_LINES + 1

    def build(shard: tuple, table: pa.Table) -> pa.Table:
        keys = table.column("line").to_numpy().view(np.uint64)
        index = PerfectHash.build(np.unique(keys))
        at = index.numbers(keys)
        arrays = {}
        for name in ("print", "n", "keeper"):
            arrays[name] = np.zeros(len(at), np.int64)
            arrays[name][at] = table.column(name).to_numpy()
        levels = {f"level{i}": np.packbits(bits) for i, bits in enumerate(index.levels)}
        sizes = np.array([len(bits) for bits in index.levels])
        path = f"{folder}/{shard[0].as_py()}.npz"
        size = publish(path, lambda out: out.write(_packed(sizes=sizes, **levels, **arrays)))
        return pa.table({"bytes": pa.array([size], pa.int64())})

    shard = F.shiftrightunsigned("line", 33) % shards
    lines.groupBy(shard.alias("shard")).applyInArrow(build, "bytes long").agg(F.sum("bytes")).collect()
    return shards


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


class Shards:
    """The shards as a task reads them; the last one stays open."""

    def __init__(self, folder: str, count: int):
        self.folder, self.count, self.number = folder, count, -1

    def _open(self, number: int) -> bool:
        """Whether the shard has any lines."""
        if number != self.number:
            system, path = open_folder(f"{self.folder}/{number}.npz")
            self.number, self.index = number, None
            if system.get_file_info(path).type == fs.FileType.File:
                with system.open_input_stream(path, compression=None) as file:
                    held = np.load(io.BytesIO(file.read()))
                self.index = PerfectHash([np.unpackbits(held[f"level{i}"], count=size).astype(bool)
                                          for i, size in enumerate(held["sizes"])])
                self.prints, self.keepers = held["print"], held["keeper"]
        return self.index is not None

    def keepers_of(self, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The document that keeps each line, or -1 for lines that are not repeated."""
        out = np.full(len(keys), -1, np.int64)
        shard = (keys >> np.uint64(33)).astype(np.int64) % self.count
        for number in np.unique(shard):
            if self._open(number):
                mine = np.flatnonzero(shard == number)
                at = self.index.numbers(keys[mine])
                same = (at >= 0) & (self.prints[at] == prints[mine].view(np.int64))
                out[mine[same]] = self.keepers[at[same]]
        return out


def dedup_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with repeated lines taken out of ``text``.

    ``n_lines`` (before) and ``n_dropped`` are added in a struct ``line_dedup`` (``free_name`` if ``docs`` has such a column).
    """
    folder = work_folder(docs.sparkSession, "line-shards")
    count = build_shards(repeated_lines(docs), folder)
    others = [c for c in docs.columns if c != "text"]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = Shards(folder, count)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            lines = [(text or b"").split(b"\n") for text in as_bytes(batch.column(1))]
            digests = [[line_digest(line) for line in own] for own in lines]
            found = [d for own in digests for d in own if d]
            keepers = iter(shards.keepers_of(*_halves(found)).tolist())
            texts, dropped = [], []
            for doc, own, marks in zip(ids, lines, digests):
                keep = [line for line, mark in zip(own, marks) if not mark or next(keepers) in (-1, doc)]
                texts.append(b"\n".join(keep))
                dropped.append(len(own) - len(keep))
            counts = [len(own) for own in lines]
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(dropped, pa.int64())], ["row", "text", "n_lines", "n_dropped"])

    # the old text does not come back from Python, which holds a batch's texts only once more
    packed = docs.select(_known_id().alias("id"), "text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"))
    schema = T.StructType([packed.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    cleaned = packed.mapInArrow(clean, schema)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return cleaned.select(*columns, F.struct("n_lines", "n_dropped").alias(free_name(docs, "line_dedup")))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, lines dropped, and a digest of the text that stays."""
    cleaned = dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "line_dedup.*", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
