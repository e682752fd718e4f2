"""Remove passages of ``WINDOW`` words that already occur earlier in the corpus.

A window is a run of 20 consecutive words of one text. Every word covered by a
window whose words also start earlier (in a document with a smaller id, or
earlier in the same one) is removed. Windows are judged on the input.

Most windows occur once, so they are never shuffled:

1. Each task sketches its windows: one bit says that a cell was hit, a second
   that it was hit twice. The sketches of all tasks are merged. A count read
   from the merged sketch (the least of a window's cells) can only be too
   high, so a window seen once there occurs once in the corpus.
2. A second pass sends on only the windows that the sketch counts as
   repeated, grouped exactly by a 96-bit hash of their words. A task first
   reduces its own windows to the earliest of each kind, so a passage in a
   third of all documents arrives as one row per block of texts.

The sketch has a fixed size (``SKETCH_BITS`` cells, 64 MB). With more windows
than cells it lets more windows through to the exact pass; results stay the
same.

Defined results: a null or empty text has no words. Texts shorter than a
window stay whole. A document without an id sorts last. Rows that repeat an id
are compared by the place of the window alone, so equal rows do not remove
each other's words.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import as_bytes, document_keys, read_table, slices, word_block

WINDOW = 20
#: Cells of the sketch, as a power of two; half for each of its two rows.
SKETCH_BITS = 29
#: Bytes of the pieces in which sketches are merged.
PIECE = 1 << 21
#: Bytes of text whose windows a task sorts at once.
BLOCK_BYTES = 8 << 20


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A window's cell in each row of the sketch."""
    row = bits - 1
    first = (hashes >> np.uint64(64 - row)).astype(np.uint32)
    second = (hashes & np.uint64((1 << row) - 1)).astype(np.uint32) | np.uint32(1 << row)
    return np.stack([first, second])


class Sketch:
    """Counts up to two, in two bit arrays: cells hit once or more, and twice or more."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(1 << (bits - 3), np.uint8)
        self.twice = np.zeros(1 << (bits - 3), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for row in _cells(hashes, self.bits):
            row.sort()
            new = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.empty(0, bool)
            again = row[~new]
            cells = row[new]
            seen = cells[(self.once[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1]
            for plane, hit in ((self.twice, again), (self.twice, seen), (self.once, cells)):
                _set_bits(plane, hit)


def _set_bits(plane: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of sorted cells."""
    if len(cells):
        places = cells >> 3
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        plane[places[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), starts)


def _window_hashes(texts: list[bytes | None]) -> np.ndarray:
    return word_block(texts).windows(WINDOW)[1]


def merged_sketch(docs: DataFrame, bits: int, hashes_of: Callable[[list[bytes | None]], np.ndarray], count_bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sketch the hashes of all texts: a bit array of cells hit at least twice, and ``2**count_bits`` rough counts."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = Sketch(bits), np.zeros(1 << count_bits, np.uint32)
        for batch in batches:
            texts = as_bytes(batch.column(0))
            for low, high in slices(texts):
                hashes = hashes_of(texts[low:high])
                own.add(hashes)
                if count_bits:
                    np.add.at(counts, (hashes >> np.uint64(64 - count_bits)).astype(np.int64), 1)
        for kind, (first, second) in enumerate(((own.once, own.twice), (counts.view(np.uint8), own.once[:0]))):
            for k in range(0, len(first) if kind == 0 or count_bits else 0, PIECE):
                pieces = [zlib.compress(plane[k:k + PIECE], 1) for plane in (first, second)]
                yield pa.RecordBatch.from_arrays([pa.array([kind], pa.int32()), pa.array([k], pa.int64()), *(pa.array([p], pa.binary()) for p in pieces)],
                                                 ["kind", "piece", "first", "second"])

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, total = np.uint8(0), np.uint8(0), np.uint32(0)
        for part in parts:
            for first, second in zip(part.column("first").to_pylist(), part.column("second").to_pylist()):
                first, second = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (first, second))
                if key[0].as_py():
                    total = total + first.view(np.uint32)
                else:
                    once, twice = once | first, twice | second | (once & first)
        merged = total if key[0].as_py() else twice
        yield pa.RecordBatch.from_arrays([*(pa.array([k.as_py()], pa.int64()) for k in key), pa.array([zlib.compress(merged, 1)], pa.binary())],
                                         ["kind", "piece", "merged"])

    # few large tasks, since each passes on a whole sketch
    few = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    sketches = few.mapInArrow(sketch, "kind int, piece long, first binary, second binary")
    rows = sorted(sketches.groupBy("kind", "piece").applyInArrow(merge, "kind long, piece long, merged binary").collect())
    plane, counts = (b"".join(zlib.decompress(row.merged) for row in rows if row.kind == kind) for kind in (0, 1))
    return np.frombuffer(plane, np.uint8), np.frombuffer(counts, np.uint32)


def is_repeated(plane: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether the merged sketch counts each hash at least twice; never wrong about one that does occur twice."""
    first, second = _cells(hashes, bits)
    hit = (plane[first >> 3] >> (first & 7).astype(np.uint8)) & 1 == 1
    hit[hit] = (plane[second[hit] >> 3] >> (second[hit] & 7).astype(np.uint8)) & 1 == 1
    return hit


def _packed(**columns: np.ndarray) -> dict[str, bytes]:
    return {name: values.tobytes() for name, values in columns.items()}


_KINDS = {"key": np.uint64, "check": np.uint32, "id": np.int64, "tag": np.int64, "place": np.int32}
_ENTRIES = "shard int, block string, known boolean, " + ", ".join(f"{name} binary" for name in _KINDS)


def _unpacked(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in _KINDS.items()}


def _starts_of_kinds(entries: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order by words, then by place in the corpus, and whether each entry is the first of its words.

    Entries in the same place as the first one count as first, too.
    """
    order = np.lexsort((entries["place"], entries["id"], entries["check"], entries["key"]))
    key, check, doc, place = (entries[name][order] for name in ("key", "check", "id", "place"))
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    kind = np.cumsum(new) - 1
    lead = np.flatnonzero(new)[kind] if len(order) else order
    return order, (doc == doc[lead]) & (place == place[lead])


def candidate_windows(docs: DataFrame, plane: np.ndarray, bits: int, shards: int) -> DataFrame:
    """Windows that the sketch counts as repeated, packed per block of texts and shard.

    Rows marked ``known`` hold windows that already start earlier in their own block.
    """
    shared = docs.sparkSession.sparkContext.broadcast(plane)

    def rows(block: str, kept: list[dict[str, np.ndarray]]) -> Iterator[dict]:
        entries = {name: np.concatenate([part[name] for part in kept]) for name in _KINDS}
        order, first = _starts_of_kinds(entries)
        later = np.sort(order[~first])
        if len(later):
            yield {"shard": hash(later[0].item()) % shards, "block": block, "known": True,
                   **_packed(**{name: values[later] if name in ("id", "tag", "place") else values[:0] for name, values in entries.items()})}
        ahead = np.sort(order[first])
        shard = (entries["key"][ahead] % np.uint64(shards)).astype(np.int64)
        by_shard = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[by_shard], np.arange(shards + 1))
        for number in range(shards):
            mine = ahead[by_shard[bounds[number]:bounds[number + 1]]]
            if len(mine):
                yield {"shard": number, "block": block, "known": False,
                       **_packed(**{name: values[mine] for name, values in entries.items()})}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int32()), ("block", pa.string()), ("known", pa.bool_()), *((n, pa.binary()) for n in _KINDS)])
        partition, number = TaskContext.get().partitionId(), 0
        kept: list[dict[str, np.ndarray]] = []
        size = 0
        for batch in batches:
            ids, tags = (batch.column(k).to_numpy() for k in (1, 2))
            texts = as_bytes(batch.column(0))
            for low, high in slices(texts):
                block = word_block(texts[low:high])
                first, hashes = block.windows(WINDOW)
                hit = is_repeated(shared.value, hashes, bits)
                first, hashes = first[hit], hashes[hit]
                text = block.text[first]
                start = np.searchsorted(block.text, text)
                check = block.windows(WINDOW, seed=1)[1][hit] if hit.any() else hashes
                kept.append({"key": hashes, "check": (check >> np.uint64(32)).astype(np.uint32), "id": ids[low + text],
                             "tag": tags[low + text], "place": (first - start).astype(np.int32)})
                size += len(block.data)
                if size > BLOCK_BYTES:
                    yield from pa.Table.from_pylist(list(rows(f"{partition}-{number}", kept)), schema).to_batches()
                    kept, size, number = [], 0, number + 1
        if kept:
            yield from pa.Table.from_pylist(list(rows(f"{partition}-{number}", kept)), schema).to_batches()

    return docs.select("text", "id", "tag").mapInArrow(search, _ENTRIES)


_PLACES = "block string, id binary, tag binary, place binary"


def _later_windows(table: pa.Table) -> pa.Table:
    """Of one shard's windows, those whose words start earlier elsewhere, by block."""
    known = table.filter(table.column("known"))
    open_rows = table.filter(pc.invert(table.column("known")))
    out = [dict(row) for row in known.select(["block", "id", "tag", "place"]).to_pylist()]
    entries = _unpacked(open_rows)
    order, first = _starts_of_kinds(entries)
    later = np.sort(order[~first])
    ends = np.cumsum([len(x) // 8 for x in open_rows.column("key").to_pylist()])
    bounds = np.searchsorted(later, np.concatenate([[0], ends]))
    for k, block in enumerate(open_rows.column("block").to_pylist()):
        mine = later[bounds[k]:bounds[k + 1]]
        if len(mine):
            out.append({"block": block, **_packed(**{name: entries[name][mine] for name in ("id", "tag", "place")})})
    return pa.Table.from_pylist(out, pa.schema([("block", pa.string()), *((n, pa.binary()) for n in ("id", "tag", "place"))]))


def _places_by_document(table: pa.Table) -> pa.Table:
    """One row per document of a block, with the first words of its repeated windows."""
    id_, tag, place = (np.frombuffer(b"".join(table.column(n).to_pylist()), _KINDS[n]) for n in ("id", "tag", "place"))
    order = np.lexsort((place, tag, id_))
    id_, tag, place = id_[order], tag[order], place[order]
    cut = np.flatnonzero((id_[1:] != id_[:-1]) | (tag[1:] != tag[:-1])) + 1
    starts = np.concatenate([[0], cut]).astype(np.int64)
    parts = [p.tobytes() for p in np.split(place, cut)]
    return pa.table({"id": id_[starts], "tag": tag[starts], "places": pa.array(parts, pa.binary())})


def repeated_windows(docs: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per document ``(id, tag)``, the first words of the windows that occur earlier in the corpus."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = candidate_windows(docs, merged_sketch(docs, bits, _window_hashes)[0], bits, shards)
    later = entries.groupBy("shard").applyInArrow(_later_windows, _PLACES)
    by_document = later.groupBy("block").applyInArrow(_places_by_document, "id long, tag long, places binary")
    return by_document.groupBy("id", "tag").agg(F.collect_list("places").alias("places"))


def _kept_words(text: bytes | None, places: list[bytes] | None) -> tuple[bytes, int, int]:
    """The text's words that stay, joined by one space, with the numbers of all and of removed words."""
    words = (text or b"").split()
    if not places:
        return b" ".join(words), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.frombuffer(b"".join(places), np.int32))
    change[starts] += 1
    np.subtract.at(change, starts + WINDOW, 1)
    keep = np.cumsum(change[:-1]) == 0
    return b" ".join([w for w, k in zip(words, keep.tolist()) if k]), len(words), int((~keep).sum())


def remove_repeated_spans(docs: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_words`` before and ``n_removed``."""
    keyed = document_keys(docs)
    found = repeated_windows(keyed, bits)
    joined = keyed.join(found, ["id", "tag"], "left").select("doc_id", "text", "places")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_kept_words(*row) for row in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist())]
            texts, n, removed = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"doc_id {kind}, text string, n_words long, n_removed long")


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, words removed, and a digest of the words that stay."""
    cleaned = remove_repeated_spans(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
