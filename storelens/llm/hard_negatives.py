"""Find hard negatives: rows of another label that are nearly as close to an anchor as its positives.

The candidates are ordered along a Hilbert curve through the space of vectors
and written as Parquet files whose row groups are small blocks. As neighbours on
the curve are neighbours in space, each dimension of a block covers a short
range. These ranges, the zone map, bound the inner product of an anchor with any
row of a block from below and above (interval arithmetic), so a block that
cannot hold a result is never read.

Anchors are dealt in the same order, a few neighbours at a time. Each such group
searches twice, the most promising blocks first:

1. for the closest rows of the anchor's own label, its positives;
2. for the closest rows of other labels within each positive's window of scores.

A search keeps the best rows of each window so far. The worst of them is the
score that a further block must be able to reach. Nothing else ends a search, so
the results are exact.

Defined results: rows without an id or label, and those whose vector is missing
or has a missing or infinite component, take no part. Shorter vectors count as
filled up with zeros. Rows of the anchor's own id are never its partners. Rows
that repeat an id are rows of their own. Equal scores are ordered by id. Where
fewer rows fit, all of them are returned. Scores must fit 63 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shared_files import open_folder, publish
from storelens.llm.texts import read_table, stored, work_folder

#: Rows of a block.
BLOCK_ROWS = 1024
#: Anchors that search together.
GROUP_ANCHORS = 64
#: Zone maps that a search looks at at once.
ZONES = 4096
#: Bits per dimension of a place on the curve.
CURVE_BITS = 2
#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 5
#: A negative's score lies between these percentages of the positive's score.
WINDOW = (80, 100)


def curve_places(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places of grid cells (one row each) along the Hilbert curve, as big-endian bytes.

    The curve's recursion turns into a pass over the bits of all dimensions:
    each bit decides which lower bits of two axes are mirrored or exchanged, and
    a Gray code puts the turned cells in order.
    """
    x = cells.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        high, low = np.uint32(1 << bit), np.uint32((1 << bit) - 1)
        for axis in range(len(x)):
            mirrored = (x[axis] & high) != 0
            exchanged = np.where(mirrored, 0, (x[0] ^ x[axis]) & low).astype(np.uint32)
            x[0] ^= np.where(mirrored, low, exchanged).astype(np.uint32)
            x[axis] ^= exchanged
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint32(bit)) & 1, (1 << bit) - 1, 0).astype(np.uint32)
    x ^= turned
    planes = [(x >> np.uint32(bit)) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows; floats are much faster and exact while the sums stay below 2**53."""
    if a.size == 0 or b.size == 0:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, size)


def ordered_vectors(rows: DataFrame, size: int) -> DataFrame:
    """``vec_id``, ``label``, ``is_anchor``, ``vector`` (integers as bytes) and its ``place`` on the curve, in that order."""
    ranges = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(F.min("x").alias("low"), F.max("x").alias("high")).collect()
    low, width = np.zeros(size), np.ones(size)
    for axis in ranges:  # one row per dimension
        low[axis["axis"]], width[axis["axis"]] = axis["low"], max(1.0, float(axis["high"]) - axis["low"] + 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((batch.num_rows, size), "<i8")
            for row, values in zip(vectors, batch.column(3).to_pylist()):
                row[:len(values)] = values
            cells = np.minimum((vectors - low) / width * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
            packed = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (vectors, curve_places(cells))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *packed], ["vec_id", "label", "is_anchor", "vector", "place"])

    return rows.mapInArrow(place, "vec_id long, label long, is_anchor boolean, vector binary, place binary")


def write_blocks(vectors: DataFrame, size: int, folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Write the candidates as Parquet blocks; returns the zone map: file, row group, and least and greatest value per dimension."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, zones = f"{folder}/candidates-{TaskContext.get().partitionId():06d}.parquet", []
        schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary())])

        def blocks() -> Iterator[pa.Table]:
            held, rows = [], 0
            for batch in batches:
                held.append(batch.select(["vec_id", "label", "vector"]))
                rows += batch.num_rows
                if rows >= block_rows:
                    table = pa.Table.from_batches(held)
                    whole = rows - rows % block_rows
                    yield from (table.slice(at, block_rows) for at in range(0, whole, block_rows))
                    held, rows = table.slice(whole).to_batches(), rows - whole
            if rows:
                yield pa.Table.from_batches(held)

        def save(out) -> None:
            with pq.ParquetWriter(out, schema, compression="zstd") as writer:
                for number, block in enumerate(blocks()):
                    writer.write_table(block.cast(schema), row_group_size=block_rows)
                    values = _matrix(block.column("vector"), size)
                    zones.append((name, number, values.min(axis=0).tobytes(), values.max(axis=0).tobytes()))

        publish(name, save)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(list(zip(*zones)) or [()] * 4, (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
            ["file", "number", "low", "high"])

    return vectors.mapInArrow(write, "file string, number int, low binary, high binary")


class Windows:
    """Best rows so far for several windows of scores, each belonging to one of some anchors."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, size: int):
        self.anchor, self.least, self.high, self.size = anchor, low.copy(), high, size
        self.found = np.zeros((0, 3), np.int64)  # window, score and id, best first in each window

    def wanted(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether a row with a score between an anchor's bounds could enter each window."""
        return (high[self.anchor] >= self.least) & (low[self.anchor] <= self.high)

    def add(self, windows: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows to some windows, given their scores and whether a row's label and id fit an anchor."""
        mine = scores[self.anchor[windows]]
        enters = fits[self.anchor[windows]] & (mine >= self.least[windows, None]) & (mine <= self.high[windows, None])
        which, row = np.nonzero(enters)
        if not len(which):
            return
        found = np.concatenate([self.found, np.stack([windows[which], mine[which, row], ids[row]], axis=1)])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        rank = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[rank < self.size]
        last = found[rank == self.size - 1]
        self.least[last[:, 0]] = last[:, 1]


def search(anchors: tuple[np.ndarray, np.ndarray, np.ndarray], windows: Windows, same_label: bool, zones, read_block) -> np.ndarray:
    """Fill the windows from all blocks that could hold a result, the most promising first."""
    ids, labels, vectors = anchors
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    for files, numbers, low, high in zones():
        most, least = products(up, high) + products(down, low), products(up, low) + products(down, high)
        for block in np.argsort(-most.max(axis=0), kind="stable"):
            chosen = np.flatnonzero(windows.wanted(least[:, block], most[:, block]))
            if len(chosen):
                row_ids, row_labels, rows = read_block(files[block], numbers[block])
                fits = ((labels[:, None] == row_labels) == same_label) & (ids[:, None] != row_ids)
                windows.add(chosen, products(vectors, rows), fits, row_ids)
    return windows.found


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives for each anchor and positive, from rows of ``vec_id``, ``label`` and ``vector`` (whole numbers)."""
    spark = rows.sparkSession
    whole = F.forall("vector", lambda x: x.isNotNull())
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col("vector").cast("array<long>"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    vectors = stored(ordered_vectors(rows, size), "vectors")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_folder(spark, "candidates")
    candidates = vectors.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    zone_map = work_folder(spark, "zones")
    write_blocks(candidates, size, folder, block_rows).write.parquet(zone_map)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def zones():
            system, path = open_folder(zone_map)
            for info in system.get_file_info(FileSelector(path)):
                if info.base_name.endswith(".parquet"):
                    for batch in pq.ParquetFile(system.open_input_file(info.path)).iter_batches(ZONES):
                        if batch.num_rows:
                            yield batch.column(0).to_pylist(), batch.column(1).to_pylist(), _matrix(batch.column(2), size), _matrix(batch.column(3), size)

        @lru_cache(maxsize=8)
        def opened(file: str) -> pq.ParquetFile:
            system, path = open_folder(file)
            return pq.ParquetFile(system.open_input_file(path))

        @lru_cache(maxsize=64)
        def read_block(file: str, number: int):
            table = opened(file).read_row_group(number)
            return table.column(0).to_numpy(), table.column(1).to_numpy(), _matrix(table.column(2), size)

        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_ANCHORS):
                group = batch.slice(at, GROUP_ANCHORS)
                anchors = group.column(0).to_numpy(), group.column(1).to_numpy(), _matrix(group.column(2), size)
                any_score = np.full(group.num_rows, np.iinfo(np.int64).max)
                near = search(anchors, Windows(np.arange(group.num_rows), -any_score, any_score, positives), True, zones, read_block)
                lowest = -(-window[0] * near[:, 1] // 100)
                highest = window[1] * near[:, 1] // 100
                far = search(anchors, Windows(near[:, 0], lowest, highest, negatives), False, zones, read_block)
                pair = near[far[:, 0]]
                rank = np.arange(len(far)) - np.searchsorted(far[:, 0], far[:, 0]) + 1
                columns = [anchors[0][pair[:, 0]], pair[:, 2], rank.astype(np.int32), far[:, 2], pair[:, 1], far[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchors = vectors.filter("is_anchor").repartitionByRange(parts, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    return anchors.select("vec_id", "label", "vector").mapInArrow(
        mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with components in steps of 1/256.

    The label of every seventh vector is moved on by one first, which gives the classes a share of wrong labels.
    """
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return mine_hard_negatives(rows.filter(finite).select("vec_id", moved.alias("label"), steps.alias("vector")), F.col("vec_id") % 100 == 0)
