"""Join documents whose word shingles overlap by at least a given share (Jaccard).

Two similar sets share a shingle among the first few of each, in any fixed
order of all shingles. With the rarest first, few documents share one:

1. Tasks count shingles in sketches that are merged: one tells which occur
   once in the corpus, a smaller one about how often the others do. Together
   they give the order, without a shuffle of all shingles.
2. Large sets are split by hash into parts of a few hundred shingles; of two
   similar sets, at least one pair of parts is as similar. Each document lists
   the first shingles of each part (its prefix), without those that occur
   once. Documents with equal sets are one node. Nodes that share a prefix
   shingle are tied if the outlines of these parts, which count shingles in a
   few bins, are near enough for similar sets. So a passage that unlike
   documents share does not chain them, also where the sketches of a large
   corpus are full and no longer tell rare shingles from others. Tied nodes
   fall into one candidate group.
3. Each node's set is sent to its group once. There, the join looks up
   prefixes in an index, drops pairs by length, by position of the first
   shared shingle and by how the rest of the sets spreads over bins, and
   compares the sets of what is left, each pair once. Pairs that are already
   connected need no comparison. Groups of more than ``GROUP`` nodes are dealt
   as pairs of blocks, so a task holds two blocks at most.
4. Connected components over the links give every document its group.

Defined results: a document with fewer words than a shingle has one shingle, its
whole text. One without words is linked with nothing. A document without
an id sorts after all others, and has no component id where no other document
is linked. Repeated rows have equal sets and so share a component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.repeated_spans import is_repeated, merged_sketch
from storelens.llm.texts import NO_ID, as_bytes, document_keys, read_table, slices, stored, word_block

#: Words of a shingle where no other number is asked for.
SHINGLE = 4
#: Least similarity, in percent, where no other is asked for.
SIMILARITY = 85
#: Cells of the sketch of repeated shingles, and of the rough counts, as powers of two.
SKETCH_BITS, COUNT_BITS = 28, 22
#: Nodes that a task compares with each other.
GROUP = 3000
#: Candidates that are looked up by broadcast, at most (about 80 MB); more are joined by shuffle.
BROADCAST_NODES = 1_000_000
#: Bins over which the spread of two sets is compared.
BINS = 128
#: Shingles of a part of a set, at most on average.
PART = 512
#: Difference of two bins of an outline, which keep the last four bits of a count.
_APART = np.minimum(np.arange(16), 16 - np.arange(16)).astype(np.uint8)


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    for low, high in slices(texts):
        block = word_block(texts[low:high], lower=True)
        counts = np.bincount(block.text, minlength=high - low)
        first, hashes = block.windows(size)
        owner = block.text[first]
        for short in range(1, size):
            start, whole = block.windows(short, seed=short)
            alone = counts[block.text[start]] == short
            owner, hashes = np.concatenate([owner, block.text[start][alone]]), np.concatenate([hashes, whole[alone]])
        order = np.lexsort((hashes, owner))
        for own in np.split(hashes[order], np.searchsorted(owner[order], np.arange(1, high - low))):
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shared shingles that sets of these sizes need to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(n: int, percent: int) -> int:
    """Shingles of a set of ``n`` among which any similar set has one of its own first."""
    return n - (-(-percent * n // 100)) + 1


def _all_shingles(texts: list[bytes | None], size: int) -> np.ndarray:
    return np.concatenate([*shingle_sets(texts, size), np.empty(0, np.uint64)])


def _node(own: np.ndarray) -> bytes:
    """Name of a set of shingles."""
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def outline(own: np.ndarray) -> bytes:
    """How many shingles of a set fall into each bin, in four bits a bin."""
    counts = np.bincount((own % np.uint64(BINS)).astype(np.int64), minlength=BINS).astype(np.uint8) & 15
    return (counts[::2] << 4 | counts[1::2]).tobytes()


def parts_of(own: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Which shingles of a set are in each of its parts, and by how many splits in four these came about.

    Two similar sets are both split as often as the larger one needs, so a set
    near a limit is also split as often as a larger one would be.
    """
    needed = {0 if n <= PART else (int(-(-n // PART) - 1).bit_length() + 1) // 2 for n in (len(own), 100 * len(own) // percent)}
    for splits in sorted(needed):
        part = own >> np.uint64(8) & np.uint64(4**splits - 1)
        order = np.argsort(part, kind="stable")
        yield from ((splits, rows) for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1))


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per part of each document, from 0, its number of shingles and outline, and those shingles of its prefix that others may share.

    ``node`` and ``n_shingles`` describe the whole document. A shingle's last bits tell how often its set was split.
    """
    plane, counts = merged_sketch(docs, SKETCH_BITS, partial(_all_shingles, size=size), COUNT_BITS)
    shared = docs.sparkSession.sparkContext.broadcast((plane, np.log2(counts + 1).astype(np.uint8)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plane, levels = shared.value
        for batch in batches:
            rows, nodes, sizes, parts, part_sizes, outlines, chosen = [], [], [], [], [], [], []
            for row, own in enumerate(shingle_sets(as_bytes(batch.column(1)), size)):
                repeated = is_repeated(plane, own, SKETCH_BITS)
                level = levels[own >> np.uint64(64 - COUNT_BITS)] + np.uint8(1)
                level[~repeated] = 0
                node = _node(own)
                for part, (splits, inside) in enumerate(parts_of(own, percent)):
                    order = inside[np.lexsort((own[inside], level[inside]))[:prefix_length(len(inside), percent)]] if len(own) else inside
                    rows.append(row)
                    nodes.append(node)
                    sizes.append(len(own))
                    parts.append(part)
                    part_sizes.append(len(inside))
                    outlines.append(outline(own[inside]))
                    chosen.append((own[order][repeated[order]] & ~np.uint64(15) | np.uint64(splits)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(rows, pa.int64())) for k in (0, 2, 3)), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(parts, pa.int64()), pa.array(part_sizes, pa.int64()), pa.array(outlines, pa.binary()), pa.array(chosen, pa.list_(pa.int64()))],
                ["doc_id", "id", "tag", "node", "n_shingles", "part", "size", "outline", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "id", "tag").mapInArrow(
        choose, f"doc_id {kind}, id long, tag long, node binary, n_shingles long, part long, size long, outline binary, prefix array<long>")


def near_outlines(shingle: np.ndarray, size: np.ndarray, outlines: np.ndarray, percent: int) -> np.ndarray:
    """First row of each row's group. Similar sets that share a shingle are always in one group.

    Rows are sorted by shingle.
    The outlines of two sets differ by no more than the sets do, and so do their sizes. In each
    step, one set of every shingle leads: all that may be similar to it, or to sets very near to it,
    join its group, and it and those very near are done. A set of the smallest group leads, so a
    shingle's near copies soon are one group, and then need no more steps.
    """
    bins = np.stack([outlines >> 4, outlines & 15], axis=1)
    most = (100 - percent) / percent * size  # by how many shingles a similar set can differ
    into = np.arange(len(shingle))  # the group that a group joined
    group, left = into.copy(), into.copy()
    while len(left):
        start = np.flatnonzero(np.concatenate([[True], shingle[left][1:] != shingle[left][:-1]]))
        rows = np.diff(np.append(start, len(left)))
        own = group[left]
        alike = np.bincount(own)[own]
        apart_yet = alike < np.repeat(rows, rows)
        if not apart_yet.all():
            left = left[apart_yet]
            continue
        leader = np.repeat(left[np.minimum.reduceat(alike * len(left) + np.arange(len(left)), start) % len(left)], rows)
        apart = _APART[(bins[left] - bins[leader]) & 15].sum(axis=(1, 2), dtype=np.int64)
        apart = np.maximum(apart, np.abs(size[left] - size[leader]))
        tied = apart <= most[left] * (1 + 25 / percent) + 1
        into[own[tied]] = np.repeat(np.minimum.reduceat(np.where(tied, own, len(shingle)), start), rows)[tied]
        group[left] = into[own]
        left = left[apart > most[left] / 4]
    while (into[into] != into).any():
        into = into[into]
    return into


def tied_nodes(parts: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``first``, the smallest node of its group under a shared prefix shingle; one row a node and shingle at most."""
    listed = parts.filter(F.size("prefix") > 0)
    postings = listed.select("node", "part", "prefix").dropDuplicates(["node", "part"]).select("node", "part", F.explode("prefix").alias("shingle"))
    shared = postings.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).filter(F.col("n") > 1).drop("n")
    # outlines travel with shared shingles only
    outlines = listed.select("node", "part", "size", "outline").dropDuplicates(["node", "part"])
    outlined = shared.join(outlines, ["node", "part"]).drop("part")

    def ties(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        outlines = np.frombuffer(b"".join(table.column("outline").to_pylist()), np.uint8).reshape(-1, BINS // 2)
        first = near_outlines(table.column("shingle").to_numpy(), table.column("size").to_numpy(), outlines, percent)
        member = np.flatnonzero(first != np.arange(len(first)))
        nodes = [table.column("node").take(pa.array(rows)).combine_chunks() for rows in (member, first[member])]
        yield from pa.table(nodes, ["node", "first"]).to_batches()

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in filter(len, batches):
            shingle = batch.column("shingle").to_numpy()
            # the last shingle may go on in the next batch
            last = int(np.searchsorted(shingle, shingle[-1]))
            if last or held and held[-1].column("shingle")[0].as_py() != shingle[0]:
                yield from ties([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield from ties(held)

    return outlined.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(tie, "node binary, first binary")


def candidate_groups(parts: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of nodes that are tied to others by shared prefix shingles."""
    return connected_components(tied_nodes(parts, percent).select(F.col("node").alias("a"), F.col("first").alias("b")))


class _Joined:
    """Which nodes are connected so far; every node of a component has its label."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def connect(self, a: int, others: np.ndarray) -> None:
        labels = np.unique(np.append(self.label[others], self.label[a]))
        self.label[np.isin(self.label, labels)] = labels[0]


def _lists(tokens: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of some sets, one set after the other, and where each begins."""
    sizes = starts[which + 1] - starts[which]
    begin = np.cumsum(sizes) - sizes
    return tokens[np.repeat(starts[which] - begin, sizes) + np.arange(sizes.sum())], begin


def similar_sets(sets: list[np.ndarray], block: np.ndarray, percent: int = SIMILARITY) -> list[tuple[int, int]]:
    """Pairs of similar sets that together connect all that similar pairs connect.

    ``block`` numbers the sets' blocks; with two of them, only pairs across are looked for.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    across = len(np.unique(block)) > 1
    side = block[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, tokens, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    tokens = rank[tokens]
    bins = np.zeros((len(sets), BINS), np.int32)
    np.add.at(bins, (np.repeat(np.arange(len(sets)), sizes), tokens % BINS), 1)
    index: dict[int, list[tuple[int, int]]] = {}
    joined, links, present = _Joined(len(sets)), [], np.zeros(len(counts), bool)
    for i, n in enumerate(sizes.tolist()):
        own = tokens[starts[i]:starts[i + 1]]
        own.sort()
        head = own[:prefix_length(n, percent)].tolist()
        hits = [(j, min(n - at, int(sizes[j]) - place)) for at, token in enumerate(head) for j, place in index.get(token, ())]
        for at, token in enumerate(head):
            index.setdefault(token, []).append((i, at))
        if not hits:
            continue
        found = np.array(hits)
        others, at = np.unique(found[:, 0], return_index=True)
        needed = least_overlap(n, sizes[others], percent)
        keep = (100 * sizes[others] >= percent * n) & (found[at, 1] >= needed) & (joined.label[others] != joined.label[i])
        if across:
            keep &= side[others] != side[i]
        others, needed = others[keep], needed[keep]
        apart = np.abs(bins[others] - bins[i]).sum(axis=1)
        keep = apart <= n + sizes[others] - 2 * needed
        others, needed = others[keep], needed[keep]
        if len(others):
            present[own] = True
            theirs, begin = _lists(tokens, starts, others)
            overlap = np.add.reduceat(present[theirs].astype(np.int64), begin)
            present[own] = False
            others = others[overlap >= needed]
            # one link to each group that is connected already, or a large group would get a link for every pair
            others = others[np.unique(joined.label[others], return_index=True)[1]]
            links += [(int(order[i]), int(order[j])) for j in others]
            joined.connect(i, others)
    return links


def linked_nodes(docs: DataFrame, sets: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar nodes of the same candidate group."""
    members = sets.join(groups, "node").groupBy("component", "node").agg(F.min(F.struct("id", "tag")).alias("at"))
    members = stored(members.select("component", "node", "at.*"), "candidates")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / GROUP).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = members.join(blocks, "component").withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(as_bytes(batch.column(0)), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), found], ["id", "tag", "shingles"])

    wanted = members.select("id", "tag").distinct()
    if members.count() <= BROADCAST_NODES:  # then only the candidates' texts are shuffled
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, ["id", "tag"], "left_semi").dropDuplicates(["id", "tag"])
    found = texts.select("text", "id", "tag").mapInArrow(shingles, "id long, tag long, shingles binary")

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        links = similar_sets(sets, table.column("block").to_numpy(), percent)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.binary()), "b": pa.array([nodes[j] for _, j in links], pa.binary())})

    pairs = dealt.join(found, ["id", "tag"]).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "shingles")
    return pairs.groupBy("component", "low", "high").applyInArrow(compare, "a binary, b binary")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``id``, ``tag``, ``n_shingles`` and ``label``, which documents with words share if links connect them."""
    keyed = document_keys(docs)
    parts = stored(prefixes(keyed, size, percent), "shingle-sets")
    sets = parts.filter(F.col("part") == 0).select("doc_id", "id", "tag", "node", "n_shingles")
    links = linked_nodes(keyed, sets, candidate_groups(parts, percent), size, percent)
    labels = connected_components(links)
    return sets.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))


def similar_documents(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``id``, ``tag``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents are linked if their shingles of ``size`` words overlap by ``percent`` or more.
    """
    labelled = _grouped(docs, size, percent)
    smallest = labelled.filter(F.col("n_shingles") > 0).groupBy("label").agg(F.min("id").alias("smallest"))
    named = labelled.join(smallest, "label", "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return named.select("doc_id", "id", "tag", "n_shingles", F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))


def one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """One document of every group, with all columns: that with the smallest id, then text hash, then row.

    Of documents without words, only rows that repeat both id and text are a group.
    """
    wordless = F.when(F.col("n_shingles") == 0, F.struct("id", "tag")).alias("wordless")
    groups = _grouped(docs.select("doc_id", "text"), size, percent).groupBy("label", wordless)
    kept = groups.agg(F.min(F.struct("id", "tag")).alias("first")).select("first.*")
    packed = document_keys(docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), "row")
    # every task keeps one of its repeated rows first, so no task receives all copies of a text
    rows = packed.groupBy("id", "tag").agg(F.min("row").alias("row"))
    return rows.join(kept, ["id", "tag"], "left_semi").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of every document."""
    return similar_documents(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
