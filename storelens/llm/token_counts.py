"""Count the tokens of texts without producing them.

A byte-level vocabulary first splits a text into pieces (a word with the space
before it, a number, punctuation, white space) and encodes each piece by
itself. So a text has as many tokens as its pieces have together, and a piece
needs to be encoded once, however many documents hold it:

1. Tasks count pieces. The most frequent ones are encoded and sent to every
   task; their number is bounded by ``common``.
2. Each document becomes the frequencies of its pieces. Those of common pieces
   are weighted and added at once. The others are dealt by piece, encoded once
   each, joined to the frequencies that stand beside them, and added up per
   document. A piece that isn't common has a small share of all pieces, so none
   of them overfills a task.

Defined results: a null text has no bytes and no tokens. Rows are counted one by
one, also where ids repeat or are missing. Strings of special tokens inside a
text are one token each, as the tokenizers library takes them by default.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.texts import read_table, stored

#: File of the vocabulary in the folder of tokenizers.
VOCABULARY = "byte_bpe_50k.json"
#: Pieces that every task knows the number of tokens of, at most.
COMMON_PIECES = 1 << 18
#: Longest common piece, in characters; longer ones are left to the join.
COMMON_LENGTH = 64
#: Pieces or words that a task holds at once while it counts.
HELD_PIECES = 150_000
#: How byte-level vocabularies split texts: contractions, words and numbers with a space before them, other signs, white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Start of a name that no piece has, as a piece has no space after a sign.
NO_PIECE = "- "
#: A document counts as too long above this number of tokens.
TOKEN_LIMIT = 1024


class PieceCounter:
    """Splits texts into the pieces of a byte-level vocabulary, and counts a piece's tokens.

    A text is first cut before every run of white space, which always ends a
    piece, so each distinct cut needs to be split once. ``PIECE`` splits it,
    unless it holds a character that the tokenizer puts into another class.
    White space and such characters are found by asking the tokenizer as they
    turn up.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.seen: set[str] = set()
        self.strange: set[str] = set()
        self.spaces = ""
        self.cutter = re.compile("(?s).+")

    def _split(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _meet(self, characters: set[str]) -> None:
        """Learn which of some new characters are white space (they share a piece with a space after them) or strange."""
        new = [c for c in characters if self._split(f"a{c} ")[-1] != " "]
        self.strange |= {c for c in characters if self._split(probe := f"a{c}1{c}!{c} {c}b") != PIECE.findall(probe)}
        self.seen |= characters
        if new:
            self.spaces += "".join(map(re.escape, new))
            self.cutter = re.compile(f"[{self.spaces}]*[^{self.spaces}]+|[{self.spaces}]+")

    def cuts(self, text: str) -> tuple[list[str], int]:
        """A text's cuts, and the number of special tokens between them."""
        if new := set(text) - self.seen:
            self._meet(new)
        parts = self.special.split(text) if self.special else [text]
        return [cut for part in parts for cut in self.cutter.findall(part)] if len(parts) > 1 else self.cutter.findall(text), len(parts) - 1

    def pieces(self, cut: str) -> list[str]:
        """Pieces of a cut."""
        return PIECE.findall(cut) if self.strange.isdisjoint(cut) else self._split(cut)

    def count(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each piece."""
        return [len(found.ids) for found in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]


def common_pieces(docs: DataFrame, path: str, common: int = COMMON_PIECES) -> dict[str, int]:
    """Number of tokens of the most frequent pieces, ``common`` of them at most.

    A task reports the pieces whose share of what it read is not tiny. A piece
    with a larger share of the whole corpus has that share in some task, too.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, cuts = PieceCounter(path), Counter()

        def report() -> pa.RecordBatch:
            found: Counter = Counter()
            for cut, n in cuts.items():
                for piece in counter.pieces(cut):
                    found[piece] += n
            least = max(2, sum(found.values()) // (4 * common))
            kept = [(p, n) for p, n in found.items() if n >= least and len(p) <= COMMON_LENGTH]
            return pa.RecordBatch.from_arrays([pa.array([p for p, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["piece", "uses"])

        for batch in batches:
            for text in batch.column(0):
                cuts.update(counter.cuts(text.as_py() or "")[0])
                if len(cuts) > 2 * HELD_PIECES:
                    yield report()
                    cuts.clear()
        yield report()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(path)
        for batch in batches:
            tokens = pa.array(counter.count(batch.column(0).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["piece", "n_tokens"])

    uses = stored(docs.select("text").mapInArrow(tally, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses")), "pieces")
    # the smallest step of frequency above which no more than the wanted number of pieces lie
    step = F.floor(8 * F.log2("uses")).alias("step")
    least, total = float("inf"), 0
    for row in uses.groupBy(step).count().orderBy(F.desc("step")).collect():  # one row per step: a few hundred at most
        total += row["count"]
        if total > common:
            break
        least = row["step"]
    chosen = uses.filter(step >= least).select("piece").mapInArrow(measure, "piece string, n_tokens long").toArrow()
    return dict(zip(chosen.column(0).to_pylist(), chosen.column(1).to_pylist()))


def count_tokens(docs: DataFrame, path: str, common: int = COMMON_PIECES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast(common_pieces(docs, path, common))
    names = ["doc_id", "tag", "n_bytes", "piece", "uses"]
    fields = [("doc_id", None), ("tag", pa.int64()), ("n_bytes", pa.int64()), ("piece", pa.string()), ("uses", pa.int64())]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the tokens of its common pieces, and one for each other piece.

        The first kind has a name in the place of the piece, so it is dealt evenly.
        """
        counter, tokens = PieceCounter(path), known.value
        weights: dict[str, tuple[int, list[str]]] = {}
        for batch in batches:
            rows: list[tuple] = []
            for doc, tag, size, text in zip(*(column.to_pylist() for column in batch.columns)):
                cuts, total = counter.cuts(text or "")
                others: Counter = Counter()
                for cut, n in Counter(cuts).items():
                    weight = weights.get(cut)
                    if weight is None:
                        pieces = counter.pieces(cut)
                        weight = sum(tokens.get(p, 0) for p in pieces), [p for p in pieces if p not in tokens]
                        if len(weights) >= HELD_PIECES:
                            weights.clear()
                        if len(cut) <= COMMON_LENGTH:
                            weights[cut] = weight
                    total += n * weight[0]
                    for piece in weight[1]:
                        others[piece] += n
                rows.extend((doc, tag, None, piece, n) for piece, n in others.items())
                rows.append((doc, tag, size, f"{NO_PIECE}{tag}", total))
                if len(rows) > HELD_PIECES // 3:
                    yield packed(rows, batch.schema.field(0).type)
                    rows = []
            yield packed(rows, batch.schema.field(0).type)

    def packed(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t or id_type) for c, (_, t) in zip(columns, fields)], names)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens of each row; rows of one piece stand together, so it is encoded once."""
        counter, tokens = PieceCounter(path), {}
        for batch in batches:
            pieces = batch.column(3).to_pylist()
            new = [p for p in dict.fromkeys(pieces) if p not in tokens and not p.startswith(NO_PIECE)]
            tokens |= dict(zip(new, counter.count(new)))
            whole = [int(p.startswith(NO_PIECE)) for p in pieces]
            totals = [uses * tokens.get(p, 1) for p, uses in zip(pieces, batch.column(4).to_pylist())]
            tokens = {pieces[-1]: tokens[pieces[-1]]} if pieces and not whole[-1] else {}  # the next batch may go on with it
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(totals, pa.int64()), pa.array(whole, pa.int64())], [*names[:3], "n_tokens", "copies"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("tag"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    dealt = keyed.mapInArrow(split, f"doc_id {kind}, tag long, n_bytes long, piece string, uses long").repartition("piece").sortWithinPartitions("piece")
    weighed = dealt.mapInArrow(weigh, f"doc_id {kind}, tag long, n_bytes long, n_tokens long, copies long")
    # rows that repeat id and text were added up together; they share the result
    whole = weighed.groupBy("doc_id", "tag").agg(F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("total"), F.sum("copies").alias("copies"))
    return whole.select("doc_id", "n_bytes", F.expr("total div copies").alias("n_tokens"), F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit of tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
