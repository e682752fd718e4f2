"""Encode and decode texts with a byte-pair vocabulary, long ones as a tree of pieces.

White space ends a word in these vocabularies, so a text of ordinary length is
encoded word by word, with each worker remembering the words it has seen. The
tokenizers library encodes every new word.

A longer text is cut into pieces that are encoded in parallel across the
cluster, wherever the cuts fall, even inside a word that goes on for
megabytes. The pieces are then joined pairwise up a tree. At a join the tokens
next to the cut may be wrong, so a window around it is encoded again, and
grows until it shares a token with the left side and one with the right side,
at the same places. All neighbouring tokens of the result then stand next to
each other in a correct encoding, which makes the whole encoding correct.

Defined results: a null text is encoded as an empty one and gives no tokens.
Every row is encoded by itself, also where ids repeat.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from storelens.llm.texts import as_bytes, document_keys, read_table

#: File of the vocabulary in the folder of tokenizers.
VOCABULARY = "word_bpe_49k.json"
#: Longest text, in characters, that one task encodes alone; longer ones are cut into pieces of this size.
PIECE_CHARS = 32_768
#: Characters on each side of a cut that are encoded again at first.
WINDOW_CHARS = 48
#: Bytes at the start of an encoded piece whose tokens can depend on what stands before it ("'re" and the like).
UNSURE_BYTES = 3
#: Memory, in bytes, for the words that a worker remembers while it encodes.
REMEMBERED_BYTES = 60_000_000
#: What the entry of a word takes besides its text and tokens.
ENTRY_BYTES = 200


class WordEncoder:
    """Encodes texts with a vocabulary whose words end at white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        added = {i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        #: bytes of normalised text that each token stands for
        self.lengths = np.array([len(n if i in added else n.removesuffix("</w>")) for i, n in enumerate(names)], np.int64)
        self.forget()

    def forget(self) -> None:
        """Give the memory of the words seen back."""
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}  # known until half of the memory was full; words still in use move over
        self.held = 0

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        words = text.split()
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            pass
        missing = {w for w in words if w not in known}
        known.update((w, self.before[w]) for w in missing if w in self.before)
        new = [w for w in missing if w not in known]
        known.update(zip(new, self._encode_words(new)))
        self.held += sum(len(w) + len(known[w]) + ENTRY_BYTES for w in missing)
        ids = b"".join([known[w] for w in words])
        if self.held > REMEMBERED_BYTES // 2:
            self.known, self.before, self.held = {}, known, 0
        return ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word.

        All words are encoded as one text and cut apart at their lengths. That
        needs words that keep their length when they are normalised, and a token
        that ends where each word does; otherwise words are encoded one by one.
        """
        texts = [w.decode() for w in words]
        if all(t.isascii() or (unicodedata.is_normalized("NFC", t) and len(t.lower().encode()) == len(w)) for t, w in zip(texts, words)):
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(texts)], add_special_tokens=False)[0].ids, "<u4")
            token_ends, word_ends = np.cumsum(self.lengths[ids]), np.cumsum([len(w) for w in words])
            cuts = np.searchsorted(token_ends, word_ends) + 1
            if len(ids) and cuts[-1] == len(ids) and (token_ends[cuts - 1] == word_ends).all():
                whole, places = ids.tobytes(), [0, *(4 * cuts).tolist()]
                return [whole[a:b] for a, b in zip(places, places[1:])]
        return [np.array(f.ids, "<u4").tobytes() for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: bytes) -> bytes:
        """The decoded text in UTF-8; these vocabularies put one space between tokens."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def safe_cut(text: str, at: int) -> int:
    """The nearest place at or before ``at`` where the characters on both sides are normalised apart."""
    while 0 < at < len(text):
        pair = text[at - 1:at + 1]
        if pair[1].isascii() or (not unicodedata.combining(pair[1]) and unicodedata.normalize("NFC", pair) ==
                                 unicodedata.normalize("NFC", pair[0]) + unicodedata.normalize("NFC", pair[1])):
            break
        at -= 1
    return at


def cut_text(text: str, size: int) -> list[str]:
    """Pieces of about ``size`` characters, halving the text again and again."""
    if len(text) <= size:
        return [text]
    middle = safe_cut(text, len(text) // 2)
    if middle in (0, len(text)):
        return [text]
    return cut_text(text[:middle], size) + cut_text(text[middle:], size)


def _shared(own: np.ndarray, own_at: np.ndarray, other: np.ndarray, other_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of tokens that two encodings have at the same place."""
    _, i, j = np.intersect1d(own_at, other_at, return_indices=True)
    same = own[i] == other[j]
    return i[same], j[same]


def join_encodings(words: WordEncoder, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
    """The encoding of ``left + right`` from the encodings of both.

    Places are counted in bytes of normalised text without white space, from the cut.
    """
    size = WINDOW_CHARS
    left_bytes, right_bytes = words.lengths[left_ids], words.lengths[right_ids]
    while True:
        low, high = safe_cut(left, max(0, len(left) - size)), safe_cut(right, min(len(right), size))
        whole_left, whole_right = low == 0, high == len(right)
        ids = np.frombuffer(words.encode((left[low:] + right[:high]).encode()), "<u4")
        before = int(words.lengths[np.frombuffer(words.encode(left[low:].encode()), "<u4")].sum())
        at = np.cumsum(words.lengths[ids]) - words.lengths[ids] - before
        # only the ends next to the cut can meet the window
        tail = min(len(left_ids), 4 * size + 8)
        left_at = -np.cumsum(left_bytes[len(left_ids) - tail:][::-1])[::-1]
        i, j = _shared(left_ids[len(left_ids) - tail:], left_at, ids, at)
        sure = (at[j] >= UNSURE_BYTES - before) & (at[j] + words.lengths[ids[j]] <= 0)
        head = right_ids[:4 * size + 8]
        right_at = np.cumsum(right_bytes[:len(head)]) - right_bytes[:len(head)]
        k, m = _shared(head, right_at, ids, at)
        sure_right = at[m] >= UNSURE_BYTES
        start = (len(left_ids) - tail + i[sure][0], j[sure][0]) if sure.any() else (0, 0) if whole_left else None
        end = (k[sure_right][-1], m[sure_right][-1]) if sure_right.any() else (len(right_ids), len(ids)) if whole_right else None
        if start and end and start[1] <= end[1]:
            return np.concatenate([left_ids[:start[0]], ids[start[1]:end[1]], right_ids[end[0]:]])
        size *= 2


def join_pieces(words: WordEncoder, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """One encoding from those of consecutive pieces, joined pairwise up the tree."""
    while len(pieces) > 1:
        pairs = zip(pieces[0::2], pieces[1::2])
        joined = [(a[0] + b[0], join_encodings(words, *a, *b)) for a, b in pairs]
        pieces = joined + pieces[len(pieces) - len(pieces) % 2:]
    return pieces[0][1]


def _encode_column(path: str, place: int, fields: list[tuple[int, str]]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            ids = pa.array([words.encode(t or b"") for t in as_bytes(batch.column(place))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k, _ in fields), ids], [*(n for _, n in fields), "ids"])
        words.forget()

    return encode


def _long_encodings(docs: DataFrame, path: str, size: int) -> DataFrame:
    """Token ids of texts that are longer than one piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, tag, text in zip(*(column.to_pylist() for column in batch.columns)):
                pieces = cut_text(text, size)
                n = len(pieces)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * n, pa.int64()), pa.array([tag] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(pieces, pa.string())],
                    ["id", "tag", "piece", "text"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        words = encoder(path)
        numbers = table.column("piece").to_pylist()
        texts, ids = table.column("text").to_pylist(), table.column("ids").to_pylist()
        once = [k for k, number in enumerate(numbers) if k == 0 or number != numbers[k - 1]]
        whole = join_pieces(words, [(texts[k], np.frombuffer(ids[k], "<u4")) for k in once])
        words.forget()
        return pa.table({"id": table.column("id")[:1], "tag": table.column("tag")[:1], "ids": pa.array([whole.astype("<u4").tobytes()], pa.binary())})

    pieces = docs.select("id", "tag", "text").mapInArrow(cut, "id long, tag long, piece int, text string")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = pieces.repartition(parts, "id", "tag", "piece").mapInArrow(
        _encode_column(path, 3, [(0, "id"), (1, "tag"), (2, "piece"), (3, "text")]), "id long, tag long, piece int, text string, ids binary")
    return encoded.groupBy("id", "tag").applyInArrow(join, "id long, tag long, ids binary")


def encode_documents(docs: DataFrame, path: str, size: int = PIECE_CHARS, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``others`` and ``ids`` (little-endian unsigned 32-bit integers) of every document."""
    keyed = document_keys(docs, *others)
    kept = docs.select("doc_id", *others)
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    short = keyed.filter(~is_long).select(*kept.columns, "text").mapInArrow(
        _encode_column(path, len(kept.columns), list(enumerate(kept.columns))), T.StructType([*kept.schema, T.StructField("ids", T.BinaryType())]))
    long_docs = keyed.filter(is_long)
    joined = long_docs.select(*kept.columns, "id", "tag").join(_long_encodings(long_docs, path, size), ["id", "tag"])
    return short.unionByName(joined.select(*kept.columns, "ids"))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the decoded text, in UTF-8, in the place of the ids, and digests of both."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            counts, digests, texts = [], [], []
            for ids in batch.column(1).to_pylist():
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                texts.append(words.decode(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded string")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them."""
    path = vocabulary_path()
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
