"""Web archives (WARC): write pages, normalise the compression, and read single records back.

Spark writes each partition of pages as one archive in a single gzip stream,
from which no record can be read without inflating all before it. The
normaliser inflates each archive once, from start to end, compresses every
record as a gzip member of its own, and writes a sidecar index of their
offsets next to the new archive. Readers then fetch a record by one range
read. Neither step holds more than one record in memory.

Pages with equal payloads of at least ``LEAST_SHARED`` bytes are stored once:
the page with the smallest id as a response, the others as revisits to it.

Defined results: null html is an empty payload. A page without an id sorts
last and comes back without one. Rows that repeat the id of a response are
responses, too. Line breaks in a URL become spaces.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shared_files import open_folder, publish
from storelens.llm.texts import NO_ID, read_table, work_folder

#: Bytes from which equal payloads are stored once.
LEAST_SHARED = 100
#: Bytes read at a time.
CHUNK = 1 << 20
#: Compression effort for record members.
EFFORT = 3
RECORD_END = "\r\n\r\n"

_INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def archive_records(pages: DataFrame) -> DataFrame:
    """One WARC record per page, as text without the record end."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url"), F.lit("")).alias("url"),
                        payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    place = F.coalesce(F.col("page_id"), F.lit(NO_ID))
    firsts = rows.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    rows = rows.join(firsts.filter(F.col("n") > 1).drop("n"), "digest", "left")
    again = F.coalesce(F.col("first") < place, F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                               _record_id(F.col("first")))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "), F.translate("url", "\r\n", "  "),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "))
    return rows.select(F.concat(head, F.octet_length(block), F.lit("\r\n\r\n"), block).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write pages as archives, each one gzip stream."""
    archive_records(pages).write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


def _inflated(stream) -> Iterator[bytes]:
    """Content of a gzip file, a chunk at a time, whatever its number of members."""
    inflate = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield inflate.decompress(data, CHUNK)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(31)


def split_header(record: bytes) -> tuple[dict[str, str], int]:
    """A record's header fields and where its block starts."""
    end = record.index(b"\r\n\r\n")
    lines = record[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line), end + 4


def read_records(stream) -> Iterator[bytes]:
    """Whole records, with their end marks, of an archive however it is compressed."""
    parts: list[bytes] = []
    size, wanted = 0, 0
    for chunk in _inflated(stream):
        parts.append(chunk)
        size += len(chunk)
        while size and size >= wanted:
            data = b"".join(parts)
            at = 0
            while True:
                end = data.find(b"\r\n\r\n", at)
                if end < 0:
                    wanted = 0
                    break
                fields, start = split_header(data[at:end + 4])
                stop = at + start + int(fields["Content-Length"]) + len(RECORD_END)
                if stop > len(data):
                    wanted = stop - at
                    break
                yield data[at:stop]
                at = stop
            parts, size = [data[at:]], len(data) - at
            if not wanted or wanted > size:
                break


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive of a folder with one gzip member per record; returns the sidecar indexes.

    The index names each record's archive, offset and length.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for uri in batch.column(0).to_pylist():
                system, path = open_folder(uri)
                name = f"{target}/{path.rpartition('/')[2].partition('.')[0]}"
                rows: list[tuple[int, int]] = []

                def write(out) -> None:
                    with system.open_input_stream(path, compression=None) as stream:
                        for record in read_records(stream):
                            deflate = zlib.compressobj(EFFORT, wbits=31)
                            offset = out.tell()
                            out.write(deflate.compress(record) + deflate.flush())
                            rows.append((offset, out.tell() - offset))

                sizes.append(publish(f"{name}.warc.gz", write))
                index = pa.table([pa.array([f"{name}.warc.gz"] * len(rows)), *(pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1))], schema=_INDEX)
                publish(f"{name}.index.parquet", lambda out: pq.write_table(index, out))
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["bytes"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    archives.mapInArrow(rewrite, "bytes long").agg(F.sum("bytes")).collect()
    return spark.read.schema("archive string, offset long, length long").option("pathGlobFilter", "*.index.parquet").parquet(target)


def _described(record: bytes) -> tuple:
    """Page id, payload size and digest, record type, and the page a revisit refers to."""

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    fields, start = split_header(record)
    http, body = split_header(record[start:])
    if fields["WARC-Type"] == "revisit":
        return page("WARC-Record-ID"), int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", page("WARC-Refers-To")
    payload = record[start + body:-len(RECORD_END)]
    return page("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None


def read_archives(index: DataFrame) -> DataFrame:
    """What each indexed record holds, read from its place in the archive."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for batch in batches:
            found = []
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != uri:
                    system, path = open_folder(archive)
                    uri, file = archive, system.open_input_file(path)
                file.seek(offset)
                found.append(_described(zlib.decompress(file.read(length), 31)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names)

    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives, and describe every page from what they hold."""
    work = work_folder(spark, "web-archive")
    write_archives(read_table(spark, folder, "pages"), f"{work}/streams")
    return read_archives(normalise_archives(spark, f"{work}/streams", f"{work}/members"))
