"""Readers for the file shapes vendors deliver: JSON pages and reports, JSON
Lines, tab-separated reports, CSV exports whose layout drifts, and creator
rosters with a preamble above the header.

Every reader is a Spark scan. Delimited files are first grouped by layout (header,
separator, encoding), which takes one row per file. Each group is then read by
Spark's CSV source, which splits large files over the cluster.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.cleaning import NULLISH, trim_space

#: Handle cells that mark a summary row of a roster, not a creator.
TOTAL_MARKERS = ["total", "grand total", "totals", "summary", "-"]

#: Rows of delimited files before their fields are mapped.
ROW_SCHEMA = "source_file string, modified_at timestamp, line_no long, header array<string>, fields map<string,string>"


# ---------------------------------------------------------------------------
# JSON


def read_pages(
    spark: SparkSession,
    path: str,
    records: str,
    context: Sequence[str] = (),
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Landed JSON pages (one document per file) → one row per record.

    The envelope is dropped; page-level ``context`` fields (currency, window,
    account) are carried onto each record, together with the page's file and
    the record's position, so "first" and "last" stay defined.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    pages = reader.json(path).select("*", F.col("_metadata.file_path").alias("source_file"))
    exploded = pages.select(
        *[F.col(c) for c in context], "source_file", F.posexplode_outer(records).alias("position", "_r")
    ).where(F.col("_r").isNotNull())
    return exploded.select(*context, "source_file", "position", "_r.*")


def _first_array_field(schema: T.StructType) -> str | None:
    for field in schema.fields:
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            return field.name
    return None


def read_report(spark: SparkSession, path: str, records_key: str | None = None) -> DataFrame:
    """A JSON report (plain or gzip): a top-level array, or an object with the
    records under ``records_key`` (by default its first array of objects).

    An object without such an array gives no rows. Each file is probed for its
    top-level shape, so a folder may mix both shapes.
    """
    probe = (
        spark.read.option("wholetext", "true").text(path)
        .select(F.col("_metadata.file_path").alias("f"), F.ltrim("value").startswith("[").alias("is_array"))
    )
    shapes = probe.collect()  # one row per file, not per record
    array_files = [r.f for r in shapes if r.is_array]
    object_files = [r.f for r in shapes if not r.is_array]
    parts = []
    if array_files:
        parts.append(spark.read.option("multiLine", "true").json(array_files))
    if object_files:
        objs = spark.read.option("multiLine", "true").json(object_files)
        key = records_key if records_key in objs.columns else (None if records_key else _first_array_field(objs.schema))
        if key is not None:
            parts.append(objs.select(F.inline_outer(key)))
    if not parts:
        return spark.createDataFrame([], "_empty string").where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.dropna(how="all")


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON Lines (plain or gzip by extension); blank lines are skipped."""
    return spark.read.schema(schema).json(path).dropna(how="all")


# ---------------------------------------------------------------------------
# Delimited text


@dataclass(frozen=True)
class Layout:
    """What files must share to be read together: separator, header, encoding and where rows may break."""

    sep: str
    header: tuple[str, ...]
    encoding: str
    breaks_in_cells: bool
    preamble: bool


def normalize_header(cell: Column, style: str = "plain") -> Column:
    """Header cell as a field name: BOM, quotes and outer space gone, lower case.

    ``style='underscore'`` also turns every run of non-alphanumerics into ``_``
    and trims ``_`` from both ends.
    """
    c = F.lower(F.trim(F.regexp_replace(cell, '[\ufeff"]', "")))
    if style == "underscore":
        c = F.regexp_replace(F.regexp_replace(c, "[^0-9a-z]+", "_"), "^_+|_+$", "")
    return c


def pick_field(fields: Column, candidates: Sequence[str], export_nulls: bool = True) -> Column:
    """The first candidate key of a field map with a usable (trimmed) value."""
    picks = []
    for name in candidates:
        v = trim_space(F.try_element_at(fields, F.lit(name)))
        usable = ~F.lower(v).isin(*NULLISH) if export_nulls else (v != "")
        picks.append(F.when(v.isNotNull() & usable, v))
    return F.coalesce(*picks) if picks else F.lit(None).cast("string")


def map_fields(rows: DataFrame, mapping: Mapping[str, Sequence[str]], keep: Sequence[str] = (),
               export_nulls: bool = True) -> DataFrame:
    """Target columns from a ``fields`` map by alias lists."""
    return rows.select(
        *keep, *[pick_field(F.col("fields"), aliases, export_nulls).alias(t) for t, aliases in mapping.items()]
    )


def _name(cell: str, style: str) -> str:
    """:func:`normalize_header` for the header cells that were read ahead."""
    name = cell.replace("\ufeff", "").replace('"', "").strip().lower()
    return re.sub("[^0-9a-z]+", "_", name).strip("_") if style == "underscore" else name


def _separator(line: str, separators: str) -> str:
    """The separator that occurs most outside quotes; of equals, the last one."""
    bare = re.sub('"[^"]*"', "", line)
    return max(reversed(separators), key=bare.count)


def file_layouts(
    spark: SparkSession, path: str, glob: str | None = None, separators: str = ",;\t", style: str = "plain",
    header_names: Sequence[str] | None = None,
) -> tuple[dict[Layout, list[str]], list[str]]:
    """Files under ``path`` by layout, and the files without a header.

    One pass over the lines gives a row per file: its header, whether it is
    valid UTF-8, and whether a quote stays open at the end of a line. The header
    is the first line that isn't blank or, with ``header_names``, the first that
    holds one of these names, however far down.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listed = [r.file for r in reader.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file")).collect()]
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_start") == 0).alias("top"),
        F.monotonically_increasing_id().alias("at"), "value")
    windows = spark.conf.get("spark.sql.legacy.javaCharsets", "false").lower() == "true"
    other = "windows-1252" if windows else "ISO-8859-1"
    text = F.coalesce(F.try_validate_utf8("value"), F.decode(F.col("value").cast("binary"), other))
    filled = F.col("top") & (F.trim(F.regexp_replace(text, "\ufeff", "")) != "")
    is_header = filled
    if header_names is not None:
        wanted = [n.lower() for n in header_names]
        is_header = filled & F.exists(F.split(text, f"[{separators}]"), lambda c: normalize_header(c, style).isin(wanted))
    heads = lines.groupBy("file").agg(
        F.min(F.when(is_header, F.struct("at", text.alias("line")))).alias("header"),
        F.min(F.when(filled, F.col("at"))).alias("first"),
        F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
        F.bool_or(F.length(F.regexp_replace(text, '[^"]', "")) % 2 == 1).alias("open_quote"),
    )
    layouts: dict[Layout, list[str]] = {}
    for row in heads.where(F.col("header").isNotNull()).collect():
        sep = _separator(row.header.line, separators)
        cells = next(csv.reader([row.header.line.removeprefix("\ufeff")], delimiter=sep))
        layout = Layout(sep, tuple(_name(c, style) for c in cells), "UTF-8" if row.utf8 else other, row.open_quote, row.header["at"] != row["first"])
        layouts.setdefault(layout, []).append(row.file)
    found = {file for files in layouts.values() for file in files}
    return layouts, sorted(set(listed) - found)


def _layout_rows(spark: SparkSession, layout: Layout, files: Sequence[str], style: str) -> DataFrame:
    """Rows of files of one layout, read by Spark's CSV source; large files are split unless cells hold line breaks."""
    columns = [f"c{k}" for k in range(len(layout.header))]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in columns))
        .option("sep", layout.sep).option("escape", '"').option("encoding", layout.encoding)
        .option("multiLine", layout.breaks_in_cells).option("header", not layout.preamble)
        .csv([re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(f)) for f in files])
        .select(
            *columns, F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    )
    if layout.preamble:  # rows of a file's first block count from its header on
        same = F.array(*[normalize_header(F.coalesce(c, F.lit("")), style) for c in columns]) == F.array(*map(F.lit, layout.header))
        starts = raw.where((F.col("block") == 0) & same).groupBy("source_file").agg(F.min("at").alias("header_at"))
        raw = raw.join(starts, "source_file").where((F.col("block") > 0) | (F.col("at") > F.col("header_at")))
    first = {name: column for name, column in reversed(list(zip(layout.header, columns))) if name}
    fields = F.create_map(*[x for name, column in first.items() for x in (F.lit(name), F.col(column))]).cast("map<string,string>")
    return raw.where(F.coalesce(*[F.nullif(F.trim(c), F.lit("")) for c in columns]).isNotNull()).select(
        "source_file", "modified_at", (F.col("block") + F.col("at").bitwiseAND(F.lit(2**33 - 1))).alias("line_no"),
        F.array(*map(F.lit, layout.header)).cast("array<string>").alias("header"), fields.alias("fields"))


def read_delimited(
    spark: SparkSession, path: str, glob: str | None = None, separators: str = ",;\t", style: str = "plain",
    header_names: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows of delimited files whose layouts differ, and the files without a header.

    A row has its ``source_file``, ``modified_at``, ``line_no`` (rising through
    a file), the file's ``header`` and ``fields``, a map from header name to
    cell. Cells under blank header cells are left out; of equal names the first
    counts. Short rows read as NULL and blank rows are dropped. Text that isn't
    UTF-8 is read as Windows-1252 (exports saved on Windows), or as Latin-1 when
    the session does not allow the JVM's Windows charsets
    (``spark.sql.legacy.javaCharsets``).
    """
    layouts, without = file_layouts(spark, path, glob, separators, style, header_names)
    rows = spark.createDataFrame([], ROW_SCHEMA)
    for layout, files in layouts.items():
        rows = rows.unionByName(_layout_rows(spark, layout, files, style))
    problem = "no header row naming a handle column" if header_names is not None else "no header row"
    return rows, spark.createDataFrame([(f, problem) for f in without], "source_file string, problem string")


def read_flat_report(spark: SparkSession, path: str, mapping: Mapping[str, Sequence[str]] | None = None,
                     glob: str | None = None) -> DataFrame:
    """Tab-separated reports read by header name; see :func:`read_delimited`.

    Without a ``mapping`` the raw ``fields`` map is returned.
    """
    rows, _ = read_delimited(spark, path, glob, "\t")
    return rows if mapping is None else map_fields(rows, mapping, keep=["source_file", "line_no"], export_nulls=False)


def read_drifting_csv(spark: SparkSession, path: str, mapping: Mapping[str, Sequence[str]] | None = None,
                      glob: str | None = None) -> DataFrame:
    """CSV exports whose separator and headers vary from file to file; see :func:`read_delimited`.

    Header cells become lower-case names with runs of other characters as ``_``.
    """
    rows, _ = read_delimited(spark, path, glob, style="underscore")
    return rows if mapping is None else map_fields(rows, mapping, keep=["source_file", "modified_at", "line_no"])


def read_roster(
    spark: SparkSession, path: str, mapping: Mapping[str, Sequence[str]], handle: str = "handle", glob: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Creator rosters: CSV with a preamble of any length above the header.

    The header is the first line holding an alias of the ``handle`` field. Blank
    rows and total rows are dropped and a leading ``@`` is stripped from the
    handle. Returns ``(rows, problems)``: ``problems`` lists files without a
    recognisable header, which give no rows.
    """
    rows, problems = read_delimited(spark, path, glob, header_names=mapping[handle])
    mapped = map_fields(rows, mapping, keep=["source_file", "line_no"], export_nulls=False)
    total = F.lower(F.trim(F.col(handle))).isin(*TOTAL_MARKERS)
    return mapped.where(F.col(handle).isNotNull() & ~total).withColumn(handle, F.regexp_replace(F.col(handle), "^@+", "")), problems


def profile_import(rows: DataFrame, mapping: Mapping[str, Sequence[str]]) -> DataFrame:
    """Dry run of an import: per file, rows, fields mapped and missing, one sample row.

    ``rows`` is the output of a reader before field mapping (it carries the
    ``header`` and ``fields`` columns). Nothing is written.
    """
    targets = list(mapping)
    def named(aliases):
        return lambda h: h.isin(*aliases)

    per_target = [F.when(F.exists(F.col("header"), named(list(al))), F.lit(t)) for t, al in mapping.items()]
    mapped = F.filter(F.array(*per_target), lambda x: x.isNotNull())
    sample = F.struct(*[pick_field(F.col("fields"), al).alias(t) for t, al in mapping.items()])
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(mapped).alias("fields_mapped"),
        F.min_by(sample, "line_no").alias("sample"),
    ).select(
        "source_file", "rows", "fields_mapped",
        F.array_except(F.array(*[F.lit(t) for t in targets]), F.col("fields_mapped")).alias("fields_missing"),
        "sample",
    )
