"""Readers over small files written by the tests (all contents are made up for the tests)."""

import gzip
import json
import os

from storelens.sources import files as S


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    data = text.encode(encoding) if isinstance(text, str) else text
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_read_pages_keeps_context_and_order(spark, scratch):
    _write(scratch, "p1.json", json.dumps({"currency": "EUR", "data": {"x": 1}, "results": [{"id": "a"}, {"id": "b"}]}))
    _write(scratch, "p2.json", json.dumps({"currency": "USD", "results": []}))
    rows = S.read_pages(spark, scratch, "results", context=["currency"]).orderBy("position").collect()
    assert [(r.currency, r.position, r.id) for r in rows] == [("EUR", 0, "a"), ("EUR", 1, "b")]


def test_read_report_shapes(spark, scratch):
    arr = os.path.join(scratch, "arr")
    os.makedirs(arr)
    _write(arr, "a.json", json.dumps([{"sku": "A", "units": 1}, {"sku": "B", "units": 2}]))
    with gzip.open(os.path.join(arr, "b.json.gz"), "wt") as fh:
        fh.write(json.dumps({"meta": {"n": 1}, "rows": [{"sku": "C", "units": 3}]}))
    got = sorted((r.sku, r.units) for r in S.read_report(spark, arr).collect())
    assert got == [("A", 1), ("B", 2), ("C", 3)]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    _write(empty, "e.json", json.dumps({"status": "DONE", "count": 0}))
    assert S.read_report(spark, empty).count() == 0


def test_read_jsonl_skips_blank_lines(spark, scratch):
    with gzip.open(os.path.join(scratch, "d.jsonl.gz"), "wt") as fh:
        fh.write('{"asin": "X", "units": 2}\n\n{"asin": "Y", "units": 0}\n')
    rows = S.read_jsonl(spark, scratch, "asin string, units long").orderBy("asin").collect()
    assert [(r.asin, r.units) for r in rows] == [("X", 2), ("Y", 0)]


def test_flat_report_by_header(spark, scratch):
    _write(scratch, "r1.txt", '﻿"SKU"\tQuantity\tReason\nA1\t2\tDAMAGED\n\t\t\nB2\t1\n')
    _write(scratch, "r2.txt", "reason\tsku\nTOO_SMALL\tC3\n")
    rows = S.read_flat_report(spark, scratch, {"sku": ["sku"], "qty": ["quantity"], "reason": ["reason"]})
    got = sorted((r.sku, r.qty, r.reason) for r in rows.collect())
    assert got == [("A1", "2", "DAMAGED"), ("B2", "1", None), ("C3", None, "TOO_SMALL")]


def test_flat_report_falls_back_to_latin1(spark, scratch):
    _write(scratch, "w.txt", "sku\ttitle\nA\tcaf\xe9\n", encoding="latin-1")
    row = S.read_flat_report(spark, scratch, {"title": ["title"]}).collect()[0]
    assert row.title == "caf\xe9"


def test_drifting_csv_layouts(spark, scratch):
    _write(scratch, "a.csv", "\n\nSKU,Return Rate (%),ASIN\nS1,\"1,5\",B01\nS2,n/a,B02\n")
    _write(scratch, "b.csv", "sku;return-rate;asin\nS3;2.5;B03\n")
    _write(scratch, "c.csv", "SKU\tReturn Rate\tASIN\nS4\t--\tB04\n")
    mapping = {"sku": ["sku"], "rate": ["return_rate", "return_rate_pct"], "asin": ["asin"]}
    got = sorted((r.sku, r.rate, r.asin) for r in S.read_drifting_csv(spark, scratch, mapping).collect())
    assert got == [("S1", "1,5", "B01"), ("S2", None, "B02"), ("S3", "2.5", "B03"), ("S4", None, "B04")]


def test_roster_with_preamble_and_profile(spark, scratch):
    _write(scratch, "r.csv", "Creator export\nGenerated 2025-01-01\nHandle,Name,Creator ID\n@alice,Alice A,11\n,,\n"
                             "bob,Bob,12\nTotal,,\n")
    _write(scratch, "bad.csv", "just,some\nrows,here\n")
    mapping = {"handle": ["handle", "creator handle"], "name": ["name"], "creator_id": ["creator id"],
               "email": ["email"]}
    rows, problems = S.read_roster(spark, scratch, mapping)
    assert sorted((r.handle, r.name, r.creator_id) for r in rows.collect()) == [("alice", "Alice A", "11"), ("bob", "Bob", "12")]
    assert [os.path.basename(r.source_file) for r in problems.collect()] == ["bad.csv"]
    raw, _ = S.read_delimited(spark, os.path.join(scratch, "r.csv"), header_names=mapping["handle"])
    prof = S.profile_import(raw, mapping).collect()[0]
    assert prof.rows == 3 and prof.fields_mapped == ["handle", "name", "creator_id"] and prof.fields_missing == ["email"]
    assert prof.sample.handle == "@alice"


def test_windows_exports_keep_their_punctuation(spark, scratch):
    _write(scratch, "w.txt", "sku\ttitle\nA\t“Caf\xe9” €5\n", encoding="cp1252")
    row = S.read_flat_report(spark, scratch, {"title": ["title"]}).collect()[0]
    assert row.title == "“Caf\xe9” €5"


def test_report_records_key_and_page_schema(spark, scratch):
    named = os.path.join(scratch, "named")
    os.makedirs(named)
    _write(named, "r.json", json.dumps({"meta": [{"x": 1}], "reportData": [{"asin": "A", "units": 2}]}))
    assert [(r.asin, r.units) for r in S.read_report(spark, named, records_key="reportData").collect()] == [("A", 2)]
    assert S.read_report(spark, named, records_key="missing").count() == 0
    pages = os.path.join(scratch, "pages")
    os.makedirs(pages)
    _write(pages, "p.json", json.dumps({"currency": "USD", "data": [{"id": "1", "spend": "2.5"}, {"id": "2"}]}))
    rows = S.read_pages(spark, pages, "data", context=["currency"],
                        schema="currency string, data array<struct<id:string, spend:string, clicks:string>>")
    assert sorted((r.id, r.spend, r.clicks) for r in rows.collect()) == [("1", "2.5", None), ("2", None, None)]


def test_quoted_cells_keep_delimiters_and_quotes(spark, scratch):
    _write(scratch, "q.csv", 'sku;name;note\nS1;"Tee; ""Linen"" cut";"a;b"\nS2;Plain;\n')
    rows = S.read_drifting_csv(spark, scratch, {"sku": ["sku"], "name": ["name"], "note": ["note"]})
    got = sorted((r.sku, r.name, r.note) for r in rows.collect())
    assert got == [("S1", 'Tee; "Linen" cut', "a;b"), ("S2", "Plain", None)]


def test_line_breaks_inside_cells_and_blank_header_cells(spark, scratch):
    _write(scratch, "odd [1] name.txt", 'sku\t\t\tnote\tnote\nA\tx\ty\t"two\nlines, ""quoted"""\tlater\nB\tx\ty\tplain\n')
    rows = S.read_flat_report(spark, scratch, {"sku": ["sku"], "note": ["note"]}).orderBy("line_no").collect()
    assert [(r.sku, r.note) for r in rows] == [("A", 'two\nlines, "quoted"'), ("B", "plain")]


def test_roster_header_below_a_long_preamble(spark, scratch):
    preamble = "".join(f"Note {k},about,the export\n" for k in range(30))
    _write(scratch, "r.csv", preamble + "Username,Name\nann,Ann\nNote 3,about\n")
    _write(scratch, "s.csv", "Username,Name\n@bob,Bob\n")
    _write(scratch, "blank.csv", "\n \n")
    rows, problems = S.read_roster(spark, scratch, {"handle": ["username"], "name": ["name"]})
    assert sorted((r.handle, r.name) for r in rows.collect()) == [("Note 3", "about"), ("ann", "Ann"), ("bob", "Bob")]
    assert [os.path.basename(r.source_file) for r in problems.collect()] == ["blank.csv"]


def test_large_files_are_split_and_keep_their_order(spark, scratch):
    preamble = "About this export\n\n"
    _write(scratch, "big.csv", preamble + "handle,name\n" + "".join(f"h{k},n{k}\n" for k in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        raw, _ = S.read_delimited(spark, scratch, header_names=["handle"])
        assert raw.rdd.getNumPartitions() > 5
        assert [r.fields["handle"] for r in raw.orderBy("line_no").collect()] == [f"h{k}" for k in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
