"""Removal of repeated lines, spans and near duplicates, against plain-Python versions on small made-up texts."""

import random

import numpy as np
import pytest

import corpus_pipeline
from storelens.llm import components, jaccard_join, line_dedup, repeated_spans
from storelens.llm.texts import PIECE, word_block

WORDS = [f"w{i}" for i in range(400)] + ["É", "ß", "The", "the"]


def some_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: copies, near copies, shared passages and lines, nulls, empty and very long ones."""
    rng = random.Random(5)
    base, line = some_text(rng, 120), "  A shared line of more than forty characters, here. "
    texts = [base, base, base.replace("w1 ", "x1 ", 1), base + " end", None, "", "   ", "one", "ONE", "two words"]
    texts += [f"{some_text(rng, 30)}\n{line.upper() if k % 2 else line}\t\n{some_text(rng, 15)}" for k in range(7)]
    texts += [some_text(rng, 25) + " " + " ".join(base.split()[40:75]) for _ in range(3)]
    texts += ["again and " * 400, some_text(rng, 20_000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(d, t, "en", "mixed") for d, t in odd_texts] + [(None, "no id here", None, None), (1, odd_texts[1][1], "en", "mixed")]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, row string")


def test_word_hashes_depend_on_words_only():
    block = word_block([b"a b\tc", None, b"", b"c  b a"])
    assert block.text.tolist() == [0, 0, 0, 3, 3, 3]
    assert block.hash[:3].tolist() == block.hash[:2:-1].tolist()
    assert len(block.windows(2)[0]) == 4 and len(np.unique(block.windows(2)[1])) == 4


@pytest.mark.parametrize("before", [0, PIECE - 3, PIECE, 2 * PIECE + 1])
def test_words_of_long_texts_hash_as_they_do_alone(before):
    long_word = b"xyz" * PIECE
    block = word_block([b" " * before + b"straddle " + long_word + b" end"])
    assert block.hash.tolist() == [word_block([w]).hash[0] for w in (b"straddle", long_word, b"end")]


def test_lines_shared_by_many_documents_stay_in_the_last(docs):
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect() if r.doc_id is not None}
    for doc in range(10, 16):
        assert rows[doc].line_dedup.n_dropped == 1 and "hared line" not in rows[doc].text.lower()
    assert rows[16].line_dedup.n_dropped == 0
    assert (rows[4].text, rows[4].line_dedup.n_lines) == ("", 1)
    assert rows[0].row == "mixed"


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    index = line_dedup.PerfectHash.build(keys)
    assert sorted(index.numbers(keys).tolist()) == list(range(len(keys)))
    assert line_dedup.PerfectHash.build(keys[:0]).numbers(keys[:2]).tolist() == [-1, -1]


def test_later_windows_lose_their_words(docs, odd_texts):
    seen, expected = set(), {}
    for doc, text in odd_texts:
        words = (text or "").split()
        hit = set()
        for k in range(len(words) - repeated_spans.WINDOW + 1):
            window = tuple(words[k:k + repeated_spans.WINDOW])
            if window in seen:
                hit |= set(range(k, k + repeated_spans.WINDOW))
            seen.add(window)
        expected[doc] = (" ".join(w for k, w in enumerate(words) if k not in hit), len(hit))
    rows = repeated_spans.remove_repeated_spans(docs, bits=16).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows if r.doc_id is not None} == expected


def test_groups_of_similar_documents(docs, odd_texts):
    rows = jaccard_join.similar_documents(docs).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == docs.count() and found[None] is None
    assert [found[d] for d in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert found[8] == 7 and found[4] == 4 and found[5] == 5 and found[9] == 9
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert not {1, 2, 3, 8} & {r.doc_id for r in kept.collect()}


def test_one_row_of_each_group_stays(spark):
    # made-up texts: a table loaded twice, copies without ids, and an id given to two texts
    first, second, third, fourth = (" ".join(f"{name}{k}" for k in range(80)) for name in "abcd")
    rows = [(1, first), (1, first), (1, first + " end"), (2, first), (None, second), (None, second), (None, second + " end")]
    rows += [(7, third), (7, fourth), (8, ""), (8, ""), (9, "")]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:1]) for r in kept) == [(0, "b"), (1, "a"), (7, "c"), (7, "d"), (8, ""), (9, "")]


def test_copies_with_a_fifth_of_new_text_are_near_duplicates(spark):
    words = [f"v{k}" for k in range(150)]
    texts = [" ".join(words[:100]), " ".join(words[:120]), " ".join(words[:150])]
    made = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    # 96 of 116 runs of five words are shared by the first two, 116 of 146 by the last two
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, made, "").collect()} == {0, 2}
    assert {r.component_id for r in jaccard_join.similar_documents(made).collect()} == {0, 1, 2}


@pytest.mark.parametrize("seed", range(3))
def test_similar_sets_match_all_pairs(seed):
    rng = np.random.default_rng(seed)
    base = [rng.choice(10_000, 60, replace=False) for _ in range(6)]
    sets = [np.unique(np.concatenate([b[rng.integers(0, 12):], rng.choice(10_000, rng.integers(0, 8))])).astype(np.uint64) for b in base * 12]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    found = list(range(len(sets)))
    for i, j in jaccard_join.similar_sets(sets, np.zeros(len(sets))):
        old, new = found[i], found[j]
        found = [new if c == old else c for c in found]
    assert len(set(zip(component, found))) == len(set(component)) == len(set(found))


def test_near_copies_get_few_links():
    base = np.arange(1000, 1200, dtype=np.uint64)
    copies = [np.sort(np.append(base, np.uint64(k))) for k in range(100)]
    assert len(jaccard_join.similar_sets(copies, np.zeros(100))) == 99


def test_a_shared_passage_chains_no_unlike_documents(spark, monkeypatch):
    # made-up texts around one passage, short and long, each with copies that are more and less like it; the sketches are full
    monkeypatch.setattr(jaccard_join, "SKETCH_BITS", 10)
    monkeypatch.setattr(jaccard_join, "COUNT_BITS", 4)
    passage, texts = [f"p{k}" for k in range(60)], []
    for k, n in enumerate([200, 300, 440, 450, 500, 580, 900, 1700, 2100, 5000] * 2):
        words = passage + [f"d{k}w{i}" for i in range(n)]
        texts += [words, words[:int(len(words) * 0.87)], words[:int(len(words) * 0.87 * 0.83)]]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    parts = jaccard_join.prefixes(jaccard_join.document_keys(docs), 4, 85).cache()
    sizes = jaccard_join.candidate_groups(parts, 85).groupBy("component").count().collect()
    assert len(sizes) == 20 and max(r["count"] for r in sizes) <= 3
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {k: k - 1 if k % 3 == 1 else k for k in range(len(texts))}


@pytest.mark.parametrize("batch", [7, 10_000])
def test_near_copies_are_tied_once_a_shingle(spark, batch):
    # made-up text in 150 versions, each with other words replaced, and unlike texts that quote a part of it
    rng = np.random.default_rng(5)
    base = [f"p{k}" for k in range(300)]
    texts = []
    for k in range(150):
        words = list(base)
        for place in rng.choice(300, 6, replace=False):
            words[place] = f"d{k}w{place}"
        texts.append(words)
    texts += [base[:50] + [f"u{k}w{i}" for i in range(250)] for k in range(10)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        parts = jaccard_join.prefixes(jaccard_join.document_keys(docs), 4, 85).cache()
        listed = parts.selectExpr("sum(size(prefix))").first()[0]
        assert 0 < jaccard_join.tied_nodes(parts, 85).count() < listed
        sizes = [r["count"] for r in jaccard_join.candidate_groups(parts, 85).groupBy("component").count().collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sizes == [150]


@pytest.mark.parametrize("seed", range(3))
def test_groups_by_outline_part_no_similar_sets(seed):
    rng = np.random.default_rng(seed)
    base = [rng.choice(2**40, n, replace=False) for n in (3, 40, 60, 90, 200, 210)]
    sets = [np.unique(np.concatenate([b[rng.integers(0, 1 + len(b) // 8):], rng.choice(2**40, rng.integers(0, 1 + len(b) // 8))])).astype(np.uint64)
            for b in base * 20]
    shingle = np.sort(rng.integers(0, 3, len(sets)))
    outlines = np.frombuffer(b"".join(map(jaccard_join.outline, sets)), np.uint8).reshape(len(sets), -1)
    first = jaccard_join.near_outlines(shingle, np.array([len(s) for s in sets]), outlines, 85)
    assert (shingle[first] == shingle).all() and 3 < len(set(first)) < len(sets)
    for i, a in enumerate(sets):
        for j in np.flatnonzero((shingle[:i] == shingle[i]) & (first[:i] != first[i])):
            common = len(np.intersect1d(a, sets[j]))
            assert 100 * common < 85 * (len(a) + len(sets[j]) - common)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.dedup_lines(none).count() == 0
    assert repeated_spans.remove_repeated_spans(none, bits=16).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0


def test_stages_keep_columns_named_like_their_own(spark):
    # made-up texts with columns that the operators' results are also named after
    rng = random.Random(8)
    rows = [(k, some_text(rng, 80), "en", f"mine {k}", f"line {k}", k) for k in range(12)] + [(None, "the end " * 9000, "en", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, line_dedup string, n_tokens long")
    kept = corpus_pipeline.drop_shared_lines(spark, corpus_pipeline.keep_known_languages(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.language, r.line_dedup) for r in kept.collect()} == {(r[0], r[3], r[4]) for r in rows}
    tokens = corpus_pipeline.encode_texts(spark, kept, "")
    assert tokens.columns == ["doc_id", "lang", "language", "line_dedup", "n_tokens", "n_tokens_", "ids"]
    assert {(r.doc_id, r.language, r.n_tokens) for r in tokens.collect()} == {(r[0], r[3], r[5]) for r in rows}
    assert tokens.filter("n_tokens_ > 0 and octet_length(ids) = 4 * n_tokens_").count() == len(rows)
