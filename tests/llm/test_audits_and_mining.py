"""The filter audit, hard negatives and token counts against brute-force versions, on small made-up rows."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import filter_audit, hard_negatives, token_counts

DOCS = "doc_id long, text string, lang string, n_words string"


def _fails(text: str, is_copy: bool) -> set[str]:
    words = re.findall(r"[^ \x09-\x0d]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": is_copy}
    return {name for name, fails in tests.items() if fails}


def _audit(docs, labels) -> dict:
    """Each order applied for real, one filter after the other."""
    rows = [(part or "", _fails(text or "", any((t or "") == (text or "") and (i is not None and (d is None or i < d)) for i, t, *_ in docs)), d)
            for d, text, part, *_ in docs]
    good, toxic = {d for d, q, _ in labels if d is not None and q == 1}, {d for d, _, t in labels if d is not None and t == 1}
    out: dict = {}
    for part in {r[0] for r in rows}:
        mine, worth = [r for r in rows if r[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                before = [r for r in mine if r not in left and name in r[1]]
                left = [r for r in left if name not in r[1]]
                worth[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), len(before), sum(r[1] == {name} for r in mine),
                                          sum(r[2] in good for r in gone), sum(r[2] in toxic for r in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(worth[order[step - 1]])
    return {key: tuple(counts) for key, counts in out.items()}


def test_filter_audit_equals_real_filtering(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["LOUD", "a#b", "x\vy", "é"]
    texts = [" ".join(rng.choices(words[:rng.choice([9, 300, 304])], k=rng.choice([3, 99, 100, 160]))) for _ in range(12)]
    texts += [None, "", "SHOUTING " * 120, " \n\t"]
    docs = [(k, rng.choice(texts), rng.choice(["de", "en", None, ""]), "clash") for k in range(60)] + [(None, texts[0], "en", None)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 60, 2)] + [(None, 1, 1), (99, 1, 1)]
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = found.collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == _audit(docs, labels)
    assert len(rows) == 600 * 3


def test_filter_audit_of_nothing_and_of_repeated_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    twice = filter_audit.audit_filters(spark.createDataFrame([(1, "a", "en", "")] * 2, DOCS), labels).filter("filter_order = 'ABCDE'")
    assert [tuple(r)[2:] for r in twice.orderBy("step").collect()][0] == (1, 0, 2, 0, 2, 2, 0, 240)


def _negatives(rows, anchors) -> set:
    out = set()
    for a, label, v in rows:
        if a in anchors:
            scored = sorted(((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a))
            for p, i, other in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                out |= {(a, i, rank, n, -p, -score) for rank, (score, n, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("size,block_rows", [(3, 7), (8, 64)])
def test_hard_negatives_equal_brute_force(spark, size, block_rows):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-9, 10, (400, size)).tolist()
    vectors[100:200] = [vectors[100]] * 100  # ties
    rows = [(k, int(rng.integers(0, 4)), v) for k, v in enumerate(vectors)]
    odd = [(None, 1, [1] * size), (900, None, [1] * size), (901, 1, None), (902, 1, [None] * size)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, label int, vector array<int>, place string").repartition(5)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, block_rows=block_rows)
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == _negatives(rows, set(range(0, 400, 20)))
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_blocks_are_skipped_when_their_bounds_exclude_them():
    anchors = np.array([0]), np.array([1]), np.array([[10, 0]])
    blocks = {0: [[9, 9], [8, 8]], 1: [[1, 1], [-5, 0]], 2: [[9, 0], [9, 1]]}
    read = []

    def zones():
        yield ["f"] * 3, list(blocks), np.array([np.min(b, axis=0) for b in blocks.values()]), np.array([np.max(b, axis=0) for b in blocks.values()])

    def read_block(_, number):
        read.append(number)
        return np.array([10, 11]) + number, np.array([1, 1]), np.array(blocks[number])

    window = hard_negatives.Windows(np.array([0]), np.array([-100]), np.array([100]), 2)
    assert hard_negatives.search(anchors, window, True, zones, read_block).tolist() == [[0, 90, 10], [0, 90, 12]]
    assert sorted(read) == [0, 2]


def test_neighbouring_places_on_the_curve_are_neighbouring_cells():
    cells = np.array([[x, y, z] for x in range(4) for y in range(4) for z in range(4)])
    places = [bytes(p) for p in hard_negatives.curve_places(cells)]
    along = cells[sorted(range(64), key=places.__getitem__)]
    assert len(set(places)) == 64 and (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    tokenizer = token_counts.Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = ["the", " cat", "'s", " ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "é", "漢字", "12", "٣", "!?", "<|endoftext|>", "࢏", "don't", "zq" * 9]
    texts = [None, "", " ", "x" * 5000, "漢" * 3000, *("".join(rng.choices(parts, k=rng.choice([3, 40, 900]))) for _ in range(200))]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7]), (7, "another text")]
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, piece string")
    expected = Counter((d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t in rows)
    for common in (1, 20, token_counts.COMMON_PIECES):
        assert Counter(tuple(r) for r in token_counts.count_tokens(docs, path, common).collect()) == expected
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
