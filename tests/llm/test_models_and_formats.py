"""Tokens, archives, benchmark words, personal data and the trained models, on small made-up texts."""

import gzip
import hashlib
import random

import numpy as np
import pytest

from storelens.llm import bpe_tree, decontaminate, language_gru, outlier_rules, quality_neighbours, sanitise, web_archive

ODD = [None, "", " ", "Don't stop!!", "<|endoftext|> é İΣ", "x" * 3000, "漢字 한글 " * 200, "it's 3.14 " * 300]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [*enumerate(ODD), (None, "no id"), (3, ODD[3])]
    return spark.createDataFrame([(d, t, "extra") for d, t in rows], "doc_id long, text string, ids string")


def test_tree_encoding_equals_the_library(odd_docs):
    path = bpe_tree.vocabulary_path()
    library = bpe_tree.encoder(path).tokenizer
    encoded = bpe_tree.encode_documents(odd_docs, path, size=100)
    rows = bpe_tree.decode_documents(encoded, path).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if row.doc_id is not None:
            ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
            assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
            assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_pieces_join_to_the_whole_encoding():
    words, rng = bpe_tree.encoder(bpe_tree.vocabulary_path()), random.Random(3)
    parts = ["a", "b", "the", " ", "'", "re", "'s", "ll", "é", "e", "́", "1", "!", "<|endoftext|>", "漢", "H̱", "ing"]
    for _ in range(400):
        text = "".join(rng.choice(parts[:rng.choice([3, 9, len(parts)])]) for _ in range(300))
        pieces = bpe_tree.cut_text(text, rng.choice([7, 40]))
        joined = bpe_tree.join_pieces(words, [(p, np.frombuffer(words.encode(p.encode()), "<u4")) for p in pieces])
        assert joined.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_remembered_words_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(bpe_tree, "REMEMBERED_BYTES", 40_000)
    words = bpe_tree.WordEncoder(bpe_tree.vocabulary_path())
    for k in range(300):
        text = f"the same words and w{k} é{k} İ{k} \x1c{k}'s"
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
        held = sum(len(w) + len(ids) + bpe_tree.ENTRY_BYTES for known in (words.known, words.before) for w, ids in known.items())
        assert held <= bpe_tree.REMEMBERED_BYTES + 8 * bpe_tree.ENTRY_BYTES
    words.forget()
    assert not words.known and not words.before


def test_archives_store_equal_pages_once(spark, scratch):
    page = "<p>\r\n\r\nWARC/1.1 é</p>" * 20
    pages = [(5, "u", page), (2, "u\r\nv", page), (9, None, page), (1, "u", "short"), (3, "u", "short"), (None, "u", None), (4, "u", "y" * 3_000_000)]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"file://{scratch}/a")
    index = web_archive.normalise_archives(spark, f"file://{scratch}/a", f"file://{scratch}/b")
    found = {r.page_id: r for r in web_archive.read_archives(index).collect()}
    assert len(found) == len(pages)
    assert {p: (r.record_type, r.refers_to) for p, r in found.items() if r.record_type == "revisit"} == {5: ("revisit", 2), 9: ("revisit", 2)}
    for number, _, html in pages:
        data = (html or "").encode()
        assert (found[number].payload_bytes, found[number].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    row = index.orderBy("offset").first()
    with open(row.archive.removeprefix("file://"), "rb") as file:
        assert gzip.decompress(file.read(row.length)).startswith(b"WARC/1.1")


def test_benchmark_words(spark):
    long_item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([("a", long_item), ("b", "Tiny item"), ("c", None), ("d", "!!")], "item_id string, text string")
    texts = ["x ONE, two-three four five six seven eight nine ten y", "a tiny\nitem. tiny", long_item[4:-7], None, "", "É one"]
    docs = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "doc_id long, text string, words string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_benchmark_words(docs, items).collect()}
    assert found == {0: (12, 10, ["a"]), 1: (4, 2, ["b"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 0, [])}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {2, 3, 4, 5}
    left = {r.doc_id: r.text for r in decontaminate.remove_benchmark_words(docs, items).collect()}
    assert (left[0], left[1], left[5]) == ("x y", "a. tiny", "É one")


def test_personal_data_and_terms_that_give_it_away(spark):
    # names, addresses and numbers are made up for the test
    fillers = ["sun", "rain", "snow", "wind", "fog", "hail"]
    texts = [f"the {f} Zorblatt mail z@made.example the {f}" for f in fillers] + [f"the {f} and the sea" for f in fillers * 20]
    texts += ["card 4111 1111 1111 1111 ip 300.1.1.1 and 10.0.0.1 tel +49 (30) 1234567", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in sanitise.find_personal_data(docs).collect()}
    assert [s.value for s in found[0].email] == ["z@made.example"]
    assert [texts[0][s.start:s.end] for s in found[0].term if s.value == "removed"][:1] == ["Zorblatt"]
    assert not any(texts[0][s.start:s.end] == "the" for s in found[0].term)
    last = found[len(texts) - 2]
    assert (len(last.card), [s.value for s in last.ip], len(last.phone)) == (1, ["10.0.0.1"], 1)
    masked = {r.doc_id: r.text for r in sanitise.sanitise(docs).collect()}
    assert "Zorblatt" not in masked[0] and "[email]" in masked[0] and masked[6] == texts[6] and masked[len(texts) - 1] == ""


def test_a_name_beside_an_address_that_occurs_once(spark):
    # names and addresses are made up for the test
    once = "the sea, writes Quillon from q@made.example or p@made.example about the sea"
    texts = [once, once, *(f"Marbeck writes about the sea from place{k} or so" for k in range(80)), "Marbeck has r@made.example"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(texts[r.doc_id][s.start:s.end], s.value) for s in r.term] for r in sanitise.find_personal_data(docs).collect()}
    assert found[0] == found[1] == [("Quillon", "removed")]
    assert not any(term == "Marbeck" for terms in found.values() for term, _ in terms)


def test_a_name_far_from_the_address_it_gives_away(spark):
    # names and addresses are made up for the test
    far = "Quillon " + "wrote about the sea and " * 200 + "has q@made.example " + "and about the sea " * 200 + "Varnholt"
    docs = spark.createDataFrame([*enumerate([far, *(f"has wrote about the sea and place{k}" for k in range(80))])], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end, s.value) for s in r.term] for r in sanitise.find_personal_data(docs).collect()}
    assert found[0] == [(0, 7, "removed"), (len(far) - 8, len(far), "removed")]
    assert not any(found[k] for k in range(1, 81))


def test_outliers_go_and_the_bulk_stays(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for _ in range(120)]
    texts += [" ".join(f"{rng.choice(words)}###" for _ in range(100)), "few words", None, "same " * 100]
    rows = [(k, t, None, "s") for k, t in enumerate(texts)]
    found = {r.doc_id: r for r in outlier_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[k].kept for k in range(120))
    assert [found[k].kept for k in range(120, 124)] == [False] * 4
    assert [found[k].base_failed for k in range(120, 124)] == [False, True, True, True]


def test_rare_sources_and_languages_are_judged(spark):
    # made-up texts: plain words, and words buried in symbols
    rng = random.Random(4)
    words = [f"word{i}" for i in range(3000)]
    plain = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for _ in range(82)]
    junk = " ".join(f"{rng.choice(words)}###" for _ in range(100))
    rows = [(k, t, "en", "large") for k, t in enumerate(plain[:80])]
    rows += [(80, plain[80], "en", "rare"), (81, plain[81], "fr", None), (82, junk, "en", "junk"), (83, junk, "fr", "junk"), (84, junk, None, None)]
    found = {r.doc_id: r for r in outlier_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [k for k in range(85) if not found[k].kept] == [82, 83, 84]
    assert all(r.distance is not None for r in found.values())


def test_text_counts():
    counts = outlier_rules.count_texts([b"a b a b a\nx|y\nx|y\n\n\n", None])
    assert {k: v.tolist() for k, v in counts.items()} == {
        "n_words": [7, 0], "word_chars": [11, 0], "n_symbols": [2, 0], "n_dup_lines": [1, 0], "n_repeat_words": [5, 0]}


def test_models_tell_held_out_texts_apart(spark, sf001):
    accuracy = language_gru.languages_job(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert accuracy.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
    scores = quality_neighbours.quality_scores_job(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out")
    assert scores.selectExpr("avg(int(predicted = quality))").first()[0] > 0.95


def test_models_without_anything_to_learn_from(spark, odd_docs):
    rows = {r.doc_id: r.language for r in language_gru.label_languages(odd_docs, None).collect()}
    assert {r.lang_pred for r in rows.values()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality long")
    model = quality_neighbours.fit_neighbours(odd_docs, labels)
    assert {r.score for r in quality_neighbours.score_quality(odd_docs, model).collect()} == {0.5}


def test_languages_of_short_texts_are_learned(spark):
    # made-up texts: French ones are all shorter than a segment
    english, french = "the quick fox went with the others and then they thought of this".split(), "où est la forêt près du château déjà là".split()
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(english, k=60)), "en") for k in range(100)]
    rows += [(k, " ".join(rng.choices(french, k=6)), "fr") for k in range(100, 200)] + [(200, None, "de"), (201, " 12 ", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_gru.fit_network(docs)
    assert network.languages == ["en", "fr"]
    found = language_gru.label_languages(docs, network).filter("lang != 'de'")
    assert found.selectExpr("avg(int(lang = language.lang_pred))").first()[0] > 0.95
