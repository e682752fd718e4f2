"""Find personal data, and the words in the same text that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Masking them is not enough when a name or place in a text with an address occurs
nowhere else in the corpus: whoever reads the name knows the address. How much
a term tells about an entity is measured over the whole corpus as their
pointwise mutual information, as a share of all that there is to know about
the entity. Terms above ``GENERALISE`` are replaced by their kind, and those
that occur with the entity only are removed.

All words of a text with an entity are judged, however far from it. Most entities
occur once, so there is no least number of occurrences; instead, ``DOUBT`` draws
what a term discloses towards what is known without it, the more so the fewer
texts have the term. Copies of a text count once, so they are no evidence. Terms
are counted in all texts. All work is done by DataFrame functions.

Defined results: a null text is empty and holds nothing. Spans count code
points from 0 and end before their end. Rows that repeat an id and a text
share their findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.texts import document_keys, read_table, stored

GENERALISE = 0.9
#: Texts' worth of doubt about what a term discloses.
DOUBT = 0.25
_LOCAL = "A-Za-z0-9._%+-"
#: What each kind looks like. A match begins where its run of characters does, or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Text without which a kind cannot occur.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_TERM = r"[\p{L}\p{N}]{3,}"
#: Pieces of a text in which words are looked for; none ends within a word.
_PIECE = r"(?s).{1,1000}+[\p{L}\p{N}]*+"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_valid(kind: str, match: Column) -> Column:
    """Whether a match is more than a lookalike."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def find_matches(text: Column, pattern: str) -> Column:
    """Start, end and value of all matches; their places follow from the lengths of what lies between."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(parts, none, add, lambda seen: F.filter(seen["spans"], lambda s: s["value"].isNotNull()))
    return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(_SPANS))


def _found(kind: str, text: Column) -> Column:
    spans = F.filter(find_matches(text, PATTERNS[kind]), lambda s: _is_valid(kind, s["value"]))
    if kind == "card":
        return F.when(text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), spans).otherwise(F.array().cast(_SPANS))
    return F.when(F.contains(text, F.lit(_NEEDED[kind])), spans).otherwise(F.array().cast(_SPANS))


def find_entities(docs: DataFrame) -> DataFrame:
    """Per document, the spans of each kind and, where there are any, the different ``entities`` and all other ``words``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = document_keys(docs).select("doc_id", "id", "tag", text.alias("text"), *(_found(kind, text).alias(kind) for kind in KINDS))
    spans = F.concat(*KINDS)
    entities = F.array_distinct(F.transform(spans, lambda s: F.lower(s["value"])))
    apart = F.filter(_words(F.col("text")), lambda w: ~F.exists(spans, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return found.select("doc_id", "id", "tag", *KINDS, entities.alias("entities"), F.when(F.size(spans) > 0, apart).alias("words"))


def _words(text: Column) -> Column:
    """All terms of a text with their places."""
    def placed(piece: Column) -> Column:
        return F.transform(find_matches(piece["value"], _TERM), lambda s: F.struct(
            (s["start"] + piece["start"]).alias("start"), (s["end"] + piece["start"]).alias("end"), F.lower(s["value"]).alias("term")))

    return F.flatten(F.transform(find_matches(text, _PIECE), placed))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Per text (``tag``), the terms that disclose one of its entities, and whether one occurs with that entity ``only``."""
    texts = found.filter(F.size("entities") > 0).select("tag", "entities", F.array_distinct("words.term").alias("terms")).dropDuplicates(["tag"])
    total = F.lit(float(max(found.agg(F.count_distinct("tag")).first()[0], 2)))
    entities = texts.select("tag", F.explode("entities").alias("entity"))
    entities = stored(entities.join(entities.groupBy("entity").agg(F.count("*").alias("n_entity")), "entity"), "entities-of-texts")
    chance = F.least(F.col("n_entity") / total, F.lit(0.5))
    # a term in more texts than this discloses nothing about the entity, even if it is in all of the entity's texts
    most = (F.col("n_entity") + DOUBT * chance) / F.pow(chance, F.lit(1 - GENERALISE)) - DOUBT + 1e-6
    limits = entities.groupBy("tag").agg(F.max(most).alias("most"), F.min(F.struct("n_entity", "entity")).alias("rarest"))
    # every task adds up its own words first, so the join sees each term once, however common it is
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    in_texts = docs.select("text").distinct().select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    rare = texts.select("tag", F.explode("terms").alias("term")).join(in_texts, "term").join(limits, "tag").filter(F.col("n_term") <= F.col("most"))
    # a term of one text only discloses most about the rarest entity there, so the others need no look
    looked_at = (F.col("n_term") > 1) | (F.col("entity") == F.col("rarest.entity"))
    pairs = rare.join(entities, "tag").filter(looked_at & (F.col("n_term") <= most)).select("tag", "entity", "term", "n_entity", "n_term")
    pairs = stored(pairs, "terms-with-entities")
    together = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n_both"))
    given = (F.col("n_both") + DOUBT * chance) / (F.greatest("n_term", "n_both") + DOUBT)
    revealing = together.filter(F.ln(given / chance) / -F.ln(chance) >= GENERALISE).select(
        "entity", "term", (F.col("n_both") >= F.col("n_term")).alias("only"))
    return pairs.select("tag", "entity", "term").join(revealing, ["entity", "term"]).groupBy("tag", "term").agg(F.max("only").alias("only"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document, the spans of each kind and, as ``term``, those of the other words that give them away."""
    found = stored(find_entities(docs), "entities")
    kind = F.when(F.col("only"), "removed").otherwise("generalised")
    revealing = revealing_terms(docs, found).groupBy("tag").agg(F.map_from_entries(F.collect_list(F.struct("term", kind))).alias("kinds"))
    marked = F.transform("words", lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), F.try_element_at("kinds", w["term"]).alias("value")))
    joined = found.join(revealing, "tag", "left")
    term = F.coalesce(F.filter(marked, lambda w: w["value"].isNotNull()), F.array().cast(_SPANS))
    return joined.select("doc_id", "id", "tag", *KINDS, term.alias("term"))


def mask_text(text: Column, kinds: list[str]) -> Column:
    """``text`` with each span replaced by its kind, and terms that disclose everything removed."""
    def named(kind: str) -> Column:
        removed = F.lit(kind == "term")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(
            removed & (s["value"] == "removed"), "").otherwise(f"[{kind}]").alias("value")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        return F.when(span["start"] < seen["at"], F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(seen["out"], gap, span["value"]).alias("out")))

    return F.aggregate(F.array_sort(F.flatten(F.array(*map(named, kinds)))), start, add,
                       lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.lit(2**31 - 1))))


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with personal data, and what gives it away, masked."""
    found = find_personal_data(docs).dropDuplicates(["id", "tag"]).drop("doc_id")
    joined = document_keys(docs).join(found, ["id", "tag"])
    return joined.select("doc_id", mask_text(F.coalesce("text", F.lit("")), [*KINDS, "term"]).alias("text"))


def _listed(kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, by kind and then by start."""
    def places(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.flatten(F.array(*map(places, kinds))), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data, and of what gives it away, in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(_listed(KINDS).cast("binary"), 256).alias("base_sha256"), _listed([*KINDS, "term"]).alias("spans"))
