"""Cleaning expressions against plain-Python models on generated text."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storelens.functions import cleaning as C

CELLS = st.lists(
    st.one_of(
        st.sampled_from(["", " ", "--", "-", "N/A", "n/a", "none", "NULL", "abc", "1e3", "NaN", "$", "%"]),
        st.builds(lambda n, sep, sym, pct: f"{sym}{n:,.2f}{'%' if pct else ''}".replace(",", sep),
                  st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([",", ""]),
                  st.sampled_from(["", "$"]), st.booleans()),
        st.text(alphabet="0123456789.,$% -", max_size=8),
    ),
    min_size=1, max_size=30,
)


def _float(s):
    try:
        v = float(s)
    except ValueError:
        return None
    return None if math.isnan(v) else v


def flat_model(v):
    s = v.strip().replace("$", "").replace(",", "")
    got = _float(s) if s else None
    return 0.0 if got is None else got


def export_model(v):
    s = v.strip().replace(",", "")
    s = s[:-1] if s.endswith("%") else s
    if s.strip().lower() in C.NULLISH:
        return None
    return _float(s.strip())


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(CELLS)
def test_flat_and_export_numbers_follow_their_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    rows = df.select("v", C.clean_number("v", "flat").alias("flat"), C.clean_number("v", "export").alias("export")).collect()
    for r in rows:
        assert _close(r.flat, flat_model(r.v)), (r.v, r.flat)
        assert _close(r.export, export_model(r.v)), (r.v, r.export)


WORDS = st.lists(st.text(alphabet="ab#12 ", min_size=0, max_size=12), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(WORDS)
def test_middle_token_matches_split_on_whitespace(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", C.middle_token("v").alias("m")).collect():
        parts = r.v.split()
        want = parts[1] if len(parts) == 3 else None
        assert r.m == want, (r.v, r.m)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.floats(0, 1000, allow_nan=False), st.sampled_from(["lb", "LB", " oz", "kg", "g", "", None, "st"])),
                min_size=1, max_size=20))
def test_ounces_use_the_unit_table(spark, items):
    df = spark.createDataFrame(items, "w double, u string")
    for r in df.select("w", "u", C.to_ounces("w", "u").alias("oz")).collect():
        factor = C.OUNCES_PER.get((r.u or "").strip().lower(), 1.0)
        assert math.isclose(r.oz, round(r.w * factor, 3), abs_tol=1.5e-3), (r.w, r.u, r.oz)


def test_offer_ids_match_the_pattern(spark):
    values = ["shopify_US_1_2", "shopify_en_10_20", "shopify_US_1", "shopify_US_a_2", "x_shopify_US_1_2", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    p, v = C.offer_product_variant("v")
    pattern = re.compile(r"^shopify_[A-Za-z]+_([0-9]+)_([0-9]+)$")
    for r in df.select("v", p.alias("p"), v.alias("q")).collect():
        m = pattern.match(r.v or "")
        assert (r.p, r.q) == ((m.group(1), m.group(2)) if m else (None, None)), r.v
