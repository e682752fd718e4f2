import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions import cleaning as C


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("x")).collect()[0].x


@pytest.mark.parametrize("dialect,value,expected", [
    ("flat", "$1,234.50", 1234.5), ("flat", "--", 0.0), ("flat", "", 0.0), ("flat", "abc", 0.0), ("flat", None, 0.0),
    ("export", "1,234", 1234.0), ("export", "12.5%", 12.5), ("export", "n/a", None), ("export", "None", None),
    ("export", "junk", None), ("roster", "$1,200", 1200.0), ("roster", "45%", 45.0), ("roster", "x", None),
    ("api", "", None), ("api", "NaN", None), ("api", "3.25", 3.25),
])
def test_clean_number(spark, dialect, value, expected):
    assert _one(spark, lambda c: C.clean_number(c, dialect), value) == expected


def test_integers_round_half_even(spark):
    got = [r.x for r in spark.createDataFrame([("2.5",), ("3.5",), ("-2.5",)], "v string")
           .select(C.clean_number("v", "export", integer=True).alias("x")).collect()]
    assert got == [2, 4, -2]


def test_resolve_aliases_takes_first_usable(spark):
    df = spark.createDataFrame([("--", " B ", None), ("a", "b", "c"), (None, "", "n/a")], "x string, y string, z string")
    got = [tuple(r) for r in C.resolve_aliases(df, {"t": ["x", "y", "missing"], "u": ["z"]}).collect()]
    assert got == [("B", None), ("a", "c"), (None, None)]
    loose = C.resolve_aliases(df, {"t": ["x", "y"]}, export_nulls=False).collect()
    assert [r.t for r in loose] == ["--", "a", None]


def test_money_shapes(spark):
    df = spark.createDataFrame([({"amount": "12.30", "currency": "EUR"}, "7", 1_500_000),
                                (None, None, None)],
                               "o struct<amount:string,currency:string>, n string, m long")
    rows = df.select(C.money_amount("o").alias("a"), C.money_currency("o", default="USD").alias("cur"),
                     C.money_amount("n", "number").alias("b"), C.money_amount("m", "micros").alias("c")).collect()
    assert [(float(r.a), r.cur, float(r.b), float(r.c)) for r in rows[:1]] == [(12.3, "EUR", 7.0, 1.5)]
    assert (float(rows[1].a), rows[1].cur, float(rows[1].b), rows[1].c) == (0.0, "USD", 0.0, None)


def test_rates(spark):
    df = spark.createDataFrame([(0.123456, "2.10%"), (None, None)], "f double, p string")
    rows = df.select(C.fraction_to_percent("f").alias("a"), C.percent_text("p").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(12.3456, 2.1), (None, 0.0)]


def test_dates(spark):
    df = spark.createDataFrame([("2025-03-04T23:59:59-08:00", "20250304", 1741132800, 2025, None)],
                               "iso string, ymd string, ep long, y int, m int")
    r = df.select(C.date_from("iso").alias("a"), C.date_from("ymd", "yyyymmdd").alias("b"),
                  C.date_from("ep", "epoch").alias("c"), C.date_from_parts("y", "m").alias("d")).collect()[0]
    assert (r.a, r.b, r.c, r.d) == (dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2025, 3, 5), dt.date(2025, 1, 1))


def test_null_bad_dates(spark):
    df = spark.createDataFrame([("1970-01-01",), ("2025-06-02",), ("2025-06-03",), (None,), ("2025-05-01",)], "d string")
    got = [r.x for r in df.select(C.null_bad_date(F.col("d"), F.lit("2025-06-01")).alias("x")).collect()]
    assert got == [None, dt.date(2025, 6, 2), None, None, dt.date(2025, 5, 1)]


def test_join_keys(spark):
    df = spark.createDataFrame([("shopify_US_123_456", "Shopify  #1001 555", "a~b~c"),
                                ("online:en:US:9", "111-2222", "none"), ("shopify_US_1_", "a b c d", "x~")],
                               "o string, t string, s string")
    p, v = C.offer_product_variant("o")
    rows = df.select(p.alias("p"), v.alias("v"), C.middle_token("t").alias("m"), C.after_last("s").alias("s")).collect()
    assert [tuple(r) for r in rows] == [("123", "456", "#1001", "c"), (None, None, None, None), (None, None, None, None)]


def test_units(spark):
    df = spark.createDataFrame([(2.0, "LB", 10.0, "cm"), (1.0, "kg", 1.0, "m"), (3.0, None, 4.0, "furlong")],
                               "w double, wu string, l double, lu string")
    rows = df.select(C.to_ounces("w", "wu").alias("oz"), C.to_inches("l", "lu").alias("inch")).collect()
    assert [(r.oz, r.inch) for r in rows] == [(32.0, 3.937), (35.274, 39.37), (3.0, 4.0)]


def test_render_nested(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "l array<string>")
    rows = df.select(C.joined_or_null("l").alias("n"), C.joined_or_empty("l").alias("e"), C.json_text("l").alias("j")).collect()
    assert [tuple(r) for r in rows] == [("a, b", "a, b", '["a","b"]'), (None, "", "[]"), (None, "", None)]


def test_minimize_personal_data(spark):
    df = spark.createDataFrame([("o1", True, "buyer1", "x@y"), ("o2", False, "buyer2", "z@y")],
                               "order_id string, is_sample boolean, buyer_nickname string, email string")
    out = C.minimize_personal_data(df, ["order_id", "namespace_ok"][:1], sample_only={"buyer_nickname": F.col("is_sample")})
    assert [tuple(r) for r in out.collect()] == [("o1", "buyer1"), ("o2", None)]
    with pytest.raises(ValueError):
        C.minimize_personal_data(df, ["order_id", "email"])
    assert C.contact_columns(["namespace", "email_consent", "first_name", "zip"], allowed=["email_consent"]) == \
        ["first_name", "zip"]


def test_assign_periods(spark):
    df = spark.createDataFrame([("2025-03-05",), ("2025-03-09",), ("2025-03-31",)], "d string")
    week = [(str(r.period_start), str(r.period_end), r.complete)
            for r in C.assign_periods(df, "d", "week", as_of="2025-03-10").collect()]
    assert week == [("2025-03-03", "2025-03-09", True), ("2025-03-03", "2025-03-09", True),
                    ("2025-03-31", "2025-04-06", False)]
    sun = [str(r.period_start) for r in C.assign_periods(df, "d", "sunday_week").collect()]
    assert sun == ["2025-03-02", "2025-03-09", "2025-03-30"]
    month = [str(r.period_end) for r in C.assign_periods(df, "d", "month").collect()]
    assert month == ["2025-03-31"] * 3
    win = [str(r.period_start) for r in C.assign_periods(df, "d", "days", days=7, origin="2025-03-01").collect()]
    assert win == ["2025-03-01", "2025-03-08", "2025-03-29"]


def test_white_space_around_values_is_removed(spark):
    df = spark.createDataFrame([("\t12.5\n",), (" \tn/a\r\n",), ("\u00a0x y\u00a0",)], "v string")
    rows = df.select(C.clean_number("v", "export").alias("n"), C.trim_space("v").alias("t")).collect()
    assert [(r.n, r.t) for r in rows] == [(12.5, "12.5"), (None, "n/a"), (None, "x y")]
