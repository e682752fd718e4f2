"""Column expressions that clean the values of vendor reports and exports.

Each vendor writes numbers, rates, dates and ids its own way. These helpers
turn those spellings into typed values with native Spark expressions, so a
cleaning job stays inside whole-stage code generation on every executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.values import MONEY, col_of, micros_to_money

#: Text an export writes for "no value" (compared trimmed and lower-cased).
NULLISH = ["", "--", "-", "n/a", "na", "none", "null"]

#: Ounces per unit of weight.
OUNCES_PER = {"oz": 1.0, "lb": 16.0, "kg": 35.27396, "g": 0.035274}
#: Inches per unit of length.
INCHES_PER = {"in": 1.0, "cm": 0.393701, "mm": 0.0393701, "m": 39.3701}

#: Whole ``_`` tokens that mark a column as contact data.
CONTACT_TOKENS = ["email", "name", "firstname", "lastname", "phone", "address", "street", "zip", "postal", "city"]


def trim_space(c: Column | str) -> Column:
    """Text without leading and trailing white space.

    Tabs, line breaks and no-break spaces count as white space too, unlike
    Spark's ``trim``, which removes plain spaces only.
    """
    return F.regexp_replace(col_of(c).cast("string"), r"(?U)^\s+|\s+$", "")


def _text(c: Column | str) -> Column:
    return trim_space(c)


def is_nullish(c: Column | str) -> Column:
    """True when the text is missing or one of the :data:`NULLISH` spellings."""
    t = F.lower(_text(c))
    return t.isNull() | t.isin(*NULLISH)


def clean_number(c: Column | str, dialect: str = "api", integer: bool = False) -> Column:
    """Parse a vendor number.

    ``flat`` (tab reports): ``$`` and commas stripped; blank, ``--`` or junk is 0.
    ``export`` (CSV exports): commas and one trailing ``%`` stripped; null words
    or junk are NULL. ``roster``: ``$``, commas and ``%`` stripped; junk is NULL.
    ``api``: blank, junk or NaN is NULL. ``integer`` rounds half to even.
    """
    t = _text(c)
    if dialect == "flat":
        v = F.coalesce(F.regexp_replace(t, r"[$,]", "").try_cast("double"), F.lit(0.0))
    elif dialect == "export":
        s = F.regexp_replace(F.regexp_replace(t, ",", ""), "%$", "")
        v = F.when(~is_nullish(s), s.try_cast("double"))
    elif dialect == "roster":
        v = F.regexp_replace(t, r"[$,%]", "").try_cast("double")
    elif dialect == "api":
        v = t.try_cast("double")
    else:
        raise ValueError(f"unknown number dialect {dialect!r}")
    v = F.when(~F.isnan(v), v)
    if dialect == "flat":
        v = F.coalesce(v, F.lit(0.0))
    return F.bround(v, 0).cast("bigint") if integer else v


def resolve_aliases(
    df: DataFrame, mapping: Mapping[str, Sequence[str]], export_nulls: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """One column per target: the first candidate column holding a usable value.

    Candidates the frame lacks are skipped; a target with none present is NULL
    text. With ``export_nulls`` the :data:`NULLISH` words count as missing,
    otherwise only NULL and blank text do. Values are trimmed.
    """
    present = set(df.columns)
    out = [F.col(k) for k in keep]
    for target, candidates in mapping.items():
        picks = []
        for name in candidates:
            if name not in present:
                continue
            t = _text(F.col(f"`{name}`"))
            usable = ~is_nullish(t) if export_nulls else (t.isNotNull() & (t != ""))
            picks.append(F.when(usable, t))
        out.append((F.coalesce(*picks) if picks else F.lit(None).cast("string")).alias(target))
    return df.select(*out)


def money_amount(c: Column | str, shape: str = "object", amount_field: str = "amount") -> Column:
    """Amount of a money value as ``decimal(20,6)``.

    ``object``: a struct with an amount field (missing is 0). ``number``: a bare
    number or numeric text (missing is 0). ``micros``: integer micro-units
    (missing stays NULL).
    """
    c = col_of(c)
    if shape == "object":
        return F.coalesce(c.getField(amount_field).cast("string").try_cast(MONEY), F.lit(0).cast(MONEY))
    if shape == "number":
        return F.coalesce(F.trim(c.cast("string")).try_cast(MONEY), F.lit(0).cast(MONEY))
    if shape == "micros":
        return micros_to_money(c)
    raise ValueError(f"unknown money shape {shape!r}")


def money_currency(c: Column | str, field: str = "currency", default: str | None = None) -> Column:
    cur = F.nullif(F.trim(col_of(c).getField(field)), F.lit(""))
    return F.coalesce(cur, F.lit(default)) if default else cur


def fraction_to_percent(c: Column | str) -> Column:
    """A 0-1 fraction as a percent with 4 places; NULL kept."""
    return F.round(col_of(c).cast("double") * 100, 4)


def percent_text(c: Column | str) -> Column:
    """``'2.10%'`` → 2.10; NULL or junk → 0."""
    s = F.regexp_replace(_text(c), "%$", "")
    return F.coalesce(F.trim(s).try_cast("double"), F.lit(0.0))


def date_from(c: Column | str, kind: str = "iso") -> Column:
    """Date from ISO text (no zone shift), ``yyyyMMdd`` text or epoch seconds."""
    c = col_of(c)
    if kind == "iso":
        return F.try_to_date(F.substring(c.cast("string"), 1, 10), "yyyy-MM-dd")
    if kind == "yyyymmdd":
        return F.try_to_date(c.cast("string"), "yyyyMMdd")
    if kind == "epoch":
        return F.to_date(F.timestamp_seconds(c.cast("bigint")))
    raise ValueError(f"unknown date kind {kind!r}")


def date_from_parts(year: Column | str, month: Column | str | None = None, day: Column | str | None = None) -> Column:
    """Date from year, month and day parts; month and day default to 1."""
    m = F.coalesce(col_of(month).cast("int"), F.lit(1)) if month is not None else F.lit(1)
    d = F.coalesce(col_of(day).cast("int"), F.lit(1)) if day is not None else F.lit(1)
    return F.try_make_timestamp(col_of(year).cast("int"), m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def shop_local(ts: Column | str, tz: str) -> Column:
    """A UTC timestamp as wall time in the shop's zone."""
    return F.from_utc_timestamp(col_of(ts), tz)


def null_bad_date(c: Column | str, as_of: Column | str) -> Column:
    """Missing, year-1970 or later-than-tomorrow dates become NULL."""
    d = col_of(c).cast("date")
    bad = d.isNull() | (F.year(d) == 1970) | (d > F.date_add(col_of(as_of).cast("date"), 1))
    return F.when(~bad, d)


def offer_product_variant(c: Column | str) -> tuple[Column, Column]:
    """Product and variant ids from a ``shopify_<locale>_<digits>_<digits>`` offer id."""
    pattern = r"^shopify_[A-Za-z0-9]+_([0-9]+)_([0-9]+)$"
    c = col_of(c)
    prod = F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))
    var = F.nullif(F.regexp_extract(c, pattern, 2), F.lit(""))
    return prod, var


def middle_token(c: Column | str) -> Column:
    """The middle word of a value made of exactly three whitespace-separated words.

    A composite id such as ``Shopify #1001 5550001`` gives ``#1001``; a plain
    id gives NULL.
    """
    parts = F.split(F.trim(col_of(c)), r"\s+", -1)
    return F.when(F.size(parts) == 3, F.nullif(parts.getItem(1), F.lit("")))


def after_last(c: Column | str, sep: str = "~") -> Column:
    """Text after the last ``sep``; NULL when there is none or it is empty."""
    c = col_of(c)
    return F.when(c.contains(sep), F.nullif(F.substring_index(c, sep, -1), F.lit("")))


def _factor(unit: Column | str, factors: Mapping[str, float]) -> Column:
    table = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, F.lower(F.trim(col_of(unit)))), F.lit(1.0))


def to_ounces(value: Column | str, unit: Column | str) -> Column:
    """Weight in ounces at 3 places; an unknown or missing unit has factor 1."""
    return F.round(col_of(value).cast("double") * _factor(unit, OUNCES_PER), 3)


def to_inches(value: Column | str, unit: Column | str) -> Column:
    """Length in inches at 3 places; an unknown or missing unit has factor 1."""
    return F.round(col_of(value).cast("double") * _factor(unit, INCHES_PER), 3)


def json_text(c: Column | str) -> Column:
    """Arrays and objects as JSON text; NULL kept."""
    return F.to_json(col_of(c))


def joined_or_null(c: Column | str, sep: str = ", ") -> Column:
    """A list joined by ``sep``; an empty or missing list is NULL."""
    c = col_of(c)
    return F.when(F.size(c) > 0, F.array_join(c, sep))


def joined_or_empty(c: Column | str, sep: str = ", ") -> Column:
    """A list joined by ``sep``; an empty or missing list is ``''``."""
    return F.coalesce(F.array_join(col_of(c), sep), F.lit(""))


def contact_columns(columns: Sequence[str], allowed: Sequence[str] = ()) -> list[str]:
    """Column names holding a whole contact token (``first_name``, ``email``)."""
    hits = []
    for name in columns:
        if name in allowed:
            continue
        tokens = set(name.lower().split("_"))
        if tokens & set(CONTACT_TOKENS):
            hits.append(name)
    return hits


def minimize_personal_data(
    df: DataFrame,
    keep: Sequence[str],
    allowed: Sequence[str] = (),
    sample_only: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep an allow-list of columns and refuse any contact-shaped output.

    ``sample_only`` maps a column to a condition: the column keeps its value
    only where the condition holds (buyer identity on sample orders) and is
    NULL elsewhere. Columns whose whole ``_`` tokens look like contact data
    raise unless listed in ``allowed``.
    """
    sample_only = dict(sample_only or {})
    out = [F.col(c) for c in keep if c not in sample_only]
    out += [F.when(cond, F.col(c)).alias(c) for c, cond in sample_only.items()]
    names = [c for c in keep if c not in sample_only] + list(sample_only)
    bad = contact_columns(names, [*allowed, *sample_only])
    if bad:
        raise ValueError(f"output would carry contact data: {bad}")
    return df.select(*out)


def assign_periods(
    df: DataFrame, date_col: str, grain: str, as_of: str | None = None, days: int | None = None,
    origin: str = "1970-01-01",
) -> DataFrame:
    """Label each row with its period: ``period_start``, ``period_end`` and ``complete``.

    Grains: ``week`` (Monday weeks), ``sunday_week`` (weeks starting Sunday),
    ``month``, and ``days`` (fixed ``days``-long windows counted from
    ``origin``). ``complete`` tells whether the period ended before ``as_of``
    (NULL without ``as_of``).
    """
    d = F.col(date_col).cast("date")
    if grain == "week":
        start = F.date_trunc("week", d).cast("date")
        end = F.date_add(start, 6)
    elif grain == "sunday_week":
        start = F.date_sub(d, F.dayofweek(d) - 1)
        end = F.date_add(start, 6)
    elif grain == "month":
        start = F.trunc(d, "month")
        end = F.last_day(d)
    elif grain == "days":
        if not days or days < 1:
            raise ValueError("grain 'days' needs a positive window length")
        o = F.lit(origin).cast("date")
        start = F.date_add(o, (F.floor(F.datediff(d, o) / days) * days).cast("int"))
        end = F.date_add(start, days - 1)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    complete = (end < F.lit(as_of).cast("date")) if as_of else F.lit(None).cast("boolean")
    return df.select("*", start.alias("period_start"), end.alias("period_end"), complete.alias("complete"))


def ensure_columns(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Add the columns of ``spec`` (name → type) a payload left out, as typed NULLs.

    Vendors omit fields that have no value, so a page read without a fixed
    schema may lack them entirely.
    """
    missing = [F.lit(None).cast(t).alias(n) for n, t in spec.items() if n not in df.columns]
    return df.select("*", *missing) if missing else df
