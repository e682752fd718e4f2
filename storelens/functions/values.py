"""Column expressions that clean vendor values.

All helpers return native Spark column expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Money and fractional measures are stored as this decimal.
MONEY = "decimal(20,6)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Text or number to ``decimal(20,6)``; blank or junk text becomes NULL."""
    return F.trim(col_of(c).cast("string")).try_cast(MONEY)


def money_or_zero(c: Column | str) -> Column:
    """Like :func:`to_money`, with a missing value read as 0."""
    return F.coalesce(to_money(c), F.lit(0).cast(MONEY))


def micros_to_money(c: Column | str) -> Column:
    """Integer micro-units to an exact ``decimal(20,6)`` amount."""
    return (col_of(c).cast("decimal(26,0)") / F.lit(1_000_000)).cast(MONEY)


def double_to_money(c: Column | str) -> Column:
    return col_of(c).cast(MONEY)


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round half up to ``places`` and keep the stored decimal type."""
    return F.round(col_of(c), places).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Sum of a money column, kept at ``decimal(20,6)``."""
    return F.sum(col_of(c)).cast(MONEY)


def zero_as_null(c: Column | str) -> Column:
    """A ratio a vendor reports as 0 when it has no value."""
    c = col_of(c)
    return F.when(c == 0, F.lit(None).cast("double")).otherwise(c.cast("double"))


def safe_ratio(num: Column | str, den: Column | str, zero_value=0.0) -> Column:
    """``num / den`` as double; ``zero_value`` when the denominator is 0 or NULL."""
    num, den = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(zero_value).cast("double")).otherwise(num / den)


def null_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when the denominator is 0 or NULL."""
    return safe_ratio(num, den, None)


def numeric_tail(c: Column | str) -> Column:
    """Digits after the last ``/`` of a global id; NULL when absent or empty."""
    tail = F.substring_index(col_of(c), "/", -1)
    return F.when(tail.rlike("^[0-9]+$"), tail)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the session zone)."""
    return F.to_date(col_of(c))


def iso_date(c: Column | str) -> Column:
    """Date from the ``yyyy-MM-dd`` prefix of ISO text, without any zone shift."""
    return F.try_to_date(F.substring(col_of(c), 1, 10), "yyyy-MM-dd")


def epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds to a timestamp; NULL kept."""
    return F.timestamp_seconds(col_of(c).cast("bigint"))


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text (with ``Z`` or an offset) to a timestamp; junk → NULL."""
    return F.try_to_timestamp(col_of(c))


def monday_of(c: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col_of(c)).cast("date")


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")


def collapse_spaces(c: Column | str) -> Column:
    """Lower-case, trim outer white space and collapse inner runs, no-break spaces included, to one space."""
    return F.lower(F.trim(F.regexp_replace(col_of(c), r"(?U)\s+", " ")))


def round_double(c: Column | str, places: int) -> Column:
    """Round a double half away from zero on its binary value.

    ``2.155`` is stored as ``2.15499…`` and rounds to ``2.15``, as C's
    ``round`` and most SQL engines do for doubles. Spark's ``round`` goes
    through the shortest decimal text first and would give ``2.16``.
    """
    c = col_of(c).cast("double")
    scale = float(10**places)
    v = c * F.lit(scale)
    return F.signum(v) * F.floor(F.abs(v) + F.lit(0.5)) / F.lit(scale)
