"""Scalar column helpers: casts, dates, ids, keys and case-when recodes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- predicates

def in_set(c: ColumnOrName, values: Iterable[Any]) -> Column:
    """Membership that is never unknown: a null value is in the set only if
    the set holds ``None``; otherwise the test is false."""
    values = list(values)
    has_null = any(v is None for v in values)
    plain = [v for v in values if v is not None]
    test = F.coalesce(col(c).isin(plain), F.lit(False)) if plain else F.lit(False)
    if has_null:
        test = test | col(c).isNull()
    return test


def between(c: ColumnOrName, lo: Any, hi: Any) -> Column:
    """Closed range; null never matches."""
    return F.coalesce(col(c).between(lo, hi), F.lit(False))


# ---------------------------------------------------------------- recodes

Rule = tuple


def rule_test(c: Column, rule: Rule) -> Column:
    """Turn one rule into a boolean test.

    Rules are tuples: ``("eq", v)``, ``("in", [v, ...])``, ``("range", lo, hi)``
    (inclusive), ``("lt", v)``, ``("le", v)``, ``("gt", v)``, ``("ge", v)``,
    ``("notnull",)`` or ``("expr", Column)`` for a test on other columns.
    """
    kind = rule[0]
    if kind == "eq":
        return c == F.lit(rule[1])
    if kind == "in":
        return c.isin(list(rule[1]))
    if kind == "range":
        return c.between(rule[1], rule[2])
    if kind == "lt":
        return c < rule[1]
    if kind == "le":
        return c <= rule[1]
    if kind == "gt":
        return c > rule[1]
    if kind == "ge":
        return c >= rule[1]
    if kind == "notnull":
        return c.isNotNull()
    if kind == "expr":
        return rule[1]
    raise ValueError(f"unknown rule kind {kind!r}")


def recode(c: ColumnOrName, rules: Sequence[tuple[Rule, Any]], default: Any = None) -> Column:
    """First matching rule wins; no match (or a null input) gives ``default``.

    ``rules`` is a list of ``(rule, value)`` pairs held as data, so a caller
    can pass other boundaries without touching code.
    """
    c = col(c)
    expr = None
    for rule, value in rules:
        test = rule_test(c, rule)
        out = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(test, out) if expr is None else expr.when(test, out)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def indicator(test: Column, yes: Any = 1, no: Any = 0) -> Column:
    """Two-way choice; an unknown test gives null."""
    return F.when(test, F.lit(yes)).when(~test, F.lit(no))


def flag(test: Column) -> Column:
    """0/1 integer of a test, with null mapped to 0."""
    return F.coalesce(test, F.lit(False)).cast("int")


# ---------------------------------------------------------------- dates

def month_date(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """First day of the year-month; null when either part is null or the
    month is outside 1-12 (never an error under ANSI mode)."""
    y, m = col(year), col(month)
    return F.when(y.isNotNull() & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def year_month_key(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Integer ``yyyymm`` key."""
    return (col(year) * 100 + col(month)).cast("int")


_MDY = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})\s*$"


def parse_mdy(c: ColumnOrName, pivot: int = 68) -> Column:
    """Parse ``M/d/yy`` or ``M/d/yyyy`` text into a date.

    A two-digit year up to ``pivot`` is 20yy, above it 19yy.  Blank, null or
    unparseable text (including impossible days) gives null, never an error.
    """
    s = col(c)
    ok = F.coalesce(s.rlike(_MDY), F.lit(False))
    m = F.regexp_extract(s, _MDY, 1)
    d = F.regexp_extract(s, _MDY, 2)
    y = F.regexp_extract(s, _MDY, 3)
    yy = y.try_cast("int")
    year = F.when(F.length(y) == 2,
                  F.when(yy <= pivot, yy + 2000).otherwise(yy + 1900)).otherwise(yy)
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def days_since_epoch(c: ColumnOrName) -> Column:
    """A date as a number of days since 1970-01-01."""
    return F.unix_date(col(c)).cast("double")


# ---------------------------------------------------------------- text

def format_id(c: ColumnOrName) -> Column:
    """A numeric id as plain decimal digits: no exponent, separators or
    padding.  Doubles go through ``decimal(38,0)``, since a direct cast of a
    large double to text gives scientific notation."""
    x = col(c)
    return x.cast("decimal(38,0)").cast("string")


def zero_pad(c: ColumnOrName, width: int = 2) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole rather
    than truncated (``lpad`` alone would cut them)."""
    s = F.trim(col(c).cast("string"))
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def composite_key(*parts: ColumnOrName, sep: str = "_", missing: str = "NA") -> Column:
    """Join id parts with ``sep``, writing a null part as ``missing``."""
    return F.concat_ws(sep, *[F.coalesce(format_id(p), F.lit(missing)) for p in parts])


def safe_divide(num: Column, den: Column) -> Column:
    """Ratio that is null, not an error or infinity, for a zero or null denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))
