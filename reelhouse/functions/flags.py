"""Feature rules of the house-price model, as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality grades and their scores, tested as prefixes in this order; anything else scores 1.
GRADE_SCORES: tuple[tuple[str, int], ...] = (("Ex", 5), ("Gd", 4), ("TA", 3), ("Fa", 2))
GRADE_DEFAULT = 1

# Building types counted as single-family homes (prefix match).
SINGLE_FAMILY_PREFIXES: tuple[str, ...] = ("1Fam", "TwnhsE", "TwnhsI")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_flag(c: str | Column, prefix: str) -> Column:
    """True when the text starts with ``prefix``; case-sensitive, untrimmed; null stays null."""
    return _col(c).startswith(prefix)


def any_prefix_flag(c: str | Column, prefixes: Sequence[str] = SINGLE_FAMILY_PREFIXES) -> Column:
    """True when the text starts with any of ``prefixes``; anything else, null included, is false."""
    hit = None
    for p in prefixes:
        test = _col(c).startswith(p)
        hit = test if hit is None else (hit | test)
    return F.coalesce(hit, F.lit(False))


def ordinal_grade(
    c: str | Column,
    scores: Sequence[tuple[str, int]] = GRADE_SCORES,
    default: int = GRADE_DEFAULT,
) -> Column:
    """Score a grade by its first matching prefix; no match and null give ``default``."""
    expr = None
    for prefix, score in scores:
        cond = _col(c).startswith(prefix)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def changed_flag(a: str | Column, b: str | Column) -> Column:
    """True when two values differ in either direction; null when either is null."""
    return _col(a) != _col(b)


def age_years(year_built: str | Column, as_of_year: int) -> Column:
    """Years from ``year_built`` to ``as_of_year``; negative for future construction."""
    return (F.lit(as_of_year) - _col(year_built)).cast("int")
