"""Column rules for interaction events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_MIN, RATING_MAX = 1, 5


def valid_rating(c: str | Column = "rating") -> Column:
    """The rating when it lies in 1..5, else null."""
    r = F.col(c) if isinstance(c, str) else c
    return F.when(r.between(RATING_MIN, RATING_MAX), r)


def valid_watch_ratio(c: str | Column = "watch_ratio") -> Column:
    """The watch ratio when it lies in [0, 1], else null."""
    w = F.col(c) if isinstance(c, str) else c
    return F.when(w.between(0.0, 1.0), w)


def event_kind(c: str | Column = "event_type") -> Column:
    """Event type trimmed and lower-cased, so ``' VIEW'`` and ``'view'`` agree."""
    t = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(t))


def is_view(c: str | Column = "event_type") -> Column:
    return event_kind(c) == F.lit("view")


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value
