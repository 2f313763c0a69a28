"""The merged interaction history as a stored table, brought up to date one date at a time.

Events lie in ``data/run=<id>/event_date=<day>`` folders, which are never changed once written. A small
catalogue tells for every date which folders hold it, how many events it has and the range of their
ids. Every merge writes a new catalogue version; a version counts once its write is complete, so
readers see either all of a merge or nothing, and of two merges at once the later one fails.

* A merge reads only the dates whose id range can hold one of its events, and of these only the id and
  the source. Event ids rise with time, so a new day of events touches that day and its neighbours.
* New events are added beside the old ones. A date is written anew when one of its events is replaced,
  or when it lies in too many folders.
* No event is stored twice, so readers need no shuffle, and a time range reads the folders of its dates only.

Folders that no longer belong to the newest version stay for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.events import to_datetime
from reelhouse.sources.interactions import EVENT_COLUMNS, in_range
from reelhouse.sources.tables import path_exists, subfolders

COLUMNS = (*EVENT_COLUMNS, "source")
SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, movie_id bigint, event_type string, rating int, "
    "watch_ratio double, device string, source string, run string, event_date date"
)
CATALOGUE = "event_date date, runs array<string>, n_events bigint, first_id bigint, last_id bigint, mark string"
#: Folders of one date before it is written anew as one.
MAX_RUNS = 8
#: Into how many ranges the ids of a merge are divided, to find the stored dates that may hold them.
ID_RANGES = 4096


@dataclass(frozen=True)
class Day:
    """What the catalogue tells of one date; ``mark`` is whatever the caller noted at its last merge."""

    event_date: dt.date
    runs: tuple[str, ...] = ()
    n_events: int = 0
    first_id: int | None = None
    last_id: int | None = None
    mark: str | None = None


class HistoryStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        """The newest complete version; 0 if nothing has been stored yet."""
        done = [int(v) for v in subfolders(self.spark, f"{self.path}/versions") if path_exists(self.spark, f"{self.path}/versions/{v}/_SUCCESS")]
        return max(done, default=0)

    def days(self) -> dict[dt.date, Day]:
        """The catalogue: a row for each date, so its size is bounded by the calendar."""
        version = self.version()
        if not version:
            return {}
        rows = self.spark.read.schema(CATALOGUE).parquet(f"{self.path}/versions/{version:08d}").collect()
        return {r["event_date"]: Day(**{**r.asDict(), "runs": tuple(r["runs"])}) for r in rows}

    def _read(self, days: list[Day]) -> DataFrame:
        paths = [f"{self.path}/data/run={run}/event_date={day.event_date}" for day in days for run in day.runs]
        if not paths:
            return self.spark.createDataFrame([], SCHEMA).select(*COLUMNS)
        return self.spark.read.schema(SCHEMA).option("basePath", f"{self.path}/data").parquet(*paths).select(*COLUMNS)

    def read(self, start=None, as_of=None) -> DataFrame:
        """The stored events, one row each; those with ``ts`` in ``[start, as_of)`` if both are given."""
        days = [*self.days().values()]
        if start is None or as_of is None:
            return self._read(days)
        last = (to_datetime(as_of) - dt.timedelta(microseconds=1)).date()
        return in_range(self._read([d for d in days if to_datetime(start).date() <= d.event_date <= last]), start, as_of)

    def merge(self, events: DataFrame, marks: dict[dt.date, str] | None = None) -> int:
        """Bring in ``events`` (one row for each ``event_id``, with ``source``) and return how many were new or replaced.

        A stored event stays as it is, but one that is known from the bus only gives way to the history's row.
        ``marks`` are notes on dates for the catalogue.
        """
        days, version = self.days(), self.version()
        events = events.select(*COLUMNS).checkpoint()
        known = self._read(self._touched(days, events)).select("event_id", F.col("source").alias("old_source"), F.col("event_date").alias("old_date"))
        changes = events.join(known, "event_id", "left").where("old_source IS NULL OR (old_source = 'bus' AND source = 'history')").checkpoint()
        per_date = changes.groupBy("event_date").agg(F.count("*").alias("n")).collect()
        replaced = changes.where("old_source IS NOT NULL")
        anew = {r[0] for r in replaced.select("old_date").distinct().collect()}
        anew |= {r["event_date"] for r in per_date if len(days.get(r["event_date"], Day(r["event_date"])).runs) >= MAX_RUNS}
        if per_date:
            run = uuid.uuid4().hex[:12]
            stay = self._read([days[d] for d in anew if d in days]).join(replaced.select("event_id"), "event_id", "left_anti")
            rows = changes.select(*COLUMNS).unionByName(stay.select(*COLUMNS))
            rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{self.path}/data/run={run}")
            written = self.spark.read.parquet(f"{self.path}/data/run={run}").groupBy("event_date").agg(F.count("*"), F.min("event_id"), F.max("event_id")).collect()
            days |= {d: replace(days[d], runs=(), n_events=0, first_id=None, last_id=None) for d in anew if d in days}
            for day, n, first, last in written:
                old = days.get(day, Day(day))
                ids = [first, last, *(x for x in (old.first_id, old.last_id) if x is not None)]
                days[day] = replace(old, runs=(*old.runs, run), n_events=old.n_events + n, first_id=min(ids), last_id=max(ids))
        noted = {day: replace(days.get(day, Day(day)), mark=mark) for day, mark in (marks or {}).items()}
        if per_date or any(days.get(day) != note for day, note in noted.items()):
            rows = [(d.event_date, list(d.runs), d.n_events, d.first_id, d.last_id, d.mark) for d in (days | noted).values()]
            self.spark.createDataFrame(rows, CATALOGUE).coalesce(1).write.parquet(f"{self.path}/versions/{version + 1:08d}")
        return sum(r["n"] for r in per_date)

    def _touched(self, days: dict[dt.date, Day], events: DataFrame) -> list[Day]:
        """The stored dates whose id range holds an id near one of ``events``."""
        first, last = events.agg(F.min("event_id"), F.max("event_id")).first()
        if first is None:
            return []
        width = (last - first) // ID_RANGES + 1
        used = [first + r[0] * width for r in events.select(F.floor((F.col("event_id") - first) / width).alias("part")).distinct().collect()]
        # Dividing rounds, so an id at the edge of a range may be counted to the next one.
        return [d for d in days.values() if d.runs and any(d.first_id < at + 2 * width and at - width <= d.last_id for at in used)]


def date_marks(history: DataFrame) -> dict[dt.date, str]:
    """For every date of a raw history a mark that changes when rows come or go; it reads two columns."""
    hashed = F.pmod(F.xxhash64("event_id", "loaded_at"), F.lit(2**31 - 1))
    return {r[0]: f"{r[1]}-{r[2]}" for r in history.groupBy("event_date").agg(F.count("*"), F.sum(hashed)).collect()}
