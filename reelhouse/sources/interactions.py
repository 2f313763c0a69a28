"""The stored interaction history: one Parquet table partitioned by ``event_date``.

The loader may store an event more than once (a redelivery); copies agree in every
column except ``loaded_at``. Every reader here returns one row per ``event_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.events import to_datetime, ts_literal

DEFAULT_START = dt.datetime(2025, 9, 1)
DEFAULT_AS_OF = dt.datetime(2025, 12, 1)

EVENT_COLUMNS = (
    "event_id", "ts", "user_id", "movie_id", "event_type", "rating", "watch_ratio", "device", "event_date",
)


def history_dedup(history: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``loaded_at``, unchanged.

    Each column is taken with its own ``min_by(column, loaded_at)``. Copies agree in every
    column but ``loaded_at``, and rows equal in ``event_id`` and ``loaded_at`` are whole
    copies, so the columns all come from one earliest row (nulls included). Keeping the
    columns apart lets Spark drop the ones a caller never uses, down to the Parquet scan,
    and a table of fixed-width columns aggregates in a hash table. A single shuffle on
    ``event_id`` comes first: few events have copies, so combining them before it would save
    nothing, and hold or spill every row of a map task.
    """
    others = [c for c in history.columns if c not in ("event_id", "loaded_at")]
    picked = history.repartition("event_id").groupBy("event_id").agg(
        *[F.min_by(c, "loaded_at").alias(c) for c in others], F.min("loaded_at").alias("loaded_at")
    )
    return picked.select(*history.columns)


def in_range(events: DataFrame, start: dt.datetime | str, as_of: dt.datetime | str) -> DataFrame:
    """Rows with ``ts`` in ``[start, as_of)``."""
    start, as_of = to_datetime(start), to_datetime(as_of)
    return events.where((F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(as_of)))


def in_dates(events: DataFrame, start: dt.datetime | str, as_of: dt.datetime | str) -> DataFrame:
    """Rows whose ``event_date`` can hold a ``ts`` in ``[start, as_of)``.

    ``event_date`` is the storage partition, so this skips whole date folders (or Parquet
    row groups) before any shuffle. Copies of an event share ``ts`` and so its date.
    """
    start, as_of = to_datetime(start), to_datetime(as_of)
    last_date = (as_of - dt.timedelta(microseconds=1)).date()
    return events.where(F.col("event_date").between(F.lit(start.date()), F.lit(last_date)))


def unique_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``loaded_at``, without it.

    Copies loaded at different times may differ (a field lost on one delivery), so the
    rule is the same as :func:`history_dedup` rather than an arbitrary copy.
    """
    return history_dedup(events).drop("loaded_at")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_interactions(
    spark: SparkSession,
    path: str,
    start: dt.datetime | str = DEFAULT_START,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Stored interactions with ``ts`` in ``[start, as_of)``, one row per event.

    Broken device clocks (1970, or ahead of ``as_of``) fall outside the range. The date
    partitions are pruned before the de-duplication shuffle, so only the needed dates are
    read and shuffled; the exact ``ts`` rule applies to the kept copy.
    """
    pruned = in_dates(read_history(spark, path), start, as_of)
    return in_range(unique_events(pruned), start, as_of).select(*EVENT_COLUMNS)


def history_merge(history: DataFrame, bus_events: DataFrame) -> DataFrame:
    """Upsert decoded bus events into the history: one row per event_id.

    ``history`` may still hold redelivered copies; among them the earliest ``loaded_at``
    wins. Given the output of :func:`history_dedup` and of ``valid_events``, both already
    hash-partitioned on ``event_id``, Spark keeps that partitioning through the union and
    the merge adds no shuffle. A history row wins over a bus row; among bus copies
    the one at the smallest ``(bus_partition, bus_offset)`` wins. ``source`` tells where
    the kept row came from; a history that already carries ``source`` keeps it, so merging
    the output again with the same bus records changes nothing.
    """
    src = F.col("source") if "source" in history.columns else F.lit("history")
    loaded = F.col("loaded_at") if "loaded_at" in history.columns else F.lit(None).cast("timestamp_ntz")
    h = history.select(
        *EVENT_COLUMNS, src.alias("source"), F.lit(0).alias("_tier"), loaded.alias("_loaded"),
        F.lit(None).cast("int").alias("bus_partition"), F.lit(None).cast("bigint").alias("bus_offset"),
    )
    b = bus_events.select(
        *EVENT_COLUMNS, F.lit("bus").alias("source"), F.lit(1).alias("_tier"),
        F.lit(None).cast("timestamp_ntz").alias("_loaded"), "bus_partition", "bus_offset",
    )
    cols = [c for c in EVENT_COLUMNS if c != "event_id"] + ["source"]
    picked = h.unionByName(b).groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.struct("_tier", "_loaded", "bus_partition", "bus_offset")).alias("row")
    )
    return picked.select("event_id", *[F.col(f"row.{c}").alias(c) for c in cols])


def write_history(df: DataFrame, path: str) -> None:
    """Write a history table partitioned by ``event_date``, replacing what is at ``path``."""
    df.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
