"""Compare what the event bus carried with what the history holds."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.interactions import EVENT_COLUMNS, history_dedup

COUNTS = ("n_stored", "n_copies", "n_on_bus", "n_missing", "n_altered")
COMPARED = [c for c in EVENT_COLUMNS if c not in ("event_id", "event_date")]


def undelivered(history: DataFrame, bus_events: DataFrame) -> DataFrame:
    """The bus events that the history lacks (``problem`` is ``missing``) or holds with other values (``altered``).

    ``bus_events`` has one row per event. All columns of the event are those of the bus.
    """
    stored = history_dedup(history.select("event_id", *COMPARED, "loaded_at"))
    stored = stored.select("event_id", F.lit(True).alias("_stored"), *(F.col(c).alias(f"_{c}") for c in COMPARED))
    differs = reduce(or_, (~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COMPARED))
    problem = F.when(F.col("_stored").isNull(), "missing").when(differs, "altered")
    joined = bus_events.select(*EVENT_COLUMNS).join(stored, "event_id", "left").withColumn("problem", problem)
    return joined.where("problem IS NOT NULL").select(*EVENT_COLUMNS, "problem")


def delivery_check(history: DataFrame, bus_events: DataFrame, problems: DataFrame) -> DataFrame:
    """Per ``event_date``: stored events and surplus copies, bus events, and how many of these are missing or altered."""
    one = F.lit(1).cast("bigint")
    copies = history.groupBy("event_id").agg(F.min_by("event_date", "loaded_at").alias("event_date"), (F.count("*") - 1).alias("n_copies"))
    parts = (
        copies.select("event_date", one.alias("n_stored"), "n_copies"), bus_events.select("event_date", one.alias("n_on_bus")),
        problems.select("event_date", (F.col("problem") == "missing").cast("bigint").alias("n_missing"), (F.col("problem") == "altered").cast("bigint").alias("n_altered")),
    )
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("event_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))
