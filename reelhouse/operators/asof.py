"""As-of join: for every event, the newest of a viewer's earlier moments.

As with sessions, one very active viewer must not become one task. So the search runs per viewer and time
slot, and one row for each slot carries the newest moment across the slots' edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.sessions import DEFAULT_SLOT_SECONDS, time_slot


def newest_before(events: DataFrame, moments: DataFrame, key: str, ts: str, at: str, tie: str, slot_seconds: int = DEFAULT_SLOT_SECONDS) -> DataFrame:
    """``events`` with ``at`` and ``tie`` of the newest row of ``moments`` with the same ``key`` and ``at <= ts``.

    Of moments at the same time the one with the highest ``tie`` counts. Events without such a moment get
    nulls. Moments must have no null ``key`` or ``at``; repeated ones are harmless.
    """
    slot, moment = "_slot", F.struct(at, tie)
    kept = events.columns
    rows = events.withColumns({"_time": F.col(ts), "_moment": F.lit(None), "_event": F.lit(True)}).unionByName(
        moments.select(key, F.col(at).alias("_time"), moment.alias("_moment"), F.lit(False).alias("_event")), allowMissingColumns=True
    ).withColumn(slot, time_slot("_time", slot_seconds))
    # False sorts before true, so a moment counts for the events of its own microsecond.
    inside = Window.partitionBy(key, slot).orderBy("_time", "_event").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy(key, slot).agg(F.max("_moment").alias("_last")).select(key, slot, F.max("_last").over(before).alias("_earlier"))
    found = rows.withColumn("_own", F.max("_moment").over(inside)).where("_event").join(slots, [key, slot])
    newest = F.coalesce("_own", "_earlier")
    return found.select(*kept, newest[at].alias(at), newest[tie].alias(tie))
