"""Sessions of viewer activity, cut where the gap between events exceeds a limit.

Spark's ``session_window`` sorts every event of a viewer in one task, so one very active
viewer (or a bot) would become one huge task. Here the work is split by viewer *and* time
slot (``slot_seconds``, five minutes by default), so even a viewer with a third of all
events is spread over many tasks:

1. per (viewer, slot), each event learns the previous event's time with ``lag``;
2. a small per-(viewer, slot) summary carries each slot's last event and last session
   start across slot boundaries, with windows over one row per active slot;
3. each event then knows the start of its session, and a grouped aggregation with
   map-side partial aggregation produces one row per session.

Events exactly ``gap`` apart stay in one session, as do events with equal times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 30 * 60
# Width of the time slots that split one viewer's events across tasks.
DEFAULT_SLOT_SECONDS = 5 * 60
_EPOCH = "1970-01-01 00:00:00"


def _micros_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end)


def time_slot(ts: str, slot_seconds: int):
    """Number of the ``slot_seconds`` slot holding ``ts``; rises with ``ts``."""
    since_epoch = _micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))
    return F.floor(since_epoch / F.lit(slot_seconds * 1_000_000))


def session_starts(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, user: str = "user_id", ts: str = "ts",
    slot_seconds: int = DEFAULT_SLOT_SECONDS,
) -> DataFrame:
    """Every event with non-null ``user`` plus ``session_start``, the first time of its session."""
    gap = gap_seconds * 1_000_000
    e = events.where(F.col(user).isNotNull()).withColumn("_slot", time_slot(ts, slot_seconds))
    in_slot = Window.partitionBy(user, "_slot").orderBy(ts)
    e = e.withColumn("_prev", F.lag(ts).over(in_slot))
    local_start = F.col("_prev").isNotNull() & (_micros_between(F.col("_prev"), F.col(ts)) > gap)

    slots = e.groupBy(user, "_slot").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max(F.when(local_start, F.col(ts))).alias("_last_local_start"),
    )
    by_slot = Window.partitionBy(user).orderBy("_slot")
    prev_last = F.lag("_last").over(by_slot)
    slots = slots.withColumn(
        "_first_starts", prev_last.isNull() | (_micros_between(prev_last, F.col("_first")) > gap)
    ).withColumn(
        "_slot_last_start", F.coalesce("_last_local_start", F.when(F.col("_first_starts"), F.col("_first")))
    ).withColumn(
        "_carry", F.last("_slot_last_start", ignorenulls=True).over(by_slot.rowsBetween(Window.unboundedPreceding, -1))
    )

    joined = e.join(slots.select(user, "_slot", "_first_starts", "_carry"), [user, "_slot"])
    is_start = local_start | (F.col("_prev").isNull() & F.col("_first_starts"))
    upto = in_slot.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.max(F.when(is_start, F.col(ts))).over(upto), F.col("_carry"))
    return joined.withColumn("session_start", start).drop("_slot", "_prev", "_first_starts", "_carry")


def sessionize(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, user: str = "user_id", ts: str = "ts",
    slot_seconds: int = DEFAULT_SLOT_SECONDS,
) -> DataFrame:
    """One row per session: ``user_id, session_start, session_end, n_events, duration_sec``."""
    s = session_starts(events.select(user, ts), gap_seconds, user, ts, slot_seconds)
    agg = s.groupBy(user, "session_start").agg(F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n_events"))
    return agg.withColumn(
        "duration_sec", (_micros_between(F.col("session_start"), F.col("session_end")) / F.lit(1_000_000.0))
    )


def time_on_site(sessions: DataFrame, user: str = "user_id") -> DataFrame:
    """``n_users, n_sessions, avg_seconds_per_user``: session time summed per viewer, averaged."""
    per_user = sessions.groupBy(user).agg(F.sum("duration_sec").alias("_seconds"), F.count(F.lit(1)).alias("_n"))
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_sessions"),
        F.avg("_seconds").alias("avg_seconds_per_user"),
    )
