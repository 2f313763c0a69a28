"""Time on site while events arrive: sessions of the bus's stream, with only open sessions kept as state.

An event counts if the bus received it at most ``delay`` after it happened. So once every partition of the bus has
got past a session's end, plus the gap that ends a session, plus ``delay``, no event in time can extend it any more.
Its figures are then added up per day and viewer, and its events are forgotten.

Each micro-batch reads the state that the batch before it wrote and writes its own results under its number, so
a batch that is repeated after a crash replaces what it wrote before. Events too late are set aside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.events import ts_literal
from reelhouse.operators.sessions import DEFAULT_GAP_SECONDS, session_starts
from reelhouse.sources import bus as B
from reelhouse.sources.tables import path_exists, subfolders

DEFAULT_DELAY_SECONDS = 24 * 3600
STATE = "event_id bigint, ts timestamp_ntz, user_id bigint, bus_partition int, bus_offset bigint, bus_ts timestamp_ntz"
VISITS = "day date, user_id bigint, n_sessions bigint, seconds double"


@dataclass
class LiveSessions:
    """A stream's folder: ``open`` events, ``closed`` sessions, ``late`` events and how far each partition has come."""

    spark: SparkSession
    path: str
    gap_seconds: int = DEFAULT_GAP_SECONDS
    delay_seconds: int = DEFAULT_DELAY_SECONDS

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _sessions(self, events: DataFrame) -> DataFrame:
        """Every event with its session's start and end."""
        started = session_starts(events, self.gap_seconds)
        ends = started.groupBy("user_id", "session_start").agg(F.max("ts").alias("session_end"))
        return started.join(ends, ["user_id", "session_start"])

    @staticmethod
    def _visits(sessions: DataFrame) -> DataFrame:
        """Sessions and their seconds per day of their start and viewer."""
        once = sessions.select("user_id", "session_start", "session_end").distinct()
        seconds = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1e6
        return once.groupBy(F.to_date("session_start").alias("day"), "user_id").agg(F.count("*").alias("n_sessions"), F.sum(seconds).alias("seconds"))

    def add(self, batch: DataFrame, number: int) -> None:
        """Bring in one micro-batch of bus records."""
        new = B.decode(batch.where("bus_ts IS NOT NULL")).where("is_valid").select("event_id", "ts", "user_id", "bus_partition", "bus_offset", "bus_ts").checkpoint()
        copies = self._read(f"open/{number}", STATE).unionByName(new).groupBy("event_id")
        fields = ("ts", "user_id", "bus_partition", "bus_offset", "bus_ts")
        events = copies.agg(F.min_by(F.struct(*fields), F.struct("bus_partition", "bus_offset")).alias("first")).select("event_id", "first.*")
        late = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("bus_ts")) > self.delay_seconds * 1_000_000
        events = events.withColumn("late", late).checkpoint()
        events.where("late").drop("late").write.mode("overwrite").parquet(f"{self.path}/late/batch={number}")

        came = self._read(f"progress/{number}", "bus_partition int, bus_ts timestamp_ntz").unionByName(new.select("bus_partition", "bus_ts"))
        came = came.groupBy("bus_partition").agg(F.max("bus_ts").alias("bus_ts")).checkpoint()
        came.write.mode("overwrite").parquet(f"{self.path}/progress/{number + 1}")
        passed = came.agg(F.min("bus_ts")).first()[0]
        waits = F.lit(True)
        if passed is not None:
            waits = F.timestamp_diff("MICROSECOND", F.col("session_end"), ts_literal(passed)) <= (self.gap_seconds + self.delay_seconds) * 1_000_000
        sessions = self._sessions(events.where("NOT late AND user_id IS NOT NULL").drop("late")).withColumn("open", waits).checkpoint()
        self._visits(sessions.where("NOT open")).write.mode("overwrite").parquet(f"{self.path}/closed/batch={number}")
        sessions.where("open").select("event_id", *fields).write.mode("overwrite").parquet(f"{self.path}/open/{number + 1}")

    def run(self, stream: DataFrame, available_now: bool = True):
        """Start following ``stream``; progress is kept, so a restart goes on where the last run stopped."""
        writer = stream.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.path}/_progress")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def figures(self) -> DataFrame:
        """``day, n_users, n_sessions, avg_seconds_per_user`` up to the last batch, open sessions included."""
        newest = max((int(n) for n in subfolders(self.spark, f"{self.path}/open") if path_exists(self.spark, f"{self.path}/open/{n}/_SUCCESS")), default=0)
        going_on = self._visits(self._sessions(self._read(f"open/{newest}", STATE)))
        per_viewer = self._read("closed", VISITS).drop("batch").unionByName(going_on).groupBy("day", "user_id").agg(F.sum("n_sessions").alias("n"), F.sum("seconds").alias("seconds"))
        return per_viewer.groupBy("day").agg(F.count("*").alias("n_users"), F.sum("n").alias("n_sessions"), (F.sum("seconds") / F.count("*")).alias("avg_seconds_per_user"))
