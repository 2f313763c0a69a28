"""Load the interaction bus into date-partitioned storage, exactly once per event.

Each micro-batch is decoded; invalid records go to a quarantine table and valid records,
one per ``event_id`` (the copy at the smallest ``(bus_partition, bus_offset)``), are
appended to the interactions table partitioned by ``event_date``. If a copy at a smaller position
arrives in a later batch it is appended too, and readers take it. Before appending, the
batch's ids probe the stored events of the same dates only (copies of an event share
``ts`` and so its date partition), and ids already stored are dropped, so a replayed
batch, a redelivery or a restart after a crash between writing and committing stores
nothing twice. The probe reads only the stored ``event_id`` column of those dates and
never shuffles it. Progress lives in the query's checkpoint folder, so a restart resumes
after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.recommend import broadcast_if_small
from reelhouse.sources import bus as B
from reelhouse.sources.interactions import EVENT_COLUMNS, in_dates, in_range
from reelhouse.sources.tables import path_exists

QUARANTINE_COLUMNS = ("bus_partition", "bus_offset", "bus_ts", "payload", "reason")


@dataclass
class LoadPaths:
    """Where the loader writes: the interactions, the quarantine and the stream progress."""

    interactions: str
    quarantine: str
    checkpoint: str


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = stored_table(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, movie_id bigint, event_type string, rating int, "
    "watch_ratio double, device string, event_date date"
)
# The stored table also keeps each event's bus position, so a smaller copy arriving later
# can be recognised; readers select the event columns only.
STORED_SCHEMA = EVENTS_SCHEMA + ", bus_partition int, bus_offset bigint"
STORED_COLUMNS = (*EVENT_COLUMNS, "bus_partition", "bus_offset")
QUARANTINE_SCHEMA = "bus_partition int, bus_offset bigint, bus_ts timestamp_ntz, payload string, reason string"


def _position() -> Column:
    return F.struct("bus_partition", "bus_offset")


def write_batch(batch: DataFrame, paths: LoadPaths) -> None:
    """Store one micro-batch: new valid events by date, new invalid records to quarantine.

    An event is added if the table lacks it or holds only copies at larger bus positions. Rows are
    never replaced or deleted, so a crash at any point loses nothing; readers take the copy at
    the smallest position (:func:`read_loaded`).
    """
    spark = batch.sparkSession
    decoded = B.decode(batch).withColumn("bus_date", F.to_date("bus_ts")).persist()
    try:
        events = B.valid_events(decoded.select(*B.DECODED_COLUMNS)).select(*STORED_COLUMNS).persist()
        # Calendar dates of the batch: a handful of values, bounded by the calendar.
        dates = [r[0] for r in events.select("event_date").distinct().collect()]
        if dates:
            # Stored copies of the batch's events: the batch's ids (counted, so broadcast only
            # when small) probe the id and position columns of the batch's dates, unshuffled.
            stored = _stored(spark, paths.interactions, STORED_SCHEMA).where(F.col("event_date").isin(dates))
            ids = broadcast_if_small(events.select("event_id"), events.count())
            known = stored.select("event_id", _position().alias("position")).join(ids, "event_id", "left_semi")
            known = known.groupBy("event_id").agg(F.min("position").alias("position"))
            new = events.join(known, "event_id", "left").where(F.col("position").isNull() | (_position() < F.col("position")))
            new.select(*STORED_COLUMNS).hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(
                paths.interactions
            )
        events.unpersist()
        bad = decoded.where(~F.col("is_valid")).select(*QUARANTINE_COLUMNS, "bus_date")
        days = [r[0] for r in bad.select("bus_date").distinct().collect()]
        if days:
            # Copies of a record share its bus time, so only the batch's dates are read.
            same_day = F.col("bus_date").isin([d for d in days if d]) | F.col("bus_date").isNull()
            known_bad = _stored(spark, paths.quarantine, QUARANTINE_SCHEMA + ", bus_date date").where(same_day)
            bad.join(known_bad.select("bus_partition", "bus_offset"), ["bus_partition", "bus_offset"], "left_anti").dropDuplicates(
                ["bus_partition", "bus_offset"]
            ).write.mode("append").partitionBy("bus_date").parquet(paths.quarantine)
    finally:
        decoded.unpersist()


def start_load(bus_stream: DataFrame, paths: LoadPaths, available_now: bool = True):
    """Start the loader; ``available_now`` reads what is there and stops, else it runs on."""
    writer = bus_stream.writeStream.foreachBatch(lambda df, _id: write_batch(df, paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_load(spark: SparkSession, bus_path: str, paths: LoadPaths, max_files_per_trigger: int | None = None) -> None:
    """Read every bus file under ``bus_path`` into storage, then stop."""
    opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    q = start_load(B.read_bus_stream(spark, bus_path, **opts), paths)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_loaded(spark: SparkSession, paths: LoadPaths, start=None, as_of=None) -> DataFrame:
    """The stored interactions, one row per event: the copy at the smallest bus position.

    With both ``start`` and ``as_of`` only events with ``ts`` in ``[start, as_of)``, read from the folders of
    their dates. Each column is picked by itself, so the scan skips the columns that a caller doesn't use.
    """
    rows = _stored(spark, paths.interactions, STORED_SCHEMA)
    ranged = start is not None and as_of is not None
    rows = in_dates(rows, start, as_of) if ranged else rows
    best = rows.groupBy("event_id").agg(*(F.min_by(c, _position()).alias(c) for c in EVENT_COLUMNS if c != "event_id")).select(*EVENT_COLUMNS)
    return in_range(best, start, as_of) if ranged else best


def read_quarantine(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    return _stored(spark, paths.quarantine, QUARANTINE_SCHEMA + ", bus_date date").drop("bus_date")


# Running per-movie counts.

def movie_viewer_counts(bus_stream: DataFrame) -> DataFrame:
    """Streaming ``movie_id, n_events, n_viewers`` over valid records with a movie.

    Of the copies of an event the first to arrive counts, also if they name different movies. Each
    event then becomes two keyed rows: ``('e', movie_id, event_id)`` and
    ``('v', movie_id, user_id)``. One streaming de-duplication on ``(kind, movie_id, key)``
    makes redelivered events and repeat viewers count once, and a grouped count per movie
    finishes the job. The state holds one key per event and per (movie, viewer); it is
    exact over the whole stream and suited to a RocksDB state store at scale.
    """
    d = B.decode(bus_stream).where(F.col("is_valid")).dropDuplicates(["event_id"]).where(F.col("movie_id").isNotNull())
    keyed = d.select(
        "movie_id",
        F.explode(
            F.array(
                F.struct(F.lit("e").alias("kind"), F.col("event_id").alias("key")),
                F.struct(F.lit("v").alias("kind"), F.col("user_id").alias("key")),
            )
        ).alias("k"),
    ).select("movie_id", "k.kind", "k.key").where(F.col("key").isNotNull())
    once = keyed.dropDuplicates(["kind", "movie_id", "key"])
    return once.groupBy("movie_id").agg(
        F.count_if(F.col("kind") == "e").alias("n_events"), F.count_if(F.col("kind") == "v").alias("n_viewers")
    )


def run_movie_viewer_counts(spark: SparkSession, bus_path: str, out_path: str, checkpoint: str) -> None:
    """Keep ``out_path`` equal to the latest counts; each batch rewrites the movie-sized table."""
    counts = movie_viewer_counts(B.read_bus_stream(spark, bus_path))

    def publish(df: DataFrame, _id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    q = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
