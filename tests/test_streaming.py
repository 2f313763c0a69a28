"""The bus loader and the running viewer counts, against batch versions of the same rules."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from reelhouse.plans import cinema
from reelhouse.sources.interactions import EVENT_COLUMNS
from reelhouse.sources.tables import read_table


def _arrivals(spark, data_dir, folder, parts):
    """The bus table cut into ``parts`` arrivals and an empty folder the stream watches."""
    bus = spark.read.parquet(f"{data_dir}/{folder}/bus_messages.parquet")
    slot = F.pmod(F.col("bus_offset"), F.lit(parts))
    return bus, [bus.where(slot == i) for i in range(parts)], tempfile.mkdtemp(prefix="bus-")


def test_live_sessions_in_many_batches_keep_only_open_ones(spark, data_dir):
    root, copy = f"{data_dir}/odd", tempfile.mkdtemp(prefix="tables-")
    messages = read_table(spark, root, "bus_messages")
    edges = [r[0] for r in messages.selectExpr("explode(percentile_approx(bus_ts, array(0.3, 0.6, 0.9)))").collect()]
    number = sum((F.col("bus_ts") > F.lit(e)).cast("int") for e in edges)
    for i in range(4):
        messages.where(number == i).coalesce(1).write.mode("append").parquet(f"{copy}/bus_messages.parquet")
        got = cinema.live_time_on_site(spark, copy)  # each run goes on where the last one stopped
    assert_same_rows(rows_of(got), duck(root, cinema.LIVE_TIME_ON_SITE_SQL))
    live = cinema._store(spark, copy, "live-sessions")
    kept, closed = spark.read.parquet(f"{live}/open/4").count(), spark.read.parquet(f"{live}/closed").count()
    assert closed > 0 and kept < messages.count() * 0.8
