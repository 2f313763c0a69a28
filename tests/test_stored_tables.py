"""Stored tables over repeated runs, and inputs that the shared tables do not hold."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.engagement import daily_engagement
from reelhouse.operators.listings import MODEL_COLUMNS, select_columns
from reelhouse.plans import cinema, house
from reelhouse.session import store_path
from reelhouse.sources import history_store
from reelhouse.sources.history_store import HistoryStore
from reelhouse.sources.listings import read_listings_csv, with_library_names
from reelhouse.sources.tables import read_table

GOOD = '{"event_id": 1, "ts": "2025-11-29T10:00:00", "user_id": 1, "movie_id": 5}'


def _history_rows(spark, *rows):
    """Made-up events: id, day of November, device and source."""
    at = lambda day: dt.datetime(2025, 11, day, 10)
    fields = "event_id bigint, ts timestamp_ntz, user_id bigint, movie_id bigint, event_type string, rating int, watch_ratio double, device string, event_date date, source string"
    return spark.createDataFrame([(i, at(day), 1, 5, "view", None, 0.5, device, at(day).date(), source) for i, day, device, source in rows], fields)


def test_second_merge_updates_the_same_table(spark):
    store = HistoryStore(spark, f"{tempfile.mkdtemp(prefix='history-')}/table")
    assert store.merge(_history_rows(spark, (1, 29, "tv", "history"), (2, 29, "web", "bus"))) == 2
    # Event 2 reaches the history later, on another day, and event 3 is new.
    later = _history_rows(spark, (1, 29, "tv", "history"), (2, 28, "ios", "history"), (3, 29, "tv", "bus"))
    for changed, version in ((2, 2), (0, 2)):
        assert store.merge(later) == changed and store.version() == version
        assert store.read().count() == 3 == sum(d.n_events for d in store.days().values())
    got = {r["event_id"]: (r["device"], r["source"], r["event_date"].day) for r in store.read().collect()}
    assert got == {1: ("tv", "history", 29), 2: ("ios", "history", 28), 3: ("tv", "bus", 29)}


def test_a_new_day_reads_and_writes_its_own_dates_only(spark, monkeypatch):
    monkeypatch.setattr(history_store, "MAX_RUNS", 2)
    store = HistoryStore(spark, f"{tempfile.mkdtemp(prefix='history-')}/table")
    store.merge(_history_rows(spark, *((100 * day + i, day, "tv", "history") for day in range(1, 21) for i in range(50))))
    new = _history_rows(spark, *((2100 + i, 21, "tv", "history") for i in range(50)), (1049, 10, "tv", "history"), (1050, 10, "tv", "history"))
    assert {d.event_date.day for d in store._touched(store.days(), new)} <= {10, 20}
    before = store.days()
    assert store.merge(new) == 51
    changed = {d.event_date.day for d in store.days().values() if before.get(d.event_date) != d}
    assert changed == {10, 21}
    files = store.read("2025-11-21", "2025-11-22").inputFiles()
    assert files and all("event_date=2025-11-21" in f for f in files)
    # Many small merges of one date end up in few folders.
    for i in range(2):
        store.merge(_history_rows(spark, (2200 + i, 21, "tv", "bus")))
    assert len(store.days()[dt.date(2025, 11, 21)].runs) <= 2 and store.read("2025-11-21", "2025-11-22").count() == 52


def test_a_large_date_is_written_by_several_tasks(spark):
    at, path = dt.date(2025, 11, 29), f"{tempfile.mkdtemp(prefix='history-')}/table"
    rows = spark.range(200_000).select(
        F.col("id").alias("event_id"), F.lit(dt.datetime(2025, 11, 29)).cast("timestamp_ntz").alias("ts"), F.rand(1).cast("bigint").alias("user_id"),
        F.lit(1).cast("bigint").alias("movie_id"), F.sha2(F.col("id").cast("string"), 256).alias("event_type"), F.lit(1).alias("rating"),
        F.rand(2).alias("watch_ratio"), F.lit("tv").alias("device"), F.lit(at).alias("event_date"), F.lit("bus").alias("source"),
    )
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        HistoryStore(spark, path).merge(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    (run,) = os.listdir(f"{path}/data")
    assert len([f for f in os.listdir(f"{path}/data/{run}/event_date={at}") if f.endswith(".parquet")]) > 1


def test_publishing_no_rows_replaces_the_dates_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='lists-')}/lists"
    two = spark.range(2)
    assert cinema._publish(two, path, "2025-12-01").count() == 2
    assert cinema._publish(two, path, "2025-12-02").count() == 2
    assert cinema._publish(two.limit(0), path, "2025-12-01").count() == 0
    assert spark.read.parquet(path).count() == 2


def test_a_failed_publication_leaves_the_old_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='lists-')}/lists"
    cinema._publish(spark.range(2), path, "2025-12-01")
    with pytest.raises(Exception, match="out of order"):
        cinema._publish(spark.range(9).selectExpr("if(id < 5, id, raise_error('out of order')) AS id"), path, "2025-12-01")
    assert spark.read.parquet(path).count() == 2
    # A new list may be made from the one that it replaces.
    again = spark.read.parquet(f"{path}/as_of=2025-12-01").selectExpr("id + 10 AS id")
    assert {r["id"] for r in cinema._publish(again, path, "2025-12-01").collect()} == {10, 11}


def test_a_day_without_views_has_no_completed_share(spark):
    at = dt.datetime(2025, 11, 29, 10)
    fields = "event_id bigint, ts timestamp_ntz, user_id bigint, movie_id bigint, event_type string, rating int, watch_ratio double, device string, event_date date"
    row = daily_engagement(spark.createDataFrame([(1, at, 1, 5, "click", None, None, "tv", at.date())], fields)).first()
    assert row["n_events"] == 1 and row["avg_watch_ratio"] is None and row["share_completed"] is None


def test_another_start_trains_another_model(spark, data_dir):
    root, models = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="models-")
    whole = cinema.model_retrain(spark, root, models=models).first()
    late = cinema.model_retrain(spark, root, start="2025-11-25", models=models).first()
    pairs = cinema.events(spark, root, "2025-11-25").where("user_id IS NOT NULL AND movie_id IS NOT NULL").select("user_id", "movie_id").distinct()
    assert late["n_pairs"] == pairs.count() < whole["n_pairs"]
    assert late["version"] == whole["version"] == "2025-12-01"


def test_withdrawn_titles_leave_full_personal_lists(spark, data_dir):
    root, n = f"{data_dir}/sf0.001", 10
    copy = tempfile.mkdtemp(prefix="tables-")
    popular = [r["movie_id"] for r in cinema.popular_movies(spark, root, n=50).collect()]
    for name in ("watch_events", "viewers", "movies"):
        table = read_table(spark, root, name)
        (table.where(~F.col("movie_id").isin(popular)) if name == "movies" else table).write.parquet(f"{copy}/{name}.parquet")
    got = cinema.personal_recommendations(spark, copy, n=n)
    left = {r[0] for r in read_table(spark, copy, "movies").select("movie_id").collect()}
    seen: dict[int, set[int]] = {}
    known = set()
    for r in cinema.user_movie_matrix(spark, copy).collect():
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
        known.add(r["movie_id"])
    personal = {r["user_id"]: r["count"] for r in got.where("source = 'personal'").groupBy("user_id").count().collect()}
    viewers = {r[0] for r in read_table(spark, copy, "viewers").select("user_id").collect()}
    # Every movie that the model knows, that is still offered and unseen is a personal candidate.
    for user in seen.keys() & viewers:
        assert personal.get(user, 0) == min(n, len((known & left) - seen[user])), user


def test_export_headers_are_matched_to_library_names(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    names = "Id,SalePrice,LotArea,Utilities,Neighborhood,BldgType,OverallQual,OverallCond,YearBuilt,YearRemodAdd,ExterQual,BsmtCond,HeatingQC,CentralAir,KitchenQual,Fireplaces,GarageArea,PoolArea,1stFlrSF,2ndFlrSF"
    with open(f"{folder}/a.csv", "w") as f:
        f.write(names + "\n1,208500,8450,AllPub,CollgCr,1Fam,7,5,2003,2003,Gd,TA,Ex,Y,Gd,0,548,0,856,854\n")
    listings = with_library_names(read_listings_csv(spark, folder), ("id", *MODEL_COLUMNS))
    row = select_columns(listings, ("id",)).first()
    assert (row["id"], row["sale_price"], row["first_flr_sf"], row["second_flr_sf"], row["heating_qc"]) == ("1", 208500, 856, 854, "Ex")


def test_validation_writes_the_listings_at_fault(spark, data_dir):
    root = f"{data_dir}/odd"
    house.input_validation(spark, root)
    written = store_path(spark, root, "unreadable-listings")
    assert spark.read.parquet(written).count() == house.unreadable_values(spark, root).count() > 0


def test_each_bus_record_is_parsed_once(spark, data_dir):
    for job in (cinema.quarantine_table, cinema.decode_events):
        plan = job(spark, f"{data_dir}/odd")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1, plan
