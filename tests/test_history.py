"""Merging the bus into the stored history, checked against its parts on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import cinema
from reelhouse.sources import interactions as I


def test_history_reads_prune_columns_and_dates(spark, data_dir, capsys):
    cinema.average_rating(spark, f"{data_dir}/sf0.01").explain(mode="formatted")
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert scans and all("device" not in s and "event_type" not in s for s in scans)
    assert any("event_date" in p for p in pushed)
    assert "SortAggregate" not in plan


def test_hot_event_and_hot_movie_give_exact_counts(spark):
    """One event redelivered thousands of times and one movie with a third of all events."""
    import datetime as dt
    import random

    from reelhouse.operators import ranking as K

    rng = random.Random(5)
    base = dt.datetime(2025, 11, 1, 8, 0, 0)
    rows = []
    # Made-up history: events 1..3000, each stored once, viewers 1..300, movies 1..50.
    for e in range(1, 3001):
        movie = 7 if e % 3 == 0 else rng.randint(1, 50)
        rating = rng.choice([None, 1, 3, 5, 9])
        ts = base + dt.timedelta(minutes=e)
        rows.append((e, ts, rng.randint(1, 300), movie, "rate", rating, ts, ts.date()))
    # Event 1 redelivered 4000 times, later loads only; one copy loaded earlier lost its viewer.
    first = rows[0]
    rows += [first[:6] + (first[6] + dt.timedelta(seconds=k + 1), first[7]) for k in range(4000)]
    rows.append((1, first[1], None, first[3], "rate", first[5], first[6] - dt.timedelta(hours=1), first[7]))
    schema = (
        "event_id bigint, ts timestamp_ntz, user_id bigint, movie_id bigint, event_type string, rating int, "
        "loaded_at timestamp_ntz, event_date date"
    )
    hist = spark.createDataFrame(rows, schema).repartition(8)

    unique = I.history_dedup(hist)
    got = {r["event_id"]: r for r in unique.collect()}
    assert len(got) == 3000
    assert got[1]["user_id"] is None and got[1]["loaded_at"] == first[6] - dt.timedelta(hours=1)

    kept = [r for r in rows[1:3000]] + [rows[-1]]
    expect = {}
    for r in kept:
        if r[3] is not None:
            m = expect.setdefault(r[3], [0, set(), []])
            m[0] += 1
            if r[2] is not None:
                m[1].add(r[2])
            if r[5] is not None and 1 <= r[5] <= 5:
                m[2].append(r[5])
    events = unique.drop("loaded_at").withColumn("watch_ratio", F.lit(None).cast("double"))
    stats = {r["movie_id"]: r for r in K.movie_stats(events).collect()}
    assert set(stats) == set(expect)
    for movie, (n, users, ratings) in expect.items():
        s = stats[movie]
        assert (s["n_events"], s["n_users"]) == (n, len(users))
        if ratings:
            assert s["avg_rating"] == pytest.approx(sum(ratings) / len(ratings))
        else:
            assert s["avg_rating"] is None
    assert stats[7]["n_events"] >= 1000


def test_map_tasks_do_not_hold_their_events_to_find_copies(spark):
    events = spark.createDataFrame([(1, 5, 2), (1, 4, 1), (2, 6, 1)], "event_id long, movie_id long, loaded_at long")
    unique = I.history_dedup(events)
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning(event_id"):]
    assert sorted(map(tuple, unique.collect())) == [(1, 4, 1), (2, 6, 1)]
