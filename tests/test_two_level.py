"""The two-level recommender: its laws, and that nothing from a later time reaches it."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from reelhouse.plans import cinema, two_level
from reelhouse.sources.tables import read_table


def test_two_level_lists_are_personal_unseen_and_blind_to_the_future(spark, data_dir):
    root, n = f"{data_dir}/sf0.001", 5
    got = two_level.two_level_recommendations(spark, root, n=n).collect()
    viewers = {r[0] for r in read_table(spark, root, "viewers").select("user_id").collect()}
    catalogue = {r[0] for r in read_table(spark, root, "movies").select("movie_id").collect()}
    seen = {(r["user_id"], r["movie_id"]) for r in cinema.user_movie_matrix(spark, root).collect()}
    lists: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r["user_id"], r["rank"])):
        assert r["movie_id"] in catalogue and (r["user_id"], r["movie_id"]) not in seen and 0 <= r["score"] <= 1
        assert r["sources"] == sorted(r["sources"]) and set(r["sources"]) <= set(two_level.SOURCES)
        lists.setdefault(r["user_id"], []).append(r)
    assert set(lists) == viewers
    for rows in lists.values():
        assert [r["rank"] for r in rows] == list(range(1, n + 1)) and len({r["movie_id"] for r in rows}) == n
        assert [(-r["score"], r["movie_id"]) for r in rows] == sorted((-r["score"], r["movie_id"]) for r in rows)
    assert len({tuple(r["movie_id"] for r in rows) for rows in lists.values()}) > len(lists) // 2

    # The proposals of an earlier time are the same when all later events are gone.
    copy = tempfile.mkdtemp(prefix="tables-")
    for name in ("movies", "viewers", "watch_events"):
        table = read_table(spark, root, name)
        (table.where(F.col("ts") < F.lit("2025-11-24").cast("timestamp_ntz")) if name == "watch_events" else table).write.parquet(f"{copy}/{name}.parquet")
    offers = [{(r["user_id"], r["movie_id"], tuple(r["sources"])) for r in two_level.proposals(spark, path, "2025-11-24", n).collect()} for path in (root, copy)]
    assert len(offers[0] & offers[1]) > 0.98 * len(offers[0] | offers[1])


def test_both_levels_read_the_history_once(spark, data_dir, monkeypatch):
    reads, events = [], cinema.events
    monkeypatch.setattr(cinema, "events", lambda *a, **k: reads.append(a) or events(*a, **k))
    assert two_level.two_level_recommendations(spark, f"{data_dir}/sf0.001", n=2).count() > 0
    assert len(reads) == 1
