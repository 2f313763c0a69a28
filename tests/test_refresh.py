"""The recommender's refresh and its replay on past dates, against their laws and brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
from collections import defaultdict

from reelhouse.plans import cinema, refresh
from reelhouse.sources.tables import read_table


def test_list_quality_of_small_lists(spark):
    targets = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 10)], "user_id bigint, movie_id bigint")
    offers = spark.createDataFrame([(1, 10, 1), (1, 50, 2), (2, 50, 1), (2, 10, 2), (3, 10, 1)], "user_id bigint, movie_id bigint, rank int")
    got = refresh.list_quality(targets, {"a": offers, "b": offers.limit(0)}, 2).first()
    second = 1 / math.log2(3)
    assert (got["n_viewers"], got["n_targets"], got["a_precision"]) == (2, 4, 0.5)
    assert math.isclose(got["a_recall"], (1 / 3 + 1) / 2) and math.isclose(got["a_ndcg"], (1 / (1 + second) + second) / 2)
    assert got["b_precision"] == got["b_recall"] == got["b_ndcg"] == 0
    none = refresh.list_quality(targets.limit(0), {"a": offers}, 2).first()
    assert (none["n_viewers"], none["n_targets"], none["a_ndcg"]) == (0, 0, None)


def test_replay_equals_brute_force_for_the_popular_list(spark, data_dir):
    root, cutoff, n = f"{data_dir}/sf0.001", "2025-11-25", 10
    pairs = lambda start, end: {(r["user_id"], r["movie_id"]) for r in cinema.user_movie_matrix(spark, root, start, end).collect()}
    past, later = pairs(cinema.START, cutoff), pairs(cutoff, "2025-11-27")
    catalogue = {r["movie_id"] for r in read_table(spark, root, "movies").collect()}
    watchers, seen, targets = defaultdict(int), defaultdict(set), defaultdict(set)
    for user, movie in past:
        watchers[movie] += 1
        seen[user].add(movie)
    for user, movie in later - past:
        if user in seen and movie in catalogue:
            targets[user].add(movie)
    order = sorted(catalogue & watchers.keys(), key=lambda m: (-watchers[m], m))
    hits = {u: len(set([m for m in order if m not in seen[u]][:n]) & t) for u, t in targets.items()}
    got = refresh.foresight(spark, root, cutoff, n).first()
    assert got["n_viewers"] == len(targets) > 0 and got["n_targets"] == sum(map(len, targets.values()))
    assert math.isclose(got["popular_precision"], sum(hits.values()) / n / len(targets))
    assert math.isclose(got["popular_recall"], sum(hits[u] / len(t) for u, t in targets.items()) / len(targets))
    assert 0 <= got["als_precision"] <= got["als_recall"] * max(map(len, targets.values())) / n + 1e-9 and 0 <= got["als_ndcg"] <= 1


def test_backtest_reads_the_history_once_for_all_cutoffs(spark, data_dir, monkeypatch):
    read, events = [], cinema.events
    monkeypatch.setattr(cinema, "events", lambda *args: read.append(args[2:]) or events(*args))
    rows = refresh.recommender_backtest(spark, f"{data_dir}/sf0.001", cutoffs=("2025-11-20", "2025-11-27")).collect()
    assert len(rows) == 2 and len(read) == 1
