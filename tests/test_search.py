"""Inner-product and nearest-row search against comparing all pairs, and factors of new viewers against the training's own."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelhouse.ml import recommender as R
from reelhouse.ml import reranker
from reelhouse.ml.inner_search import MovieIndex, top_unseen
from reelhouse.operators import ranking
from reelhouse.plans import cinema, house


def test_best_movies_equal_scoring_every_pair_and_skip_most():
    rng = np.random.default_rng(1)
    movies = rng.normal(size=(5000, 8)) * rng.pareto(2, size=(5000, 1))
    movies[::50] = movies[0]  # equal factors, so equal scores
    ids, viewers = rng.permutation(20_000)[:5000], rng.normal(size=(300, 8))
    seen = [rng.choice([*ids, -5], size=k) for k in rng.integers(0, 400, size=300)]
    index = MovieIndex(ids, movies)
    found, scores, scored = index.best(viewers, seen, 10)
    for viewer, hidden, own, value in zip(viewers, map(set, seen), found, scores):
        left = sorted((-round(float(s), 9), int(i)) for s, i in zip(movies @ viewer, ids) if i not in hidden)[:10]
        assert [i for _, i in left] == own.tolist() and np.allclose([-s for s, _ in left], value)
    assert scored < 0.3 * len(viewers) * len(movies)


def test_search_in_shares_and_short_lists(spark):
    rng = np.random.default_rng(2)
    movies = [(i, rng.normal(size=3).tolist()) for i in range(40)]
    viewers = [(1, [1.0, 0.0, 0.0], list(range(37))), (2, [0.0, 1.0, 1.0], None), (3, [0.0] * 3, [])]
    factors = spark.createDataFrame(movies, "movie_id long, features array<float>")
    asking = spark.createDataFrame(viewers, "user_id long, features array<float>, seen array<long>")
    whole, parts = (sorted(top_unseen(asking, factors, 5, share).collect()) for share in (1000, 10))
    assert [r[:2] for r in whole] == [r[:2] for r in parts] and [r["user_id"] for r in whole] == [1] * 3 + [2] * 5 + [3] * 5
    assert sorted(r["movie_id"] for r in whole if r["user_id"] == 3) == [0, 1, 2, 3, 4]
    assert top_unseen(asking, factors.limit(0), 5).count() == 0


def test_factors_of_new_viewers_are_those_of_the_training(spark, data_dir):
    matrix = cinema.user_movie_matrix(spark, f"{data_dir}/sf0.001").checkpoint()
    model, users, movies = R.fit_als(matrix)
    factors = model.itemFactors.join(movies.withColumnRenamed("movie_idx", "id"), "id").select("movie_id", "features")
    # The training solves the viewers last, so its own viewers must get back their factors.
    solved = {r["user_id"]: r["features"] for r in R.new_viewer_factors(matrix, factors).collect()}
    fitted = {r["user_id"]: r["features"] for r in model.userFactors.join(users.withColumnRenamed("user_idx", "id"), "id").collect()}
    assert solved.keys() == fitted.keys() and all(np.allclose(solved[u], fitted[u], atol=1e-4) for u in fitted)


def test_only_new_viewers_get_new_viewer_lists(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    trained = {r[0] for r in cinema.user_movie_matrix(spark, root, as_of="2025-11-15").select("user_id").distinct().collect()}
    seen = {tuple(r) for r in cinema.user_movie_matrix(spark, root).select("user_id", "movie_id").collect()}
    rows = cinema.new_viewer_recommendations(spark, root, days=16).collect()
    assert rows and not {r["user_id"] for r in rows} & trained and not {(r["user_id"], r["movie_id"]) for r in rows} & seen
    for user in {r["user_id"] for r in rows}:
        own = sorted((r["rank"], -r["score"]) for r in rows if r["user_id"] == user)
        assert [k for k, _ in own] == list(range(1, 11)) and [s for _, s in own] == sorted(s for _, s in own)


def test_comparable_houses_are_the_nearest_sold_ones(spark, data_dir):
    rows = house.comparable_houses(spark, f"{data_dir}/sf0.001").collect()
    ranks: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["id"], r["rank"])):
        ranks.setdefault(r["id"], []).append((r["rank"], r["distance"], r["comparable_price"]))
    assert ranks and all([k for k, _, _ in own] == [1, 2, 3, 4, 5] and own == sorted(own, key=lambda x: x[1]) for own in ranks.values())
    assert all(price is not None for own in ranks.values() for _, _, price in own)


def test_viewers_who_come_back_are_forecast_to(spark, data_dir):
    root, day = f"{data_dir}/sf0.01", "2025-11-17"
    chance = {r["user_id"]: r["return_probability"] for r in cinema.viewer_return_forecast(spark, root, as_of=day).collect()}
    back = {r[0] for r in cinema.events(spark, root, day, "2025-12-01").select("user_id").distinct().collect()}
    known = {r[0] for r in cinema.viewer_stats(spark, root, as_of=day).select("user_id").collect()}
    mean = lambda values: sum(values) / len(values)
    assert chance.keys() == known and all(0 <= p <= 1 for p in chance.values())
    assert mean([p for u, p in chance.items() if u in back]) > mean([p for u, p in chance.items() if u not in back])


def test_pairs_of_a_viewer_of_many_movies_are_dealt_over_tasks(spark):
    watched = spark.createDataFrame([(1, m) for m in range(60)] + [(u, m) for u in range(2, 30) for m in (u, u + 1, u + 2)], "user_id long, movie_id long")
    total = 60 * 59 // 2 + 28 * 3
    pairs = ranking.movie_pairs(watched, total, per_task=100).select("a", "b", F.spark_partition_id().alias("task")).collect()
    assert sorted((r["a"], r["b"]) for r in pairs) == sorted(
        [(a, b) for b in range(60) for a in range(b)] + [p for u in range(2, 30) for p in ((u, u + 1), (u, u + 2), (u + 1, u + 2))]
    )
    assert max(Counter(r["task"] for r in pairs).values()) < total / 3


def test_large_training_tables_are_read_in_small_parts(spark):
    training = spark.range(4000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("movie_id")).coalesce(2)
    parts = reranker.spread(training, task_rows=50).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 4000 and max(r["count"] for r in parts) < 150
    assert reranker.spread(training, task_rows=4001) is training


def test_counted_candidates_give_the_trees_of_single_ones(spark):
    names = ("a", "b", "same")
    chance = F.when(F.col("a") > 6, 0.7).when(F.col("b") > 0.5, 0.3).otherwise(0.05)
    rows = spark.range(6000).select((F.col("id") % 13).cast("double").alias("a"), (F.floor(F.rand(3) * 20) / 20).alias("b"), F.lit(1.0).alias("same"))
    training = rows.withColumn("label", (F.rand(4) < chance).cast("double")).checkpoint()
    groups = reranker.counted(training, names).collect()
    assert len(groups) <= 13 * 20 * 2 and sum(r["weight"] for r in groups) == 6000
    assert {(*(r[c] for c in names), r["label"]) for r in groups} == {tuple(r) for r in training.distinct().collect()}
    single, weighted = (
        [r["probability"][1] for r in reranker.fit(training, names, most).transform(training).select("probability").collect()] for most in (6000, 100)
    )
    assert np.allclose(single, weighted, atol=1e-6)


def test_rounded_candidates_go_the_way_of_their_own_values(spark):
    training = spark.range(5000).select((F.col("id") % 997).cast("double").alias("a"), (F.col("id") % 2).cast("double").alias("label"))
    values = sorted({r["a"] for r in reranker.counted(training, ("a",)).collect()})
    assert len(values) == reranker.BINS and (values[0], values[-1]) == (0.0, 996.0)
    sizes = {r["a"]: r["n"] for r in reranker.counted(training, ("a",)).groupBy("a").agg(F.sum("weight").alias("n")).collect()}
    middles = [-1, *((a + b) / 2 for a, b in zip(values, values[1:])), 1000]
    assert [sizes[v] for v in values] == [sum(low < i % 997 <= high for i in range(5000)) for low, high in zip(middles, middles[1:])]
