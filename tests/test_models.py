"""Price model, recommender, lists and stores: invariants where no fixed answer exists."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.ml import price_model as pm
from reelhouse.ml import recommender as R
from reelhouse.operators import ranking as K
from reelhouse.operators.engagement import views
from reelhouse.plans import cinema, house
from reelhouse.sources.tables import read_table

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/{SMALL}"


@pytest.fixture(scope="module")
def medium(data_dir):
    return f"{data_dir}/sf0.01"


def test_forest_predictions_are_bounded_and_beat_the_mean(spark, medium):
    scored = house.forest_predictions(spark, medium).cache()
    train = scored.where("split = 'train'")
    lo, hi, mean = train.agg(F.min("sale_price"), F.max("sale_price"), F.avg("sale_price")).first()
    plo, phi = scored.agg(F.min("rf_prediction"), F.max("rf_prediction")).first()
    assert lo <= plo and phi <= hi
    test = scored.where("split = 'test'")
    rmse = test.agg(F.sqrt(F.avg((F.col("sale_price") - F.col("rf_prediction")) ** 2))).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("sale_price") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < base
    assert rmse < test.agg(F.stddev_pop("sale_price")).first()[0]
    assert all(math.isfinite(r[0]) for r in scored.select("rf_prediction").collect())
    scored.unpersist()


def test_changing_test_rows_changes_no_fitted_value(spark, small):
    listings = read_table(spark, small, "house_listings")
    prepared = pm.prepared_listings(listings)
    rows = pm.model_rows(prepared)
    a = pm.fit_features(rows.train)
    # Drop half of the test rows and refit: the scaler and indexer must not move.
    fewer = prepared.where((F.col("split") == "train") | (F.xxhash64("id") % 2 == 0))
    b = pm.fit_features(pm.model_rows(fewer).train)
    assert list(a.stages[1].mean) == list(b.stages[1].mean)
    assert list(a.stages[1].std) == list(b.stages[1].std)
    assert a.stages[2].labelsArray == b.stages[2].labelsArray


def test_feature_vector_layout(spark, small):
    feats = house.assembled_features(spark, small)
    k = house.category_index(spark, small).count()
    sizes = {r[0] for r in feats.select(F.size("features")).distinct().collect()}
    assert sizes == {k + 15}
    oh = house.category_one_hot(spark, small).collect()
    assert all(len(r["one_hot"]) == k - 1 for r in oh)
    assert sum(1 for r in oh if sum(r["one_hot"]) == 0) == 1


def test_report_counts_match_scored_rows(spark, small):
    report = {r["split"]: r for r in house.price_report(spark, small).collect()}
    scored = house.forest_predictions(spark, small).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in scored} == {s: r["n_rows"] for s, r in report.items()}
    for r in report.values():
        assert r["rmse"] > 0 and round(r["rmse"], 1) == r["rmse"]


def test_holdout_metric_matches_metrics_table(spark, small):
    h = {r["split"]: r for r in house.holdout_evaluate(spark, small).collect()}
    assert set(h) == {"train", "test"} and all(r["metric"] == "rmse" for r in h.values())
    assert h["train"]["value"] < h["test"]["value"]
    listings = read_table(spark, small, "house_listings")
    mse = {r["split"]: r["value"] for r in pm.holdout_evaluate(listings, "mse").collect()}
    for split, r in h.items():
        assert math.isclose(mse[split], r["value"] ** 2, rel_tol=1e-9)


def test_approximate_viewer_counts_are_close(spark, medium):
    ev = cinema.events(spark, medium)
    exact = {r["movie_id"]: r["n_users"] for r in K.movie_viewers(ev).collect()}
    approx = {r["movie_id"]: r["n_users_approx"] for r in K.movie_viewers_approx(ev).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= max(2, 4 * 1.04 / 2 ** (K.SKETCH_BITS / 2) * n), m


def test_watch_ratio_quantiles_within_rank_error(spark, medium):
    ev = cinema.events(spark, medium)
    q = {r["movie_id"]: r for r in cinema.watch_ratio_quantiles(spark, medium).collect()}
    w = Window.partitionBy("movie_id").orderBy("watch_ratio")
    ranked = views(ev).where(F.col("movie_id").isNotNull()).select(
        "movie_id", "watch_ratio", F.percent_rank().over(w).alias("pr"), F.count(F.lit(1)).over(
            Window.partitionBy("movie_id")).alias("n")
    ).collect()
    by_movie = {}
    for r in ranked:
        by_movie.setdefault(r["movie_id"], []).append(r["watch_ratio"])
    for m, vals in by_movie.items():
        vals.sort()
        n = len(vals)
        assert q[m]["n_views"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            idx = max(0, math.ceil(p * n) - 1)
            tol = max(1, n // 100)
            lo, hi = vals[max(0, idx - tol)], vals[min(n - 1, idx + tol)]
            assert lo <= q[m][col] <= hi, (m, col)


def _check_top_n(recs, seen, n):
    rows = recs.collect()
    lists = {}
    for r in rows:
        lists.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"], r["source"]))
    seen_pairs = {(r["user_id"], r["movie_id"]) for r in seen.select("user_id", "movie_id").collect()}
    for u, items in lists.items():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1)), u
        assert len(items) <= n
        assert len({i[1] for i in items}) == len(items), u
        assert not any((u, i[1]) in seen_pairs for i in items), u
        # Personal picks come before any fill.
        kinds = [i[2] for i in items]
        assert kinds == sorted(kinds, key=lambda s: s != "personal"), u
    return lists


def test_recommend_top_n_invariants(spark, small):
    n = 10
    recs = cinema.recommend_top_n(spark, small, n=n)
    seen = K.user_movie_matrix(cinema.events(spark, small))
    lists = _check_top_n(recs, seen, n)
    viewers = {r[0] for r in read_table(spark, small, "viewers").select("user_id").collect()}
    assert set(lists) == viewers
    assert all(len(v) == n for v in lists.values())


def test_retrain_is_idempotent_and_reload_scores_identically(spark, small):
    models = tempfile.mkdtemp(prefix="models-")
    m1 = cinema.model_retrain(spark, small, models=models).collect()
    m2 = cinema.model_retrain(spark, small, models=models).collect()
    assert m1 == m2 and len(R.subfolders(spark, models)) == 1
    ev = cinema.events(spark, small).where("user_id IS NOT NULL AND movie_id IS NOT NULL")
    direct = ev.agg(
        F.count_distinct("event_id"), F.count_distinct("user_id"), F.count_distinct("movie_id"),
        F.count_distinct("user_id", "movie_id"),
    ).first()
    assert (m1[0]["n_events"], m1[0]["n_users"], m1[0]["n_movies"], m1[0]["n_pairs"]) == tuple(direct)
    version = R.newest_version(spark, models)
    # A later version without a manifest is incomplete and never served.
    spark.range(1).write.parquet(f"{models}/2099-01-01/als")
    assert R.newest_version(spark, models) == version
    matrix = K.user_movie_matrix(cinema.events(spark, small)).checkpoint()
    fitted, users, movies = R.fit_als(matrix)
    other = tempfile.mkdtemp(prefix="models-")
    R.save_version(spark, other, "2025-12-01", fitted, users, movies, spark.range(1))
    model2, users2, movies2 = R.load_version(spark, other, "2025-12-01")
    a = {(r["user_id"], r["movie_id"]): r["score"] for r in R.als_scores(fitted, matrix, users, movies).collect()}
    b = {(r["user_id"], r["movie_id"]): r["score"] for r in R.als_scores(model2, matrix, users2, movies2).collect()}
    assert a == b and all(math.isfinite(v) for v in a.values())

    loaded = cinema.model_load(spark, small, models=models)
    assert loaded.columns == ["version", "user_id", "movie_id", "strength", "score"]
    assert {r[0] for r in loaded.select("version").distinct().collect()} == {version[:10]}
    assert loaded.count() == matrix.count()

    recs = cinema.personal_recommendations(spark, small, n=5, models=models).collect()
    lists = _check_top_n(spark.createDataFrame(recs), matrix, 5)
    assert any(src == "personal" for items in lists.values() for _, _, src in items)
    catalogue = {r[0] for r in read_table(spark, small, "movies").select("movie_id").collect()}
    ranked = K.popular_movies(cinema.events(spark, small), None).orderBy("rank").collect()
    popular = [r["movie_id"] for r in ranked if r["movie_id"] in catalogue]
    seen = {}
    for r in matrix.collect():
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        scores = [r["score"] for r in rows if r["source"] == "personal"]
        assert scores == sorted(scores, reverse=True), u
        fill = [r["movie_id"] for r in rows if r["source"] == "popular"]
        order = [m for m in popular if m in set(fill)]
        assert fill == order, u
        if u not in seen:
            assert [r["movie_id"] for r in rows] == popular[:5], u


def test_dense_ids_are_a_numbering(spark):
    df = spark.range(1000).select((F.col("id") * 7919 + 3).alias("user_id")).union(spark.createDataFrame([(None,)], "user_id bigint"))
    ids = R.dense_ids(df, "user_id", "user_idx").collect()
    assert sorted(r["user_idx"] for r in ids) == list(range(1000))
    assert len({r["user_id"] for r in ids}) == 1000


def test_fm_scores_are_finite_and_beat_the_mean(spark, small):
    fm = cinema.fm_scores(spark, small).collect()
    assert fm and all(math.isfinite(r["prediction"]) for r in fm)
    mean = sum(r["rating"] for r in fm) / len(fm)
    rmse = math.sqrt(sum((r["rating"] - r["prediction"]) ** 2 for r in fm) / len(fm))
    base = math.sqrt(sum((r["rating"] - mean) ** 2 for r in fm) / len(fm))
    assert rmse < base


def _ranks(values):
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks = [0.0] * len(values)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and values[order[j + 1]] == values[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2.0
        i = j + 1
    return ranks


def test_als_scores_rise_with_strength(spark, small):
    rows = cinema.als_scores(spark, small).collect()
    assert rows and all(math.isfinite(r["score"]) for r in rows)
    a, b = _ranks([r["strength"] for r in rows]), _ranks([r["score"] for r in rows])
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    corr = cov / math.sqrt(sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b))
    assert corr > 0


def test_candidates_cover_both_lists_for_every_viewer(spark, small):
    cands = cinema.candidate_features(spark, small)
    ev = cinema.events(spark, small)
    pop = {r["movie_id"] for r in K.popular_movies(ev).collect()}
    trend = {r["movie_id"] for r in cinema.trending_movies(spark, small).collect()}
    per_user = {}
    for r in cands.collect():
        per_user.setdefault(r["user_id"], set()).add(r["movie_id"])
    viewers = {r["user_id"] for r in K.viewer_stats(ev).collect()}
    assert set(per_user) == viewers
    assert all(v == pop | trend for v in per_user.values())
    seen = {(r["user_id"], r["movie_id"]) for r in K.user_movie_matrix(ev).collect()}
    for r in cands.collect():
        assert r["seen"] == ((r["user_id"], r["movie_id"]) in seen)


def test_fallback_lists(spark, small):
    fb = cinema.fallback_lists(spark, small, n=7).collect()
    by = {}
    for r in fb:
        by.setdefault(r["list"], []).append(r["rank"])
    assert set(by) <= {"popular", "trending", "new"} and "popular" in by and "new" in by
    for ranks in by.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 7


def test_rerank_learns_without_leakage(spark, small):
    import datetime as dt

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from reelhouse.ml import reranker as RR

    cutoff = dt.datetime(2025, 11, 24)
    # Level-one features at the cutoff must not change when later events are removed.
    root = tempfile.mkdtemp(prefix="before-cutoff-")
    for t in ("movies", "viewers"):
        read_table(spark, small, t).write.parquet(f"{root}/{t}.parquet")
    read_table(spark, small, "watch_events").where(F.col("ts") < F.lit(cutoff)).write.parquet(
        f"{root}/watch_events.parquet"
    )
    full = cinema.candidate_features(spark, small, cutoff)
    cut = cinema.candidate_features(spark, root, cutoff)
    assert full.count() == cut.count() and full.exceptAll(cut).count() == 0

    training = RR.labelled(full, cinema.events(spark, small, cutoff, cinema.AS_OF)).checkpoint()
    labels = {r[0] for r in training.select("label").distinct().collect()}
    assert labels == {0.0, 1.0}
    model = RR.fit(training)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(training))
    assert auc > 0.6

    out = cinema.rerank(spark, small)
    rows = out.collect()
    assert rows and all(0.0 <= r["score"] <= 1.0 for r in rows)
    ranks = {}
    for r in rows:
        assert (r["rank"] is None) == r["seen"]
        if r["rank"] is not None:
            ranks.setdefault(r["user_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())
    assert out.count() == cinema.candidate_features(spark, small).count()


def test_fitted_stages_match_the_train_rows(spark, small):
    listings = read_table(spark, small, "house_listings")
    train = pm.model_rows(pm.prepared_listings(listings)).train.cache()
    fitted = {(r["stage"], r["feature"], r["statistic"]): r["value"] for r in house.pipeline_fit(spark, small).collect()}
    for c in ("lot_area", "Age"):
        mean, std = train.agg(F.avg(c), F.stddev_samp(c)).first()
        assert math.isclose(fitted[("scaler", c, "mean")], mean, rel_tol=1e-9)
        assert math.isclose(fitted[("scaler", c, "std")], std, rel_tol=1e-9)
    index = {r["neighborhood"]: r["index"] for r in house.category_index(spark, small).collect()}
    assert {f: v for (s, f, _), v in fitted.items() if s == "indexer"} == index
    assert fitted[("forest", "trees", "count")] == 20.0

    imp = house.forest_fit(spark, small).collect()
    assert len(imp) == len(index) + 15 and [r["slot"] for r in imp] == list(range(len(imp)))
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    assert imp[0]["feature"] == "lot_area" and imp[-1]["feature"] == "WasReconstructed"
    train.unpersist()
