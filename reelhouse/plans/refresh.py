"""The recommender's two-day schedule: the refresh itself, and its replay on past dates."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.events import to_datetime
from reelhouse.ml import recommender as R
from reelhouse.operators import ranking as K
from reelhouse.operators import recommend as C
from reelhouse.plans import cinema
from reelhouse.sources.interactions import in_range
from reelhouse.sources.tables import read_table

#: Days between two trainings of the recommender.
INTERVAL_DAYS = 2
CUTOFFS = ("2025-11-25", "2025-11-27", "2025-11-29")


def recommender_refresh(spark: SparkSession, root: str, as_of=cinema.AS_OF, n: int = K.DEFAULT_N) -> DataFrame:
    """``user_id, rank, movie_id, score, source``: bring in the bus, train again and publish every viewer's list.

    Each step can be repeated: stored events are not added again, and a model is trained only if its
    strengths have changed, whose hash names the model.
    """
    history = cinema.update_history(spark, root).read(cinema.START, as_of)
    cinema._publish(cinema.quarantine_table(spark, root), cinema._store(spark, root, "refresh-quarantine"), as_of)
    matrix = K.user_movie_matrix(history).checkpoint()
    state = f"_{matrix.agg(F.sum(F.pmod(F.xxhash64('user_id', 'movie_id', 'strength'), F.lit(2**31 - 1)))).first()[0] or 0:x}"
    models = cinema._store(spark, root, "refresh-models")
    R.retrain(spark, matrix, models, cinema.START, as_of, state)
    version = R.load_version(spark, models, R.version_folder(cinema.START, as_of, state))
    lists = cinema.recommend_from_model(spark, root, matrix.select("user_id", "movie_id"), version, n)
    return cinema._publish(lists, cinema._store(spark, root, "refreshed-recs"), as_of)


def list_quality(targets: DataFrame, offers: dict[str, DataFrame], n: int) -> DataFrame:
    """One row: ``n_viewers``, ``n_targets`` and, for each named table of offers, its mean precision, recall and ndcg.

    ``targets`` holds the distinct ``user_id, movie_id`` that viewers went on to watch, ``offers`` at most
    ``n`` movies per viewer with their ``rank``. The means are over the viewers with a target.
    """
    viewers = targets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_targets"))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(n), F.col("n_targets").cast("int"))), F.lit(0.0), lambda total, rank: total + 1 / F.log2(rank + 1))
    means = []
    for name, offered in offers.items():
        hits = offered.join(targets, ["user_id", "movie_id"], "left_semi").groupBy("user_id").agg(
            F.count(F.lit(1)).alias(f"{name}_hits"), F.sum(1 / F.log2(F.col("rank") + 1)).alias(f"{name}_gain")
        )
        viewers = viewers.join(hits, "user_id", "left").fillna(0, [f"{name}_hits", f"{name}_gain"])
        found = F.col(f"{name}_hits")
        for metric, value in (("precision", found / n), ("recall", found / F.col("n_targets")), ("ndcg", F.col(f"{name}_gain") / best)):
            means.append(F.avg(value).alias(f"{name}_{metric}"))
    return viewers.agg(F.count(F.lit(1)).alias("n_viewers"), F.coalesce(F.sum("n_targets"), F.lit(0)).cast("bigint").alias("n_targets"), *means)


def foresight(
    spark: SparkSession, root: str, cutoff, n: int = K.DEFAULT_N, days: int = INTERVAL_DAYS, history: DataFrame | None = None
) -> DataFrame:
    """:func:`list_quality` of the popular list and of the model, both from events before ``cutoff``, on the ``days`` after it.

    ``history`` may hold the unique events of the whole time, so that several cutoffs read them once.
    """
    end, movies = to_datetime(cutoff) + dt.timedelta(days=days), read_table(spark, root, "movies")
    history = cinema.events(spark, root, cinema.START, end) if history is None else history
    matrix = K.user_movie_matrix(in_range(history, cinema.START, cutoff)).checkpoint()
    past = matrix.select("user_id", "movie_id")
    later = K.user_movie_matrix(in_range(history, cutoff, end)).select("user_id", "movie_id")
    new = later.join(movies, "movie_id", "left_semi").join(past, ["user_id", "movie_id"], "left_anti")
    targets = new.join(past, "user_id", "left_semi").select("user_id", "movie_id").checkpoint()
    if targets.isEmpty():
        nothing = targets.withColumn("rank", F.lit(1))
        return list_quality(targets, {"popular": nothing, "als": nothing}, n)
    seen = past.join(targets, "user_id", "left_semi")
    ranked = C.shared_list((K.popular_movies(past, None), "popular", None), catalogue=movies).checkpoint()
    model, users, known = R.fit_als(matrix)
    best = R.best_unseen(model, users.join(targets, "user_id", "left_semi"), known, seen, n, movies)
    return list_quality(targets, {"popular": C.fill_top_n(targets, seen, ranked, n), "als": best}, n)


def recommender_backtest(spark: SparkSession, root: str, cutoffs: tuple[str, ...] = CUTOFFS, n: int = K.DEFAULT_N) -> DataFrame:
    """One row per cutoff: how well the model and the popular list foresaw what viewers watched until the next training."""
    end = max(map(to_datetime, cutoffs)) + dt.timedelta(days=INTERVAL_DAYS)
    history = cinema.events(spark, root, cinema.START, end).select("ts", "user_id", "movie_id", "rating").checkpoint()
    rows = [foresight(spark, root, c, n, history=history).select(F.lit(to_datetime(c).date()).alias("cutoff"), "*") for c in cutoffs]
    return reduce(DataFrame.unionByName, rows)
