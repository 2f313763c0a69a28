"""Recommendations in two levels: several sources propose movies, a classifier orders them.

Level one proposes to every viewer the first unseen catalogue movies of the popular list, the trending
list and the collaborative filter. Level two learns, from the proposals of a week ago, which ones
their viewers went on to watch, and scores today's proposals by that probability. Whatever
level one uses at a time, its models included, comes from events before that time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.events import to_datetime
from reelhouse.ml import recommender as R
from reelhouse.ml import reranker
from reelhouse.operators import ranking as K
from reelhouse.operators import recommend as C
from reelhouse.plans import cinema
from reelhouse.session import stored
from reelhouse.sources.interactions import in_range
from reelhouse.sources.tables import read_table

SOURCES = ("popular", "trending", "als")
STATISTICS = ("movie_events", "movie_viewers", "movie_rating", "movie_watch_ratio", "user_events", "user_movies", "user_active_days", "user_rating")
#: What level two reads; a missing value becomes 0, and a flag beside it tells so.
INPUTS = (*SOURCES, "fm_rating", *STATISTICS)
#: Inputs with a flag. Every proposed movie has events, and a viewer's counts are missing together.
FLAGGED = tuple(c for c in INPUTS if c not in ("movie_events", "movie_viewers", "user_movies", "user_active_days"))


def history(spark: SparkSession, root: str, as_of) -> DataFrame:
    """The unique events before ``as_of`` with the columns that both levels need, stored for the reads at several times."""
    return stored(cinema.events(spark, root, cinema.START, as_of).select("ts", "user_id", "movie_id", "rating", "watch_ratio"), "history")


def proposals(spark: SparkSession, root: str, at, n: int, events: DataFrame | None = None) -> DataFrame:
    """``user_id, movie_id, sources`` and the inputs of level two, from events before ``at`` only.

    Each source gives at most ``n`` movies per viewer, so the result holds at most three times that.
    ``events`` may hold the :func:`history` of a longer time, so that several times read it once.
    """
    events = in_range(history(spark, root, at) if events is None else events, cinema.START, at)
    movies, viewers = read_table(spark, root, "movies"), read_table(spark, root, "viewers")
    matrix = stored(K.user_movie_matrix(events), "matrix")
    seen = matrix.select("user_id", "movie_id")
    popular = K.popular_movies(seen, None).withColumn("score", F.col("n_users"))
    trending = K.trending_movies(events, at, K.TRENDING_DAYS, None)
    offered = []
    for source, ranked in (("popular", popular), ("trending", trending)):
        shared = C.shared_list((ranked, source, "score"), catalogue=movies).checkpoint()
        offered.append(C.fill_top_n(viewers, seen, shared, n).select("user_id", "movie_id", F.col("score").alias(source)))
    model, users, known = R.fit_als(matrix)
    best = R.best_unseen(model, users, known, seen, n, movies).join(viewers.select("user_id"), "user_id", "left_semi")
    offered.append(best.select("user_id", "movie_id", F.col("score").alias("als")))

    # Every source has a score for what it proposes.
    pairs = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), offered).groupBy("user_id", "movie_id").agg(*(F.max(s).alias(s) for s in SOURCES))
    sources = F.array_compact(F.array(*(F.when(F.col(s).isNotNull(), F.lit(s)) for s in sorted(SOURCES))))
    rated = R.fit_fm(matrix)(pairs.withColumn("sources", sources), "left").withColumnRenamed("prediction", "fm_rating")
    movie = K.movie_stats(events).select("movie_id", *_named("movie", n_events="events", n_users="viewers", avg_rating="rating", avg_watch_ratio="watch_ratio")).checkpoint()
    viewer = K.viewer_stats(events).select("user_id", *_named("user", n_events="events", n_movies="movies", active_days="active_days", avg_rating="rating"))
    return rated.join(C.broadcast_if_small(movie, movie.count()), "movie_id", "left").join(viewer, "user_id", "left")


def _named(what: str, **names: str) -> list:
    return [F.col(old).alias(f"{what}_{new}") for old, new in names.items()]


def level_two_inputs(candidates: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """``candidates`` with every input as a double and flags for their presence, and those columns' names."""
    flags = [F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in FLAGGED]
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in INPUTS]
    return candidates.select("user_id", "movie_id", "sources", *values, *flags), (*INPUTS, *(f"has_{c}" for c in FLAGGED))


def two_level_recommendations(spark: SparkSession, root: str, as_of=cinema.AS_OF, days: int = 7, n: int = K.DEFAULT_N) -> DataFrame:
    """``user_id, rank, movie_id, score, sources``: each viewer's ``n`` best proposals, written for ``as_of``."""
    before = to_datetime(as_of) - dt.timedelta(days=days)
    events = history(spark, root, as_of)
    later = in_range(events, before, as_of).where("user_id IS NOT NULL AND movie_id IS NOT NULL")
    later = later.select("user_id", "movie_id").distinct().withColumn("label", F.lit(1.0))
    past, names = level_two_inputs(proposals(spark, root, before, n, events))
    training = stored(past.join(later, ["user_id", "movie_id"], "left").fillna(0.0, ["label"]), "training")
    model = reranker.fit(training, names)
    now, _ = level_two_inputs(proposals(spark, root, as_of, n, events))
    scored = model.transform(now).withColumn("score", vector_to_array("probability")[1])
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return cinema._publish(ranked.select("user_id", "rank", "movie_id", "score", "sources"), cinema._store(spark, root, "two-level"), as_of)
