"""Per-movie and per-viewer statistics and the non-personal movie lists.

Distinct counts are planned by Spark as a two-level aggregation: first on
``(movie_id, user_id)``, then on ``movie_id``. The first level hashes on both keys, so a
movie holding a tenth of all events is spread over many tasks instead of one.

Ranked lists are small by construction (at most the catalogue), so ordering them is a
top-k (``TakeOrderedAndProject``) or a sort of catalogue-sized rows, never of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.events import to_datetime, ts_literal, valid_rating, valid_watch_ratio
from reelhouse.sources.interactions import in_range

DEFAULT_N = 10
TRENDING_DAYS = 7
# Size of the sketch behind approximate counts: 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# Pairs of movies that one task counts.
TASK_PAIRS = 3_000_000


def movie_stats(events: DataFrame) -> DataFrame:
    """``movie_id, n_events, n_users, avg_rating, avg_watch_ratio, first_ts, last_ts``."""
    return events.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(valid_rating().cast("double")).alias("avg_rating"),
        F.avg(valid_watch_ratio()).alias("avg_watch_ratio"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def viewer_stats(events: DataFrame) -> DataFrame:
    """``user_id, n_events, n_movies, active_days, avg_rating, avg_watch_ratio, last_ts``."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
        F.avg(valid_rating().cast("double")).alias("avg_rating"),
        F.avg(valid_watch_ratio()).alias("avg_watch_ratio"),
        F.max("ts").alias("last_ts"),
    )


def user_movie_matrix(events: DataFrame) -> DataFrame:
    """``user_id, movie_id, strength, rating``: events per pair and their mean valid rating."""
    return events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).groupBy(
        "user_id", "movie_id"
    ).agg(F.count(F.lit(1)).alias("strength"), F.avg(valid_rating().cast("double")).alias("rating"))


def movie_viewers(events: DataFrame) -> DataFrame:
    """``movie_id, n_users``: distinct viewers of every movie with a known viewer."""
    return events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )


def movie_viewers_approx(events: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``movie_id, n_users_approx`` from a HyperLogLog sketch per movie, which starts small and grows with its viewers.

    The sketch is merged from partial sketches, so no exact distinct set is ever shuffled;
    copies of an event carry the same viewer and cannot change the estimate.
    """
    return events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).cast("double").alias("n_users_approx")
    )


def _ranked(df: DataFrame, order: list, n: int | None) -> DataFrame:
    """Add ``rank`` 1..n by ``order``; ``n=None`` ranks every row.

    With a limit the top-k runs per partition and merges ``n`` rows per partition; the
    final numbering is a window over at most ``n`` rows.
    """
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def popular_movies(events: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """``rank, movie_id, n_users``: most distinct viewers first, ties by ascending movie_id."""
    order = [F.col("n_users").desc(), F.col("movie_id").asc()]
    return _ranked(movie_viewers(events), order, n).select("rank", "movie_id", "n_users")


def trending_counts(events: DataFrame, as_of: dt.datetime | str, days: int = TRENDING_DAYS) -> DataFrame:
    """``movie_id, recent, prior``: events in the last ``days`` before ``as_of`` and the span before."""
    as_of = to_datetime(as_of)
    mid = as_of - dt.timedelta(days=days)
    window = in_range(events.where(F.col("movie_id").isNotNull()), as_of - dt.timedelta(days=2 * days), as_of)
    recent = F.col("ts") >= ts_literal(mid)
    return window.groupBy("movie_id").agg(
        F.count_if(recent).alias("recent"), F.count_if(~recent).alias("prior")
    )


def trending_movies(
    events: DataFrame, as_of: dt.datetime | str, days: int = TRENDING_DAYS, n: int | None = DEFAULT_N
) -> DataFrame:
    """``rank, movie_id, recent, prior, score`` of movies with more recent than prior events.

    ``score = (recent + 1) / (prior + 1)``, highest first, ties by ascending movie_id.
    """
    counts = trending_counts(events, as_of, days).where(F.col("recent") > F.col("prior"))
    scored = counts.withColumn("score", (F.col("recent") + 1).cast("double") / (F.col("prior") + 1))
    order = [F.col("score").desc(), F.col("movie_id").asc()]
    return _ranked(scored, order, n).select("rank", "movie_id", "recent", "prior", "score")


def new_movies(movies: DataFrame, as_of: dt.date | dt.datetime | str, n: int | None = DEFAULT_N) -> DataFrame:
    """``rank, movie_id, title, release_date``: latest releases strictly before ``as_of``."""
    day = to_datetime(as_of).date()
    out = movies.where(F.col("release_date").isNotNull() & (F.col("release_date") < F.lit(day)))
    order = [F.col("release_date").desc(), F.col("movie_id").asc()]
    return _ranked(out, order, n).select("rank", "movie_id", "title", "release_date")


def fallback_lists(popular: DataFrame, trending: DataFrame, new: DataFrame) -> DataFrame:
    """``list, rank, movie_id``: the three non-personal lists stacked in one table."""
    def tag(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("list"), "rank", "movie_id")

    return tag(popular, "popular").unionByName(tag(trending, "trending")).unionByName(tag(new, "new"))


def movie_pairs(watched: DataFrame, total: int, per_task: int = TASK_PAIRS) -> DataFrame:
    """``a, b``: the pairs of movies of each viewer in ``watched``, with ``a < b``, dealt over tasks of about ``per_task`` pairs.

    ``total`` is their number. The movies of a viewer who has watched very many are dealt into slices, each paired with
    all movies of the viewer by a task of its own.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    sliced = watched.select("user_id", "movie_id", (F.floor(n * n / per_task) + 1).alias("slices"))
    a = sliced.select("user_id", F.pmod(F.xxhash64("movie_id"), "slices").alias("slice"), F.col("movie_id").alias("a"))
    b = sliced.select("user_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"), F.col("movie_id").alias("b"))
    tasks = total // per_task + 1
    a, b = (side.repartition(tasks, "user_id", "slice") for side in (a, b))
    return a.join(b, ["user_id", "slice"]).where("a < b").select("a", "b")


def similar_movies(matrix: DataFrame, catalogue: DataFrame, n: int = DEFAULT_N, min_common: int = 3) -> DataFrame:
    """``movie_id, rank, similar_movie_id, n_common, similarity``: movies watched by the same viewers.

    ``similarity`` is the number of shared viewers over the number of viewers of either. Each viewer
    adds the pairs of their own movies, counted before the shuffle; the result has at most ``n`` rows
    per movie. The number of tasks grows with that of the pairs, so a task's memory does not.
    """
    watched = matrix.select("user_id", "movie_id").join(catalogue.select("movie_id").distinct(), "movie_id", "left_semi").checkpoint()
    sizes = watched.groupBy("movie_id").agg(F.count(F.lit(1)).alias("size"))
    # A movie with fewer viewers can't share so many with another one.
    able = watched.join(sizes.where(F.col("size") >= min_common), "movie_id", "left_semi")
    total = able.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    common = movie_pairs(able, total).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
    common = common.where(F.col("n_common") >= min_common)
    common = common.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    similarity = F.col("n_common") / (F.col("size_a") + F.col("size_b") - F.col("n_common"))
    both = F.inline(F.array(*(F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_movie_id")) for x, y in ("ab", "ba"))))
    pairs = common.select("n_common", similarity.alias("similarity"), both)
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n)
    return ranked.select("movie_id", "rank", "similar_movie_id", "n_common", "similarity")
