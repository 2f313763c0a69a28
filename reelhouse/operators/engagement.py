"""Product metrics over de-duplicated interaction events.

Each metric is one grouped aggregation of built-in, mergeable functions, so Spark
aggregates partially per partition before the shuffle and a hot movie or day costs no
more than its partial rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.events import is_view, to_datetime, valid_rating
from reelhouse.operators.sessions import DEFAULT_GAP_SECONDS, sessionize

DEFAULT_THRESHOLD = 0.9
QUANTILE_ACCURACY = 10_000


def ratings(events: DataFrame) -> DataFrame:
    """Events carrying a rating in 1..5 (of any event type)."""
    return events.where(valid_rating().isNotNull())


def views(events: DataFrame) -> DataFrame:
    """View events (type trimmed and lower-cased) with a watch ratio in [0, 1]."""
    return events.where(is_view() & F.col("watch_ratio").between(0.0, 1.0))


def average_rating(events: DataFrame) -> DataFrame:
    """``n_ratings, avg_rating`` over all valid ratings; the average is null when there are none."""
    return ratings(events).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )


def average_rating_by_genre(events: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, n_ratings, avg_rating``: a rating counts once per distinct genre of its movie.

    Ratings are first reduced to one (sum, count) row per movie, so the join with the
    exploded catalogue works on movie-level rows and a blockbuster adds no skew.
    """
    per_movie = ratings(events).where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("bigint")).alias("_sum")
    )
    genres = movies.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre")).where(
        F.col("genre").isNotNull()
    )
    by_genre = per_movie.join(genres, "movie_id").groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"), F.sum("_sum").alias("_sum")
    )
    return by_genre.select(
        "genre", F.col("n_ratings").cast("bigint").alias("n_ratings"),
        (F.col("_sum") / F.col("n_ratings")).cast("double").alias("avg_rating"),
    )


def _completion_aggs(threshold: float):
    n = F.count(F.lit(1))
    return [
        n.alias("n_views"),
        F.avg("watch_ratio").alias("avg_watch_ratio"),
        (F.count_if(F.col("watch_ratio") >= F.lit(threshold)) / n).alias("share_completed"),
    ]


def completion_rate(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``n_views, avg_watch_ratio, share_completed``; both null when there are no views."""
    out = views(events).agg(*_completion_aggs(threshold))
    return out.withColumn("share_completed", F.when(F.col("n_views") > 0, F.col("share_completed")))


def completion_by_movie(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``movie_id, n_views, avg_watch_ratio, share_completed`` for every movie with views."""
    return views(events).where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(*_completion_aggs(threshold))


def watch_ratio_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``movie_id, n_views, p50, p90`` with ``percentile_approx``.

    The sketch is mergeable, so a movie with a tenth of all views is summarised in parallel
    and merged; rank error is at most ``n_views / accuracy``.
    """
    q = F.percentile_approx("watch_ratio", [0.5, 0.9], accuracy)
    agg = views(events).where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_views"), q.alias("_q")
    )
    return agg.select("movie_id", "n_views", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def retention(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """``cohort_date, day_offset, cohort_size, active_users, share``.

    A viewer's cohort is the date of their first event; every offset from 0 to the last
    day before ``as_of`` gets a row, zero activity included. Work is on distinct
    (viewer, day) rows, so a very active viewer adds at most one row per day.
    """
    last_day = (to_datetime(as_of) - dt.timedelta(microseconds=1)).date()
    days = events.where(F.col("user_id").isNotNull()).select("user_id", F.to_date("ts").alias("day")).distinct()
    cohorts = days.groupBy("user_id").agg(F.min("day").alias("cohort_date"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        days.join(cohorts, "user_id")
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    grid = sizes.select(
        "cohort_date", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last_day), F.col("cohort_date")))).alias("day_offset"),
    )
    out = grid.join(active, ["cohort_date", "day_offset"], "left").fillna(0, ["active_users"])
    return out.select(
        "cohort_date", F.col("day_offset").cast("int").alias("day_offset"), "cohort_size",
        F.col("active_users").cast("bigint").alias("active_users"),
        (F.col("active_users") / F.col("cohort_size")).alias("share"),
    )


def daily_engagement(
    events: DataFrame, threshold: float = DEFAULT_THRESHOLD, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """One row per day with events: viewers, events, sessions started, rating and watch-through."""
    rated = valid_rating()
    view_ratio = F.when(is_view() & F.col("watch_ratio").between(0.0, 1.0), F.col("watch_ratio"))
    per_day = events.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("n_events"),
        F.avg(rated.cast("double")).alias("avg_rating"),
        F.avg(view_ratio).alias("avg_watch_ratio"),
        F.try_divide(F.count_if(view_ratio >= F.lit(threshold)), F.count(view_ratio)).alias("share_completed"),
    )
    sessions = sessionize(events, gap_seconds).groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions")
    )
    out = per_day.join(sessions, "day", "left").fillna(0, ["n_sessions"])
    return out.select(
        "day", "active_users", "n_events", F.col("n_sessions").cast("bigint").alias("n_sessions"),
        "avg_rating", "avg_watch_ratio", "share_completed",
    )
