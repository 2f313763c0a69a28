"""Which recommendation led to a view, and how well recommendations do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.events import is_view, ts_literal, valid_watch_ratio
from reelhouse.operators.asof import newest_before

LIST = ("list_id", "user_id", "shown_at")


def shown_to_viewers(impressions: DataFrame) -> DataFrame:
    """The impressions with a viewer, each once."""
    return impressions.where("user_id IS NOT NULL").dropDuplicates(["impression_id"])


def attribute_views(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """One row per view of a known viewer and movie: the list that the viewer saw last before it, and the view's
    movie in that list.

    If the movie isn't in that list, or there is no list, the columns of the pick are null; older lists don't
    count. Of a movie that stands twice in a list the first place counts.
    """
    shown = shown_to_viewers(impressions)
    views = events.where(is_view()).where("user_id IS NOT NULL AND movie_id IS NOT NULL").select("event_id", "user_id", "movie_id", "ts")
    found = newest_before(views, shown.select(*LIST), "user_id", "ts", "shown_at", "list_id")
    first = F.min(F.struct("position", "impression_id", "source")).alias("pick")
    picks = shown.where("movie_id IS NOT NULL").groupBy(*LIST, "movie_id").agg(first)
    return found.join(picks, [*LIST, "movie_id"], "left").select(
        "event_id", "user_id", "movie_id", "ts", "list_id", "shown_at", "pick.impression_id", "pick.position", "pick.source"
    )


def recommendation_report(events: DataFrame, impressions: DataFrame, start, as_of) -> DataFrame:
    """Per ``source`` and ``position`` of the impressions shown in ``[start, as_of)``: how many led to a view.

    ``avg_watch_ratio`` is the mean over all views credited to them.
    """
    ratio = valid_watch_ratio()
    credited = attribute_views(events, impressions).where("impression_id IS NOT NULL").select("event_id", "impression_id")
    watched = credited.join(events.select("event_id", ratio.alias("ratio")), "event_id").groupBy("impression_id").agg(
        F.sum("ratio").alias("total"), F.count("ratio").alias("n")
    )
    shown = shown_to_viewers(impressions).where((F.col("shown_at") >= ts_literal(start)) & (F.col("shown_at") < ts_literal(as_of)))
    joined = shown.select("impression_id", "source", "position").join(watched.withColumn("led", F.lit(1)), "impression_id", "left")
    counts = joined.groupBy("source", "position").agg(F.count("*").alias("n_shown"), F.count("led").alias("n_watched"), F.sum("total").alias("total"), F.sum("n").alias("n"))
    return counts.select("source", "position", "n_shown", "n_watched", (F.col("n_watched") / F.col("n_shown")).alias("share_watched"), F.try_divide("total", "n").alias("avg_watch_ratio"))
