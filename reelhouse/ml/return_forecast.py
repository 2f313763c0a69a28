"""How likely each viewer is to come back soon, learned from who came back after an earlier date."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.events import ts_literal
from reelhouse.operators.ranking import viewer_stats

INPUTS = ("recency", "events", "movies", "active_days", "recent_days", "rating", "watch_ratio")


def viewer_habits(events: DataFrame, at) -> DataFrame:
    """``user_id, last_ts`` and :data:`INPUTS`, from ``events`` before ``at``: how much and how lately each viewer watched."""
    stats = viewer_stats(events)
    days = F.timestamp_diff("SECOND", F.col("last_ts"), ts_literal(at)) / 86400
    lately = events.where(F.col("user_id").isNotNull() & (F.col("ts") >= ts_literal(at) - F.expr("INTERVAL 14 DAYS")))
    lately = lately.groupBy("user_id").agg(F.count_distinct(F.to_date("ts")).alias("n"))
    return stats.join(lately, "user_id", "left").select(
        "user_id", "last_ts", F.log1p(F.greatest(days, F.lit(0.0))).alias("recency"), F.log1p("n_events").alias("events"), F.log1p("n_movies").alias("movies"),
        F.log1p("active_days").alias("active_days"), F.coalesce("n", F.lit(0)).cast("double").alias("recent_days"),
        F.coalesce("avg_rating", F.lit(0.0)).alias("rating"), F.coalesce("avg_watch_ratio", F.lit(0.0)).alias("watch_ratio"),
    )


def forecast(past: DataFrame, returned: DataFrame, now: DataFrame) -> DataFrame:
    """``user_id, last_ts, return_probability`` for the viewers of ``now``.

    ``past`` and ``now`` are habits at two dates, ``returned`` the ``user_id`` of the viewers who came back after the first.
    If all or none did, that is the forecast for everyone.
    """
    labelled = past.join(returned.select("user_id").distinct().withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"]).checkpoint()
    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return now.select("user_id", "last_ts", F.lit(share).alias("return_probability"))
    stages = [VectorAssembler(inputCols=list(INPUTS), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(regParam=1e-3)]
    scored = Pipeline(stages=stages).fit(labelled).transform(now)
    return scored.select("user_id", "last_ts", vector_to_array("probability")[1].alias("return_probability"))
