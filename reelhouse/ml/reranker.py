"""Level two of the two-level recommender: a classifier over level-one candidates.

Training rows are the candidates built from events before ``cutoff``; a candidate's label
is whether the viewer interacted with that movie in ``[cutoff, as_of)``. The fitted model
then scores the candidates rebuilt at ``as_of``. Features come only from the candidate
table, so events after the cutoff never reach a training feature.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

# Candidate columns the classifier reads; a missing value (a movie on only one list, a
# movie without ratings) becomes 0 and is marked by the presence flags.
FEATURES = (
    "popular_score", "trending_score", "seen", "movie_events", "movie_avg_rating", "user_events", "user_active_days",
    "on_popular", "on_trending", "has_rating",
)
# Gradient-boosted trees settings of the reranker.
GBT_PARAMS = dict(maxIter=20, maxDepth=4, stepSize=0.1, seed=42)
# Values of a feature that the trees tell apart by default.
BINS = 32
# Training rows that one task reads, again for every level of every tree.
TASK_ROWS = 250_000


def feature_columns(candidates: DataFrame) -> DataFrame:
    """Candidates with numeric, null-free feature columns."""
    return candidates.select(
        "user_id", "movie_id",
        F.coalesce(F.col("popular_score"), F.lit(0.0)).alias("popular_score"),
        F.coalesce(F.col("trending_score"), F.lit(0.0)).alias("trending_score"),
        F.col("seen").cast("double").alias("seen"),
        F.coalesce(F.col("movie_events"), F.lit(0)).cast("double").alias("movie_events"),
        F.coalesce(F.col("movie_avg_rating"), F.lit(0.0)).alias("movie_avg_rating"),
        F.coalesce(F.col("user_events"), F.lit(0)).cast("double").alias("user_events"),
        F.coalesce(F.col("user_active_days"), F.lit(0)).cast("double").alias("user_active_days"),
        F.col("popular_score").isNotNull().cast("double").alias("on_popular"),
        F.col("trending_score").isNotNull().cast("double").alias("on_trending"),
        F.col("movie_avg_rating").isNotNull().cast("double").alias("has_rating"),
    )


def labelled(candidates: DataFrame, later_events: DataFrame) -> DataFrame:
    """Candidates with ``label`` 1.0 when the pair occurs in ``later_events``, else 0.0.

    The later pairs are de-duplicated before the join, so a viewer who watched a movie many
    times still gives one label.
    """
    pairs = later_events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).select(
        "user_id", "movie_id"
    ).distinct().withColumn("_hit", F.lit(1.0))
    out = feature_columns(candidates).join(pairs, ["user_id", "movie_id"], "left")
    return out.withColumn("label", F.coalesce(F.col("_hit"), F.lit(0.0))).drop("_hit")


def pipeline(features: tuple[str, ...] = FEATURES, **params) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", **GBT_PARAMS, **params),
    ])


def spread(training: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``training`` in parts of about ``task_rows`` rows if it is large; candidates are many more bytes than the tables they are joined from."""
    parts = training.count() // task_rows + 1
    return training.repartition(parts, "user_id", "movie_id") if parts > training.sparkSession.sparkContext.defaultParallelism else training


def counted(training: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """``features, label, weight``: the candidates with each feature rounded to the nearest of its quantiles, equal ones counted.

    Trees split a feature at no more than ``BINS - 1`` places, halfway between values that occur. Between the rounded
    values these are the places where the rounding turns, so a tree sends a candidate the same way before and after it.
    """
    quantiles = [sorted(set(q)) for q in training.approxQuantile(list(features), [i / (BINS - 1) for i in range(BINS)], 0.001)]
    quantiles = [q if len(q) > 1 else 2 * q for q in quantiles]  # a constant feature, too, needs two sides
    # A value halfway belongs to the lower side, as in a tree.
    splits = [[-math.inf, *(math.nextafter((a + b) / 2, math.inf) for a, b in pairwise(q)), math.inf] for q in quantiles]
    binned = [f"{c}_bin" for c in features]
    bins = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=binned)
    groups = bins.transform(training).groupBy(*binned, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    values = [F.get(F.lit(q), F.col(b).cast("int")).alias(c) for c, b, q in zip(features, binned, quantiles)]
    return groups.select(*values, "label", "weight")


def fit(training: DataFrame, features: tuple[str, ...] = FEATURES, single_rows: int = TASK_ROWS) -> PipelineModel:
    """Fit on labelled candidates, which are read several times; a training set with a single label value cannot be fitted.

    More than ``single_rows`` candidates are counted first, and each different one is read once with their number as its
    weight. Different ones grow far more slowly in number than candidates, and so do the time and memory of the many passes.
    """
    if training.count() <= single_rows:
        return pipeline(features).fit(spread(training))
    groups = stored(counted(training, features), "candidates")
    tasks = max(groups.count() // TASK_ROWS + 1, training.sparkSession.sparkContext.defaultParallelism)
    return pipeline(features, weightCol="weight").fit(groups.repartition(tasks))


def score(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """``user_id, movie_id, seen, score, rank``: the probability of an interaction, ranked per
    viewer among unseen candidates (seen ones get no rank). Ties go to the smaller movie_id.
    """
    scored = model.transform(feature_columns(candidates)).select(
        "user_id", "movie_id", (F.col("seen") > 0).alias("seen"),
        vector_to_array("probability")[1].alias("score"),
    )
    w = Window.partitionBy("user_id", "seen").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    return scored.withColumn(
        "rank", F.when(~F.col("seen"), F.row_number().over(w)).cast("int")
    )
