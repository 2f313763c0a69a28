"""Collaborative filtering on viewer-movie strength, with versioned models on storage.

Ids are bigint in the history; MLlib's ALS wants 32-bit ids, so every fit builds dense
id tables (``user_id -> user_idx``, ``movie_id -> movie_idx``) with a distributed
numbering, and saves them beside the model. A version folder holds ``als/``,
``user_ids/``, ``movie_ids/`` and finally ``manifest/``; a version without a manifest is
incomplete and ignored, so a crash mid-save never becomes the served model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.events import to_datetime
from reelhouse.ml.inner_search import top_unseen
from reelhouse.operators.recommend import broadcast_if_small
from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import path_exists, subfolders

# Implicit-feedback ALS settings of the recommender.
ALS_PARAMS = dict(rank=10, maxIter=10, regParam=0.1, alpha=1.0, nonnegative=False, implicitPrefs=True, seed=42)
# Factorization machine settings for rating prediction.
FM_PARAMS = dict(rank=8, maxIter=10, regParam=0.1, seed=42)
FM_PRIOR = 5
# Hash buckets used to number ids without a single-partition window.
ID_BUCKETS = 256


def dense_ids(df: DataFrame, col: str, idx: str) -> DataFrame:
    """``col, idx``: the distinct non-null values of ``col`` numbered 0..k-1 (int).

    Values are hashed into buckets and numbered within each bucket; bucket offsets come
    from a cumulative sum over the bucket counts (``ID_BUCKETS`` rows). Numbers depend
    only on the set of values, not on partitioning.
    """
    ids = df.select(col).where(F.col(col).isNotNull()).distinct()
    ids = ids.withColumn("_b", F.pmod(F.xxhash64(col), F.lit(ID_BUCKETS)))
    ids = ids.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1)
    counts = ids.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).fillna(0, ["_off"])
    return ids.join(F.broadcast(offsets.select("_b", "_off")), "_b").select(
        col, (F.col("_off") + F.col("_r")).cast("int").alias(idx)
    )


def indexed_matrix(matrix: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    return matrix.join(users, "user_id").join(movies, "movie_id")


def als() -> ALS:
    return ALS(userCol="user_idx", itemCol="movie_idx", ratingCol="strength", **ALS_PARAMS)


def fit_als(matrix: DataFrame) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Fit implicit ALS on ``user_id, movie_id, strength``; returns the model and the id tables.

    The id tables are checkpointed, because the fit and every scoring read them again.
    """
    checkpoint_root(matrix.sparkSession)
    users = dense_ids(matrix, "user_id", "user_idx").checkpoint()
    movies = dense_ids(matrix, "movie_id", "movie_idx").checkpoint()
    data = indexed_matrix(matrix, users, movies).select("user_idx", "movie_idx", F.col("strength").cast("float"))
    return als().fit(data), users, movies


def als_scores(model: ALSModel, matrix: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, movie_id, strength, score`` for every known pair of ``matrix``."""
    data = indexed_matrix(matrix, users, movies)
    return model.transform(data).select(
        "user_id", "movie_id", "strength", F.col("prediction").cast("double").alias("score")
    )


def fm_scores(matrix: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, prediction``: a factorization machine over viewer and movie identities."""
    return fit_fm(matrix)(matrix.where(F.col("rating").isNotNull())).select("user_id", "movie_id", "rating", "prediction")


def fit_fm(matrix: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a factorization machine on the rated pairs of ``matrix``.

    Every viewer and every movie is a feature of its own, so the machine's sum has four terms: the mean rating, a
    weight of the viewer, one of the movie, and the inner product of their factors. The weights are mean
    residuals, drawn towards zero by ``FM_PRIOR`` ratings; the factors are fitted to what remains by alternating
    least squares. Weights and factors are tables, fitted and joined in blocks, so nothing on the driver grows
    with the number of viewers.

    The result adds ``prediction`` to a table of pairs and leaves out pairs whose viewer or movie
    has no rating to learn from, or keeps them without a prediction if its ``how`` is ``left``.
    """
    checkpoint_root(matrix.sparkSession)
    rated = matrix.where(F.col("rating").isNotNull()).select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).checkpoint()
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    weight = lambda residual: F.sum(residual) / (F.count("*") + FM_PRIOR)
    movie_weights = rated.groupBy("movie_id").agg(weight(F.col("rating") - mean).alias("movie_weight"))
    movies = dense_ids(rated, "movie_id", "movie_idx").join(movie_weights, "movie_id").checkpoint()
    with_movies = rated.join(movies, "movie_id")
    viewer_weights = with_movies.groupBy("user_id").agg(weight(F.col("rating") - mean - F.col("movie_weight")).alias("user_weight"))
    users = dense_ids(rated, "user_id", "user_idx").join(viewer_weights, "user_id").checkpoint()
    known = F.lit(mean) + F.col("user_weight") + F.col("movie_weight")
    rest = with_movies.join(users, "user_id").select("user_idx", "movie_idx", (F.col("rating") - known).cast("float").alias("rest"))
    if rest.isEmpty():
        return lambda pairs, how="inner": pairs.withColumn("prediction", F.lit(None).cast("double")).where(F.lit(how == "left"))
    model = ALS(userCol="user_idx", itemCol="movie_idx", ratingCol="rest", **FM_PARAMS).fit(rest)

    of_movies = movies.join(model.itemFactors.toDF("movie_idx", "movie_factors"), "movie_idx").drop("movie_idx").checkpoint()
    of_users = users.join(model.userFactors.toDF("user_idx", "user_factors"), "user_idx").drop("user_idx")
    product = reduce(add, (F.col("user_factors")[i] * F.col("movie_factors")[i] for i in range(FM_PARAMS["rank"]))).cast("double")

    def predict(pairs: DataFrame, how: str = "inner") -> DataFrame:
        scored = pairs.join(broadcast_if_small(of_movies, of_movies.count()), "movie_id", how).join(of_users, "user_id", how)
        return scored.select(*pairs.columns, (known + product).alias("prediction"))

    return predict


# Versioned model store.

def version_name(as_of: dt.datetime | dt.date | str) -> str:
    return to_datetime(as_of).strftime("%Y-%m-%d")


def version_folder(start, as_of, state: str = "") -> str:
    return f"{version_name(as_of)}_from_{version_name(start)}{state}"


def manifest_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{version}/manifest"


def save_version(
    spark: SparkSession, root: str, version: str, model: ALSModel, users: DataFrame, movies: DataFrame,
    manifest: DataFrame,
) -> None:
    """Write model and id tables, then the manifest last (the commit point)."""
    base = f"{root.rstrip('/')}/{version}"
    model.write().overwrite().save(f"{base}/als")
    users.write.mode("overwrite").parquet(f"{base}/user_ids")
    movies.write.mode("overwrite").parquet(f"{base}/movie_ids")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{base}/manifest")


def read_manifest(spark: SparkSession, root: str, version: str) -> DataFrame:
    return spark.read.parquet(manifest_path(root, version))


def _written(spark: SparkSession, path: str) -> int:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime()


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder under ``root`` with a manifest and the greatest date; of several, the one written last."""
    done = [v for v in subfolders(spark, root) if path_exists(spark, manifest_path(root, v))]
    return max(done, key=lambda v: (v[:10], _written(spark, manifest_path(root, v)))) if done else None


def load_version(spark: SparkSession, root: str, version: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    base = f"{root.rstrip('/')}/{version}"
    return (
        ALSModel.load(f"{base}/als"),
        spark.read.parquet(f"{base}/user_ids"),
        spark.read.parquet(f"{base}/movie_ids"),
    )


def retrain(spark: SparkSession, matrix: DataFrame, root: str, start, as_of, state: str = "") -> DataFrame:
    """Fit and save version ``as_of`` unless it is already complete; return its manifest.

    ``matrix`` is the user-movie matrix of ``[start, as_of)``. A repeat for the same range finds the
    manifest and returns it unchanged. Another ``start`` gets a folder of its own, so a fit that
    breaks off never mixes with a complete model; so does another ``state`` of a history that grows.
    """
    version, folder = version_name(as_of), version_folder(start, as_of, state)
    if path_exists(spark, manifest_path(root, folder)):
        return read_manifest(spark, root, folder)
    checkpoint_root(spark)
    matrix = matrix.checkpoint()
    # The matrix holds one row per (viewer, movie) pair, so its row count is the pair count
    # and its strengths sum to the event count; viewers and movies are counted distinct.
    manifest = matrix.agg(
        F.sum("strength").cast("bigint").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n_pairs"),
    ).select(F.lit(version).alias("version"), "*")
    model, users, movies = fit_als(matrix)
    save_version(spark, root, folder, model, users, movies, manifest)
    return read_manifest(spark, root, folder)


def movie_factors(model: ALSModel, movies: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``movie_id, features`` of the model's movies that the catalogue still has."""
    known = movies.join(catalogue, "movie_id", "left_semi").withColumnRenamed("movie_idx", "id")
    return model.itemFactors.join(known, "id").select("movie_id", "features")


def best_unseen(model: ALSModel, users: DataFrame, movies: DataFrame, seen: DataFrame, n: int, catalogue: DataFrame) -> DataFrame:
    """``user_id, movie_id, score, rank``: the model's ``n`` best movies for each viewer of ``users``, unseen and in the catalogue."""
    own = seen.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    viewers = model.userFactors.join(users.withColumnRenamed("user_idx", "id"), "id").join(own, "user_id", "left")
    return top_unseen(viewers, movie_factors(model, movies, catalogue), n)


def new_viewer_factors(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """``user_id, features`` for viewers that the model was not trained on, from what they watched.

    ``pairs`` has ``user_id, movie_id, strength``, ``factors`` the ``movie_id, features`` of all movies of the model,
    which stay as they are. A viewer's factors minimise the loss of the training itself: every movie counts as
    unwanted with weight 1, a watched one as wanted with 1 + alpha * strength, and the factors' length costs
    ``regParam`` for each watched movie.
    """
    rank, alpha, cost = ALS_PARAMS["rank"], ALS_PARAMS["alpha"], ALS_PARAMS["regParam"]
    products = [F.sum(F.col("features")[i].cast("double") * F.col("features")[j]) for i in range(rank) for j in range(rank)]
    every = np.array([x or 0.0 for x in factors.agg(*products).first()]).reshape(rank, rank)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own in batch.column(1).to_pylist():
                movies, extra = np.array([w["features"] for w in own], float), alpha * np.array([w["strength"] for w in own], float)
                left = every + (movies * extra[:, None]).T @ movies + cost * len(own) * np.eye(rank)
                found.append(np.linalg.solve(left, movies.T @ (1 + extra)))
            yield pa.record_batch([batch.column(0), pa.array([f.tolist() for f in found], pa.list_(pa.float64()))], ["user_id", "features"])

    watched = pairs.join(factors, "movie_id").groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("movie_id", "strength", "features"))).alias("watched"))
    return watched.mapInArrow(solve, "user_id long, features array<double>")
