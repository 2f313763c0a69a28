"""House-price model: scaling, category encoding and a random forest in one pipeline.

Listings are parsed and derived (``reelhouse.operators.listings``), de-duplicated by
``id`` and split by a hash of the key. Rows missing the label, the neighbourhood or any
feature are set aside with a reason; the scaler, the indexer and the forest learn from
complete train rows only, and test rows with a neighbourhood unseen in train are set
aside before scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.ml.neighbours import nearest_rows
from reelhouse.operators.listings import (
    CATEGORY, DEFAULT_AS_OF_YEAR, FLAG_COLUMNS, GRADE_FEATURES, KEY, LABEL, SCALED_FEATURES,
    distinct_listings, feature_table, incomplete_reason, is_complete,
)
from reelhouse.operators.metrics import METRICS, regression_metrics
from reelhouse.operators.split import keyed_split_label

NUMERIC_VECTOR = "features_for_scaling"
SCALED_VECTOR = "scaled_features"
CATEGORY_INDEX = "neighborhood_index"
CATEGORY_ONE_HOT = "neighborhood_one_hot"
FEATURES_VECTOR = "features"
PREDICTION = "rf_prediction"

# The forest's settings: MLlib's defaults, written out so a Spark upgrade cannot move them.
FOREST_PARAMS = dict(
    numTrees=20, maxDepth=5, maxBins=32, impurity="variance", subsamplingRate=1.0,
    bootstrap=True, featureSubsetStrategy="onethird", seed=42,
)


def prepared_listings(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Distinct listings with ``id``, the 24 feature columns, ``split`` and ``complete``."""
    feats = feature_table(distinct_listings(listings), as_of_year, keep=(KEY,))
    return feats.withColumn("split", keyed_split_label(KEY)).withColumn("complete", is_complete(feats))


def numeric_assembler(handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(SCALED_FEATURES), outputCol=NUMERIC_VECTOR, handleInvalid=handle_invalid)


def scaler() -> StandardScaler:
    return StandardScaler(inputCol=NUMERIC_VECTOR, outputCol=SCALED_VECTOR, withMean=True, withStd=True)


def indexer(handle_invalid: str = "error") -> StringIndexer:
    return StringIndexer(
        inputCol=CATEGORY, outputCol=CATEGORY_INDEX, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def one_hot_encoder() -> OneHotEncoder:
    return OneHotEncoder(inputCols=[CATEGORY_INDEX], outputCols=[CATEGORY_ONE_HOT], dropLast=True)


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=[SCALED_VECTOR, CATEGORY_ONE_HOT, *GRADE_FEATURES, *FLAG_COLUMNS], outputCol=FEATURES_VECTOR
    )


def forest(**overrides) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=FEATURES_VECTOR, labelCol=LABEL, predictionCol=PREDICTION, **{**FOREST_PARAMS, **overrides}
    )


def feature_pipeline() -> Pipeline:
    """Assemble, scale, index, one-hot and assemble again: the model's input vector."""
    return Pipeline(stages=[numeric_assembler(), scaler(), indexer(), one_hot_encoder(), feature_assembler()])


def price_pipeline(**forest_overrides) -> Pipeline:
    """The full model: the feature stages followed by the random forest."""
    return Pipeline(stages=[*feature_pipeline().getStages(), forest(**forest_overrides)])


@dataclass
class ModelRows:
    """The rows one fit works with: what trains, what is scored and what is set aside."""

    train: DataFrame
    scored: DataFrame
    set_aside: DataFrame


def model_rows(prepared: DataFrame) -> ModelRows:
    """Complete train rows; complete rows to score (test rows with a train neighbourhood);
    and the set-aside rows with a ``reason``.

    The train-label filter is a semi join against the distinct train labels, a table
    bounded by the category count, which Spark broadcasts when its measured size allows. Train
    rows always match, so one read serves both splits.
    """
    complete = prepared.where("complete")
    train = complete.where(F.col("split") == "train")
    labels = train.select(CATEGORY).distinct()
    scored = complete.join(labels, CATEGORY, "left_semi")
    unseen = complete.where(F.col("split") == "test").join(labels, CATEGORY, "left_anti")
    set_aside = prepared.where(~F.col("complete")).withColumn("reason", incomplete_reason()).unionByName(
        unseen.withColumn("reason", F.lit(f"unseen_{CATEGORY}"))
    )
    return ModelRows(train=train, scored=scored.select(*complete.columns), set_aside=set_aside)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the training rows persisted for the passes the stages make over them."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def fit_features(train: DataFrame) -> PipelineModel:
    return fit(feature_pipeline(), train)


def fit_price_model(train: DataFrame, **forest_overrides) -> PipelineModel:
    return fit(price_pipeline(**forest_overrides), train)


def predict(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Fit on complete train rows, score train and test: ``id, split, sale_price, rf_prediction``."""
    rows = model_rows(prepared_listings(listings, as_of_year))
    model = fit_price_model(rows.train)
    return model.transform(rows.scored).select(KEY, "split", LABEL, PREDICTION)


def holdout_evaluate(listings: DataFrame, metric: str = "rmse", as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Fit once, score both splits, return ``split, metric, n_rows, value``."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    scored = predict(listings, as_of_year)
    m = regression_metrics(scored, LABEL, PREDICTION)
    return m.select("split", F.lit(metric).alias("metric"), "n_rows", F.col(metric).alias("value"))


def price_report(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Train and test row counts and RMSE rounded to one decimal (exact halves to even)."""
    m = regression_metrics(predict(listings, as_of_year), LABEL, PREDICTION)
    return m.select("split", "n_rows", F.bround("rmse", 1).alias("rmse"))


def price_unpriced(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``id, predicted_price, reason`` for every listing without a readable sale price.

    The model learns from all complete listings. ``reason`` tells why a listing has no prediction:
    ``missing_feature``, or ``unseen_neighborhood`` if no complete listing shares its neighbourhood.
    """
    prepared = prepared_listings(listings, as_of_year)
    priced = prepared.where("complete")
    model = fit_price_model(priced)
    known = priced.select(CATEGORY).distinct().withColumn("known", F.lit(True))
    inputs = [CATEGORY, *SCALED_FEATURES, *GRADE_FEATURES, *FLAG_COLUMNS]
    missing = reduce(or_, (F.col(c).isNull() for c in inputs))
    reason = F.when(missing, "missing_feature").when(F.col("known").isNull(), "unseen_neighborhood")
    unpriced = prepared.where(F.col(LABEL).isNull()).join(known, CATEGORY, "left").withColumn("reason", reason)
    scored = model.transform(unpriced.where("reason IS NULL")).select(KEY, F.col(PREDICTION).alias("predicted_price"), "reason")
    return scored.unionByName(unpriced.where("reason IS NOT NULL").select(KEY, F.lit(None).cast("double").alias("predicted_price"), "reason"))


def comparable_houses(listings: DataFrame, n: int, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``id, rank, comparable_id, distance, comparable_price``: for each listing without a readable price, but with all
    features and a neighbourhood where houses were sold, the ``n`` sold ones with the nearest model vectors."""
    prepared = prepared_listings(listings, as_of_year).checkpoint()
    sold = prepared.where("complete")
    inputs = [CATEGORY, *SCALED_FEATURES, *GRADE_FEATURES, *FLAG_COLUMNS]
    unsold = prepared.where(F.col(LABEL).isNull() & ~reduce(or_, (F.col(c).isNull() for c in inputs)))
    unsold = unsold.join(sold.select(CATEGORY).distinct(), CATEGORY, "left_semi")
    if sold.isEmpty():
        return sold.select(KEY, F.lit(0).alias("rank"), F.col(KEY).alias("comparable_id"), F.lit(0.0).alias("distance"), F.col(LABEL).alias("comparable_price"))
    model = fit_features(sold)
    vectors = lambda rows: model.transform(rows).select(F.col(KEY).alias("id"), vector_to_array(FEATURES_VECTOR).alias("vector"))
    near = nearest_rows(vectors(unsold), vectors(sold), n).withColumnRenamed("near_id", "comparable_id")
    prices = sold.select(F.col(KEY).alias("comparable_id"), F.col(LABEL).alias("comparable_price"))
    return near.join(prices, "comparable_id").select("id", "rank", "comparable_id", "distance", "comparable_price")


def set_aside_counts(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """How many listings the model sets aside, per ``split`` and ``reason``."""
    rows = model_rows(prepared_listings(listings, as_of_year))
    return rows.set_aside.groupBy("split", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


# Feature tables the model builds, exposed one stage at a time.

def numeric_vectors(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``id, features_for_scaling``: the six scaled inputs of rows where all six are present."""
    prepared = prepared_listings(listings, as_of_year)
    cond = F.lit(True)
    for c in SCALED_FEATURES:
        cond = cond & F.col(c).isNotNull()
    present = prepared.where(cond)
    return numeric_assembler().transform(present).select(KEY, "split", NUMERIC_VECTOR)


def standardized(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``id, split, scaled_features``: mean and sample deviation from complete train rows."""
    prepared = prepared_listings(listings, as_of_year)
    rows = model_rows(prepared)
    scaler_model = fit(Pipeline(stages=[numeric_assembler(), scaler()]), rows.train)
    present = numeric_vectors(listings, as_of_year)
    return scaler_model.stages[1].transform(present).select(KEY, "split", vector_to_array(SCALED_VECTOR).alias(SCALED_VECTOR))


def category_index(spark: SparkSession, listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``neighborhood, n_rows, index`` of the indexer fitted on complete train rows."""
    rows = model_rows(prepared_listings(listings, as_of_year))
    model = indexer().fit(rows.train)
    labels = spark.createDataFrame(
        [(label, float(i)) for i, label in enumerate(model.labelsArray[0])], f"{CATEGORY} string, index double"
    )
    counts = rows.train.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("n_rows"))
    return labels.join(counts, CATEGORY).select(CATEGORY, "n_rows", "index")


def category_one_hot(spark: SparkSession, listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``neighborhood, one_hot``: k labels give k - 1 slots, the last label all zeros."""
    idx = category_index(spark, listings, as_of_year).withColumnRenamed("index", CATEGORY_INDEX)
    enc = one_hot_encoder().fit(idx)
    return enc.transform(idx).select(CATEGORY, vector_to_array(CATEGORY_ONE_HOT).alias("one_hot"))


def assembled_features(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``id, split, features, sale_price`` of every scored row; length k + 15."""
    rows = model_rows(prepared_listings(listings, as_of_year))
    model = fit_features(rows.train)
    return model.transform(rows.scored).select(
        KEY, "split", vector_to_array(FEATURES_VECTOR).alias(FEATURES_VECTOR), LABEL
    )


def neighbourhood_mean_baseline(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``id, split, sale_price, prediction``: the mean train price of the row's neighbourhood."""
    rows = model_rows(prepared_listings(listings, as_of_year))
    means = rows.train.groupBy(CATEGORY).agg(F.avg(F.col(LABEL).cast("double")).alias("prediction"))
    return rows.scored.join(means, CATEGORY).select(KEY, "split", LABEL, "prediction")


# What a fit learned, as small tables (bounded by the feature and category counts).

def feature_slots(model: PipelineModel) -> list[str]:
    """Names of the model vector's slots, in order; one-hot slots read ``neighborhood=<label>``."""
    labels = model.stages[2].labelsArray[0]
    return [*SCALED_FEATURES, *[f"{CATEGORY}={label}" for label in labels[:-1]], *GRADE_FEATURES, *FLAG_COLUMNS]


def forest_importances(spark: SparkSession, listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``slot, feature, importance``: the fitted forest's feature importances (they sum to 1)."""
    model = fit_price_model(model_rows(prepared_listings(listings, as_of_year)).train)
    importances = model.stages[-1].featureImportances.toArray()
    rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(feature_slots(model), importances))]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def fitted_stages(spark: SparkSession, listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``stage, feature, statistic, value``: what each fitted stage learned from the train rows.

    The scaler's mean and sample deviation per scaled feature, the indexer's number per
    neighbourhood label, and the forest's tree and node counts.
    """
    model = fit_price_model(model_rows(prepared_listings(listings, as_of_year)).train)
    scaler_model, indexer_model, forest_model = model.stages[1], model.stages[2], model.stages[-1]
    rows = [("scaler", f, "mean", float(m)) for f, m in zip(SCALED_FEATURES, scaler_model.mean.toArray())]
    rows += [("scaler", f, "std", float(s)) for f, s in zip(SCALED_FEATURES, scaler_model.std.toArray())]
    rows += [("indexer", label, "index", float(i)) for i, label in enumerate(indexer_model.labelsArray[0])]
    rows += [
        ("forest", "trees", "count", float(forest_model.getNumTrees)),
        ("forest", "nodes", "total", float(forest_model.totalNumNodes)),
    ]
    return spark.createDataFrame(rows, "stage string, feature string, statistic string, value double")
