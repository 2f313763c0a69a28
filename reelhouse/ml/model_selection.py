"""Choose the price model by cross-validation on the train rows; the test rows judge only the winner."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.ml import price_model as pm
from reelhouse.operators.listings import CATEGORY, DEFAULT_AS_OF_YEAR, KEY, LABEL
from reelhouse.operators.split import key_hash
from reelhouse.session import checkpoint_root

FOLDS = 3
SCHEMA = "model string, n_rows bigint, cv_rmse double, chosen boolean, test_rmse double"


def candidates() -> dict:
    """The regressors to choose from: least squares and two forests."""
    line = LinearRegression(featuresCol=pm.FEATURES_VECTOR, labelCol=LABEL, predictionCol=pm.PREDICTION, regParam=0.0)
    return {"linear": line, "forest_5": pm.forest(maxDepth=5), "forest_10": pm.forest(maxDepth=10)}


def squared_errors(learn: DataFrame, score: DataFrame, regressors: dict) -> DataFrame:
    """``model, n, total``: the rows scored and the sum of squared errors of each regressor.

    Scaling and neighbourhood numbers come from ``learn`` too. Rows of ``score`` with a neighbourhood that
    it lacks are left out.
    """
    score = score.join(learn.select(CATEGORY).distinct(), CATEGORY, "left_semi")
    features = pm.fit_features(learn)
    seen, new = features.transform(learn), features.transform(score)
    error = F.col(LABEL) - F.col(pm.PREDICTION)
    parts = []
    for name, regressor in regressors.items():
        scored = pm.fit(Pipeline(stages=[regressor]), seen).transform(new)
        parts.append(scored.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("total")))
    return reduce(DataFrame.unionByName, parts)


def select_price_model(spark: SparkSession, listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``model, n_rows, cv_rmse, chosen, test_rmse`` for each candidate; the last for the chosen one only.

    Forests draw their samples by partition and row order, so the train rows are laid out by their key
    alone: whatever the test rows are, the choice stays the same.
    """
    checkpoint_root(spark)
    complete = pm.prepared_listings(listings, as_of_year).where("complete").withColumn("fold", key_hash(KEY) % FOLDS)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    train = complete.where("split = 'train'").repartition(parts, KEY).sortWithinPartitions(KEY).checkpoint()
    regressors = candidates()
    found = []
    for fold in range(FOLDS):
        learn, score = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
        if not learn.isEmpty():
            found.append(squared_errors(learn, score, regressors))
    totals = {name: (0, None) for name in regressors}
    if found:
        sums = reduce(DataFrame.unionByName, found).groupBy("model").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        totals |= {r["model"]: (r["n"], math.sqrt(r["total"] / r["n"]) if r["n"] else None) for r in sums.collect()}
    judged = [(error, name) for name, (_, error) in totals.items() if error is not None]
    best = min(judged)[1] if judged else None
    test_error = None
    if best:
        n, total = squared_errors(train, complete.where("split = 'test'"), {best: regressors[best]}).select("n", "total").first()
        test_error = math.sqrt(total / n) if n else None
    rows = [(name, n, error, name == best, test_error if name == best else None) for name, (n, error) in totals.items()]
    return spark.createDataFrame(rows, SCHEMA)
