"""Regression metrics per group, in one aggregation pass.

The definitions follow MLlib's ``RegressionEvaluator``: ``var`` is the explained variance
in squared label units, ``mean((p - mean(y))^2)``, not a ratio. All five come from
built-in, mergeable aggregates (``avg``, ``var_pop``), so Spark computes them with a
partial aggregation per partition and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ("rmse", "mse", "r2", "mae", "var")


def regression_metrics(scored: DataFrame, label: str = "sale_price", prediction: str = "prediction", by: str = "split") -> DataFrame:
    """One row per ``by`` value: ``n_rows`` and the five metrics. A group with no rows has no row."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(p).alias("_var_p"),
        F.avg(y).alias("_mean_y"),
        F.avg(p).alias("_mean_p"),
    )
    return agg.select(
        by,
        "n_rows",
        F.sqrt("mse").alias("rmse"),
        "mse",
        F.when(F.col("_var_y") != 0, F.lit(1.0) - F.col("mse") / F.col("_var_y")).alias("r2"),
        "mae",
        (F.col("_var_p") + (F.col("_mean_p") - F.col("_mean_y")) ** 2).alias("var"),
    )


def one_metric(scored: DataFrame, metric: str, label: str = "sale_price", prediction: str = "prediction", by: str = "split") -> DataFrame:
    """``(by, n_rows, value)`` for one metric name."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    return regression_metrics(scored, label, prediction, by).select(by, "n_rows", F.col(metric).alias("value"))
