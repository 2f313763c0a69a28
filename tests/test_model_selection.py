"""Cross-validation of the price models against least squares solved directly, and its blindness to test rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from reelhouse.ml import price_model as pm
from reelhouse.ml.model_selection import select_price_model
from reelhouse.operators.listings import CATEGORY, FLAG_COLUMNS, GRADE_FEATURES, LABEL, SCALED_FEATURES
from reelhouse.operators.split import keyed_split_label
from reelhouse.sources.tables import read_table


def least_squares(learn: list, score: list) -> list[float]:
    """Errors of ``score`` under a linear model of ``learn``, rows with an unknown neighbourhood left out."""
    labels = sorted({r[CATEGORY] for r in learn})
    inputs = lambda r: [*(float(r[c]) for c in (*SCALED_FEATURES, *GRADE_FEATURES, *FLAG_COLUMNS)), *(float(r[CATEGORY] == x) for x in labels)]
    matrix = np.array([inputs(r) for r in learn])
    mean, spread = matrix.mean(0), np.where(matrix.std(0) > 0, matrix.std(0), 1)
    target = np.array([float(r[LABEL]) for r in learn])
    weights = np.linalg.lstsq((matrix - mean) / spread, target - target.mean(), rcond=None)[0]
    known = [r for r in score if r[CATEGORY] in labels]
    return [float(r[LABEL] - target.mean() - (np.array(inputs(r)) - mean) / spread @ weights) for r in known]


def test_selection_equals_direct_solution_and_ignores_test_rows(spark, data_dir):
    listings = read_table(spark, f"{data_dir}/sf0.01", "house_listings")
    rows = pm.prepared_listings(listings).where("complete").collect()
    train, test = ([r for r in rows if r["split"] == s] for s in ("train", "test"))
    fold = lambda r: int(hashlib.md5(f"42:{r['id']}".encode()).hexdigest()[:8], 16) % 3
    errors = [e for f in range(3) for e in least_squares([r for r in train if fold(r) != f], [r for r in train if fold(r) == f])]
    rms = lambda x: math.sqrt(sum(e * e for e in x) / len(x))

    got = {r["model"]: r for r in select_price_model(spark, listings).collect()}
    assert set(got) == {"linear", "forest_5", "forest_10"} and {r["n_rows"] for r in got.values()} == {len(errors)}
    assert math.isclose(got["linear"]["cv_rmse"], rms(errors), rel_tol=1e-6)
    best = min(got.values(), key=lambda r: (r["cv_rmse"], r["model"]))
    assert [r["model"] for r in got.values() if r["chosen"]] == [best["model"]] == ["linear"]
    assert math.isclose(best["test_rmse"], rms(least_squares(train, test)), rel_tol=1e-6)
    assert all(r["test_rmse"] is None for r in got.values() if not r["chosen"])

    dearer = F.when(keyed_split_label("id") == "test", "999999").otherwise(F.col("sale_price"))
    changed = {r["model"]: r for r in select_price_model(spark, listings.withColumn("sale_price", dearer)).collect()}
    for name, r in got.items():
        assert math.isclose(changed[name]["cv_rmse"], r["cv_rmse"], rel_tol=1e-9) and changed[name]["chosen"] == r["chosen"]
    assert changed["linear"]["test_rmse"] > 2 * best["test_rmse"]
