"""The price model's vectors against values computed row by row, nulls and a constant column included."""

from __future__ import annotations

import math
import statistics

import pytest

from reelhouse.ml import price_model as pm
from reelhouse.operators.listings import CATEGORY, FLAG_COLUMNS, GRADE_FEATURES, MODEL_COLUMNS, SCALED_FEATURES

GRADES = ("exter_qual", "bsmt_cond", "heating_qc", "kitchen_qual")


@pytest.fixture(scope="module")
def listings(spark):
    rows = []
    for i in range(60):
        text = {
            "sale_price": 100_000 + 977 * i, "lot_area": None if i % 17 == 3 else 5000 + 31 * i, "utilities": "AllPub" if i % 5 else "NoSewr",
            "neighborhood": "ABC"[i % 3 if i % 7 else 0], "bldg_type": "1Fam" if i % 4 else "Duplex", "overall_qual": 1 + i % 10, "overall_cond": 1 + i % 9,
            "year_built": 1950 + i, "year_remod_add": 1950 + i + i % 2, "central_air": "N" if i % 6 == 0 else "Y", "fireplaces": i % 3,
            "garage_area": 200 + i * i, "pool_area": 0, "first_flr_sf": 800 + 7 * i, "second_flr_sf": 11 * (i % 8), **dict.fromkeys(GRADES, ("Ex", "Gd", "TA", "Fa")[i % 4]),
        }
        rows.append((str(i), *(None if text[c] is None else str(text[c]) for c in MODEL_COLUMNS)))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("id", *MODEL_COLUMNS))).cache()


def test_vectors_equal_values_computed_by_hand(listings):
    table = {r["id"]: r.asDict() for r in pm.prepared_listings(listings, 2024).collect()}
    numeric = {r["id"]: list(r[pm.NUMERIC_VECTOR]) for r in pm.numeric_vectors(listings, 2024).collect()}
    assert numeric == {i: [float(r[c]) for c in SCALED_FEATURES] for i, r in table.items() if r["lot_area"] is not None}
    assert len(numeric) < len(table)

    train = [r for r in table.values() if r["split"] == "train" and r["complete"]]
    mean = {c: statistics.fmean(r[c] for r in train) for c in SCALED_FEATURES}
    spread = {c: statistics.stdev(r[c] for r in train) for c in SCALED_FEATURES}
    assert spread["pool_area"] == 0
    scale = lambda r: [(r[c] - mean[c]) / spread[c] if spread[c] else 0.0 for c in SCALED_FEATURES]
    close = lambda a, b: len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))
    scaled = {r["id"]: r[pm.SCALED_VECTOR] for r in pm.standardized(listings, 2024).collect()}
    assert scaled.keys() == numeric.keys() and all(close(v, scale(table[i])) for i, v in scaled.items())

    count = {x: sum(r[CATEGORY] == x for r in train) for x in "ABC"}
    order = sorted(count, key=lambda x: (-count[x], x))
    whole = {r["id"]: r[pm.FEATURES_VECTOR] for r in pm.assembled_features(listings, 2024).collect()}
    assert whole.keys() == {i for i, r in table.items() if r["complete"]}
    for i, vector in whole.items():
        r = table[i]
        want = [*scale(r), *(float(r[CATEGORY] == x) for x in order[:-1]), *(float(r[c]) for c in GRADE_FEATURES), *(float(r[c]) for c in FLAG_COLUMNS)]
        assert close(vector, want), i


def test_unknown_metric_is_rejected_before_the_fit(listings):
    with pytest.raises(ValueError, match="metric must be one of"):
        pm.holdout_evaluate(listings, "rsme")
