"""Column rules, splits, metrics and sessions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from reelhouse.functions.flags import age_years, any_prefix_flag, changed_flag, ordinal_grade, prefix_flag
from reelhouse.functions.parsing import lenient_int, unreadable_int
from reelhouse.operators.metrics import METRICS, one_metric, regression_metrics
from reelhouse.operators.sessions import sessionize, time_on_site
from reelhouse.operators.split import keyed_split, random_split

LENIENT_CASES = [
    ("12", 12), (" 12 ", 12), ("\t7\n", 7), ("+5", 5), ("-3", -3), ("12.7", 12), ("-3.9", -3), ("8.", 8),
    (".5", 0), ("-.5", 0), ("2147483647", 2147483647), ("2147483648", None), ("-2147483649", None),
    ("NA", None), ("", None), ("   ", None), ("1e3", None), ("$208,500", None), ("12a", None), (None, None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(s,) for s, _ in LENIENT_CASES], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [v for _, v in LENIENT_CASES]
    bad = [r[0] for r in df.select(unreadable_int("s")).collect()]
    assert bad == [s is not None and v is None for s, v in LENIENT_CASES]


def test_prefix_rules_treat_null_differently(spark):
    rows = [("AllPub", "Y", "1Fam", "Ex"), ("AllPubX", "y", "TwnhsE", "Gd"), ("NoSewr", "N", "Twnhs", "ta"),
            (" AllPub", "Yes", "TwnhsI", "Fair"), (None, None, None, None), ("allpub", "", "Duplex", "Fa")]
    df = spark.createDataFrame(rows, "u string, a string, b string, g string")
    got = df.select(
        prefix_flag("u", "AllPub"), prefix_flag("a", "Y"), any_prefix_flag("b"), ordinal_grade("g")
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, True, True, 5),
        (True, False, True, 4),
        (False, False, False, 1),
        (False, True, True, 2),
        (None, None, False, 1),
        (False, False, False, 2),
    ]


def test_changed_flag_and_age(spark):
    df = spark.createDataFrame([(2000, 2000), (2000, 2005), (2005, 2000), (None, 2000), (2030, None)], "b int, r int")
    got = df.select(changed_flag("r", "b"), age_years("b", 2024)).collect()
    assert [tuple(r) for r in got] == [(False, 24), (True, 24), (True, 19), (None, None), (None, -6)]


def test_keyed_split_ignores_partitioning(spark):
    ids = spark.range(5000).select(F.col("id").cast("string").alias("id"))
    a = keyed_split(ids).collect()
    b = keyed_split(ids.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["split"] == "test" for r in a) / len(a)
    assert 0.17 < share < 0.23


def test_random_split_is_disjoint_and_covers(spark):
    df = spark.range(2000).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    out = random_split(df)
    assert out.count() == df.count()
    assert out.drop("split").exceptAll(df).count() == 0
    assert df.exceptAll(out.drop("split")).count() == 0
    assert set(r[0] for r in out.select("split").distinct().collect()) == {"train", "test"}


def test_metrics_agree_with_mllib(spark):
    rows = [("a", 10.0, 12.0), ("a", 20.0, 18.0), ("a", 30.0, 33.0), ("a", 5.0, 5.0),
            ("b", 100.0, 90.0), ("b", 110.0, 130.0), ("b", 95.0, 100.0)]
    df = spark.createDataFrame(rows, "split string, sale_price double, prediction double")
    mine = {r["split"]: r for r in regression_metrics(df).collect()}
    for split in ("a", "b"):
        part = df.where(F.col("split") == split)
        for m in METRICS:
            ref = RegressionEvaluator(labelCol="sale_price", predictionCol="prediction", metricName=m).evaluate(part)
            assert math.isclose(mine[split][m], ref, rel_tol=1e-9, abs_tol=1e-9), (split, m)
    assert one_metric(df, "mae").columns == ["split", "n_rows", "value"]
    with pytest.raises(ValueError):
        one_metric(df, "accuracy")


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([("t", 3.0, 2.0), ("t", 3.0, 4.0)], "split string, sale_price double, prediction double")
    r = regression_metrics(df).collect()[0]
    assert r["r2"] is None and r["mse"] == 1.0


def test_session_gap_is_strict(spark):
    t0 = dt.datetime(2025, 11, 1, 10, 0, 0)
    rows = [
        (1, t0), (1, t0 + dt.timedelta(minutes=30)),                      # exactly the gap: same session
        (1, t0 + dt.timedelta(minutes=60, microseconds=1)),              # just over: new session
        (2, t0), (2, t0),                                                 # two events at one instant
        (None, t0),                                                       # anonymous: no session
    ]
    ev = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz")
    s = sorted((r["user_id"], r["n_events"], r["duration_sec"]) for r in sessionize(ev).collect())
    assert s == [(1, 1, 0.0), (1, 2, 1800.0), (2, 2, 0.0)]
    tos = time_on_site(sessionize(ev)).collect()[0]
    assert tos["n_users"] == 2 and tos["n_sessions"] == 3 and tos["avg_seconds_per_user"] == 900.0


def _brute_sessions(rows, gap_us):
    by_user = {}
    for u, t in rows:
        if u is not None:
            by_user.setdefault(u, []).append(t)
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev) // dt.timedelta(microseconds=1) > gap_us:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("slot_seconds", [60, 300, 86400])
def test_sessions_match_brute_force_across_slots(spark, slot_seconds):
    import random

    rng = random.Random(7)
    base = dt.datetime(2025, 11, 1, 22, 0, 0)
    rows = []
    # A chain of events 20 minutes apart over two midnights forms one session.
    rows += [(1, base + dt.timedelta(minutes=20 * i)) for i in range(12)]
    # Random viewers with gaps around the limit, many days, some exactly at it.
    for u in range(2, 40):
        t = base
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([dt.timedelta(minutes=30), dt.timedelta(minutes=31), dt.timedelta(minutes=5),
                             dt.timedelta(hours=rng.randint(1, 30)), dt.timedelta(0)])
            rows.append((u, t))
    ev = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz").repartition(5)
    got = sorted(
        (r["user_id"], r["session_start"], r["session_end"], r["n_events"])
        for r in sessionize(ev, slot_seconds=slot_seconds).collect()
    )
    assert got == _brute_sessions(rows, 30 * 60 * 1_000_000)
    assert [g for g in got if g[0] == 1] == [(1, base, base + dt.timedelta(minutes=220), 12)]


def test_hot_viewer_sessions_spread_over_tasks(spark):
    """A viewer holding half of all events gives exact sessions and is not one task's work."""
    import random

    from reelhouse.operators.sessions import session_starts

    rng = random.Random(11)
    base = dt.datetime(2025, 11, 3, 0, 0, 0)
    rows = []
    # The hot viewer: an event every 40 seconds for two days, with a few pauses over the gap.
    t = base
    for i in range(4000):
        t += dt.timedelta(seconds=40) if i % 500 else dt.timedelta(minutes=45)
        rows.append((1, t))
    # Ordinary viewers, plus anonymous events, which belong to no session.
    for u in range(2, 200):
        t = base + dt.timedelta(minutes=rng.randint(0, 2000))
        for _ in range(rng.randint(1, 20)):
            t += dt.timedelta(minutes=rng.choice([1, 10, 29, 30, 31, 90]))
            rows.append((u, t))
    rows += [(None, base + dt.timedelta(minutes=m)) for m in range(0, 600, 7)]
    assert sum(1 for u, _ in rows if u == 1) > len(rows) / 3
    ev = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz").repartition(6)

    got = sorted(
        (r["user_id"], r["session_start"], r["session_end"], r["n_events"]) for r in sessionize(ev).collect()
    )
    assert got == _brute_sessions(rows, 30 * 60 * 1_000_000)
    assert sum(1 for g in got if g[0] == 1) == 8

    # The per-event window runs per (viewer, slot), so the hot viewer's events sit in many
    # shuffle partitions instead of one.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        parts = (
            session_starts(ev).where(F.col("user_id") == 1)
            .groupBy(F.spark_partition_id().alias("p")).count().collect()
        )
    finally:
        spark.conf.set(key, before)
    assert len(parts) >= 6
    assert max(r["count"] for r in parts) < 4000 / 2
