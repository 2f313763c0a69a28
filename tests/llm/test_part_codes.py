"""Vector codes against plain assignment and averaging of all vectors; the vectors are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from reelhouse.llm import part_codes
from reelhouse.llm.part_codes import Codebook, build_tree, codebooks_digest, compress_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple]) -> tuple[dict, str]:
    """``code, error, label_error`` by id and the digest, comparing every part with every entry in each round."""
    kept = sorted(((i, v, n) for i, v, n in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)), key=lambda r: r[0])
    values = np.floor(np.array([v for _, v, _ in kept], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(values, 4, 1):
        book = part[:256].copy()
        for turn in range(5):
            away = ((part[:, None] - book) ** 2).sum(2)
            own = away.argmin(1)
            if turn < 4:
                for entry in set(own.tolist()):
                    book[entry] = part[own == entry].sum(0) // (own == entry).sum()
        codes.append(own)
        errors = errors + away.min(1)
        books += book.ravel().tolist()
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors.tolist()):
        by_label[label] += error
    found = {i: ("".join(f"{c[at]:02x}" for c in codes), int(errors[at]), by_label[label]) for at, (i, _, label) in enumerate(kept)}
    return found, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_codes_equal_plain_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(part_codes, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([centres[rng.integers(12, size=900)] + 0.1 * rng.normal(size=(900, 16)), np.repeat(centres[:1], 500, 0)]).astype(np.float32)
    rows = [(i * 3, v.tolist(), None if i % 7 == 0 else i % 5) for i, v in enumerate(vectors)]
    rows += [(1, None, 1), (2, [None] * 16, 1), (4, [float("nan")] * 16, 2), (5, [float("inf")] * 16, 2)]
    order = rng.permutation(len(rows))
    spark.createDataFrame([rows[i] for i in order], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, digest = plain_codes(rows)
    got = vector_codes(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in got} == want and len(got) == len(want)
    assert {r["codebooks_sha256"] for r in got} == {digest}


def test_balls_hold_their_parts_and_spare_comparisons():
    rng = np.random.default_rng(8)
    points = (rng.integers(0, 20, size=(3000, 1)) * 1000 + rng.integers(0, 9, size=(3000, 6))).astype(np.int64)
    tree = build_tree(points)
    assert sorted(tree.rows.tolist()) == list(range(3000)) and (tree.points == points[tree.rows]).all()
    for ball in tree.balls:
        own = tree.points[ball.first : ball.last]
        assert (own.sum(0) == ball.total).all() and np.sqrt(((own - ball.centre) ** 2).sum(1)).max() <= ball.radius + 1e-6
    book = Codebook(np.arange(20)[:, None] * 1000 + np.full((20, 6), 4))
    codes, counts, sums = book.assign(tree)
    assert (codes == ((tree.points[:, None] - book.entries) ** 2).sum(2).argmin(1)).all() and counts.sum() == 3000 and (sums.sum(0) == points.sum(0)).all()


def test_odd_vectors(spark):
    rows = [(3, [1e30, 0.0, 0.5, 1.0, 2.0], 1), (3, [1e30, 0.0, 0.5, 1.0, 2.0], 1), (7, [0.0] * 5, None), (9, [1.0], 2), (10, [], 2), (None, [0.0] * 5, None)]
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    got = sorted((str(r["vec_id"]), len(r["codes"]), r["error"]) for r in found.collect())
    assert got == [("3", 4, 0), ("3", 4, 0), ("7", 4, 0), ("None", 4, 0)] and [b.shape for b in books] == [(4, 2)] * 4
    none, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and codebooks_digest(books) == hashlib.sha256(b"").hexdigest()
