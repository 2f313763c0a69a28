"""Grade documents by ordinal regression on graded ratings.

A cumulative-link model: every text gets one score from hashed word weights, and ordered thresholds on
that score part the grades, so P(grade >= k) = sigmoid(score - threshold k). The model gives an
expected grade and the probability of the top grade, by which documents are selected.

A feature is whether a text holds a word, a word's trailing marks (as in ``so***``), a word in capitals,
repeated lines or neighbouring words, and its length in powers of two; how often a word occurs does not count. Rated
documents of any length take part in the fit with their whole text. The driver gets their features, not their texts, of
about ``max_rows`` documents drawn by a hash of the id; of fewer if they had more than ``max_features`` features
in all. Every document is then graded over its whole text.

Defined results: a null or wordless text has only the thresholds to go by and is not kept; ratings
without a document or a grade are left out; without any rating every grade is 0 and nothing is kept;
repeated rows get equal results; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_row_key
from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import read_table

BITS = 17
#: Rated documents that the fit uses, about, and how many features they have at most in all, about.
MAX_ROWS, MAX_FEATURES = 6000, 10_000_000
#: A feature gets a weight if the texts that have it reach some grade more or less often than all texts do,
#: by at least so many standard errors; so the many words that say nothing add no noise to long texts.
MIN_ERRORS = 4.0
MARKS = b".,;:!?\"'()#*$%&|<>-"


def features(text: str | None) -> np.ndarray:
    """The distinct hashed features of a text."""
    raw = (text or "").encode()
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    found = {b"length %d" % len(words).bit_length()}
    if 4 * len(set(lines)) < 3 * len(lines):
        found.add(b"lines repeat")
    if 5 * sum(map(bytes.__eq__, words, words[1:])) > len(words):
        found.add(b"words repeat")
    for word in set(words):
        core = word.rstrip(MARKS)
        found.add(core.lower())
        if len(word) > len(core):
            found.add(b"mark " + word[len(core) :])
        if len(core) > 1 and core.isupper():
            found.add(b"capitals")
    return np.fromiter({xxhash.xxh3_64_intdigest(f) & ((1 << BITS) - 1) for f in found if f}, np.int64)


@dataclass
class GradeModel:
    """``weights`` per hashed feature; ``thresholds`` between grades, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[features(text)].sum(), -50, 50)))


def fit(own: list[np.ndarray], grades: list[int], rounds: int = 150, rate: float = 0.1, shrink: float = 2e-3) -> GradeModel:
    """Maximum likelihood with an L2 penalty, by Adam on the whole sample; ``own`` holds each text's :func:`features`.

    The thresholds are the first one plus exponentials of free steps, so they stay in order.
    """
    top = max(grades, default=0)
    weights = np.zeros(1 << BITS)
    if top < 1:
        return GradeModel(weights, np.full(1, np.inf))
    feature, row = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
    grade = np.array(grades)
    seen = np.bincount(feature, minlength=1 << BITS)
    reach = grade[:, None] >= np.arange(1, top + 1)
    errors = np.sqrt(np.maximum(seen, 1)[:, None] * np.maximum(reach.var(0), 1e-9))
    away = np.stack([np.bincount(feature, (r - r.mean())[row], 1 << BITS) for r in reach.T], 1) / errors
    telling = (seen >= 5) & (np.abs(away).max(1) >= MIN_ERRORS)
    feature, row = feature[telling[feature]], row[telling[feature]]
    # As if each feature had deviation 1: words that few texts hold, such as insults, then weigh enough.
    scale = 1 / np.sqrt(np.maximum(seen, 1) / len(own))
    above = reach.mean(0).clip(1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log(1 / above - 1) + 1e-2 * np.arange(top))
    steps = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    values = [weights, steps]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    rows = np.arange(len(grade))
    for step in range(1, rounds + 1):
        widths = np.exp(steps[1:])
        thresholds = steps[0] + np.concatenate([[0.0], np.cumsum(widths)])
        score = np.bincount(row, (weights * scale)[feature], len(grade))
        tail = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        edge = np.concatenate([np.ones((len(grade), 1)), tail, np.zeros((len(grade), 1))], 1)
        mass = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-12)
        slope = edge * (1 - edge)
        low, high = slope[rows, grade] / mass, slope[rows, grade + 1] / mass
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, low)
        np.add.at(by_threshold, grade + 1, -high)
        by_threshold = by_threshold[1:-1] / len(grade)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slopes = [
            scale * np.bincount(feature, ((high - low) / len(grade))[row], 1 << BITS) + shrink * weights,
            np.concatenate([later[:1], later[1:] * widths]),
        ]
        for v, g, m, s in zip(values, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return GradeModel((weights * scale).astype(np.float32), steps[0] + np.concatenate([[0.0], np.cumsum(np.exp(steps[1:]))]))


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rows: int = MAX_ROWS, max_features: int = MAX_FEATURES, doc_id: str = "doc_id", text: str = "text") -> GradeModel:
    """Fit on about ``max_rows`` of the documents that ``ratings`` (``doc_id``, ``grade`` from 0 up) rates."""
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    share = min(1.0, max_rows / max(1, rated.count()))
    draw = F.pmod(F.xxhash64(F.lit("grade sample"), "doc_id"), F.lit(1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([np.sort(features(t)) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column(0), found, batch.column(2)], ["doc_id", "features", "grade"])

    checkpoint_root(docs.sparkSession)
    rows = with_row_key(docs, doc_id, text).join(rated.where(draw < share * 1_000_000), "doc_id").select("doc_id", "text", "grade")
    rows = rows.where("text IS NOT NULL").mapInArrow(run, "doc_id long, features array<int>, grade int").checkpoint()
    total = rows.agg(F.sum(F.size("features"))).first()[0] or 0
    rows = rows.where(draw < share * min(1.0, max_features / max(1, total)) * 1_000_000).collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["features"]))
    return fit([np.array(r["features"], np.int64) for r in rows], [r["grade"] for r in rows])


def grade_documents(docs: DataFrame, model: GradeModel, min_top: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, expected_grade, p_top, kept``: kept if the top grade has probability ``min_top`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "expected_grade", "p_top", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tails = [shared.value.tails(t) for t in texts]
            top = [float(t[-1]) for t in tails]
            kept = [p >= min_top and bool(t and t.strip()) for p, t in zip(top, texts)]
            columns = [pa.array([float(t.sum()) for t in tails], pa.float64()), pa.array(top, pa.float64()), pa.array(kept, pa.bool_())]
            yield pa.record_batch([batch.column(0), *columns], names)

    return with_row_key(docs, doc_id, text).mapInArrow(run, "doc_id long, expected_grade double, p_top double, kept boolean")


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from quality and toxicity labels: 0 for toxic text, 1 for poor text, 2 for good clean text."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and selection of every document of the corpus, learned from its labels."""
    docs = read_table(spark, root, "documents")
    return grade_documents(docs, fit_grades(docs, label_grades(read_table(spark, root, "labels"))))
