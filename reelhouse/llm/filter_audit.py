"""What each filter of a corpus really removes, whatever the order in which the filters run.

Filters overlap: the first one to run gets the credit for what others would have removed too. The audit
treats the filters as players of a game whose worth is the number of documents that a coalition removes.
All of its 2**k coalitions follow from one small table per part of the corpus, the number of documents
by the set of filters they fail:

* The potential of a coalition (Hart and Mas-Colell) is its worth plus the potentials of the coalitions
  with one filter less, divided by its size. A filter's Shapley value is the potential of all filters
  minus the potential of all but that one: its mean removal over all orders, without trying any order.
* A step of one order is the difference between two coalitions: the filters that ran, with and without it.

The texts are read once, and nothing but counts is shuffled after that.

Defined results: a null text counts as empty, a null part as the empty string; labels of unknown
documents are ignored, and of repeated labels a 1 wins; rows that repeat an id count each; rows without an id
are neither copies nor copied; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import read_table

#: The filters: too few words, too few different words, too many capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 50
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed(text: str) -> int:
    """The filters that a text fails by itself, as bits: 1 for the first filter, 2 for the second ..."""
    raw = text.encode()
    words = raw.split()
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * len(text),
        len(raw.translate(None, SYMBOLS)) < len(raw),
    )
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, n_good, n_toxic``: documents by the set of filters that they fail.

    ``docs`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality, toxic``. Copies are told by a
    SHA-256 of the text. Equal rows are added up first and copies are found by (text, id), so a text with very
    many copies is spread over all tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([failed(t) for t in batch.column(3).to_pylist()], pa.int32())
            yield pa.record_batch([*batch.columns[:3], own], ["doc_id", "part", "text_key", "failed"])

    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text"),
    )
    rows = rows.mapInArrow(run, "doc_id long, part string, text_key binary, failed int").groupBy("doc_id", "part", "text_key", "failed").agg(F.count("*").alias("n")).checkpoint()
    first = rows.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True)).checkpoint()
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    ).checkpoint()
    found = rows.join(first, ["text_key", "doc_id"], "left").join(known, "doc_id", "left")
    copy = F.when(F.col("is_first") | F.col("doc_id").isNull(), 0).otherwise(COPY)
    return found.groupBy("part", (F.col("failed") + copy).alias("failed")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic")
    )


def removed_by(counts: np.ndarray) -> np.ndarray:
    """How many documents each coalition removes; ``counts`` and the result are indexed by sets of filters as bits."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) != 0) @ counts


def potentials(worth: np.ndarray) -> np.ndarray:
    """The potential of every coalition, times k! for k filters, so that all are whole numbers."""
    k = len(worth).bit_length() - 1
    found = np.zeros(len(worth), np.int64)
    for own in range(1, len(worth)):  # a set comes after all of its subsets
        less = [own ^ (1 << i) for i in range(k) if own >> i & 1]
        found[own] = (factorial(k) * worth[own] + found[less].sum()) // len(less)
    return found


def audit(counts: np.ndarray, names: str = FILTERS) -> Iterator[tuple]:
    """``filter_order, step`` and :data:`STEP_COUNTS` for every step of every order.

    ``counts`` holds all, good and toxic documents (rows) by the set of filters they fail (columns). ``shapley``
    is the filter's removals summed over all orders.
    """
    gone, good, toxic = map(removed_by, counts)
    potential, n, every = potentials(gone), int(counts[0].sum()), len(gone) - 1
    for order in permutations(range(len(names))):
        ran = 0
        for step, i in enumerate(order, 1):
            own, before = 1 << i, ran
            ran |= own
            removed = gone[ran] - gone[before]
            yield (
                "".join(names[j] for j in order), step, n - gone[ran], removed, gone[own] - removed, counts[0][own],
                good[ran] - good[before], toxic[ran] - toxic[before], potential[every] - potential[every ^ own],
            )


def audit_filters(failures: DataFrame, names: str = FILTERS) -> DataFrame:
    """:func:`audit` for every part of ``failures`` (``part, failed, n, n_good, n_toxic``)."""
    kinds = [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in STEP_COUNTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((3, 1 << len(names)), np.int64)
                for own in row["counts"]:
                    counts[:, own["failed"]] = own["n"], own["n_good"], own["n_toxic"]
                columns = [[row["part"]] * factorial(len(names)) * len(names), *zip(*audit(counts, names))]
                yield pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])

    parts = failures.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "n_good", "n_toxic")).alias("counts"))
    return parts.mapInArrow(run, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in STEP_COUNTS)}")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the five filters over the corpus, per source, in all 120 orders."""
    return audit_filters(document_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
