"""The movies whose factors have the largest inner product with a viewer's, without scoring all of them.

An inner product is at most the product of both lengths. Movies are sorted by the length of their factors and
searched in blocks; once a viewer's ``n``-th best score exceeds what the longest movie of the next block could reach,
the rest is skipped. The result is exactly that of scoring every pair.

The movie factors are sent to the executors in shares of bounded size. Each share is searched in a pass of its
own over the viewers, whose best movies are then merged, so the catalogue may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Movies compared at once, viewers handled at once, and movies sent to the executors at once.
BLOCK, VIEWERS, SHARE = 64, 512, 1_000_000


@dataclass
class MovieIndex:
    """Movie ids and factors, longest factors first."""

    ids: np.ndarray
    factors: np.ndarray

    def __post_init__(self):
        order = np.lexsort((self.ids, -np.linalg.norm(self.factors, axis=1)))
        self.ids, self.factors = self.ids[order], self.factors[order]
        self.lengths = np.linalg.norm(self.factors, axis=1)
        self.by_id = np.argsort(self.ids)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where the movies ``ids`` stand; ``len(self.ids)`` for unknown ones."""
        if not len(self.ids):
            return np.zeros(len(ids), np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)
        place = self.by_id[at]
        return np.where(self.ids[place] == ids, place, len(self.ids))

    def best(self, viewers: np.ndarray, seen: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the ``n`` best movies not in ``seen`` for each row of ``viewers``, and how many pairs were scored.

        Missing movies have score ``-inf``. Of equal scores the smaller id comes first.
        """
        ids, scores = np.zeros((len(viewers), n), np.int64), np.full((len(viewers), n), -np.inf)
        who = np.repeat(np.arange(len(viewers)), [len(s) for s in seen])
        place = self.places(np.concatenate([*seen, np.empty(0, np.int64)]).astype(np.int64))
        order = np.argsort(place, kind="stable")
        who, place = who[order], place[order]
        reach, scored = np.linalg.norm(viewers, axis=1) * (1 + 1e-9), 0
        for first in range(0, len(self.ids), BLOCK):
            open_ = np.flatnonzero(reach * self.lengths[first] >= scores[:, -1])
            if not len(open_):
                break
            last = min(first + BLOCK, len(self.ids))
            new = viewers[open_] @ self.factors[first:last].T
            scored += new.size
            row = np.full(len(viewers), -1)
            row[open_] = np.arange(len(open_))
            a, b = np.searchsorted(place, [first, last])
            hidden = row[who[a:b]] >= 0
            new[row[who[a:b]][hidden], place[a:b][hidden] - first] = -np.inf
            better = (new >= scores[open_, -1:]).any(1)  # the others keep their movies
            open_, new = open_[better], new[better]
            all_scores = np.concatenate([scores[open_], new], 1)
            all_ids = np.concatenate([ids[open_], np.broadcast_to(self.ids[first:last], new.shape)], 1)
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :n]
            scores[open_], ids[open_] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
        return ids, scores, scored


def movie_indexes(factors: DataFrame, share: int = SHARE) -> Iterator[MovieIndex]:
    """``movie_id, features`` in shares of about ``share`` movies; the driver holds one at a time."""
    shares = factors.count() // share + 1
    for i in range(shares):
        rows = factors.where(F.pmod(F.xxhash64("movie_id"), F.lit(shares)) == i).select("movie_id", "features").collect()
        yield MovieIndex(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float).reshape(len(rows), len(rows[0][1]) if rows else 0))


def top_unseen(viewers: DataFrame, factors: DataFrame, n: int, share: int = SHARE) -> DataFrame:
    """``user_id, movie_id, score, rank``: the ``n`` best movies of ``factors`` for each viewer, without the seen ones.

    ``viewers`` has ``user_id, features, seen`` (an array of movie ids, or null), ``factors`` has ``movie_id, features``.
    """
    found = None
    for index in movie_indexes(factors, share):
        shared = viewers.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows if len(shared.value.ids) else 0, VIEWERS):
                    own = batch.slice(at, VIEWERS)
                    features = own.column(1).flatten().to_numpy().astype(float).reshape(own.num_rows, -1)
                    ends = np.cumsum(pc.fill_null(pc.list_value_length(own.column(2)), 0).to_numpy())
                    seen = np.split(own.column(2).flatten().to_numpy(), ends[:-1])
                    ids, scores, _ = shared.value.best(features, seen, n)
                    row, place = np.nonzero(np.isfinite(scores))
                    columns = [own.column(0).take(pa.array(row)), pa.array(ids[row, place]), pa.array(scores[row, place])]
                    yield pa.record_batch(columns, ["user_id", "movie_id", "score"])

        part = viewers.select("user_id", "features", "seen").mapInArrow(run, "user_id long, movie_id long, score double")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
