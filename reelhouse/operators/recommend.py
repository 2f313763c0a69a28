"""Top-n lists per viewer: personal picks first, then a shared list fills the rest.

A viewer's list is the first ``n`` movies of "personal picks, then the shared list",
skipping movies the viewer has seen. The shared list (popular or trending movies) is
bounded by the catalogue, so it is broadcast once its row count is checked. Per viewer,
only the first ``n - p + k`` positions of it can matter, where ``p`` is the number of
personal picks and ``k`` the viewer's seen or picked movies that are on the list. The free
ones among these positions are found within the viewer's row, so only rows of the result are
made: the work grows with the output and the history, never with viewers times catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest shared list that is broadcast; a longer one is joined with a shuffle.
BROADCAST_LIST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its counted ``rows`` are within the limit."""
    return F.broadcast(df) if rows <= BROADCAST_LIST_ROWS else df


def shared_list(*parts: tuple[DataFrame, str, str | None], catalogue: DataFrame | None = None) -> DataFrame:
    """``pos, movie_id, score, source``: ranked lists concatenated, each movie at its first place.

    Each part is ``(df, source, score_column)`` where ``df`` has ``rank`` and ``movie_id``
    (``score_column`` may be None). Only movies of ``catalogue`` are kept when it is given.
    The inputs are catalogue-sized lists, so the window over them is small.
    """
    frames = []
    for i, (df, source, score) in enumerate(parts):
        frames.append(
            df.select(
                F.lit(i).alias("_part"),
                F.col("rank").cast("bigint").alias("_rank"),
                "movie_id",
                (F.col(score).cast("double") if score else F.lit(None).cast("double")).alias("score"),
                F.lit(source).alias("source"),
            )
        )
    lst = frames[0]
    for f in frames[1:]:
        lst = lst.unionByName(f)
    if catalogue is not None:
        lst = lst.join(catalogue.select("movie_id").distinct(), "movie_id", "left_semi")
    first = Window.partitionBy("movie_id").orderBy("_part", "_rank")
    lst = lst.withColumn("_first", F.row_number().over(first)).where(F.col("_first") == 1)
    pos = F.row_number().over(Window.orderBy("_part", "_rank"))
    return lst.select(pos.cast("bigint").alias("pos"), "movie_id", "score", "source")


def fill_top_n(
    viewers: DataFrame,
    seen: DataFrame,
    shared: DataFrame,
    n: int,
    personal: DataFrame | None = None,
    personal_source: str = "personal",
) -> DataFrame:
    """``user_id, rank, movie_id, score, source`` for every viewer of ``viewers``.

    ``personal`` (``user_id, movie_id, score, rank``, already unseen and at most ``n`` per
    viewer) comes first; the rest is filled from ``shared`` in ``pos`` order, skipping
    seen and already picked movies. Fewer qualifying movies give fewer rows.
    """
    m = shared.count()
    lst = broadcast_if_small(shared, m)
    users = viewers.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    excluded = seen.select("user_id", "movie_id")
    if personal is not None:
        excluded = excluded.unionByName(personal.select("user_id", "movie_id"))
        picked = personal.groupBy("user_id").agg(F.count(F.lit(1)).alias("_p"))
    # The positions of a viewer's excluded movies on the shared list.
    on_list = excluded.join(lst.select("movie_id", "pos"), "movie_id").groupBy("user_id").agg(
        F.collect_set("pos").alias("_taken")
    )
    u = users.join(on_list, "user_id", "left").withColumn("_taken", F.coalesce("_taken", F.array().cast("array<bigint>")))
    if personal is not None:
        u = u.join(picked, "user_id", "left")
    else:
        u = u.withColumn("_p", F.lit(0))
    u = u.fillna(0, ["_p"]).withColumn("_need", (F.lit(n) - F.col("_p")).cast("int"))
    span = F.least(F.col("_need") + F.size("_taken"), F.lit(m)).cast("bigint")
    free = F.array_except(F.sequence(F.lit(1).cast("bigint"), span), "_taken")
    first = F.when((F.col("_need") > 0) & (span > 0), F.slice(free, F.lit(1), F.col("_need")))
    fill = u.select("user_id", "_p", F.posexplode(first).alias("_r", "pos")).join(lst, "pos").select(
        "user_id", (F.col("_r") + 1 + F.col("_p")).cast("int").alias("rank"), "movie_id", "score", "source"
    )
    if personal is None:
        return fill
    mine = personal.join(users, "user_id", "left_semi").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", F.col("score").cast("double"),
        F.lit(personal_source).alias("source"),
    )
    return mine.unionByName(fill)
