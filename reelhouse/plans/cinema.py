"""Online-cinema jobs over a folder of tables (``watch_events``, ``movies``, ``viewers``,
``bus_messages``). Each job takes ``(spark, root)`` plus keyword parameters.

Jobs that publish a table (lists, recommendations, merged history, stream loads, models)
write under the session's checkpoint folder (``spark.checkpoint.dir``), a shared
location on a cluster, and return the table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.events import to_datetime
from reelhouse.ml import recommender as R
from reelhouse.ml.inner_search import top_unseen
from reelhouse.ml import reranker as RR
from reelhouse.ml import return_forecast as RF
from reelhouse.operators import attribution as A
from reelhouse.operators import delivery as D
from reelhouse.operators import engagement as E
from reelhouse.operators import experiment as X
from reelhouse.operators import ranking as K
from reelhouse.operators import recommend as C
from reelhouse.operators.sessions import DEFAULT_GAP_SECONDS, sessionize as _sessionize, time_on_site as _tos
from reelhouse.session import checkpoint_root
from reelhouse.session import store_path as _store
from reelhouse.sources import bus as B
from reelhouse.sources import interactions as I
from reelhouse.sources.history_store import HistoryStore, date_marks
from reelhouse.sources.tables import read_table, replace_table, table_path
from reelhouse.streaming import loader as S
from reelhouse.streaming.live_sessions import LiveSessions

START = I.DEFAULT_START
AS_OF = I.DEFAULT_AS_OF


def events(spark: SparkSession, root: str, start=START, as_of=AS_OF) -> DataFrame:
    """Unique stored events with ``ts`` in ``[start, as_of)``."""
    checkpoint_root(spark)
    return I.read_interactions(spark, table_path(root, "watch_events"), start, as_of)


def all_events(spark: SparkSession, root: str) -> DataFrame:
    """Unique stored events of any time, broken clocks included."""
    return I.unique_events(read_table(spark, root, "watch_events")).select(*I.EVENT_COLUMNS)


# Engagement metrics.

def sessionize(spark, root, start=START, as_of=AS_OF, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    return _sessionize(events(spark, root, start, as_of), gap_seconds)


def time_on_site(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return _tos(sessionize(spark, root, start, as_of))


def retention(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return E.retention(events(spark, root, start, as_of), as_of)


def average_rating(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return E.average_rating(events(spark, root, start, as_of))


def average_rating_by_genre(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return E.average_rating_by_genre(events(spark, root, start, as_of), read_table(spark, root, "movies"))


def completion_rate(spark, root, start=START, as_of=AS_OF, threshold: float = E.DEFAULT_THRESHOLD) -> DataFrame:
    return E.completion_rate(events(spark, root, start, as_of), threshold)


def completion_by_movie(spark, root, start=START, as_of=AS_OF, threshold: float = E.DEFAULT_THRESHOLD) -> DataFrame:
    return E.completion_by_movie(events(spark, root, start, as_of), threshold)


def daily_engagement(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return E.daily_engagement(events(spark, root, start, as_of))


def watch_ratio_quantiles(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return E.watch_ratio_quantiles(events(spark, root, start, as_of))


def experiment_report(spark, root, start=START, as_of=AS_OF, experiment: str = "exp") -> DataFrame:
    """Per product goal the mean of both groups of an experiment, their difference and its 95% confidence interval."""
    needed = ("ts", "user_id", "movie_id", "rating", "watch_ratio")
    outcomes = X.viewer_outcomes(events(spark, root, start, as_of).select(*needed).checkpoint())
    return X.compare_groups(outcomes, X.in_treatment("user_id", experiment))


# Statistics and lists.

def movie_stats(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return K.movie_stats(events(spark, root, start, as_of))


def viewer_stats(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return K.viewer_stats(events(spark, root, start, as_of))


def user_movie_matrix(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return K.user_movie_matrix(events(spark, root, start, as_of))


def popular_movies(spark, root, start=START, as_of=AS_OF, n: int | None = K.DEFAULT_N) -> DataFrame:
    return K.popular_movies(events(spark, root, start, as_of), n)


def popular_movies_approx(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return K.movie_viewers_approx(events(spark, root, start, as_of))


def trending_window(spark, root, as_of=AS_OF, days: int = K.TRENDING_DAYS) -> DataFrame:
    """Unique events of the ``2 * days`` before ``as_of``: all that trending needs to read."""
    return events(spark, root, to_datetime(as_of) - dt.timedelta(days=2 * days), as_of)


def trending_movies(spark, root, as_of=AS_OF, days: int = K.TRENDING_DAYS, n: int | None = K.DEFAULT_N) -> DataFrame:
    return K.trending_movies(trending_window(spark, root, as_of, days), as_of, days, n)


def new_movies(spark, root, as_of=AS_OF, n: int | None = K.DEFAULT_N) -> DataFrame:
    return K.new_movies(read_table(spark, root, "movies"), as_of, n)


def similar_movies(spark, root, n: int = K.DEFAULT_N, min_common: int = 3) -> DataFrame:
    """For every movie the movies most often watched by the same viewers."""
    return K.similar_movies(K.user_movie_matrix(events(spark, root)), read_table(spark, root, "movies"), n, min_common)


def fallback_lists_table(spark, root, as_of=AS_OF, n: int = K.DEFAULT_N) -> DataFrame:
    return K.fallback_lists(
        popular_movies(spark, root, START, as_of, n),
        trending_movies(spark, root, as_of, K.TRENDING_DAYS, n),
        new_movies(spark, root, as_of, n),
    )


def _publish(df: DataFrame, path: str, as_of) -> DataFrame:
    """Write ``df`` as the ``as_of`` slice of a serving table and read it back.

    The date's folder is replaced as a whole once the new one is complete. So a rerun for the same date replaces
    its rows, also by none at all, other dates stay, and after a crash the old lists are still served.
    """
    return replace_table(df, f"{path}/as_of={to_datetime(as_of).date()}")


def fallback_lists(spark, root, as_of=AS_OF, n: int = K.DEFAULT_N) -> DataFrame:
    """The three lists, written as one serving table for ``as_of``."""
    return _publish(fallback_lists_table(spark, root, as_of, n), _store(spark, root, "fallback-lists"), as_of)


def candidate_features(spark, root, as_of=AS_OF, n: int = K.DEFAULT_N) -> DataFrame:
    """Level one of the two-level model: per viewer, the movies of the popular and trending lists.

    Both lists hold at most ``2n`` movies. The candidate list is numbered and broadcast;
    every viewer expands to one row per position and joins it by position, so the result,
    viewers times at most ``2n`` rows, is the candidate set itself.
    """
    needed = ("ts", "user_id", "movie_id", "event_type", "rating", "watch_ratio")
    ev = events(spark, root, START, as_of).select(*needed).checkpoint()
    pop = K.popular_movies(ev, n).select("movie_id", F.col("n_users").cast("double").alias("popular_score"))
    trend = K.trending_movies(trending_window(spark, root, as_of), as_of, K.TRENDING_DAYS, n).select(
        "movie_id", F.col("score").alias("trending_score")
    )
    ms = K.movie_stats(ev).select("movie_id", F.col("n_events").alias("movie_events"), F.col("avg_rating").alias("movie_avg_rating"))
    cands = pop.join(trend, "movie_id", "full").join(ms, "movie_id", "left").withColumn(
        "_pos", F.row_number().over(Window.orderBy("movie_id"))
    ).checkpoint()
    m = cands.count()
    vs = K.viewer_stats(ev).select(
        "user_id", F.col("n_events").alias("user_events"), F.col("active_days").alias("user_active_days")
    )
    pairs = vs.withColumn("_pos", F.explode(F.sequence(F.lit(1), F.lit(m)))) if m else vs.withColumn("_pos", F.lit(0))
    pairs = pairs.join(F.broadcast(cands), "_pos").drop("_pos")
    seen = K.user_movie_matrix(ev).select("user_id", "movie_id", F.lit(True).alias("seen"))
    out = pairs.join(seen, ["user_id", "movie_id"], "left")
    return out.select(
        "user_id", "movie_id", "popular_score", "trending_score",
        F.coalesce("seen", F.lit(False)).alias("seen"),
        "movie_events", "movie_avg_rating", "user_events", "user_active_days",
    )


def rerank(spark, root, as_of=AS_OF, label_days: int = 7, n: int = K.DEFAULT_N) -> DataFrame:
    """Level two of the two-level model: score level-one candidates by interaction probability.

    Candidates built at ``cutoff = as_of - label_days`` from earlier events are labelled by
    whether the viewer interacted with the movie in ``[cutoff, as_of)``; a boosted-tree
    classifier learns from them and scores the candidates rebuilt at ``as_of``.
    """
    cutoff = to_datetime(as_of) - dt.timedelta(days=label_days)
    training = RR.labelled(candidate_features(spark, root, cutoff, n), events(spark, root, cutoff, as_of))
    model = RR.fit(training.checkpoint())
    return RR.score(model, candidate_features(spark, root, as_of, n).checkpoint())


def recommend_top_n_table(spark, root, as_of=AS_OF, n: int = K.DEFAULT_N) -> DataFrame:
    ev = events(spark, root, START, as_of)
    movies = read_table(spark, root, "movies")
    trend = K.trending_movies(trending_window(spark, root, as_of), as_of, K.TRENDING_DAYS, None)
    pop = K.popular_movies(ev, None)
    shared = C.shared_list((trend, "personal", "score"), (pop, "popular", None), catalogue=movies)
    shared = shared.checkpoint()
    seen = K.user_movie_matrix(ev)
    return C.fill_top_n(read_table(spark, root, "viewers"), seen, shared, n)


def recommend_top_n(spark, root, as_of=AS_OF, n: int = K.DEFAULT_N) -> DataFrame:
    """Trending scores for every viewer, unseen only, filled from the popular list; written for ``as_of``."""
    return _publish(recommend_top_n_table(spark, root, as_of, n), _store(spark, root, "top-n"), as_of)


# Models.

def model_root(spark, root) -> str:
    return _store(spark, root, "models")


def model_retrain(spark, root, start=START, as_of=AS_OF, models: str | None = None) -> DataFrame:
    """Fit and save the recommender version ``as_of`` (a no-op when that version is complete)."""
    matrix = K.user_movie_matrix(events(spark, root, start, as_of))
    return R.retrain(spark, matrix, models or model_root(spark, root), start, as_of)


def model_load(spark, root, start=START, as_of=AS_OF, models: str | None = None) -> DataFrame:
    """``version, user_id, movie_id, strength, score``: the newest complete stored model scoring
    the viewer-movie pairs of ``[start, as_of)``; a version without a manifest is never used.
    With no stored version yet, one is trained for ``as_of`` first.
    """
    models = models or model_root(spark, root)
    version = R.newest_version(spark, models)
    if version is None:
        model_retrain(spark, root, start, as_of, models)
        version = R.newest_version(spark, models)
    model, users, movies = R.load_version(spark, models, version)
    matrix = K.user_movie_matrix(events(spark, root, start, as_of))
    return R.als_scores(model, matrix, users, movies).select(F.lit(version[:10]).alias("version"), "*")


def als_scores(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    matrix = K.user_movie_matrix(events(spark, root, start, as_of)).checkpoint()
    model, users, movies = R.fit_als(matrix)
    return R.als_scores(model, matrix, users, movies)


def fm_scores(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return R.fm_scores(K.user_movie_matrix(events(spark, root, start, as_of)).checkpoint())


def personal_recommendations_table(spark, root, as_of=AS_OF, n: int = K.DEFAULT_N, models: str | None = None) -> DataFrame:
    """Top ``n`` per viewer from the newest complete model, filled from the popular list."""
    models = models or model_root(spark, root)
    matrix = K.user_movie_matrix(events(spark, root, START, as_of)).checkpoint()
    version = R.newest_version(spark, models)
    if version is None:
        R.retrain(spark, matrix, models, START, as_of)
        version = R.newest_version(spark, models)
    return recommend_from_model(spark, root, matrix.select("user_id", "movie_id"), R.load_version(spark, models, version), n)


def recommend_from_model(spark, root, seen: DataFrame, version, n: int) -> DataFrame:
    """The loaded model's best ``n`` catalogue movies per viewer, filled from the popular ones; none of the pairs in ``seen``."""
    movies = read_table(spark, root, "movies")
    personal = R.best_unseen(*version, seen, n, movies)
    pop = C.shared_list((K.popular_movies(seen, None), "popular", None), catalogue=movies).checkpoint()
    return C.fill_top_n(read_table(spark, root, "viewers"), seen, pop, n, personal=personal)


def personal_recommendations(spark, root, as_of=AS_OF, n: int = K.DEFAULT_N, models: str | None = None) -> DataFrame:
    table = personal_recommendations_table(spark, root, as_of, n, models)
    return _publish(table, _store(spark, root, "personal-recs"), as_of)


def new_viewer_recommendations(spark, root, as_of=AS_OF, days: int = 2, n: int = K.DEFAULT_N) -> DataFrame:
    """``user_id, rank, movie_id, score`` for viewers who came after the training of ``days`` ago, written for ``as_of``.

    Their factors are solved from what they have watched since; the stored model is not trained again.
    """
    trained = to_datetime(as_of) - dt.timedelta(days=days)
    model_retrain(spark, root, START, trained)  # does nothing if the version is stored
    model, users, known = R.load_version(spark, model_root(spark, root), R.version_folder(START, trained))
    matrix = K.user_movie_matrix(events(spark, root, START, as_of))
    new = read_table(spark, root, "viewers").select("user_id").distinct().join(users, "user_id", "left_anti")
    pairs = matrix.join(new, "user_id", "left_semi").select("user_id", "movie_id", "strength").checkpoint()
    factors = model.itemFactors.join(known.withColumnRenamed("movie_idx", "id"), "id").select("movie_id", "features").checkpoint()
    seen = pairs.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    offered = factors.join(read_table(spark, root, "movies"), "movie_id", "left_semi")
    best = top_unseen(R.new_viewer_factors(pairs, factors).join(seen, "user_id"), offered, n)
    return _publish(best.select("user_id", "rank", "movie_id", "score"), _store(spark, root, "new-viewer-recs"), as_of)


def viewer_return_forecast(spark, root, as_of=AS_OF, days: int = 14) -> DataFrame:
    """``user_id, last_ts, return_probability``: how likely each viewer is to have an event within ``days`` after ``as_of``."""
    before = to_datetime(as_of) - dt.timedelta(days=days)
    known = events(spark, root, START, as_of).select("event_id", "ts", "user_id", "movie_id", "rating", "watch_ratio").checkpoint()
    past = RF.viewer_habits(I.in_range(known, START, before), before)
    return RF.forecast(past, I.in_range(known, before, as_of).where("user_id IS NOT NULL"), RF.viewer_habits(known, as_of))


def pick_attribution(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    """For every view the recommendation list that its viewer saw last, and the view's movie in it."""
    return A.attribute_views(events(spark, root, start, as_of), read_table(spark, root, "impressions"))


def recommendation_report(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    """Per source and place: how many recommendations were shown, watched, and how far."""
    seen = events(spark, root, start, as_of).select("event_id", "ts", "user_id", "movie_id", "event_type", "watch_ratio").checkpoint()
    return A.recommendation_report(seen, read_table(spark, root, "impressions"), start, as_of)


# History and the bus.

def delivery_check(spark, root) -> DataFrame:
    """Per date: what the bus carried, what the history holds, and what it lacks or holds with other values.

    The events at fault are written as a table, so they can be loaded again.
    """
    history, bus = read_table(spark, root, "watch_events"), B.valid_events(decode_events(spark, root)).checkpoint()
    return D.delivery_check(history, bus, replace_table(D.undelivered(history, bus), _store(spark, root, "undelivered")))


def history_dedup(spark, root) -> DataFrame:
    return I.history_dedup(read_table(spark, root, "watch_events"))


def interaction_scan(spark, root, start=START, as_of=AS_OF) -> DataFrame:
    return events(spark, root, start, as_of)


def decode_events(spark, root) -> DataFrame:
    return B.decode_events(read_table(spark, root, "bus_messages"))


def quarantine_table(spark, root) -> DataFrame:
    return B.quarantine(read_table(spark, root, "bus_messages"))


def quarantine_bad_messages(spark, root) -> DataFrame:
    """Invalid bus records, written as their own table, one for each data root, and read back."""
    return replace_table(quarantine_table(spark, root), _store(spark, root, "quarantine"))


def history_merge_table(spark, root) -> DataFrame:
    valid = B.valid_events(B.decode_events(read_table(spark, root, "bus_messages")))
    return I.history_merge(history_dedup(spark, root), valid)


def history_store(spark, root) -> HistoryStore:
    return HistoryStore(spark, _store(spark, root, "history"))


def update_history(spark, root) -> HistoryStore:
    """Bring the stored merged history up to date with ``watch_events`` and the bus.

    Of ``watch_events`` only the dates that changed since the last run are read in full.
    """
    store, raw = history_store(spark, root), read_table(spark, root, "watch_events")
    marks, stored = date_marks(raw), store.days()
    changed = [day for day, mark in marks.items() if day not in stored or stored[day].mark != mark]
    fresh = raw if len(changed) == len(marks) else raw.where(F.col("event_date").isin(changed))
    valid = B.valid_events(B.decode_events(read_table(spark, root, "bus_messages")))
    store.merge(I.history_merge(I.history_dedup(fresh), valid), marks)
    return store


def history_merge(spark, root) -> DataFrame:
    """The merged history: a stored table by ``event_date`` that each run brings up to date."""
    return update_history(spark, root).read()


def interaction_stream_load(spark, root, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the bus into the interactions table, from where the last run stopped, and return the table."""
    base = _store(spark, root, "stream-load")
    paths = S.LoadPaths(f"{base}/interactions", f"{base}/quarantine", f"{base}/_progress")
    S.run_load(spark, table_path(root, "bus_messages"), paths, max_files_per_trigger)
    return S.read_loaded(spark, paths)


def live_time_on_site(spark, root, max_files_per_trigger: int | None = None) -> DataFrame:
    """Time on site per day from the bus's stream; a repeated run reads only new files."""
    live = LiveSessions(spark, _store(spark, root, "live-sessions"))
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    query = live.run(B.read_bus_stream(spark, table_path(root, "bus_messages"), **options))
    query.awaitTermination()
    return live.figures()


def stream_movie_viewers(spark, root) -> DataFrame:
    """Counts per movie over the bus so far; a repeated run reads only new files."""
    base = _store(spark, root, "movie-viewers")
    S.run_movie_viewer_counts(spark, table_path(root, "bus_messages"), f"{base}/counts", f"{base}/_progress")
    return spark.read.parquet(f"{base}/counts")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# plain aggregations return; the tests compare the jobs with them.

_RANGE_EVENTS = """WITH e AS (
  SELECT * FROM (
    SELECT DISTINCT ON (event_id) event_id, ts, user_id, movie_id, event_type, rating, watch_ratio, device, event_date
    FROM watch_events ORDER BY event_id, loaded_at)
  WHERE ts >= TIMESTAMP '2025-09-01' AND ts < TIMESTAMP '2025-12-01')
"""

SIMILAR_MOVIES_SQL = _RANGE_EVENTS + """, w AS (
  SELECT DISTINCT user_id, movie_id FROM e WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
s AS (SELECT movie_id, count(*) AS size FROM w GROUP BY movie_id),
c AS (SELECT x.movie_id, y.movie_id AS other, count(*) AS n_common FROM w x JOIN w y USING (user_id)
  WHERE x.movie_id <> y.movie_id GROUP BY ALL HAVING count(*) >= 3),
r AS (SELECT c.movie_id, other, n_common, n_common::DOUBLE / (s.size + t.size - n_common) AS similarity
  FROM c JOIN s ON s.movie_id = c.movie_id JOIN s t ON t.movie_id = other)
SELECT movie_id, rank, other AS similar_movie_id, n_common, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other) AS rank FROM r) WHERE rank <= 10"""

AVERAGE_RATING_SQL = _RANGE_EVENTS + """SELECT count(*) AS n_ratings, avg(rating::DOUBLE) AS avg_rating
FROM e WHERE rating BETWEEN 1 AND 5"""

AVERAGE_RATING_BY_GENRE_SQL = _RANGE_EVENTS + """, g AS (
  SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movies) WHERE genre IS NOT NULL)
SELECT genre, count(*) AS n_ratings, avg(rating::DOUBLE) AS avg_rating
FROM e JOIN g USING (movie_id) WHERE rating BETWEEN 1 AND 5 GROUP BY genre"""

COMPLETION_RATE_SQL = _RANGE_EVENTS + """SELECT count(*) AS n_views, avg(watch_ratio) AS avg_watch_ratio,
  CASE WHEN count(*) > 0 THEN avg(CASE WHEN watch_ratio >= 0.9 THEN 1.0 ELSE 0.0 END) END AS share_completed
FROM e WHERE lower(trim(event_type)) = 'view' AND watch_ratio BETWEEN 0 AND 1"""

COMPLETION_BY_MOVIE_SQL = _RANGE_EVENTS + """SELECT movie_id, count(*) AS n_views, avg(watch_ratio) AS avg_watch_ratio,
  avg(CASE WHEN watch_ratio >= 0.9 THEN 1.0 ELSE 0.0 END) AS share_completed
FROM e WHERE lower(trim(event_type)) = 'view' AND watch_ratio BETWEEN 0 AND 1 AND movie_id IS NOT NULL
GROUP BY movie_id"""

MOVIE_STATS_SQL = _RANGE_EVENTS + """SELECT movie_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
  avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating::DOUBLE END) AS avg_rating,
  avg(CASE WHEN watch_ratio BETWEEN 0 AND 1 THEN watch_ratio END) AS avg_watch_ratio,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM e WHERE movie_id IS NOT NULL GROUP BY movie_id"""

VIEWER_STATS_SQL = _RANGE_EVENTS + """SELECT user_id, count(*) AS n_events, count(DISTINCT movie_id) AS n_movies,
  count(DISTINCT ts::DATE) AS active_days,
  avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating::DOUBLE END) AS avg_rating,
  avg(CASE WHEN watch_ratio BETWEEN 0 AND 1 THEN watch_ratio END) AS avg_watch_ratio,
  max(ts) AS last_ts
FROM e WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_MOVIE_MATRIX_SQL = _RANGE_EVENTS + """SELECT user_id, movie_id, count(*) AS strength,
  avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating::DOUBLE END) AS rating
FROM e WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id"""

POPULAR_MOVIES_SQL = _RANGE_EVENTS + """SELECT (row_number() OVER (ORDER BY n_users DESC, movie_id))::INTEGER AS rank,
  movie_id, n_users
FROM (SELECT movie_id, count(DISTINCT user_id) AS n_users FROM e
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id)
ORDER BY rank LIMIT 10"""

TRENDING_MOVIES_SQL = """WITH e AS (SELECT * FROM (
    SELECT DISTINCT ON (event_id) event_id, ts, movie_id FROM watch_events ORDER BY event_id, loaded_at)
  WHERE movie_id IS NOT NULL AND ts >= TIMESTAMP '2025-11-17' AND ts < TIMESTAMP '2025-12-01'),
c AS (SELECT movie_id, count(*) FILTER (WHERE ts >= TIMESTAMP '2025-11-24') AS recent,
             count(*) FILTER (WHERE ts < TIMESTAMP '2025-11-24') AS prior
      FROM e GROUP BY movie_id)
SELECT (row_number() OVER (ORDER BY (recent + 1)::DOUBLE / (prior + 1) DESC, movie_id))::INTEGER AS rank,
  movie_id, recent, prior, (recent + 1)::DOUBLE / (prior + 1) AS score
FROM c WHERE recent > prior ORDER BY rank LIMIT 10"""

NEW_MOVIES_SQL = """SELECT (row_number() OVER (ORDER BY release_date DESC, movie_id))::INTEGER AS rank,
  movie_id, title, release_date
FROM movies WHERE release_date < DATE '2025-12-01' ORDER BY rank LIMIT 10"""

INTERACTION_SCAN_SQL = _RANGE_EVENTS + "SELECT * FROM e"

HISTORY_DEDUP_SQL = """SELECT DISTINCT ON (event_id) * FROM watch_events ORDER BY event_id, loaded_at"""

_SESSIONS = _RANGE_EVENTS + """, s AS (
  SELECT user_id, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM e WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT user_id, ts, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM s),
sessions AS (SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_sec FROM n GROUP BY user_id, sid)
"""

SESSIONIZE_SQL = _SESSIONS + "SELECT * FROM sessions"

TIME_ON_SITE_SQL = _SESSIONS + """SELECT count(*) AS n_users, sum(k)::BIGINT AS n_sessions, avg(t) AS avg_seconds_per_user
FROM (SELECT user_id, sum(duration_sec) AS t, count(*) AS k FROM sessions GROUP BY user_id)"""

EXPERIMENT_REPORT_SQL = _SESSIONS + """, v AS (
  SELECT user_id, count(DISTINCT ts::DATE) > 1 AS returned, avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating,
    avg(CASE WHEN watch_ratio BETWEEN 0 AND 1 THEN watch_ratio END) AS avg_watch_ratio
  FROM e WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, sum(duration_sec) AS seconds FROM sessions GROUP BY user_id),
m AS (
  SELECT user_id, unnest(['seconds_on_site', 'returned', 'avg_rating', 'avg_watch_ratio']) AS metric,
    unnest([seconds, returned::INTEGER::DOUBLE, avg_rating, avg_watch_ratio]) AS value,
    ('0x' || substr(md5('exp:' || user_id), 1, 8))::UBIGINT % 2 = 1 AS treated
  FROM v JOIN t USING (user_id)),
g AS (
  SELECT metric, count(value) FILTER (NOT treated) AS nc, count(value) FILTER (treated) AS nt,
    avg(value) FILTER (NOT treated) AS mc, avg(value) FILTER (treated) AS mt,
    1.96 * sqrt(var_samp(value) FILTER (treated) / nt + var_samp(value) FILTER (NOT treated) / nc) AS margin
  FROM m GROUP BY metric)
SELECT metric, nc AS n_control, nt AS n_treatment, mc AS mean_control, mt AS mean_treatment, mt - mc AS difference,
  mt - mc - margin AS ci_low, mt - mc + margin AS ci_high FROM g"""

RETENTION_SQL = _RANGE_EVENTS + """, d AS (SELECT DISTINCT user_id, ts::DATE AS day FROM e WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY user_id),
sz AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date),
grid AS (SELECT cohort_date, cohort_size, unnest(range(0, (DATE '2025-11-30' - cohort_date) + 1)) AS day_offset FROM sz),
act AS (SELECT cohort_date, (day - cohort_date) AS day_offset, count(*) AS active_users
        FROM d JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort_date, day_offset::INTEGER AS day_offset, cohort_size, coalesce(active_users, 0) AS active_users,
  coalesce(active_users, 0)::DOUBLE / cohort_size AS share
FROM grid LEFT JOIN act USING (cohort_date, day_offset)"""

DAILY_ENGAGEMENT_SQL = _SESSIONS + """, per_day AS (
  SELECT ts::DATE AS day, count(DISTINCT user_id) AS active_users, count(*) AS n_events,
    avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating::DOUBLE END) AS avg_rating,
    avg(CASE WHEN lower(trim(event_type)) = 'view' AND watch_ratio BETWEEN 0 AND 1 THEN watch_ratio END) AS avg_watch_ratio,
    avg(CASE WHEN lower(trim(event_type)) = 'view' AND watch_ratio BETWEEN 0 AND 1
             THEN CASE WHEN watch_ratio >= 0.9 THEN 1.0 ELSE 0.0 END END) AS share_completed
  FROM e GROUP BY 1),
ns AS (SELECT session_start::DATE AS day, count(*) AS n_sessions FROM sessions GROUP BY 1)
SELECT day, active_users, n_events, coalesce(n_sessions, 0) AS n_sessions, avg_rating, avg_watch_ratio, share_completed
FROM per_day LEFT JOIN ns USING (day)"""


_LISTS = _RANGE_EVENTS + """, pop_all AS (
  SELECT row_number() OVER (ORDER BY n_users DESC, movie_id) AS rank, movie_id, n_users
  FROM (SELECT movie_id, count(DISTINCT user_id) AS n_users FROM e
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id)),
tr_all AS (
  SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS rank, movie_id, score
  FROM (SELECT movie_id, (recent + 1)::DOUBLE / (prior + 1) AS score, recent, prior FROM (
          SELECT movie_id, count(*) FILTER (WHERE ts >= TIMESTAMP '2025-11-24') AS recent,
                 count(*) FILTER (WHERE ts < TIMESTAMP '2025-11-24') AS prior
          FROM e WHERE movie_id IS NOT NULL AND ts >= TIMESTAMP '2025-11-17' GROUP BY movie_id)
        WHERE recent > prior)),
seen AS (SELECT DISTINCT user_id, movie_id FROM e WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
"""

FALLBACK_LISTS_SQL = _LISTS + """SELECT 'popular' AS list, rank::INTEGER AS rank, movie_id FROM pop_all WHERE rank <= 10
UNION ALL SELECT 'trending', rank::INTEGER, movie_id FROM tr_all WHERE rank <= 10
UNION ALL SELECT 'new', rank::INTEGER, movie_id FROM (
  SELECT row_number() OVER (ORDER BY release_date DESC, movie_id) AS rank, movie_id FROM movies
  WHERE release_date < DATE '2025-12-01') WHERE rank <= 10"""

CANDIDATE_FEATURES_SQL = _LISTS + """, c AS (
  SELECT movie_id, p.n_users::DOUBLE AS popular_score, t.score AS trending_score
  FROM (SELECT * FROM pop_all WHERE rank <= 10) p FULL JOIN (SELECT * FROM tr_all WHERE rank <= 10) t USING (movie_id)),
ms AS (SELECT movie_id, count(*) AS movie_events,
         avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating::DOUBLE END) AS movie_avg_rating
       FROM e WHERE movie_id IS NOT NULL GROUP BY movie_id),
vs AS (SELECT user_id, count(*) AS user_events, count(DISTINCT ts::DATE) AS user_active_days
       FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT vs.user_id, c.movie_id, c.popular_score, c.trending_score, seen.user_id IS NOT NULL AS seen,
  ms.movie_events, ms.movie_avg_rating, vs.user_events, vs.user_active_days
FROM vs CROSS JOIN c LEFT JOIN ms ON ms.movie_id = c.movie_id
  LEFT JOIN seen ON seen.user_id = vs.user_id AND seen.movie_id = c.movie_id"""

RECOMMEND_TOP_N_SQL = _LISTS + """, v AS (SELECT DISTINCT user_id FROM viewers WHERE user_id IS NOT NULL),
cat AS (SELECT DISTINCT movie_id FROM movies),
shared AS (
  SELECT movie_id, score, source, row_number() OVER (ORDER BY part, rank) AS pos FROM (
    SELECT movie_id, score, 'personal' AS source, 0 AS part, rank FROM tr_all WHERE movie_id IN (SELECT movie_id FROM cat)
    UNION ALL
    SELECT movie_id, NULL, 'popular', 1, rank FROM pop_all
    WHERE movie_id IN (SELECT movie_id FROM cat) AND movie_id NOT IN (SELECT movie_id FROM tr_all))),
picks AS (
  SELECT v.user_id, s.movie_id, s.score, s.source,
    row_number() OVER (PARTITION BY v.user_id ORDER BY s.pos) AS r
  FROM v CROSS JOIN shared s
  WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = v.user_id AND seen.movie_id = s.movie_id))
SELECT user_id, r::INTEGER AS rank, movie_id, score, source FROM picks WHERE r <= 10"""

PICK_ATTRIBUTION_SQL = _RANGE_EVENTS + """, i AS (SELECT DISTINCT * FROM impressions WHERE user_id IS NOT NULL),
v AS (SELECT event_id, user_id, movie_id, ts FROM e
  WHERE lower(trim(event_type)) = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL),
n AS (SELECT v.event_id, max({'at': i.shown_at, 'id': i.list_id}) AS l
  FROM v JOIN i ON i.user_id = v.user_id AND i.shown_at <= v.ts GROUP BY v.event_id),
p AS (SELECT list_id, user_id, shown_at, movie_id, min({'p': position, 'i': impression_id, 's': source}) AS pick FROM i GROUP BY ALL)
SELECT v.event_id, v.user_id, v.movie_id, v.ts, n.l.id AS list_id, n.l.at AS shown_at, pick.i AS impression_id, pick.p AS position, pick.s AS source
FROM v LEFT JOIN n USING (event_id)
LEFT JOIN p ON p.user_id = v.user_id AND p.movie_id = v.movie_id AND p.list_id = n.l.id AND p.shown_at = n.l.at"""

RECOMMENDATION_REPORT_SQL = "WITH a AS (" + PICK_ATTRIBUTION_SQL + """), w AS (
  SELECT impression_id, sum(watch_ratio) FILTER (watch_ratio BETWEEN 0 AND 1) AS total, count(*) FILTER (watch_ratio BETWEEN 0 AND 1) AS n
  FROM a JOIN (SELECT DISTINCT ON (event_id) event_id, watch_ratio FROM watch_events ORDER BY event_id, loaded_at) USING (event_id)
  WHERE impression_id IS NOT NULL GROUP BY impression_id)
SELECT source, position, count(*) AS n_shown, count(w.impression_id) AS n_watched,
  count(w.impression_id) / count(*) AS share_watched, sum(total) / nullif(sum(n), 0) AS avg_watch_ratio
FROM (SELECT DISTINCT * FROM impressions WHERE user_id IS NOT NULL AND shown_at >= TIMESTAMP '2025-09-01' AND shown_at < TIMESTAMP '2025-12-01') s
LEFT JOIN w USING (impression_id) GROUP BY source, position"""

DELIVERY_CHECK_SQL = "WITH d AS (" + B.DECODE_EVENTS_SQL + """),
b AS (SELECT DISTINCT ON (event_id) * FROM d WHERE is_valid ORDER BY event_id, bus_partition, bus_offset),
h AS (SELECT DISTINCT ON (event_id) * FROM watch_events ORDER BY event_id, loaded_at),
c AS (SELECT event_id, count(*) - 1 AS copies FROM watch_events GROUP BY event_id),
x AS (SELECT event_date, 1 AS stored, copies, 0 AS bus, 0 AS missing, 0 AS altered FROM h JOIN c USING (event_id)
  UNION ALL SELECT b.event_date, 0, 0, 1, (h.event_id IS NULL)::INT, (h.event_id IS NOT NULL AND
    (b.ts, b.user_id, b.movie_id, b.event_type, b.rating, b.watch_ratio, b.device) IS DISTINCT FROM
    (h.ts, h.user_id, h.movie_id, h.event_type, h.rating, h.watch_ratio, h.device))::INT
  FROM b LEFT JOIN h USING (event_id))
SELECT event_date, sum(stored)::BIGINT AS n_stored, sum(copies)::BIGINT AS n_copies, sum(bus)::BIGINT AS n_on_bus,
  sum(missing)::BIGINT AS n_missing, sum(altered)::BIGINT AS n_altered FROM x GROUP BY event_date"""

LIVE_TIME_ON_SITE_SQL = "WITH d AS (" + B.DECODE_EVENTS_SQL + """),
b AS (SELECT DISTINCT ON (event_id) event_id, user_id, ts, m.bus_ts FROM d JOIN bus_messages m USING (bus_partition, bus_offset)
  WHERE is_valid ORDER BY event_id, bus_partition, bus_offset),
e AS (SELECT * FROM b WHERE user_id IS NOT NULL AND bus_ts - ts <= INTERVAL 24 HOUR),
s AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT user_id, ts, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM s),
v AS (SELECT user_id, min(ts)::DATE AS day, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds FROM n GROUP BY user_id, sid)
SELECT day, count(DISTINCT user_id) AS n_users, count(*) AS n_sessions, sum(seconds) / count(DISTINCT user_id) AS avg_seconds_per_user
FROM v GROUP BY day"""
