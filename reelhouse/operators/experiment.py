"""Compare the two groups of an experiment on the product goals, viewer by viewer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import viewer_stats
from reelhouse.operators.sessions import DEFAULT_GAP_SECONDS, sessionize

METRICS = ("seconds_on_site", "returned", "avg_rating", "avg_watch_ratio")
#: Standard errors to each side of a difference that give its 95% confidence interval.
INTERVAL = 1.96


def in_treatment(user: str | Column, experiment: str = "exp") -> Column:
    """Whether a viewer gets the treatment: half of them do, by a hash of the experiment's name and the id."""
    user = F.col(user) if isinstance(user, str) else user
    digest = F.md5(F.concat(F.lit(f"{experiment}:"), user.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 2 == 1


def viewer_outcomes(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``user_id`` and the four metrics: session time, whether there was a second active day, means of ratings and watch ratios."""
    seconds = sessionize(events, gap_seconds).groupBy("user_id").agg(F.sum("duration_sec").alias("seconds_on_site"))
    returned = (F.col("active_days") > 1).cast("double").alias("returned")
    return viewer_stats(events).join(seconds, "user_id").select("user_id", "seconds_on_site", returned, "avg_rating", "avg_watch_ratio")


def compare_groups(outcomes: DataFrame, treated: Column, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """One row per metric: each group's number of values and mean, the difference and its confidence interval.

    One aggregation gives the moments of all metrics and groups, so nothing but a single row is
    shuffled from each task. A group of fewer than two values has no interval.
    """
    moments = []
    for metric in metrics:
        control, treatment = F.when(~treated, F.col(metric)), F.when(treated, F.col(metric))
        sides = (("control", control), ("treatment", treatment))
        parts = [f(x).alias(f"{name}_{side}") for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp)) for side, x in sides]
        moments.append(F.struct(F.lit(metric).alias("metric"), *parts))
    rows = outcomes.agg(F.array(*moments).alias("rows")).select(F.inline("rows"))
    error = F.sqrt(F.try_divide("var_treatment", "n_treatment") + F.try_divide("var_control", "n_control"))
    difference = F.col("mean_treatment") - F.col("mean_control")
    return rows.select(
        "metric", "n_control", "n_treatment", "mean_control", "mean_treatment", difference.alias("difference"),
        (difference - INTERVAL * error).alias("ci_low"), (difference + INTERVAL * error).alias("ci_high"),
    )
