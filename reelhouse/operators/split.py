"""Train/test splits of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_SHARE_PERCENT = 20


def key_hash(key: str | Column, seed: int = SEED) -> Column:
    """The first 8 hex digits of ``md5('<seed>:' + key)`` as a number."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_split_label(key: str | Column, seed: int = SEED, test_percent: int = TEST_SHARE_PERCENT) -> Column:
    """``'test'`` when :func:`key_hash` mod 100 is in the top ``test_percent``, else ``'train'``.

    The label depends on the key only, so it is the same on any cluster, partitioning or
    rerun, and identical copies of a row always land on the same side.
    """
    bucket = key_hash(key, seed) % 100
    return F.when(bucket >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))


def keyed_split(df: DataFrame, key: str = "id", seed: int = SEED, test_percent: int = TEST_SHARE_PERCENT) -> DataFrame:
    return df.withColumn("split", keyed_split_label(key, seed, test_percent))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """``DataFrame.randomSplit`` with a ``split`` column; the sides depend on partitioning."""
    train, test = df.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
