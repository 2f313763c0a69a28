"""Session helpers: where jobs may write intermediate tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system every executor can reach). Only a
    local-mode session without it gets a private temporary folder, which is then also
    registered as the checkpoint directory so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="reelhouse-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Unlike a checkpoint, the table no longer tells how it was partitioned. A join then exchanges both sides anew,
    and only such joins can adaptive execution split where one key has very many rows.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_path(spark: SparkSession, root: str, name: str) -> str:
    """A stable folder under the checkpoint root for a published table of the data at ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/reelhouse-{name}-{tag}"
