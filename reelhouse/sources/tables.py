"""Named Parquet tables under one root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a partitioned folder)."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the Parquet table at ``path`` and read it back.

    The rows are first written aside and take their place once they are complete, so a run that fails leaves
    the old table as it was. What was replaced stays in ``_replaced`` beside the table, for readers to go back to;
    nothing is deleted.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    run = uuid.uuid4().hex[:12]
    written = f"{parent}/_written/{run}-{name}"
    df.write.parquet(written)
    place, new, old = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (f"{parent}/{name}", written, f"{parent}/_replaced/{run}-{name}"))
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(place):
        fs.mkdirs(old.getParent())
        if not fs.rename(place, old):
            raise OSError(f"cannot move the old table away from {path}")
    if not fs.rename(new, place):
        raise OSError(f"cannot move the new table to {path}; it is complete in {written}")
    return spark.read.schema(df.schema).parquet(path)
