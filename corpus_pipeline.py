"""From raw documents to a training mix, in five stages.

Each stage is a function of (spark, docs, root): it takes the documents that the stage before kept
and returns those that it keeps. Results between stages are written as Parquet and read again, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.decontamination import drop_leaking
from reelhouse.llm.language_id import keep_identified
from reelhouse.llm.line_dedup import drop_shared_lines
from reelhouse.llm.mixing import mix_documents
from reelhouse.llm.simhash_dedup import drop_near_duplicates
from reelhouse.session import scratch_path
from reelhouse.sources.tables import read_table


def language_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a recognised language, with ``lang`` set to it."""
    return keep_identified(docs)


def line_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return drop_shared_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaking(docs, read_table(spark, root, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the training mix, one row for each use, with its epoch."""
    return mix_documents(docs)


STAGES = [
    ("language identification", language_stage),
    ("line deduplication", line_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("source mixing", mixing_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
