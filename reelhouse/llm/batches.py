"""Arrow-batch helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Characters of text that one numpy pass works on; a longer text gets a pass of its own.
PASS_CHARS = 1 << 20


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores in front, so that no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def passes(texts: list[str | None], limit: int = PASS_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of at most ``limit`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if texts:
        yield start, len(texts)


def keep_rows(df: DataFrame, text: str, verdict: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows whose text ``verdict`` accepts, with every column as it was; no shuffle."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            kept = [ok for a, b in passes(texts) for ok in verdict(texts[a:b])]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return df.mapInArrow(run, df.schema)


def with_row_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Only the id (as long) and the text (as string), under the names ``doc_id`` and ``text``."""
    return docs.select(F.col(doc_id).cast(T.LongType()).alias("doc_id"), F.col(text).cast("string").alias("text"))
