"""Remove lines that many documents share, such as menus, footers and licence notes.

Every line is reduced to a key (white space stripped at both ends, A-Z lower-cased) and hashed
to 128 bits. A key of at least ``min_chars`` characters found in at least ``min_docs`` distinct
documents loses all its lines, except in the document with the largest id that holds it. The
other lines stay in their order.

Defined results: a null or empty text is one empty line; a null id counts as no document, so its
lines stay; rows that repeat an id count as one document; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.batches import free_name, with_row_key
from reelhouse.session import checkpoint_root, stored
from reelhouse.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """The 128-bit key of a line, or None for a line too short to be dropped."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, line_keys``: for each document that loses lines, the keys of those lines."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {k for line in t.split("\n") if (k := line_key(line, min_chars))}
                ids += [i] * len(own)
                found += own
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(ids, pa.int64())], ["line_key", "doc_id"])

    checkpoint_root(docs.sparkSession)
    rows = with_row_key(docs, doc_id, text).where("doc_id IS NOT NULL AND text IS NOT NULL")
    held = rows.mapInArrow(keys, "line_key binary, doc_id long").distinct().checkpoint()
    common = stored(
        held.groupBy("line_key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs).select("line_key", "keeper"), "common-lines"
    )
    lost = held.join(common, "line_key").where("doc_id <> keeper")
    return lost.groupBy("doc_id").agg(F.collect_list("line_key").alias("line_keys"))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` (before) and ``n_dropped``.

    Columns of the input that bear one of the two new names keep it; the new ones then get an
    underscore in front.
    """
    n_lines, n_dropped = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    lost_id, lost = free_name(docs, "lost_id"), free_name(docs, "lost_keys")
    gone = shared_lines(docs, min_chars, min_docs, doc_id, text).toDF(lost_id, lost)
    joined = docs.join(gone, F.col(doc_id).cast("long") == F.col(lost_id), "left").drop(lost_id)
    at = docs.columns.index(text)
    fields = [T.StructField(f.name, T.StringType() if f.name == text else f.dataType) for f in docs.schema]
    schema = T.StructType([*fields, T.StructField(n_lines, T.LongType()), T.StructField(n_dropped, T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for t, keys in zip(batch.column(at).to_pylist(), batch.column(len(fields)).to_pylist()):
                lines = (t or "").split("\n")
                before.append(len(lines))
                if keys:
                    drop = set(keys)
                    lines = [x for x in lines if line_key(x, min_chars) not in drop]
                    t = "\n".join(lines)
                texts.append(t)
                dropped.append(before[-1] - len(lines))
            columns = batch.columns[: len(fields)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.record_batch([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    return joined.mapInArrow(cut, schema)


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with its own columns, shared lines removed and ``n_chars``, if present, recounted."""
    out = dedup_lines(docs, min_chars, min_docs).select(docs.columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def line_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: line counts and the SHA-256 of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
