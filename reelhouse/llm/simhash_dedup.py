"""Near-duplicate documents by SimHash, found through anchor points of a covering code.

A text becomes a 64-bit SimHash of its word shingles; two texts are linked when their fingerprints
differ in at most 3 bits. The search for links:

* Bits 0-30 and 32-62 of a fingerprint form two halves. Two fingerprints within 3 bits differ by
  at most 1 bit in one of the halves.
* The anchors of a half are the codewords of the (31, 26) Hamming code. Its covering radius is 1:
  every half lies within 1 bit of exactly one codeword, its home.
* A fingerprint is copied to every anchor within covering radius + threshold = 1 + 1 bits, 16 at
  most. So each linked pair meets at the home of its smaller fingerprint, where a bit count over
  the whole fingerprints decides.

Only distinct fingerprints take part, so thousands of copies of one text cost one row. The links
are then contracted into components, again on distinct fingerprints.

Defined results: a null or wordless text has fingerprint zero and is linked like any other; rows
that repeat an id get one row each; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import free_name, with_row_key
from reelhouse.llm.components import components
from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingle hashes whose bits are summed at once.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer: a bit is set if over half the shingle hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    spans = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in spans), "<u8", len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, text_key`` (signed longs) for every row; the last is a hash of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64()), batch.column(2)], ["doc_id", "fingerprint", "text_key"])

    rows = with_row_key(docs, doc_id, text).withColumn("text_key", F.xxhash64("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long, text_key long")


def _flip(half: Column, place: Column) -> Column:
    """``half`` with its bit at ``place`` (1 to 31) turned; place 0 turns none."""
    return half.bitwiseXOR(F.when(place > 0, F.call_function("shiftleft", F.lit(1).cast("long"), (place - 1).cast("int"))).otherwise(F.lit(0).cast("long")))


def _anchored(nodes: DataFrame) -> DataFrame:
    """``fingerprint, side, half, syndrome``: both halves of each fingerprint; the syndrome is the
    place of the bit that separates a half from its home codeword (0: none)."""
    halves = nodes.select("fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit((1 << 31) - 1)),
        F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit((1 << 31) - 1)),
    )).alias("side", "half"))
    bits = []
    for k in range(5):
        mask = sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1)
        bits.append(F.bit_count(F.col("half").bitwiseAND(F.lit(mask))) % 2 * (1 << k))
    return halves.withColumn("syndrome", reduce(lambda a, b: a + b, bits))


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: every pair of distinct fingerprints of ``nodes`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the two-half covering holds for at most 3 differing bits")
    sides = _anchored(nodes)
    syndrome, place = F.col("syndrome"), F.col("place")
    home = sides.select(F.col("fingerprint").alias("a"), "side", _flip(F.col("half"), syndrome).alias("anchor"))
    partner = place.bitwiseXOR(syndrome)
    near = sides.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(31)))).where(place < partner).unionByName(
        sides.where("syndrome = 0").withColumn("place", F.lit(0))
    )
    near = near.select(F.col("fingerprint").alias("b"), "side", _flip(_flip(F.col("half"), place), partner).alias("anchor"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(near, ["side", "anchor"]).where((F.col("a") < F.col("b")) & (differ <= max_bits)).select("a", "b").distinct()


def _grouped(prints: DataFrame, max_bits: int, least: Column) -> DataFrame:
    """``prints`` with ``least``, an aggregate that is a minimum, over each row's component."""
    checkpoint_root(prints.sparkSession)
    prints = prints.checkpoint()
    nodes = prints.groupBy("fingerprint").agg(least.alias("least")).checkpoint()
    groups = components(near_links(nodes, max_bits))
    linked = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = linked.groupBy("root").agg(F.min("least").alias("lowest"))
    return prints.join(linked.join(lowest, "root").select("fingerprint", F.col("lowest").alias("least")), "fingerprint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the component is the smallest id reachable over links."""
    prints = fingerprints(docs, shingle_words, doc_id, text).select("doc_id", "fingerprint")
    return _grouped(prints, max_bits, F.min("doc_id")).select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id.

    Rows without an id come last. Among different texts with that id, fingerprint and text hash decide;
    of rows that repeat both id and text one stays.
    """
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "text_key")
    rows = _grouped(fingerprints(docs, shingle_words), max_bits, F.min(own))
    texts = rows.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"), F.first(own.eqNullSafe(F.col("least"))).alias("stays"))
    id_, key = free_name(docs, "copy_id"), free_name(docs, "copy_key")
    cut = texts.where("copies > 1 OR NOT stays").select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), "stays").checkpoint()
    same = lambda other: docs["doc_id"].cast("long").eqNullSafe(other[id_]) & (F.xxhash64(docs["text"].cast("string")) == other[key])
    kept, repeated = docs.join(cut, same(cut), "left_anti"), cut.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
