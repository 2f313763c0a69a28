"""Find damaged records in two replicas of a web archive by comparing hash trees.

A record is a row of ``archive`` (the WARC file's name), ``offset`` and ``record`` (its bytes). Each
replica gets a Merkle tree: record hashes are combined over ordered offset ranges of 1 MiB, sixteen
ranges to a larger one up to the whole file, files to shelves and shelves to one root. If the roots are equal the replicas are.
Otherwise only the branches that differ are followed down to the records at fault.

Defined results: a null record hashes like an empty one; rows without an archive or offset can't be placed
and are left out; the hashes of rows that repeat an offset are added up, so a repeated row in one replica is a
difference; two empty replicas are equal; equal replicas give an empty table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

RANGE_BYTES = 1 << 20
FAN = 16
SHELVES = 1024


def _joined(*parts: str) -> Column:
    """The hash of a branch: of its children's places and hashes, in order."""
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*parts))), lambda c: F.concat_ws(":", *(c[p].cast("string") for p in parts))), "\n"), 256)


def _added(digest: Column) -> Column:
    """The SHA-256 values of a group, added up as four 64-bit words: one value stays as it is, and any
    number of them takes the room of one."""
    words = (F.sum(F.conv(F.substring(digest, at, 16), 16, 10).cast("decimal(20,0)")) for at in (1, 17, 33, 49))
    return F.concat(*(F.lower(F.lpad(F.conv((w % F.lit(Decimal(2**64))).cast("string"), 10, 16), 16, "0")) for w in words))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the trees from the records up: ``side, archive, node, parent, digest``.

    A ``node`` is an offset at the lowest level, then the number of an offset range, 0 for a whole file and
    the number of a shelf; ``archive`` is empty from the shelves up.
    """
    checkpoint_root(records.sparkSession)
    own = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    leaves = records.where("archive IS NOT NULL AND offset IS NOT NULL").select("side", "archive", F.col("offset").cast("long").alias("node"), own.alias("digest"))
    leaves = leaves.groupBy("side", "archive", "node").agg(_added(F.col("digest")).alias("digest"))
    levels = [leaves.withColumn("parent", F.floor(F.col("node") / RANGE_BYTES)).checkpoint()]
    last = levels[0].agg(F.max("parent")).first()[0] or 0
    while True:
        above = levels[-1].groupBy("side", "archive", F.col("parent").alias("node")).agg(_joined("node", "digest").alias("digest"))
        if not last:
            break
        levels.append(above.withColumn("parent", F.floor(F.col("node") / FAN)).checkpoint())
        last //= FAN
    levels.append(above.withColumn("parent", F.pmod(F.xxhash64("archive"), F.lit(SHELVES))).checkpoint())
    shelves = levels[-1].groupBy("side", F.col("parent").alias("node")).agg(_joined("archive", "digest").alias("digest"))
    levels.append(shelves.select("side", F.lit("").alias("archive"), "node", "digest", F.lit(0).cast("long").alias("parent")).checkpoint())
    root = levels[-1].groupBy("side", "archive", F.col("parent").alias("node")).agg(_joined("node", "digest").alias("digest"))
    return [*levels, root.withColumn("parent", F.lit(0).cast("long"))]


def _differing(level: DataFrame) -> DataFrame:
    digest = {side: F.max(F.when(F.col("side") == side, F.col("digest"))).alias(f"digest_{side}") for side in ("a", "b")}
    return level.groupBy("archive", "node", "parent").agg(*digest.values()).where("NOT digest_a <=> digest_b")


def audit_replicas(a: DataFrame, b: DataFrame) -> DataFrame:
    """``archive, offset, fault, digest_a, digest_b`` for each record that differs.

    ``fault`` is ``altered``, ``missing in a`` or ``missing in b``.
    """
    columns = ["archive", "offset", "record"]
    both = a.select(F.lit("a").alias("side"), *columns).unionByName(b.select(F.lit("b").alias("side"), *columns))
    levels = hash_tree(both)
    found = _differing(levels[-1])
    for depth in range(len(levels) - 2, -1, -1):
        suspects = found.select(*(["archive"] if depth < len(levels) - 3 else []), F.col("node").alias("parent"))
        found = _differing(levels[depth].join(suspects, suspects.columns, "left_semi"))
    fault = F.when(F.col("digest_a").isNull(), "missing in a").when(F.col("digest_b").isNull(), "missing in b").otherwise("altered")
    return found.select("archive", F.col("node").alias("offset"), fault.alias("fault"), "digest_a", "digest_b")
