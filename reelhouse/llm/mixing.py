"""Mix sources to target weights: a token budget shared out down a tree of domain, language and source.

1. The budget flows from the root to the leaves by weight. A branch whose documents cannot fill its
   share (each may be used ``max_epochs`` times) takes what it has; the shortage goes to its siblings by
   weight, and only what they cannot take either goes to the siblings of its parent.
2. A leaf is read in epochs, each a new order of its documents drawn by a seeded hash. Its budget buys
   whole epochs, then the longest prefix of the next epoch that fits.

The prefix is found without sorting a leaf: token sums over 4096 ranges of the hash show in which range
the budget ends, and only the documents of that range are put in order. Everything is built from
DataFrame functions.

Defined results: nulls in a tree column form a branch of their own; a branch of weight 0 gets nothing;
documents without a word are free, and leaves without any word are left out; rows that repeat an id
share one place in every order and are taken or left together; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import free_name
from reelhouse.session import checkpoint_root, scratch_path
from reelhouse.sources.tables import read_table

#: Share of each branch among its siblings; a branch that is not named weighs 1.
WEIGHTS = {"domain": {"crawl": 1.0, "curated": 3.0}, "lang": {"en": 3.0}, "source": {}}
#: Sources that are bulk web crawls; all others are curated.
CRAWLS = ("src0",)
MAX_EPOCHS = 4
SEED = 42
#: Bits of the hash that name one of the ranges over which tokens are summed.
RANGE_BITS = 12


def domain_of(source: Column) -> Column:
    return F.when(source.isin(*CRAWLS), "crawl").otherwise("curated")


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """``leaves`` (the level columns and ``room``, the most tokens each can give) with its ``budget``.

    Among siblings each gets ``least(room, weight * rate)`` with one common rate. In order of room per
    weight, the siblings before some point give all their room and the others share the rest; the rate
    is the largest of the rates that the possible points give.
    """
    shares = leaves.sparkSession.range(1).select(F.lit(float(budget)).alias("budget"))
    for depth, level in enumerate(levels):
        own = weights.get(level, {})
        weight = F.lit(1.0)
        for name, value in own.items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        nodes = leaves.groupBy(levels[: depth + 1]).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        nodes = nodes.join(shares, levels[:depth]) if depth else nodes.withColumn("budget", F.lit(float(budget)))
        siblings = Window.partitionBy(*levels[:depth]) if depth else Window.partitionBy(F.lit(0))
        ranked = siblings.orderBy(F.expr("try_divide(room, weight)").asc_nulls_last(), level)
        full = F.sum("room").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room")
        heavy = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.try_divide(F.col("budget") - full, heavy))
        nodes = nodes.withColumn("rate", F.max("rate").over(siblings))
        shares = nodes.select(*levels[: depth + 1], F.least("room", F.coalesce(F.col("weight") * F.col("rate"), F.lit(0.0))).alias("budget"))
    return leaves.join(shares, levels)


def _place(doc: str, epoch: Column) -> Column:
    return F.xxhash64(F.lit(SEED), epoch, F.col(doc))


def mix_sources(
    docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]] = WEIGHTS, budget_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``docs`` with a row for each use of a document, and the column ``epoch`` (0, 1, ...) of that use.

    ``levels`` names the tree's levels from the root down, each with the column that holds its branches.
    ``budget_tokens`` defaults to the number of tokens (words) there are.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    names = list(levels)
    keys = {n: F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()}
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.select(*keys.values(), F.col(doc_id).alias("doc"), F.coalesce(words, F.lit(0)).cast("long").alias("tokens")).checkpoint()
    leaves = sized.groupBy(names).agg(F.sum("tokens").alias("size"))
    if budget_tokens is None:
        budget_tokens = leaves.agg(F.sum("size")).first()[0] or 0
    shared = share_budget(leaves.withColumn("room", F.col("size").cast("double") * max_epochs), names, weights, budget_tokens)
    path = scratch_path(spark, "mixing-budget")
    shared.select(
        *names, F.floor("budget").alias("budget"),
        F.coalesce(F.expr("floor(budget) div nullif(size, 0)"), F.lit(0)).cast("int").alias("epochs"),
        F.coalesce(F.expr("floor(budget) % nullif(size, 0)"), F.lit(0)).alias("rest"),
    ).write.parquet(f"{path}/leaves")
    plan = spark.read.parquet(f"{path}/leaves")

    drawn = sized.join(plan, names).withColumn("place", _place("doc", F.col("epochs")))
    drawn = drawn.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    sums = drawn.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    ahead = F.sum("tokens").over(Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, 0))
    edge = sums.withColumn("ahead", ahead - F.col("tokens")).where("ahead <= rest AND ahead + tokens > rest").select(*names, "range", "ahead")
    ordered = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    beyond = drawn.join(edge, [*names, "range"]).withColumn("total", F.col("ahead") + F.sum("tokens").over(ordered)).where("total > rest")
    cuts = beyond.groupBy(names).agg(F.min("place").alias("cut"))
    plan.join(cuts, names, "left").select(*names, "epochs", "cut").write.parquet(f"{path}/cuts")

    taken, epoch = free_name(docs, "taken"), free_name(docs, "epoch")
    hidden = {n: free_name(docs, f"cut_{n}") for n in (*names, "epochs", "cut")}
    cuts = spark.read.parquet(f"{path}/cuts").toDF(*hidden.values())
    same = [keys[n] == F.col(hidden[n]) for n in names]
    uses = F.col(hidden["epochs"]) + F.when(_place(doc_id, F.col(hidden["epochs"])) < F.col(hidden["cut"]), 1).otherwise(0)
    used = docs.join(cuts, same).withColumn(taken, uses).where(F.col(taken) > 0)
    return used.select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col(taken) - 1)).alias(epoch))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents mixed by domain, language and source with the library's weights."""
    return mix_sources(docs, {"domain": domain_of(F.col("source")), "lang": F.col("lang"), "source": F.col("source")})


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the corpus enter the training mix, and in which epochs."""
    docs = read_table(spark, root, "documents")
    return mix_documents(docs).select("doc_id", domain_of(F.col("source")).alias("domain"), "lang", "source", "epoch")
