"""Find training documents that contain passages of a benchmark.

Texts are compared as lower-cased words without punctuation, in shingles of five words. A document
leaks an item if some window of it, as long as the item, has a weighted Jaccard similarity of at
least ``similarity`` with the item, where each shingle weighs as often as it occurs.

The search covers every window of every document and misses none that is similar enough:

1. From an item's length and the threshold follows how many of its shingles a similar window can lack. One
   more than that are looked up in the documents, those that fewest other items hold, so each similar window has
   one of them at least, in whatever order it repeats the item's phrases.
2. Around such a place every item-sized window gets a 64-bit SimHash of its shingles. A bit that the item has
   by a wide margin can't differ in a similar window; windows where such a bit differs are left out.
3. The similarity itself decides about the windows that remain.

The driver reads each distinct item text once, in blocks of bounded size, and each block is compared
with all documents in one pass that shuffles no text. The ids of the items are joined to the matches.

Defined results: an item of fewer than five words is found where a document has its words in a row. As ordinary
prose may hold them by chance, such items are reported, but documents aren't dropped for them unless
``least_words`` says so. Null and wordless texts leak nothing; a document that holds an item several times
gets one row with the best window; rows without an id are compared too; empty tables give no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import keep_rows, passes, with_row_key
from reelhouse.llm.words import mixed, split_words
from reelhouse.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Characters of benchmark text that are compared in one pass over the documents.
BLOCK_CHARS = 16_000_000
#: Bits of a shingle's hash that tell quickly that no item has it.
QUICK_BITS = 20


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of each run of ``size`` word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(out)


def _ones(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` hashes, how many of them have each of the 64 bits."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums[size:] - sums[:-size]


class Item:
    """An item's shingles, its SimHash, and which bits of that a similar window must share."""

    def __init__(self, text_key: int, words: np.ndarray, similarity: float):
        self.key, self.n_words, self.size = text_key, len(words), min(SHINGLE_WORDS, len(words))
        self.shingles = shingles(words, self.size)
        self.counts, n = Counter(self.shingles.tolist()), len(self.shingles)
        # A window as long as the item can lack ``lost`` of its shingles; one that ends with a shorter text, ``most``.
        lost, self.most = int((1 - similarity) / (1 + similarity) * n + 1e-9), int((1 - similarity) * n + 1e-9)
        ones = _ones(self.shingles, n)[0]
        self.print, self.firm = ones > n // 2, (ones > n // 2 + lost) | (ones <= n // 2 - lost)

    def looked_up(self, rarity: Counter) -> list[int]:
        """Its rarest shingles, just enough that no similar window lacks them all."""
        found, held = [], 0
        for shingle in sorted(self.counts, key=lambda s: (rarity[s], s)):
            found.append(shingle)
            held += self.counts[shingle]
            if held > self.most:
                break
        return found

    def may_match(self, own: np.ndarray) -> bool:
        """Whether the SimHash of some item-sized window of ``own`` has all firm bits."""
        n = len(self.shingles)
        return len(own) <= n or bool((((_ones(own, n) > n // 2) == self.print) | ~self.firm).all(1).any())


class BenchmarkIndex:
    """The items of one block, found by their rarest shingles."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY, least_words: int = 1):
        self.similarity = similarity
        hashed = ((key, split_words([text]).hashes()) for key, text in items)
        self.items = [Item(key, words, similarity) for key, words in hashed if len(words) >= max(1, least_words)]
        rarity = Counter(s for item in self.items for s in item.counts)
        self.tables = {}
        for size in {item.size for item in self.items}:
            pairs = sorted((s, i) for i, item in enumerate(self.items) if item.size == size for s in item.looked_up(rarity))
            keys, owners = np.array([s for s, _ in pairs], np.uint64), np.array([i for _, i in pairs])
            quick = np.zeros(1 << QUICK_BITS, bool)
            quick[keys >> np.uint64(64 - QUICK_BITS)] = True
            self.tables[size] = quick, keys, owners

    def search(self, texts: list[str | None]) -> dict[tuple[int, int], tuple[float, int]]:
        """``(text number, item number)`` of each leak, with the best similarity and the window's first word."""
        words = split_words(texts)
        hashes = words.hashes()
        # Word number at which the text of each word begins and ends.
        edges = np.searchsorted(words.texts, np.arange(len(texts) + 1))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size, (quick, keys, owners) in self.tables.items():
            own = shingles(hashes, size)
            places = np.flatnonzero(quick[own >> np.uint64(64 - QUICK_BITS)])
            first, last = (np.searchsorted(keys, own[places], side) for side in ("left", "right"))
            inside = (first < last) & (places + size <= edges[words.texts[places] + 1])
            tries: dict[tuple[int, int], list[list[int]]] = {}
            for place, a, b in zip(places[inside].tolist(), first[inside].tolist(), last[inside].tolist()):
                for item in owners[a:b].tolist():
                    ranges = tries.setdefault((int(words.texts[place]), item), [])
                    # Places whose windows overlap are tried together.
                    if ranges and place < ranges[-1][1] + len(self.items[item].shingles):
                        ranges[-1][1] = place
                    else:
                        ranges.append([place, place])
            for (text, number), ranges in tries.items():
                item, low, high = self.items[number], int(edges[text]), int(edges[text + 1]) - size + 1
                for first_place, last_place in ranges:
                    begin = max(low, first_place - len(item.shingles) + 1)
                    near = own[begin : min(high, last_place + len(item.shingles))]
                    if not item.may_match(near):
                        continue
                    score, at = best_window(near.tolist(), item.counts)
                    if score >= self.similarity and score > best.get((text, number), (0.0, 0))[0]:
                        best[text, number] = score, begin + at - low
        return best


def best_window(own: list[int], item: Counter) -> tuple[float, int]:
    """The highest weighted Jaccard similarity of an item with a window of its length, and where it is."""
    n = min(item.total(), len(own))
    held = Counter(own[:n])
    common = (held & item).total()
    best = common / (n + item.total() - common), 0
    for i, (old, new) in enumerate(zip(own, own[n:]), 1):
        common -= held[old] <= item[old]
        held[old] -= 1
        held[new] += 1
        common += held[new] <= item[new]
        best = max(best, (common / (n + item.total() - common), i), key=lambda x: x[0])
    return best


def benchmark_blocks(benchmark: DataFrame, text: str = "text", similarity: float = SIMILARITY, least_words: int = 1) -> Iterator[BenchmarkIndex]:
    """The distinct item texts, known by their hash, in blocks of about ``BLOCK_CHARS`` characters; the driver holds one at a time."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).select(F.xxhash64("text"), "text").collect()
        yield BenchmarkIndex([(key, item) for key, item in rows], similarity, least_words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: every document that holds a benchmark item, and where."""
    schema = "doc_id long, item_key long, similarity double, first_word long, n_words long"
    rows, found = with_row_key(docs, doc_id, text), None
    for index in benchmark_blocks(benchmark, similarity=similarity):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts, out = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
                for a, b in passes(texts):
                    for (t, item), (score, first) in sorted(shared.value.search(texts[a:b]).items()):
                        own = shared.value.items[item]
                        out.append((ids[a + t], own.key, score, first, own.n_words))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                names = ["doc_id", "item_key", "similarity", "first_word", "n_words"]
                yield pa.record_batch([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names)

        part = rows.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    ids = benchmark.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("item_key"), F.col("item_id").cast("long").alias("item_id"))
    return found.join(ids, "item_key").select("doc_id", "item_id", "similarity", "first_word", "n_words")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least ``least_words`` words."""
    for index in benchmark_blocks(benchmark, similarity=similarity, least_words=least_words):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(texts: list[str | None], shared=shared) -> list[bool]:
            leaking = {t for t, _ in shared.value.search(texts)}
            return [t not in leaking for t in range(len(texts))]

        docs = keep_rows(docs, "text", clean)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every (document, benchmark item) pair of the corpus where the document contains the item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
