"""Tell well-formed documents from junk by rules whose reliability is learned without labels.

Seven rules look at counts of each text. Each votes ``good``, ``bad`` or abstains when its count is in
between. Expectation-maximisation over the vote patterns of all documents estimates how often each
rule votes what on good and on bad documents, and from that each pattern's probability of being good.
This probability, not a demand that all rules pass, decides. There are at most 3**7 patterns, so the
driver works on a small table of counts whatever the size of the corpus.

Two plain conditions come first: a text of under 50 words, or with over half its words in repeated
three-word windows, is never kept.

Defined results: a null text has no words, so it fails the first condition; rows that repeat an id
get a row each; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_row_key
from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?…。！？؟।"
#: A word as ordinary prose has it: letters, maybe joined by ' or -, then at most one mark.
PLAIN_WORD = re.compile(rb"[\"'(]?(?:[A-Za-z]|[\x80-\xff])+(?:['-](?:[A-Za-z]|[\x80-\xff])+)*[\"')]?[.,;:!?]?[\"')]?\Z")
#: Per rule: its count as a share, then bounds. A share up to the first is good, from the second on bad.
RULES = {
    "symbols": (0.02, 0.1),
    "capitals": (0.15, 0.4),
    "odd_words": (0.1, 0.3),
    "repeated_words": (0.15, 0.3),
    "repeated_lines": (0.05, 0.25),
    "few_sentences": (0.4, 0.8),
    "long_words": (0.05, 0.2),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Added to every vote count in the estimate, so that no probability is zero.
SMOOTHING = 1.0


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
    windows = (h[:-2] * a ^ (h[:-2] >> np.uint64(29))) + (h[1:-1] * b ^ (h[1:-1] >> np.uint64(31))) * a + h[2:] * b
    order = np.argsort(windows)
    equal = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(words), bool)
    found = np.concatenate([order[1:][equal], order[:-1][equal]])
    for i in range(3):
        twice[found + i] = True
    return int(twice.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The five counts of a text and its votes, one decimal digit for each rule (0 abstains, 1 good, 2 bad)."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    joined = b"".join(words).decode()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n_symbols, n_dup, n_repeat = sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
    kinds = dict.fromkeys(words, 0)
    plain = {w for w in kinds if PLAIN_WORD.match(w)}
    ends = sum(map(text.count, SENTENCE_ENDS))
    upper = len(re.findall(rb"[A-Z]", raw))
    letters = upper + len(re.findall(rb"[a-z]", raw))
    share = {
        "symbols": n_symbols / max(n, 1),
        "capitals": upper / max(letters, 1),
        "odd_words": sum(w not in plain for w in words) / max(n, 1),
        "repeated_words": n_repeat / max(n, 1),
        "repeated_lines": n_dup / max(len(lines), 1),
        "few_sentences": 1 - min(1.0, 40 * ends / max(n, 1)),
        "long_words": sum(len(w) > 30 and len(w.decode()) > 30 for w in words) / max(n, 1),
    }
    votes = 0
    for rule, (good, bad) in RULES.items():
        votes = votes * 10 + (1 if share[rule] <= good else 2 if share[rule] >= bad else 0)
    return n, len(joined), n_symbols, n_dup, n_repeat, votes


def estimate(patterns: dict[int, int], rounds: int = 200) -> tuple[dict[int, float], dict[str, dict[str, float]]]:
    """Each vote pattern's probability of being good, and how often each rule votes rightly.

    ``patterns`` counts the documents per pattern. The start takes a document for bad if more than a
    quarter of its votes say so; each round then re-estimates the rules and the documents in turn.
    """
    if not patterns:
        return {}, {}
    keys, weight = sorted(patterns), np.array([patterns[k] for k in sorted(patterns)], float)
    votes = np.array([[int(d) for d in f"{k:0{len(RULES)}d}"] for k in keys])
    hot = np.eye(3)[votes]
    bad = np.where((votes == 2).sum(1) > 0.25 * np.maximum((votes > 0).sum(1), 1), 0.95, 0.05)
    for _ in range(rounds):
        likely, prior = [], []
        for belief in (1 - bad, bad):
            seen = np.einsum("p,prv->rv", belief * weight, hot) + SMOOTHING
            likely.append(np.log(seen / seen.sum(1, keepdims=True)))
            prior.append(np.log((belief * weight).sum() + SMOOTHING))
        good_score, bad_score = (np.einsum("prv,rv->p", hot, x) + p for x, p in zip(likely, prior))
        new = 1 / (1 + np.exp(np.clip(good_score - bad_score, -700, 700)))
        moved, bad = np.abs(new - bad).max(), new
        if moved < 1e-9:
            break
    right = {r: {"good": float(np.exp(likely[0][i, 1])), "bad": float(np.exp(likely[1][i, 2]))} for i, r in enumerate(RULES)}
    return {k: float(1 - b) for k, b in zip(keys, bad)}, right


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the five counts, ``base_failed``, ``kept`` and ``p_good``."""
    names = ["doc_id", *COUNTS, "votes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names) - 1))], names)

    checkpoint_root(docs.sparkSession)
    counted = with_row_key(docs, doc_id, text).mapInArrow(run, ", ".join(f"{n} long" for n in names)).checkpoint()
    counted = counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    )
    patterns = {r[0]: r[1] for r in counted.where("n_words > 0").groupBy("votes").count().collect()}
    good, _ = estimate(patterns)
    table = docs.sparkSession.createDataFrame([*good.items()], "votes long, p_good double")
    return counted.join(F.broadcast(table), "votes", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.coalesce("p_good", F.lit(0.0)) >= 0.5)).alias("kept"),
        F.coalesce("p_good", F.lit(0.0)).alias("p_good"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return judge_quality(read_table(spark, root, "documents"))
