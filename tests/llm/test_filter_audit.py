"""The filter audit against running every order over the documents; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from reelhouse.llm.filter_audit import filter_interactions


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, list[int]]:
    """The same counts by applying the filters one after the other, in each order."""
    fails = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text))
        own += "D" * bool(re.search("[#$%&*|]", text)) + "E" * any(j < i and (t or "") == text for j, t, _ in docs)
        fails.append((source or "", set(own), *labels.get(i, (None, None))))
    out, removals = {}, Counter()
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [f for f in fails if f[0] == part], []
            for step, name in enumerate(order, 1):
                lost = [f for f in left if name in f[1]]
                redundant = sum(name in f[1] for f in gone)
                left, gone = [f for f in left if name not in f[1]], gone + lost
                removals[part, name] += len(lost)
                unique = sum(f[0] == part and f[1] == {name} for f in fails)
                out[part, order, step] = [len(left), len(lost), redundant, unique, sum(f[2] == 1 for f in lost), sum(f[3] == 1 for f in lost)]
    return {key: [*row, removals[key[0], key[1][key[2] - 1]]] for key, row in out.items()}


def write_corpus(spark, folder: str, docs: list[tuple], labels: dict[int, tuple]) -> None:
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, part string").write.parquet(f"{folder}/documents.parquet")
    rows = [(i, *pair) for i, pair in labels.items()]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_step_equals_running_the_filters(spark, tmp_path):
    rng = random.Random(4)
    made = [None, "", " \n", "é" * 30]
    for _ in range(60):
        words = [rng.choice(("word", "Wort", "MOT", "a|b", "слово")) + str(rng.randrange(rng.choice((5, 900)))) for _ in range(rng.choice((20, 49, 50, 90)))]
        made.append(rng.choice((" ", "\n", "  ")).join(w if rng.random() < 0.9 else w.lower() for w in words))
    docs = [(i, rng.choice(made), rng.choice((None, "", "web", "books"))) for i in range(200)]
    docs.append((500, "word " * 100_000, "web"))
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i in range(0, 300, 2)}
    write_corpus(spark, str(tmp_path), docs, labels)
    got = {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in filter_interactions(spark, str(tmp_path)).collect()}
    assert got == plain_audit(docs, labels) and len(got) == 3 * 600


def test_repeated_and_missing_ids(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(60))
    write_corpus(spark, str(tmp_path / "a"), [(1, text, "a"), (1, text, "a"), (None, text, "a"), (None, text, "a"), (2, text, "a")], {})
    rows = filter_interactions(spark, str(tmp_path / "a")).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(r["kept"], r["removed"], r["shapley"]) for r in rows] == [(4, 1, 120)]
    write_corpus(spark, str(tmp_path / "b"), [], {})
    assert filter_interactions(spark, str(tmp_path / "b")).count() == 0
