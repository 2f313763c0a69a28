"""Line, SimHash and benchmark matching against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from reelhouse.llm import decontamination as D
from reelhouse.llm.components import components
from reelhouse.llm.line_dedup import dedup_lines, drop_shared_lines, shared_lines
from reelhouse.llm.simhash_dedup import drop_near_duplicates, near_duplicates, near_links, simhash
from reelhouse.llm.words import split_words

DOCS = "doc_id long, text string"


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_shared_lines_go_from_all_but_the_largest_id(spark):
    note = "This very note stands below each of the texts, word for word"
    rows = [(i, f"own line {i}\n  {note.upper() if i % 2 else note}\t\nshort") for i in range(6)]
    rows += [(6, None), (7, ""), (8, "a\n\n "), (None, note), (0, rows[0][1])]
    out = {(r["doc_id"], r["text"]): r for r in dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert out[4, "own line 4\nshort"]["n_dropped"] == 1 and out[5, rows[5][1]]["n_dropped"] == 0
    assert out[6, None]["n_lines"] == out[7, ""]["n_lines"] == 1 and (None, note) in out
    four = spark.createDataFrame(rows[:4], DOCS)
    assert dedup_lines(four).agg({"n_dropped": "sum"}).first()[0] == 0
    assert dedup_lines(four.limit(0)).count() == 0


def test_a_line_in_every_document_is_spread_over_tasks(spark):
    footer = "This footer line stands below every single document of the site"
    docs = spark.range(0, 40_000, 1, 40).selectExpr("xxhash64(id) AS doc_id", f"concat('own line ', id, repeat(' x', 20 * int(id % 40 = 0)), '\\n{footer}') AS text")
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        lost = shared_lines(docs)
        assert lost.count() == 39_999
        lost.collect()
        assert "skew=true" in lost._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_line_columns_may_clash(spark):
    docs = spark.createDataFrame([(1, "a\nb", 7, 9)], DOCS + ", n_lines long, lost_keys long")
    row = dedup_lines(docs).first()
    assert (row["n_lines"], row["_n_lines"], row["lost_keys"]) == (7, 2, 9)
    assert drop_shared_lines(docs).columns == docs.columns


def test_links_equal_brute_force(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    for p in prints[:150]:
        for bits in (1, 2, 3, 4):
            for b in rng.sample(range(64), bits):
                p ^= 1 << b
            prints.append(p)
    prints = np.unique(np.array(prints, np.uint64))
    signed = [int(x) for x in prints.view(np.int64)]
    found = {(r["a"], r["b"]) for r in near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()}
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    assert found == {(signed[i], signed[j]) for i, j in near if signed[i] < signed[j]} and len(found) > 300


def test_components_follow_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 199), (7, 7)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = Counter(roots.values())
    assert sorted(groups.values()) == [2, 40, 61] and roots[0] == roots[60] and roots[199] == roots[200]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_cover_odd_rows(spark):
    rng = random.Random(3)
    text = prose(rng, 300)
    rows = [(9, " ".join(text)), (4, "\t".join(text).upper()), (6, " ".join(prose(rng, 300))), (2, None), (8, ""), (5, " \n"), (11, "one two"), (12, "ONE  two"), (9, " ".join(text))]
    rows.append((3, " ".join(prose(rng, 200_000))))
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicates(docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in got}
    assert len(got) == len(rows) and groups == {9: 4, 4: 4, 6: 6, 2: 2, 8: 2, 5: 2, 11: 11, 12: 11, 3: 3}
    assert simhash(None) == 0 and {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == {2, 3, 4, 6, 11}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(13)
    a, b, c, d = (" ".join(prose(rng, 200)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c.upper()), (None, d), (None, a), (3, d), (3, d)]
    left = [(r["doc_id"], r["text"].lower()) for r in drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def _best(text: str, item: str) -> float:
    own, want = (D.shingles(split_words([t]).hashes()).tolist() for t in (text, item))
    goal, best = Counter(want), 0.0
    for i in range(max(1, len(own) - len(want) + 1)):
        window = Counter(own[i : i + len(want)])
        common = (window & goal).total()
        best = max(best, common / max(1, window.total() + goal.total() - common))
    return best


def test_leaks_equal_brute_force_near_the_threshold(spark):
    rng = random.Random(11)
    items = [(i, " ".join(prose(rng, n))) for i, n in enumerate([5, 9, 16, 20, 27, 33, 40, 55, 70, 90, 140, 300])]
    docs = []
    for i, (_, item) in enumerate(items):
        words = item.split()
        for cut in range(6):
            part = words[cut // 2 : len(words) - (cut + 1) // 2]
            docs.append(" ".join([*prose(rng, 40), *part, *prose(rng, 40)]))
        for edits in (1, 2, 4):
            changed = words.copy()
            for at in rng.sample(range(len(words)), min(edits, len(words))):
                changed[at] = "changed"
            docs.append(" ".join([*prose(rng, 40), *changed, *prose(rng, 40)]))
        half = len(words) // 2
        docs.append(" ".join([*prose(rng, 30), *words[half:], *words[:half], *prose(rng, 30)]))
        docs.append(item.upper().replace(" ", "*** "))
    index = D.BenchmarkIndex(items)
    found = index.search(docs)
    want = {(d, i) for d, text in enumerate(docs) for i, (_, item) in enumerate(items) if _best(text, item) >= D.SIMILARITY}
    assert want == set(found) and all(abs(_best(docs[d], items[i][1]) - score) < 1e-9 for (d, i), (score, _) in found.items())
    assert len(want) > 60


def test_items_with_repeated_phrases_are_found_in_any_order():
    rng = random.Random(21)
    questions = [f"what is the capital of the country called {name}" for name in prose(rng, 8)]
    items = [(0, " ".join(questions)), (1, " ".join(["the same five words again"] * 9)), (2, " ".join(prose(rng, 40) * 2))]
    docs = []
    for _, item in items:
        words = item.split()
        for part in (5, 8, 20):
            pieces = [words[i : i + part] for i in range(0, len(words), part)]
            for _ in range(12):
                rng.shuffle(pieces)
                docs.append(" ".join([*prose(rng, 25), *(w for p in pieces for w in p), *prose(rng, 25)]))
        docs += [" ".join(words[: int(len(words) * share)]) for share in (0.75, 0.83, 0.9)]
    found = D.BenchmarkIndex(items).search(docs)
    want = {(d, i) for d, text in enumerate(docs) for i, item in items if _best(text, item) >= D.SIMILARITY}
    assert want == set(found) and len(want) > 30 and {i for _, i in want} == {0, 1, 2}


def test_leaking_documents_go_and_odd_ones_stay(spark):
    rng = random.Random(2)
    item = " ".join(prose(rng, 30))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    rows = [(1, f"before {item} after {item}"), (2, None), (3, ""), (4, "too short"), (None, item), (6, " ".join(prose(rng, 100_000)) + " " + item)]
    docs = spark.createDataFrame([(*r, r[0]) for r in rows], DOCS + ", item_id long")
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in D.find_leaks(docs, benchmark).collect()) == [(0, 1), (1, 1), (4, 3), (6, 1)]
    assert {r["doc_id"] for r in D.drop_leaking(docs, benchmark).collect()} == {2, 3, 4}
    assert D.find_leaks(docs, benchmark.limit(0)).count() == 0 and D.drop_leaking(docs.limit(0), benchmark).count() == 0


def test_copies_of_an_item_are_read_once_and_all_reported(spark):
    rng = random.Random(15)
    item, other = (" ".join(prose(rng, 30)) for _ in range(2))
    benchmark = spark.createDataFrame([(i, item) for i in range(20)] + [(50, other)], "item_id long, text string")
    assert sum(len(index.items) for index in D.benchmark_blocks(benchmark)) == 2
    docs = spark.createDataFrame([(1, f"see {item}"), (2, other)], DOCS)
    found = sorted((r["doc_id"], r["item_id"]) for r in D.find_leaks(docs, benchmark).collect())
    assert found == [(1, i) for i in range(20)] + [(2, 50)]
