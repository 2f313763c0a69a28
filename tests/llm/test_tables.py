"""Mixing, surrogates, tool calls, archive audit and the whole pipeline, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import pii
from reelhouse.llm.fixity import audit_replicas
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.pii import replace_personal_data, surrogates
from reelhouse.llm.tool_calls import call_levels, link_tool_calls

DOCS = "doc_id long, text string, lang string, source string"


def fill(budget: float, branches: dict) -> dict:
    """Share a budget by weight among branches (weight, room), step by step."""
    out, left = {}, dict(branches)
    while left:
        total = sum(w for w, _ in left.values())
        full = [k for k, (w, room) in left.items() if room <= budget * w / total + 1e-9]
        if not full:
            return out | {k: budget * w / total for k, (w, _) in left.items()}
        out |= {k: left[k][1] for k in full}
        budget -= sum(left.pop(k)[1] for k in full)
    return out


def test_mix_meets_budgets_computed_step_by_step(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("x" * rng.randint(1, 9)), *rng.choice([("en", "web"), ("en", "web"), ("en", "books"), ("de", "web"), (None, "news")])) for i in range(3000)]
    weights = {"lang": {"en": 1.0, "de": 5.0, "": 2.0}, "source": {"books": 3.0}}
    docs = spark.createDataFrame(rows, DOCS)
    used = mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, weights, max_epochs=2).collect()
    size, room, got, largest = defaultdict(int), defaultdict(dict), defaultdict(int), 9
    for _, text, lang, source in rows:
        size[lang or "", source] += len(text.split())
    for (lang, source), n in size.items():
        room[lang][source] = (weights["source"].get(source, 1.0), 2 * n)
    for r in used:
        got[r["lang"] or "", r["source"]] += len(r["text"].split())
    langs = fill(sum(size.values()), {k: (weights["lang"][k], sum(n for _, n in v.values())) for k, v in room.items()})
    for lang, budget in langs.items():
        for source, want in fill(budget, room[lang]).items():
            assert 0 <= int(want + 1e-6) - got[lang, source] < largest
    uses = defaultdict(set)
    for r in used:
        assert r["epoch"] not in uses[r["doc_id"]]
        uses[r["doc_id"]].add(r["epoch"])
    assert all(u == set(range(len(u))) for u in uses.values())
    again = mix_sources(docs.repartition(3), {"lang": F.col("lang"), "source": F.col("source")}, weights, max_epochs=2)
    assert sorted((r["doc_id"], r["epoch"]) for r in again.collect()) == sorted((r["doc_id"], r["epoch"]) for r in used)


def test_mix_of_odd_rows(spark):
    rows = [(1, None, "en", "a"), (2, "", None, None), (None, "one two", "en", "a"), (3, "word " * 5000, "en", "a"), (3, "word " * 5000, "en", "a")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], DOCS + ", epoch long")
    tree = {"lang": F.col("lang"), "source": F.col("source")}
    used = mix_sources(docs, tree, {}, max_epochs=1)
    assert used.columns == [*docs.columns, "_epoch"] and {r["doc_id"] for r in used.collect()} == {1, None, 3}
    assert mix_sources(docs.limit(0), tree, {}).count() == 0


def test_surrogates_keep_format_identity_and_gender(spark):
    text = "Mrs Ann Lee and Mrs Lee wrote from ann@mail.example.org or ANN@mail.example.org, +1 (663) 555-6869 or 1-663-555-6869, г-жа Иванова; 10.1.2.3"
    rows = [(1, text), (2, "Frau Lee: 4465 7583 8288 9437, 4465758382889437"), (3, None), (4, ""), (None, "ann@mail.example.org"), (1, text), (5, "plain " * 50_000)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, found string")
    out = replace_personal_data(docs, "key").collect()
    got = {r["doc_id"]: r["text"] for r in out}
    assert len(out) == len(rows) and got[3] is None and got[4] == "" and got[5] == rows[-1][1] and {r["found"] for r in out} == {"kept"}
    new = got[1]
    assert not any(x in new for x in ("Ann", "Lee", "ann@", "ANN@", "663", "Иванова", "10.1.2.3"))
    words = new.split()
    assert words[2] == words[5] and words[2].endswith("a") and words[8] == words[10].rstrip(",") == got[None] and got[2].split()[1].rstrip(":") == words[2]
    digits = lambda s: "".join(c for c in s if c.isdigit())
    phones = new.split(", ")[1].split(" or ")
    assert digits(phones[0]) == digits(phones[1]) and phones[0][0] == "+" and phones[0][3] == "("
    cards = got[2].split(": ")[1].split(", ")
    assert digits(cards[0]) == cards[1] and len(cards[0].split()) == 4
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_names_are_replaced_wherever_the_text_repeats_them(spark):
    # People made up for the test.
    rows = [
        (1, "Mrs Ann Lee wrote. Ann Lee signed (Lee's hand), Leeds and Annex stay. Lee.x@site.org"),
        (2, "Here Ann Lee has no form of address."),
        (3, "Mr Bob Lee met Mrs Ann Lee. Then Ann Lee left Bob Lee."),
        (4, "Mrs Lee's house. Lee, d'Ann"),
    ]
    out = {r["doc_id"]: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    ann, lee = out[1]["text"].split()[1:3]
    mail = out[1]["text"].split()[-1]
    assert out[1]["text"] == f"Mrs {ann} {lee} wrote. {ann} {lee} signed ({lee}'s hand), Leeds and Annex stay. {mail}"
    assert mail.endswith("@example.org") and out[1]["n_replaced"] == 4 and "Lee" not in (ann, lee)
    assert out[2]["text"] == f"Here {ann} {lee} has no form of address." and out[2]["n_replaced"] == 1
    bob, his = out[3]["text"].split()[1:3]
    assert out[3]["text"] == f"Mr {bob} {his} met Mrs {ann} {lee}. Then {ann} {lee} left {bob} {his}." and his != lee
    assert out[4]["text"] == f"Mrs {lee}'s house. {lee}, d'Ann"


def test_introduced_names_are_found_in_all_texts(spark):
    # People made up for the test.
    rows = [
        (1, "Hello, my name is Eva Maria Stone. Stone lives in New York."), (2, "Yesterday Maria Stone called."), (3, "Mrs Eva Hill"), (4, "Miss New York smiled."),
        (5, "Меня зовут Иван Петров"), (6, "με λένε Νίκος Παππάς"), (7, "κυρία Παππάς"), (8, "my name is irrelevant"), *((i, f"New York has {i} parks.") for i in range(20, 40)),
    ]
    out = {r["doc_id"]: r["text"] for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    eva, maria, stone = out[1].removesuffix(". ").split()[4:7]
    assert out[1] == f"Hello, my name is {eva} {maria} {stone} {stone[:-1]} lives in New York."
    assert out[2] == f"Yesterday {maria} {stone[:-1]} called." and out[3].split()[1] == eva
    assert {eva, maria, stone[:-1]}.isdisjoint({"Eva", "Maria", "Stone"}) and eva[-1] == maria[-1] == stone[-2] == "a"
    ivan, petrov = out[5].removeprefix("Меня зовут ").split()
    assert ivan.endswith("ри") and petrov.endswith("ри") and ivan != petrov
    nikos, pappas = out[6].removeprefix("με λένε ").split()
    assert nikos.endswith("ρα") and out[7] == f"κυρία {pappas}"
    assert all(out[i] == text for i, text in rows if i == 8 or i >= 20)


def test_texts_with_many_addresses_are_replaced_in_full(spark):
    # Addresses made up for the test.
    text = " ".join(f"user{i}@mail.example.org" for i in range(30_000))
    row = replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert row["n_replaced"] == 30_000 == len(set(row["text"].split())) and "user" not in row["text"]


def test_surrogates_stay_distinct_where_room_is_short(spark):
    forms = [("number", f"{i:03d}") for i in range(0, 1000, 3)]
    found = surrogates(spark.createDataFrame(forms, "kind string, form string"), "key").collect()
    new = {r["surrogate"] for r in found}
    assert len(found) == len(new) == len(forms) and not new & {f for _, f in forms}


def test_room_for_names_and_addresses_grows_with_the_draws(spark, monkeypatch):
    monkeypatch.setitem(pii.SYLLABLES, "latin", (["ba"], "a", "o"))
    draws = spark.range(9).selectExpr("explode(array('name f', 'ip')) AS kind", "'x' AS form", "int(id) AS attempt")
    new = defaultdict(list)
    for r in draws.withColumn("surrogate", pii._surrogate("key")).orderBy("attempt").collect():
        new[r["kind"]].append(r["surrogate"])
    assert new["name f"] == [f"Ba{'ba' * (3 + i // 3)}ra" for i in range(9)]
    first = [int(a.split(".")[0]) for a in new["ip"]]
    assert first[:3] == [10] * 3 and all(240 <= x < 256 for x in first[3:6]) and all(256 <= x < 1000 for x in first[6:])


def test_tool_calls_are_linked_ordered_and_validated(spark):
    call = lambda i, args, name="add": ("c", i, "tool_call", json.dumps({"id": f"k{i}", "name": name, "arguments": args}))
    answer = lambda i, content, turn=50: ("c", turn, "tool_result", json.dumps({"id": f"k{i}", "content": content}))
    rows = [
        call(1, {"b": 2, "a": "$result:k5"}), call(2, {"a": 1, "b": "two"}), call(3, {"a": 1, "z": 0}), call(4, {}, "other"), call(5, {"a": 1, "b": 2}),
        call(6, {"a": "$result:k1", "b": 1}), call(7, {"a": "$result:k8", "b": 1}), call(8, {"a": "$result:k7", "b": 1}),
        answer(5, {"y": 1, "x": [1, 2]}), answer(5, "later", 60), answer(99, "orphan"), ("c", 70, "tool_call", "{broken"), ("c", None, "tool_call", None), (None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {r["call_id"]: r for r in link_tool_calls(messages, {"add": {"a": ("integer", True), "b": ("integer", True)}}).collect()}
    assert {k: r["level"] for k, r in got.items()} == {"k1": 1, "k2": 0, "k3": 0, "k4": 0, "k5": 0, "k6": 2, "k7": None, "k8": None}
    assert got["k2"]["problems"] == ["b: not integer"] and got["k3"]["problems"] == ["b: missing", "z: unexpected"] and got["k4"]["problems"] == ["unknown tool"]
    assert got["k1"]["problems"] == [] and not got["k1"]["answered"]
    assert got["k5"]["exchange"] == '{"arguments":{"a":1,"b":2},"id":"k5","name":"add","result":{"x":[1,2],"y":1}}'
    assert link_tool_calls(messages.limit(0), {}).count() == 0


def plain_levels(needs: set[tuple[str, str]]) -> dict[str, int | None]:
    """Levels by settling, again and again, every call whose needs are settled."""
    callers = {c for c, _ in needs}
    levels = {n: 0 for _, n in needs if n not in callers}
    while ready := {c for c in callers - levels.keys() if all(n in levels for d, n in needs if d == c)}:
        levels |= {c: 1 + max(levels[n] for d, n in needs if d == c) for c in ready}
    return {c: levels.get(c) for c in callers}


def test_levels_equal_plain_settling(spark):
    rng = random.Random(3)
    graphs = {
        "chain": {(f"k{i}", f"k{i - 1}") for i in range(1, 70)},
        "circle": {(f"k{i}", f"k{(i + 1) % 7}") for i in range(7)} | {("before", "k3"), ("k9", "leaf"), ("both", "before"), ("both", "k9"), ("self", "self")},
        "two circles": {("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a"), ("d", "e"), ("f", "e")},
        "ladder": {(f"k{i}", f"k{i - j}") for i in range(2, 9) for j in (1, 2)},
    }
    for n in range(12):
        graphs[f"random {n}"] = {(f"k{a}", f"k{b}") for a, b in ((rng.randrange(20), rng.randrange(20)) for _ in range(rng.randrange(5, 25))) if a > b or n % 3 == 0}
    rows = [(g, *need) for g, needs in graphs.items() for need in needs]
    needs = spark.createDataFrame([*rows, *rows[:9]], "conv_id string, call_id string, needed string")
    got = defaultdict(dict)
    for r in call_levels(needs).collect():
        got[r["conv_id"]][r["call_id"]] = r["level"]
    assert got == {g: plain_levels(needs) for g, needs in graphs.items() if needs}
    assert call_levels(needs.limit(0)).count() == 0


def test_results_keep_their_json_type(spark):
    # Results made up for the test.
    contents = ["42", 42, "007", 1.5, True, "true", None, [1, "1"], {"b": "2", "a": None}, "", 'say "hi"\n', "{}", "long " * 50_000]
    rows = [("c", i, role, json.dumps({"id": f"k{i}", **body})) for i, x in enumerate(contents) for role, body in (("tool_call", {"name": "t", "arguments": {}}), ("tool_result", {"content": x}))]
    linked = link_tool_calls(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"), {"t": {}}).collect()
    got = {r["turn"]: json.loads(r["exchange"])["result"] for r in linked if r["answered"]}
    assert {i: (type(x), x) for i, x in got.items()} == {i: (type(x), x) for i, x in enumerate(contents)}


def test_audit_finds_exactly_the_damaged_records(spark):
    rng = random.Random(7)
    good = [(f"f{i % 3}", i * 300_007, rng.randbytes(50)) for i in range(400)] + [("f0", 5, None), (None, 1, b"x")]
    bad = list(good)
    bad[10] = (*good[10][:2], b"altered")
    lost, extra = bad.pop(200), ("f9", 0, b"new")
    schema = "archive string, offset long, record binary"
    a, b = spark.createDataFrame(good, schema), spark.createDataFrame([*bad, extra], schema)
    found = {(r["archive"], r["offset"]): r["fault"] for r in audit_replicas(a, b).collect()}
    assert found == {good[10][:2]: "altered", lost[:2]: "missing in b", ("f9", 0): "missing in a"}
    assert audit_replicas(a, a).count() == 0 and audit_replicas(a.limit(0), a.limit(0)).count() == 0


def test_audit_counts_records_that_share_an_offset(spark):
    schema = "archive string, offset long, record binary"
    rows = [("f", 0, b"one")] * 3000 + [("f", 0, b"two"), ("f", 9, b"x")]
    a, more = spark.createDataFrame(rows, schema), spark.createDataFrame([("f", 0, b"one")], schema)
    assert audit_replicas(a, a.orderBy("record")).count() == 0
    found = audit_replicas(a, a.union(more)).collect()
    assert [(r["offset"], r["fault"]) for r in found] == [(0, "altered")]
    lone = audit_replicas(a, a.where("offset = 0")).collect()
    assert [(r["offset"], r["digest_a"]) for r in lone] == [(9, hashlib.sha256(b"x").hexdigest())]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline_keeps_columns_and_removes_copies_and_leaks(spark, folder):
    import os

    import corpus_pipeline
    from reelhouse.llm.decontamination import benchmark_leaks

    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = corpus_pipeline.run(spark, root)
    assert mixed.columns == [*docs.columns, "epoch"] and mixed.count() > 0
    leaks = {r["doc_id"] for r in benchmark_leaks(spark, root).collect()}
    assert leaks and not leaks & {r["doc_id"] for r in mixed.select("doc_id").collect()}
