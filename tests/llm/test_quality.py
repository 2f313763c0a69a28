"""Languages, quality rules and grades: exact parts against brute force, the rest on held-out texts.

The texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm import language_id as L
from reelhouse.llm import quality_classifier as C
from reelhouse.llm import quality_rules as Q

DOCS = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ka ro mi ten sol var lum pe".split(), "bb": "schu wer itz öl fra gen kno mü".split()}


def prose(rng: random.Random, lang: str, n: int) -> str:
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


@pytest.mark.parametrize("linked", [0, 16])
def test_forward_backward_equals_enumeration(monkeypatch, linked):
    monkeypatch.setattr(L, "LINK", 3)
    monkeypatch.setattr(L, "LINKED", linked)
    rng, lengths, k = np.random.default_rng(1), np.array([1, 7, 3, 4]), 3
    scores, moves = rng.normal(size=(15, k)), rng.normal(size=(k, k))
    belief, expected = L.posteriors(scores, lengths, moves)
    at, all_moves = 0, np.zeros((k, k))
    for n in lengths:
        total, seen, steps = 0.0, np.zeros((n, k)), np.zeros((k, k))
        for path in itertools.product(range(k), repeat=int(n)):
            weight = np.exp(sum(scores[at + i, y] for i, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            weight *= np.exp(moves[:, path[0]]).sum()
            total += weight
            seen[np.arange(n), path] += weight
            for a, b in zip(path, path[1:]):
                steps[a, b] += weight
        assert np.allclose(belief[at : at + n], seen / total)
        all_moves += steps / total
        at += n
    assert np.allclose(expected, all_moves)


def test_languages_of_documents_and_of_words_in_mixed_text(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = L.fit_language_model(spark.createDataFrame(rows, DOCS))
    new = [(i, prose(rng, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, None), (101, "", None), (102, "12 * 34", None), (104, "❤️ 5", None), (None, new[0][1], None), (103, prose(rng, "bb", 60_000), "bb")]
    got = {r["doc_id"]: r for r in L.identify(spark.createDataFrame(new + odd, DOCS), model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in new) and got[103]["lang_pred"] == "bb"
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (100, 101, 102, 104)) and got[None]["lang_pred"] == "aa"
    mixed = spark.createDataFrame([(1, f"{prose(rng, 'aa', 20)} {prose(rng, 'bb', 20)}", None)], DOCS)
    spans = [(r["lang"], r["n_words"]) for r in L.label_spans(mixed, model).orderBy("first_word").collect()]
    assert [s[0] for s in spans] == ["aa", "bb"] and abs(spans[0][1] - 20) <= 1
    kept = L.keep_identified(spark.createDataFrame(rows + odd[:4], DOCS))
    assert kept.count() == len(rows) and kept.columns == ["doc_id", "text", "lang"]
    assert L.keep_identified(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("step_cells", [L.STEP_CELLS, 1 << 18])
def test_every_language_is_learned(spark, monkeypatch, step_cells):
    monkeypatch.setattr(L, "STEP_CELLS", step_cells)
    rng = random.Random(12)
    syllables = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnoprstuvz", k=3)) for _ in range(8)] for i in range(70)}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(100 * i + j, text(lang, 60), lang) for i, lang in enumerate(syllables) for j in range(6 if i < 64 else 3)]
    syllables["long"] = ["qua", "xyl", "wok", "yqx"]
    rows.append((9999, text("long", 12_000), "long"))
    model = L.fit_language_model(spark.createDataFrame(rows, DOCS))
    assert model.documents([text(lang, 60) for lang in syllables])[0] == list(syllables)


def test_texts_that_open_in_another_language_teach_their_own():
    rng = random.Random(14)
    texts = [prose(rng, "aa", 2000) if i % 2 else f"{prose(rng, 'aa', 450)} {prose(rng, 'bb', 2500)}" for i in range(40)]
    model = L.fit(texts, ["aa" if i % 2 else "bb" for i in range(40)])
    # Without the word lists, which are made from whole texts, only the fitted letters decide.
    model.lists[:] = 0
    names = model.documents([prose(rng, lang, 60) for lang in ["aa", "bb"] * 10])[0]
    assert names == ["aa", "bb"] * 10


def test_repeated_words_equal_brute_force():
    rng = random.Random(8)
    for n in (0, 2, 3, 4, 10, 50, 400):
        words = [bytes([97 + rng.randrange(4)]) for _ in range(n)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert Q.repeated_words(words) == len(covered)


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(6)
    good = [(i, prose(rng, "aa", 120), None) for i in range(80)]
    junk = [(100 + i, " ".join(w + "###" for w in prose(rng, "aa", 120).upper().split()), None) for i in range(12)]
    odd = [(200, None, None), (201, "", None), (202, "a b", None), (203, "same words again " * 60, None), (None, good[0][1], None), (0, good[0][1], None)]
    got = {r["doc_id"]: r for r in Q.judge_quality(spark.createDataFrame(good + junk + odd, DOCS)).collect()}
    assert all(got[i]["kept"] for i, *_ in good) and not any(got[i]["kept"] for i, *_ in junk) and got[None]["kept"]
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (200, 201, 202, 203))
    text = "One two\n\n#a<b> é\none two\nOne two\n \n "
    assert Q.count_text(text)[:4] == (8, len("".join(text.split())), 3, 1)
    assert Q.judge_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_grades_are_learned_in_order(spark):
    rng = random.Random(9)

    def text(grade: int) -> str:
        words = prose(rng, "aa", 80).split()
        for word in [["awful", "nasty", "vile"], ["dull###", "bland###"], []][grade]:
            words.insert(rng.randrange(80), word)
        return " ".join(words)

    grades = [i % 3 for i in range(900)]
    texts = [text(g) for g in grades]
    model = C.fit([C.features(t) for t in texts[:600]], grades[:600])
    expected = np.array([model.tails(t).sum() for t in texts[600:]])
    means = [expected[np.array(grades[600:]) == g].mean() for g in range(3)]
    assert means[0] < means[1] < means[2] and list(model.thresholds) == sorted(model.thresholds)
    top = [model.tails(t)[-1] >= 0.5 for t in texts[600:]]
    assert np.mean([a == (g == 2) for a, g in zip(top, grades[600:])]) > 0.95
    docs = spark.createDataFrame([(1, text(2), None), (2, text(0), None), (3, None, None), (4, "", None), (None, text(2), None)], DOCS)
    assert {r["doc_id"]: r["kept"] for r in C.grade_documents(docs, model).collect()} == {1: True, 2: False, 3: False, 4: False, None: True}
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    assert not any(r["kept"] for r in C.grade_documents(docs, C.fit_grades(docs, ratings)).collect())


def test_long_texts_alone_train_the_grades(spark):
    rng = random.Random(10)
    long = lambda word: " ".join([*prose(rng, "aa", 4000).split(), word])
    docs = spark.createDataFrame([(i, long("awful") if i % 2 else long("fine"), None) for i in range(120)], DOCS)
    ratings = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, grade int")
    assert docs.where("length(text) > 20000").count() == 120
    for model in (C.fit_grades(docs, ratings), C.fit_grades(docs, ratings, max_features=100_000)):
        assert model.tails("one awful word")[-1] < model.tails("one fine word")[-1] - 0.2


def test_long_words_are_counted_in_letters():
    english, russian = "the incomprehensibility of this", "эта непреодолимость и взаимозаменяемость"
    assert C.features(russian).size and Q.count_text(english * 20)[5] % 10 == Q.count_text(russian * 20)[5] % 10 == 1
