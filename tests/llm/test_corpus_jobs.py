"""The jobs over a whole stored corpus, against plain Python versions that look at every document and pair."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from reelhouse.llm.language_id import document_languages
from reelhouse.llm.line_dedup import line_dedup_digest
from reelhouse.llm.quality_rules import document_quality
from reelhouse.llm.simhash_dedup import near_duplicate_groups

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LANGUAGES = {"en": "the river was over there and with that", "de": "der Fluß war über dort und mit dem", "ru": "река была там и с этим над"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str | None]]:
    """Documents made up for the tests: prose, edited copies, shared lines, and odd, empty and long texts."""
    rng = random.Random(11)
    vocabulary = {lang: [*words.split(), *("".join(rng.sample(words.replace(" ", ""), 6)) for _ in range(400))] for lang, words in LANGUAGES.items()}
    shared = ["This footer stands below very many documents of the site", "  THIS footer stands below very many documents of the SITE\t", "Short shared line", "ÄÖ" * 20, "äö" * 20]
    rows: list[tuple] = []
    for i in range(0, 240, 2):
        lang = rng.choice([*LANGUAGES])
        words = [rng.choice(vocabulary[lang]) for _ in range(rng.choice([1, 3, 40, 50, 120, 400]))]
        lines = [" ".join(words[j:j + 17]) for j in range(0, len(words), 17)]
        for _ in range(rng.randrange(4)):
            lines.insert(rng.randrange(len(lines) + 1), rng.choice([*shared, "", lines[0], "a # b $ & | <x>"]))
        rows.append((i, "\n".join(lines), lang if i % 7 else None))
    for i in range(0, 120, 4):
        words = rows[i][1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append((1001 + i, " ".join(words), rows[i][2]))
    odd = [None, None, "", " \n\t ", "12 34 !", "same same same same same same", "one two", "ONE two", "one\x0btwo\x85 three four", "\n\n", "a\r\nb", "😀 " * 60, "word of a long text " * 40_000]
    rows += [(2000 + i, text, None) for i, text in enumerate(odd)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder, {r[0]: r[1] for r in rows}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    ones = [0] * 64
    for shingle, n in Counter(shingles).items():
        h = xxhash.xxh64_intdigest(shingle.encode(), 42)
        for bit in range(64):
            ones[bit] += n * (h >> bit & 1)
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def test_groups_equal_comparing_all_pairs(spark, corpus):
    folder, docs = corpus
    prints = {i: plain_fingerprint(text) for i, text in docs.items()}
    least = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            best = min(least[b] for b in docs if (prints[a] ^ prints[b]).bit_count() <= 3)
            if best < least[a]:
                least[a], changed = best, True
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", least[i]) for i in docs}
    assert len(set(least.values())) < len(docs) - 10


def test_line_digests_equal_counting_every_line(spark, corpus):
    folder, docs = corpus
    holders: dict[str, set[int]] = {}
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line.strip(BLANK)), set()).add(i)
    goes = lambda line, i: len(k := lower(line.strip(BLANK))) >= 40 and len(holders[k]) >= 5 and i != max(holders[k])
    expected = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not goes(line, i)]
        expected[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in line_dedup_digest(spark, folder).collect()}
    assert got == expected and sum(dropped for _, dropped, _ in got.values()) > 20


def plain_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_equal_plain_ones(spark, corpus):
    folder, docs = corpus
    rows = document_quality(spark, folder).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in rows}
    assert got == {i: plain_counts(text) for i, text in docs.items()}
    assert not any(r["kept"] and r["base_failed"] for r in rows) and any(r["kept"] for r in rows)


def test_languages_are_learned_from_the_other_documents(spark, corpus):
    folder, docs = corpus
    rows = {r["doc_id"]: r for r in document_languages(spark, folder).collect()}
    assert {i: r["held_out"] for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}
    assert {i for i, r in rows.items() if r["lang_pred"] == "und"} == {i for i, text in docs.items() if not any(map(str.isalpha, text or ""))}
    assert {r["lang_pred"] for r in rows.values()} == {*LANGUAGES, "und"} and all(0 <= r["score"] <= 1 for r in rows.values())
