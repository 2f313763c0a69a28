"""Language of every word and document by a linear-chain conditional random field.

Each word is scored by its letters (pairs and triples of neighbouring letters, with the word's edges
counted as letters), its affixes (first and last three letters) and its place in word lists learned
per language. Learned transition weights join neighbouring words, and forward-backward gives each
word's probability of each language, so a text that switches language is labelled word by word. A
document's language is the one with the highest mean probability over its words.

The model learns from documents with a known language, and it learns every language that occurs among
them. The driver fits it on a sample of about ``docs_per_language`` documents for each language, drawn by
a hash of id and text. Of each text it takes at most ``pieces_per_text`` pieces of 4 to 29 words, from
random places of the whole text, and joins them at random, so that the transitions see texts that switch.
Prediction reads only the text. The tables are equally long for any number of languages, so the fit takes about 4 MB of the
driver's memory for each language, and the model 1.3 MB in each Python worker.

Defined results: a null text or one without a letter is ``und`` with score 0; with no labelled
document at all every text is ``und``; repeated rows get equal results; an empty table gives an
empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import PASS_CHARS, passes, with_row_key
from reelhouse.llm.words import Words, mixed, split_words
from reelhouse.sources.tables import read_table

UNKNOWN = "und"
#: Hashed weights for letter groups and affixes, and cells of the word lists, for each language.
FEATURES, CELLS = 1 << 16, 1 << 18
#: Words in each learned word list.
LISTED = 2000
#: Words of a text that are handled as one link of the chain.
LINK = 32
#: Up to so many languages a chain is passed link by link, which costs their cube; beyond, word by word.
LINKED = 16
#: Of a longer text the fit sees parts of this length in total, from as many places all over it; prediction has no such limit.
FIT_CHARS, FIT_PLACES = 50_000, 10
#: Words times languages of one step of the fit.
STEP_CELLS = 1 << 22


def letter_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(feature, word)`` numbers of all letter groups and affixes."""
    codes, starts, lengths = words.codes, words.starts, words.lengths
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    word = np.repeat(np.arange(len(starts)), lengths)
    before, after = np.roll(codes, 1), np.roll(codes, -1)
    before[starts] = 0
    after[starts + lengths - 1] = 0
    wide = np.uint64(1 << 21)
    pairs = (before * wide + codes) * wide + np.uint64(1 << 20)
    triples = (before * wide + codes) * wide + after
    end = starts + lengths - 1

    def affix(first: np.ndarray, step: int, kind: int) -> np.ndarray:
        second, third = (codes[np.clip(first + i * step, 0, len(codes) - 1)] * (lengths > i) for i in (1, 2))
        return ((codes[first] * wide + second) * wide + third) ^ np.uint64(kind << 61)

    every = np.concatenate([pairs, triples, affix(starts, 1, 1), affix(end, -1, 2)])
    own = np.arange(len(starts))
    return (mixed(every) % np.uint64(FEATURES)).astype(np.int64), np.concatenate([word, word, own, own])


def posteriors(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact forward-backward over many chains at once.

    ``scores`` (words, languages) and ``moves`` (languages, languages) are log weights, ``lengths`` the
    words of each chain. Returns each word's probabilities and the expected number of each move.
    """
    weight = np.exp(scores - scores.max(1, keepdims=True))
    move = np.exp(moves - moves.max())
    alpha, beta = (_by_link if scores.shape[1] <= LINKED else _by_word)(weight, lengths, move)
    inner = np.ones(len(weight), bool)
    inner[np.cumsum(lengths) - lengths] = False
    now = np.flatnonzero(inner)
    before, after = alpha[now - 1], weight[now] * beta[now]
    total = ((before @ move) * after).sum(1, keepdims=True)
    return _norm(alpha * beta), move * ((before / total).T @ after)


def _norm(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def _by_word(weight: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's forward and backward message; all chains take a step together."""
    order = np.argsort(-lengths, kind="stable")
    begin, falling = (np.cumsum(lengths) - lengths)[order], -lengths[order]
    at = lambda t: begin[: np.searchsorted(falling, -t)] + t
    alpha, beta = np.empty_like(weight), np.full_like(weight, 1 / weight.shape[1])
    alpha[begin] = _norm(move.sum(0) * weight[begin])
    longest = int(lengths.max(initial=0))
    for now in map(at, range(1, longest)):
        alpha[now] = _norm((alpha[now - 1] @ move) * weight[now])
    for now in map(at, range(longest - 1, 0, -1)):
        beta[now - 1] = _norm((weight[now] * beta[now]) @ move.T)
    return alpha, beta


def _by_link(weight: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same messages, with each chain cut into links of ``LINK`` words.

    The matrix of a link carries a message from its one side to the other, so only links, not words, are
    passed one after the other.
    """
    k = weight.shape[1]
    links = -(-lengths // LINK)
    chain = np.repeat(np.arange(len(lengths)), links)
    rank = np.arange(len(chain)) - np.repeat(np.cumsum(links) - links, links)
    begin = np.repeat(np.cumsum(lengths) - lengths, links) + rank * LINK
    size = np.minimum(lengths[chain] - rank * LINK, LINK)
    real = np.arange(LINK) < size[:, None]
    index = np.where(real, begin[:, None] + np.arange(LINK), 0)
    w = weight[index]
    carry = np.broadcast_to(np.eye(k), (len(chain), k, k)).copy()
    for t in range(LINK):
        ahead = (carry @ move) * w[:, t, None, :]
        carry = np.where(real[:, t, None, None], ahead / ahead.sum((1, 2), keepdims=True), carry)
    order = np.argsort(rank, kind="stable")
    steps = np.split(order, np.cumsum(np.bincount(rank))[:-1]) if len(rank) else []
    into, back = np.full((len(chain), k), 1 / k), np.full((len(chain), k), 1 / k)
    for now in steps[1:]:
        into[now] = _norm(np.einsum("ni,nij->nj", into[now - 1], carry[now - 1]))
    for now in steps[:0:-1]:
        back[now - 1] = _norm(np.einsum("nij,nj->ni", carry[now], back[now]))
    alpha, beta = np.empty_like(weight), np.empty_like(weight)
    a, b = into, back
    for t in range(LINK):
        a = np.where(real[:, t, None], _norm((a @ move) * w[:, t]), a)
        alpha[index[real[:, t], t]] = a[real[:, t]]
    for t in reversed(range(LINK)):
        beta[index[real[:, t], t]] = b[real[:, t]]
        b = np.where(real[:, t, None], _norm((w[:, t] * b) @ move.T), b)
    return alpha, beta


@dataclass
class LanguageModel:
    """``letters`` (features, languages), ``lists`` (word-list cells, languages) and ``moves`` are log weights."""

    languages: list[str]
    letters: np.ndarray
    lists: np.ndarray
    moves: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        feature, word = letter_features(words)
        scores = self.lists[(words.hashes() % np.uint64(len(self.lists))).astype(np.int64)].astype(float)
        for k in range(len(self.languages)):
            scores[:, k] += np.bincount(word, self.letters[feature, k], len(scores))
        return scores

    def passes(self, texts: list[str | None]) -> Iterator[tuple[int, int]]:
        """Ranges of texts to label at once: the more languages, the fewer texts."""
        return passes(texts, PASS_CHARS * 4 // max(4, len(self.languages)))

    def label(self, texts: list[str | None]) -> tuple[Words, np.ndarray]:
        """The words of the texts and each word's probability of each language."""
        words = split_words(texts, digits=False)
        if not len(words.starts):
            return words, np.empty((0, len(self.languages)))
        lengths = np.bincount(words.texts)
        return words, posteriors(self.word_scores(words), lengths[lengths > 0], self.moves)[0]

    def documents(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text: its language, that language's mean probability, and the share of words labelled otherwise."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        words, belief = self.label(texts)
        n = np.bincount(words.texts, minlength=len(texts))
        mean = np.stack([np.bincount(words.texts, b, len(texts)) for b in belief.T], 1) / np.maximum(n, 1)[:, None]
        best = mean.argmax(1)
        other = np.bincount(words.texts, belief.argmax(1) != best[words.texts], len(texts)) / np.maximum(n, 1)
        # A mark alone, as in many emoji, makes a word but no letter.
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        names = [self.languages[b] if m else UNKNOWN for b, m in zip(best, lettered)]
        return names, np.clip(mean.max(1), 0, 1) * lettered, other * lettered


def fit(texts: list[str], labels: list[str], pieces_per_text: int = 24, rounds: int = 30, rate: float = 0.15, shrink: float = 1e-4, seed: int = 7) -> LanguageModel:
    """Fit the field by maximum likelihood over randomly joined pieces of the texts.

    Adam takes ``rounds`` steps on the whole sample. With many languages a step takes a part of it, and
    there are as many steps as it needs to see every part.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((CELLS, 0)), np.zeros((0, 0)))
    k, random = len(languages), np.random.default_rng(seed)
    code = np.searchsorted(languages, labels)
    listed = np.zeros((CELLS, k), np.float32)
    for i in range(k):
        own_words = split_words([texts[t] for t in np.flatnonzero(code == i)], digits=False)
        seen = np.bincount((own_words.hashes() % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        top = np.argsort(-seen, kind="stable")[:LISTED]
        listed[top[seen[top] > 1], i] = 1
    pieces = []
    for text, own in zip(texts, code):
        split = text.split()
        edges = np.append(0, np.cumsum(random.integers(4, 30, len(split) // 4 + 1)))
        edges = edges[edges < len(split)].tolist() + [len(split)]
        for i in random.permutation(len(edges) - 1)[:pieces_per_text]:
            pieces.append((" ".join(split[edges[i] : edges[i + 1]]), own))
    pieces = [pieces[i] for i in random.permutation(len(pieces))]
    parts = -(-sum(len(p.split()) for p, _ in pieces) * k // STEP_CELLS) or 1

    @lru_cache(1)
    def part(number: int) -> tuple[np.ndarray, ...]:
        """Chains of four pieces each: their features, word-list cells, languages, lengths and moves."""
        chains = -(-len(pieces) // 4)
        some = pieces[chains * number // parts * 4 : chains * (number + 1) // parts * 4]
        words = split_words([p for p, _ in some], digits=False)
        truth = np.array([own for _, own in some], np.int64)[words.texts]
        lengths = np.bincount(words.texts // 4)
        lengths = lengths[lengths > 0]
        inner = np.ones(len(truth), bool)
        inner[np.cumsum(lengths) - lengths] = False
        now = np.flatnonzero(inner)
        seen_moves = np.zeros((k, k))
        np.add.at(seen_moves, (truth[now - 1], truth[now]), 1)
        return *letter_features(words), (words.hashes() % np.uint64(CELLS)).astype(np.int64), truth, lengths, seen_moves

    values = [np.zeros((FEATURES, k)), np.zeros((k, k)), np.zeros((k, k))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, -(-rounds // parts) * parts + 1):
        feature, word, cell, truth, lengths, seen_moves = part(step % parts)
        if not len(truth):
            continue
        letters, lists, moves = values
        scores = listed[cell] @ lists + np.stack([np.bincount(word, letters[feature, i], len(truth)) for i in range(k)], 1)
        wrong, expected = posteriors(scores, lengths, moves)
        wrong[np.arange(len(truth)), truth] -= 1
        wrong /= len(truth)
        slopes = [
            np.stack([np.bincount(feature, wrong[word, i], FEATURES) for i in range(k)], 1),
            listed[cell].T @ wrong,
            (expected - seen_moves) / len(truth),
        ]
        for v, g, m, s in zip(values, slopes, first, second):
            g += shrink * v / len(texts)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    letters, lists, moves = values
    return LanguageModel(languages, letters.astype(np.float32), listed @ lists.astype(np.float32), moves)


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 150, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", pieces_per_text: int = 24
) -> LanguageModel:
    """Fit on about ``docs_per_language`` documents of each language, and at least one; ``pieces_per_text`` pieces of each."""
    draw = F.xxhash64(F.lit("language sample"), F.col(doc_id), F.col(text)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), draw.alias("draw"))
    bounds = known.groupBy("lang").agg(F.greatest(F.min("draw"), docs_per_language / F.count("*")).alias("bound"))
    stretch, part = F.floor(F.length("text") / FIT_PLACES), FIT_CHARS // FIT_PLACES
    start = lambda i: i * stretch + F.pmod(F.xxhash64(i, F.col("doc_id"), F.length("text")), F.greatest(stretch - part + 1, F.lit(1))) + 1
    parts = F.transform(F.sequence(F.lit(0), F.lit(FIT_PLACES - 1)), lambda i: F.substring("text", start(i).cast("int"), F.lit(part)))
    seen = F.when(F.length("text") <= FIT_CHARS, F.col("text")).otherwise(F.array_join(parts, "\n"))
    rows = known.join(F.broadcast(bounds), "lang").where("draw <= bound")
    rows = rows.select("doc_id", seen.alias("text"), "lang").distinct().collect()
    rows = sorted(rows, key=lambda r: (str(r[0]), r[1], r[2]))
    return fit([r[1] for r in rows], [r[2] for r in rows], pieces_per_text)


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, other_share``; the last is the share of words in another language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores, others = [], [], []
            for a, b in shared.value.passes(texts):
                found = shared.value.documents(texts[a:b])
                names += found[0]
                scores += found[1].tolist()
                others += found[2].tolist()
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(others, pa.float64())]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "other_share"])

    return with_row_key(docs, doc_id, text).mapInArrow(run, "doc_id long, lang_pred string, score double, other_share double")


def label_spans(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, first_word, n_words, lang``: the runs of words in one language, for code-switched text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, out = batch.column(0).to_pylist(), batch.column(1).to_pylist(), ([], [], [], [])
            for a, b in shared.value.passes(texts) if shared.value.languages else ():
                words, belief = shared.value.label(texts[a:b])
                best = belief.argmax(1)
                change = np.ones(len(best), bool)
                change[1:] = (best[1:] != best[:-1]) | (words.texts[1:] != words.texts[:-1])
                at = np.flatnonzero(change)
                first = np.searchsorted(words.texts, words.texts[at])
                out[0].extend(ids[a + t] for t in words.texts[at])
                out[1].extend((at - first).tolist())
                out[2].extend(np.diff(np.append(at, len(best))).tolist())
                out[3].extend(shared.value.languages[x] for x in best[at])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(out, kinds)], ["doc_id", "first_word", "n_words", "lang"])

    return with_row_key(docs, doc_id, text).mapInArrow(run, "doc_id long, first_word long, n_words long, lang string")


def keep_identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """``docs`` whose language is certain enough, with ``lang`` set to it; texts without letters go.

    The model learns from the rows' own ``lang`` labels. ``min_score`` is the mean word probability.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(docs))
    names_out = docs.columns
    text_at, lang_at = names_out.index("text"), names_out.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names, kept = batch.column(text_at).to_pylist(), [], []
            for a, b in model.value.passes(texts):
                found, scores, _ = model.value.documents(texts[a:b])
                names += found
                kept += [n != UNKNOWN and s >= min_score for n, s in zip(found, scores)]
            columns = batch.columns
            columns[lang_at] = pa.array(names, pa.string())
            yield pa.record_batch(columns, names_out).filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document of the corpus, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "other_share")
