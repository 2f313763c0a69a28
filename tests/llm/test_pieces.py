"""Piece encoding against the library's own, also for a model that rewrites characters; the texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelhouse.llm.pieces import PieceEncoder, document_pieces, encode_documents, read_model

ODD = ["a", "B", " ", "  ", "é", "é", "ﬁ", "①", "ｶﾞ", "한", "한", "㍿", "\t", "\n", "Ａ", "½", "ß", "​", "ﷺ", "🙂", "мир", "\x07", "　", "▁", "\x00"]


def texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ODD) for _ in range(rng.randrange(12))) for _ in range(n)]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("strip", [True, False])
def test_rewritten_texts_get_the_librarys_pieces(rules, strip):
    model = ModelProto.FromString(read_model().model)
    model.normalizer_spec.CopyFrom(ModelProto.FromString(SentencePieceNormalizer(rule_name=rules).serialized_model_proto()).normalizer_spec)
    model.normalizer_spec.remove_extra_whitespaces = strip
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    encoder = PieceEncoder(model.SerializeToString())
    for text in texts(1, 1500):
        ids, edges = encoder.encode(text)
        assert encoder.normalise(text)[0].decode() == encoder.library.normalize(text), text
        assert ids.tolist() == encoder.library.encode(text), text
        assert len(edges) == len(ids) + 1 and (np.diff(edges) >= 0).all() and edges[-1] <= len(text.encode())


def test_pieces_lead_back_to_their_bytes():
    encoder = read_model()
    for text in [*texts(2, 500), "Plain words, and  two spaces.", "x" * 50_000]:
        ids, edges = encoder.encode(text)
        spans = [text.encode()[a:b] for a, b in zip(edges, edges[1:])]
        assert ids.tolist() == encoder.library.encode(text) and b"".join(spans) == text.encode()
        for i, span in zip(ids.tolist(), spans):
            piece = encoder.library.id_to_piece(i)
            if not encoder.library.is_byte(i):
                assert span.decode().replace(" ", "▁") == piece or piece == "▁" + span.decode().replace(" ", "▁")


def test_documents_keep_odd_rows(spark):
    rows = [(1, "one two"), (1, "one two"), (2, None), (3, ""), (None, "ein Wort"), (5, "wort " * 20_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, ids int")
    encoder = read_model()
    found = encode_documents(docs, encoder).collect()
    want = sorted((str(i), encoder.library.encode(t or "")) for i, t in rows)
    assert sorted((str(r["doc_id"]), r["ids"]) for r in found) == want
    assert all(r["decoded"] == encoder.library.decode(r["ids"]) and len(r["edges"]) == len(r["ids"]) + 1 for r in found)
    assert encode_documents(docs.limit(0), encoder).count() == 0


def test_digests_of_a_corpus(spark, tmp_path):
    rows = [(1, "Zwei  Wörter\n"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library, sha = read_model().library, lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for i, text in rows:
        ids = library.encode(text or "")
        want[i] = len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))
    assert {r[0]: tuple(r[1:]) for r in document_pieces(spark, str(tmp_path)).collect()} == want
