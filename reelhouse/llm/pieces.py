"""Encode texts with a SentencePiece model, and tell which bytes of the text each piece stands for.

A text is normalised here, by the rules in the model file, and the alignment is kept:

* The model's compiled character map is a trie of byte sequences, each with its replacement. At every
  place the longest sequence that the trie holds is replaced; all else stays.
* For each byte of the normalised text the byte of the source is recorded from which it came.
* The library then cuts the normalised text into pieces, without normalising it again. The lengths of the
  pieces add up to the normalised text, so its alignment gives every piece its span in the source.

The spans follow each other without a gap, and cover the text but for white space that the model drops at
its ends. So a label on pieces can be carried back to the text, and the other way round. A character that one byte sequence replaces as a whole is not
split: all pieces of its replacement but the last have an empty span.

Defined results: a null text counts as empty and has no piece; an id may be null or repeat, each row
gets one row; texts of any length are encoded whole; an empty table gives an empty table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelhouse.llm.batches import passes, with_row_key
from reelhouse.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: How a model writes a space.
SPACE = "▁".encode()
Piece = ModelProto.SentencePiece


class CharacterMap:
    """A compiled character map: the trie's size, the trie as 32-bit units, then the replacements.

    A unit holds in its low byte (and sign bit) the byte that leads to it, in bit 8 whether a sequence ends
    there, and in the upper bits how far its children lie; the unit of an end holds the replacement's place.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist()
        self.replacements = blob[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest sequence that ``source`` holds at ``at``."""
        node, found = self._children(self.units[0]), None
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= self._children(unit)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start : self.replacements.index(0, start)]
        return found

    def starts(self, char: str) -> bool:
        """Whether a sequence begins with this character."""
        node = self._children(self.units[0])
        for byte in char.encode():
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                return False
            node ^= self._children(unit)
        return True


class PieceEncoder:
    """A model's normaliser and pieces. It is sent to the workers as the bytes of the model file."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def proto(self) -> ModelProto:
        return ModelProto.FromString(self.model)

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def cutter(self) -> SentencePieceProcessor:
        """The same pieces for texts that are normalised already."""
        plain = ModelProto.FromString(self.model)
        rules = plain.normalizer_spec
        rules.name, rules.precompiled_charsmap = "identity", b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        return SentencePieceProcessor(model_proto=plain.SerializeToString())

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes of normalised text that each piece covers."""
        return np.array([1 if p.type == Piece.BYTE else len(p.piece.encode()) for p in self.proto.pieces])

    @cached_property
    def characters(self) -> CharacterMap | None:
        blob = self.proto.normalizer_spec.precompiled_charsmap
        return CharacterMap(blob) if blob else None

    @cached_property
    def symbols(self) -> list[str]:
        """Pieces that users defined; they are never rewritten. Longer ones come first."""
        return sorted((p.piece for p in self.proto.pieces if p.type == Piece.USER_DEFINED), key=len, reverse=True)

    @cached_property
    def _starts(self):
        return lru_cache(maxsize=None)(self.characters.starts)

    def _replaced(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and the source byte of each of its bytes."""
        source = text.encode()
        if self.characters is None:
            return source, np.arange(len(source))
        begins = [re.escape(c) for c in set(text) if self._starts(c)]
        if not begins:
            return source, np.arange(len(source))
        places = re.compile("|".join([*map(re.escape, self.symbols), f"[{''.join(begins)}]"]))
        chunks, origins = [], []
        char = at = done = 0  # the next character, its byte, and the bytes that are copied
        while match := places.search(text, char):
            at, own = at + len(text[char : match.start()].encode()), match.group().encode()
            symbol = match.group() in self.symbols
            length, new = (len(own), own) if symbol else self.characters.longest(source, at) or (len(own), own)
            if new != source[at : at + length]:
                chunks += source[done:at], new
                origins += np.arange(done, at), np.full(len(new), at)
                done = at + length
            char, at = match.start() + len(source[at : at + length].decode()), at + length
        chunks.append(source[done:])
        origins.append(np.arange(done, len(source)))
        return b"".join(chunks), np.concatenate(origins)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and for its end, the place in the source."""
        rules, suffix = self.proto.normalizer_spec, self.proto.trainer_spec.treat_whitespace_as_suffix
        out, origin = self._replaced(text)
        end = len(text.encode())
        if rules.remove_extra_whitespaces:
            blank = np.frombuffer(out, np.uint8) == 32
            stay = ~blank
            stay[1:] |= ~blank[:-1]
            last = len(out.rstrip(b" "))
            stay[last:] = False
            if len(stay) and blank[0]:
                stay[0] = False
            end = int(origin[last]) if last < len(out) else end
            out, origin = np.frombuffer(out, np.uint8)[stay].tobytes(), origin[stay]
        if not out and (rules.remove_extra_whitespaces or not text):
            return b"", np.array([end])
        if rules.add_dummy_prefix:
            first = int(origin[0]) if rules.remove_extra_whitespaces else 0
            out, origin = (out + b" ", np.append(origin, end)) if suffix else (b" " + out, np.insert(origin, 0, first))
        if rules.escape_whitespaces:
            origin = np.repeat(origin, np.where(np.frombuffer(out, np.uint8) == 32, len(SPACE), 1))
            out = out.replace(b" ", SPACE)
        return out, np.append(origin, end)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces, and the bytes of ``text`` between which they lie: one more than there are pieces."""
        normal, origin = self.normalise(text or "")
        ids = np.array(self.cutter.encode(normal.decode()), np.int32)
        lengths = self.lengths[ids]
        unknown = np.flatnonzero(ids == self.cutter.unk_id())
        if len(unknown):
            surfaces = self.cutter.encode(normal.decode(), out_type=str)
            lengths[unknown] = [len(surfaces[i].encode()) for i in unknown]
        return ids, origin[np.concatenate([[0], np.cumsum(lengths)])]


def read_model(path: str | None = None) -> PieceEncoder:
    """The model at ``path``; by default the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return PieceEncoder(Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes())


def encode_documents(docs: DataFrame, model: PieceEncoder, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, edges, decoded``: piece ``i`` stands for the bytes from ``edges[i]`` to ``edges[i + 1]``.

    ``decoded`` is the text that the library makes of the ids.
    """
    names = ["doc_id", "ids", "edges", "decoded"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def lists(found: list, kind: pa.DataType) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for a, b in passes(batch.column(1).to_pylist()):
                own = batch.slice(a, b - a)
                found = [encoder.encode(t) for t in own.column(1).to_pylist()]
                decoded = [encoder.library.decode(ids.tolist()) for ids, _ in found]
                yield pa.record_batch([own.column(0), lists([i for i, _ in found], pa.int32()), lists([e for _, e in found], pa.int64()), pa.array(decoded, pa.string())], names)

    return with_row_key(docs, doc_id, text).mapInArrow(run, "doc_id long, ids array<int>, edges array<long>, decoded string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: how many pieces it has, and SHA-256 digests of their ids and of the decoded text."""
    found = encode_documents(read_table(spark, root, "documents"), read_model())
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
