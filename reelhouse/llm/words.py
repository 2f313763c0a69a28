"""Words of many texts at once, as numpy arrays: where they lie, their letters and 64-bit hashes."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each unsigned 64-bit value over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def letter_table(digits: bool) -> np.ndarray:
    """For every code point, whether it belongs to a word: letters and marks, and digits if asked for."""
    kinds = "LMN" if digits else "LM"
    return np.fromiter((unicodedata.category(chr(c))[0] in kinds for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Words:
    """``codes``: the words' letters, one word after the other. ``starts``, ``lengths``: each word's
    place there. ``texts``: the index of the text that each word comes from."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def places(self) -> np.ndarray:
        """For each letter its place in its word."""
        return np.arange(len(self.codes)) - np.repeat(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        power = np.cumprod(np.full(int(self.lengths.max()), STEP))
        return mixed(np.add.reduceat(mixed(self.codes * MIX) * power[self.places()], self.starts))


def split_words(texts: list[str | None], digits: bool = True) -> Words:
    """The lower-cased words of each text; whatever is no letter, mark (or digit) parts them."""
    lower = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    inside = letter_table(digits)[codes]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = np.flatnonzero(begins)
    text_ends = np.cumsum([len(t) + 1 for t in lower])
    starts = np.flatnonzero(begins[inside])
    kept = codes[inside].astype(np.uint64)
    return Words(kept, starts, np.diff(np.append(starts, len(kept))), np.searchsorted(text_ends, first, side="right"))
