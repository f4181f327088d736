"""Pre-tokens of byte-level BPE, found for many texts at once.

The alternatives of ``SPLIT_PATTERN`` depend only on where runs of letters, numbers, white space and other characters
begin, so the cuts follow from array operations on code points.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from faresettle.llm.words import mix, segment_hashes

#: The split pattern of the public 50k vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_APOSTROPHE = 0x27


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


@functools.cache
def _point_values() -> np.ndarray:
    return mix(np.arange(1, sys.maxunicode + 2, dtype=np.uint64))


@dataclass
class Pretokens:
    """Code points of a chunk, pre-token bounds and hashes, and the first pre-token of each text."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def word(self, i: int) -> str:
        return self.points[self.starts[i] : self.ends[i]].tobytes().decode("utf-32-le")


def point_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of code point segments."""
    return segment_hashes(_point_values()[points], starts, ends)


def split(data: np.ndarray, bounds: np.ndarray) -> Pretokens:
    """Cut a chunk (UTF-8 bytes and where each text begins) into pre-tokens."""
    leads = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    bounds = leads[bounds]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    n = len(points)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Pretokens(points, none, none, none.astype(np.uint64), np.zeros(len(bounds), dtype=np.int64))
    kind = _classes()[points]
    cut = np.ones(n + 1, dtype=bool)
    cut[1:n] = kind[1:] != kind[:-1]
    cut[bounds] = True
    text_end = np.zeros(n + 1, dtype=bool)
    text_end[bounds] = True
    # The last blank of a run that text follows stands apart: a plain space joins what follows.
    last = np.flatnonzero((kind == SPACE) & cut[1:] & ~text_end[1:])
    cut[last] = True
    cut[last[points[last] == 0x20] + 1] = False
    # An apostrophe that opens a pre-token takes s, t, re, ve, m, ll or d with it.
    quotes = np.flatnonzero((points == _APOSTROPHE) & cut[:-1] & cut[1:])
    if len(quotes):
        ahead = np.zeros((2, len(quotes)), dtype=np.uint32)
        for j in (1, 2):
            inside = quotes + j < n
            ahead[j - 1][inside] = points[quotes[inside] + j]
        one_ends = text_end[quotes + 1]
        two_ends = one_ends | text_end[np.minimum(quotes + 2, n)]
        one = np.isin(ahead[0], [ord(c) for c in "stmd"]) & ~one_ends
        two = np.zeros(len(quotes), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            two |= (ahead[0] == ord(a)) & (ahead[1] == ord(b)) & ~two_ends
        for takes, size in ((one, 2), (two, 3)):
            cut[quotes[takes] + 1] = False
            cut[quotes[takes] + size] = True
    at = np.flatnonzero(cut)
    starts, ends = at[:-1], at[1:]
    return Pretokens(points, starts, ends, point_hashes(points, starts, ends), np.searchsorted(starts, bounds))


def spread(counts: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Indices begins[i], begins[i] + 1, ... (counts[i] of them) for each i, one after another."""
    offsets = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(begins - offsets, counts)


MEMO_SLOTS = 1 << 21


@dataclass
class Memo:
    """Ids of pre-tokens seen before, so that frequent ones are encoded once a task.

    The table has ``MEMO_SLOTS`` places, one for each hash remainder; a later pre-token takes the place
    of an earlier one, which is then encoded again when it returns. So memory stays bounded.
    """

    encode: Callable[[list[str]], list[list[int]]]
    keys: np.ndarray = field(default_factory=lambda: np.zeros(MEMO_SLOTS, dtype=np.uint64))
    places: np.ndarray = field(default_factory=lambda: np.zeros(MEMO_SLOTS, dtype=np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(1 << 16, dtype=np.int32))
    size: int = 0

    def find(self, tokens: Pretokens, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the pre-tokens at these positions: how many ids, where they begin, and the array that holds them."""
        if self.size > 4 * MEMO_SLOTS:
            self.keys[:], self.size = 0, 0
        hashes = tokens.hashes[at]
        slots = (hashes % np.uint64(MEMO_SLOTS)).astype(np.int64)
        places = self.places[slots]
        missed = np.flatnonzero(self.keys[slots] != hashes)
        if len(missed):
            keys, sample, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            found = self.encode([tokens.word(i) for i in at[missed[sample]].tolist()])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            fresh = np.fromiter((x for ids in found for x in ids), np.int32, int(counts.sum()))
            if self.size + len(fresh) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.size], np.zeros(self.size + 2 * len(fresh), dtype=np.int32)])
            self.ids[self.size : self.size + len(fresh)] = fresh
            new = (self.size + np.cumsum(counts) - counts) << 32 | counts
            self.size += len(fresh)
            own = slots[missed[sample]]
            self.places[own] = new
            self.keys[own] = keys  # where two share a slot, the later one wins in both arrays
            places[missed] = new[back]
        return places & 0xFFFFFFFF, places >> 32, self.ids
