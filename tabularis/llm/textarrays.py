"""Texts as NumPy arrays: code points, words and their hashes for many texts at once.

A run of texts is laid end to end in one array of code points, so that one
vectorised pass serves them all.  ``pieces`` keeps each run small enough for the
processor's cache, whatever the size of an Arrow batch.

Words are maximal runs of characters other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

PIECE_CHARS = 1 << 18
U64 = np.uint64
_A, _B = U64(0x9E3779B97F4A7C15), U64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x * _A
    x ^= x >> U64(32)
    x *= _B
    x ^= x >> U64(29)
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting."""
    x = np.sort(x)
    keep = np.ones(len(x), bool)
    keep[1:] = x[1:] != x[:-1]
    return x[keep]


def pieces(texts: list[str | None], limit: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters, one text at least."""
    begin = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > begin and size + n > limit:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All code points end to end, and where each text starts (one more entry closes the last)."""
    at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) if t else 0 for t in texts], out=at[1:])
    raw = "".join([t for t in texts if t]).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(raw, np.uint32), at


@cache
def lower_letters() -> np.ndarray:
    """For each code point below 65,536: its lower case if a letter or digit, else 0."""
    table = np.zeros(65536, np.uint32)
    for i in range(65536):
        c = chr(i)
        if c.isalnum():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def plain(points: np.ndarray) -> np.ndarray:
    """Lower-case letters and digits; 0 for all else.  Rare scripts above 65,535 stay as they are."""
    out = lower_letters()[np.minimum(points, 65535)]
    high = points > 65535
    if high.any():
        out[high] = points[high]
    return out


@cache
def symbol_values() -> np.ndarray:
    """A random-looking 64-bit value for each code point below 65,536, and 0 for 0."""
    return mix(np.arange(65536, dtype=U64))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    both = []
    for x in (base, pow(base, -1, 1 << 64)):
        out = np.full(1 << bits, x, U64)
        out[0] = 1
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd constant modulo 2**64, and their inverses: at least ``n`` of each."""
    return _powers(max(19, int(n).bit_length()))


def is_space(points: np.ndarray) -> np.ndarray:
    return (points == 32) | ((points >= 9) & (points <= 13))


class Words:
    """The words of a run of texts: start and end offsets, and the text each belongs to."""

    def __init__(self, points: np.ndarray, at: np.ndarray):
        inside = np.zeros(len(points) + 2, np.int8)
        inside[1:-1] = ~is_space(points)
        turn = np.diff(inside)
        # texts lie end to end: a word that runs up to a text's end must not join the next text's first
        cut = at[1:-1]
        cut = cut[(cut > 0) & (cut < len(points))]
        cut = distinct(cut[(inside[cut] == 1) & (inside[cut + 1] == 1)])
        self.start = np.flatnonzero(turn == 1)
        self.end = np.flatnonzero(turn == -1)
        if len(cut):
            self.start = np.sort(np.concatenate([self.start, cut]))
            self.end = np.sort(np.concatenate([self.end, cut]))
        self.first = np.searchsorted(self.start, at)  # of each text's first word
        self.text = np.repeat(np.arange(len(at) - 1), np.diff(self.first))

    def hashes(self, symbols: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word's symbols in order; symbols of value 0 do not count."""
        if not len(self.start):
            return np.zeros(0, U64)
        rank = np.cumsum(symbols != 0)
        up, down = powers(len(symbols) + 1)
        value = symbol_values()[np.minimum(symbols, 65535)]
        value[symbols > 65535] = mix(symbols[symbols > 65535].astype(U64))
        value *= up[rank]
        ends = np.stack([self.start, self.end], 1).ravel()
        total = np.add.reduceat(np.append(value, U64(0)), ends)[::2]
        return mix(total * down[rank[self.start] - (symbols[self.start] != 0)])


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of one text; also each window's first word and text.

    A text with fewer words, but one at least, has a single window of all its words.
    """
    count = np.diff(first)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), n)
    begin = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[:-1][text]
    out = np.zeros(len(begin), U64)
    end = first[1:][text]
    for j in range(width):
        at = begin + j
        ok = at < end
        word = hashes[np.minimum(at, max(len(hashes) - 1, 0))] if len(hashes) else out
        out += np.where(ok, word * U64(2 * j * 0x51ED27 + 0x2545F491), U64(0))
    return mix(out), begin, text
