"""Word, shingle and window hashes of whole text columns, without a Python loop over words.

A word is a maximal run of word bytes.  Both rules treat every byte from 0x80
up alike, so they agree with the same rule over code points.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95


class WordRule(NamedTuple):
    """``is_word`` marks word bytes; ``fold`` maps each byte to the one compared."""

    is_word: np.ndarray
    fold: np.ndarray


def _rule(separators: bytes, lower: bool) -> WordRule:
    is_word, fold = np.ones(256, bool), np.arange(256, dtype=np.uint8)
    is_word[list(separators)] = False
    if lower:
        fold[ord("A") : ord("Z") + 1] += 32
    return WordRule(is_word, fold)


_BLANKS = b" \t\n\x0b\f\r"
#: Words between ASCII white space, unchanged.
SPACED = _rule(_BLANKS, lower=False)
#: The same, with A-Z as a-z.
SPACED_LOWER = _rule(_BLANKS, lower=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, with A-Z as a-z.
ALPHANUMERIC_LOWER = _rule(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)


class Words(NamedTuple):
    """Words of consecutive texts: hash, byte range in ``data``, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class TextBytes:
    """The bytes of consecutive texts, and hashes of any ranges of them.

    A range's hash is a polynomial in its bytes, taken as a difference of
    running sums over the whole buffer and scaled back to the range's start.
    """

    def __init__(self, texts: pa.Array, fold: np.ndarray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        self.bounds = (offsets - offsets[0]).astype(np.int64)
        size = int(self.bounds[-1])
        self.data = (
            np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
        )
        codes = mix(np.arange(1, 257, dtype=np.uint64))[fold]
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[self.data] * _powers(_MULTIPLIER, size), out=self._sums[1:])

    def hash_ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        scale = _powers(pow(_MULTIPLIER, -1, 1 << 64), len(self._sums))[start]
        return mix((self._sums[end] - self._sums[start]) * scale)


def hash_words(texts: pa.Array, rule: WordRule) -> Words:
    """Hashes each word of a string array without nulls."""
    source = TextBytes(texts, rule.fold)
    data, bounds = source.data, source.bounds
    inside = rule.is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, source.hash_ranges(start, end), start, end, np.searchsorted(start, bounds))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by the run's start."""
    count = max(0, len(values) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_STEP) + values[i : i + count]
    return mix(total)


def windows_within(first: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of ``size`` items that stay within one text."""
    keep = np.zeros(int(first[-1]) + 1, np.int32)
    has = np.diff(first) >= size
    np.add.at(keep, first[:-1][has], 1)
    np.add.at(keep, first[1:][has] - size + 1, -1)
    return np.flatnonzero(np.cumsum(keep[:-1]))


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list array that deals ``values`` out by ``counts``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
