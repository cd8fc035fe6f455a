"""Verbatim overlap of a corpus with benchmark texts, by suffix arrays of the corpus.

Each task turns its texts into word suffix arrays, one per few megabytes of
text, and binary-searches every benchmark suffix in each.  That gives all
places of a benchmark passage and the longest verbatim matches.  Suffixes that
start with words no benchmark has in that order cannot match and are left out
of the array.

The benchmark travels to the tasks in blocks of at most ``BLOCK_CHARS``
characters (one longer item is a block of its own), one pass per block, so what
is broadcast stays bounded however large the benchmark is.

Words are runs of ASCII letters, digits and non-ASCII characters, compared with
A-Z as a-z.  Null and empty texts have no words and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocrop.llm.frames import with_computed
from heliocrop.llm.words import ALPHANUMERIC_LOWER, Words, hash_words

WINDOW = 13
BLOCK_CHARS = 4_000_000
_BITS = 21
_PER_KEY = 3
_FULL = (1 << _BITS) - 1


class Probes(NamedTuple):
    """Distinct benchmark windows to look for, and where the items have each.

    ``vocabulary``: sorted word hashes.  ``keys``: a window's word numbers, three
    to an integer, zero beyond its end.  ``length``: its words.  ``item`` and
    ``start`` list item ids and word positions window by window, dealt out by ``first``.
    """

    vocabulary: np.ndarray
    keys: np.ndarray
    length: np.ndarray
    first: np.ndarray
    item: np.ndarray
    start: np.ndarray
    ids: list[str]


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    """Item ids (as strings) and texts, streamed in blocks of bounded size."""
    ids: list[str] = []
    texts: list[str] = []
    size = 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).dropna()
    for name, content in rows.toLocalIterator():
        if texts and size + len(content) > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(content)
        size += len(content)
    yield ids, texts


def _numbers(words: Words, vocabulary: np.ndarray, pad: int) -> np.ndarray:
    """Word numbers from 1 by the vocabulary's order, 0 if unknown, ``pad`` zeros after each text."""
    at = np.searchsorted(vocabulary, words.hashes)
    known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hashes
    out = np.zeros(len(at) + pad * (len(words.first) - 1), np.uint64)
    out[np.arange(len(at)) + pad * words.text_of_word()] = np.where(known, at + 1, 0)
    return out


def _suffix_keys(numbers: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` word numbers from each start, packed so that integer order is word order."""
    columns = []
    for low in range(0, depth, _PER_KEY):
        key = np.zeros(len(starts), np.uint64)
        for i in range(low, low + _PER_KEY):
            word = numbers[starts + i] if i < depth else np.uint64(0)
            key = (key << np.uint64(_BITS)) | word
        columns.append(key)
    return np.stack(columns, 1)


def _clipped(keys: np.ndarray, length: np.ndarray, fill: int) -> np.ndarray:
    """``keys`` with every word from ``length`` on replaced by ``fill``."""
    out = keys.copy()
    for column in range(keys.shape[1]):
        for slot in range(_PER_KEY):
            shift = np.uint64(_BITS * (_PER_KEY - 1 - slot))
            beyond = length <= column * _PER_KEY + slot
            cleared = out[:, column] & ~(np.uint64(_FULL) << shift)
            out[:, column] = np.where(beyond, cleared | (np.uint64(fill) << shift), out[:, column])
    return out


def build_probes(ids: list[str], texts: list[str], window: int = WINDOW) -> Probes | None:
    """Windows of the items; an item of fewer words than ``window`` is one. None without words."""
    words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC_LOWER)
    if not len(words.hashes):
        return None
    vocabulary = np.unique(words.hashes)
    numbers = _numbers(words, vocabulary, window)
    count = np.diff(words.first)
    starts_each = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), starts_each)
    within = np.arange(len(text)) - np.repeat(np.cumsum(starts_each) - starts_each, starts_each)
    keys = _suffix_keys(numbers, words.first[text] + window * text + within, window)
    rows, inverse = np.unique(
        np.column_stack([keys, np.minimum(count, window)[text].astype(np.uint64)]), axis=0, return_inverse=True
    )
    order = np.argsort(inverse.ravel(), kind="stable")
    first = np.searchsorted(inverse.ravel()[order], np.arange(len(rows) + 1))
    return Probes(
        vocabulary, rows[:, :-1], rows[:, -1].astype(np.int64), first, text[order], within[order], ids
    )


def _search(suffixes: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of every wanted key at once in the sorted suffixes."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(suffixes), np.int64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        probe = suffixes[np.minimum(middle, len(suffixes) - 1)]
        less = np.full(len(wanted), after)
        for column in reversed(range(wanted.shape[1])):
            a, b = probe[:, column], wanted[:, column]
            less = np.where(a == b, less, a < b)
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def find_windows(words: Words, probes: Probes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the probes in one shard: probe number, text number, first word in the text."""
    none = np.zeros(0, np.int64)
    numbers = _numbers(words, probes.vocabulary, window)
    starts = np.flatnonzero(numbers)
    leading = _suffix_keys(numbers, starts, _PER_KEY)[:, 0] if len(starts) else none.astype(np.uint64)
    able = np.zeros(len(starts), bool)
    for size in range(1, _PER_KEY + 1):
        mask = np.uint64(((1 << _BITS * size) - 1) << _BITS * (_PER_KEY - size))
        same = np.minimum(probes.length, _PER_KEY) == size
        able |= np.isin(leading & mask, np.unique(probes.keys[same, 0]))
    starts = starts[able]
    if not len(starts):
        return none, none, none
    keys = _suffix_keys(numbers, starts, window)
    order = np.lexsort(keys.T[::-1])
    suffixes, starts = keys[order], starts[order]
    low = _search(suffixes, probes.keys, after=False)
    high = _search(suffixes, _clipped(probes.keys, probes.length, _FULL), after=True)
    found = high - low
    probe = np.repeat(np.arange(len(found)), found)
    at = starts[np.arange(len(probe)) - np.repeat(np.cumsum(found) - found - low, found)]
    padded = words.first + window * np.arange(len(words.first))
    text = np.searchsorted(padded, at, side="right") - 1
    return probe, text, at - padded[text]


def longest_matches(words: Words, probes: Probes, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Maximal verbatim matches: text number, item number, first word in the item, and word range.

    Windows of one item found one word apart in text and item belong to one match.
    """
    probe, text, low = find_windows(words, probes, window)
    copies = np.diff(probes.first)[probe]
    place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies - probes.first[probe], copies)
    item, start = probes.item[place], probes.start[place]
    text, low, length = (np.repeat(x, copies) for x in (text, low, probes.length[probe]))
    order = np.lexsort((low, low - start, item, text))
    text, item, start, low, length = (x[order] for x in (text, item, start, low, length))
    heads = np.ones(len(text), bool)
    heads[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(low) != 1) | (np.diff(start) != 1)
    head = np.flatnonzero(heads)
    last = np.append(head[1:], len(text)) - 1 if len(head) else head
    return text[head], item[head], start[head], low[head], (low + length)[last]


def overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """What each document shares verbatim with the benchmark.

    Returns each document as struct ``row`` with ``n_words`` and ``matches``: the
    longest verbatim matches of at least ``window`` words (or of a whole shorter
    item), each with the item's id as a string, the match's first word in the
    item, and its word range ``low`` to ``high`` (exclusive) in the document.
    Items without id or text are left out.
    """
    found = None
    for ids, texts in benchmark_blocks(benchmark, item, item_text):
        probes = build_probes(ids, texts, window)
        if found is None:
            found = _search_block(docs, [text], probes, window)
        else:
            more = _search_block(found, ["row", text], probes, window)
            found = more.select(
                "row.row", "n_words", F.concat(F.col("row.matches"), "matches").alias("matches")
            )
    return found


def _search_block(df: DataFrame, text: list[str], probes: Probes | None, window: int) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(probes and tuple(probes))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        words = hash_words(texts, ALPHANUMERIC_LOWER)
        probes = shared.value and Probes(*shared.value)
        where, item, start, low, high = (
            longest_matches(words, probes, window) if probes else np.zeros((5, 0), np.int64)
        )
        names = pa.array(probes.ids if probes else [], pa.string()).take(pa.array(item))
        matches = pa.StructArray.from_arrays(
            [names, *(pa.array(x, pa.int64()) for x in (start, low, high))], ["item", "item_start", "low", "high"]
        )
        dealt = np.append(0, np.cumsum(np.bincount(where, minlength=len(texts))))
        return {
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "matches": pa.ListArray.from_arrays(pa.array(dealt, pa.int32()), matches),
        }

    schema = "n_words long, matches array<struct<item: string, item_start: long, low: long, high: long>>"
    return with_computed(df, text, compute, schema)


def covered_words(matches: Column) -> Column:
    """Words inside at least one match."""
    ranges = F.array_sort(F.transform(matches, lambda m: F.struct(m["low"].alias("low"), m["high"].alias("high"))))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(
        ranges,
        start,
        lambda done, r: F.struct(
            (done["words"] + F.greatest(F.lit(0), r["high"] - F.greatest(r["low"], done["reach"]))).alias("words"),
            F.greatest(done["reach"], r["high"]).alias("reach"),
        ),
        lambda done: done["words"],
    )


def contaminated(hit: Column, words: Column, one_in: int = 20) -> Column:
    """True if at least one word in ``one_in`` lies in a benchmark passage."""
    return (hit > 0) & (hit * one_in >= words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """The documents of which less than one word in twenty lies in a benchmark passage."""
    found = overlaps(docs, benchmark, **columns)
    return found.filter(~contaminated(covered_words(F.col("matches")), F.col("n_words"))).select("row.*")
