"""Grouping of rare spellings with the common words that they differ from by one letter.

Words are paths in a trie, and reversed words are paths in a second one.  All
nodes are numbered, so the letters before and after a position are two integers.
Two words that differ in one letter have the same pair of nodes around it; a word
that lacks the letter has that pair with nothing in between.  Grouping by such
pairs therefore finds the exact neighbours, without comparing words.

A group has one word per letter and one without, so its size is bounded by the
alphabet.  Each member takes the size of its group and the best of the others from
it; no pairs of members are made.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocrop.llm.frames import stored, with_computed

MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is at least this many times as frequent as its variant.
RATIO = 10
#: Different words that a task counts before it passes its counts on.
_COUNTED_WORDS = 100_000
_WHOLE, _LAST_OF_RUN, _IN_RUN = 0, 1, 2


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each ``word`` of at least seven letters with its count ``n``, if that is two or more.

    A word is a maximal run of letters A-Z and characters U+00C0 to U+00FF, in lower
    case as far as A-Z go.  Null texts have none.
    """
    # These characters are single bytes in Latin-1; what it lacks becomes a question mark.
    runs = re.compile(rb"[a-z\xc0-\xff]{%d,}" % MIN_LETTERS)

    def batch(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in batches:
            for value in texts.column(0):
                counts.update(runs.findall((value.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > _COUNTED_WORDS:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _common(a: str, b: str) -> int:
    """Letters that two words have in common at their start."""
    if a == b[: len(a)]:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))


class Trie:
    """Numbers the nodes on the paths of sorted words, one range of words at a time.

    Two ranges share only nodes on the path of a word at which ranges are cut.
    Those are numbered beforehand, so every task knows them by the same numbers.
    """

    def __init__(self, cuts: list[str], cut_nodes: list[list[int]]):
        self.cuts, self.cut_nodes = cuts, cut_nodes
        self._enter(-1)

    def _enter(self, part: int) -> None:
        self.part, self.numbered, self.words, self.word, self.nodes = part, 0, 0, "", [0]

    def path(self, part: int, word: str) -> list[int]:
        """Numbers of the word's nodes, from the root to the last letter; ``part`` is its range."""
        if part != self.part:
            self._enter(part)
        nodes = [0]
        for cut in range(max(part - 1, 0), min(part + 1, len(self.cut_nodes))):
            shared = _common(self.cuts[cut], word) + 1
            if shared > len(nodes):
                nodes = self.cut_nodes[cut][:shared]
        nodes = nodes + self.nodes[len(nodes) : _common(self.word, word) + 1]
        while len(nodes) <= len(word):
            self.numbered += 1
            nodes.append((part + 1) << 40 | self.numbered)
        self.words, self.word, self.nodes = self.words + 1, word, nodes
        return nodes

    def place(self) -> int:
        """A number for the last word that grows in the order of the words."""
        return self.part << 40 | self.words


def number_nodes(words: DataFrame, word: str) -> DataFrame:
    """Adds ``nodes``, the numbers of the trie nodes on the path of each word, and its ``place`` in their order.

    Words are dealt into as many ranges as there are shuffle partitions, cut at that
    many words chosen by their hash; only those reach Spark's driver.
    """
    ranges = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = words.select(F.struct(F.xxhash64(word).alias("hash"), F.col(word).alias("word")).alias("w"))
    some = some.groupBy(F.pmod("w.hash", F.lit(ranges)).alias("part")).agg(F.min("w").alias("w"))
    cuts = sorted(row["word"] for row in some.select("w.word").collect())
    trie = Trie([], [])
    cut_nodes = [trie.path(-1, cut) for cut in cuts]

    def part(texts: pa.Array) -> dict[str, pa.Array]:
        return {"part": pa.array([bisect_right(cuts, w) for w in texts.to_pylist()], pa.int32())}

    def follow(trie: Trie, texts: pa.Array, parts: pa.Array) -> dict[str, pa.Array]:
        found = [(trie.path(p, w), trie.place()) for p, w in zip(parts.to_pylist(), texts.to_pylist(), strict=True)]
        return {
            "nodes": pa.array([nodes for nodes, _ in found], pa.list_(pa.int64())),
            "place": pa.array([place for _, place in found], pa.int64()),
        }

    dealt = with_computed(words, word, part, "part int").repartition("part").sortWithinPartitions("part", f"row.{word}")
    numbered = with_computed(
        dealt, ["row", word], follow, "nodes array<long>, place long", F.col("part"), start=lambda: Trie(cuts, cut_nodes)
    )
    return numbered.select("row.row.*", "nodes", "place")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node pairs of each word: with no letter in between at every position, and around every letter.

    Without any letter of a run of equal ones the same word is left, so only the last
    one counts as a letter that another word may lack.
    """
    for batch in batches:
        ids, rank, words, heads, tails = batch.columns
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        nodes = pc.list_value_length(heads).to_numpy()
        end = np.cumsum(nodes)
        word = np.repeat(np.arange(len(nodes)), nodes)
        head, tail = heads.flatten().to_numpy(), tails.flatten().to_numpy()
        tail = tail[(2 * end - nodes - 1)[word] - np.arange(len(tail))]

        inner = np.ones(len(head), bool)
        inner[end - 1] = False
        around = np.flatnonzero(inner)
        same = np.append(letters[1:] == letters[:-1], False) & inner[around + 1]
        kind = np.append(np.full(len(head), _WHOLE), np.where(same, _IN_RUN, _LAST_OF_RUN))
        word = np.append(word, word[around])
        yield pa.RecordBatch.from_arrays(
            [
                ids.take(word),
                rank.take(word),
                pa.array(np.append(head, head[around])),
                pa.array(np.append(tail, tail[around + 1])),
                pa.array(kind, pa.int8()),
            ],
            ["id", "rank", "head", "tail", "kind"],
        )


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and node pair, how many neighbours it has there, and the most frequent.

    Rows come sorted by pair, then from the most frequent word to the least.  The last
    pair of a batch waits for the next one.
    """
    rest = [np.zeros(0, np.int64)] * 5
    for batch in chain(batches, [None]):
        columns = rest
        if batch is not None:
            columns = [np.append(r, c.to_numpy()) for r, c in zip(rest, batch.columns, strict=True)]
        head, tail = columns[:2]
        if not len(head):
            continue
        starts = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
        end = len(head) if batch is None else starts[-1]
        rest = [c[end:] for c in columns]
        group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(head)))[:end]
        rank, ids, kind = (c[:end] for c in columns[2:])

        def members(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Rows of the chosen kind, and per group how many there are and where they start among those rows."""
            at = np.flatnonzero(chosen)
            count = np.bincount(group[at], minlength=len(starts))
            return np.append(at, [end, end]), count, np.cumsum(count) - count

        (alike, n_alike, alike_at), (longer, n_longer, longer_at) = members(kind != _WHOLE), members(kind == _LAST_OF_RUN)
        shorter = np.full(len(starts), end)
        whole = np.flatnonzero(kind == _WHOLE)
        shorter[group[whole]] = whole

        # Rows are in order of preference, so of two neighbours the one on the lower row is better.
        n_near, best = np.zeros(end, np.int64), np.full(end + 1, end)
        n_near[whole], best[whole] = n_longer[group[whole]], longer[longer_at[group[whole]]]
        row = alike[:-2]
        of = group[row]
        first = alike[alike_at[of]]
        other = np.where(first == row, alike[alike_at[of] + 1], first)
        lacking = np.where(kind[row] == _LAST_OF_RUN, shorter[of], end)
        n_near[row] = n_alike[of] - 1 + (lacking < end)
        best[row] = np.minimum(np.where(n_alike[of] > 1, other, end), lacking)
        found = np.flatnonzero(n_near)
        best = best[found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids[found], n_near[found], rank[best], ids[best])], ["id", "n_near", "rank", "best"]
        )


def _neighbours(numbered: DataFrame) -> DataFrame:
    """Per word ``id`` that has any: the count ``n_near`` of its neighbours, and the most frequent as ``best``.

    Of equally frequent ones, ``best`` is the first in the order of code points.
    """
    words = numbered.select("id", (-F.col("n")).alias("rank"), "word", "heads", "tails")
    pairs = words.mapInArrow(_pairs, "id long, rank long, head long, tail long, kind tinyint")
    sorted_pairs = pairs.select("head", "tail", "rank", "id", "kind").repartition("head", "tail")
    sorted_pairs = sorted_pairs.sortWithinPartitions("head", "tail", "rank", "id")
    found = sorted_pairs.mapInArrow(_nearest, "id long, n_near long, rank long, best long")
    best = F.min(F.struct("rank", F.col("best").alias("id")))
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``form`` to its end for each ``id``, twice as far in every round.

    A form is ten times as frequent, so even the longest chains end after a few rounds.
    """
    roots = stored(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left")
        if further.filter("next is not null").isEmpty():
            return roots
        roots = stored(further.select("id", F.coalesce("next", "root").alias("root")), "forms")


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each ``word`` and its count ``n`` with its neighbours, its form and the root of its chain of forms.

    Neighbours differ by exactly one inserted, deleted or replaced character.  The form
    is the most frequent one, if it is ``ratio`` times as frequent as the word; of
    equals, the first in the order of code points.  Words are expected once each and
    not null.
    """
    heads = number_nodes(words.select("word", "n", F.reverse("word").alias("reversed")), "word")
    both = number_nodes(heads.withColumnsRenamed({"nodes": "heads", "place": "id"}), "reversed")
    numbered = stored(both.select("id", "word", "n", "heads", F.col("nodes").alias("tails")), "word-nodes")

    found = stored(_neighbours(numbered), "word-neighbours")
    known = numbered.select("id", "word", "n").join(found, "id", "left")
    form_n = -F.col("best.rank")
    known = known.withColumn("form", F.when(form_n >= ratio * F.col("n"), F.col("best.id")))
    roots = _roots(known.filter("form is not null").select("id", "form"))
    names = numbered.select("id", "word", "n")
    forms = names.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = names.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    out = known.join(roots, "id", "left").join(forms, "form", "left").join(ends, "root", "left")
    return out.select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )
