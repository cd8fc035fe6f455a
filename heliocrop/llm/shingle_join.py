"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is its set of distinct five-word shingles.  Two documents link if the
shared shingles are at least three quarters of all they have together.  This is a
T-occurrence search over inverted lists, split as in DivideSkip:

* Shingles are ordered by how many sets have them.  Linked sets share one of the
  rarest quarter (plus one) of each, so only those lists are merged.  Shingles of a
  single set are counted first and need no list: a document with a quarter of them
  has no near-duplicate, whatever passages it shares with others.
* Linked sets differ in at most a seventh of their sizes together.  All that is rarer
  than their rarest common shingle is such a difference, so on that shingle's list the
  places of both are early enough.  Two late ones are never paired.
* The long lists are never merged.  A candidate is settled by probing its set for
  the other's shingles by binary search.

Equal sets are one node.  On each list, the node with the fewest shingles of its own
is the hub, as the original among edited copies is.  All others are compared with it
first, which joins most groups of copies without trying their pairs; only pairs that
still lie in different components are tried afterwards, all of them.  Bitmaps of the
sets settle most of these inside the join: no two differ in more bits than shingles.

Words lie between ASCII white space, compared with A-Z as a-z.  A text of fewer
than five words is one shingle; null and blank texts have none and link to
nothing.  Rows with equal ids count as one document, and a null id as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.llm.components import connected_components
from heliocrop.llm.frames import order_key, stored, stored_meanwhile, text_slices
from heliocrop.llm.words import SPACED_LOWER, hash_words, mix, window_hashes, windows_within

SHINGLE_WORDS = 5
#: Cells in which very frequent shingles are told apart, by the leading bits of their hash.
_CELL_BITS = 18
CELLS = 1 << _CELL_BITS
#: Inverted lists are made in so many parts, so that only one part's shuffle files are on disk at a time.
_LISTING_ROUNDS = 4
#: Bytes of shingle sets that are dealt out to the lists at a time.
_SLICE_BYTES = 1_000_000
#: A set's bitmap: per bit, whether an odd number of its shingles fall on it.
_BITMAP = [f"bits{i}" for i in range(8)]
#: Of a node's rarer shingles, how many are looked at to see whether a pair was met on another list.
_RARER = 8


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle, repeats included."""
    words = hash_words(texts, SPACED_LOWER)
    at = windows_within(words.first, SHINGLE_WORDS)
    hashes, owner = window_hashes(words.hashes, SHINGLE_WORDS)[at], words.text_of_word()[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = np.array(
        [window_hashes(words.hashes[words.first[i] : words.first[i + 1]], count[i])[0] for i in short], np.uint64
    )
    return np.concatenate([hashes, mix(whole + np.uint64(1))]), np.concatenate([owner, short])


def _sets(texts: pa.Array) -> dict[str, pa.Array]:
    """Each text's distinct shingles as sorted 64-bit numbers, how many they are, and a hash of the set."""
    hashes, owner = _shingles(texts)
    hashes = hashes[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    found = [np.unique(part) for part in np.split(hashes, ends[:-1])]
    hashes = np.concatenate(found)
    first = np.append(0, np.cumsum([len(part) for part in found]))
    size = np.diff(first)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    return {
        "n_shingles": pa.array(size, pa.int64()),
        "node": pa.array(mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)).view(np.int64)),
        "shingles": pa.array([part.tobytes() for part in found], pa.binary()),
    }


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of rows (doc, text), without the texts."""
    for batch in batches:
        docs, texts = batch.columns
        texts = texts.fill_null("")
        for at, count in text_slices(texts):
            yield pa.RecordBatch.from_pydict({"doc": docs.slice(at, count), **_sets(texts.slice(at, count))})


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def frequent_cells(sets: DataFrame) -> np.ndarray:
    """Per cell, how many shingles fall on it if they are far more than on others, else 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for at, rows in text_slices(batch.column(0)):
                shingles = b"".join(batch.column(0).slice(at, rows).to_pylist())
                total += np.bincount(_cells(np.frombuffer(shingles, np.uint64)), minlength=CELLS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["cell", "n"])

    total = np.zeros(CELLS, np.int64)
    rows = sets.select("shingles").mapInArrow(count, "cell int, n long")
    for cell, n in rows.groupBy("cell").agg(F.sum("n")).toLocalIterator():
        total[cell] = n
    return np.where(total > 1000 + 8 * total.mean(), total, 0)


def _postings(sets: DataFrame, frequent: Broadcast, turn: int | None) -> DataFrame:
    """Rows (``key``, ``node``, ``size``, ``n``) for the shingles of one turn, or with None for the frequent ones.

    A task lists each node once, so a large group of copies adds few rows.  ``n`` is the
    count of a frequent shingle's cell; others are yet to be counted.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at, count in text_slices(batch.column("shingles"), _SLICE_BYTES):
                part = batch.slice(at, count)
                new = [node not in seen and not seen.add(node) for node in part.column("node").to_pylist()]
                part = part.filter(pa.array(new, pa.bool_()))
                keys = np.frombuffer(b"".join(part.column("shingles").to_pylist()), np.uint64)
                size = part.column("n_shingles").to_numpy()
                n = frequent.value[_cells(keys)]
                chosen = np.flatnonzero(n > 0 if turn is None else (n == 0) & (keys % np.uint64(_LISTING_ROUNDS) == turn))
                owner = np.repeat(np.arange(len(size)), size)[chosen]
                found = (keys[chosen].view(np.int64), part.column("node").to_numpy()[owner], size[owner], n[chosen])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["key", "node", "size", "n"])

    return sets.select("node", "n_shingles", "shingles").mapInArrow(rows, "key long, node long, size long, n long")


def _by_key(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows sorted by key, those whose key stands on several, and on how many each."""
    starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
    count = np.diff(starts, append=rows.shape[1])
    n = np.repeat(count, count)
    return rows[:, n > 1], n[n > 1]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (key, node, size) sorted by key, those whose key several nodes have, once each, and how many have it."""
    waiting: list[np.ndarray] = []  # the rows of the last key so far
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(np.stack([c.to_numpy() for c in batch.columns]))
            if waiting[-1][0, -1] == waiting[0][0, 0]:
                continue
        if not waiting:
            continue
        rows = np.concatenate(waiting, axis=1)
        end = rows.shape[1] if batch is None else np.searchsorted(rows[0], rows[0, -1])
        waiting, rows = [rows[:, end:]], rows[:, :end]
        if not end:
            continue
        rows, _ = _by_key(rows)
        if rows.shape[1]:
            rows = rows[:, np.lexsort(rows[1::-1])]
            rows, n = _by_key(rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows, n)], ["key", "node", "size", "n"])


def _rare_lists(sets: DataFrame) -> DataFrame:
    """Inverted lists of the shingles that are among the rarest quarter of a node's, each with its hub.

    ``late`` is seven times the node's rarer shingles, less its size: see ``_places_allow``.
    """
    frequent = sets.sparkSession.sparkContext.broadcast(frequent_cells(sets))
    counted = []
    for turn in range(_LISTING_ROUNDS):
        keys = _postings(sets, frequent, turn).select("key", "node", "size")
        keys = keys.repartition("key").sortWithinPartitions("key")
        counted.append(stored(keys.mapInArrow(_shared, "key long, node long, size long, n long"), "shared-shingles"))
    common = _postings(sets, frequent, None).distinct()
    shared = reduce(DataFrame.union, [*counted, common])

    # Whatever is not among the most frequent three quarters of the set is among the rarest.
    from_the_top = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("key"))
    ranked = shared.withColumns(
        {"place": F.row_number().over(from_the_top), "shared": F.count("*").over(Window.partitionBy("node"))}
    )
    rare = ranked.filter(F.col("place") >= F.col("size") - F.floor(F.col("size") / 4))
    own = (1 - F.col("shared") / F.col("size")).alias("own")
    late = (6 * F.col("size") - 7 * F.col("place")).alias("late")
    rare = stored(rare.select("key", "node", "size", late, own), "rare-shingles")
    hubs = rare.groupBy("key").agg(F.min(F.struct("own", "node", "size", "late")).alias("hub"), F.count("*").alias("n"))
    return rare.join(hubs.filter("n > 1").select("key", "hub"), "key").select("key", "node", "size", "late", "hub")


def _sizes_allow(a: Column, b: Column) -> Column:
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def _places_allow(a: Column, b: Column) -> Column:
    """Whether this can be the rarest common shingle of two linked sets, by how late it is in each."""
    return a + b <= 0


def reaches_overlap(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share three quarters of their union; the smaller one's shingles are probed for."""
    a, b = sorted((a, b), key=len)
    required = -(-3 * (len(a) + len(b)) // 7)
    if len(a) < required:
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int((b[at] == a).sum()) >= required


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a`` > ``b``) of nodes that link."""
    # Stored first, so that Spark knows its size and does not move all sets for a few.
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes-to-compare")
    wanted = sets.join(wanted, "node", "left_semi").groupBy("node").agg(F.any_value("shingles").alias("shingles"))
    wanted = stored(wanted, "sets-to-compare")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(c) for c in ("of_a", "of_b"))
            keep = [reaches_overlap(*(np.frombuffer(x.as_py(), np.uint64) for x in pair)) for pair in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(wanted.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    sides = sides.join(wanted.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    return stored(sides.mapInArrow(check, "a long, b long"), "links")


def _bitmaps(sets: DataFrame) -> DataFrame:
    """Each node's bitmap, in as many 64-bit columns as ``_BITMAP`` names."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, count in text_slices(batch.column("shingles"), _SLICE_BYTES):
                part = batch.slice(at, count)
                found = part.column("shingles").to_pylist()
                shingles = np.frombuffer(b"".join(found), np.uint64)
                column = np.repeat(np.arange(count), [len(x) // 8 for x in found])
                column += (shingles >> np.uint64(6)).astype(np.int64) % len(_BITMAP) * count
                bits = np.zeros(len(_BITMAP) * count, np.uint64)
                np.bitwise_xor.at(bits, column, np.uint64(1) << (shingles & np.uint64(63)))
                columns = [pa.array(c) for c in bits.view(np.int64).reshape(-1, count)]
                yield pa.RecordBatch.from_arrays([part.column("node"), *columns], ["node", *_BITMAP])

    schema = ", ".join(f"{c} long" for c in ("node", *_BITMAP))
    return sets.select("node", "shingles").mapInArrow(rows, schema).dropDuplicates(["node"])


def _pairs_between_components(listed: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` on one inverted list whose nodes lie in different components and may link.

    Long copies share hundreds of lists.  A pair is left out on a list if both nodes
    have one of their next rarer shingles in common: it is found on that one's list,
    where both stand earlier.
    """
    named = listed.select("node", "key", "size", "late").join(groups, "node", "left")
    named = named.select("node", "key", "size", "late", F.coalesce("component", "node").alias("component"))
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    named = named.join(mixed.filter("low < high").select("key"), "key")
    rarer = Window.partitionBy("node").orderBy("late").rowsBetween(-_RARER, -1)
    named = named.withColumn("rarer", F.collect_list("key").over(rarer)).join(_bitmaps(sets), "node")
    # One of two that may link is early, so the late ones of a list are joined with its early ones only.
    early = named.filter("late <= 0").select("key", *(F.col(c).alias(f"early_{c}") for c in named.columns if c != "key"))
    pairs = early.join(named, "key").filter("early_component != component and (late > 0 or early_node > node)")
    pairs = pairs.filter(_places_allow(F.col("early_late"), F.col("late")) & _sizes_allow(F.col("early_size"), F.col("size")))
    differing = reduce(Column.__add__, (F.bit_count(F.col(f"early_{c}").bitwiseXOR(F.col(c))) for c in _BITMAP))
    pairs = pairs.filter(7 * differing <= F.col("early_size") + F.col("size"))
    pairs = pairs.filter(~F.arrays_overlap("early_rarer", "rarer"))
    return pairs.select(F.greatest("early_node", "node").alias("a"), F.least("early_node", "node").alias("b"))


def _links(sets: DataFrame) -> DataFrame:
    """Linked pairs ``a`` > ``b`` of nodes, enough to join every component; all are stored."""
    listed = stored(_rare_lists(sets), "inverted-lists")
    may_link = _places_allow(F.col("late"), F.col("hub.late")) & _sizes_allow(F.col("size"), F.col("hub.size"))
    near_hub = listed.filter((F.col("node") != F.col("hub.node")) & may_link)
    near_hub = near_hub.select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b"))
    near_hub = stored(near_hub.distinct(), "pairs")
    links = _verified(near_hub, sets)
    apart = _pairs_between_components(listed, connected_components(links), sets).distinct()
    apart = apart.join(near_hub, ["a", "b"], "left_anti")
    return links.union(_verified(stored(apart, "pairs"), sets))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc``, ``n_shingles`` and ``component``, the least ``doc`` it is linked with.

    ``doc`` is the id as an integer.  Links carry over: a component holds all
    documents reachable from one another.
    """
    docs = docs.select(order_key(F.col(doc_id)).alias("doc"), F.col(text).cast("string").alias("text"))
    described = docs.mapInArrow(_describe, "doc long, n_shingles long, node long, shingles binary")
    with stored_meanwhile(described, "shingle-sets") as sets:
        members = stored(sets.select("doc", "n_shingles", "node"), "shingle-counts")
        links = _links(sets.filter("n_shingles > 0"))
    groups = connected_components(links)

    nodes = members.filter("n_shingles > 0").groupBy("node").agg(F.min("doc").alias("doc"))
    named = nodes.join(groups, "node", "left").select("node", "doc", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("doc").alias("least"))
    named = named.join(least, "component").select("node", "least")
    out = members.join(named, "node", "left")
    return out.select("doc", "n_shingles", F.coalesce("least", "doc").alias("component"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates, and of each group the one with the least id."""
    groups = near_duplicates(docs, doc_id, text)
    kept = groups.filter("doc = component").select("doc").distinct()
    return docs.join(kept, order_key(docs[doc_id]) == kept["doc"], "left_semi")
