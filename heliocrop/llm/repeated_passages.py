"""Removal of passages that an earlier document already has, by a compacted word graph.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph, from its first
words to its last.  Edges are too many to move, so they are compacted first:
consecutive edges of a text that share their least four-word hash (the anchor)
form one path.  Copies of a passage yield the same paths inside it.

1. Anchors found in one document only cannot lie in a repeated passage.
2. Equal paths become one row with the least document that has them.
3. Edges on several paths are where paths branch; joins carry the least document
   of an edge over to every path it lies on.
4. Each text drops the words under edges that a smaller document id has.

Windows are judged on the input, so results do not depend on any order of work.
Words lie between ASCII white space and are compared unchanged.  Null and empty
texts have none.  Rows with equal ids count as one document, and a null id as
the smallest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocrop.llm.frames import order_key, shared_keys, stored, with_computed
from heliocrop.llm.words import SPACED, Words, hash_words, mix, ragged, window_hashes, windows_within

WINDOW = 13
ANCHOR_WORDS = 4
#: Most edges on one path; texts that repeat themselves would give endless ones.
PATH_EDGES = 31
#: Bits kept of an anchor: it only preselects, so a rare false match costs time, not results.
_ANCHOR_BITS = 48


class Paths:
    """The compacted paths of consecutive texts.

    ``edge``: hash of each window; ``at``: its first word; ``head``: index of each
    path's first edge; ``size``: its edges; ``anchor``, ``name``: the path's anchor
    and hash; ``text``: the text it lies in.
    """

    def __init__(self, words: Words, window: int):
        self.at = windows_within(words.first, window)
        self.edge = window_hashes(words.hashes, window)[self.at]
        least = window_hashes(words.hashes, ANCHOR_WORDS) >> np.uint64(64 - _ANCHOR_BITS)
        span, reach = window - ANCHOR_WORDS + 1, 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:]) if step < len(least) else least[:0]
            reach += step
        least = least[self.at]
        text = words.text_of_word()[self.at]
        fresh = np.ones(len(text), bool)
        fresh[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(text)), 0))
        fresh |= (np.arange(len(text)) - start) % PATH_EDGES == 0
        self.head = np.flatnonzero(fresh)
        self.size = np.diff(np.append(self.head, len(text)))
        within = np.arange(len(text)) - np.repeat(self.head, self.size)
        turned = mix(self.edge + within.astype(np.uint64))
        self.name = mix(np.add.reduceat(turned, self.head)) if len(text) else self.edge
        self.anchor, self.text = least[self.head], text[self.head]


def _of_text(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as flat values (null lists as empty) and the text number of each."""
    counts = values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return values.flatten(), np.repeat(np.arange(len(values)), counts)


def _found(key: np.ndarray, text: np.ndarray, keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Index of each (key, text) in the given ones, or -1."""
    if not len(keys):
        return np.full(len(key), -1)
    scale = np.uint64(0x9E3779B97F4A7C15)
    wanted, known = mix(key + text.astype(np.uint64) * scale), mix(keys + texts.astype(np.uint64) * scale)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known[order], wanted), len(known) - 1)]
    return np.where(known[at] == wanted, at, -1)


def _anchors(texts: pa.Array) -> dict[str, pa.Array]:
    paths = Paths(hash_words(texts, SPACED), WINDOW)
    counts = np.bincount(paths.text, minlength=len(texts))
    return {"keys": ragged(paths.anchor.view(np.int64), counts, pa.int64())}


def _shared_paths(texts: pa.Array, anchors: pa.Array) -> dict[str, pa.Array]:
    """Paths whose anchor is among the text's given ones, each with its edges."""
    paths = Paths(hash_words(texts, SPACED), WINDOW)
    keys, owner = _of_text(anchors)
    keep = _found(paths.anchor, paths.text, keys.to_numpy().view(np.uint64), owner) >= 0
    edges = paths.edge[np.repeat(keep, paths.size)].view(np.int64)
    found = pa.StructArray.from_arrays(
        [
            pa.array(paths.name[keep].view(np.int64)),
            pa.array(paths.anchor[keep].view(np.int64)),
            ragged(edges, paths.size[keep], pa.int64()),
        ],
        ["path", "anchor", "edges"],
    )
    dealt = np.append(0, np.cumsum(np.bincount(paths.text[keep], minlength=len(texts))))
    return {"paths": pa.ListArray.from_arrays(pa.array(dealt, pa.int32()), found)}


def _kept_words(texts: pa.Array, repeated: pa.Array) -> dict[str, pa.Array]:
    """Texts without the words under their repeated edges, given as path and edge bits."""
    words = hash_words(texts, SPACED)
    paths = Paths(words, WINDOW)
    marks, owner = _of_text(repeated)
    names, masks = (marks.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    at = _found(paths.name, paths.text, names.view(np.uint64), owner)
    mask = np.where(at >= 0, masks[at], 0) if len(masks) else np.zeros(len(at), np.int64)
    within = np.arange(len(paths.edge)) - np.repeat(paths.head, paths.size)
    starts = paths.at[(np.repeat(mask, paths.size) >> within) & 1 == 1]
    depth = np.zeros(len(words.hashes) + 1, np.int32)
    depth[starts] += 1
    depth[starts + WINDOW] -= 1
    removed = np.cumsum(depth[:-1]) > 0
    total = np.append(0, np.cumsum(removed))[words.first]
    kept = []
    for text, n_removed, low, high in zip(
        texts.cast(pa.binary()).to_pylist(), np.diff(total), words.first[:-1], words.first[1:], strict=True
    ):
        each = text.split()
        if n_removed:
            each = [each[i] for i in np.flatnonzero(~removed[low:high])]
        kept.append(b" ".join(each))
    return {
        "n_words": pa.array(np.diff(words.first), pa.int64()),
        "n_removed": pa.array(np.diff(total), pa.int64()),
        "kept": pa.array(kept, pa.binary()).cast(pa.string()),
    }


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document as struct ``row`` with ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` holds the words not covered by a window of thirteen whose words also
    stand in a document of smaller id, joined by one space.
    """
    body = docs.select(F.struct("*").alias("row"), order_key(F.col(doc_id)).alias("doc"))
    texts = docs.select(order_key(F.col(doc_id)).alias("doc"), F.col(text).cast("string").alias("text"))
    keys = with_computed(texts, "text", _anchors, "keys array<long>")
    known = shared_keys(keys.select("row.doc", F.explode("keys").alias("key")))
    known = stored(known.groupBy("doc").agg(F.collect_set("key").alias("anchors")), "shared-anchors")

    schema = "paths array<struct<path: long, anchor: long, edges: array<long>>>"
    found = with_computed(texts.join(known, "doc"), "text", _shared_paths, schema, F.col("anchors"))
    repeated = _repeated_edges(stored(found.select("row.doc", F.inline("paths")), "paths-of-documents"))
    repeated = repeated.groupBy("doc").agg(F.collect_set(F.struct("path", "mask")).alias("repeated"))
    schema = "n_words long, n_removed long, kept string"
    marked = body.join(stored(repeated, "repeated-edges"), "doc", "left")
    out = with_computed(marked, ["row", text], _kept_words, schema, F.col("repeated"))
    return out.select("row.row", "n_words", "n_removed", "kept")


def _repeated_edges(on_path: DataFrame) -> DataFrame:
    """Per document and path, the bits of the edges that a smaller document has too.

    ``on_path`` has ``doc``, ``path``, and the path's ``anchor`` and ``edges``.
    """
    paths = stored(on_path.groupBy("path", "anchor", "edges").agg(F.min("doc").alias("first")), "paths")
    edges = paths.select("path", "anchor", "first", F.posexplode("edges").alias("bit", "edge"))
    # The anchor stays beside the hash: under a common anchor, 64 bits tell edges apart, and elsewhere both do.
    branching = edges.groupBy("anchor", "edge").agg(F.min("first").alias("edge_first"), F.max("first").alias("edge_last"))
    branching = edges.join(branching.filter("edge_first < edge_last"), ["anchor", "edge"]).filter("edge_first < first")
    branching = branching.groupBy("path").agg(F.collect_list(F.struct("bit", "edge_first")).alias("earlier"))
    known = paths.select("path", "first", F.size("edges").alias("size")).join(branching, "path", "left")

    none = F.lit(0).cast("long")
    whole = F.when(F.col("first") < F.col("doc"), F.expr("shiftleft(1L, size) - 1")).otherwise(none)
    mask = F.aggregate(
        F.coalesce("earlier", F.array().cast("array<struct<bit: int, edge_first: bigint>>")),
        whole,
        lambda bits, e: bits.bitwiseOR(
            F.when(e["edge_first"] < F.col("doc"), F.call_function("shiftleft", F.lit(1).cast("long"), e["bit"])).otherwise(none)
        ),
    )
    marked = on_path.select("doc", "path").join(known, "path").select("doc", "path", mask.alias("mask"))
    return marked.filter("mask != 0")
