"""Removal of runs of lines that stood earlier in the corpus.

Lines are compared without the white space around them; blank lines do not count.
A run of lines is long enough to be a repeat if it has ``RUN_LINES`` lines or
``RUN_WORDS`` words, so one long line is a run of its own.  A text shorter than
both is a run as a whole, which only equal texts repeat.

Runs are compared by hash.  Only the shortest ones are made: a longer run is
repeated exactly where the shorter ones that cover it are.

A run is deleted if it also stands at an earlier place: in a document of smaller
id, or further up in the same one.  Runs are judged on the input, so what is
deleted does not depend on the order of work.  Blank lines inside a deleted
stretch go with it.  Null texts stay null.  Rows with equal ids and texts are one
document and are treated alike; a null id counts as the smallest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocrop.llm.frames import order_key, with_computed
from heliocrop.llm.words import SPACED, TextBytes, window_hashes, windows_within

RUN_LINES = 3
#: Fewer words than this, as in a greeting or a heading, recur by chance.
RUN_WORDS = 8


def _lines(texts: pa.Array) -> tuple[TextBytes, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes; start and end of each line (without its line end); each text's first line."""
    source = TextBytes(texts, SPACED.fold)
    breaks = np.flatnonzero(source.data == ord("\n"))
    start = np.sort(np.concatenate([source.bounds[:-1], breaks + 1]), kind="stable")
    # A line break that ends a text starts an empty last line there, before the next text's first.
    before = np.searchsorted(breaks, source.bounds[:-1])
    first = np.append(before + np.arange(len(texts)), len(start))
    end = np.append(start[1:] - 1, len(source.data))
    last = first[1:] - 1
    end[last] = source.bounds[1:]
    return source, start, end, first


def _windows(texts: pa.Array) -> dict[str, pa.Array]:
    """Per text, its shortest runs: hash, size in bytes, and first and last line."""
    source, start, end, first = _lines(texts)
    inside = SPACED.is_word[source.data]
    solid = np.flatnonzero(inside)
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    lines = np.flatnonzero(high > low)
    low, high = solid[low[lines]], solid[high[lines] - 1] + 1
    hashes = source.hash_ranges(low, high) if len(lines) else np.zeros(0, np.uint64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[low] = True
    begins = np.flatnonzero(begins)
    words = np.append(0, np.cumsum(np.searchsorted(begins, high) - np.searchsorted(begins, low)))
    size = np.append(0, np.cumsum(high - low))
    firsts = np.searchsorted(lines, first)
    lines_of_text = np.repeat(np.diff(firsts), np.diff(firsts))

    runs = []
    for count in range(1, RUN_LINES + 1):
        at = windows_within(firsts, count)
        long = (words[at + count] - words[at] >= RUN_WORDS) | (count == RUN_LINES) | (count == lines_of_text[at])
        shorter = np.minimum(words[at + count - 1] - words[at], words[at + count] - words[at + 1])
        at = at[long & (shorter < RUN_WORDS)]
        runs.append((at, at + count - 1, window_hashes(hashes, count)[at]))
    at, last, run = (np.concatenate(x) for x in zip(*runs, strict=True))
    order = np.argsort(at, kind="stable")
    at, last, run = at[order], last[order], run[order]
    text = np.searchsorted(firsts, at, side="right") - 1
    found = pa.StructArray.from_arrays(
        [
            pa.array(run.view(np.int64)),
            pa.array(size[last + 1] - size[at], pa.int32()),
            pa.array(lines[at] - first[text], pa.int32()),
            pa.array(lines[last] - first[text], pa.int32()),
        ],
        ["run", "size", "low", "high"],
    )
    dealt = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts))))
    return {"runs": pa.ListArray.from_arrays(pa.array(dealt, pa.int32()), found)}


def _without_runs(texts: pa.Array, runs: pa.Array) -> dict[str, pa.Array]:
    """The texts without the given line ranges, and how many lines went."""
    kept, removed = [], []
    for text, ranges in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
        if ranges:
            lines = text.split("\n")
            depth = np.zeros(len(lines) + 1, np.int64)
            for r in ranges:
                depth[r["low"]] += 1
                depth[r["high"] + 1] -= 1
            stays = np.cumsum(depth[:-1]) == 0
            text = "\n".join(lines[i] for i in np.flatnonzero(stays))
            removed.append(len(lines) - int(stays.sum()))
        else:
            removed.append(0)
        kept.append(text)
    return {"kept": pa.array(kept, pa.string()), "n_removed": pa.array(removed, pa.int64())}


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document as struct ``row`` with ``kept``, its text without repeated runs, and lines ``n_removed``."""
    content = F.col(text).cast("string")
    place = F.struct(order_key(F.col(doc_id)).alias("id"), F.xxhash64(content).alias("text_hash"))
    schema = "runs array<struct<run: long, size: int, low: int, high: int>>"
    found = with_computed(docs.select(place.alias("doc"), content.alias("text")), "text", _windows, schema)
    runs = found.select("row.doc", F.inline("runs"))

    here = F.struct("doc", "low")
    earliest = runs.groupBy("run", "size").agg(F.min(here).alias("earliest"), F.max(here).alias("latest"))
    earliest = earliest.filter("earliest < latest").drop("latest")
    later = runs.join(earliest, ["run", "size"]).filter(here > F.col("earliest"))
    later = later.groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("later"))

    marked = docs.select(F.struct("*").alias("row"), place.alias("doc")).join(later, "doc", "left")
    out = with_computed(marked, ["row", text], _without_runs, "kept string, n_removed long", F.col("later"))
    kept = F.when(F.col("row.row")[text].isNotNull(), F.col("kept"))
    return out.select("row.row", kept.alias("kept"), "n_removed")
