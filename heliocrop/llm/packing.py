"""Packing documents into training sequences by best-fit decreasing, over the whole corpus.

Documents of equal length are interchangeable, so the driver packs a histogram
of lengths (at most one entry per possible length) instead of documents: longest
first, each into the open sequence with the least room that still fits, found in
a segment tree over remaining room.  The result is a short list of placements,
"the next n documents of this length go to these n sequences at this offset",
which every task applies to its own rows.  The packing equals one best-fit
decreasing run over all documents, with nothing but the histogram in one place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.llm.encoding import WordEncoder, shared_encoder
from heliocrop.llm.frames import stored, with_computed

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Parts that the documents of one length are numbered in, so that a common length is spread out.
_SALTS = 64


class Placement(NamedTuple):
    """Documents ``rank`` to ``rank + count`` of a length go to as many sequences from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class RoomTree:
    """Segment tree over amounts of room, counting the open sequences that have each."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, room: int, count: int) -> None:
        at = room + self.size
        while at:
            self.counts[at] += count
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        at = length + self.size
        while not self.counts[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        return at - self.size


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Best-fit decreasing over ``histogram`` (documents by length, 1 to ``capacity``)."""
    tree, open_, placements, opened = RoomTree(capacity), {}, [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = open_[room].pop()
                tree.add(room, -count)
            # Least room first: a sequence takes documents of this length until no more fit.
            each = room // length
            full = min(count, left // each)
            groups = [(first, full, each)]
            if full < count:
                groups += [(first + full, 1, left - full * each), (first + full + 1, count - full - 1, 0)]
            for start, bins, taken in groups:
                if bins:
                    for i in range(taken):
                        placements.append(Placement(length, rank, bins, start, capacity - room + i * length))
                        rank += bins
                        left -= bins
                    open_.setdefault(room - taken * length, []).append((start, bins))
                    tree.add(room - taken * length, bins)
    return placements


def pieces(docs: DataFrame, text: str, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document and its end mark, cut where longer than ``capacity``.

    Returns each document as struct ``row``, once per piece, with ``piece``,
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null text counts as empty and has the end mark alone.  ``tokenizer_file``
    is opened by the executors; a relative name is looked up in ``TOKENIZER_DIR``.
    """

    def start() -> WordEncoder:
        return shared_encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file))

    def compute(encoder: WordEncoder, texts: pa.Array) -> dict[str, pa.Array]:
        out = []
        for ids in encoder.encode_all(texts):
            ids += END_OF_DOCUMENT.to_bytes(4, "little")
            cuts = range(0, len(ids), 4 * capacity)
            parts = (ids[at : at + 4 * capacity] for at in cuts)
            out.append([(n, n * capacity, len(part) // 4, part) for n, part in enumerate(parts)])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        return {"pieces": pa.array([[dict(zip(kind.names, p, strict=True)) for p in x] for x in out], pa.list_(kind))}

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    return with_computed(docs, text, compute, schema, start=start).select("row", F.inline("pieces"))


def pack(items: DataFrame, key: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``items`` is read three times, so pass a stored table.  ``key`` are columns
    that tell rows apart; rows equal in them may swap places.
    """
    salt = F.pmod(F.xxhash64(*key), F.lit(_SALTS))
    salted = items.withColumn("_salt", salt)
    counts = salted.groupBy("length", "_salt").agg(F.count("*").alias("_rows"))
    histogram = {r["length"]: r["rows"] for r in counts.groupBy("length").agg(F.sum("_rows").alias("rows")).collect()}
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_salt", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*key)) - 1
    ranked = salted.withColumn("_within", within).join(starts, ["length", "_salt"])
    place = _placer(plan_packing(histogram, capacity))(F.col("length"), F.col("_before") + F.col("_within"))
    return ranked.withColumn("_place", place).select(
        *items.columns, F.col("_place.sequence_id"), F.col("_place.offset")
    )


def _placer(placements: list[Placement]) -> Column:
    table = np.array(sorted(placements), np.int64).reshape(-1, 5)
    wide = 1 << 50
    starts = table[:, 0] * wide + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for length, rank in batches:
            found = table[np.searchsorted(starts, length.to_numpy() * wide + rank.to_numpy(), side="right") - 1]
            yield pd.DataFrame({"sequence_id": found[:, 3] + rank.to_numpy() - found[:, 1], "offset": found[:, 4]})

    return place


def pack_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cuts and places all documents in one go.

    Returns per piece its document's id, ``piece``, ``start``, ``length``, its
    token ``ids`` (as in ``pieces``), and its place: ``sequence_id`` and ``offset``.
    """
    cut = pieces(docs, text, tokenizer_file).select(f"row.{doc_id}", "piece", "start", "length", "ids")
    return pack(stored(cut, "pieces"), [doc_id, "piece"])
