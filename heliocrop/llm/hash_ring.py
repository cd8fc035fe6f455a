"""Sharding by a consistent-hash ring whose shards have bounded loads.

The ring has a fixed number of cells.  Every shard owns many nodes on it, and a
row belongs to the next node clockwise from the cell of its id.  A full shard
takes no more rows: they go on clockwise to the next node of a shard with room.
So no shard holds more than its share, and most rows stay where they are when
shards or rows are added.

Rows are counted per cell; the walk around the ring deals out those counts, not
rows.  Each row then finds its shard by its cell and its rank there, so one
aggregation, one sort within cells and a lookup in a table of bounded size place
any number of rows.
"""

from __future__ import annotations

import hashlib
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
NODES_PER_SHARD = 128


class Range(NamedTuple):
    """The rows of ranks ``low`` to ``high`` - 1 in a cell take the places from ``slot`` on in a shard."""

    cell: int
    low: int
    high: int
    shard: int
    slot: int


def nodes(shards: int) -> list[tuple[int, int]]:
    """Cell and shard of every node, clockwise; those of a shard do not depend on how many there are."""

    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8]) % CELLS

    return sorted((cell(s, n), s) for s in range(shards) for n in range(NODES_PER_SHARD))


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard; without slack they add up to all rows and differ by one at most."""
    if slack:
        return [ceil(rows * (1 + slack) / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def deal_out(counts: np.ndarray, shards: int, slack: float = 0.0) -> list[Range]:
    """Places the rows of each cell, cell by cell clockwise."""
    ring = nodes(shards)
    room = capacities(int(counts.sum()), shards, slack)
    filled = [0] * shards
    starts = np.searchsorted([cell for cell, _ in ring], np.arange(CELLS))
    found = []
    for cell in np.flatnonzero(counts):
        at, low = int(starts[cell]), 0
        while low < counts[cell]:
            shard = ring[at % len(ring)][1]
            take = min(int(counts[cell]) - low, room[shard] - filled[shard])
            if take:
                found.append(Range(int(cell), low, low + take, shard, filled[shard]))
                filled[shard] += take
                low += take
            at += 1
    return found


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """Each row as struct ``row`` with its ``shard`` and its ``slot`` there, gapless from 0.

    Without ``slack``, the rows of any two shards differ by one at most.  With it, a
    shard may hold that share more than the mean, and fewer rows move when shards are
    added.  Ids are expected to be unique: rows that share one, or have none, are
    ranked in one task, by their values.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.col(doc_id).cast("string"))
    cell = F.pmod(place, F.lit(CELLS)).cast("int")
    counts = np.zeros(CELLS, np.int64)
    for row in docs.groupBy(cell.alias("cell")).count().toLocalIterator():
        counts[row["cell"]] = row["count"]
    ranges = spark.createDataFrame(deal_out(counts, shards, slack), "cell int, low long, high long, shard int, slot long")

    rows = docs.select(F.struct("*").alias("row"), place.alias("place"), cell.alias("cell"))
    order = Window.partitionBy("cell").orderBy("place", F.xxhash64(F.to_json("row")))
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    within = (F.col("r.cell") == F.col("t.cell")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.alias("r").join(F.broadcast(ranges).alias("t"), within)
    return placed.select("row", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))


def write_shards(placed: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Writes one folder per shard with ``row`` and ``slot``, in the order of the slots; a large shard has several files."""
    laid = placed.withColumn("part", F.floor(F.col("slot") / rows_per_file)).repartition("shard", "part")
    laid.sortWithinPartitions("shard", "slot").drop("part").write.partitionBy("shard").parquet(folder)
