"""Exact deduplication through an extendible-hash index kept on shared files.

The index holds one entry per distinct text: its digest, the row that stays, and
how many rows had it.  A directory over the leading bits of the digest maps each
key range to a bucket.  A bucket over its capacity is split by one more bit, and
the directory doubles when it has no bit left.  One task owns each bucket and
writes its key range as sorted Parquet, so a later lookup reads the ranges it
needs.  Within a bucket, entries with one 64-bit hash form a chain and are told
apart by comparing the bytes of their SHA-256 digests.

Copies are counted before any shuffle, so a text that makes up a third of a
corpus is one entry like any other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocrop.llm.frames import stored

#: ASCII white space, which does not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Finest key ranges that are counted, as bits of the digest; also the deepest directory.
RANGE_BITS = 16
BUCKET_ENTRIES = 1_000_000


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each finest key range: overfull buckets split until all fit or are one range.

    ``counts`` holds the entries of each range; its length is a power of two.
    The directory starts with one slot and doubles whenever the bucket to split
    already uses all its bits.
    """
    total = np.append(0, np.cumsum(counts))
    slots = [(0, len(counts))]
    while True:
        overfull = {(low, high) for low, high in slots if total[high] - total[low] > capacity and high - low > 1}
        if not overfull:
            break
        if any(high - low == len(counts) // len(slots) for low, high in overfull):
            slots = [slot for slot in slots for _ in range(2)]
        width = len(counts) // len(slots)
        slots = [
            (low, high) if (low, high) not in overfull
            else ((low, (low + high) // 2) if at * width < (low + high) // 2 else ((low + high) // 2, high))
            for at, (low, high) in enumerate(slots)
        ]
    starts = sorted({low for low, _ in slots})
    return np.searchsorted(starts, np.arange(len(counts)), side="right") - 1


def keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per row: ``doc_id``, ``digest`` of the normalised text, its leading ``hash``, and code points."""
    digest = F.sha2(normalised(F.col(text)), 256)
    size = F.coalesce(F.length(F.col(text).cast("string")), F.lit(0))
    found = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(digest).alias("digest"), size.alias("size"))
    return found.withColumn("hash", F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long"))


def build_index(rows: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Writes the index of ``keys`` rows to the shared work folder and returns it as a table.

    Of equal texts, the row with the most code points stays, then the smallest id.
    """
    spark = rows.sparkSession
    first = F.min(F.struct((-F.col("size")).alias("size"), F.col("doc_id")))
    entries = rows.groupBy("hash", "digest").agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    key_range = F.shiftright("hash", 60 - RANGE_BITS).cast("int")
    entries = stored(entries.withColumn("key_range", key_range), "text-entries")

    counts = np.zeros(1 << RANGE_BITS, np.int64)
    for row in entries.groupBy("key_range").count().toLocalIterator():
        counts[row["key_range"]] = row["count"]
    buckets = directory(counts, capacity)
    table = spark.createDataFrame([(i, int(b)) for i, b in enumerate(buckets)], "key_range int, bucket int")
    owned = entries.join(F.broadcast(table), "key_range").drop("key_range")
    owned = owned.repartition(int(buckets.max()) + 1, "bucket").sortWithinPartitions("bucket", "hash", "digest")
    return stored(owned, "text-index")


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``keys`` rows with the index entry of their text; nulls where the index lacks it."""
    same = (F.col("k.hash") == F.col("i.hash")) & (F.col("k.digest") == F.col("i.digest"))
    return rows.alias("k").join(index.alias("i"), same, "left").select("k.*", "i.keep_id", "i.group_size")
