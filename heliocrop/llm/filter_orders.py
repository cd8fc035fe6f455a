"""What each filter of a chain removes, for every order in which the filters can run.

A document fails a set of the filters, its mask, and the first of them in an
order removes it.  Orders are numbered lexicographically (by their Lehmer code),
so all orders that begin alike are one range of numbers, and a mask is removed at
a given step in whole ranges: one for each beginning of filters that it passes
and one filter that it fails.  Its documents are added at the start of each range
and subtracted at its end; a running sum over the numbers then gives the removals
of all orders at once.  Documents are counted by mask first, so the work after
that does not grow with the corpus.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.llm.exact_index import WHITE_SPACE
from heliocrop.llm.frames import order_key

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SIGNS = "[#$%&*|]"
#: The filters of ``failure_counts``, by bit of the mask.
TEXT_FILTERS = "ABCDE"


def text_failures(text: Column) -> list[Column]:
    """Whether a text has too few words (A), too few different ones (B), many capitals (C) or signs (D)."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.split(trimmed, "[ \t-\r]+")
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        n_words < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words,
        100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SIGNS),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents per ``part`` and ``mask``: all (``n``), those of good quality, and toxic ones.

    Filter E, the last, fails for a text that a document of smaller id has too.
    Equal texts fail the same other filters, so they are counted before they meet,
    and then the first of them is told apart: no group of copies is gathered.

    A null text counts as empty, a null part as an empty string, and a null id as
    the smallest.  Of rows with one id and one text, the first alone is no copy.
    A document with several rows of labels has all of them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fails = text_failures(text)
    rows = docs.select(
        order_key(F.col("doc_id")).alias("doc"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0)).alias("mask"),
    )
    marks = labels.groupBy(order_key(F.col("doc_id")).alias("doc")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    alike = rows.join(marks, "doc", "left").fillna(False, ["good", "toxic"])
    alike = alike.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc").alias("doc"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("doc", "part", "good", "toxic"))
    alike = alike.withColumn("first", F.when(place == 1, 1).otherwise(0).cast("long"))
    cells = F.array(
        F.struct(F.col("mask"), F.col("first").alias("n")),
        F.struct((F.col("mask") + (1 << len(fails))).alias("mask"), (F.col("n") - F.col("first")).alias("n")),
    )
    cells = alike.select("part", "good", "toxic", F.inline(cells))
    return cells.groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def removal_ranges(filters: int) -> np.ndarray:
    """Rows (mask, step, low, high): the orders ``low`` to ``high`` - 1 in which a step removes a mask."""
    ranges = []
    for step in range(filters):
        width = factorial(filters - 1 - step)
        # Beginnings of one length come in the order of the ranges that they stand for.
        for at, beginning in enumerate(permutations(range(filters), step + 1)):
            passed = sum(1 << f for f in beginning[:-1])
            failed = 1 << beginning[-1]
            masks = (m for m in range(1 << filters) if m & failed and not m & passed)
            ranges += [(m, step, at * width, (at + 1) * width) for m in masks]
    return np.array(ranges)


def order_totals(counts: DataFrame, filters: str = TEXT_FILTERS) -> DataFrame:
    """Per part, order and step: documents kept, removed, and removed in vain or by this filter alone.

    ``counts`` has the columns of ``failure_counts``; a part has one row per mask,
    so what one task holds is bounded by the number of filters, of which there may
    be eight.  ``shapley`` is the sum of what the filter removes over all orders.
    """
    if not 1 <= len(filters) <= 8:
        raise ValueError("between one and eight filters can be ordered")
    size = len(filters)

    def totals(cells: pd.DataFrame) -> pd.DataFrame:
        orders = np.array(list(permutations(range(size))))
        of_mask = np.zeros((1 << size, 3), np.int64)
        np.add.at(of_mask, cells["mask"].to_numpy(), cells[["n", "good", "toxic"]].to_numpy(np.int64))
        mask, step, low, high = removal_ranges(size).T
        change = np.zeros((len(orders) + 1, size, 3), np.int64)
        np.add.at(change, (low, step), of_mask[mask])
        np.subtract.at(change, (high, step), of_mask[mask])
        removed, good, toxic = np.moveaxis(change.cumsum(axis=0)[:-1], 2, 0)

        has = np.arange(1 << size)[:, None] >> np.arange(size) & 1
        failing = of_mask[:, 0] @ has
        shapley = np.zeros(size, np.int64)
        np.add.at(shapley, orders, removed)
        found = {
            "kept": of_mask[:, 0].sum() - removed.cumsum(axis=1),
            "removed": removed,
            "redundant": failing[orders] - removed,
            "unique_fails": of_mask[1 << orders, 0],
            "good_lost": good,
            "toxic_lost": toxic,
            "shapley": shapley[orders],
        }
        names = ["".join(filters[f] for f in order) for order in orders]
        return pd.DataFrame(
            {
                "part": cells["part"].iloc[0],
                "filter_order": np.repeat(names, size),
                "step": np.tile(np.arange(1, size + 1), len(orders)),
                **{name: values.ravel() for name, values in found.items()},
            }
        )

    schema = (
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long"
    )
    return counts.groupBy("part").applyInPandas(totals, schema)
