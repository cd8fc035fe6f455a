"""Running Arrow functions over DataFrames, and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliocrop.session import work_path

#: Bytes of text that one step of a numpy computation holds at a time.
SLICE_BYTES = 4_000_000
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back.

    Later steps restart from the stored table if executors are lost, so Spark may
    drop this step's shuffle files as soon as it is written.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a large table that nothing reads after the block; its folder is then removed."""
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    df.write.parquet(path)
    yield spark.read.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_computed(
    df: DataFrame, text: str | list[str], compute: Callable[..., dict[str, pa.Array]], schema: str, *others: Column,
    start: Callable[[], object] | None = None,
) -> DataFrame:
    """Each row of ``df`` as struct ``row``, beside the columns computed from its ``text``.

    ``text`` names a column, or lists the names that lead to a field.  ``compute``
    gets one slice of the texts (null as an empty text), and of each of the
    ``others``, and returns one array per column of ``schema``.  With ``start``,
    what that returns in each task comes first.  The struct keeps the caller's
    columns apart, so equal names cannot clash.
    """
    added = T._parse_datatype_string(schema)
    source = df.select(F.struct("*").alias("row"), *(c.alias(f"other{i}") for i, c in enumerate(others)))
    out = T.StructType([source.schema["row"], *added.fields])
    path = [text] if isinstance(text, str) else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (start(),) if start else ()
        for batch in batches:
            texts = batch.column("row")
            for name in path:
                texts = pc.struct_field(texts, name)
            texts = texts.cast(pa.string()).fill_null("")
            for at, count in text_slices(texts):
                part = batch.slice(at, count)
                columns = compute(*first, texts.slice(at, count), *part.columns[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *(columns[f.name] for f in added.fields)], out.names
                )

    return source.mapInArrow(run, out)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Starts and counts of consecutive texts of ``limit`` bytes together; a longer text is alone."""
    start = size = 0
    for at, length in enumerate(pc.binary_length(texts).to_pylist()):
        if size + length > limit and at > start:
            yield start, at - start
            start, size = at, 0
        size += length
    if len(texts) > start:
        yield start, len(texts) - start


def shared_keys(keys: DataFrame) -> DataFrame:
    """Rows (``doc``, ``key``) whose key occurs with another ``doc`` too, and its least as ``first``.

    Keys are counted before the shuffle, and adaptive joins split a common one.
    """
    seen = keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    return keys.join(seen.filter("first < last").select("key", "first"), "key")


def order_key(doc_id: Column) -> Column:
    """An integer id for comparisons; null counts as the smallest."""
    return F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63)))
