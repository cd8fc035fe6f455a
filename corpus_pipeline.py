"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_folder)`` and returns what it kept, with
the columns of ``documents``; the last returns the packed pieces.  ``run``
stores every stage's result in the shared work folder, so a lost executor costs
the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocrop.llm import language, packing, repeated_lines, shingle_join, suffix_overlap
from heliocrop.llm.exact_index import WHITE_SPACE
from heliocrop.llm.jobs import PACKING_TOKENIZER
from heliocrop.session import work_path
from heliocrop.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled ones have."""
    return language.keep_identified(docs, language.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes runs of lines that stood earlier in the corpus, and documents of which nothing is left."""
    found = repeated_lines.remove_repeated_lines(docs).filter(F.btrim("kept", F.lit(WHITE_SPACE)) != "")
    row = F.col("row").withField("text", F.col("kept")).withField("n_chars", F.length("kept").cast("long"))
    return found.select(row.alias("row")).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each_group(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    return suffix_overlap.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"), PACKING_TOKENIZER)


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark texts", remove_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stored = work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
