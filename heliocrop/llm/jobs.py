"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_folder)`` and returns one row per input row
(or per piece) with counts and digests, so that two runs or two versions of a
corpus can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocrop.llm import (
    chat_tree,
    exact_index,
    filter_orders,
    hash_ring,
    language,
    packing,
    repeated_lines,
    repeated_passages,
    shingle_join,
    spelling_variants,
    suffix_overlap,
    token_trees,
    warc,
)
from heliocrop.llm.frames import stored
from heliocrop.session import work_path
from heliocrop.sources.tables import read_table

#: Vocabulary files, looked up in the folder that TOKENIZER_DIR names.
PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 40


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they come from, and the verdict."""
    found = suffix_overlap.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    hit = suffix_overlap.covered_words(F.col("matches"))
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        suffix_overlap.contaminated(hit, F.col("n_words")).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the copy that stays for its text, how many there are, and the text's digest."""
    rows = exact_index.keys(read_table(spark, data_dir, "documents"), "doc_id", "text")
    found = exact_index.look_up(rows, exact_index.build_index(rows))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words dropped as an earlier document's, and the digest of those kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_passages.remove_repeated(docs)
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the predicted language; one document in five is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its token range and digest, and its place in a training sequence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = packing.pack_documents(docs, PACKING_TOKENIZER)
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from the formatted sequences: its turns and the text trained on."""
    found = chat_tree.read_back(chat_tree.format_trees(conversations, CHAT_RANKS), CHAT_RANKS)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return found.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the least document of its near-duplicate group."""
    found = shingle_join.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, read back from the archive just written: payload size and digest, and what its record refers to."""
    archive = work_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive)
    found = warc.read_archive(spark, archive).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
    size = found.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("first_bytes")
    )
    return found.join(size, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without runs of lines that stood earlier, and how many lines went."""
    found = repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("kept").alias("text"), "n_removed")


def recounted_tokens(documents: DataFrame) -> DataFrame:
    """Per document: tokens before and after its ``edits``, and how many characters had to be encoded again."""
    trees = token_trees.build_trees(documents.select("doc_id", "text", "edits"), "text", CHAT_RANKS)
    found = token_trees.apply_edits(trees, ["row", "text"], F.col("row.edits"), CHAT_RANKS)
    return found.select("row.row.doc_id", "tokens_before", "tokens_after", "chars_encoded", F.length("edited").alias("n_chars"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, order of the five text filters and step: what is kept and removed, and at what loss."""
    counts = filter_orders.failure_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_orders.order_totals(counts)


def spelling_variants_of(documents: DataFrame) -> DataFrame:
    """Per word of the texts: how many words are one letter away, and the common spelling it belongs to."""
    return spelling_variants.group_variants(stored(spelling_variants.count_words(documents), "words"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size and digest, and its place in one of forty shards of equal row counts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = hash_ring.assign_shards(docs, SHARDS)
    return placed.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
