"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_of_each_group_is_packed_and_nothing_blank(spark, tmp_path):
    draw = random.Random(13)
    words = [f"{a}{b}ing" for a in ("walk", "read", "wait", "turn") for b in "abcdefghijklmnopqrstuvwxyz"]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(12)]
    near = texts[3].split()
    near[-1] = "other"
    leak = " ".join(draw.choices(words, k=20))
    texts += [texts[0], " ".join(near), leak, None, " \n", "12 !"]
    # Extra columns have names that the stages use themselves.
    schema = "doc_id long, text string, lang string, n_chars long, kept string, _id long, row string"
    docs = spark.createDataFrame([(i, t, "en", 0, "x", 1, "x") for i, t in enumerate(texts)], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(12))
    assert all(r["length"] > 1 for r in packed)
