"""The corpus pipeline end to end on invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    rows = [(i, "\n".join(" ".join(rng.choices(vocabulary, k=20)) for _ in range(6)), "en",
             f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1].upper(), "en", "s0", 0) for i in range(10)]
    rows += [(200, None, None, None, None), (201, "junk " * 100, "en", "s1", 500)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumn("kept", docs.n_chars).write.parquet(f"{scratch}/documents.parquet")
    now = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:3]:
        columns = now.columns
        now = apply(spark, now, scratch)
        assert now.columns == columns
    assert {r.doc_id for r in now.collect()} == set(range(60))
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} <= set(range(60)) and packed.count() > 25
