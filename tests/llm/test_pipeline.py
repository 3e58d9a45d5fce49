"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == counts[-1] and tokens.where("n_tokens > 0").count() > 0


def test_tokens_tell_the_training_order(spark):
    # The later a document, the longer its text: larger files are read first.
    rows = [(i, "word " * (1 + i // 50)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(12, "doc_id")
    written = corpus_pipeline.saved(docs.sortWithinPartitions("doc_id"), "order")
    tokens = corpus_pipeline.encode(spark, written, "").collect()
    assert sorted((r.place, r.doc_id) for r in tokens) == [(i, i) for i in range(1000)]


def test_mixing_keeps_whole_texts_and_own_columns(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(10)), "a", "small", f"own {i}", 0) for i in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, target string, n_chars long")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.text, r.source, r["size"], r.target) for r in mixed.collect()} == {row[:5] for row in rows}
