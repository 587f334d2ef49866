"""The corpus pipeline on documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline
from shelfwise.sources.workspace import new_work_dir


def test_stages_keep_clean_documents_only(spark):
    rng = random.Random(8)
    syllables = "ka lo mi ten ur sa pre vol na ri".split()
    text = lambda n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    clean = [text(rng.randint(20, 300)) for _ in range(40)]
    leak = text(25)
    rows = [*enumerate(clean), (100, clean[3]), (101, clean[4]), (102, f"{text(30)} {leak} {text(30)}"), (103, "123 %%% ***"), (104, None)]
    folder = new_work_dir(spark, "test-pipeline")
    frame = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = frame
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == frame.columns
    assert {r.doc_id for r in docs.collect()} == set(range(40))
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(40))


def test_empty_and_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, id string, vote int"
    folder = new_work_dir(spark, "test-empty-pipeline")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
    # Made up: a null in every column, and rows that stand there twice.
    words = "the green house stands near the river and nobody walks through its garden in summer"
    rows = [(None, words, None, None, None, None, None), (1, words + " today", "en", "src", 9, "a", 1), (1, words + " today", "en", "src", 9, "a", 1), (2, None, "en", None, 0, "b", 2)]
    odd = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd = stage(spark, odd, folder)
    kept = [r.doc_id for r in odd.collect()]
    assert kept.count(1) == 1 and 2 not in kept
