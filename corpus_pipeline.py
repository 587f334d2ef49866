"""A training corpus from raw documents, in four stages.

Each stage reads what the one before it kept, and is written before the next
one starts.  Run on a folder with ``documents.parquet`` and
``benchmark.parquet``.

An empty table stays empty in every stage.  Null ids, labels and sources are
allowed everywhere; further columns are kept until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.contamination import decontaminate
from shelfwise.llm.language import keep_identified
from shelfwise.llm.packing import packed_documents
from shelfwise.llm.simhash import keep_one_per_group
from shelfwise.sources.workspace import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters or with a language that stays uncertain.

    Null and empty texts have no letters, so they go.  Repeated rows share their fate."""
    return keep_identified(docs, "doc_id", "text", docs["lang"], docs["source"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Repeated rows are copies: one stays.  A document without an id stays only if
    its group has no other."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, all copies alike.  Benchmark
    items without text match nothing."""
    return decontaminate(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens.

    Longer documents are cut, none is left out; a null text counts as empty."""
    return packed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last result."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
