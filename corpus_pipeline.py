"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Results are
written as Parquet between stages, so a lost executor never costs more than
the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.llm import languages, near_duplicates, packing, quality_rules
from refinery.llm.reports import read, tokenizer_file
from refinery.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut failing lines and drop documents of low quality."""
    return quality_rules.keep_clean(docs)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a dominant language; ``lang`` becomes the language found.

    Languages are learned from the documents' own labels; if there are none, all documents stay.
    """
    return languages.keep_identified(docs, languages.train(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    return near_duplicates.keep_one_each(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every kept document's tokens in sequences of 1024."""
    placed, _ = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))
    return placed.drop("part", "nth")


STAGES = [("quality", quality), ("language", language), ("near_dedup", near_dedup), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's result."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
