"""Reports over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import (
    alignment, byte_bpe, co_training, hard_negatives, languages, licenses, near_duplicates, packing, prefix_counts, quality_rules,
    signature_trees, top_k, url_filter)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_report(read(spark, data_dir, "documents")).drop("clean_text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).drop("notices")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.encode_documents(read(spark, data_dir, "documents"), ranks, decode=True)
    return ids.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and how much of it fits a 2048-token window."""
    steps = prefix_counts.count_prefixes(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)
    return steps.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"), "fitting_chars")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed 1024-token sequences."""
    placed, _ = packing.pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return placed.drop("part", "nth")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of the learning."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("share").alias("score"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product, for every fiftieth embedding."""
    vectors = read(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), top_k.whole_vectors(F.col("embedding"), 256).alias("vector")
    ).where("id is not null and vector is not null")
    return top_k.top_k(vectors, vectors.where("id % 50 = 0")).select(
        "query_id", "rank", F.col("item_id").alias("vec_id"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from co-trained classifiers."""
    docs = read(spark, data_dir, "documents")
    return co_training.score_documents(docs, co_training.train(docs, read(spark, data_dir, "labels")))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document."""
    aligned = alignment.align(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    documents, _ = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return documents


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row has a shifted label, as noise to find."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), label.cast("long").alias("label"),
        top_k.whole_vectors(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(rows, rows.where("id % 100 = 0"))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between texts that share at least 85 % of their four-word shingles."""
    return signature_trees.similar_documents(read(spark, data_dir, "documents"))
