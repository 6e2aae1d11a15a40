"""Each corpus operator over the whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import (decontaminate, lexical_search, line_spread, main_text, maxent, mixing, ngram_join,
                           personal_data, quality_rules, sharding, suffix_dedup, token_alignment, toxicity)
from viewtally.session import run_dir

SHARDS = 24


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed part of the documents, by their id: 0 to ``folds`` - 1."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document enters a mix of all sources with weights 3, 1 and 2 in turn."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_by_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = table(spark, sf_dir, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(docs, toxicity.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def personal_data_by_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of e-mail addresses, network addresses, card and phone numbers and other identifiers."""
    return personal_data.find_personal_data(table(spark, sf_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without repeats of lines that many sources share."""
    return line_spread.remove_widespread_lines(table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the place of its best match."""
    return decontaminate.benchmark_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(table(spark, sf_dir, "pages"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75 % alike."""
    return ngram_join.similar_groups(table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and the verdict of the rule cascade for every document."""
    return quality_rules.judge(table(spark, sf_dir, "documents")).drop("text")


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, by a model that learns from nine tenths of them."""
    return maxent.language_scores(table(spark, sf_dir, "documents"), fold(F.col("doc_id"), 10) == 0)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without repeats of 100-byte strings."""
    return suffix_dedup.remove_repeated_strings(table(spark, sf_dir, "documents")).drop("kept")


def best_documents_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    index = lexical_search.build_index(table(spark, sf_dir, "documents"))
    return lexical_search.search(index, table(spark, sf_dir, "benchmark"), k=10)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document and its place there, with shards of near equal bytes."""
    placed = sharding.shard_documents(table(spark, sf_dir, "documents"), SHARDS, run_dir(spark, "shard-maps"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer fit together in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                                              f"{folder}/piece_bpe_32k.model")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
