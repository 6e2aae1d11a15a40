"""Prepare a training corpus: five stages from raw documents to a weighted mix.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept. Every result
is written as Parquet and read again, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import decontaminate, line_spread, mixing, ngram_join, toxicity
from viewtally.llm.queries import table
from viewtally.llm.staging import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on all labels, finds toxic."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeats of widespread lines out of texts; documents with nothing else go."""
    cleaned = line_spread.remove_widespread_lines(docs)
    only_repeats = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (cleaned.where(F.coalesce(~only_repeats, F.lit(True))).drop("n_removed_lines")
            .withColumn("n_chars", F.length("text").cast("long")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontaminate.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix, with how often each one enters it (``copies``)."""
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    chosen = mixing.mix_sources(sizes).where("copies > 0").select(F.col("doc_id").alias("_id"), "copies")
    return docs.join(chosen, F.col("doc_id") == F.col("_id")).drop("_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
