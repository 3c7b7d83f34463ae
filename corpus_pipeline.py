"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept, with their columns,
and its result is written before the next one starts. The last stage packs what
is left into training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import anchors, linefreq, probminhash, slackpack, toxicity
from meteoflow.llm.queries import BYTE_VOCABULARY, read_table, vocabulary
from meteoflow.llm.rows import other_columns, rebuilt, row_key
from meteoflow.session import scratch_path, use_small_batches

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats in many documents, and documents that are poor or lose most of their words.

    A document of fewer than 50 words is poor, as is one that mostly repeats itself. Rows that
    repeat a document stay or go together.
    """
    use_small_batches(spark)
    judged = linefreq.judge_documents(docs, "doc_id", "text", "source").filter("kept")
    rows = docs.select(row_key(docs, "doc_id", "text"), other_columns(docs, "text"), docs["text"].alias("whole"))
    kept = rows.join(judged.select("row_key", "boilerplate").dropDuplicates(["row_key"]), "row_key")
    cut = F.when(F.size("boilerplate") == 0, F.col("whole")).otherwise(linefreq.without_lines(F.col("whole"), F.col("boilerplate")))
    return rebuilt(kept.withColumn("text", cut), docs, "text")


def toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score 0.5 or more for toxicity, learning from the labels of those at hand."""
    use_small_batches(spark)
    channel = toxicity.Channel(toxicity.character_trigrams(docs, "text"))
    words = toxicity.learn_toxic_words(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "toxic", channel)
    return rebuilt(toxicity.score_toxicity(docs, "text", words, channel).filter("toxicity < 0.5"), docs, "text")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    use_small_batches(spark)
    kept = probminhash.near_duplicates(docs, "doc_id", "text").filter("keep").select("row_key")
    rows = docs.select(row_key(docs, "doc_id", "text"), other_columns(docs, "text"), docs["text"].alias("text"))
    return rebuilt(rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]), docs, "text")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that stand in more than one place; every document stays."""
    use_small_batches(spark)
    return rebuilt(anchors.remove_repeats(docs, "text", window=35), docs, "text")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 ids."""
    use_small_batches(spark)
    return slackpack.pack_documents(docs, "doc_id", "text", vocabulary(BYTE_VOCABULARY), end_id=0, size=1024)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_texts),
    ("near-duplicates", near_copies),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
