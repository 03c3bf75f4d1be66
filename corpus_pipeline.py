"""From crawled documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on what the stage before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelake.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from firelake.llm.queries import tokenizer_definition
from firelake.settings import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier line has said, and documents of which no word is left."""
    cleaned = line_dedup.remove_copies(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    return cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(quality_rules.WORD)).select(*columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each class of similar texts.

    Similarity links texts into classes, so the last of a chain goes even if it resembles only
    the one before it.
    """
    copies = jaccard_join.similar_texts(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark; a few words that are common anyway are none."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where("NOT short_item").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_copied_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
