"""Queries that apply the operators of this package to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelake.llm import (
    decontamination,
    exact_copies,
    hard_negatives,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    quality_votes,
    token_counts,
    url_filter,
    vectors,
    whitening,
)

URL_RULES = ["allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document: the checksum of its id's digits, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition() -> str:
    """Definition of the tokenizer that the training sequences are built for."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds; the third is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return url_filter.judge(_table(spark, folder, "pages"), [url_filter.parse_rule(r) for r in URL_RULES])


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract(_table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), token_counts.read_scores(_tokenizer_file("piece_bpe_32k.model")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds; the fourth is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = quality_votes.fit(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = quality_votes.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line has already said."""
    cleaned = line_dedup.remove_copies(_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "text", "n_removed")


def document_similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return jaccard_join.similar_texts(_table(spark, folder, "documents"))


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and which."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_definition())


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text is kept."""
    return exact_copies.find_copies(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding, rounded to 64ths and whitened, one row for each component."""
    vecs = _table(spark, folder, "embeddings").where(vectors.finite("embedding"))
    whitened = whitening.whiten(vecs.select("vec_id", vectors.scaled("embedding", 64, 1_000_000).alias("x")))
    values = whitened.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"))
    return values.select(
        "row.vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh has a wrong label, as noisy data have."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    usable = _table(spark, folder, "embeddings").where(F.col("label").isNotNull() & vectors.finite("embedding"))
    rows = usable.select("vec_id", label.alias("label"), vectors.scaled("embedding", 256).alias("x"))
    return hard_negatives.mine(rows, rows.where("vec_id % 100 = 0"))
