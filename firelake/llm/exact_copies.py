"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A text is cut at the first sentence or line end behind ``CHUNK[0]`` characters, at the latest
after ``CHUNK[1]``, so that equal passages give equal chunks wherever they stand. Each
different chunk gets a 128-bit identifier, and the whole table is checked for chunks that
share one. A text's recipe is the list of its chunks' identifiers: texts are equal exactly when
their recipes are. Only chunks are moved between tasks, each different one about once, and
recipes, which have 16 bytes for every 1,000 characters or more.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firelake.settings import materialize

CHUNK = (1024, 8192)
Identifier = Callable[[Column, int], Column]


def chunks(text: Column) -> Column:
    """The text cut into chunks; joined, they give the text again. An empty text has none."""
    least, most = CHUNK
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{{least},{most}}}?[\n.!?]|.{{1,{most}}}"), F.lit(0))


def hashed(chunk: Column, seed: int) -> Column:
    """128 bits that stand for a chunk; each seed gives others."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_seed(text: DataFrame, identifier: Identifier = hashed) -> int:
    """The first seed for which no two different chunks of the column ``text`` share an identifier."""
    different = text.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    for seed in count():
        shared = different.groupBy(identifier(F.col("chunk"), seed).alias("id")).count().where("count > 1")
        if shared.isEmpty():
            return seed


def find_copies(docs: DataFrame, identifier: Identifier = hashed) -> DataFrame:
    """Columns doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``.

    Of rows with equal texts, the one with the largest ``doc_id`` is kept, a missing id counting
    as smallest; of rows that share that id too, one is kept. A null text counts as empty.
    ``docs`` may have any columns beside ``doc_id`` and ``text``; they are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seed = verified_seed(texts.select("text"), identifier)
    recipes = materialize(texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda chunk: identifier(chunk, seed)).alias("recipe")), "recipes")
    # Groups are written before the join, so that Spark can split the rows of a large group between tasks.
    groups = materialize(recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")), "groups")
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")
