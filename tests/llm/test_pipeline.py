"""Every stage of the corpus pipeline on small documents made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.builders import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LINES = [prose(i, 60) for i in range(20)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "test", len(t or "")) for i, t in texts.items()], SCHEMA)


def edited(text):
    """Two neighbouring words changed: no copy of the line, but a similar text."""
    words = text.split()
    return " ".join([*words[:30], "neu", "anders", *words[32:]])


TEXTS = {
    1: LINES[0], 2: "zu kurz", 3: None, 4: LINES[1] + "\n" + LINES[0], 5: edited(LINES[0]),
    6: LINES[2] + " " + LINES[3], 7: LINES[4] + "\n" + LINES[5], 8: LINES[0], 9: prose(30, 3000)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("crawl"))
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, LINES[3]), (2, "neu")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, unique, different, clean = left
    assert good == {i: t for i, t in TEXTS.items() if i not in (2, 3)}
    assert unique == {i: LINES[1] if i == 4 else t for i, t in good.items() if i != 8}
    assert different == {i: t for i, t in unique.items() if i != 5}
    assert clean == {i: t for i, t in different.items() if i != 6}
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0


def test_run_packs_what_is_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {1, 4, 7, 9}
    assert all(r.offset + r.length <= 2048 for r in rows)


def test_empty_tables(spark, folder, tmp_path):
    documents(spark, TEXTS).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_columns_with_clashing_names(spark, folder, number):
    extra = ["row", "doc", "body", "hash", "kept", "class_id", "item_id", "place"]
    docs = documents(spark, TEXTS).select("*", *[F.lit(c).alias(c) for c in extra])
    kept = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {tuple(r[c] for c in extra) for r in kept.collect()} == {tuple(extra)}
