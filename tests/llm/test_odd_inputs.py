"""Every text operator has a defined result on odd rows and on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from firelake.llm import decontamination, html_extraction, jaccard_join, language_id, line_dedup, packing, quality_rules, quality_votes, token_counts, url_filter
from tests.llm.builders import ODD, odd_documents, prose


@pytest.fixture(params=["odd", "empty"])
def docs(request, spark):
    return odd_documents(spark) if request.param == "odd" else spark.createDataFrame([], ODD)


def test_one_row_per_document(spark, docs):
    total = docs.count()
    labels = docs.where("doc_id IS NOT NULL").select("doc_id", (F.col("doc_id") % 2).alias("label")).distinct()
    votes = quality_votes.score(docs, quality_votes.fit(docs, labels)).collect()
    assert len(votes) == total and all(0 <= r.score <= 1 for r in votes)
    found = language_id.predict(docs, language_id.fit(docs)).collect()
    assert len(found) == total and {r.lang_pred for r in found if r.doc_id in (0, 1, 2, 9)} <= {"und"}
    counts = token_counts.count_tokens(docs, {"▁": -1.0, "a": -1.0}).collect()
    assert len(counts) == total and {r.n_tokens for r in counts if r.doc_id in (0, 1)} <= {0}


def test_rules_keep_all_columns(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == (sorted(["4", "4", "5", "6", "8", "None"]) if docs.count() else [])


def test_line_dedup(docs):
    rows = line_dedup.remove_copies(docs).select("row.*", F.col("text").alias("left"), "n_removed").collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id == 5:
            assert r.left == "" and r.n_removed == 1  # a copy of documents 4 and of one without an id
        if r.doc_id in (0, 1, 2, 3, 6, 8) or r.doc_id is None:
            assert r.left == r.text


def test_similar_texts(docs):
    classes = {r.doc_id: r.class_id for r in jaccard_join.similar_texts(docs).collect()}
    if docs.count():
        assert classes == {i: 4 if i == 5 else i for i in range(10)}
    else:
        assert classes == {}


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, prose(3, 30)), (2, None), (3, ""), (None, prose(9, 30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()] == ([(6, "1")] if docs.count() else [])
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_packing(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rows = packing.pack_documents(docs, file.read()).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert {r.length for r in rows if r.doc_id in (0, 1, 2)} <= {1}
    assert sum(r.piece == 0 for r in rows) == docs.count()


def test_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "no address", "", 2), (3, "http://a.example/", "<p>x", 3), (None, "://", "<", 4)], "page_id long, url string, html string, host int")
    assert {r.page_id: r.text for r in html_extraction.extract(pages).collect()} == {1: "", 2: "", 3: "x", None: "<"}
    for table in (pages, pages.limit(0)):
        judged = url_filter.judge(table, [url_filter.parse_rule("block example/")]).collect()
        assert [(r.host, r.verdict) for r in judged if r.page_id in (1, 2)] == [("", "block")] * (2 if judged else 0)
