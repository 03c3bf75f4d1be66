"""Exact copies, whitening and hard negatives against brute force on small rows."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from firelake.llm import exact_copies, hard_negatives, vectors, whitening
from tests.llm.builders import ODD, odd_documents, prose


def test_copies_match_brute_force(spark):
    long = prose(5, 4000)
    texts = [long, long[:-1] + "x", long, "x" + long, "", None, "a", "a\n", "a", "A", "é", "é", long[:9000], "x" * 20000, "x" * 20001]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies.find_copies(docs).collect()} == expected


def test_odd_rows_keep_one_of_each_text(spark):
    docs = odd_documents(spark)
    found = exact_copies.find_copies(docs).collect()
    assert len(found) == docs.count()
    assert sum(r.kept for r in found) == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert exact_copies.find_copies(spark.createDataFrame([], ODD)).count() == 0


def test_chunks_that_share_an_identifier_are_told_apart(spark):
    """The first identifiers are made to clash: they only tell a chunk's length."""
    clashing = lambda chunk, seed: exact_copies.hashed(chunk if seed else F.length(chunk), seed)
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id long, text string")
    assert exact_copies.verified_seed(docs.select("text"), clashing) == 1
    assert {r.doc_id: r.keep_id for r in exact_copies.find_copies(docs, clashing).collect()} == {1: 3, 2: 2, 3: 3}


def test_chunks_rebuild_the_text_and_survive_an_edit(spark):
    text = ". ".join(prose(i, 30) for i in range(200))
    rows = spark.createDataFrame([(text,), ("new words. " + text,)], "text string")
    first, second = (r[0] for r in rows.select(exact_copies.chunks(F.col("text"))).collect())
    assert "".join(first) == text and "".join(second) == "new words. " + text
    assert len(set(first) & set(second)) > len(first) / 2


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_matches_brute_force(spark, weigh_copies):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(-40, 40, (60, 5)) + 1_000_000, np.full(60, 7)])
    x = np.concatenate([x, x[:3].repeat(20, axis=0)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, (900, None, 0), (901, [1, 2], 0), (902, [], 0)], "id int, x array<bigint>, n int")
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - sums / n) @ directions[:, :0:-1]) / np.sqrt(values[:0:-1])
    found = whitening.whiten(df, weigh_copies=weigh_copies).orderBy("row.id").collect()
    assert [r.row.id for r in found] == list(range(len(x)))
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(expected), atol=1e-8)
    assert [r.deviation for r in found] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    assert np.allclose(found[0].explained, values[:0:-1] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id int, x array<bigint>")
    assert [(r.whitened, r.explained, r.deviation) for r in whitening.whiten(same).collect()] == [([], [], 0)] * 2
    assert whitening.whiten(same.limit(0)).count() == 0


def test_only_finite_vectors_count(spark):
    rows = [None, [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0], [1.0, -2.0]]
    df = spark.createDataFrame([(v,) for v in rows], "v array<float>")
    assert [r.v for r in df.where(vectors.finite("v")).collect()] == [[1.0, -2.0]]
    assert df.select(vectors.scaled("v", 64, 100)).collect()[-1][0] == [164, -28]


def brute_force(rows, anchors, k=5):
    ids, labels, x = (np.array(c) for c in zip(*rows))
    for a in anchors:
        scores = x @ x[ids == a][0]
        order = np.lexsort((ids, -scores))
        alike = [j for j in order if labels[j] == labels[ids == a][0] and ids[j] != a][:k]
        for p in alike:
            near = [j for j in order if labels[j] != labels[p] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            yield from ((a, ids[p], n, ids[j], scores[p], scores[j]) for n, j in enumerate(near[:k], 1))


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    """Few small numbers, so that scores tie; one label holds half of the rows; several passes."""
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2, 3])), rng.integers(-3, 4, 20).tolist()) for i in range(1500)]
    rows[40] = (40, 9, rows[40][2])  # an anchor without positives
    df = spark.createDataFrame([*rows, (1501, None, [1] * 20), (1502, 1, None), (1503, 1, [5])], "vec_id long, label int, x array<bigint>")
    found = hard_negatives.mine(df, df.where("vec_id % 40 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute_force(rows, range(0, 1500, 40)))
    assert hard_negatives.mine(df, df.limit(0)).count() == 0


def test_scan_drops_rows_before_the_last_column():
    """Rows that can't be among the best leave the scan; those that can stay with exact scores."""
    import pyarrow as pa

    x = np.zeros((1000, 64), dtype=np.int64)
    x[:, 0] = np.arange(1000)
    batch = pa.RecordBatch.from_pydict({"vec_id": np.arange(1000), "label": np.zeros(1000, dtype=int), "x": pa.array(list(x))})
    anchor = np.full(64, 1)
    rows, scores = hard_negatives.reachable(hard_negatives.Block([batch]), anchor, np.arange(1000), np.array([-10**9]), np.array([10**9]), 5)
    assert rows.tolist() == scores.tolist() == [995, 996, 997, 998, 999]
