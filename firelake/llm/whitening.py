"""Whitening of whole-number vectors, with each different vector handled once.

Identical vectors are grouped first. The covariance is fitted on the groups, each weighted by
one or by its number of copies: tasks centre their vectors, multiply them, and only matrices
of one row and column for each dimension are added up. Every different vector is then whitened
once, and the result joined back to its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelake.llm.vectors import matrix, of_common_length
from firelake.settings import materialize

Centre = Callable[[np.ndarray], np.ndarray]


def _row(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.ravel()])], names=["sums"])


def _add_up(column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the weights, then the weighted sum of each dimension."""
    total = 0
    for batch in batches:
        weights = batch["weight"].to_numpy()
        total = total + np.append(weights.sum(), weights @ matrix(batch[column]))
    if np.ndim(total):
        yield _row(total)


def _multiply(column: str, centre: Centre, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted products of all pairs of dimensions, after centring."""
    total = 0
    for batch in batches:
        centred = centre(matrix(batch[column]))
        total = total + (centred.T * batch["weight"].to_numpy()) @ centred
    if np.ndim(total):
        yield _row(total)


def _collect(df: DataFrame, work: Callable, kind: str) -> np.ndarray:
    """Add up the arrays that ``work`` makes of each partition, position by position."""
    parts = df.mapInArrow(work, f"sums array<{kind}>").select(F.posexplode("sums").alias("at", "part"))
    added = parts.groupBy("at").agg(F.sum("part").alias("total")).toArrow().sort_by("at")
    return added["total"].to_numpy()


def _covariance(df: DataFrame, column: str, centre: Centre, n: int) -> np.ndarray:
    sums = _collect(df.select("weight", column), partial(_multiply, column, centre), "double")
    return sums.reshape(round(len(sums) ** 0.5), -1) / n


def _distance_from_mean(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * vectors - sums) / n


def _minus(values: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return values - mean


def _whiten(n: int, sums: np.ndarray, projection: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apart = n * matrix(batch["x"]) - sums
        if apart.size and np.square(apart.astype(float)).sum(axis=1).max() >= 2.0**63:
            raise OverflowError("the squared distance from the mean, times n * n, does not fit a long")
        whitened = (apart / n) @ projection
        columns = [batch["x"], batch["weight"], pa.array(np.square(apart).sum(axis=1)), pa.array(list(whitened), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["x", "weight", "deviation", "whitened"])


def whiten(df: DataFrame, components: int = 16, weigh_copies: bool = False) -> DataFrame:
    """Whiten the vectors in column ``x`` (array of bigint, no nulls in it) of ``df``.

    Returns for each row: ``row`` (all its columns), ``n`` (sum of the fit weights),
    ``deviation`` (squared length of n * x minus the weighted sum of all vectors, exact),
    ``whitened`` (one value for each component, by falling eigenvalue), ``explained`` (each
    component's share of the variance) and ``identity_error`` (largest entry of the whitened
    vectors' covariance minus the identity).

    A repeated row comes out as often as it came in. Null vectors and vectors of another length
    than most are left out. Components without variance are left out too, so vectors that are
    all equal get empty lists. An empty table gives an empty table.
    """
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    fit = of_common_length(materialize(df.groupBy("x").agg(weight.alias("weight")), "different_vectors"), "x")
    totals = _collect(fit, partial(_add_up, "x"), "bigint")
    n, sums = (int(totals[0]), totals[1:]) if len(totals) else (0, totals)
    projection, explained, error = np.empty((len(sums), 0)), [], 0.0
    if n:
        covariance = _covariance(fit, "x", partial(_distance_from_mean, n=n, sums=sums), n)
        values, directions = np.linalg.eigh(covariance)
        values, directions = values[::-1], directions[:, ::-1]
        used = min(components, int((values > values[0] * len(values) * np.finfo(float).eps).sum()))
        projection = directions[:, :used] / np.sqrt(values[:used])
        explained = [float(v) for v in values[:used] / np.trace(covariance)] if used else []
    whitened = materialize(fit.mapInArrow(partial(_whiten, n, sums, projection), "x array<bigint>, weight long, deviation long, whitened array<double>"), "whitened_vectors")
    if explained:
        mean = _collect(whitened.select("weight", "whitened"), partial(_add_up, "whitened"), "double")[1:] / n
        error = float(np.abs(_covariance(whitened, "whitened", partial(_minus, mean=mean), n) - np.eye(len(explained))).max())
    rows = df.select(F.struct(*df.columns).alias("row"), "x")
    return rows.join(whitened, "x").select(
        "row", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
