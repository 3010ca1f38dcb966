"""Whitening: vectors in the directions of their own variance, each with unit variance, by incremental eigendecomposition.

A ``Spectrum`` holds the number, mean, eigenvalues and eigenvectors of the vectors seen so far. Each partition starts
with none and takes its rows in as centred rank-one updates: the new eigenvalues solve a secular equation, after
directions that don't change are set aside. A batch of many rows is first reduced to as few with the same scatter.
Spectra are then combined by groups, the eigenvectors of one being rank-one updates of another. At last the covariance
is measured in the directions found, over all rows and about their exact mean, and its eigenvectors are taken there.

Components are whole numbers, ``floor(64 * component) + 1000000``, so that sums are exact.

Odd input: null vectors and those with null or non-finite components take no part; nor do empty ones. Vectors of each
length are whitened by themselves. Repeated rows count each time. Directions without variance give no component, so
one row alone, or equal ones, give none. A ``deviation`` beyond 64 bits is null. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir

EPS = np.finfo(float).eps
SPECTRA = "width int, part long, n long, sums array<decimal(38,0)>, mean array<double>, values array<double>, vectors array<double>"
#: Spectra combined in one task.
TOGETHER = 32


class Spectrum(NamedTuple):
    """Scatter of ``n`` vectors about their ``mean``: ``vectors @ diag(values) @ vectors.T``, values rising."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(poles) + z z'`` for rising, distinct poles and non-zero z: each as its nearest pole and the
    distance from there, which keeps close ones apart. One lies above each pole, found by halving its interval."""
    gaps = np.diff(np.append(poles, poles[-1] + z @ z))
    squares, apart = z**2, poles[:, None] - poles
    middle = 1 + (squares[:, None] / (apart - gaps / 2)).sum(axis=0)
    upper = middle < 0  # still below zero halfway: the root lies in the upper half
    upper[-1] = False
    origin = np.arange(len(poles)) + upper
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, gaps / 2)
    high[-1] = gaps[-1]
    apart = poles[:, None] - poles[origin]
    for _ in range(80):
        at = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            below = 1 + (squares[:, None] / (apart - at)).sum(axis=0) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    return origin, (low + high) / 2


def rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of ``vectors @ diag(values) @ vectors.T + v v'``."""
    values, vectors, z = values.copy(), vectors.copy(), vectors.T @ v
    size = np.abs(values).max(initial=0) + z @ z
    if not size:
        return values, vectors
    # Of equal eigenvalues, all but one can be turned away from v, and then stay as they are.
    for i in np.flatnonzero(np.diff(values) <= 8 * EPS * size):
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length
    moved = np.flatnonzero(np.abs(z) > 8 * EPS * np.sqrt(size))
    if len(moved):
        poles = values[moved]
        origin, distance = secular_roots(poles, z[moved])
        apart = poles[:, None] - poles[origin] - distance  # of each pole from each root
        # The z for which these roots are exact, so that the eigenvectors are orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, -1)
        exact = np.sqrt(np.abs(np.prod(apart / between, axis=1))) * np.sign(z[moved])
        turned = exact[:, None] / apart
        vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
        values[moved] = poles[origin] + distance
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def absorb(spectrum: Spectrum | None, n: int, mean: np.ndarray, rows: np.ndarray) -> Spectrum:
    """``spectrum`` with ``n`` more vectors, given by their mean and by rows whose squares sum to their scatter."""
    d = len(mean)
    old = spectrum or Spectrum(0, mean, np.zeros(d), np.eye(d))
    total, values, vectors = old.n + n, old.values, old.vectors
    for row in (*rows, np.sqrt(old.n * n / total) * (mean - old.mean)):
        values, vectors = rank_one(values, vectors, row)
    return Spectrum(total, old.mean + (mean - old.mean) * (n / total), values, vectors)


def whole(vectors: pd.Series) -> np.ndarray:
    return np.floor(64 * np.stack(vectors).astype(float)) + 1_000_000


def _row(width: int, part: int, sums: list[int], s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"width": [width], "part": part, "n": s.n, "sums": [[Decimal(x) for x in sums]], "mean": [s.mean], "values": [s.values], "vectors": [s.vectors.ravel()]})


def _partition_spectra(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One spectrum for each length of vectors in a partition, with exact sums of the components."""
    found: dict[int, tuple[list[int], Spectrum]] = {}
    part = 0
    for batch in batches:
        part = int(batch["part"].iloc[0]) if len(batch) else part
        for width, alike in batch.groupby(batch["vector"].map(len)):
            x = whole(alike["vector"])
            sums, spectrum = found.get(width, ([0] * width, None))
            mean = x.mean(axis=0)
            rows = x - mean
            rows = np.linalg.qr(rows, mode="r") if len(rows) > width else rows
            sums = [a + sum(map(int, column)) if abs(column).max() * len(x) >= 2**53 else a + int(column.sum()) for a, column in zip(sums, x.T, strict=True)]
            found[width] = sums, absorb(spectrum, len(x), mean, rows)
    for width, (sums, spectrum) in found.items():
        yield _row(width, part, sums, spectrum)


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part", kind="stable")
    width, spectrum = int(rows["width"].iloc[0]), None
    for r in rows.itertuples(index=False):
        spread = np.sqrt(np.maximum(r.values, 0))[:, None] * np.reshape(r.vectors, (width, width)).T
        spectrum = absorb(spectrum, r.n, np.asarray(r.mean), spread)
    return _row(width, int(rows["part"].iloc[0]), [int(x) for x in np.sum([list(s) for s in rows["sums"]], axis=0)], spectrum)


def spectra(vectors: DataFrame) -> DataFrame:
    """One row for each length of ``vector``: number, exact sums, mean, and the scatter's eigenvalues and eigenvectors."""
    path = work_dir(vectors.sparkSession, "spectra")
    vectors.select("vector", F.spark_partition_id().cast("long").alias("part")).mapInPandas(_partition_spectra, SPECTRA).write.parquet(path)
    found = vectors.sparkSession.read.schema(SPECTRA).parquet(path)
    parts = found.agg(F.max("part")).first()[0] or 0
    while True:
        found = found.withColumn("part", F.floor(F.col("part") / TOGETHER)).groupBy("width", "part").applyInPandas(_combine, SPECTRA)
        if parts < TOGETHER:
            return found
        parts //= TOGETHER


def centred(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """``n`` times the distance of each component from its mean, exactly, and that distance as a double."""
    if np.abs(x).max(initial=0) * n < 2**62:
        exact = n * x.astype(np.int64) - np.array(sums, np.int64)
    else:
        exact = n * np.frompyfunc(int, 1, 1)(x) - np.array(sums, object)
    return exact, (exact / n).astype(float)


def _covariances(vectors: DataFrame, fits: dict[int, tuple[int, list[int], np.ndarray]]) -> dict[int, np.ndarray]:
    """Covariance, for each length of vectors, of their products with the columns of a matrix."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, alike in batch.groupby(batch["vector"].map(len)):
                n, sums, directions = fits[width]
                y = centred(whole(alike["vector"]), n, sums)[1] @ directions
                total[width] = total.get(width, 0) + y.T @ y / n
        for width, c in total.items():
            yield pd.DataFrame({"width": width, "at": np.arange(c.size), "share": c.ravel()})

    # As many rows as the matrices have entries, however many vectors there are.
    rows = vectors.select("vector").mapInPandas(add, "width int, at int, share double").groupBy("width", "at").agg(F.sum("share").alias("entry")).orderBy("width", "at").toPandas()
    return {int(width): entries["entry"].to_numpy().reshape(fits[int(width)][2].shape[1], -1) for width, entries in rows.groupby("width")}


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id``, ``component`` (from 1, by falling variance), ``n``, ``deviation`` (the sum of squares of n times each
    component's distance from its mean), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference of the whitened vectors' covariance from the identity)."""
    fits = {}
    for row in spectra(vectors).collect():  # one for each length
        basis = np.linalg.qr(np.reshape(row.vectors, (row.width, row.width)))[0]
        fits[row.width] = row.n, [int(x) for x in row.sums], basis
    models = {}
    for width, covariance in _covariances(vectors, fits).items():
        n, sums, basis = fits[width]
        values, turned = np.linalg.eigh(covariance)
        kept = [i for i in range(width - 1, -1, -1) if values[i] > 1e-12 * values[-1]][:components]
        models[width] = n, sums, basis @ turned[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance)
    errors = {width: float(np.abs(c - np.eye(len(c))).max(initial=0)) for width, c in _covariances(vectors, {w: m[:3] for w, m in models.items()}).items()}

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, alike in batch.groupby(batch["vector"].map(len)):
                n, sums, directions, explained = models[width]
                exact, x = centred(whole(alike["vector"]), n, sums)
                if exact.dtype == object or np.abs(exact).max(initial=0).astype(float) ** 2 * width >= 2.0**62:
                    squares = [(sum(int(v) ** 2 for v in row)) for row in exact]
                    squares = pd.array([s if s < 2**63 else None for s in squares], "Int64")
                else:
                    squares = (exact**2).sum(axis=1)
                yield pd.DataFrame({"vec_id": alike["vec_id"].to_numpy(), "n": n, "deviation": squares, "whitened": list(x @ directions), "explained": [explained] * len(x), "identity_error": errors.get(width)})

    rows = vectors.select("vec_id", "vector").mapInPandas(project, "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    return rows.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("one.whitened").alias("whitened"), F.col("one.explained").alias("explained"), "identity_error")


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part."""
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where(finite & (F.size(vector) > 0)).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector."""
    return whiten(usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
