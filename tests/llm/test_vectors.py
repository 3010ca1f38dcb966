"""Hard negatives against brute force, and whitening against a plain eigendecomposition, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, ids string, n string"


def made_up(n: int = 700, size: int = 12) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, and odd ones at the end."""
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(6, size))
    rows = [(i, [float(v) for v in np.float32(centres[i % 6] + dice.normal(size=size) * 0.4)], int(i % 4)) for i in range(n)]
    rows += [(n + i, rows[20][1], i % 4) for i in range(60)]
    odd = [(None, 0), ([], 1), ([float("nan")] * size, 1), ([1.0] * (size - 1) + [float("inf")], 2), ([None] * size, 2), ([1.0] * size, None), ([0.0] * size, 1)]
    return [(*r, "x", "ids", "n") for r in rows + [(10_000 + 10 * i, v, label) for i, (v, label) in enumerate(odd)]]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5)


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    rows = sorted((i, [int(np.floor(256 * np.float64(v))) for v in x], label) for i, x, label in rows)
    out = set()
    for anchor, x, label in rows:
        if anchor % every:
            continue
        scores = sorted((-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(x, y, strict=True)))), i, other) for i, y, other in rows if len(x) == len(y))
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:5]:
            near = [(s, i) for s, i, other in scores if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


def taking_part(rows: list[tuple]) -> list[tuple]:
    return [r[:3] for r in rows if r[1] and r[2] is not None and all(v is not None and np.isfinite(v) for v in r[1])]


def test_hard_negatives_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 64)
    rows = hard_negatives.usable(vectors)
    found = [tuple(r) for r in hard_negatives.mine(rows, rows.where("vec_id % 10 = 0")).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(taking_part(made_up()), 10)


def test_hard_negatives_of_large_and_differently_long_vectors(spark):
    dice = np.random.default_rng(5)
    rows = [(i, [float(np.float32(v)) for v in dice.normal(size=3 + i % 2) * 10.0 ** dice.integers(0, 12)], i % 3) for i in range(60)]
    usable = hard_negatives.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {tuple(r) for r in hard_negatives.mine(usable, usable.where("vec_id % 5 = 0")).collect()} == plain_negatives(rows, 5)
    assert hard_negatives.mine(usable.limit(0), usable.limit(0)).count() == 0


def test_segment_summaries_bound_every_score():
    dice = np.random.default_rng(7)
    a, b = np.floor(dice.normal(size=(50, 10)) * 300), np.floor(dice.normal(size=(40, 10)) * 300)
    before = np.inf
    for level in (1, 2, 4, 16):
        low, high = hard_negatives.bounds(hard_negatives.summarise(a, level), hard_negatives.summarise(b, level))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all() and (high - low).mean() <= before
        before = (high - low).mean()


def test_rank_one_updates_keep_an_eigendecomposition():
    dice = np.random.default_rng(1)
    for size in (1, 2, 7, 20):
        matrix, values, basis = np.zeros((size, size)), np.zeros(size), np.eye(size)
        for i in range(40):
            # Every seventh one lies along a known direction, or is zero, so that all others are set aside.
            v = dice.normal(size=size) * 10 ** dice.uniform(-3, 3) if i % 7 else basis[:, 0] * (i % 2)
            matrix += np.outer(v, v)
            values, basis = whitening.rank_one(values, basis, v)
            assert np.allclose(basis * values @ basis.T, matrix, rtol=0, atol=1e-12 * max(1, np.abs(matrix).max()))
            assert np.allclose(basis.T @ basis, np.eye(size), atol=1e-12)


def test_whitening_equals_a_plain_eigendecomposition(vectors, monkeypatch):
    monkeypatch.setattr(whitening, "TOGETHER", 2)  # several rounds of combining
    found = whitening.whiten(whitening.usable(vectors), 8).toPandas()
    rows = [(i, v) for i, v, *_ in made_up() if v and all(x is not None and np.isfinite(x) for x in v)]
    ids, x = np.array([r[0] for r in rows]), np.array([[int(np.floor(64 * v)) + 10**6 for v in r[1]] for r in rows])
    exact = len(x) * x - x.sum(axis=0)
    centred = exact / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    plain = (centred @ directions / np.sqrt(values))[:, ::-1][:, :8]
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.allclose(whitened * np.sign((whitened * plain).sum(axis=0)), plain, atol=1e-9)
    assert (found.drop_duplicates("vec_id").set_index("vec_id")["deviation"].loc[ids] == (exact**2).sum(axis=1)).all()
    assert np.allclose(found.drop_duplicates("component").sort_values("component")["explained"], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert (found["n"] == len(x)).all() and found["identity_error"].max() < 1e-9


def test_whitening_of_few_equal_and_large_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema).withColumnRenamed("embedding", "vector")).count() == 0
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)] + [(9, [1.0, 2.0]), (10, [1.0, 2.0])]
    found = whitening.whiten(whitening.usable(spark.createDataFrame(rows, schema))).collect()
    assert {(r.vec_id, r.component) for r in found} == {(i, 1) for i in range(9)} and found[0].explained == pytest.approx(1)
    large = whitening.whiten(whitening.usable(spark.createDataFrame([(0, [1e12, 0.0]), (1, [-1e12, 3.0]), (2, [5e11, 9.0])], schema))).collect()
    assert len(large) >= 3 and all(r.deviation is None for r in large)
