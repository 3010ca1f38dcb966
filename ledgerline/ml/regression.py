"""Linear regression by least squares, fitted from one aggregation of means and covariances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(rows: DataFrame, target: str, features: Sequence[str]) -> tuple[float, list[float]] | None:
    """Intercept and weights that minimise the squared differences from ``target``; None without complete rows.

    Rows with a null target or feature are left out. Spark merges means and
    covariances without losing digits to large sums; only these come to the
    driver. Where features depend on each other, many weights are equally good
    and the smallest are taken.
    """
    names = [target, *features]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    found = rows.dropna(subset=names).agg(
        F.count("*"), *[F.avg(n) for n in names], *[F.covar_pop(a, b) for a, b in pairs]).first()
    if not found[0]:
        return None
    means, spread = np.array(found[1 : 1 + len(names)]), np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, found[1 + len(names) :], strict=True):
        i, j = names.index(a), names.index(b)
        spread[i, j] = spread[j, i] = value
    scale = np.sqrt(np.diag(spread)[1:])
    scale[scale == 0] = 1  # a constant feature explains nothing beside the intercept
    weights = np.linalg.lstsq(spread[1:, 1:] / np.outer(scale, scale), spread[1:, 0] / scale, rcond=1e-12)[0] / scale
    return float(means[0] - weights @ means[1:]), [float(w) for w in weights]


def predicted(model: tuple[float, list[float]] | None, features: Sequence[str]) -> Column:
    """The model's value for a row; null without a model, or where a feature is null."""
    if model is None:
        return F.lit(None).cast("double")
    value = F.lit(model[0])
    for weight, name in zip(model[1], features, strict=True):
        value = value + F.lit(weight) * F.col(name)
    return value
