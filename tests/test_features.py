"""Feature files as exact round trips, and linear regression against a plain least-squares solution."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from helpers import as_bag, assert_same_rows

from ledgerline.ml.regression import fit_linear, predicted
from ledgerline.plans import features, meters
from ledgerline.sources.features import FORMS, parse_features, read_features, write_features

ODD = [0.1, -0.0, 1e-320, 1.7976931348623157e308, -2.2250738585072014e-308, 1 / 3, 1e22, 123456789.123, None, float("nan"), float("inf"), -float("inf")]


@pytest.mark.parametrize("form", FORMS)
def test_numbers_come_back_as_they_were(spark, scratch, form):
    rows = [(x, ODD[-i - 1]) for i, x in enumerate(ODD)] + [(None, None)] * 2 + [(0.1, 0.1)] * 3
    write_features(spark.createDataFrame(rows, "a double, b double").repartition(3), f"{scratch}/{form}", form)
    known = [tuple(x if x is not None and math.isfinite(x) else None for x in row) for row in rows]
    assert sorted(map(repr, map(tuple, read_features(spark, f"{scratch}/{form}", ["a", "b"], form).collect()))) == sorted(map(repr, known))
    files = [open(os.path.join(scratch, form, f), newline="").read() for f in os.listdir(f"{scratch}/{form}") if f.startswith("part")]
    assert all(text.endswith("\n\n") or text == "\n" for text in files)
    assert sum(text.startswith("a;b\n") for text in files) == (len(files) if form == "semicolon" else 0)


def test_lines_from_other_programs(spark):
    lines = spark.createDataFrame([(" 0.00632  18.00   2.310 0\r",), ("   ",), ("?  x  1e3",)], "value string")
    assert as_bag(parse_features(lines, ["a", "b", "c"], "aligned").collect()) == as_bag([(0.00632, 18.0, 2.31), (None, None, 1000.0)])


@pytest.mark.parametrize("job, sql", [(features.feature_files_profile, features.FEATURE_FILES_PROFILE_SQL), (meters.meter_expected_current, meters.METER_EXPECTED_CURRENT_SQL)])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("kind", ["plain", "dependent", "constant", "far from zero"])
def test_regression_equals_least_squares(spark, kind):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(200, 2))
    if kind == "dependent":
        x[:, 1] = 3 * x[:, 0] - 1
    elif kind == "constant":
        x[:, 1] = 5
    elif kind == "far from zero":
        x += 1e7
    y = x @ [2.0, -1.0] + 4 + draw.normal(size=200)
    table = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)] + [(None, 1.0, 9.0), (1.0, 1.0, None)], "a double, b double, y double")
    model = fit_linear(table.repartition(5), "y", ["a", "b"])
    design = np.column_stack([np.ones(200), x - x.mean(axis=0)])
    plain = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(model[0] + x @ model[1], plain, rtol=0, atol=1e-6)


def test_regression_without_complete_rows(spark):
    table = spark.createDataFrame([(1.0, None)], "a double, y double")
    model = fit_linear(table, "y", ["a"])
    assert model is None and table.select(predicted(model, ["a"])).first()[0] is None
