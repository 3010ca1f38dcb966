"""Training with batch normalisation: gradients by central differences, and interrupted runs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.ml import normalized

OPTIMIZERS = (normalized.Optimizer("momentum", 0.05), normalized.Optimizer("adam", 0.01))


def test_gradients_equal_central_differences():
    draw = np.random.default_rng(4)
    state = normalized.first_state((6, 5, 4, 3), 1)
    state |= {n: v + draw.normal(size=v.shape) * 0.1 for n, v in state.items() if n[0] in "gb"}
    x, labels = draw.normal(size=(12, 6)), draw.integers(0, 3, 12)
    masks = normalized.dropout_masks(state, 12, 0.3, 7, 0)
    _, found, _ = normalized.gradients(state, x, labels, masks)
    assert set(found) == {"W1", "W2", "W3", "b1", "b2", "b3", "gamma1", "gamma2"}
    for name, gradient in found.items():
        for at in np.ndindex(gradient.shape):
            losses = []
            for change in (1e-5, -1e-5):
                moved = state[name].copy()
                moved[at] += change
                losses.append(normalized.gradients(state | {name: moved}, x, labels, masks)[0])
            assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_adam_follows_its_definition():
    state, optimizer = {"w": np.array([1.0, -2.0]), "step": np.zeros(1)}, normalized.Optimizer("adam", 0.1)
    mean = square = np.zeros(2)
    expected = state["w"]
    for step in range(1, 6):
        gradient = np.array([0.5, -step])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        expected = expected - 0.1 * (mean / (1 - 0.9**step)) / np.sqrt(square / (1 - 0.999**step))
        optimizer.update(state, "w", gradient)
        state["step"] = state["step"] + 1
        assert np.allclose(state["w"], expected, rtol=1e-4)


def test_an_interrupted_run_gives_the_rows_of_an_unbroken_one(spark, scratch):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(3, 8))
    rows = [(i, [float(v) for v in centres[i % 3] + draw.normal(size=8) * 0.3], i % 3, "train" if i < 90 else "test") for i in range(120)]
    images = spark.createDataFrame(rows, "number long, features array<double>, label int, split string")

    def run(folder: str, epochs: int, partitions: int) -> list[tuple]:
        table = images.repartition(partitions)
        return normalized.train(table.where("split = 'train'"), 90, table, OPTIMIZERS, f"{scratch}/{folder}", (8, 6, 5, 3), epochs, batch=30, dropout=0.2, seed=3)

    whole = run("whole", 4, 1)
    assert len(whole) == 8 and len(run("broken", 2, 5)) == 4
    assert run("broken", 4, 5) == whole  # the same to the last bit, however rows are spread


def test_training_does_not_depend_on_how_results_reach_the_session(spark, scratch):
    draw = np.random.default_rng(2)
    images = spark.createDataFrame([(i, draw.normal(size=4).tolist(), i % 3, "train") for i in range(20)], "number long, features array<double>, label int, split string")
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before, found = spark.conf.get(setting), []
    try:
        for arrow in ("true", "false"):
            spark.conf.set(setting, arrow)
            found.append(normalized.train(images, 20, images, OPTIMIZERS, f"{scratch}/{arrow}", (4, 5, 3), 1, batch=10))
    finally:
        spark.conf.set(setting, before)
    assert len(found[0]) == 2 and found[0] == found[1]
