"""Deep networks with batch normalisation and dropout, trained with momentum or Adam.

A hidden layer is a weighted sum, normalisation with learned scale and shift, ReLU, and dropout. Normalisation needs
sums over the whole mini-batch between layers, forwards and backwards. So the rows of a mini-batch, which are few, lie
together in one task, while the table and an epoch's batches are spread over all. The tasks take turns: each makes the
steps whose rows it holds, for every network trained on the same batches, and hands parameters and optimizer state on.

After each epoch the parameters, running averages and optimizer state are written. A run that was cut short goes on from
the last of them, and gives what it would have given: dropout masks come from the seed and the step alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.ml.network import Params, load_params, make_steps, matrix, params_table, relu, softmax

EPSILON = 1e-7


class Optimizer(NamedTuple):
    """``momentum`` or ``adam``: its learning rate and decay rates."""

    kind: str
    rate: float
    decay: float = 0.9
    square_decay: float = 0.999

    def update(self, state: Params, name: str, gradient: np.ndarray) -> None:
        """Change parameter ``name`` and what is remembered of its gradients."""
        mean = state.setdefault(f"mean.{name}", np.zeros_like(gradient))
        if self.kind == "momentum":
            mean[:] = self.decay * mean - self.rate * gradient
            state[name] = state[name] + mean
            return
        square, step = state.setdefault(f"square.{name}", np.zeros_like(gradient)), state["step"][0] + 1
        mean += (1 - self.decay) * (gradient - mean)
        square += (1 - self.square_decay) * (gradient**2 - square)
        rate = self.rate * np.sqrt(1 - self.square_decay**step) / (1 - self.decay**step)
        state[name] = state[name] - rate * mean / (np.sqrt(square) + EPSILON)


def first_state(layers: tuple[int, ...], seed: int) -> Params:
    """Normal weights with deviation sqrt(2/inputs), no shift, and no steps made."""
    draw, state = np.random.default_rng(seed), {"step": np.zeros(1)}
    for i, (inputs, outputs) in enumerate(zip(layers[:-1], layers[1:]), start=1):
        state[f"W{i}"] = draw.normal(0.0, np.sqrt(2.0 / inputs), (inputs, outputs))
        state[f"b{i}"] = np.zeros(outputs)
        if i < len(layers) - 1:
            state[f"gamma{i}"] = np.ones(outputs)
    return state


def depth(state: Params) -> int:
    return sum(name[0] == "W" for name in state)


def gradients(state: Params, x: np.ndarray, labels: np.ndarray, masks: Sequence[np.ndarray]) -> tuple[float, Params, Params]:
    """Mean loss of a mini-batch, its gradients, and the means and variances that normalised it.

    ``masks`` holds a factor for each row and unit of each hidden layer.
    """
    last, found, seen, inputs, kept = depth(state), {}, {}, [x], []
    for i in range(1, last):
        a = inputs[-1] @ state[f"W{i}"]
        mean, variance = a.mean(axis=0), a.var(axis=0)
        deviation = np.sqrt(variance + EPSILON)
        normal = (a - mean) / deviation
        out = normal * state[f"gamma{i}"] + state[f"b{i}"]
        seen |= {f"running_mean{i}": mean, f"running_variance{i}": variance}
        kept.append((normal, deviation, (out > 0) * masks[i - 1]))
        inputs.append(relu(out) * masks[i - 1])
    d = softmax(inputs[-1] @ state[f"W{last}"] + state[f"b{last}"])
    at_label = np.arange(len(labels)), labels
    loss = -np.log(d[at_label] + EPSILON).mean()
    d[at_label] -= 1
    d /= len(labels)
    for i in range(last, 0, -1):
        if i < last:
            normal, deviation, passed = kept[i - 1]
            d = d @ state[f"W{i + 1}"].T * passed
            found |= {f"gamma{i}": (d * normal).sum(axis=0), f"b{i}": d.sum(axis=0)}
            d = state[f"gamma{i}"] / deviation * (d - (normal * found[f"gamma{i}"] + found[f"b{i}"]) / len(labels))
        else:
            found[f"b{i}"] = d.sum(axis=0)
        found[f"W{i}"] = inputs[i - 1].T @ d
    return float(loss), found, seen


def dropout_masks(state: Params, rows: int, ratio: float, seed: int, step: int) -> list[np.ndarray]:
    """Which outputs of each hidden layer stay in this step."""
    return [np.random.default_rng([seed, step, i]).random((rows, state[f"W{i}"].shape[1])) >= ratio for i in range(1, depth(state))]


def output(state: Params, x: np.ndarray, dropout: float) -> np.ndarray:
    """Class probabilities: running averages normalise, and outputs shrink by what dropout left out in training."""
    last = depth(state)
    for i in range(1, last):
        normal = (x @ state[f"W{i}"] - state[f"running_mean{i}"]) / np.sqrt(state[f"running_variance{i}"] + EPSILON)
        x = relu(normal * state[f"gamma{i}"] + state[f"b{i}"]) * (1 - dropout)
    return softmax(x @ state[f"W{last}"] + state[f"b{last}"])


def shares_right(images: DataFrame, states: dict[str, Params], dropout: float) -> dict[tuple[str, str], float]:
    """Share of images whose likeliest class is their label, by network and ``split``."""
    shared = images.sparkSession.sparkContext.broadcast(states)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                x = matrix(rows, "features")
                for kind, state in shared.value.items():
                    right = pc.equal(pa.array(output(state, x, dropout).argmax(axis=1)), rows.column("label")).cast(pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array([kind] * len(x)), rows.column("split"), right], names=["model", "split", "right"])

    counted = images.select("split", "features", "label").mapInArrow(run, "model string, split string, right double")
    return {(r["model"], r["split"]): r["share"] for r in counted.groupBy("model", "split").agg(F.avg("right").alias("share")).collect()}


def train(numbered: DataFrame, count: int, evaluate: DataFrame, optimizers: Sequence[Optimizer], folder: str, layers: tuple[int, ...] = (784, 100, 100, 100, 10),
          epochs: int = 20, batch: int = 100, dropout: float = 0.5, seed: int = 7) -> list[tuple[str, int, float, float, float]]:
    """``(optimizer, epoch, train_loss, train_accuracy, test_accuracy)`` of one network for each optimizer.

    All start from the same weights and see the same batches. ``numbered`` holds training rows with ``number``
    0..count-1, ``evaluate`` those scored after each epoch, with ``split`` train or test. The states after epoch e lie
    in ``folder/epoch=e``; epochs found there aren't trained again.
    """
    spark, steps, history = numbered.sparkSession, int(max(1, count / batch)), []
    states = {o.kind: first_state(layers, seed) for o in optimizers}

    def make(states: dict[str, Params], step: int, x: np.ndarray, labels: np.ndarray) -> dict[str, float]:
        losses, masks = {}, dropout_masks(next(iter(states.values())), len(x), dropout, seed, step)
        for optimizer in optimizers:
            state = states[optimizer.kind]
            losses[optimizer.kind], found, seen = gradients(state, x, labels, masks)
            for name, gradient in found.items():
                optimizer.update(state, name, gradient)
            for name, value in seen.items():
                state[name] = 0.9 * state.get(name, value) + 0.1 * value
            state["step"] = state["step"] + 1
        return losses

    for epoch in range(1, epochs + 1):
        path = f"{folder}/epoch={epoch}"
        try:
            saved = spark.read.parquet(path)
            states = {kind: load_params(saved, kind) for kind in states}
        except AnalysisException:  # not trained yet
            states, losses = make_steps(numbered, count, (epoch - 1) * steps, steps, batch, seed, states, make)
            for kind, state in states.items():
                state["losses"] = np.array([losses[step][kind] for step in sorted(losses)])
            reduce(DataFrame.union, [params_table(spark, state, kind) for kind, state in states.items()]).write.mode("overwrite").parquet(path)
        shares = shares_right(evaluate, states, dropout)
        history += [(kind, epoch, float(state["losses"].mean()), shares.get((kind, "train")), shares.get((kind, "test"))) for kind, state in states.items()]
    return history
