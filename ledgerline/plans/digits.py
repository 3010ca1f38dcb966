"""Digit-image jobs over ``digit_files`` (gzipped IDX shards) and ``net_weights`` (stored networks)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.ml import digits, network, normalized
from ledgerline.operators.ranking import global_rank
from ledgerline.operators.series import smooth_series
from ledgerline.session import work_dir
from ledgerline.sources.topics import read_table

SEED = 7
BATCH = 100
STORED_MLP = "mlp_784_50_100_10"
STORED_CONV = "conv_30x5x5"
EPSILON = 1e-6


def _decoded(spark: SparkSession, tables_dir: str, split: str | None = None, with_pixels: bool = True) -> DataFrame:
    files = read_table(spark, tables_dir, "digit_files")
    if split:
        # Filter the files, not the images: the filter reaches the scan and other shards are never decoded.
        files = files.where(F.col("split") == split)
    return digits.decode_idx_files(files, with_pixels=with_pixels)


def digit_idx_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per image with its 784 pixels and the label at the same position of its shard."""
    return _decoded(spark, tables_dir)


def _prepared(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    return digits.prepare(_decoded(spark, tables_dir, split))


def digit_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixels scaled to the unit interval as flat 784-value feature vectors."""
    return _prepared(spark, tables_dir)


def digit_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each image label as a ten-value indicator vector."""
    decoded = _decoded(spark, tables_dir, with_pixels=False)
    return decoded.select("split", "shard", "position", "label", digits.one_hot(F.col("label")).alias("one_hot"))


def digit_first_n(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` test images in file order (shard, then position)."""
    test = _decoded(spark, tables_dir, "test", with_pixels=False)
    return test.select("shard", "position", "label").orderBy("shard", "position").limit(n)


def digit_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded random order of the training images; each image keeps its label."""
    train = _decoded(spark, tables_dir, "train", with_pixels=False)
    return digits.shuffle_rows(train, SEED, ["split", "shard", "position"]).select("rank", "shard", "position", "label")


def digit_sample_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of mini-batches of 100 training images drawn with replacement (seed 7)."""
    train = _decoded(spark, tables_dir, "train", with_pixels=False).select("shard", "position", "label")
    numbered = global_rank(train, ["shard", "position"], "number")
    count = numbered.count()
    steps = max(1, math.ceil(count / BATCH))
    drawn = digits.sample_batches(numbered, count, steps, BATCH, SEED)
    return drawn.select("step", "slot", "shard", "position", "label")


def _stored(spark: SparkSession, tables_dir: str, model: str) -> network.Params:
    return network.load_params(read_table(spark, tables_dir, "net_weights"), model)


def digit_network_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image scored by the stored sigmoid network: ten outputs and the top class."""
    params = _stored(spark, tables_dir, STORED_MLP)
    return network.score(digit_prepare(spark, tables_dir), params, hidden="sigmoid", output="sigmoid")


def digit_network_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled images per split whose top class equals the label."""
    return network.accuracy(digit_network_score(spark, tables_dir))


def digit_network_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy and squared-error loss of the stored network's outputs per split."""
    return network.loss(digit_network_score(spark, tables_dir))


def digit_network_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient of the mean softmax cross-entropy over all labelled training images."""
    params = {k: v for k, v in _stored(spark, tables_dir, STORED_MLP).items() if k[0] in "Wb"}
    train = _prepared(spark, tables_dir, "train").where(F.col("label").between(0, 9))
    return network.gradient(train, params, hidden="sigmoid")


def fit_standardizer(features: DataFrame, column: str = "features") -> tuple[np.ndarray, np.ndarray]:
    """Per-feature mean and population variance, computed in one distributed pass."""
    stats = (features.select(array_to_vector(column).alias("_v"))
             .select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s"))
             .select(vector_to_array("s.mean").alias("mean"), vector_to_array("s.variance").alias("variance"),
                     F.col("s.count").alias("count"))
             .first())
    n = stats["count"]
    mean = np.asarray(stats["mean"])
    variance = np.asarray(stats["variance"]) * ((n - 1) / n if n > 1 else 0.0)
    return mean, variance


def standardize(df: DataFrame, mean: np.ndarray, variance: np.ndarray, column: str = "features",
                gamma: float = 1.0, beta: float = 0.0) -> DataFrame:
    """``gamma * (x - mean) / sqrt(variance + 1e-6) + beta`` per feature."""
    m = F.array(*[F.lit(float(v)) for v in mean])
    inv = F.array(*[F.lit(float(1.0 / math.sqrt(v + EPSILON))) for v in variance])
    out = F.transform(column, lambda x, i: F.lit(gamma) * (x - F.get(m, i)) * F.get(inv, i) + F.lit(beta))
    return df.withColumn(column, out)


def digit_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features standardised with means and variances fitted on the training images; stats are stored.

    The images are decoded twice, which costs less than storing their features as doubles.
    """
    mean, variance = fit_standardizer(_prepared(spark, tables_dir, "train"))
    spark.createDataFrame([(i, float(m), float(v)) for i, (m, v) in enumerate(zip(mean, variance))],
                          "index int, mean double, variance double").write.mode("overwrite").parquet(
        work_dir(spark, "digit_standardizer"))
    return standardize(digit_prepare(spark, tables_dir), mean, variance).select("split", "shard", "position", "features")


def digit_convolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature maps of every image under the stored thirty 5x5 filters (stride 1, no padding)."""
    conv = _stored(spark, tables_dir, STORED_CONV)
    return network.convolve(digit_prepare(spark, tables_dir), conv["W1"], conv["b1"])


def digit_max_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-by-two maximum pooling with stride two over every image (14 x 14 outputs)."""
    prepared = digit_prepare(spark, tables_dir)
    return prepared.select("split", "shard", "position", digits.max_pool(F.col("features")).alias("values"))


def _training_images(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """All labelled images, and the training ones numbered from 0, with their number; features are packed."""
    prepared = network.pack(digit_prepare(spark, tables_dir).where(F.col("label").between(0, 9)))
    numbered = global_rank(prepared.where(F.col("split") == "train").select("shard", "position", "features", "label"),
                           ["shard", "position"], "number")
    return prepared, numbered, numbered.count()


def _train_run(spark: SparkSession, tables_dir: str, epochs: int = 20):
    prepared, numbered, count = _training_images(spark, tables_dir)
    params, history, step_losses = network.train(numbered, count, prepared, epochs=epochs, batch=BATCH,
                                                 lr=0.01, seed=SEED)
    run = work_dir(spark, "digit_network_train")
    network.params_table(spark, params, "mlp_784_50_100_10_trained").write.mode("overwrite").parquet(f"{run}/model")
    spark.createDataFrame([("train", i, float(v)) for i, v in enumerate(step_losses)],
                          "series string, step int, loss double").write.mode("overwrite").parquet(f"{run}/losses")
    return run, history


def digit_network_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a 784-50-100-10 ReLU network by mini-batch gradient descent; loss and accuracy per epoch."""
    _, history = _train_run(spark, tables_dir)
    return spark.createDataFrame(history, "epoch int, train_loss double, train_accuracy double, test_accuracy double")


NETWORK_OPTIMIZERS = (normalized.Optimizer("momentum", 0.01), normalized.Optimizer("adam", 0.001))


def digit_normalized_network_train(spark: SparkSession, tables_dir: str, run: str | None = None, epochs: int = 20) -> DataFrame:
    """A network with batch normalisation and dropout, trained with momentum and with Adam; loss and accuracy per epoch.

    ``run`` names the folder of an interrupted run to go on with.
    """
    run = run or work_dir(spark, "digit_normalized_network_train")
    prepared, numbered, count = _training_images(spark, tables_dir)
    numbered, prepared = numbered.select("number", "features", "label").persist(), prepared.select("split", "features", "label").persist()
    try:
        history = normalized.train(numbered, count, prepared, NETWORK_OPTIMIZERS, run, epochs=epochs, batch=BATCH, seed=SEED)
    finally:
        numbered.unpersist()
        prepared.unpersist()
    return spark.createDataFrame(history, "optimizer string, epoch int, train_loss double, train_accuracy double, test_accuracy double")


def digit_train_loss_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-step training loss smoothed by the 11-point Kaiser moving average with mirrored ends."""
    run, _ = _train_run(spark, tables_dir)
    losses = spark.read.parquet(f"{run}/losses")
    return smooth_series(losses, ["series"], "step", "loss").select("step", "loss", "smoothed")
