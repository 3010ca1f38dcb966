"""Digit jobs on made-up IDX shards, checked against plain NumPy."""

from __future__ import annotations

import gzip
import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.ml import digits
from ledgerline.operators.ranking import global_rank
from ledgerline.plans import digits as plans
from tables import write


def idx_images(images: np.ndarray) -> bytes:
    return gzip.compress(struct.pack(">iiii", 2051, len(images), 28, 28) + images.astype(np.uint8).tobytes())


def idx_labels(labels: np.ndarray) -> bytes:
    return gzip.compress(struct.pack(">ii", 2049, len(labels)) + labels.astype(np.uint8).tobytes())


@pytest.fixture()
def shards(scratch):
    # Made-up images: random pixels; shard 2 has no label file; shard 3 has a broken header.
    rng = np.random.default_rng(0)
    rows, truth = [], {}
    for split, shard, n in [("train", 0, 7), ("train", 1, 5), ("test", 0, 4), ("train", 2, 3)]:
        images = rng.integers(0, 256, (n, 784))
        labels = rng.integers(0, 10, n)
        rows.append((f"{split}-{shard}-images", split, "images", shard, idx_images(images)))
        if shard != 2:
            rows.append((f"{split}-{shard}-labels", split, "labels", shard, idx_labels(labels)))
        truth[(split, shard)] = (images, labels if shard != 2 else None)
    rows.append(("train-3-images", "train", "images", 3, gzip.compress(b"\x00\x00\x08\x03short")))
    table = pa.table({"path": [r[0] for r in rows], "split": [r[1] for r in rows], "kind": [r[2] for r in rows],
                      "shard": pa.array([r[3] for r in rows], pa.int32()), "content": [r[4] for r in rows]})
    write(table, scratch, "digit_files")
    return scratch, truth


def test_idx_decode_round_trip(spark, shards):
    folder, truth = shards
    got = plans.digit_idx_decode(spark, folder).collect()
    assert len(got) == sum(len(v[0]) for v in truth.values())
    for r in got:
        images, labels = truth[(r["split"], r["shard"])]
        assert list(r["pixels"]) == list(images[r["position"]])
        assert r["label"] == (None if labels is None else int(labels[r["position"]]))


def test_prepare_one_hot_and_pool(spark, shards):
    folder, truth = shards
    prepared = {(r["split"], r["shard"], r["position"]): r for r in plans.digit_prepare(spark, folder).collect()}
    pooled = {(r["split"], r["shard"], r["position"]): r["values"]
              for r in plans.digit_max_pool(spark, folder).collect()}
    hot = {(r["split"], r["shard"], r["position"]): r["one_hot"] for r in plans.digit_one_hot(spark, folder).collect()}
    for key, row in prepared.items():
        x = np.asarray(truth[key[:2]][0][key[2]]) / 255.0
        assert np.allclose(row["features"], x)
        expect = x.reshape(14, 2, 14, 2).max(axis=(1, 3)).ravel()
        assert np.allclose(pooled[key], expect)
        label = row["label"]
        assert hot[key] == (None if label is None else [1.0 if i == label else 0.0 for i in range(10)])


def test_global_rank_and_seeded_draws(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), F.col("id"))
    ranked = {r["v"]: r["rank"] for r in global_rank(df, ["v"], partitions=7).collect()}
    assert ranked == {v: v for v in range(500)}
    numbered = spark.range(0, 37).withColumnRenamed("id", "number")
    drawn = digits.sample_batches(numbered, 37, 3, 10, 7).collect()
    for r in drawn:
        digest = hashlib.md5(f"7:{r['step']}:{r['slot']}".encode()).hexdigest()
        assert r["number"] == int(digest[:15], 16) % 37
    assert len(drawn) == 30
    assert digits.draw_numbers(7, 2, 10, 37) == [r["number"] for r in sorted(drawn, key=lambda r: (r["step"], r["slot"]))
                                               if r["step"] == 2]


def test_shuffle_order_is_md5_order(spark, shards):
    folder, truth = shards
    got = [(r["rank"], r["shard"], r["position"]) for r in plans.digit_shuffle(spark, folder).collect()]
    keys = sorted((hashlib.md5(f"7:train:{s}:{p}".encode()).hexdigest(), s, p)
                  for (split, s), (images, _) in truth.items() if split == "train" for p in range(len(images)))
    assert sorted(got) == [(i, s, p) for i, (_, s, p) in enumerate(keys)]


def test_standardize_matches_numpy(spark, shards):
    folder, truth = shards
    got = {(r["split"], r["shard"], r["position"]): r["features"] for r in plans.digit_standardize(spark, folder).collect()}
    train = np.concatenate([v[0] for k, v in truth.items() if k[0] == "train"]) / 255.0
    mean, var = train.mean(axis=0), train.var(axis=0)
    for (split, shard, pos), feats in got.items():
        x = truth[(split, shard)][0][pos] / 255.0
        assert np.allclose(feats, (x - mean) / np.sqrt(var + 1e-6), atol=1e-7)


def test_prepare_layouts(spark, shards):
    folder, truth = shards
    decoded = plans.digit_idx_decode(spark, folder)
    raw = {(r["split"], r["shard"], r["position"]): r["features"]
           for r in digits.prepare(decoded, normalize=False, flatten=False).collect()}
    for key, nested in raw.items():
        assert len(nested) == 1 and len(nested[0]) == 28
        assert np.array_equal(np.asarray(nested[0]), truth[key[:2]][0][key[2]].reshape(28, 28))


def test_rectangular_pooling(spark, shards):
    folder, _ = shards
    prepared = plans.digit_prepare(spark, folder).limit(2)
    feats = {(r["split"], r["shard"], r["position"]): np.asarray(r["features"]) for r in prepared.collect()}
    pooled = prepared.select("split", "shard", "position",
                             digits.max_pool(F.col("features"), size=2, width=3, stride=3).alias("v")).collect()
    for r in pooled:
        x = feats[(r["split"], r["shard"], r["position"])].reshape(28, 28)
        expect = [[x[i:i + 2, j:j + 3].max() for j in range(0, 26, 3)] for i in range(0, 27, 3)]
        assert np.allclose(np.asarray(r["v"]).reshape(9, 9), expect)
