"""Handwritten-digit image tables: IDX decoding and per-image preparation.

Image shards arrive as gzipped IDX files: an images file is four big-endian
int32 (2051, count, 28, 28) then count x 784 unsigned bytes; a labels file is
two (2049, count) then count bytes. Files of one (split, shard) pair by
position.

Decoding groups the file rows by (split, shard), so only compressed bytes
move and each task decodes one image file with its label file, pairing them
by position without a join on decoded pixels. Everything after decoding is
column expressions over arrays (JVM-side).
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_rank

SIDE = 28
PIXELS = SIDE * SIDE
IMAGES_MAGIC = 2051
LABELS_MAGIC = 2049
CLASSES = 10

DECODED_SCHEMA = "split string, shard int, position int, pixels array<smallint>, label int"
LABELS_SCHEMA = "split string, shard int, position int, label int"


def _gunzip(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return None


def parse_images(data: bytes | None) -> np.ndarray | None:
    """Images of an IDX images file as a (count, 784) uint8 array; None if header or length do not fit."""
    if data is None or len(data) < 16:
        return None
    magic, count, rows, cols = struct.unpack(">iiii", data[:16])
    if magic != IMAGES_MAGIC or rows != SIDE or cols != SIDE or count < 0 or len(data) != 16 + count * PIXELS:
        return None
    return np.frombuffer(data, dtype=np.uint8, offset=16).reshape(count, PIXELS)


def parse_labels(data: bytes | None) -> np.ndarray | None:
    """Labels of an IDX labels file as a uint8 array; None if header or length do not fit."""
    if data is None or len(data) < 8:
        return None
    magic, count = struct.unpack(">ii", data[:8])
    if magic != LABELS_MAGIC or count < 0 or len(data) != 8 + count:
        return None
    return np.frombuffer(data, dtype=np.uint8, offset=8)


def _decode_shard(files: pd.DataFrame, with_pixels: bool = True) -> pd.DataFrame:
    images, labels = [], None
    for kind, content in zip(files["kind"], files["content"]):
        data = _gunzip(bytes(content))
        if kind == "images":
            parsed = parse_images(data)
            if parsed is not None:
                images.append(parsed)
        elif kind == "labels" and labels is None:
            labels = parse_labels(data)
    columns = ["split", "shard", "position", *(["pixels"] if with_pixels else []), "label"]
    if not images:
        return pd.DataFrame({"split": pd.Series([], dtype=object), "shard": pd.Series([], dtype="int32"),
                             "position": pd.Series([], dtype="int32"), "pixels": pd.Series([], dtype=object),
                             "label": pd.Series([], dtype="Int32")})[columns]
    pixels = np.concatenate(images).astype(np.int16)
    count = pixels.shape[0]
    position = np.arange(count, dtype=np.int32)
    label = pd.array([None] * count, dtype="Int32")
    if labels is not None:
        paired = min(count, len(labels))
        label[:paired] = labels[:paired].astype(np.int32)
    return pd.DataFrame({
        "split": files["split"].iloc[0],
        "shard": np.int32(files["shard"].iloc[0]),
        "position": position,
        "pixels": list(pixels) if with_pixels else None,
        "label": label,
    })[columns]


def decode_idx_files(files: DataFrame, partitions: int | None = None, with_pixels: bool = True) -> DataFrame:
    """One row per image: split, shard, position, pixels (784 values 0..255), label (null if unpaired).

    Jobs that need only labels leave the pixels out, so that these never leave the decoding task.

    ``files`` has ``split, kind, shard, content`` (gzip bytes), as a binary
    file listing or a table of files provides. The shuffle carries compressed
    bytes only, which adaptive execution would coalesce into very few
    partitions although decoding and everything after it expand the data many
    times; an explicit hash partitioning by (split, shard) into ``partitions``
    (default: the session's parallelism) keeps that work spread, and the
    grouping reuses it without another exchange.
    """
    n = partitions or files.sparkSession.sparkContext.defaultParallelism
    return (files.select("split", "kind", "shard", "content")
            .repartition(n, "split", "shard")
            .groupBy("split", "shard").applyInPandas(lambda group: _decode_shard(group, with_pixels),
                                                      DECODED_SCHEMA if with_pixels else LABELS_SCHEMA))


def prepare(images: DataFrame, normalize: bool = True, flatten: bool = True) -> DataFrame:
    """Pixels as ``features``: scaled to [0, 1] unless ``normalize`` is off.

    Flat row-major 784 values by default; with ``flatten`` off, a nested
    ``1 x 28 x 28`` array (one channel of 28 rows of 28 values).
    """
    scale = 255.0 if normalize else 1.0
    flat = F.transform("pixels", lambda p: p.cast("double") / F.lit(scale))
    if not flatten:
        rows = F.transform(F.sequence(F.lit(0), F.lit(SIDE - 1)), lambda r: F.slice(flat, r * SIDE + 1, SIDE))
        flat = F.array(rows)
    return images.select("split", "shard", "position", flat.alias("features"), "label")


def one_hot(label: Column, classes: int = CLASSES) -> Column:
    """A ``classes``-value indicator array; null for a null or out-of-range label."""
    vec = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                      lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.when(label.between(0, classes - 1), vec)


def max_pool(features: Column, side: int = SIDE, size: int = 2, stride: int = 2, pad: int = 0,
             width: int | None = None) -> Column:
    """Window maximum over a square single-channel image stored row-major.

    The window is ``size`` rows by ``width`` columns (``width`` defaults to
    ``size``); each output side is ``(side + 2 * pad - window) // stride + 1``;
    padding cells count as zeros.
    """
    height, width = size, width or size
    out_h = (side + 2 * pad - height) // stride + 1
    out_w = (side + 2 * pad - width) // stride + 1

    def cell(k):
        top = (k / out_w).cast("int") * stride - pad
        left = (k % out_w) * stride - pad
        picks = []
        for u in range(height):
            for v in range(width):
                row, col = top + u, left + v
                inside = (row >= 0) & (row < side) & (col >= 0) & (col < side)
                picks.append(F.when(inside, F.get(features, row * side + col)).otherwise(F.lit(0.0)))
        return F.greatest(*picks)

    return F.transform(F.sequence(F.lit(0), F.lit(out_h * out_w - 1)), cell)


def seeded_order_key(seed: int, *columns: str) -> Column:
    """Lower-case hex MD5 of ``seed:col1:col2:...``: a repeatable random sort key."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in columns]))


def shuffle_rows(df: DataFrame, seed: int, id_columns: list[str], name: str = "rank") -> DataFrame:
    """A seeded random order of rows as a 0-based ``rank``; each row keeps all its columns."""
    keyed = df.withColumn("_key", seeded_order_key(seed, *id_columns))
    return global_rank(keyed, ["_key"], name).drop("_key")


def draw_number(seed: int, step: Column, slot: Column, population: int) -> Column:
    """Image number for draw (step, slot): first 15 hex digits of MD5(``seed:step:slot``) mod population."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), step.cast("string"), slot.cast("string")))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.pmod(value, F.lit(population))


def sample_batches(numbered: DataFrame, population: int, steps: int, size: int, seed: int,
                   first_step: int = 0, number: str = "number") -> DataFrame:
    """Draws with replacement: ``steps`` batches of ``size`` rows, joined to the numbered table.

    The draw table is generated on executors (``range``) and joined by number;
    a row may be drawn many times.
    """
    spark = numbered.sparkSession
    draws = spark.range(steps * size).select(
        (F.col("id") / size).cast("int").alias("_s"), (F.col("id") % size).cast("int").alias("slot"))
    draws = draws.select((F.col("_s") + first_step).alias("step"), "slot").withColumn(
        "_pick", draw_number(seed, F.col("step"), F.col("slot"), population))
    return draws.join(numbered, F.col("_pick") == F.col(number)).drop("_pick")


def draw_numbers(seed: int, step: int, size: int, population: int) -> list[int]:
    """The numbers drawn for one step: the same formula as ``draw_number``, for a bounded batch."""
    out = []
    for slot in range(size):
        digest = hashlib.md5(f"{seed}:{step}:{slot}".encode()).hexdigest()
        out.append(int(digest[:15], 16) % population)
    return out
