"""Hard negatives: for an anchor and a row of its own label, rows of other labels that score nearly as high.

Scores are inner products of whole numbers, ``floor(256 * component)``. Vectors lie in blocks. The mean and deviation of
each segment of a vector bound its scores: products of means, plus or minus products of deviations. Each block meets
each block of anchors: coarse segments rule rows out first, finer ones more, and only the rest is scored exactly.
A first pass finds each anchor's positives, a second one its negatives.

Odd input: rows with a null label, a null or empty vector, or null or non-finite components take no part. Vectors are
only compared with those of their own length. Equal scores go by the smaller id. Repeated rows count each time, but
never as positives of their own id, and of repeated anchors one is taken. Scores beyond 64 bits count as the nearest
number within. Empty tables, and anchors without positives or negatives, give no rows. Other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir

ROWS, ANCHORS = 4096, 256
#: Numbers of segments, from coarse to fine.
LEVELS = (1, 4, 16)
LOW, HIGH = np.iinfo(np.int64).min, np.iinfo(np.int64).max
BLOCK = "width int, ids binary, labels binary, x binary, summaries array<binary>, positives binary"


def summarise(x: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment of each row, times the root of its length: products of the means, plus or
    minus those of the deviations, then bound inner products. A last deviation makes up for rounding."""
    edges = np.unique(np.arange(segments) * x.shape[1] // segments)
    lengths = np.diff(np.append(edges, x.shape[1]))
    means = np.add.reduceat(x, edges, axis=1) / lengths
    rest = np.add.reduceat((x - np.repeat(means, lengths, axis=1)) ** 2, edges, axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(rest), 1e-5 * np.linalg.norm(x, axis=1, keepdims=True)])


def bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible scores of each row of ``a`` with each of ``b``, from their summaries."""
    means = a.shape[1] // 2
    middle, radius = a[:, :means] @ b[:, :means].T, a[:, means:] @ b[:, means:].T
    return middle - radius, middle + radius


def possible(rows: list[np.ndarray], anchors: list[np.ndarray], allowed: np.ndarray, least: np.ndarray, certain: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among an anchor's first ``k`` allowed ones, given the summaries of all levels.

    Scores lie from ``least`` to ``most``; up to ``certain``, none is too high for any of the anchor's positives."""
    alive = np.flatnonzero(allowed.any(axis=1))
    for row_level, anchor_level in zip(rows, anchors, strict=True):
        low, high = bounds(row_level[alive], anchor_level)
        pairs = allowed[alive] & (high >= least) & (low <= most)
        if len(alive) > k:  # k rows that are never too high rule out all that score less than each of them
            sure = np.where(pairs & (high <= certain), low, -np.inf)
            pairs &= high >= np.partition(sure, len(alive) - k, axis=0)[len(alive) - k]
        alive = alive[pairs.any(axis=1)]
    return alive


def inner(x: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles while these hold them, else in Python's whole numbers."""
    if not x.size or np.abs(x).max() * np.abs(anchors).max() * x.shape[1] < 2.0**53:
        return (x @ anchors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(x) @ whole(anchors).T, LOW, HIGH).astype(np.int64)


def first(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each column, ties by the smaller id."""
    if len(scores) > k:
        allowed = allowed & (scores >= np.partition(np.where(allowed, scores, LOW), len(scores) - k, axis=0)[len(scores) - k])
    column, row = np.nonzero(allowed.T)
    order = np.lexsort((ids[row], ~scores[row, column], column))  # ~ turns the order without an overflow
    column, row = column[order], row[order]
    near = np.arange(len(column)) - np.searchsorted(column, column) < k
    return row[near], column[near]


def _blocks(rows: DataFrame, size: int, most: int = 0) -> DataFrame:
    """Up to ``size`` rows in each row, packed where they lie and written once, with up to ``most`` positives each:
    their ids, then their scores."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, alike in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(alike), size):
                    part = alike.iloc[at : at + size]
                    x = np.floor(256 * np.stack(part["vector"]).astype("<f8"))
                    known = np.full((len(part), 2, most), LOW)  # without a positive, no score is near enough
                    for i, near in enumerate(part["positives"] if most else ()):
                        known[i, :, : len(near) // 2] = near.reshape(2, -1)
                    yield pd.DataFrame({
                        "width": [width], "ids": [part["vec_id"].to_numpy("<i8").tobytes()], "labels": [part["label"].to_numpy("<i8").tobytes()], "x": [x.tobytes()],
                        "summaries": [[summarise(x, level).tobytes() for level in LEVELS]], "positives": [known.tobytes()],
                    })

    path = work_dir(rows.sparkSession, "hard-negatives")
    rows.mapInPandas(pack, BLOCK).write.parquet(path)
    return rows.sparkSession.read.schema(BLOCK).parquet(path)


def _read(row: tuple, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, labels, vectors and summaries of a packed block."""
    ids, labels = np.frombuffer(getattr(row, f"{prefix}ids"), "<i8"), np.frombuffer(getattr(row, f"{prefix}labels"), "<i8")
    tables = [np.frombuffer(data, "<f8").reshape(len(ids), -1) for data in (getattr(row, f"{prefix}x"), *getattr(row, f"{prefix}summaries"))]
    return ids, labels, tables[0], tables[1:]


def _search(blocks: DataFrame, anchors: DataFrame, k: int, share: tuple[int, int] | None = None) -> DataFrame:
    """The first ``k`` rows of each anchor's label or, with a ``share``, of other labels for each of its positives."""

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, labels, x, summaries = _read(row)
                anchor_ids, anchor_labels, anchor_x, anchor_summaries = _read(row, "anchor_")
                wanted = labels[:, None] == anchor_labels
                if share is None:
                    wanted &= ids[:, None] != anchor_ids
                    positives = np.zeros((len(anchor_ids), 2, 1), int)
                    low, high = np.full((1, len(anchor_ids)), LOW), np.full((1, len(anchor_ids)), HIGH)
                else:
                    wanted = ~wanted
                    positives = np.frombuffer(row.anchor_positives, "<i8").reshape(len(anchor_ids), 2, -1)
                    scores = positives[:, 1].T.astype(object)  # a hundred times a score may need more than 64 bits
                    low, high = np.clip(-(-share[0] * scores // 100), LOW, HIGH).astype(int), np.clip(share[1] * scores // 100, LOW, HIGH).astype(int)
                least, certain, most = low.min(axis=0), np.where(low > high, HIGH, high).min(axis=0), high.max(axis=0)
                alive = possible(summaries, anchor_summaries, wanted, np.where(least == LOW, -np.inf, least), np.where(certain == HIGH, np.inf, certain), np.where(most == HIGH, np.inf, most), k)
                scores = inner(x[alive], anchor_x)
                for slot in range(len(low)):
                    at, anchor = first(scores, ids[alive], wanted[alive] & (scores >= low[slot]) & (scores <= high[slot]), k)
                    yield pd.DataFrame({"anchor_id": anchor_ids[anchor], "slot": slot, "positive_id": positives[anchor, 0, slot], "positive_score": positives[anchor, 1, slot], "vec_id": ids[alive][at], "score": scores[at, anchor]})

    # Anchors go to every lane and blocks to one each, so that a shuffle deals the work out.
    lanes = blocks.sparkSession.sparkContext.defaultParallelism
    dealt = blocks.drop("positives").withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    everywhere = anchors.select("width", *[F.col(c).alias(f"anchor_{c}") for c in anchors.columns[1:]], F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    found = dealt.join(everywhere, ["width", "lane"]).mapInPandas(answer, "anchor_id long, slot int, positive_id long, positive_score long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: Column | None = None) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that take part."""
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    labelled = (F.col("label") if label is None else label).cast("long").alias("label")
    return vectors.where(finite & (F.size(vector) > 0)).select(F.col(vec_id).cast("long").alias("vec_id"), labelled, F.col(vector).cast("array<double>").alias("vector")).dropna()


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each of ``anchors`` and its first ``positives`` rows of the same label, the first ``negatives`` rows of other
    labels whose score is a ``share`` (in percent, from and to) of the positive's. Both tables come from ``usable``."""
    blocks, anchors = _blocks(rows, ROWS), anchors.dropDuplicates(["vec_id"])
    near = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
    found = _search(blocks, _blocks(anchors, ANCHORS), positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(near.alias("near"))
    judged = anchors.join(found.select("vec_id", F.concat("near.vec_id", "near.score").alias("positives")), "vec_id")
    return _search(blocks, _blocks(judged, ANCHORS, positives), negatives, share).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh one's label is changed first, so that like vectors differ in it."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), label=label)
    return mine(rows, rows.where(F.col("vec_id") % 100 == 0))
