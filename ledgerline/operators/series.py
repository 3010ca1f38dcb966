"""Centred moving averages over ordered series, with mirrored ends.

``smooth_series`` computes, for every value x[i] of a series of length n,
``sum_{k=-h..h} w[|k|] * x[m(i+k)]`` where m mirrors positions past the ends:
position -j reads x[j] and position n-1+j reads x[n-j] (so only the last value
repeats). Series shorter than ``2h+1`` are returned unchanged.

A series is cut into chunks of its order column, so one long series (a meter
that holds a large share of all readings) is spread over many tasks instead
of one. Each chunk needs, besides its own rows, its global start position,
the series length, and the h rows just before and after it; those come from a
small per-chunk summary holding only each chunk's first and last h rows and
its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaiser_weights(width: int = 11, beta: float = 2.0) -> list[float]:
    """Half of a normalised Kaiser window, from the centre outwards (``width // 2 + 1`` values)."""
    window = np.kaiser(width, beta)
    window = window / window.sum()
    return [float(v) for v in window[width // 2:]]


def smooth_series(df: DataFrame, keys: Sequence[str], order: str, value: str, weights: Sequence[float] | None = None,
                  name: str = "smoothed", chunk_width: int = 1 << 16) -> DataFrame:
    """Add ``name``: the mirrored-end weighted moving average of ``value`` per series.

    ``weights`` run from the centre outwards (default: 11-point Kaiser, beta
    2). ``order`` is an integer column, unique within a series; rows are
    grouped into chunks of ``chunk_width`` order values. Rows with a null ``value`` are not part of
    any series and are dropped.
    """
    w_half = list(weights or kaiser_weights())
    h = len(w_half) - 1
    keys = list(keys)
    chunk_keys = keys + ["_c"]
    in_chunk = Window.partitionBy(*chunk_keys).orderBy(order)

    rows = (df.where(F.col(value).isNotNull())
            .withColumn("_x", F.col(value).cast("double"))
            .withColumn("_c", F.floor(F.col(order) / F.lit(chunk_width)))
            .withColumn("_r", F.row_number().over(in_chunk) - 1)
            .withColumn("_cn", F.count(F.lit(1)).over(Window.partitionBy(*chunk_keys))))

    # Per chunk: row count and its first and last h rows (at most 2h values, whatever the chunk size).
    edge = F.col("_r") < h
    edge = edge | (F.col("_r") >= F.col("_cn") - h)
    chunks = (rows.where(edge).groupBy(*chunk_keys)
              .agg(F.first("_cn").alias("_cnt"),
                   F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col("_x").alias("x"))))
                   .alias("_edge")))
    by_chunk = Window.partitionBy(*keys).orderBy("_c")
    before = F.sort_array(F.array_distinct(F.flatten(F.collect_list("_edge").over(by_chunk.rowsBetween(-h, -1)))))
    after = F.sort_array(F.array_distinct(F.flatten(F.collect_list("_edge").over(by_chunk.rowsBetween(1, h)))))
    chunks = chunks.select(
        *chunk_keys,
        F.coalesce(F.sum("_cnt").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
        F.transform(F.slice(before, F.greatest(F.size(before) - h + 1, F.lit(1)), h), lambda s: s["x"]).alias("_left"),
        F.transform(F.slice(after, 1, h), lambda s: s["x"]).alias("_right"),
    )

    staged = rows.join(chunks, chunk_keys).withColumn(
        "_frame", F.collect_list("_x").over(in_chunk.rowsBetween(-h, h)))
    r, cn, n, p = F.col("_r"), F.col("_cn"), F.col("_n"), F.col("_off") + F.col("_r")
    start = F.greatest(r - h, F.lit(0))
    left, right, frame = F.col("_left"), F.col("_right"), F.col("_frame")
    w = F.array(*[F.lit(x) for x in w_half])

    def neighbour(d):
        t = r + d
        return (F.when(t < 0, F.get(left, (F.size(left) + t).cast("int")))
                .when(t >= cn, F.get(right, (t - cn).cast("int")))
                .otherwise(F.get(frame, (t - start).cast("int"))))

    def term(acc, k):
        q = p + k
        m = F.when(q < 0, -q).when(q > n - 1, 2 * n - 1 - q).otherwise(q)
        return acc + F.get(w, F.abs(k)) * neighbour(m - p)

    smoothed = F.aggregate(F.sequence(F.lit(-h), F.lit(h)), F.lit(0.0), term)
    result = F.when(n >= 2 * h + 1, smoothed).otherwise(F.col("_x"))
    return staged.select(*df.columns, result.alias(name))
