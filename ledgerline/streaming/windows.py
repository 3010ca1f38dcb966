"""Event-time window counts for streams (and the same plan over batch tables).

Windows are half-open ``[start, end)`` and aligned to the epoch; with a slide
equal to the size they tumble. The watermark bounds the state kept per window:
in append mode a window is emitted once, after the watermark passes its end,
and rows at or behind the watermark are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_count(df: DataFrame, ts: str, size: str, keys: Sequence[str] = (), slide: str | None = None,
                 delay: str | None = None) -> DataFrame:
    """Rows per event-time window and key: ``window_start, window_end, *keys, count``.

    ``delay`` sets a watermark on ``ts`` (required for append-mode streams).
    Partial counts are combined map-side before the shuffle, so a hot key costs
    one row per task, not one row per record.
    """
    if delay:
        df = df.withWatermark(ts, delay)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(win.alias("window"), *keys).count()
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    *keys, F.col("count")))
