"""Sign-up stream jobs: windowed new-user counts from the sign-up topic.

The topic is read from its first offset; payloads are decoded with a declared
schema; records without a valid ``created_time`` are left out of counts (and
kept by the quarantine job); a watermark bounds window state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import join_fields
from ledgerline.functions.times import format_local
from ledgerline.operators.signups import countable_signups, decode_signups
from ledgerline.streaming.windows import window_count


def signups_per_window(records: DataFrame, size: str = "1 minute", delay: str = "2 minutes",
                       slide: str | None = None, by_source: bool = True) -> DataFrame:
    """New users per event-time window (and app source): window_start, window_end, [app_source], count.

    Every delivered record with a valid created_time counts, repeats included;
    app_source is grouped exactly as sent (empty and null are separate groups).
    """
    rows = countable_signups(records).select("created_time", "app_source")
    keys = ["app_source"] if by_source else []
    return window_count(rows, "created_time", size, keys=keys, slide=slide, delay=delay)


def undecodable_signups(records: DataFrame) -> DataFrame:
    """Records set aside by the counters: corrupt payloads or no valid created_time."""
    decoded = decode_signups(records)
    reason = (F.when(F.col("corrupt").isNotNull(), F.lit("invalid_json"))
              .when(F.col("created_time").isNull(), F.lit("no_created_time")))
    return (decoded.where(reason.isNotNull())
            .select("partition", "offset", "timestamp", reason.alias("reason"), "corrupt"))


def encode_window_counts(counts: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Count-topic messages: key is window_start as local text; value is ``end,source,count``.

    A null source is written as ``null`` so the value always has three fields.
    """
    key = format_local("window_start", offset)
    value = join_fields([format_local("window_end", offset), F.col("app_source"), F.col("count")], ",", "null")
    return counts.select(key.alias("key"), value.alias("value"))


def late_drops_by_batch(batches: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Records and watermark-dropped records per micro-batch, for batches given as a column.

    ``batches`` holds ``batch_hour`` (the micro-batch a record arrives in, in
    order) and ``created_time``. A streaming query's late-row filter in batch
    b uses the watermark computed at the end of batch b-1, which reflects the
    event times of batches up to b-2: a record of batch b is dropped when its
    time is at or before ``max(created_time of batches 0..b-2) - delay``.

    The per-batch table has one row per batch (bounded by the stream's time
    span, not its volume), so its running maximum is a small window.
    """
    per_batch = batches.groupBy("batch_hour").agg(F.count(F.lit(1)).alias("records"),
                                                  F.max("created_time").alias("_latest"))
    running = F.max("_latest").over(Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -2))
    thresholds = per_batch.select("batch_hour", "records",
                                  (running - F.expr(f"INTERVAL {delay}")).alias("_threshold"))
    # Rows are first reduced to (batch, time, rows), so a busy hour shuffles its
    # distinct times, not its records.
    times = batches.groupBy("batch_hour", "created_time").agg(F.count(F.lit(1)).alias("_rows"))
    dropped = (times.join(thresholds.select("batch_hour", "_threshold"), "batch_hour")
               .groupBy("batch_hour")
               .agg(F.coalesce(F.sum(F.when(F.col("created_time") <= F.col("_threshold"), F.col("_rows"))),
                               F.lit(0)).alias("dropped")))
    return thresholds.join(dropped, "batch_hour").select("batch_hour", "records", "dropped")


def watermark_drops(progress: list[dict]) -> list[tuple[int, int, int]]:
    """``(batch_id, input rows, rows dropped by the watermark)`` from a query's progress reports."""
    out = []
    for report in progress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in report.get("stateOperators", []))
        out.append((report["batchId"], report.get("numInputRows", 0), dropped))
    return out


def run_with_drop_report(counts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Run a watermarked count stream to files and report each micro-batch's late drops.

    Returns one row per micro-batch: ``batch_id``, ``records`` (input rows) and
    ``dropped`` (rows the watermark discarded), taken from the query's
    progress reports (a few numbers per batch). Spark keeps the latest
    ``spark.sql.streaming.numRecentProgressUpdates`` reports (100 by default);
    raise it for runs with more micro-batches.
    """
    from ledgerline.streaming.runner import finish_reported, start_to_files

    progress = finish_reported(counts.sparkSession, lambda: start_to_files(counts, out, checkpoint, trigger=trigger))
    rows = [(int(b), int(n), int(d)) for b, n, d in watermark_drops(progress)]
    return counts.sparkSession.createDataFrame(rows, "batch_id bigint, records bigint, dropped bigint")
