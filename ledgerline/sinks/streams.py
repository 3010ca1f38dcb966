"""Stream and message sinks: console, topics, per-batch text folders, message encoding.

Topic writes need the Kafka connector on the classpath; the payload columns
(``key``, ``value``, optional ``partition``) are built by plain column
expressions so they can be checked anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.times import LOCAL_OFFSET, parse_local


def sink_console(df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None,
                 rows: int = 20) -> StreamingQuery:
    """Print every micro-batch (for watching a stream; output goes to the driver's log)."""
    writer = (df.writeStream.format("console").outputMode(mode).option("numRows", str(rows))
              .option("truncate", "false").option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def to_messages(df: DataFrame, key: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Each row as a message: ``value`` is one JSON object (nulls written), ``key`` the key column as text."""
    cols = columns or [c for c in df.columns]
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), value.alias("value"))


def sink_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str, mode: str = "append",
               trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Stream ``key``/``value`` messages to a topic; ``kafka.*`` options pass through."""
    writer = (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
              .writeStream.format("kafka").outputMode(mode)
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for k, v in options.items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def publish_table(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Write a batch of ``key``/``value`` messages to a topic (keyed messages land by key hash)."""
    writer = (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
              .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def text_batches(prefix: str, render: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch as text to ``<prefix>-<batch id>``.

    Each batch overwrites its own folder, so a replayed batch replaces its
    earlier output. ``render`` turns the batch into one ``value`` column
    (default: columns joined by single spaces).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = render(batch) if render else batch.select(
            F.concat_ws(" ", *[F.col(c).cast("string") for c in batch.columns]).alias("value"))
        lines.write.mode("overwrite").text(f"{prefix}-{batch_id}")

    return write


def decode_count_messages(messages: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Count-topic messages back to rows: ``window_start, window_end, app_source, count``.

    The value is ``end,source,count``; a source may itself hold commas, so the
    first and last fields are split off and the rest is the source. The token
    ``null`` stands for a null source.
    """
    value = F.col("value")
    first = F.substring_index(value, ",", 1)
    last = F.substring_index(value, ",", -1)
    middle = F.expr("substring(value, length(substring_index(value, ',', 1)) + 2, "
                    "length(value) - length(substring_index(value, ',', 1)) - length(substring_index(value, ',', -1)) - 2)")
    return messages.select(
        parse_local(F.col("key"), offset).alias("window_start"),
        parse_local(first, offset).alias("window_end"),
        F.when(middle != "null", middle).alias("app_source"),
        last.try_cast("bigint").alias("count"),
    )
