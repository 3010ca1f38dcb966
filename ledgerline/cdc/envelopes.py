"""Change-capture message envelopes from the binlog topic.

A message value is a UTF-8 JSON envelope ``{data, database, es, id, isDdl,
mysqlType, old, sql, sqlType, table, ts, type}``. ``data`` holds one or more
full row images and ``old`` (updates only) the earlier values of changed
columns; image values are kept as text. Records that cannot be decoded are not
dropped silently: ``quarantine`` lists them with a reason for replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json import one_object, parse_object, with_parsed

# Scalars are read as text and cast afterwards, so an unexpected scalar type
# gives a null field instead of rejecting the whole envelope.
ENVELOPE_FIELDS = ("id string, es string, ts string, database string, `table` string, type string, "
                   "isDdl string, sql string, data array<map<string,string>>, old array<map<string,string>>, "
                   "mysqlType map<string,string>")

ROW_CHANGES = ["INSERT", "UPDATE", "DELETE"]


def _with_status(records: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    valid_utf8 = F.is_valid_utf8(text)
    parsed = parse_object(F.when(valid_utf8, text), ENVELOPE_FIELDS)
    staged = with_parsed(records.select("partition", "offset", "timestamp", "value", valid_utf8.alias("_utf8")),
                         parsed, "_parsed").withColumn("_env", one_object(F.col("_parsed")))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_utf8"), F.lit("invalid_utf8"))
              .when(F.col("_env").isNull(), F.lit("invalid_json")))
    return staged.withColumn("_reason", reason)


def _envelope_columns(env: Column) -> list[Column]:
    return [
        F.col("partition"), F.col("offset"),
        env.getField("id").try_cast("bigint").alias("id"),
        env.getField("es").try_cast("bigint").alias("es"),
        env.getField("ts").try_cast("bigint").alias("ts"),
        env.getField("database").alias("database"),
        env.getField("table").alias("table"),
        env.getField("type").alias("type"),
        env.getField("isDdl").try_cast("boolean").alias("is_ddl"),
        env.getField("sql").alias("sql"),
        env.getField("data").alias("data"),
        env.getField("old").alias("old"),
    ]


def decode_envelopes(records: DataFrame, with_types: bool = False) -> DataFrame:
    """One row per decodable record: partition, offset, id, es, ts, database, table, type, is_ddl, sql, data, old.

    ``with_types`` adds ``mysql_type`` (column name to database type text) and
    the broker ``timestamp``. Works on batch and streaming DataFrames.
    """
    staged = _with_status(records).where(F.col("_reason").isNull())
    extra = [F.col("_env").getField("mysqlType").alias("mysql_type"), F.col("timestamp")] if with_types else []
    return staged.select(*_envelope_columns(F.col("_env")), *extra)


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded: partition, offset, reason, raw_text.

    ``reason`` is null_value, invalid_utf8 or invalid_json; ``raw_text`` is the
    value with invalid bytes replaced by U+FFFD.
    """
    staged = _with_status(records).where(F.col("_reason").isNotNull())
    return staged.select("partition", "offset", F.col("_reason").alias("reason"),
                         F.make_valid_utf8(F.col("value").cast("string")).alias("raw_text"))


def row_changes(envelopes: DataFrame) -> Column:
    """Predicate of row-change messages: INSERT, UPDATE and DELETE."""
    return F.col("type").isin(*ROW_CHANGES)


def qualified_name(database: Column | str = "database", table: Column | str = "table") -> Column:
    """``database.table``; null when either part is null."""
    return F.concat(F.col(database) if isinstance(database, str) else database, F.lit("."),
                    F.col(table) if isinstance(table, str) else table)


def full_match(col: Column, pattern: str) -> Column:
    """Whole-string, case-sensitive regular-expression match (null never matches)."""
    return F.coalesce(col.rlike(f"^(?:{pattern})\\z"), F.lit(False))


def filter_tables(envelopes: DataFrame, include: str, exclude: str | None = None,
                  kinds: list[str] | None = None) -> DataFrame:
    """Messages whose ``database.table`` wholly matches ``include`` and not ``exclude``, of the given kinds.

    ``kinds`` defaults to the row changes; DDL messages are never kept.
    """
    name = qualified_name()
    keep = full_match(name, include)
    if exclude:
        keep = keep & ~full_match(name, exclude)
    keep = keep & F.col("type").isin(*(kinds or ROW_CHANGES)) & ~F.coalesce(F.col("is_ddl"), F.lit(False))
    return envelopes.where(keep).select("partition", "offset", name.alias("name"), "type", "es")


def route(envelopes: DataFrame, partitions: int = 16) -> DataFrame:
    """Routing key ``database.table:id`` and a target partition for every row image of a row change.

    The partition is ``pmod(xxhash64(key), partitions)``: equal keys always go
    to the same partition, so changes of one row stay in order. A null key goes
    to partition 0.
    """
    images = envelopes.where(row_changes(envelopes)).select(
        "partition", "offset", "database", "table", F.posexplode("data").alias("pos", "_img"))
    key = F.concat(qualified_name(), F.lit(":"), F.col("_img").getItem("id"))
    # xxhash64 of a null is the seed's hash, not null, so null keys are placed explicitly.
    part = F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")
    return images.select("partition", "offset", F.col("pos").cast("int").alias("pos"), key.alias("route_key"),
                         part.alias("route_partition"))


def column_changes(envelopes: DataFrame) -> DataFrame:
    """Before and after values of the columns each UPDATE lists in ``old``.

    ``old[i]`` pairs with ``data[i]``; only pairs that exist give rows, and
    columns that changed but are not listed are not reported.
    """
    updates = envelopes.where(F.col("type") == "UPDATE").select(
        "partition", "offset", "table", "data", F.posexplode("old").alias("pos", "_old"))
    image = F.get(F.col("data"), F.col("pos"))
    pairs = updates.where(image.isNotNull()).select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "table",
        image.getItem("id").alias("id"), image.alias("_new"), F.explode("_old").alias("column", "before"))
    return pairs.select("partition", "offset", "pos", "table", "id", "column", "before",
                        F.try_element_at(F.col("_new"), F.col("column")).alias("after"))


def ddl_log(envelopes: DataFrame) -> DataFrame:
    """Schema-change statements: partition, offset, committed_at, database, table, type, sql."""
    return envelopes.where(F.col("is_ddl")).select(
        "partition", "offset", F.timestamp_millis("es").alias("committed_at"), "database", "table", "type", "sql")


def changes_per_hour(envelopes: DataFrame) -> DataFrame:
    """Messages and row images per commit hour (UTC), database, table and type."""
    hour = F.timestamp_millis(F.col("es") - F.pmod(F.col("es"), F.lit(3_600_000)))  # null for a message without es
    images = F.coalesce(F.size("data"), F.lit(0))
    return (envelopes.groupBy(hour.alias("hour_start"), "database", "table", "type")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(images).cast("bigint").alias("row_images")))


def capture_lag_per_hour(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delay from commit (``es``) to capture (``ts``) per commit hour, database and table.

    ``messages``, exact ``min_lag_ms``, ``avg_lag_ms`` and ``max_lag_ms``, and an
    approximate 95th percentile (a fixed-size sketch per group, so a busy
    hour costs no more memory than a quiet one).
    """
    rows = envelopes.where(F.col("es").isNotNull() & F.col("ts").isNotNull())
    lag = (F.col("ts") - F.col("es")).alias("lag")
    hour = F.window(F.timestamp_millis("es"), "1 hour").start.alias("hour_start")
    return (rows.select(hour, "database", "table", lag)
            .groupBy("hour_start", "database", "table")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("lag").alias("min_lag_ms"),
                 F.avg("lag").alias("avg_lag_ms"), F.max("lag").alias("max_lag_ms"),
                 F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_ms")))


def repeated_deliveries(records: DataFrame) -> DataFrame:
    """Every delivery of a payload that was delivered more than once.

    Payloads are compared by their SHA-256 digest, so only digests shuffle.
    One row per delivery: ``partition, offset, digest, copies`` and the
    first delivery's ``first_partition, first_offset``. Per-digest summaries
    are aggregated first (one small row per repeated payload) and joined back.
    """
    keyed = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.sha2(F.col("value"), 256).alias("digest"))
    repeated = (keyed.groupBy("digest")
                .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("_first"))
                .where(F.col("copies") > 1))
    return keyed.join(repeated, "digest").select(
        "partition", "offset", "digest", "copies",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))
