"""Current table state: a snapshot with later change-stream row images merged in by key.

Snapshot rows and change images are unioned and reduced per key with
``max_by`` over an ordering struct, in one aggregation. Snapshot rows order
before every change; changes order by commit time ``es``, then capture time
``ts``, envelope id and position in the message. Repeated deliveries are
identical in both ordering and content, so they change nothing, and arrival
order or offsets play no part. The last change decides: a DELETE removes the
key, an INSERT or UPDATE gives the row its full image.

Partial aggregation runs map-side, so a key that receives a large share of all
changes (a busy service account) is reduced within each task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_state(snapshot: DataFrame, changes: DataFrame, key: str, order: Sequence[str],
                 kind: str = "type") -> DataFrame:
    """Merge ``changes`` into ``snapshot`` by ``key`` and return the current rows.

    ``changes`` has the snapshot's columns (same names and types) plus the
    ``order`` columns and ``kind`` (INSERT, UPDATE or DELETE).
    """
    columns = snapshot.columns
    values = [c for c in columns if c != key]
    never = F.lit(None).cast("bigint")
    base = snapshot.select(*columns, F.lit("SNAPSHOT").alias(kind),
                           F.struct(F.lit(0).alias("_src"), *[never.alias(o) for o in order]).alias("_order"))
    updates = changes.select(*columns, F.col(kind),
                             F.struct(F.lit(1).alias("_src"),
                                      *[F.col(o).cast("bigint").alias(o) for o in order]).alias("_order"))
    merged = (base.unionByName(updates)
              .groupBy(key)
              .agg(F.max_by(F.struct(F.col(kind), *values), F.col("_order")).alias("_last")))
    return (merged.where(F.col("_last").getField(kind) != "DELETE")
            .select(key, *[F.col("_last").getField(c).alias(c) for c in values])
            .select(*columns))


def reduce_changes(changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The last change per key within ``changes`` (same columns), by the ``order`` columns."""
    columns = changes.columns
    last = F.max_by(F.struct(*[c for c in columns if c != key]), F.struct(*order)).alias("_last")
    return changes.groupBy(key).agg(last).select(key, "_last.*").select(*columns)


def change_log_writer(path: str, key: str, order: Sequence[str],
                      prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch's last change per key to ``path``.

    ``prepare`` turns a batch of raw records into change rows (decoding inside
    the batch lets the batch be spread over all task slots first). Each batch
    overwrites its own folder ``batch_id=<n>``, so a batch replayed after a
    failure replaces its earlier write. Changes are reduced only within the
    batch; ordering across batches is settled when the state is read, so
    changes that arrive out of order are still applied in order.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = prepare(batch) if prepare else batch
        reduce_changes(changes, key, order).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read_change_log(spark, path: str, changes_schema, key: str, order: Sequence[str]) -> DataFrame:
    """Changes of the newest base (if any) and of every batch folder written after it."""
    batch_of = F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("long")
    try:
        bases = spark.read.schema(changes_schema).parquet(f"{path}/base/upto=*").withColumn(
            "_upto", F.regexp_extract(F.input_file_name(), r"upto=(\d+)", 1).cast("long"))
        upto = bases.agg(F.max("_upto")).first()[0]
    except AnalysisException:
        bases, upto = None, None
    changes = spark.read.schema(changes_schema).parquet(f"{path}/batch_id=*").withColumn("_batch", batch_of)
    if upto is None:
        return changes.drop("_batch")
    later = changes.where(F.col("_batch") > upto).drop("_batch")
    return bases.where(F.col("_upto") == upto).drop("_upto").unionByName(later)


def compact_change_log(spark, path: str, changes_schema, key: str, order: Sequence[str]) -> int:
    """Reduce every change written so far to the last one per key and store it as a new base.

    The base keeps each key's last change with its order values, deletes
    included, so a later batch holding an older change is still ordered
    against it. Nothing is deleted; returns the last batch id covered.
    """
    batches = spark.read.schema(changes_schema).parquet(f"{path}/batch_id=*").select(
        F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("long").alias("b"))
    upto = batches.agg(F.max("b")).first()[0]
    reduced = reduce_changes(_read_change_log(spark, path, changes_schema, key, order), key, order)
    reduced.write.mode("overwrite").parquet(f"{path}/base/upto={upto}")
    return upto


def state_from_change_log(snapshot: DataFrame, path: str, changes_schema, key: str, order: Sequence[str],
                          kind: str = "type") -> DataFrame:
    """Current rows: ``snapshot`` merged with every change written by ``change_log_writer``."""
    changes = _read_change_log(snapshot.sparkSession, path, changes_schema, key, order)
    return latest_state(snapshot, changes, key, order, kind)
