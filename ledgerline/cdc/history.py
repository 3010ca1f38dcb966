"""Every version of each row of a table, from a snapshot and the changes after it, and changes that got lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def _rows(snapshot: DataFrame, changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Snapshot rows and the changes with key and commit time, with ``_kept`` (1 unless deleted)."""
    never = [F.lit(None).cast(changes.schema[o].dataType).alias(o) for o in order]
    rows = snapshot.select("*", F.lit("SNAPSHOT").alias("type"), *never).unionByName(
        changes.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull()), allowMissingColumns=True)
    return rows.withColumn("_kept", (F.col("type") != "DELETE").cast("int"))


def busy_in_parts(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``_part``, which splits the busy keys and is null for all others.

    A key is busy if it has more rows than a shuffle partition has on average,
    so there are fewer busy keys than partitions. ``rows`` are computed once and
    stored, as decoding them costs more than reading them again.
    """
    rows = cut_lineage(rows)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    busy = F.broadcast(cut_lineage(counts.crossJoin(total).where(F.col("_rows") * partitions > F.col("_total")).select(key)))
    others = rows.join(busy, key, "left_anti").withColumn("_part", F.lit(None).cast("int"))
    split = rows.join(busy, key, "left_semi").repartitionByRange(key, *order)
    return others.unionByName(cut_lineage(split.withColumn("_part", F.spark_partition_id())))


def row_versions(snapshot: DataFrame, changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``key``, ``version`` (from 1), ``valid_from``, ``valid_to`` and the snapshot's other columns.

    ``changes`` has the snapshot's columns, ``type`` and the ``order`` columns,
    of which the first is the commit time in milliseconds. A DELETE gives no
    row, but ends the version before it. Changes without key or commit time are
    left out.

    All rows of a key are numbered together, except for busy keys: these are
    range-partitioned by key and order first, so a key with a large share of
    all changes spreads over many tasks. What crosses from one of its parts to
    the next is carried by a table of the keys that lie in several, at most two
    rows for each partition.
    """
    at = order[0]
    rows = busy_in_parts(_rows(snapshot, changes, key, order), key, order)
    parts = rows.where("_part IS NOT NULL").groupBy(key, "_part").agg(F.sum("_kept").alias("_rows"), F.min(at).alias("_first"))
    of_key = Window.partitionBy(key).orderBy("_part")
    across = parts.select(
        key, "_part", F.count("*").over(Window.partitionBy(key)).alias("_parts"),
        F.sum("_rows").over(of_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(of_key.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    ).where("_parts > 1").drop("_parts")

    here = Window.partitionBy(key, "_part")
    ordered = here.orderBy(*order)
    number = F.sum("_kept").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Snapshot rows have no commit time and end with the key's first change.
    until = F.when(F.col(at).isNull(), F.min(at).over(here)).otherwise(F.lead(at).over(ordered))
    numbered = rows.select("*", number.alias("_number"), until.alias("_until"))
    return numbered.where("_kept = 1").join(F.broadcast(across), [key, "_part"], "left").select(
        key,
        (F.col("_number") + F.coalesce("_before", F.lit(0))).cast("int").alias("version"),
        F.timestamp_millis(at).alias("valid_from"),
        F.timestamp_millis(F.coalesce("_until", "_after")).alias("valid_to"),
        *[c for c in snapshot.columns if c != key],
    )


def lost_changes(snapshot: DataFrame, changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Updates whose reported earlier values don't match the row before them: ``key``, ``version``, ``committed_at``,
    ``column`` and ``before``, one row for each column that differs.

    ``changes`` are those of ``row_versions`` with ``old`` (column name to earlier value, as sent) and ``earlier``
    (the same values as a struct typed like the snapshot). An update with no row before it, or a deleted one, gives
    one row with a null ``column``: the row's creation was lost. ``version`` is that of ``row_versions``.

    Busy keys are split as in ``row_versions``. Only the last key of a part can go on in the next one, so what crosses
    is one row for each part.
    """
    at, columns = order[0], snapshot.columns
    rows = busy_in_parts(_rows(snapshot, changes, key, order), key, order).withColumn("_row", F.struct("type", *columns))
    split = rows.where("_part IS NOT NULL")
    tails = split.groupBy("_part").agg(F.max_by(F.struct("_row", F.col(key).alias("key")), F.struct(key, *order)).alias("_tail"))
    counts = split.groupBy("_part", F.col(key).alias("_key")).agg(F.sum("_kept").alias("_rows"))
    tails = tails.join(counts, "_part").where("_tail.key = _key")
    in_turn = Window.orderBy("_part")  # one row for each partition
    so_far = F.sum("_rows").over(Window.partitionBy("_tail.key").orderBy("_part"))
    carried = tails.withColumn("_rows", so_far).select(
        "_part", F.lag("_tail._row").over(in_turn).alias("_carried"), F.lag("_rows").over(in_turn).alias("_before"))

    here = Window.partitionBy(key, "_part").orderBy(*order)
    number = F.sum("_kept").over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    updates = rows.select("*", number.alias("_number"), F.lag("_row").over(here).alias("_previous")).where("type = 'UPDATE'")
    updates = updates.join(F.broadcast(carried), "_part", "left")
    goes_on = F.coalesce(F.col("_carried").getField(key) == F.col(key), F.lit(False))
    previous = F.coalesce("_previous", F.when(goes_on, F.col("_carried")))
    updates = updates.withColumn("_previous", previous).withColumn("_number", F.col("_number") + F.when(goes_on, F.col("_before")).otherwise(0))

    def difference(name: str):
        differs = F.map_contains_key("old", name) & ~F.col("earlier").getField(name).eqNullSafe(F.col("_previous").getField(name))
        return F.when(differs, F.struct(F.lit(name).alias("column"), F.col("old").getItem(name).alias("before")))

    unborn = F.coalesce(F.col("_previous.type") == "DELETE", F.lit(True))
    nothing = F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("before"))
    found = F.when(unborn, F.array(nothing)).otherwise(F.filter(F.array(*map(difference, columns)), lambda d: d.isNotNull()))
    return updates.select(key, F.col("_number").cast("int").alias("version"), F.timestamp_millis(at).alias("committed_at"), F.inline(found))
